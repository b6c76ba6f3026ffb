"""Packs tokenised documents into fixed windows with the online sum-of-squares rule.

Each task packs the documents of its own partition in one pass.  Whole windows
are cut from long documents; the rest of a document goes to the fill level that
keeps the sum of squared counts of partly filled windows lowest.  What is still
open at the end of a partition is merged, so that no window needs padding.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Beyond this many words a new cache starts and takes over what is still in use; only speed depends on it.
CACHED_WORDS = 400_000
# Separators that str.split() knows but tokenizers take as text.
_CONTROLS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(r"[^ \t\n\r\x0b\x0c]+")
# A word that ends in a letter or digit, and the marks after it: tokens never span the two
# (but for İ, whose lower case ends in a mark).
_MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
_MARKED = re.compile(rf"(.*[^\W_İ])([{re.escape(_MARKS)}]+)", re.DOTALL)
# Stands between words that go through the tokenizer as one text.
_BREAK = "\x01"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts as little-endian uint32 bytes, encoding each distinct word once.

    Exact for tokenizers that lower-case, drop white space and split it, letters
    and marks from each other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.break_ids = self.tokenizer.encode(_BREAK, add_special_tokens=False).ids
        # Lower-case ASCII words reach the model unchanged, so they can skip the other steps.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        # True for ids that end a run of letters.
        self.is_last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if ending and token.endswith(ending)]] = True
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encodes new words by their lower-case stems and the marks after them."""
        parts, marked = {}, {}
        for word in words:
            plain = word.lower() if word.isascii() and "<" not in word else word
            if plain[-1] in _MARKS and (found := _MARKED.fullmatch(plain)):
                marked[word] = found.groups()
            else:
                parts[word] = plain
        new = {*parts.values(), *chain.from_iterable(marked.values())}.difference(self.cache)
        ascii_letters, letters, others = [], [], []
        for part in new:
            (others if not part.isalpha() else ascii_letters if part.isascii() else letters).append(part)
        for some, encode in ((ascii_letters, partial(self.encode_letters, self.plain)),
                             (letters, partial(self.encode_letters, self.tokenizer)), (others, self.encode_words)):
            for i in range(0, len(some), 200):
                self.cache.update(zip(some[i:i + 200], encode(some[i:i + 200])))
        known = self.cache.__getitem__
        self.cache.update(zip(parts, map(known, parts.values())))
        self.cache.update({word: known(stem) + known(marks) for word, (stem, marks) in marked.items()})

    def encode_letters(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        """Ids of words of letters only, which end where a token says so."""
        [found] = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = np.flatnonzero(self.is_last[ids]) + 1
        if len(ends) != len(words):  # a word has several runs, or the tokenizer doesn't mark ends
            return self.encode_words(words)
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word: of all in one text, or one by one where breaks don't part them."""
        [found] = self.tokenizer.encode_batch_fast([f" {_BREAK} ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        breaks = np.flatnonzero(ids == self.break_ids[0] if len(self.break_ids) == 1 else [])
        if len(breaks) != len(words) - 1:
            return [np.array(found.ids, "<u4").tobytes()
                    for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        packed, ends = ids.tobytes(), [*(4 * breaks).tolist(), 4 * len(ids)]
        return [packed[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_WORDS.findall(t) if _CONTROLS.search(t) else t.split() for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.older, self.cache = self.cache, {}
        missing = set().union(*split).difference(self.cache)
        self.cache.update({w: self.older[w] for w in missing if w in self.older})
        self.learn([w for w in missing if w not in self.older])
        known = self.cache.__getitem__
        return [b"".join(map(known, words)) for words in split]


class LevelPacker:
    """Open windows by fill level.  A piece is (document, start, ids as bytes)."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def add(self, piece: tuple) -> list | None:
        """Places a piece shorter than the window; returns the window it filled, if any."""
        size, counts = len(piece[2]) // 4, self.counts
        last = self.window - size
        # Change of the sum of squares for each level that the piece can join, halved.
        change = counts[size:self.window + 1] - counts[:last + 1] + 1.0
        change[last] = 0.5 - counts[last]
        change[0] = counts[size] + 0.5
        change[1:][counts[1:last + 1] == 0] = np.inf
        level = last - int(np.argmin(change[::-1]))  # the fullest of equals
        pieces = self.open[level].pop() if level else []
        counts[level] -= bool(level)
        pieces.append(piece)
        if level == last:
            return pieces
        self.open[level + size].append(pieces)
        counts[level + size] += 1
        return None

    def finish(self) -> Iterator[list]:
        """Fills open windows with the pieces of the emptiest ones, cutting where needed.

        The last remainder becomes sequences whose lengths are powers of two.
        """
        left = deque((level, pieces) for level in sorted(self.open, reverse=True)
                     for pieces in self.open[level])
        loose: list[tuple] = []
        held = 0
        while left:
            level, pieces = left.popleft()
            while level < self.window and (held or left):
                if not held:
                    held, loose = left.pop()
                taken, part = take(loose, self.window - level)
                pieces, level, held = pieces + part, level + taken, held - taken
            if level == self.window:
                yield pieces
            else:
                loose, held = pieces, level
        while held:
            size = min(self.window, 1 << (held.bit_length() - 1))
            taken, part = take(loose, size)
            held -= taken
            yield part


def take(pieces: list[tuple], room: int) -> tuple[int, list[tuple]]:
    """Removes up to ``room`` tokens from the end of ``pieces``; cuts one piece at most."""
    taken, part = 0, []
    while pieces and taken < room:
        doc, start, ids = pieces.pop()
        size = min(len(ids) // 4, room - taken)
        if size < len(ids) // 4:
            pieces.append((doc, start + size, ids[4 * size:]))
        part.append((doc, start, ids[:4 * size]))
        taken += size
    return taken, part


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents: ``start``, ``ids`` (little-endian uint32), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.

    ``window`` is a power of two; ``tokenizer`` a file every executor can read.
    A null or empty text is just the end id.  Repeated rows are packed once each.
    Other columns of ``docs`` are ignored.  An empty table gives no pieces.
    No rows are shuffled: a lost task packs its partition again on its own.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, start long, ids binary, doc_tokens long, sequence_id long, "
              "offset long")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        encoder, packer = _encoders[tokenizer], LevelPacker(window)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def emit(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for (doc, total), start, ids in pieces:
                rows.append((doc, start, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[3:])],
                names=[key, "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for taken in batches:
            key_type = taken.schema.field(0).type
            for at in range(0, taken.num_rows, 64):
                part = taken.slice(at, 64)
                texts = [x or "" for x in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    whole = total - total % window
                    for start in range(0, whole, window):
                        emit([((doc, total), start, ids[4 * start:4 * (start + window)])])
                    if whole < total and (full := packer.add(((doc, total), whole, ids[4 * whole:]))):
                        emit(full)
                if rows:
                    yield batch()
        for pieces in packer.finish():
            emit(pieces)
            if len(rows) >= 1000:
                yield batch()
        if rows:
            yield batch()

    return docs.select(key, text).mapInArrow(run, schema)
