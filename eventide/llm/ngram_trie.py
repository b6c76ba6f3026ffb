"""Scores texts with a bigram model held in Elias-Fano tries.

Tasks count words and word pairs of a block of documents and send each shard
its part, so counts of a frequent pair arrive as one number per block.  A shard
owns a range of contexts.  It builds a trie of two levels, contexts and their
successors, with monotone pointers between them and quantised probabilities,
writes it to a memory-mapped file and answers what the blocks ask.  No task
holds the whole model, and the number of shards follows the size of the texts.

Probabilities are smoothed by absolute discounting and interpolated with word
frequencies.  All words never seen in training count as one unknown word.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored

BLOCK_TOKENS = 2_000_000
SHARD_BYTES = 16 << 20
DISCOUNT = 0.75
LOWEST = -8.0  # log10 of the least stored probability; codes 1 to 255 step up to 0
END = xxhash.xxh3_64_intdigest(b"\n end")  # no word holds white space
START = 0
PARTS = ("words", "word_counts", "contexts", "degrees", "successors", "pair_counts")
PART_SCHEMA = "shard int, block long, " + ", ".join(f"{x} binary" for x in PARTS)


class EliasFano:
    """A monotone sequence: low bits in whole bytes, high bits as gaps in a bit vector."""

    def __init__(self, values: np.ndarray, file):
        self.size = len(values)
        top = int(values[-1]) + 1 if self.size else 1
        self.shift = np.uint64(max(0, (top // max(self.size, 1)).bit_length() - 1))
        kind = np.uint8 if self.shift <= 8 else np.uint16 if self.shift <= 16 else np.uint32 if self.shift <= 32 else np.uint64
        low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(kind)
        ones = (values >> self.shift).astype(np.int64) + np.arange(self.size)
        bits = np.zeros(int(ones[-1]) + 1 if self.size else 1, np.uint8)
        bits[ones] = 1
        self.low, high = mapped(low, file), mapped(np.packbits(bits), file)
        self.ones = np.flatnonzero(np.unpackbits(high)) if self.size else ones

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.ones[at] - at).astype(np.uint64) << self.shift) | self.low[at].astype(np.uint64)

    def find(self, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where each value stands between ``low`` and ``high``; -1 if it doesn't."""
        low, end = low.copy(), high
        high = high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            less = self.get(middle) < values[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        hit = low < end
        hit[hit] = self.get(low[hit]) == values[hit]
        return np.where(hit, low, -1)


def mapped(values: np.ndarray, file) -> np.ndarray:
    """``values`` written to the end of ``file`` and mapped from there."""
    if not len(values):
        return values
    at = file.seek(0, 2)
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", at, values.shape)


class PairTrie:
    """Contexts, their successors by rank, and quantised probabilities."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, file):
        context, word = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        contexts, starts = np.unique(context, return_index=True)
        self.words = np.unique(word)
        owner = np.searchsorted(contexts, context)
        total = np.bincount(owner, counts, len(contexts))
        followers = np.bincount(owner, minlength=len(contexts))
        # Successors are ranks among the shard's words, and each context has its own range of values.
        ranks = np.searchsorted(self.words, word) + owner * len(self.words)
        self.contexts = EliasFano(contexts, file)
        self.pointers = EliasFano(np.append(starts, len(pairs)).astype(np.uint64), file)
        self.successors = EliasFano(ranks.astype(np.uint64), file)
        self.chances = mapped(quantised((counts - DISCOUNT) / total[owner]), file)
        self.rests = mapped(quantised(DISCOUNT * followers / total), file)

    def ask(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the discounted probability (0: none) and of the context's weight for word frequencies."""
        chance, rest = np.zeros(len(pairs), np.uint8), np.full(len(pairs), 255, np.uint8)
        if not self.contexts.size:
            return chance, rest
        everywhere = np.zeros(len(pairs), np.int64)
        context = self.contexts.find(pairs >> np.uint64(32), everywhere, everywhere + self.contexts.size)
        known = np.flatnonzero(context >= 0)
        context = context[known]
        rest[known] = self.rests[context]
        word = pairs[known] & np.uint64(0xFFFFFFFF)
        rank = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        start, end = (self.pointers.get(context + i).astype(np.int64) for i in (0, 1))
        at = self.successors.find((rank + context * len(self.words)).astype(np.uint64), start, end)
        hit = (at >= 0) & (self.words[rank] == word)
        chance[known[hit]] = self.chances[at[hit]]
        return chance, rest


def quantised(chance: np.ndarray) -> np.ndarray:
    steps = np.round(255 - 254 * np.log10(np.maximum(chance, 1e-30)) / LOWEST)
    return np.clip(steps, 1, 255).astype(np.uint8)


def restored(code: np.ndarray) -> np.ndarray:
    return np.where(code == 0, 0.0, 10 ** ((255 - code.astype(float)) * LOWEST / 254))


def pair_keys(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Context and word of every token, 32 bits of their hashes each."""
    short = words >> np.uint64(32)
    before = np.roll(short, 1)
    before[np.cumsum(lengths) - lengths] = START
    return (before << np.uint64(32)) | short


def count_blocks(docs: DataFrame, key: str, text: str, shards: int, send_counts: bool) -> DataFrame:
    """Blocks of documents: their counts for each shard, or else their tokens."""
    def counts(block: int, words: np.ndarray, lengths: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
        train = ~np.repeat(held, lengths)
        rows = []
        unique, at = np.unique(words, return_inverse=True)
        count = np.bincount(at[train], minlength=len(unique)).astype("<u4")
        pairs, at = np.unique(pair_keys(words, lengths), return_inverse=True)
        pair_count = np.bincount(at[train], minlength=len(pairs)).astype("<u4")
        edges = np.array([(i << 32) // shards << 32 for i in range(1, shards)], np.uint64)
        for shard, (w, wc, p, pc) in enumerate(zip(
                np.split(unique, cut := np.searchsorted(unique, edges)), np.split(count, cut),
                np.split(pairs, cut := np.searchsorted(pairs, edges)), np.split(pair_count, cut))):
            contexts, degrees = np.unique(p >> np.uint64(32), return_counts=True)
            rows.append((shard, block, *(x.tobytes() for x in (
                w, wc, contexts.astype("<u4"), degrees.astype("<u4"), p.astype("<u4"), pc))))
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["shard", "block", *PARTS])

    def tokens(block: int, words: np.ndarray, lengths: np.ndarray, ids: list) -> pa.RecordBatch:
        unique, at = np.unique(words, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([-1], pa.int32()), pa.array([block], pa.int64()), pa.array([unique.tobytes()], pa.binary()),
             pa.array([at.astype("<u4").tobytes()], pa.binary()), pa.array([lengths.astype("<u4").tobytes()], pa.binary()),
             pa.array([ids], pa.list_(pa.int64()))], names=["shard", "block", "a", "b", "c", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        block = TaskContext.get().partitionId() << 24
        parts, lengths, ids, held = [], [], [], []

        def flush() -> pa.RecordBatch:
            words, sizes = np.concatenate(parts), np.array(lengths, np.int64)
            made = counts(block, words, sizes, np.array(held, bool)) if send_counts else tokens(block, words, sizes, ids)
            for x in (parts, lengths, ids, held):
                x.clear()
            return made

        for batch in batches:
            for doc, value, out in zip(*(c.to_pylist() for c in batch.columns)):
                words = (value or "").encode().lower().split()
                for word in {w for w in words if w not in known}:
                    known[word] = xxhash.xxh3_64_intdigest(word)
                parts.append(np.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), np.uint64(END)))
                lengths.append(len(words) + 1)
                ids.append(doc)
                held.append(out)
                if len(known) > 200_000:
                    known.clear()
                if len(lengths) % 64 == 0 and sum(lengths) > BLOCK_TOKENS:
                    yield flush()
                    block += 1
        if parts:
            yield flush()

    schema = PART_SCHEMA if send_counts else "shard int, block long, a binary, b binary, c binary, ids array<long>"
    return docs.select(key, text, "held_out").mapInArrow(run, schema)


def answer_shard(table: pa.Table) -> pa.Table:
    """Word counts and pair codes for every block, and the shard's totals as block -1."""
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    words, word_counts = read("words", "<u8"), np.concatenate(read("word_counts", "<u4"))
    unique, at = np.unique(np.concatenate(words), return_inverse=True)
    count = np.bincount(at, word_counts, len(unique)).astype("<u4")
    pairs = [(np.repeat(c.astype(np.uint64), d) << np.uint64(32)) | s for c, d, s in zip(
        read("contexts", "<u4"), read("degrees", "<u4"), read("successors", "<u4"))]
    keys, pair_at = np.unique(np.concatenate(pairs), return_inverse=True)
    pair_count = np.bincount(pair_at, np.concatenate(read("pair_counts", "<u4")), len(keys))
    with tempfile.TemporaryFile() as file:
        trie = PairTrie(keys[pair_count > 0], pair_count[pair_count > 0], file)
        chance, rest = trie.ask(keys)
    cut = lambda values, like: [x.tobytes() for x in np.split(values, np.cumsum([len(y) for y in like])[:-1])]
    totals = np.array([count.sum(dtype=np.int64), (count > 0).sum()], "<i8").tobytes()
    shard = table.column("shard")[0].as_py()
    return pa.table({
        "shard": pa.array([shard] * (len(words) + 1), pa.int32()),
        "block": pa.array([*table.column("block").to_pylist(), -1], pa.int64()),
        "a": pa.array([*cut(count[at], words), totals], pa.binary()),
        "b": pa.array([*cut(chance[pair_at], pairs), b""], pa.binary()),
        "c": pa.array([*cut(rest[pair_at], pairs), b""], pa.binary())})


def score_with_trie(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those with ``held_out`` false.

    Words stand between ASCII white space, A-Z count as a-z, and each text has
    one end token more; a null text is empty.  Returns ``key`` (a whole number or
    null), ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one
    word frequencies) and ``score``.  Repeated rows are scored and counted once
    each.  Without training texts every word is unknown.
    """
    docs = docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(4, math.ceil(size / SHARD_BYTES))
    answers = stored(count_blocks(docs, key, text, shards, True).repartition(shards, "shard").groupBy("shard")
                     .applyInArrow(answer_shard, "shard int, block long, a binary, b binary, c binary"), "trie-answers")
    totals = [np.frombuffer(r.a, "<i8") for r in answers.where("block = -1").select("a").collect()]
    n, v = (int(x) for x in sum(totals, np.zeros(2, np.int64)))

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        read = lambda name, kind, i: np.frombuffer(table.column(name)[i].as_buffer(), kind)
        if table.column("shard")[0].as_py() != -1 or table.num_rows != shards + 1:
            raise ValueError("the documents were read in other blocks than before")
        words, at, lengths = (read(x, k, 0) for x, k in (("a", "<u8"), ("b", "<u4"), ("c", "<u4")))
        counts, chance, rest = (np.concatenate([read(x, k, i) for i in range(1, table.num_rows)])
                                for x, k in (("a", "<u4"), ("b", "u1"), ("c", "u1")))
        count = counts[at].astype(float)
        _, pair = np.unique(pair_keys(words[at], lengths.astype(np.int64)), return_inverse=True)
        frequency = np.where(count > 0, (count - DISCOUNT) / max(n, 1), DISCOUNT * v / n if n else 1.0)
        model = np.log10(restored(chance)[pair] + restored(rest)[pair] * frequency)
        base = np.log10((count + 1) / (n + v + 1))
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        return pa.table({key: table.column("ids")[0].values, "n_tokens": pa.array(lengths, pa.int64()),
                         "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                         "train_tokens": np.full(len(lengths), n), "base_score": np.add.reduceat(base, starts),
                         "score": np.add.reduceat(model, starts)})

    blocks = count_blocks(docs, key, text, shards, False)
    both = blocks.unionByName(answers.where("block >= 0"), allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(
        score, f"`{key}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
