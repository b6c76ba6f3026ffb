"""Scores texts for toxicity with a subsequence string kernel and a support vector machine.

The kernel compares two words by the letter triples they share in order, gaps
allowed, so an insult with other endings or inserted characters stays close to
the known one.  The machine works on Nystroem features over landmark words.
Only texts carry labels, so it looks for each toxic text's most telling word,
trains on those against the strongest words of clean texts, and repeats.  A text
scores as its strongest word does.

The kernel has finitely many features (letter triples), so the fitted machine
folds exactly into one weight per triple.  Tasks score each distinct word once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

LETTERS = 64  # letter codes; 0 separates words, 1 and 2 mark a word's start and end
SPAN = 6  # a triple's letters lie within so many characters
DECAY = 0.6  # weight of each skipped character
SOME_WORDS = 5000  # words whose triples are held at once
STEPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]
CACHED_WORDS = 200_000
# Runs of single letters with blanks between them count as one word too.
_SPACED = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){3,}(?!\w)")
_NOT_LETTERS = re.compile(r"[\W_]+")


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one for each letter triple
    slope: float
    shift: float


def words_of(text: str) -> set[str]:
    """Distinct words as written, and spelled-out ones joined."""
    found = set(text.split())
    found.update(x.replace(" ", "") for x in _SPACED.findall(text))
    return found


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, triple codes and normalised weights of all kernel features."""
    plain = [_NOT_LETTERS.sub("", w).lower() for w in words]
    text = "".join(["\x01" + w + "\x02" + "\x00" * SPAN for w in plain])
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    latin = (points >= 97) & (points < 123)
    codes = np.where(points < 3, points, np.where(latin, points - 94, 29 + points % 35)).astype(np.int32)
    owner = np.repeat(np.arange(len(plain)), [len(w) + 2 + SPAN for w in plain])
    owners, found, weights = [], [], []
    for a, b, weight in STEPS:
        x, y, z = codes[:-b], codes[a:len(codes) - b + a], codes[b:]
        at = np.flatnonzero((x > 0) & (y > 0) & (z > 0) & (owner[:-b] == owner[b:]))
        owners.append(owner[at])
        found.append((x[at] * LETTERS + y[at]) * LETTERS + z[at])
        weights.append(np.full(len(at), weight, np.float32))
    number, code, weight = map(np.concatenate, (owners, found, weights))
    norm = np.sqrt(np.bincount(number, weight ** 2, len(words)) + 1e-9)
    return number, code, weight / norm[number]


def score_words(words: list[str], weights: np.ndarray) -> np.ndarray:
    scores = []
    for i in range(0, len(words), SOME_WORDS):
        some = words[i:i + SOME_WORDS]
        number, code, weight = triples(some)
        scores.append(np.bincount(number, weight * weights[code], len(some)))
    return np.concatenate(scores)


def unlike(texts: Iterator[str]) -> list[str]:
    """One text of each group of near copies, which would make all their words look telling.

    Near copies mostly share their word pair of least checksum; other texts hardly ever do.
    """
    kept = {}
    for text in texts:
        words = text.split()
        kept.setdefault(min((zlib.crc32(f"{a} {b}".encode()) for a, b in pairwise(words)), default=text), text)
    return list(kept.values())


def fit_machine(toxic: list[str], clean: list[str], landmarks: list[str], cost: float) -> np.ndarray:
    """A squared-hinge SVM on Nystroem features, folded into a weight for each triple."""
    number, code, weight = triples(landmarks)
    known, column = np.unique(code, return_inverse=True)
    table = np.zeros((len(known), len(landmarks)))
    np.add.at(table, (column, number), weight)
    values, vectors = np.linalg.eigh(table.T @ table)
    keep = values > 1e-6 * values[-1]
    project = table @ (vectors[:, keep] / np.sqrt(values[keep]))
    column = np.zeros(LETTERS ** 3, np.int64)
    column[known] = np.arange(len(known))
    known_code = np.zeros(LETTERS ** 3, bool)
    known_code[known] = True
    x = np.ones((len(toxic) + len(clean), project.shape[1] + 1))
    for i, word in enumerate(toxic + clean):
        _, code, weight = triples([word])
        hit = known_code[code]
        x[i, :-1] = weight[hit] @ project[column[code[hit]]]
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    share = cost * np.repeat([0.5 / len(toxic), 0.5 / len(clean)], [len(toxic), len(clean)])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps; each solves the machine for its present support vectors
        active = y * (x @ w) < 1
        xs = x[active] * share[active, None]
        new = np.linalg.solve(ridge + xs.T @ x[active], xs.T @ y[active])
        done = np.allclose(new, w, atol=1e-6)
        w = new
        if done:
            break
    weights = np.zeros(LETTERS ** 3)
    weights[known] = project @ w[:-1]
    return weights


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``per_class`` labelled documents of each kind.

    The documents are chosen by a hash of their ids before any text is read.
    """
    def some(label: int) -> DataFrame:
        return labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    return docs.select("doc_id", "text").join(F.broadcast(some(0).unionByName(some(1))), "doc_id").select("text", "toxic")


def fit(labelled: DataFrame, texts_per_class: int = 1500, longest_text: int = 6000,
        landmarks: int = 400, rounds: int = 4, cost: float = 2000.0) -> ToxicityModel:
    """Fits the model on a bounded sample of ``labelled`` (text, toxic).

    The sample holds at most ``texts_per_class`` texts of each label, none longer
    than ``longest_text`` characters, chosen by a hash of the text.  Rows with a
    null text or label are left out.  Unless both labels occur, nothing is known
    to be toxic, and the model scores every text near 0.
    """
    usable = labelled.where("toxic in (0, 1) and length(text) between 1 and %d" % longest_text).select("text", "toxic").distinct()
    chosen = usable.withColumn("place", F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text")))
    sample = chosen.where(F.col("place") <= texts_per_class).orderBy("toxic", "place").collect()
    clean, toxic = ([words_of(x) for x in unlike(r["text"] for r in sample if r["toxic"] == label)] for label in (0, 1))
    if not clean or not toxic:
        return ToxicityModel(np.zeros(LETTERS ** 3, np.float32), 1.0, 10.0)
    seen = [Counter(w for words in texts for w in words) for texts in (clean, toxic)]
    vocabulary = list(seen[0].keys() | seen[1].keys())
    # To begin with, a word tells as much as its share of toxic texts exceeds that of clean ones.
    strength = {w: (seen[1][w] / len(toxic) + 1e-9) / (seen[0][w] / len(clean) + 2 / len(clean))
                for w in vocabulary}
    # Words of many toxic texts and hardly any clean one count wherever they stand.
    sure = {w for w, x in strength.items() if x >= 10}
    weights = np.zeros(LETTERS ** 3)
    rest = [w for words in clean for w in sorted(words)[::7]][:4000]
    for _ in range(rounds):
        telling = [max(words, key=strength.__getitem__) for words in toxic if words]
        telling += [w for words in toxic for w in words & sure]
        strong = [w for words in clean for w in sorted(words, key=strength.__getitem__)[-3:]]
        marks = [w for w, _ in Counter(telling).most_common(landmarks // 2)]
        marks += [w for w, _ in Counter(strong).most_common(landmarks // 2)]
        weights = fit_machine(telling, strong + rest, list(dict.fromkeys(marks)), cost)
        strength = dict(zip(vocabulary, score_words(vocabulary, weights)))
    best = [np.array([max((strength[w] for w in words), default=-1.0) for words in texts])
            for texts in (clean, toxic)]
    # The cut that errs least on the sample, in the middle of its gap; the slope follows the spread.
    values = np.sort(np.concatenate(best))
    errors = (len(toxic) - (len(best[1]) - np.searchsorted(np.sort(best[1]), values, "right"))
              + len(clean) - np.searchsorted(np.sort(best[0]), values, "right"))
    least = np.flatnonzero(errors == errors.min())
    at = least[len(least) // 2]
    shift = float((values[at] + values[min(at + 1, len(values) - 1)]) / 2)
    return ToxicityModel(weights.astype(np.float32), 4.0 / float(np.std(values) + 1e-9), shift)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text",
                score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; null and empty texts score lowest.

    A column of that name is replaced; all others pass unchanged.
    """
    kept = docs.drop(score)
    names = kept.columns
    # A megabyte, whatever the input.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.shift))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, slope, shift), known = shared.value, {}
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                words = [words_of(x or "") for x in part.column(names.index(text)).to_pylist()]
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = [w for w in set().union(*words) if w not in known]
                known.update(zip(new, score_words(new, weights).tolist()) if new else ())
                value = known.__getitem__
                best = np.array([max(map(value, found), default=-10.0) for found in words])
                scores = 1 / (1 + np.exp(-np.clip(slope * (best - shift), -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 names=[*names, score])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(score, DoubleType())]))
