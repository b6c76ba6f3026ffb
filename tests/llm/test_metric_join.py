"""Groups of similar texts against all pairs, over made-up texts with copies and chains."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm import metric_join


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    boilerplate = rng.choices(vocabulary, k=30)
    texts = [None, "", " \n", "One", "one", "É one", "é one", "a b", "A\x0bb"]
    for group in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 120)) + boilerplate * (group % 2)
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            words = list(words)  # each text differs a little from the one before, so links form chains
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    keys = [3 * i for i in range(len(texts))]
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(k, t, 0) for k, t in zip(keys, texts)], "doc_id long, text string, id int")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in metric_join.group_similar(df.repartition(3), 4, Fraction(85, 100)).collect()}
    assert found == {k: (len(s), keys[g]) for k, s, g in zip(keys, sets, group)}


def test_odd_tables_have_groups_too(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (4, "other words stand here now"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in metric_join.group_similar(df).collect())
    assert found == [(-1, -1), (-1, 4), (4, 4), (4, 4), (4, 4)]
    assert metric_join.group_similar(df.limit(0)).count() == 0


def test_sketches_never_part_linked_sets(spark):
    random = np.random.default_rng(3)
    rows = []
    for size in (1, 20, 150, 3000):
        for changed in (0, 1, size // 14, size // 12, size // 2):
            x = random.integers(0, 2 ** 63, size + changed, np.uint64)
            a, b = x[:size], x[changed:]
            common = size - changed
            rows.append((size, metric_join.parity_sketch(a).tolist(), metric_join.parity_sketch(b).tolist(), common / (size + changed)))
    found = spark.createDataFrame(rows, "n long, a array<long>, b array<long>, similarity double").withColumn(
        "near", metric_join.sketches_allow(F.col("n"), F.col("n"), F.col("a"), F.col("b"), Fraction(85, 100))).collect()
    assert all(r.near for r in found if r.similarity >= 0.85)
    assert not any(r.near for r in found if r.n == 150 and r.similarity < 0.5)


def test_linked_sets_always_share_a_rare_shingle():
    random = np.random.default_rng(5)
    ranks = random.permutation(2 ** metric_join.COUNTER_BITS).astype(np.uint32)
    least = Fraction(85, 100)
    for size in [*range(1, 60), 500]:
        for more in range(size // 5 + 2):  # the sets share all but the last ``more`` of each
            shared = random.integers(0, 2 ** 63, size, np.uint64)
            a, b = (np.concatenate([shared, random.integers(0, 2 ** 63, n, np.uint64)]) for n in (more, more // 2))
            if size >= least * (size + more + more // 2):
                assert np.intersect1d(metric_join.rarest(a, ranks, least), metric_join.rarest(b, ranks, least)).size


def test_outlines_part_large_sets_but_never_linked_ones():
    random = np.random.default_rng(6)
    least = Fraction(85, 100)
    for size in (1, 40, 511, 512, 513, 1100, 20_000):
        for changed in (0, 1, size // 14, size // 12, size // 2):
            x = random.integers(0, 2 ** 63, size + changed, np.uint64)
            a, b = x[:size], x[changed:]
            for b in (b, b[:size - size // 20]):
                common = len(np.intersect1d(a, b))
                similarity = common / (len(a) + len(b) - common)
                allowed = metric_join.outlines_allow(metric_join.outline(a), metric_join.outline(b), len(a) + len(b), least)
                assert allowed or similarity < 0.85
                assert not allowed or similarity > 0.5


def test_a_task_works_on_few_rows_of_a_large_batch_at_once():
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000))], names=["doc_id"])
    parts = list(metric_join.small_batches(iter([batch])))
    assert max(p.num_rows for p in parts) <= 256
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
