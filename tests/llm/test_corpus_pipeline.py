"""The corpus pipeline over small tables; all texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ba ko li mu ne ra so ti".split(), k=3)) for _ in range(words))


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing reads tokenizer files from TOKENIZER_DIR")
def test_copies_and_leaks_go_and_clean_documents_stay(spark, scratch):
    question = "How many blue marbles does Ann hold when she gives 12 of her 30 marbles to Tom and 3 to Kim?"
    docs = [(i, prose(i)) for i in range(8)] + [(8, prose(1)), (9, prose(9) + " " + question), (10, None), (11, "")]
    folder = write_tables(spark, scratch, docs, [(0, 1, 0)], [(1, question)])
    kept = {r[0] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert set(range(8)) <= kept and not kept & {8, 9}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing reads tokenizer files from TOKENIZER_DIR")
def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, write_tables(spark, scratch, [], [], [])).count() == 0
