"""Prepares a training corpus: from raw documents to packed token sequences.

``run(spark, tables_dir)`` applies ``STAGES`` in order.  Each stage takes the
documents that the one before it wrote and returns those it keeps, with the same
columns; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, jobs, line_templates, metric_join, packing, toxicity
from eventide.llm.tables import broadcast_small, stored


def without(docs: DataFrame, rejected: DataFrame, purpose: str) -> DataFrame:
    """``docs`` but for the ``doc_id`` values in ``rejected``."""
    return docs.join(broadcast_small(stored(rejected.select("doc_id").distinct(), purpose)), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = toxicity.score_texts(docs, toxicity.fit(jobs.learning_labels(docs, labels)), score="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur across them; those with nothing else go."""
    kept = line_templates.drop_recurring_lines(docs).where("dropped_lines = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of least id from each group of near copies."""
    groups = metric_join.group_similar(docs)
    return without(docs, groups.where("doc_id != component_id"), "near-duplicates").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(docs, leaks, "leaking-documents").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
