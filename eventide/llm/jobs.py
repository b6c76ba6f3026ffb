"""Jobs over a folder of tables: each reads whole tables and returns its result."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import conversations, decontamination, fingerprints, licences, line_templates, manifest, metric_join, ngram_trie, packing, quality, sharding, toxicity, warc
from eventide.session import new_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of the documents lies in the packed training sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(documents(spark, tables_dir), tokenizer)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back through the index."""
    folder = new_work_dir(spark, "archives")
    index = warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards of equal row counts."""
    dealt = sharding.shuffle_into_shards(documents(spark, tables_dir), shards=40)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return dealt.select("row.doc_id", sharding.row_bytes("row.text").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def learning_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A sample of labelled texts from the four fifths of documents that models may learn from."""
    return toxicity.sample_labelled(docs, labels.where(~held_out(5, 0)))


def held_out(parts: int, part: int) -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    docs = documents(spark, tables_dir)
    model = toxicity.fit(learning_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states, with the sentences that say so."""
    found = licences.recognise_licences(documents(spark, tables_dir))
    return found.select("doc_id", "licence_sentences", "licences")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(documents(spark, tables_dir))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited text and the next document."""
    found = fingerprints.compare_edited(documents(spark, tables_dir))
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("samples")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited_samples")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return decontamination.find_leaks(documents(spark, tables_dir),
                                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return metric_join.group_similar(documents(spark, tables_dir), size=4, least=Fraction(85, 100))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents that aren't held out."""
    docs = documents(spark, tables_dir).withColumn("held_out", held_out(7, 2))
    return ngram_trie.score_with_trie(docs).withColumn("held_out", held_out(7, 2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return quality.apply_rules(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def proved_documents(docs: DataFrame) -> DataFrame:
    """Whether each document's ``received_text`` agrees with a manifest of the documents."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", F.col("lang").alias("part"), manifest.leaf_digest(*fields, "text").alias("leaf"),
                       manifest.leaf_digest(*fields, "received_text").alias("received"))
    trees = manifest.build_manifest(rows, ["doc_id"], new_work_dir(docs.sparkSession, "manifest"))
    return manifest.prove(trees, "received").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def repaired_conversations(turns: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """The repair report of every conversation in ``conversation_ids``, also of those without turns."""
    found = conversations.repair_report(turns)
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(b""), 256)}
    return conversation_ids.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, nothing.get(c, F.lit(0))).alias(c) for c in found.columns[1:]])
