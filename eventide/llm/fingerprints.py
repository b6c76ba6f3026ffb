"""Consistent weighted sampling: fingerprints that collide as often as weighted texts overlap.

Terms are shingles of five words, weighted by their count.  Each term draws
gamma-distributed values from its own hash, and the term with the least value
wins (improved consistent weighted sampling).  Terms are dealt into bins by
hash and every bin keeps one sample, so that a term is drawn once and not once
for each sample.  The share of equal samples estimates the generalised Jaccard
similarity, the sum of lesser weights over the sum of greater ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.words import window_hashes, words

BINS = 128
# Samples are compared as whole numbers: the logarithm of the drawn value in steps of this size.
STEPS = 1 << 23


def uniform(term: Column, draw: int) -> Column:
    """A number above 0 and below 1 that depends on the term and the draw only."""
    return (F.shiftrightunsigned(F.xxhash64(term, F.lit(draw)), 11) + 0.5) / float(1 << 53)


def sample(term: Column, weight: Column) -> Column:
    """A term's draw as one number: its value above, the hash of term and level below."""
    scale = -F.log(uniform(term, 1) * uniform(term, 2))  # gamma(2, 1)
    rate = -F.log(uniform(term, 3) * uniform(term, 4))  # gamma(2, 1)
    shift = uniform(term, 5)
    level = F.floor(F.log(weight) / scale + shift)
    value = F.log(rate) - scale * (level - shift) - scale
    steps = F.floor(F.greatest(F.least(value, F.lit(120.0)), F.lit(-120.0)) * STEPS)
    return F.shiftleft(steps.cast("long"), 32).bitwiseOR(
        F.xxhash64(term, level).bitwiseAND(F.lit(0xFFFFFFFF)))


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text", size: int = 5,
                      bins: int = BINS) -> DataFrame:
    """``keys`` and ``samples``: a sorted array with one number for each bin that has terms.

    ``keys`` tell the rows apart; rows with equal keys count as one text.  When
    ``texts`` is already distributed by some of the keys, nothing is shuffled.
    Equal texts have equal samples.  A text shorter than a shingle is one term,
    and so is a null or empty one.
    """
    terms = (texts.select(*keys, F.explode(window_hashes(words(F.col(text)), size)).alias("term"))
             .groupBy(*keys, "term").agg(F.count("*").alias("weight")))
    return (terms.select(*keys, F.pmod("term", F.lit(bins)).alias("bin"), sample(F.col("term"), F.col("weight")).alias("s"))
            .groupBy(*keys, "bin").agg(F.min("s").alias("s"))
            .groupBy(*keys).agg(F.array_sort(F.collect_list(
                F.shiftleft("bin", 32).bitwiseOR(F.col("s").bitwiseAND(F.lit(0xFFFFFFFF))))).alias("samples")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints, from 0 to 1."""
    bins = lambda samples: F.transform(samples, lambda x: F.shiftright(x, 32))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def as_text(samples: Column) -> Column:
    """The fingerprint as hexadecimal text: bin and sample of each filled bin."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 10, "0")), "")


def with_next(docs: DataFrame, key: str, text: str, rows_per_group: int = 64) -> DataFrame:
    """Groups of documents with neighbouring keys, each closed by a copy of the next group's first.

    Adds ``group``, ``place`` (descending keys, nulls last, ties by text) and
    ``guest`` for the copies.  Only keys are read to find the groups, and texts
    are shuffled once.
    """
    low, high, rows = docs.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high = (0, 0) if low is None else (low, high)
    width = max(1, (high - low + 1) * rows_per_group // max(rows, 1))
    ranked = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key), F.lit(low - 1)).cast("long").alias("rank"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranked = ranked.withColumn("group", F.floor((F.col("rank") - low) / width))
    # Each group's first key, and that of the group below it.  Groups of groups keep every window small.
    first = (ranked.groupBy("group").agg(F.max("rank").alias("rank"))
             .withColumn("block", F.floor(F.col("group") / 4096)))
    blocks = first.groupBy("block").agg(F.max("rank").alias("rank"))
    down = Window.orderBy(F.desc("block"))
    all_rows = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = blocks.select("block", F.coalesce(F.lead("rank").over(down), F.first("rank").over(all_rows)).alias("below"))
    within = Window.partitionBy("block").orderBy(F.desc("group"))
    heads = (first.withColumn("next", F.lead("rank").over(within)).join(below, "block")
             .select(F.col("group").alias("to_group"), F.coalesce("next", "below").alias("rank")))
    guests = (ranked.join(stored(heads, "group-heads"), "rank").groupBy("to_group")
              .agg(F.min("text").alias("text")))
    both = (ranked.select("group", "rank", "key", "text", F.lit(False).alias("guest"))
            .unionByName(guests.select(F.col("to_group").alias("group"), F.lit(None).cast("long").alias("rank"),
                                       F.lit(None).cast(docs.schema[key].dataType).alias("key"), "text",
                                       F.lit(True).alias("guest"))))
    order = Window.partitionBy("group").orderBy("guest", F.desc("rank"), "text")
    return both.select("group", F.row_number().over(order).alias("place"), "guest", F.col("key").alias(key), "text",
                       F.lead("text").over(order).alias("next_text"))


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's fingerprint beside those of an edited text and of the next document.

    The edited text has its last third replaced by the beginning of the next
    document, in descending order of ``key`` and from the last to the first.  A
    null text is empty.  Repeated rows stay; a single row is its own next.
    Returns ``key``, ``n_chars``, ``edited_sha256``, ``samples``, ``edited_samples``,
    ``near_edited`` and ``near_next``.
    """
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cut)"), F.expr("substring(next_text, 1, cut)"))
    paired = (with_next(docs, key, text).withColumn("cut", cut)
              .select("group", "place", "guest", F.col(key).alias("key"), "text", F.when(~F.col("guest"), edited).alias("edited")))
    # Both uses of the paired texts read the same columns, the key included, so Spark shuffles them once.
    versions = paired.select("group", "place", "guest", "key", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text").alias("text")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("v"))
    versions = versions.select("group", "place", "guest", "key", "v.*").where("version = 0 or not guest")
    prints = (fingerprint_texts(versions, ["group", "place", "key", "version"]).groupBy("group", "place")
              .agg(F.max(F.when(F.col("version") == 0, F.col("samples"))).alias("samples"),
                   F.max(F.when(F.col("version") == 1, F.col("samples"))).alias("edited_samples")))
    order = Window.partitionBy("group").orderBy("place")
    prints = prints.withColumn("next", F.lead("samples").over(order)).where("edited_samples is not null")
    near = prints.select("group", "place", "samples", "edited_samples",
                         likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
                         likeness(F.col("samples"), F.col("next")).alias("near_next"))
    return (paired.where("not guest").select("group", "place", F.col("key").alias(key), F.length("text").cast("long").alias("n_chars"),
                                             F.sha2("edited", 256).alias("edited_sha256"))
            .join(near, ["group", "place"]).drop("group", "place"))
