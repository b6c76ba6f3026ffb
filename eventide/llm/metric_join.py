"""Finds all texts whose n-gram sets have a Jaccard similarity above a bound, and their groups.

Jaccard distance is a metric, so a pivot's distances rule out pairs: two sets
within ``e`` of each other differ by at most ``e`` in their distance to any
pivot.  Equal sets fold into one.  Each region picks a pivot and measures the
distance of every member; members linked to it are done.  What is left is joined
recursively with new pivots, and only with members inside the triangle window,
until each region is one group or all its pairs are settled.  Every link rests on
the exact sets.

Pivots alone can't make the first regions: unrelated texts are all at a distance
near 1 from any pivot, so every window would hold the whole table.  A region
therefore holds the sets that share one of their rarest shingles.  With all
shingles in one order, linked sets always share one among the first few of each,
so no link is lost.  The order puts rare shingles first, which keeps passages that
many texts share from making regions of them.

Members of a large group of near copies may all be equally far from a pivot, and
then no window parts them.  So each set also has a short sketch of parities: every
element flips one bit, and two sketches never differ in more bits than their sets
do in elements.  Pairs with sketches too far apart are never formed.  Longer
outlines of the same kind then rule out most pairs of large sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_small, stored
from eventide.plans.graphs import connected_components

# So many rows of a batch are worked on at once, which bounds the memory of a task.
ROWS_AT_ONCE = 256
COUNTER_BITS = 18
SKETCH_BITS = 512
ODD = np.uint64(0x9E3779B97F4A7C15)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of all words as one when there are fewer.

    Words stand between ASCII white space, and A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    total = np.full(count, min(len(words), size), np.uint64)
    for i in range(min(len(words), size)):
        total = total * ODD + hashes[i:i + count]
    total = np.sort(mixed(total))
    return total[np.append(True, total[1:] != total[:-1])]


def set_id(hashes: bytes) -> int:
    return xxhash.xxh3_64_intdigest(hashes) - 2 ** 63


def counter_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(2 ** COUNTER_BITS - 1)).astype(np.int64)


def describe_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``key``, ``n_shingles`` and ``id`` (equal for equal sets) of every text.

    Further rows, without ``n_shingles``, tell for each ``counter`` how many
    ``texts`` hold a shingle that it counts; each task adds up its own.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(2 ** COUNTER_BITS, np.int64)
        names = [key, "n_shingles", "id", "counter", "texts"]
        keys = None
        for batch in small_batches(batches):
            sizes, ids, keys = [], [], batch.column(0)
            for value in batch.column(1).to_pylist():
                shingles = shingle_set(value, size)
                sizes.append(len(shingles))
                ids.append(set_id(shingles.tobytes()))
                texts[counter_of(shingles)] += 1
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([keys, pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), none, none], names=names)
        if keys is not None:
            used = np.flatnonzero(texts)
            none = pa.nulls(len(used), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), keys.type), none, none, pa.array(used), pa.array(texts[used])], names=names)

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_shingles long, id long, counter long, texts long")


def counter_ranks(described: DataFrame) -> np.ndarray:
    """Each counter's place when those of the fewest texts come first; of fixed size."""
    totals = np.zeros(2 ** COUNTER_BITS, np.int64)
    found = described.where("n_shingles is null").groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    totals[found["counter"].to_numpy()] = found["texts"].to_numpy()
    ranks = np.empty(2 ** COUNTER_BITS, np.uint32)
    ranks[np.argsort(totals, kind="stable")] = np.arange(2 ** COUNTER_BITS, dtype=np.uint32)
    return ranks


def rarest(shingles: np.ndarray, ranks: np.ndarray, least: Fraction) -> np.ndarray:
    """As many of the rarest shingles as any set within the bound must share one of.

    A linked set holds at least ``least`` of these shingles, so the first that
    both hold can't come later.  The rank replaces the bits that chose the counter,
    so different shingles stay different.
    """
    count = len(shingles) - -(-len(shingles) * least.numerator // least.denominator) + 1
    order = (ranks[counter_of(shingles)].astype(np.uint64) << np.uint64(64 - COUNTER_BITS)) | (shingles >> np.uint64(COUNTER_BITS))
    return np.partition(order, count - 1)[:count].view(np.int64)


def rare_shingles(docs: DataFrame, text: str, size: int, ranks: np.ndarray, least: Fraction) -> DataFrame:
    """``id``, set size ``n``, ``sketch`` and ``rare`` shingles of every text with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for value in batch.column(0).to_pylist():
                shingles = shingle_set(value, size)
                if len(shingles):
                    rows.append((set_id(shingles.tobytes()), len(shingles), parity_sketch(shingles), rarest(shingles, ranks, least)))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.int64())),
                 pa.array(columns[3], pa.list_(pa.int64()))], names=["id", "n", "sketch", "rare"])

    return docs.select(text).mapInArrow(run, "id long, n long, sketch array<long>, rare array<long>")


def parity_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` bits as bytes; each element flips one."""
    return np.packbits((np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` parities as whole numbers."""
    return parity_bits(hashes, SKETCH_BITS).view(np.int64)


def outline(hashes: np.ndarray) -> bytes:
    """Parities in at least one bit for each element, to tell large sets apart too."""
    return parity_bits(hashes, max(SKETCH_BITS, 2 ** (len(hashes) - 1).bit_length())).tobytes()


def sketches_allow(n: Column, other_n: Column, sketch: Column, other: Column, least: Fraction) -> Column:
    """False for pairs whose sketches differ in more bits than linked sets can in elements."""
    most = (n + other_n) * float((1 - least) / (1 + least))
    return sum((F.bit_count(sketch[i].bitwiseXOR(other[i])) for i in range(SKETCH_BITS // 64)), F.lit(0)) <= most + 1e-6


def exact_sets(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``id``, the set's sorted hashes as bytes, and its ``outline``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for wanted, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles = shingle_set(value, size)
                hashes = shingles.tobytes()
                if set_id(hashes) == wanted:  # else another text with the same key
                    rows.append((wanted, hashes, outline(shingles)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary()),
                                              pa.array([r[2] for r in rows], pa.binary())], names=["id", "hashes", "outline"])

    return docs.select("id", text).mapInArrow(run, "id long, hashes binary, outline binary")


def common_hashes(pairs: DataFrame) -> DataFrame:
    """``a``, ``b``, ``common``: the intersection sizes of two sets each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(i)] for i in (2, 3)]
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(common, pa.int64())],
                                             names=["a", "b", "common"])

    return pairs.select("a", "b", "x", "y").mapInArrow(run, "a long, b long, common long")


def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the ``column`` of set ``a`` as ``x`` and of set ``b`` as ``y``.

    Each end finds its set on its own, so only values that a pair needs are shuffled.
    """
    x = sets.select(F.col("id").alias("a"), F.col(column).alias("x")).join(pairs, "a")
    y = sets.select(F.col("id").alias("b"), F.col(column).alias("y")).join(pairs.select("a", "b"), "b")
    return x.join(y, ["a", "b"]).select("a", "b", "na", "nb", "x", "y")


def outlines_allow(x: bytes, y: bytes, n: int, least: Fraction) -> bool:
    """False when sets of ``n`` elements together differ in more bits than linked ones can.

    The longer outline folds to the length of the shorter one.
    """
    length = min(len(x), len(y))
    folded = [np.bitwise_xor.reduce(np.frombuffer(v, np.uint8).reshape(-1, length), axis=0) for v in (x, y)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum()) <= n * (1 - least) / (1 + least)


def possible_links(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """``pairs`` but for those that the outlines rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            na, nb, x, y = (batch.column(i).to_pylist() for i in range(2, 6))
            near = [outlines_allow(*v, m + n, least) for m, n, *v in zip(na, nb, x, y)]
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array(near, pa.bool_()))

    return with_both(pairs, sets, "outline").mapInArrow(run, "a long, b long, na long, nb long")


def measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``, ``na``, ``nb``) with the exact sizes of intersection and union."""
    return common_hashes(with_both(pairs, sets, "hashes")).join(pairs, ["a", "b"]).select(
        "a", "b", "common", (F.col("na") + F.col("nb") - F.col("common")).alias("either"))


def link_regions(members: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame | None:
    """(``node``, ``component``) of all linked sets, or None without links.

    ``members`` has ``band``, ``id``, the set size ``n`` and the ``sketch``; ``sets`` the hashes.
    """
    top, bottom = least.numerator, least.denominator
    members = members.withColumns({"component": F.col("id"), "distance": F.lit(None).cast("double")})
    checked = components = None
    pivots = 1
    while members.limit(1).count():
        # One pivot for each residue; ids are hashes, so each is a random member.
        chosen = stored(members.groupBy("band", F.pmod("id", F.lit(pivots)).alias("part"))
                        .agg(F.min(F.struct("id", "n", "component", "distance", "sketch")).alias("p"))
                        .select("band", F.col("p.id").alias("pivot"), F.col("p.n").alias("pivot_n"),
                                F.col("p.sketch").alias("pivot_sketch"),
                                F.col("p.component").alias("pivot_component"), F.col("p.distance").alias("pivot_distance")),
                        "pivots")
        in_window = F.coalesce(F.abs(F.col("distance") - F.col("pivot_distance")) <= float(1 - least) + 1e-9, F.lit(True))
        may_link = F.least("n", "pivot_n") * bottom >= F.greatest("n", "pivot_n") * top
        near = sketches_allow(F.col("n"), F.col("pivot_n"), F.col("sketch"), F.col("pivot_sketch"), least)
        first = F.col("id") < F.col("pivot")
        pairs = (members.join(chosen, "band").where((F.col("component") != F.col("pivot_component")) & in_window & may_link & near)
                 .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"),
                         F.when(first, F.col("n")).otherwise(F.col("pivot_n")).alias("na"),
                         F.when(first, F.col("pivot_n")).otherwise(F.col("n")).alias("nb")).distinct())
        if checked is not None:
            pairs = pairs.join(checked.select("a", "b"), ["a", "b"], "left_anti")
        measured = stored(measure(stored(possible_links(stored(pairs, "pairs"), sets, least), "possible-links"), sets), "measured-pairs")
        checked = measured if checked is None else checked.union(measured)
        linked = checked.where(F.col("common") * bottom >= F.col("either") * top)
        components = connected_components(linked.select("a", "b"))
        # Pivots leave their regions: all their pairs are settled.
        rest = members.drop("component").join(chosen.select("band", F.col("pivot").alias("id")), ["band", "id"], "left_anti")
        if pivots == 1:
            distance = measured.select("a", "b", (1 - F.col("common") / F.col("either")).alias("distance"))
            both = distance.union(distance.select("b", "a", "distance")).toDF("id", "pivot", "distance")
            rest = (rest.drop("distance").join(chosen.select("band", "pivot"), "band")
                    .join(both, ["id", "pivot"], "left").drop("pivot"))
        rest = (rest.join(components.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
        rest = stored(rest, "regions-left")
        mixed_regions = (rest.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                         .where("x != y").select("band"))
        members = stored(rest.join(mixed_regions, "band"), "region-members").select(
            "band", "id", "n", "sketch", "component", "distance")
        pivots *= 16
    return components


def shared_regions(placed: DataFrame) -> DataFrame:
    """The ``band`` of every region with company; of regions with the same members, one."""
    return (placed.groupBy("band").agg(F.count("*").alias("members"), F.min("id").alias("a"), F.max("id").alias("b"),
                                       F.bit_xor(F.xxhash64("id")).alias("all"))
            .where("a != b").groupBy("members", "a", "b", "all").agg(F.min("band").alias("band")).select("band"))


def group_similar(docs: DataFrame, size: int = 5, least: Fraction = Fraction(4, 5),
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two texts link when the Jaccard similarity of their sets of ``size``-word
    shingles is ``least`` or more.  ``component_id`` is the least ``key`` that
    links reach.  Null, empty and blank texts link with nothing and keep their
    own key.  Repeated rows stay.  Null keys count last, so a group has a null
    id only when all its keys are null.  Other columns are ignored.
    """
    described = stored(describe_sets(docs, key, text, size), "shingle-sets")
    ranks = counter_ranks(described)
    described = described.where("n_shingles is not null").select(key, "n_shingles", "id")
    # One row per distinct set.
    once = stored(rare_shingles(docs, text, size, ranks, least).groupBy("id")
                  .agg(*(F.first(c).alias(c) for c in ("n", "sketch", "rare"))), "rare-shingles")
    placed = once.select("id", F.explode("rare").alias("band"))
    regions = stored(shared_regions(placed), "regions")
    members = stored(placed.join(broadcast_small(regions), "band").join(once.select("id", "n", "sketch"), "id"), "region-members")
    # Only texts with company are read again, one for each set.
    wanted = stored(described.select(key, "id").join(members.select("id").distinct(), "id")
                    .groupBy("id").agg(F.min(key).alias("wanted_key")), "texts-to-read")
    texts = docs.select(key, text).join(broadcast_small(wanted), F.col(key).eqNullSafe(F.col("wanted_key")))
    sets = stored(exact_sets(texts, text, size), "exact-sets")
    components = link_regions(members, sets, least)
    grouped = described.select(key, "n_shingles", "id")
    if components is not None:
        grouped = grouped.join(components.withColumnRenamed("node", "id"), "id", "left")
    else:
        grouped = grouped.withColumn("component", F.col("id"))
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min(key).alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"))
