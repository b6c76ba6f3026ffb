"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows form one tree per part (a language, a source), in the order of their keys.  Up to
eight consecutive nodes hash to their parent until one node, the part's root, remains.
The parts' roots, in order, form another such tree, whose root stands for the dataset.

Trees are stored in blocks: aligned subtrees of ``levels`` levels, built by one task
each.  The roots of a tree's blocks are the leaves of its next, smaller table of blocks,
until a tree has a single block.  Within a block, nodes lie in a van Emde Boas layout:
the subtree is split at half its height, the upper half is stored first, then each lower
one, and each of them likewise.  Nodes that a path visits together so lie close together,
whatever the size of a cache line or page.  :func:`address` computes where a node lies.

No task holds more than one block of rows, and no part passes through a single task.
Null keys and parts come first.  Rows with equal keys are ordered by their leaves, so that
equal tables give equal roots; an empty table has no root and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 3  # a run has up to 2 ** BITS nodes
ROW_BITS = 33  # monotonically increasing ids hold the partition above these bits
DATASET = "dataset"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 over the columns: ``-`` for null, else the UTF-8 byte count, ``:`` and the value."""
    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


# ------------------------------------------------------------------ blocks

def tree_nodes(levels: int) -> int:
    """Nodes of a full tree with so many levels of nodes."""
    return ((1 << BITS * levels) - 1) // ((1 << BITS) - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` at ``depth`` below the root lie in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    below = BITS * (depth - upper)
    lower = levels - upper
    return (tree_nodes(upper) + (index >> below) * tree_nodes(lower)
            + address(depth - upper, index & ((1 << below) - 1), lower))


def height_of(leaves: int) -> int:
    """Levels of parents above so many leaves until one node remains."""
    height = 0
    while leaves > 1 << BITS * height:
        height += 1
    return height


def digest_of(children: bytes) -> bytes:
    """The parent's digest; children are hashed as hex text."""
    return sha256(children.hex().encode()).digest()


def runs_of(count: int) -> list[tuple[int, int]]:
    return [(i, min(i + (1 << BITS), count)) for i in range(0, count, 1 << BITS)]


def build_block(leaves: list[bytes], height: int) -> bytes:
    """The digests of a subtree over ``leaves``, in van Emde Boas layout."""
    nodes = np.zeros((tree_nodes(height + 1), 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(len(leaves)), height + 1)] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
        if depth:
            leaves = [digest_of(b"".join(leaves[a:b])) for a, b in runs_of(len(leaves))]
    return nodes.tobytes()


def block_paths(block: bytes, count: int, height: int) -> list[tuple[list[int], list[bytes]]]:
    """For each of a block's ``count`` leaves: its place in each run up to the root, and the others there."""
    nodes = np.frombuffer(block, np.uint8).reshape(-1, 32)
    above: list[tuple[list[int], list[bytes]]] = [([], [])]
    for depth in range(1, height + 1):
        there = -(-count // (1 << BITS * (height - depth)))
        level = nodes[address(depth, np.arange(there), height + 1)].tobytes()
        paths = []
        for parent, (a, b) in enumerate(runs_of(there)):
            places, others = above[parent]
            paths += [([i - a, *places], [level[32 * a:32 * i] + level[32 * i + 32:32 * b], *others]) for i in range(a, b)]
        above = paths
    return above


def fold(leaf: bytes, places: list[int], others: list[bytes]) -> bytes:
    """The root that follows from a leaf and its proof."""
    for place, run in zip(places, others):
        leaf = digest_of(run[:32 * place] + leaf + run[32 * place:])
    return leaf


# ------------------------------------------------------------------ trees

@dataclass(frozen=True)
class Manifest:
    """The stored leaves, the folders of block tables from leaves to root, and the root."""

    leaves: DataFrame
    parts: DataFrame
    part_blocks: list[DataFrame]
    top_blocks: list[DataFrame]
    levels: int


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def number_leaves(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``place`` in the order of their part, and the part's ``tree_size``.

    Rows are sorted by range over all tasks.  Places follow from the row counts of each
    part in each task, so no task sees a whole part.
    """
    keys = ["part", *order]
    ordered = _stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                      .withColumn("_row", F.monotonically_increasing_id()), folder)
    task = F.shiftright("_row", ROW_BITS).alias("_task")
    counts = ordered.groupBy("part", task).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("part")
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(whole).alias("tree_size"))
    return (ordered.withColumn("_task", task).join(starts, ["part", "_task"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift"))


def _height(tree_size: int, levels: int) -> int:
    return min(levels, height_of(tree_size))


def _grow(nodes: DataFrame, levels: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Block tables over the leaves of all trees, and the root of each tree."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        size, place = int(group.tree_size.iloc[0]), int(group.place.iloc[0])
        block = build_block([bytes.fromhex(x) for x in group.digest], _height(size, levels))
        return pd.DataFrame({"part": group.part.iloc[:1], "block": place >> BITS * levels, "tree_size": size,
                             "leaves": len(group), "nodes": block, "root": block[:32].hex()})

    tables, roots = [], None
    while True:
        table = _stored(
            nodes.select("part", "place", "tree_size", "digest").groupBy("part", F.shiftright("place", BITS * levels))
            .applyInPandas(build, "part string, block long, tree_size long, leaves long, nodes binary, root string"),
            f"{folder}-{len(tables)}")
        tables.append(table)
        single = F.col("tree_size") <= 1 << BITS * levels
        done = table.where(single).select("part", F.col("root").alias("digest"))
        roots = done if roots is None else roots.unionByName(done)
        nodes = table.where(~single).select("part", F.col("block").alias("place"), F.ceil(
            F.col("tree_size") / (1 << BITS * levels)).alias("tree_size"), F.col("root").alias("digest"))
        if nodes.isEmpty():
            return tables, roots


def build_manifest(rows: DataFrame, order: list[str], folder: str, levels: int = 4) -> Manifest:
    """Store the trees over ``rows`` under ``folder``.

    ``rows`` has a ``part`` (text or null), a ``leaf`` digest in hex and the columns of
    ``order``; it may have others, which stay with the leaves.
    """
    # Part names get a sign in front, so that null, the empty name here, comes first.
    named = rows.withColumn("part", F.coalesce(F.concat(F.lit("="), "part"), F.lit("")))
    leaves = number_leaves(named, [*order, "leaf"], f"{folder}/leaves")
    part_blocks, roots = _grow(leaves.withColumn("digest", F.col("leaf")), levels, f"{folder}/parts")
    parts = number_leaves(roots.select(F.lit(DATASET).alias("part"), F.col("part").alias("name"), "digest"), ["name"],
                          f"{folder}/roots")
    top_blocks, _ = _grow(parts, levels, f"{folder}/dataset")
    return Manifest(leaves, parts, part_blocks, top_blocks, levels)


def root_of(manifest: Manifest) -> str | None:
    """The digest of the whole dataset; None for an empty one."""
    top = manifest.top_blocks[-1].select("root").first()
    return top and top["root"]


# ------------------------------------------------------------------ proofs

PATH = "places array<int>, others array<binary>"


def _paths_below(blocks: DataFrame, levels: int) -> DataFrame:
    """The path to the dataset's root of every leaf of ``blocks``, which have their own paths."""
    def below(batches):
        for batch in batches:
            for b in batch.itertuples():
                first = b.block << BITS * levels
                found = block_paths(b.nodes, b.leaves, _height(b.tree_size, levels))
                yield pd.DataFrame({"part": b.part, "block": range(first, first + b.leaves),
                                    "places": [[*p, *b.places] for p, _ in found],
                                    "others": [[*o, *b.others] for _, o in found]})
    return blocks.select("part", "block", "tree_size", "leaves", "nodes", "places", "others").mapInPandas(
        below, f"part string, block long, {PATH}")


def _with_paths(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest block table with the path of each block's root; ``tops`` has those of the trees' roots."""
    above = None
    for table in reversed(tables):
        single = F.col("tree_size") <= 1 << BITS * levels
        found = table.where(single).join(tops, "part")
        if above is not None:
            found = found.unionByName(table.where(~single).join(above, ["part", "block"]))
        above = _paths_below(found, levels) if table is not tables[0] else found
    return above


def prove(manifest: Manifest, claimed: str = "leaf") -> DataFrame:
    """Every leaf with its proof's digest and the root that follows from its ``claimed`` digest.

    Adds ``subroot`` (the root of its part), ``root``, ``proof_sha256`` (over the other
    nodes of each run from leaf to root) and ``folded_root``, which equals ``root`` only if the
    claimed digest is the leaf's own.
    """
    levels, leaves = manifest.levels, manifest.leaves
    top = manifest.parts.select(F.lit(DATASET).alias("part")).limit(1).select(
        "part", F.expr("cast(array() as array<int>)").alias("places"), F.expr("cast(array() as array<binary>)").alias("others"))
    paths = _paths_below(_with_paths(manifest.top_blocks, top, levels), levels)
    tops = manifest.parts.join(paths.select(F.col("block").alias("place"), "places", "others"), "place").select(
        F.col("name").alias("part"), "places", "others", F.col("digest").alias("subroot"))
    blocks = _with_paths(manifest.part_blocks, tops.drop("subroot"), levels).select(
        F.col("part").alias("_part"), F.col("block").alias("_block"), "tree_size", "leaves", "nodes", "places", "others")
    kept = [c for c in leaves.columns if c not in ("tree_size", "place")]

    def check(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows, b = rows.sort_values("place"), block.iloc[0]
        proofs, folded = [], []
        for claim, (places, others) in zip(rows[claimed], block_paths(b.nodes, b.leaves, _height(b.tree_size, levels))):
            places, others = [*places, *b.places], [*others, *b.others]
            proofs.append(sha256(b"".join(others).hex().encode()).hexdigest())
            folded.append(fold(bytes.fromhex(claim), places, others).hex())
        return rows[kept].assign(proof_sha256=proofs, folded_root=folded)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name in kept)
    checked = leaves.groupBy("part", F.shiftright("place", BITS * levels)).cogroup(blocks.groupBy("_part", "_block")).applyInPandas(
        check, f"{schema}, proof_sha256 string, folded_root string")
    subroots = manifest.parts.select(F.col("name").alias("part"), F.col("digest").alias("subroot"))
    part = F.when(F.col("part") != "", F.substring("part", 2, 2 ** 31 - 1)).alias("part")
    return checked.join(subroots, "part").select(
        part, *[c for c in checked.columns if c != "part"], "subroot", F.lit(root_of(manifest)).alias("root"))
