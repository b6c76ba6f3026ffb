"""Graph jobs: identity stitching and page ranking, as iterative DataFrame jobs.

Both iterate joins and aggregations until a fixed point and cut the lineage
after every round with ``checkpoint()`` (written to the cluster's shared
checkpoint folder), so a lost executor recomputes at most one round.  Only
one number per round (how much changed) comes back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identity_edges(landed: DataFrame) -> DataFrame:
    """Distinct (client, member) pairs seen on one row."""
    return (landed.select(F.col("user_pseudo_id").alias("client"), F.col("user_id").alias("member"))
            .filter(F.col("client").isNotNull() & F.col("member").isNotNull()).distinct())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: every node of an edge and the least node it is linked to by any chain.

    Each round links every node's greater neighbours to its least one, then
    its lesser neighbours likewise, until only stars are left.  Rounds grow
    with the logarithm of the longest chain, and edges never become more.
    """
    def linked(edges: DataFrame, both_ways: bool) -> DataFrame:
        """Per node, its neighbours on one side linked to the least neighbour."""
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        near = edges.union(turned) if both_ways else edges
        least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = near.join(least, "a")
        if both_ways:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return out.where("a != b").distinct()

    def stats(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every edge points from its greater node to its lesser one.
    stars = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a != b").distinct().checkpoint())
    before, now = None, stats(stars)
    while now != before:
        stars = linked(linked(stars, True), False).checkpoint()
        before, now = now, stats(stars)
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def identity_stitching(landed: DataFrame) -> DataFrame:
    """Link clients sharing a signed-in member, across any chain, into one person.

    The person key is the least member id among the connected clients' members.
    """
    edges = identity_edges(landed).checkpoint()
    node = lambda kind: F.concat(F.lit(kind[0]), F.col(kind))
    found = connected_components(edges.select(node("client").alias("a"), node("member").alias("b")))
    client = found.select(F.expr("substring(node, 2)").alias("client"), "component").where("node like 'c%'")
    people = (edges.join(client, "client").groupBy("component")
              .agg(F.min("member").alias("label"), F.count_distinct("client").alias("clients"),
                   F.count_distinct("member").alias("members")))
    return client.join(people, "component").select(
        F.col("client").alias("user_pseudo_id"), F.col("label").alias("person_key"), "clients", "members")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread over all nodes.

    Iterates until no rank changes by more than ``tol`` of itself; damping makes
    every round's change smaller.  The ranks sum to 1.  Returns ``(node, rank)``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))) \
        .distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")) \
        .checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, ranks["node"] == contrib["dst"], "left").select(
            "node", "has_out", F.col("rank").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        ).checkpoint()
        stats = new.agg(F.max(F.abs(F.col("rank") / F.col("old") - 1)).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("node", "rank")


def navigation_pagerank(transitions: DataFrame, **kwargs) -> DataFrame:
    """PageRank of pages over the referrer-to-page graph weighted by transitions."""
    return pagerank(transitions, "referrer", "page", "transitions", **kwargs).select(
        F.col("node").alias("page"), "rank")
