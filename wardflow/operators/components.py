"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardflow.operators.staging import Stager


def connected_components(edges: DataFrame, stage: Stager) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for each node but the roots.

    ``edges`` has columns a and b of one ordered type. Alternates two steps that
    hang each node's neighbours on the smallest of them, first the larger ones,
    then the smaller ones. Edges never multiply, and a component of any shape
    becomes a star after a few rounds, so neither a large component nor a node
    with very many links is gathered in one place.
    """
    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        # pairs: node, near. Everything near a node moves to the least of it.
        # Written first: adaptive execution splits a node with very many links only if the join reads both sides from shuffles.
        least = stage(pairs.groupBy("node").agg(F.min("near").alias("near_least")).select(
            F.col("node").alias("_node"), F.least("node", "near_least").alias("least")), "least")
        moved = pairs.join(least, pairs["node"] == least["_node"])
        if larger:
            return moved.where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), F.col("least").alias("near"))
        return moved.select(F.explode(F.array("near", "node")).alias("node"), F.col("least").alias("near"))

    ordered = stage(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    last = None
    while True:
        both = ordered.select(F.explode(F.array(F.struct("node", "near"), F.struct(F.col("near").alias("node"), F.col("node").alias("near")))).alias("p")).select("p.*")
        up = stage(hang(both, larger=True).distinct(), "larger")
        ordered = stage(hang(up, larger=False).where(F.col("node") != F.col("near")).distinct(), "links")
        state = tuple(ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).head())
        if state == last:
            return ordered.select("node", F.col("near").alias("root"))
        last = state
