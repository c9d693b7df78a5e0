"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.runtime import stored


def _tangled(edges: DataFrame) -> bool:
    """Whether a node hangs on two others, or on one that hangs itself."""
    twice = edges.groupBy("a").count().where("count > 1").select("a")
    hung = edges.select(F.col("b").alias("a")).distinct().join(edges.hint("merge"), "a", "left_semi")
    return bool(twice.unionByName(hung).take(1))


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Columns ``u``, ``v``: adds ``m``, the smallest of ``u`` and its neighbours ``v``."""
    smallest = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return pairs.join(smallest.hint("merge"), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``edges``.

    ``edges`` has two columns of node ids; direction, repeats, loops and nulls do not
    matter. Each pass hangs the larger neighbours of every node, then the smaller ones,
    on the smallest (large-star and small-star). A node with very many neighbours is only
    ever a key of a pre-aggregated minimum and of a join, never a group in one task. The
    number of passes grows with the logarithm of the longest path. Every pass joins by
    shuffles, since broadcasts would send the edges through the driver again and again.
    """
    a, b = edges.columns
    current = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct(),
        "components",
    )
    while _tangled(current):
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            current.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        hung = small.select(F.col("u").alias("a"), F.col("m").alias("b")).unionByName(
            small.select(F.col("v").alias("a"), F.col("m").alias("b"))
        )
        current = stored(hung.where("a > b").distinct(), "components")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
