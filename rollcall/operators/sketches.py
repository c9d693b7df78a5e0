"""Approximate distinct counts from one mergeable sketch per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the hashes a sketch keeps. Up to that many distinct values the count is
#: exact; beyond, its standard error is about 0.8 %.
SKETCH_SIZE = 14


def approx_distinct_count(rows: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """Per key, the estimated number of distinct ``column`` values, in one pass over ``rows``.

    The result is a DOUBLE column ``alias`` next to the keys.
    """
    sketch = F.theta_sketch_agg(column, SKETCH_SIZE)
    return rows.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("double").alias(alias))
