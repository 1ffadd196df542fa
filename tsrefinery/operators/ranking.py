"""Pick one row per key under an explicit order.

``row_number() = 1`` over a key window lets Spark insert a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most one row per key: the window
behaves like a map-side combine while keeping exact NULLS FIRST / LAST semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a list of sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def top_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int = 1) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) <= k).drop(_RANK)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: any row with ``dropDuplicates``, or the first under ``order_by``."""
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return latest_per_key(df, keys, order_by)
