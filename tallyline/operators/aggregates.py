"""Small grouping operators shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: Column | str, name: str = "count") -> DataFrame:
    """Rows per value of ``key`` (map-side partial counts, one shuffle on the key)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k).agg(F.count(F.lit(1)).alias(name))


def time_span(df: DataFrame, key: Column | str, ts: str) -> DataFrame:
    """Per ``key``: earliest and latest non-null ``ts`` and how many there are (NULLs when none)."""
    k = F.col(key) if isinstance(key, str) else key
    t = F.col(ts)
    return df.groupBy(k).agg(F.min(t).alias("first_ts"), F.max(t).alias("last_ts"), F.count(t).alias("visits"))
