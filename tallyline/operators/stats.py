"""Summary statistics of a (small) set of counts, as ``stat, value`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_NAMES = ("Mean", "Sum", "Minimum", "Maximum", "Variance")


def _unpivot(aggregated: DataFrame, value_type: str) -> DataFrame:
    pairs = ", ".join(f"{i}, '{name}', cast(`{name}` as {value_type})" for i, name in enumerate(STAT_NAMES))
    return (
        aggregated.selectExpr(f"stack({len(STAT_NAMES)}, {pairs}) as (ord, stat, value)")
        .orderBy("ord")
        .select("stat", "value")
    )


def integer_stats(df: DataFrame, col: str, n: int) -> DataFrame:
    """Integer Mean, Sum, Minimum, Maximum and Variance of ``col``, dividing by ``n``.

    ``Mean = sum div n`` (truncating) and ``Variance = sum((c - Mean)^2) div n``
    with the truncated mean, where the divisor is the parameter ``n`` even when
    fewer rows exist. The variance is taken in one pass as
    ``(sum(c*c) - 2*Mean*sum + k*Mean*Mean) div n``, in exact 38-digit decimal
    arithmetic so that squares of large counts cannot overflow 64 bits before
    the division. No rows when ``df`` is empty.
    """
    c = F.col(col).cast("bigint")
    wide = c.cast("decimal(38,0)")
    agg = df.agg(
        F.count(c).alias("k"),
        F.sum(c).alias("Sum"),
        F.min(c).alias("Minimum"),
        F.max(c).alias("Maximum"),
        F.sum(wide * wide).alias("sum_sq"),
    ).where(F.col("k") > 0)
    mean = F.expr(f"`Sum` div {int(n)}")
    agg = agg.withColumn("Mean", mean).withColumn(
        "Variance",
        F.expr(
            "(sum_sq - 2 * cast(Mean as decimal(38,0)) * cast(`Sum` as decimal(38,0))"
            f" + cast(k as decimal(38,0)) * cast(Mean as decimal(38,0)) * cast(Mean as decimal(38,0))) div {int(n)}"
        ),
    )
    return _unpivot(agg, "bigint")


def real_stats(df: DataFrame, col: str) -> DataFrame:
    """Exact real Mean, Sum, Minimum, Maximum and population Variance over the rows present."""
    c = F.col(col).cast("double")
    agg = df.agg(
        F.count(c).alias("k"),
        F.avg(c).alias("Mean"),
        F.sum(c).alias("Sum"),
        F.min(c).alias("Minimum"),
        F.max(c).alias("Maximum"),
        F.var_pop(c).alias("Variance"),
    ).where(F.col("k") > 0)
    return _unpivot(agg, "double")
