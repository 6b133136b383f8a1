"""Competition rank over a whole table without a single-task window.

``rank() OVER (ORDER BY v)`` with no partition moves every row into one task.
Here the rank of a value is the number of rows with a strictly smaller value,
so only the distinct values are ordered:

1. ``groupBy(v).count()`` - one row per distinct value (partial aggregation
   absorbs hot values before the shuffle);
2. an exclusive running sum of those counts in value order;
3. a join of the value -> rank table back onto the rows.

Step 2 is a distributed prefix sum: the values are range-partitioned, each range
is summed, and the per-range offsets (one row per range) are added to a running
sum within the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import reliable_checkpoint


def _value_ranks(counts: DataFrame, value: str, parts: int) -> DataFrame:
    ranged = (
        counts.repartitionByRange(parts, value)
        .withColumn("range_id", F.spark_partition_id())
        .transform(reliable_checkpoint)  # fixes the sampled range bounds for both uses below
    )
    totals = ranged.groupBy("range_id").agg(F.sum("n").alias("total"))
    offsets = totals.select(
        "range_id",
        F.coalesce(
            F.sum("total").over(Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
    )
    within = Window.partitionBy("range_id").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(value, "range_id", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("local"))
    return local.join(F.broadcast(offsets), "range_id").select(
        value, (F.col("local") + F.col("offset")).cast("bigint").alias("rank")
    )


def competition_rank(df: DataFrame, value: str, rank_col: str = "rank", parts: int | None = None) -> DataFrame:
    """Add ``rank_col`` = number of rows of ``df`` with a strictly smaller ``value``.

    Ties share a rank and leave gaps (0, 1, 1, 3); the smallest value has rank 0.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    n_parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = _value_ranks(counts, value, n_parts)
    return df.join(ranks.withColumnRenamed("rank", rank_col), on=value, how="inner")
