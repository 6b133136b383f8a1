"""Running maximum over a total order without a single-task window.

``max(v) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING)`` with no partition
puts every row into one task. Instead the ids are cut into buckets of fixed
width, ``bucket = id div width``:

1. the maximum of each bucket (one row per bucket);
2. the exclusive running maximum of those, in bucket order (a window over
   the small bucket table);
3. inside each bucket, a window partitioned by bucket gives the running
   maximum of the earlier rows of that bucket;
4. the answer is the larger of (2) and (3).

For line tables ``id`` is the byte position of the line in its file, so a
bucket of width ``W`` holds at most ``W`` bytes of lines: the per-task work in
step 3 is bounded by the width, not by how the lines are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 64 MiB of source text per bucket.
DEFAULT_BUCKET_WIDTH = 64 * 1024 * 1024


def preceding_max(
    df: DataFrame, order_col: str, value_col: str, out_col: str, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col`` (NULL for the first)."""
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint"))
    bucket_max = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_max.select("_bucket", F.max("_bmax").over(before).alias("_carry"))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.max(value_col).over(within))
    joined = local.join(offsets, "_bucket", "left")
    # greatest() skips NULLs, so a missing side falls back to the other
    return joined.withColumn(out_col, F.greatest("_local", "_carry")).drop("_bucket", "_local", "_carry")
