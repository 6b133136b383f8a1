"""Plain-text readers: line files, ``key TAB value`` reports and side lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, as column ``text``."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """A text file, or a folder of them read as one text in the order of their names, as a line table.

    Columns ``line_id`` (bytes of text before the line, line ends included) and
    ``line``. A line ends at CR LF, at CR or at LF, and is kept whole in one file. Lines
    are numbered inside each split of a file; the splits then only need their sums. A
    byte order mark at the start of a file is dropped and not counted.
    """
    # Records end at LF; a CR inside one ends a line too, and one at its end belongs to CR LF.
    records = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("record"),
        F.split("value", "\r", -1).alias("lines"),
    )
    lines = records.select("file", "file_bytes", "split", "record", F.size("lines").alias("n"), F.posexplode("lines").alias("i", "line"))
    size = F.octet_length("line").cast("bigint") + 1
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "file_bytes", "split").agg(F.sum(size).alias("bytes"))
    files = splits.select("file", "file_bytes").distinct().select(
        "file", F.coalesce(F.sum("file_bytes").over(before("file")), F.lit(0)).alias("file_start")
    )
    starts = splits.join(files, "file").select(
        "file",
        "split",
        (F.col("file_start") + F.coalesce(F.sum("bytes").over(before("split").partitionBy("file")), F.lit(0))).alias("start"),
    )
    in_split = F.coalesce(F.sum(size).over(before("record", "i").partitionBy("file", "split")), F.lit(0))
    placed = lines.withColumn("in_split", in_split).join(starts, ["file", "split"])
    ends_in_crlf = (F.col("n") > 1) & (F.col("i") == F.col("n") - 1) & (F.col("line") == "")
    return placed.where(~ends_in_crlf).select((F.col("start") + F.col("in_split")).alias("line_id"), "line")


def split_key_value(lines: DataFrame, col: str = "text") -> DataFrame:
    """Split each line at its first tab: ``key`` before it, ``value`` after (``''`` without a tab)."""
    parts = F.split(F.col(col), "\t", 2)
    return lines.select(
        F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value")
    )


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Reload a ``key TAB value`` report written by :func:`tallyline.sources.reports.write_report`."""
    return split_key_value(read_lines(spark, path))


def read_list(spark: SparkSession, path: str, dtype: str = "string", name: str = "value") -> DataFrame:
    """Load a one-item-per-line side list as a single column of ``dtype``.

    Items are kept exactly as written (no trimming or case folding); for a
    numeric ``dtype`` lines that are not numbers are dropped.
    """
    value = F.col("text") if dtype == "string" else F.col("text").try_cast(dtype)
    return read_lines(spark, path).select(value.alias(name)).where(F.col(name).isNotNull())
