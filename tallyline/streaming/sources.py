"""Line tables read as streams.

A folder of Parquet line files (``line_id, line``) is read with the file
stream source: every new file becomes input of a later micro-batch, and the
source's log in the checkpoint folder records which files were consumed, so a
restarted query neither skips nor rereads a file. ``max_files_per_trigger``
bounds the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import is_folder
from tallyline.sources.tables import LINES_SCHEMA, table_path


def line_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the line files of ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one line table of a data folder (``<table>.parquet``, a file or a folder of files)."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return line_stream(spark, path, None, max_files_per_trigger)
    return line_stream(spark, data_dir, f"{table}.parquet", max_files_per_trigger)
