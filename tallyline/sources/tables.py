"""The line tables the analyses read, with their explicit schemas.

Each input is a Parquet table of raw text lines, ``line_id bigint`` (the byte
position of the line in its source file, unique and rising in file order) and
``line string`` (the line without its newline), plus two small side lists.
Reading with an explicit schema avoids schema inference and lets Catalyst
prune columns and push filters into the Parquet scan.

A data folder may hold plain text instead: ``<name>.txt``, a file or a folder of files,
stands in for a missing ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyline.functions.text import strict_integer
from tallyline.session import path_exists
from tallyline.sources.text import read_line_files

LINES_SCHEMA = StructType(
    [StructField("line_id", LongType(), False), StructField("line", StringType(), False)]
)
STOPWORDS_SCHEMA = StructType(
    [StructField("line_no", LongType(), False), StructField("word", StringType(), False)]
)
LEAGUE_SCHEMA = StructType([StructField("page", LongType(), False)])

LINE_TABLES = ("title_lines", "link_lines", "web_lines", "post_lines", "visit_lines")

SCHEMAS = {
    **{name: LINES_SCHEMA for name in LINE_TABLES},
    "stopwords": STOPWORDS_SCHEMA,
    "league": LEAGUE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the line tables (or side lists) of ``data_dir`` with its schema."""
    path = table_path(data_dir, name)
    text = f"{data_dir.rstrip('/')}/{name}.txt"
    if path_exists(spark, text) and not path_exists(spark, path):
        lines = read_line_files(spark, text)
        if name == "stopwords":
            return lines.select(F.col("line_id").alias("line_no"), F.col("line").alias("word"))
        if name == "league":
            return lines.select(strict_integer(F.col("line")).alias("page")).where("page is not null")
        return lines
    return spark.read.schema(SCHEMAS[name]).parquet(path)
