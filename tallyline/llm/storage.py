"""The corpus tables, and tables written between the steps of an operator.

A written table cuts the lineage: a lost executor costs the running step only,
and a costly pass over the texts is never repeated. The tables lie in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import stored
from tallyline.sources.tables import table_path

__all__ = ["corpus_table", "stored"]


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
