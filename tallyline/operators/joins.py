"""Filters of a table by the values of a side list.

The lists (stop words, a league) are usually tiny. Spark broadcasts them when
their measured size allows, and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 24


def _value_side(values: DataFrame, values_col: str, col: str) -> DataFrame:
    return values.select(F.col(values_col).alias(col)).distinct()


def anti_join_values(df: DataFrame, col: str, values: DataFrame, values_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no value of ``values`` (exact, byte-wise)."""
    return df.join(_value_side(values, values_col, col), on=col, how="left_anti").select(*df.columns)


def semi_join_values(df: DataFrame, col: str, values: DataFrame, values_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals some value of ``values``."""
    return df.join(_value_side(values, values_col, col), on=col, how="left_semi").select(*df.columns)


def split_by_values(df: DataFrame, col: str, values: DataFrame, values_col: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``col`` may be among ``values``, and rows where it surely is not.

    Both columns hold integers. Neither part is shuffled, so a join of the first part moves only
    the rows that may need it. Every value sets one of a fixed number of bits, which are broadcast: at
    most 262,144 small rows. Many values only make the first part larger than it has to be.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("bigint")), F.lit(_BITS))

    def bit(name: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), (place(name) % 64).cast("int"))

    known = values.where(F.col(values_col).isNotNull())
    words = F.broadcast(
        known.groupBy(F.shiftright(place(values_col), 6).alias("__word")).agg(F.bit_or(bit(values_col)).alias("__bits"))
    )
    met = (F.shiftright(place(col), 6) == F.col("__word")) & (F.col("__bits").bitwiseAND(bit(col)) != 0) & F.col(col).isNotNull()
    return df.join(words, met, "left_semi"), df.join(words, met, "left_anti")
