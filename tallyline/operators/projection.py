"""Keep costly per-row values computed once when later filters use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` restricted to ``cols`` (all columns by default), with their values fixed per row.

    Catalyst pushes a filter below the projection that defines the columns it
    tests and substitutes the defining expressions, so a filter on a costly
    derived column (a leniently parsed time) would evaluate that expression
    once more for every reference. Passing the row through a one-element
    ``inline`` (a ``Generate`` node, which filters on its output cannot cross)
    keeps each value computed once, in the same stage and without a shuffle.
    """
    names = list(cols) or df.columns
    return df.select(F.inline(F.array(F.struct(*names))))
