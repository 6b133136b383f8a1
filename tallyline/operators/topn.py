"""Top-N selection and report orderings.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task keeps
only its own best ``n`` rows and the final merge sees ``n * tasks`` rows, so a
top-N never sorts or shuffles the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, count: str, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest ``(count, key)``; the larger key wins a tie.

    Rows come back in ascending ``(count, key)`` order, the report order.
    ``n <= 0`` gives no rows; fewer than ``n`` rows are all kept.
    """
    if n <= 0:
        return df.limit(0)
    best = df.orderBy(F.col(count).desc(), F.col(key).desc()).limit(n)
    return best.orderBy(F.col(count).asc(), F.col(key).asc())
