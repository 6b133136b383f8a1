"""Report sinks: text lines such as ``key TAB value``, written in report order.

Reports use Spark's text writer rather than CSV, because the CSV writer
quotes empty keys and embedded quotes. An ordered report is written with a
range-partitioned ``orderBy``, so part files are in key order and no single
task has to hold the whole report; a small report (top-N, per-hour) can ask
for one file instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_line(*cols: Column | str) -> Column:
    """Join columns with tabs; NULL parts print as ''."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)


def write_report(
    df: DataFrame,
    path: str,
    line: Column | str = "line",
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Write ``df`` as text lines to the new folder ``path``.

    ``line`` is the column (or expression) holding each report line and
    ``order_by`` the report order. With ``single_file`` the lines go to one
    part file, which is meant for reports bounded in size (top-N, per hour).
    """
    line_col = F.col(line) if isinstance(line, str) else line
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if single_file:
        df = df.repartition(1)
        if keys:
            df = df.sortWithinPartitions(*keys)
    elif keys:
        df = df.orderBy(*keys)
    df.select(line_col.alias("value")).write.mode("errorifexists").text(path)
