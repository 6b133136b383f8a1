"""Runs that tolerate no bad lines.

Jobs on links and posts drop the lines they cannot read. With the session setting
``tallyline.badLines`` at ``fail`` they look for such a line first, and stop before
they write anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.ingest import load_check
from tallyline.sources.tables import read_table

BAD_LINES = "tallyline.badLines"


class BadLineError(ValueError):
    """A line that cannot be read, in a run that tolerates none."""


def read_lines_to_parse(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Line table ``name``, after :func:`stop_at_bad_lines`."""
    lines = read_table(spark, data_dir, name)
    stop_at_bad_lines(lines, name)
    return lines


def stop_at_bad_lines(lines: DataFrame, name: str) -> None:
    """Raise :class:`BadLineError` for the first bad line of table ``name`` when the session asks for it."""
    spark = lines.sparkSession
    if spark.conf.get(BAD_LINES, "drop") == "fail":
        found = load_check(lines, name).first()
        if found.bad_lines:
            raise BadLineError(f"{name}: line_id {found.first_bad_id} cannot be read: {found.first_bad_line!r}")
