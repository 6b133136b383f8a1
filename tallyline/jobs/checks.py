"""Checks of the line tables before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.links import INVALID_ADJACENCY_LINES_SQL
from tallyline.plans.posts import INVALID_POST_LINES_SQL
from tallyline.sources.ingest import load_check
from tallyline.sources.tables import read_table


def strict_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, bad lines and the first bad line of the link and post tables."""
    links, posts = (load_check(read_table(spark, data_dir, name), name) for name in ("link_lines", "post_lines"))
    return links.unionByName(posts)


def _check_sql(source: str, invalid_sql: str) -> str:
    return f"""
select '{source}' as source, (select count(*) from {source}) as lines, count(*) as bad_lines,
       min(line_id) as first_bad_id, arg_min(line, line_id) as first_bad_line
from ({invalid_sql}) bad
"""


# Reference SQL (DuckDB), used by the tests.
STRICT_LOAD_CHECK_SQL = (
    f"{_check_sql('link_lines', INVALID_ADJACENCY_LINES_SQL)} union all {_check_sql('post_lines', INVALID_POST_LINES_SQL)}"
)
