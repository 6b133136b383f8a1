"""Sources and sinks: table readers, text readers, line ingest and report writers."""

from tallyline.sources.ingest import (
    ingest_adjacency,
    ingest_posts,
    ingest_visits,
    ingest_web_graph,
    invalid_adjacency_lines,
    invalid_post_lines,
    invalid_visit_lines,
)
from tallyline.sources.reports import tab_line, write_report
from tallyline.sources.tables import read_table, table_path
from tallyline.sources.text import read_key_values, read_lines, read_list, split_key_value

__all__ = [
    "ingest_adjacency",
    "ingest_posts",
    "ingest_visits",
    "invalid_adjacency_lines",
    "invalid_post_lines",
    "invalid_visit_lines",
    "read_key_values",
    "read_lines",
    "read_list",
    "read_table",
    "split_key_value",
    "tab_line",
    "table_path",
    "write_report",
]
