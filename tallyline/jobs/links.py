"""Integer link-graph jobs over ``link_lines`` (and the ``league`` side list)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import links as plan
from tallyline.plans import neighbourhoods
from tallyline.plans.pagerank import pagerank, rank_lines
from tallyline.session import output_folder, stored
from tallyline.sources.ingest import ingest_adjacency as _ingest
from tallyline.sources.ingest import invalid_adjacency_lines as _invalid
from tallyline.sources.reports import tab_line, write_report
from tallyline.sources.strict import read_lines_to_parse
from tallyline.sources.tables import read_table


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid adjacency rows of ``link_lines``."""
    return _ingest(read_lines_to_parse(spark, data_dir, "link_lines"))


def ingest_adjacency(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed adjacency rows; optionally writes the rejected lines to ``rejects_dir``."""
    lines = read_lines_to_parse(spark, data_dir, "link_lines")
    if rejects_dir:
        _invalid(lines).write.parquet(rejects_dir)
    return _ingest(lines)


def invalid_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link lines that are not valid adjacency rows."""
    return _invalid(read_table(spark, data_dir, "link_lines"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link occurrence."""
    return plan.link_edges(adjacency(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of every page and target."""
    return plan.in_degree(adjacency(spark, data_dir))


def in_degree_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank of every page by in-degree."""
    return plan.in_degree_rank(adjacency(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and out-links of every page with a row."""
    return plan.out_degree(adjacency(spark, data_dir))


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets without a row of their own."""
    return plan.dangling_targets(adjacency(spark, data_dir))


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pages per in-degree."""
    return plan.in_degree_histogram(adjacency(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Pages with a row that nothing links to; writes them ascending, one per line."""
    orphans = stored(plan.orphan_pages(adjacency(spark, data_dir)), "orphan-pages")
    folder = output_folder(spark, report_dir, "orphan-pages-report")
    write_report(orphans, folder, line=F.col("page").cast("string"), order_by=["page"])
    return orphans


def top_popular_links(spark: SparkSession, data_dir: str, report_dir: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` most linked-to pages; writes ``page TAB in_degree`` ascending."""
    top = stored(plan.top_popular_links(adjacency(spark, data_dir), n=n), "top-popular-links")
    folder, line = output_folder(spark, report_dir, "top-popular-links-report"), tab_line("page", "in_degree")
    write_report(top, folder, line=line, order_by=["in_degree", "page"], single_file=True)
    return top


def popularity_league(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """League pages ranked by in-degree; writes ``page TAB rank`` lines."""
    ranked = plan.popularity_league(adjacency(spark, data_dir), read_table(spark, data_dir, "league"))
    ranked = stored(ranked, "popularity-league")
    folder = output_folder(spark, report_dir, "popularity-league-report")
    write_report(ranked, folder, line=tab_line("page", "rank"), order_by=["rank", "page"])
    return ranked


def approx_distinct_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct link targets."""
    return plan.approx_distinct_link_targets(adjacency(spark, data_dir))


def link_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10, beta: float = 0.85) -> DataFrame:
    """PageRank over the integer link graph."""
    return pagerank(adjacency(spark, data_dir), iterations, beta)


def pagerank_link_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """PageRank of the integer link graph as ``rank TAB page`` lines, written by rank ascending."""
    lines = stored(rank_lines(link_pagerank(spark, data_dir)), "link-ranks")
    write_report(lines, output_folder(spark, report_dir, "pagerank-link-report"), order_by=["rank", "page"])
    return lines.select("line", "page", "rank")


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of triangles of linked pages that each page belongs to."""
    return neighbourhoods.link_triangles(adjacency(spark, data_dir))


def link_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each page lies in the densely linked part of the graph."""
    return neighbourhoods.link_cores(adjacency(spark, data_dir))


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many pages lie within one to five links of each page."""
    return neighbourhoods.reachable_pages(adjacency(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pages most like each league page, by the pages that link to both."""
    return neighbourhoods.related_pages(adjacency(spark, data_dir), read_table(spark, data_dir, "league"), n)
