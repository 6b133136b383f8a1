"""Streaming jobs: each reads one line table of a data folder as a stream, runs to the end
of the available input, and returns the result table.

``run_dir`` keeps the stream's progress, state and result table. A job given the same
folder again reads only the files that are new since then; without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.visits import release_month
from tallyline.session import output_folder
from tallyline.sources.strict import stop_at_bad_lines
from tallyline.sources.tables import read_table
from tallyline.streaming import analyses
from tallyline.streaming.analyses import StreamRun
from tallyline.streaming.releases import VisitArchive
from tallyline.streaming.series import visit_series as _visit_series
from tallyline.streaming.sources import table_stream
from tallyline.streaming.upsert import SpanStore, apply_new_batches


def streaming_word_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Title word counts maintained over ``title_lines`` read as a stream."""
    run = StreamRun.at(spark, run_dir, "word-counts")
    return analyses.word_counts(
        table_stream(spark, data_dir, "title_lines"), read_table(spark, data_dir, "stopwords"), run
    )


def streaming_in_degree(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """In-degrees maintained over ``link_lines`` read as a stream."""
    stop_at_bad_lines(read_table(spark, data_dir, "link_lines"), "link_lines")
    return analyses.in_degree(table_stream(spark, data_dir, "link_lines"), StreamRun.at(spark, run_dir, "in-degree"))


def streaming_tag_stats(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-tag solved statistics maintained over ``post_lines`` read as a stream."""
    stop_at_bad_lines(read_table(spark, data_dir, "post_lines"), "post_lines")
    return analyses.tag_stats(table_stream(spark, data_dir, "post_lines"), StreamRun.at(spark, run_dir, "tag-stats"))


def streaming_hourly_punctuality(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly punctuality maintained over ``visit_lines`` read as a stream."""
    run = StreamRun.at(spark, run_dir, "hourly-punctuality")
    return analyses.hourly_punctuality(table_stream(spark, data_dir, "visit_lines"), run)


def streaming_meeting_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Meeting counts maintained over ``visit_lines`` read as a stream."""
    run = StreamRun.at(spark, run_dir, "meeting-counts")
    return analyses.meeting_counts(table_stream(spark, data_dir, "visit_lines"), run)


def streaming_visitor_span(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Visitor spans maintained over ``visit_lines`` read as a stream."""
    run = StreamRun.at(spark, run_dir, "visitor-span")
    return analyses.visitor_span(table_stream(spark, data_dir, "visit_lines"), run)


def hourly_visit_windows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Appointments per hour window maintained over ``visit_lines`` read as a stream."""
    run = StreamRun.at(spark, run_dir, "hourly-windows")
    return analyses.hourly_windows(table_stream(spark, data_dir, "visit_lines"), run)


def visit_stream_dedup(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """First copies of the distinct ``visit_lines`` texts, deduplicated in the stream."""
    run = StreamRun.at(spark, run_dir, "visit-dedup")
    return analyses.dedup_lines(table_stream(spark, data_dir, "visit_lines"), run)


UNDATED_BATCH = "undated"


def visitor_span_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Visitor spans built by merging monthly release batches of ``visit_lines`` into a stored table.

    Lines are batched by the month of their release date (field 27); lines
    without a valid release date form one last batch. Batches are merged in
    month order into the store at ``store_dir`` (a fresh folder by default). A
    rerun with the same store reads only the lines of batches not merged yet.
    """
    store = SpanStore(spark, output_folder(spark, store_dir, "visitor-span-store"))
    lines = release_month(read_table(spark, data_dir, "visit_lines"))
    apply_new_batches(store, lines.withColumn("batch", F.coalesce("batch", F.lit(UNDATED_BATCH))), UNDATED_BATCH)
    return store.result()


def visit_series(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs of visits with gaps under 30 days, maintained over ``visit_lines`` read as a stream."""
    return _visit_series(table_stream(spark, data_dir, "visit_lines"), StreamRun.at(spark, run_dir, "visit-series"))


def visit_release_load(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Load the new releases of ``visit_lines`` into a visits table and say what became of every line.

    With the ``archive_dir`` of an earlier run, releases loaded then are left as they are.
    """
    archive = VisitArchive(spark, output_folder(spark, archive_dir, "visit-archive"))
    archive.load(read_table(spark, data_dir, "visit_lines"))
    return archive.releases()
