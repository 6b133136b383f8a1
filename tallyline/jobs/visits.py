"""Visitor-log jobs over ``visit_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.stats import integer_stats
from tallyline.plans import aliases, occupancy
from tallyline.plans import visits as plan
from tallyline.session import output_folder, stored
from tallyline.sources.ingest import ingest_visits as _ingest
from tallyline.sources.ingest import invalid_visit_lines as _invalid
from tallyline.sources.ingest import visit_fields
from tallyline.sources.reports import tab_line, write_report
from tallyline.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_lines")


def visits(spark: SparkSession, data_dir: str, twelve_hour: bool = False) -> DataFrame:
    """Every visit line as a typed row (with ``appointment12`` when ``twelve_hour``)."""
    return visit_fields(_lines(spark, data_dir), twelve_hour_appointment=twelve_hour)


def ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed visits table, one row per line."""
    return _ingest(_lines(spark, data_dir))


def invalid_visit_lines(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Lines lacking a readable arrival or appointment, written to ``rejects_dir`` for review."""
    folder = output_folder(spark, rejects_dir, "invalid-visit-lines")
    rejected = _invalid(_lines(spark, data_dir))
    rejected.write.parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


def sample_visits(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, report_dir: str | None = None
) -> DataFrame:
    """An unseeded Bernoulli sample of the valid visits; writes the kept lines as text."""
    # stored, so that the written lines and the returned rows are the same draw
    sample = stored(plan.sample_visits(visits(spark, data_dir), fraction), "visit-sample")
    write_report(sample, output_folder(spark, report_dir, "visit-sample-report"))
    return sample


def keyed_visit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible hash-keyed 10% sample of valid visits (seed 42)."""
    return plan.keyed_visit_sample(visits(spark, data_dir), fraction=0.1, seed=42)


def arrival_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from arrival to appointment, with the appointment hour."""
    return plan.arrival_offsets(visits(spark, data_dir))


def hourly_punctuality(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Punctuality by appointment hour; writes the report ordered by hour."""
    summary = stored(plan.hourly_punctuality(visits(spark, data_dir)), "hourly-punctuality")
    folder = output_folder(spark, report_dir, "hourly-punctuality-report")
    write_report(plan.punctuality_lines(summary), folder, order_by=["hour"], single_file=True)
    return summary


def punctuality_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The hourly punctuality figures as formatted lines, written and returned by hour."""
    summary = hourly_punctuality(spark, data_dir, report_dir)
    return plan.punctuality_lines(summary).orderBy("hour").select("line")


def visitee_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per visitee."""
    return plan.visitee_punctuality(visits(spark, data_dir))


def _reported_spans(spark: SparkSession, data_dir: str, report_dir: str | None) -> DataFrame:
    state = plan.span_state(visits(spark, data_dir, twelve_hour=True))
    spans = stored(plan.span_with_sentinels(state), "visitor-spans")
    write_report(plan.visitor_span_lines(spans), output_folder(spark, report_dir, "visitor-span-report"), order_by=["visitor"])
    return spans


def visitor_span(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """First/last appointment and count per visitor; writes the 12-hour report."""
    return plan.format_span(_reported_spans(spark, data_dir, report_dir))


def visitor_span_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last appointment on the 24-hour clock, NULL when a visitor has none."""
    return plan.visitor_span_corrected(visits(spark, data_dir))


def visitor_span_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Visitor spans as report lines with twelve-hour dates, written and returned by visitor."""
    return plan.visitor_span_lines(_reported_spans(spark, data_dir, report_dir)).orderBy("visitor").select("line")


def meeting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per visitor/visitee pair."""
    return plan.meeting_counts(visits(spark, data_dir))


def top_meetings(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The ten most frequent pairs; writes ``meeting TAB count`` ascending."""
    top = stored(plan.top_meetings(visits(spark, data_dir), n=10), "top-meetings")
    folder, line = output_folder(spark, report_dir, "top-meetings-report"), tab_line("meeting", "count")
    write_report(top, folder, line=line, order_by=["count", "meeting"], single_file=True)
    return top


def meeting_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer statistics of the ten largest meeting counts."""
    return integer_stats(plan.top_meetings(visits(spark, data_dir), n=10), "count", 10)


def top_visitees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visitees with the most lines."""
    return plan.top_visitees(visits(spark, data_dir), n=10)


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visitors with the most readable appointments."""
    return plan.top_visitors(visits(spark, data_dir, twelve_hour=True), n=10)


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments and arrivals per appointment date."""
    return plan.daily_visits(visits(spark, data_dir))


def visit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts that occur more than once."""
    return plan.visit_duplicates(_lines(spark, data_dir))


def approx_distinct_visitors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per appointment hour."""
    return plan.approx_distinct_visitors_by_hour(visits(spark, data_dir))


def approx_offset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of offsets per hour."""
    return plan.approx_offset_quantiles(visits(spark, data_dir))


def late_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines more than thirty days behind the newest appointment seen before them."""
    return plan.late_visit_lines(visits(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by the month they were first seen in and the months they came back in."""
    return plan.visitor_retention(visits(spark, data_dir))


def building_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visitors inside the building at one minute, for each day."""
    return occupancy.building_occupancy(_lines(spark, data_dir))


def visitor_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a visitor's name with the person it belongs to."""
    return aliases.visitor_aliases(visits(spark, data_dir))


def visitors_in_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many visitors any two months have in common."""
    return plan.visitors_in_common(visits(spark, data_dir))


def visits_per_visitee_sample(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The same number of random visits for every visitee."""
    return plan.visits_per_visitee_sample(visits(spark, data_dir), k)
