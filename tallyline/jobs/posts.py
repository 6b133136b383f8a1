"""Q&A post jobs over ``post_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import posts as plan
from tallyline.session import new_work_folder, output_folder, stored
from tallyline.sources.ingest import ingest_posts as _ingest
from tallyline.sources.ingest import invalid_post_lines as _invalid
from tallyline.sources.reports import write_report
from tallyline.sources.strict import read_lines_to_parse
from tallyline.sources.tables import read_table


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid post rows of ``post_lines``."""
    return _ingest(read_lines_to_parse(spark, data_dir, "post_lines"))


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.question_answers(posts(spark, data_dir))


def ingest_posts(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed post rows; optionally writes the rejected lines to ``rejects_dir``."""
    lines = read_lines_to_parse(spark, data_dir, "post_lines")
    if rejects_dir:
        _invalid(lines).write.parquet(rejects_dir)
    return _ingest(lines)


def invalid_post_lines(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Post lines that cannot be read as posts, written to ``rejects_dir`` for review."""
    folder = output_folder(spark, rejects_dir, "invalid-post-lines")
    rejected = _invalid(read_table(spark, data_dir, "post_lines"))
    rejected.write.parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question id with tag, accepted flag and answer count."""
    return _questions(spark, data_dir).drop("has_question")


def tag_answer_stats(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per-tag solved/unsolved statistics; writes the report, solved descending."""
    stats = stored(plan.tag_answer_stats(_questions(spark, data_dir)), "tag-answer-stats")
    folder = output_folder(spark, report_dir, "tag-answer-stats-report")
    write_report(plan.tag_stats_lines(stats), folder, order_by=[F.col("solved").desc(), "tag"], single_file=True)
    return stats


def tag_answer_stats_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag statistics where acceptance alone means solved and empty means are NULL."""
    return plan.tag_answer_stats(_questions(spark, data_dir), corrected=True)


def tag_stats_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The per-tag statistics as formatted report lines, written and returned solved descending then tag."""
    stats = tag_answer_stats(spark, data_dir, report_dir)
    return plan.tag_stats_lines(plan.order_by_solved(stats)).select("line")


def tag_stats_report_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-tag report as text to a new folder and read it back as the tag and its four figures."""
    folder = new_work_folder(spark, "tag-stats-report")
    tag_answer_stats(spark, data_dir, folder)
    return plan.parse_tag_stats(spark.read.option("lineSep", "\n").text(folder))


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions without any answer."""
    return plan.unanswered_questions(_questions(spark, data_dir))


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers whose question is missing, per missing question id."""
    return plan.orphan_answers(_questions(spark, data_dir))


def answer_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of questions per answer count."""
    return plan.answer_count_histogram(_questions(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tags with the most questions."""
    return plan.top_tags(_questions(spark, data_dir), n=10)


def duplicate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question ids that occur on several question rows."""
    return plan.duplicate_questions(posts(spark, data_dir))


def accepted_answer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the answer each question names as accepted exists and is its own."""
    return plan.accepted_answer_check(posts(spark, data_dir))
