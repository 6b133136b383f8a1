"""The analyses kept current over streams of lines.

Each function takes a stream of ``line_id, line`` rows and a :class:`StreamRun`
(the checkpoint folder holding the stream's progress and operator state, and
the folder of its result table), runs the stream over all input available
now and returns the result table. Starting again with the same folders after
new files arrive, or after a stop, continues from the saved state: no line is
lost or counted twice.

The streaming plans are the batch plans: the same ingest and aggregation
functions run on the stream, with Spark keeping the aggregation state in its
state store and emitting changed keys (update mode) that are merged into
the result table. No watermark is set, because no line may be dropped for
lateness: state is kept for every key (word, page, question, hour window),
which is bounded by the number of distinct keys, not by the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import links as link_plan
from tallyline.plans import posts as post_plan
from tallyline.plans import titles as title_plan
from tallyline.plans import visits as visit_plan
from tallyline.operators.projection import evaluate_once
from tallyline.session import output_folder
from tallyline.sources.ingest import ingest_adjacency, ingest_posts, ingest_visits, visit_fields
from tallyline.streaming.sinks import ResultTable, run_stream


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its progress/state and its result table."""

    checkpoint_dir: str
    table_dir: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None, name: str) -> StreamRun:
        """The run kept in ``folder``, or a new run under the shared checkpoint root."""
        root = output_folder(spark, folder, name).rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/table")


def word_counts(lines: DataFrame, stopwords: DataFrame, run: StreamRun) -> DataFrame:
    """Title word counts (rules of the batch word count) kept current over a stream."""
    spark = lines.sparkSession
    table = ResultTable(spark, run.table_dir, ["word"])
    run_stream(title_plan.title_count(lines, stopwords), table, run.checkpoint_dir)
    return table.read("word string, count bigint")


def in_degree(lines: DataFrame, run: StreamRun) -> DataFrame:
    """In-degree of every page and target, kept current over a stream of adjacency lines."""
    spark = lines.sparkSession
    table = ResultTable(spark, run.table_dir, ["page"])
    run_stream(link_plan.in_degree(ingest_adjacency(lines)), table, run.checkpoint_dir)
    return table.read("page bigint, in_degree bigint")


def tag_stats(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Per-tag solved statistics over a stream of post lines.

    The stream keeps one state row per question id (best question row,
    whether a question row was seen, answers so far), so answers may arrive
    before or long after their question. The per-tag figures are computed from
    that per-question table when read.
    """
    spark = lines.sparkSession
    table = ResultTable(spark, run.table_dir, ["question_id"])
    run_stream(post_plan.question_state(ingest_posts(lines)), table, run.checkpoint_dir)
    state = table.read(
        "question_id bigint, best struct<tag:string,accepted:boolean>, has_question int, answers bigint"
    )
    return post_plan.tag_answer_stats(post_plan.questions_from_state(state))


def hourly_punctuality(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Hourly punctuality figures kept current over a stream of visit lines."""
    spark = lines.sparkSession
    table = ResultTable(spark, run.table_dir, ["hour"])
    run_stream(visit_plan.hourly_punctuality(ingest_visits(lines)), table, run.checkpoint_dir)
    return table.read(
        "hour string, visits bigint, late bigint, avg_late double, early bigint, avg_early double, "
        "avg_abs_error double"
    )


def meeting_counts(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Visitor/visitee pair counts kept current over a stream of visit lines."""
    spark = lines.sparkSession
    table = ResultTable(spark, run.table_dir, ["meeting"])
    run_stream(visit_plan.meeting_counts(ingest_visits(lines)), table, run.checkpoint_dir)
    return table.read("meeting string, count bigint")


def visitor_span(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Visitor spans (12-hour appointment reading, sentinel dates) over a stream of visit lines."""
    spark = lines.sparkSession
    table = ResultTable(spark, run.table_dir, ["visitor"])
    state = visit_plan.span_state(visit_fields(lines, twelve_hour_appointment=True))
    run_stream(state, table, run.checkpoint_dir)
    stored = table.read("visitor string, first_ts timestamp_ntz, last_ts timestamp_ntz, visits bigint")
    return visit_plan.format_span(visit_plan.span_with_sentinels(stored))


def hourly_windows(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Appointments per one-hour event-time window; late lines update their old window."""
    spark = lines.sparkSession
    table = ResultTable(spark, run.table_dir, ["window_start"])
    visits = evaluate_once(ingest_visits(lines), "appointment").where(F.col("appointment").isNotNull())
    counts = visits.groupBy(F.window("appointment", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("appointments")
    )
    shaped = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "appointments"
    )
    run_stream(shaped, table, run.checkpoint_dir)
    return table.read("window_start timestamp_ntz, window_end timestamp_ntz, appointments bigint")


def dedup_lines(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Drop repeated line texts from a stream; each text's first copy is written once.

    The state store keeps the smallest ``line_id`` of every text, and a micro-batch
    emits the texts it holds. Lines must arrive in ``line_id`` order across
    micro-batches, as the file source delivers them. A text seen before then has its
    smallest id at or below the highest one written so far, and is not written again.
    """
    table = ResultTable(lines.sparkSession, run.table_dir)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        highest = table.note()
        new = batch.where(F.col("line_id") > int(highest)) if highest else batch

        def highest_written(written: DataFrame) -> str:
            top = written.agg(F.max("line_id")).first()[0]
            return (highest or "") if top is None else str(top)

        table.merge(new, epoch_id, highest_written)

    firsts = lines.groupBy("line").agg(F.min("line_id").alias("line_id"))
    writer = firsts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", run.checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read("line_id bigint, line string")
