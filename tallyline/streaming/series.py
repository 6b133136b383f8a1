"""Series of visits, kept current over a stream of visit lines.

A series is a run of one visitor's appointments with gaps under 30 days. A late line
may start one, extend one or join two. The series found so far are therefore merged
with those of each micro-batch as session windows, each as long as its series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.projection import evaluate_once
from tallyline.plans.visits import visitor_key
from tallyline.sources.ingest import ingest_visits
from tallyline.streaming.analyses import StreamRun
from tallyline.streaming.sinks import ResultTable

GAP_MINUTES = 30 * 24 * 60
_SERIES = "first_visit timestamp_ntz, last_visit timestamp_ntz, visits bigint"


def merge_series(parts: DataFrame) -> DataFrame:
    """Join the series of a visitor that are less than the gap apart: ``visitor, first_visit, last_visit, visits, new``.

    Appointments are whole minutes, so a window that ends half a minute short of
    the gap leaves a series that starts exactly one gap later on its own.
    """
    length = F.timestamp_diff("SECOND", F.col("first_visit"), F.col("last_visit")) + (GAP_MINUTES * 60 - 30)
    window = F.session_window("first_visit", F.concat(length.cast("string"), F.lit(" seconds")))
    return parts.groupBy("visitor", window).agg(
        F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"),
        F.sum("visits").alias("visits"), F.max("new").alias("new"),
    )


def visit_series(lines: DataFrame, run: StreamRun) -> DataFrame:
    """``visitor, first_visit, last_visit, visits``: one row per series, whatever the order and size of the batches.

    The result table holds the list of series of each visitor; a micro-batch rewrites
    those of its visitors only. One that is replayed after a stop changes nothing.
    """
    table = ResultTable(lines.sparkSession, run.table_dir, ["visitor"])
    schema = f"visitor string, series array<struct<{_SERIES.replace(' ', ':').replace(',:', ',')}>>"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        visits = evaluate_once(ingest_visits(batch).select(visitor_key().alias("visitor"), "appointment"))
        at = F.col("appointment")
        minutes = visits.where(at.isNotNull()).groupBy("visitor", "appointment").agg(F.count(F.lit(1)).alias("visits"))
        new = minutes.select("visitor", at.alias("first_visit"), at.alias("last_visit"), "visits", F.lit(True).alias("new"))
        known = table.read(schema).select("visitor", F.inline("series")).withColumn("new", F.lit(False))
        merged = merge_series(known.unionByName(new)).groupBy("visitor").agg(
            F.sort_array(F.collect_list(F.struct("first_visit", "last_visit", "visits"))).alias("series"),
            F.max("new").alias("new"),
        )
        table.merge(merged.where("new").drop("new"), epoch_id)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", run.checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read(schema).select("visitor", F.inline("series"))
