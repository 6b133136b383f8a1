"""Incremental upsert of visitor spans, one release batch at a time.

Released log lines arrive in batches (one per release month). Each batch is
reduced to one partial span per visitor and merged into a stored table keyed
by visitor: new visitors are inserted, existing ones get the earlier first
visit, the later last visit and the sum of the visit counts. A visitor
without a readable appointment carries NULL spans, which never beat a real
date (``min``/``max`` skip NULLs); the sentinel dates are applied only when
the table is read.

Every batch makes a version of its own, holding the visitors it changed. A store
that is many batches behind computes all those versions in one pass: a running
minimum, maximum and sum over each visitor's batches, starting from the stored span.
The versions are committed together with the list of the batches applied so far, and
a batch on that list is never merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans.visits import format_span, span_with_sentinels, visitor_key
from tallyline.session import reliable_checkpoint
from tallyline.sources.ingest import visit_fields
from tallyline.streaming.sinks import VERSION, ResultTable

SPAN_SCHEMA = "visitor string, first_ts timestamp_ntz, last_ts timestamp_ntz, visits bigint"


class SpanStore:
    """The stored visitor-span table with its log of applied batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ResultTable(spark, path, ["visitor"])

    def spans(self) -> DataFrame:
        """Stored spans (NULL spans for visitors without appointments)."""
        return self.table.read(SPAN_SCHEMA)

    def applied(self) -> list[str]:
        """Batch ids in the order they were merged (a small list: one entry per release batch)."""
        return (self.table.note() or "").splitlines()

    def merge(self, partials: DataFrame, batch_order: list[str]) -> None:
        """Merge per-(batch, visitor) partial spans in ``batch_order``, skipping applied batches."""
        applied = self.applied()
        pending = [b for b in batch_order if b not in applied]
        if not pending:
            return
        position = F.array_position(F.lit(pending), F.col("batch"))
        new = partials.where(F.col("batch").isin(pending)).withColumn(VERSION, position + len(applied)).drop("batch")
        stored = self.spans().withColumn(VERSION, F.lit(0).cast("bigint"))
        so_far = Window.partitionBy("visitor").orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0)
        states = stored.unionByName(new).select(
            "visitor",
            F.min("first_ts").over(so_far).alias("first_ts"),
            F.max("last_ts").over(so_far).alias("last_ts"),
            F.sum("visits").over(so_far).alias("visits"),
            VERSION,
        )
        done = applied + pending
        self.table.merge(states.where(F.col(VERSION) > 0), len(done), "\n".join(done))

    def result(self) -> DataFrame:
        """The stored table as ``visitor, first_visit, last_visit, visits`` with sentinel dates."""
        return format_span(span_with_sentinels(self.spans()))


def batch_partials(lines_with_batch: DataFrame) -> DataFrame:
    """Per (batch, visitor) partial spans of lines carrying a ``batch`` column."""
    keyed = visit_fields(lines_with_batch, twelve_hour_appointment=True, keep=["batch"])
    appt = F.col("appointment12")
    return keyed.groupBy("batch", visitor_key().alias("visitor")).agg(
        F.min(appt).alias("first_ts"), F.max(appt).alias("last_ts"), F.count(appt).cast("bigint").alias("visits")
    )


def apply_new_batches(store: SpanStore, lines_with_batch: DataFrame, last_batch: str | None = None) -> None:
    """Merge the batches of ``lines_with_batch`` that ``store`` lacks, in order of their ids.

    ``last_batch`` names a batch that comes after all others. Lines of applied
    batches are filtered out before their fields are parsed.
    """
    applied = store.applied()
    new = lines_with_batch.where(~F.col("batch").isin(applied)) if applied else lines_with_batch
    # Computed once: both the list of batches and the merge read the partial spans.
    partials = batch_partials(new).transform(reliable_checkpoint)
    batches = [r.batch for r in partials.select("batch").distinct().collect()]
    store.merge(partials, sorted(batches, key=lambda b: (b == last_batch, b)))
