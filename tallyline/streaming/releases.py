"""Loading releases of the visitor log into a clean visits table, with every line accounted for.

A release is a calendar month of release dates; lines without such a date form one
more. Equal lines have equal release dates, so each release is checked for repeated
lines on its own. A load writes its lines to a folder of its own and then records its
releases together with that folder. Only recorded folders count: a load that stopped
half way is simply done again, and a recorded release is never loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.projection import evaluate_once
from tallyline.plans.visits import release_month
from tallyline.sources.ingest import visit_fields
from tallyline.streaming.sinks import ResultTable

VISIT_SCHEMA = (
    "line_id bigint, visitor_last string, visitor_first string, visitor_mid string, arrival timestamp_ntz, "
    "appointment timestamp_ntz, visitee_last string, visitee_first string, raw string"
)
LINES_PER_TASK = 25_000


class VisitArchive:
    """The visits table under ``path``, the rejected lines, and the record of releases."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.record = ResultTable(spark, f"{self.path}/releases", ["release"])

    def _recorded(self) -> DataFrame:
        return self.record.read("release string, lines bigint, repeated bigint, rejected bigint, loaded bigint, load string")

    def releases(self) -> DataFrame:
        """``release, lines, repeated, rejected, loaded``: what became of the lines of each release."""
        return self._recorded().drop("load")

    def _read(self, fate: str, schema: str) -> DataFrame:
        loads = [r.load for r in self._recorded().where(F.col(fate) > 0).select("load").distinct().collect()]  # one per load
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{load}/fate={fate}" for load in loads])

    def visits(self) -> DataFrame:
        """The loaded visits, typed as by the ingest of visits."""
        return self._read("loaded", VISIT_SCHEMA)

    def rejected(self) -> DataFrame:
        """Lines whose arrival or appointment cannot be read: ``line_id, line``."""
        return self._read("rejected", "line_id bigint, raw string").withColumnRenamed("raw", "line")

    def load(self, lines: DataFrame) -> None:
        """Load the releases in ``lines`` that are not recorded yet. Lines added to a recorded release are passed over."""
        dated = release_month(lines).withColumn("release", F.coalesce("batch", F.lit(""))).drop("batch")
        new = dated.join(self._recorded().select("release"), "release", "left_anti")
        # The parts follow the number of lines, so that a larger log gives more tasks and not larger ones.
        dealt = new.repartition(1 + new.count() // LINES_PER_TASK, "release", "line")
        firsts = dealt.groupBy("release", "line").agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies"))
        parsed = evaluate_once(visit_fields(firsts, keep=["release", "copies"]))
        readable = F.col("arrival").isNotNull() & F.col("appointment").isNotNull()
        fated = parsed.withColumn("fate", F.when(readable, "loaded").otherwise("rejected"))
        load = f"load-{uuid.uuid4().hex}"
        fated.write.partitionBy("fate").parquet(f"{self.path}/{load}")
        written = self.spark.read.schema(fated.schema).parquet(f"{self.path}/{load}")
        counts = written.groupBy("release").agg(
            F.sum("copies").alias("lines"), F.sum(F.col("copies") - 1).alias("repeated"),
            F.count_if(F.col("fate") == "rejected").alias("rejected"), F.count_if(F.col("fate") == "loaded").alias("loaded"),
        )
        if not written.isEmpty():
            self.record.merge(counts.withColumn("load", F.lit(load)), (self.record.version() or 0) + 1)
