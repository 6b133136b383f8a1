"""Restartable result tables for streaming and incremental jobs.

A :class:`ResultTable` keeps the rows that each micro-batch changed in a Parquet
folder of its own, and a reader takes the newest row of every key. What a
micro-batch writes therefore follows the keys it touched, not the size of the
table. Once the changes outweigh the last full copy, both are merged into a new one, so
copies become rarer as the table grows.

A folder counts only once its ``_COMMITTED`` marker exists, and no folder is ever
written twice: a failed attempt leaves a folder that readers pass over. A micro-batch
replayed after a failure finds its version committed and changes nothing. Folders
older than the newest full copy are no longer read and may be deleted by the owner of
the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.session import folder_size, list_folder, make_marker, path_exists, read_marker

COMMIT_MARKER = "_COMMITTED"
VERSION = "_version"


class ResultTable:
    """A table under ``path`` whose rows are replaced by key; without ``keys`` rows are only added."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _live(self) -> list[tuple[int, str]]:
        """Version and folder of the newest full copy and of all changes after it, in order."""
        live: dict[int, str] = {}
        named = [(name.split("-")[1], name.startswith("full-"), name) for name in list_folder(self.spark, self.path)]
        for version, full, name in sorted(named, reverse=True):
            folder = f"{self.path}/{name}"
            if int(version) not in live and path_exists(self.spark, f"{folder}/{COMMIT_MARKER}"):
                live[int(version)] = folder
                if full:
                    break
        return sorted(live.items())

    def version(self) -> int | None:
        """The newest committed version, or None before the first one."""
        live = self._live()
        return live[-1][0] if live else None

    def note(self) -> str | None:
        """The note committed with the newest version, or None before the first one."""
        live = self._live()
        return read_marker(self.spark, f"{live[-1][1]}/{COMMIT_MARKER}") if live else None

    def read(self, schema: str) -> DataFrame:
        """The current rows, with the columns of ``schema``."""
        live = self._live()
        if not live:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, {VERSION} bigint").parquet(*[folder for _, folder in live])
        columns = [c for c in rows.columns if c != VERSION]
        if not self.keys:
            return rows.select(*columns)
        values = [c for c in columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), VERSION).alias("_row"))
        return newest.select(*[c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in columns])

    def merge(self, updates: DataFrame, version: int, note: str | Callable[[DataFrame], str] = "") -> None:
        """Commit the changed rows ``updates`` as ``version``, unless that is committed already.

        ``updates`` may carry its own ``_version`` column when it holds several states
        of a key. ``note`` is kept with the version; a function gets the written rows.
        """
        newest = self.version()
        if newest is not None and version <= newest:
            return
        if VERSION not in updates.columns:
            updates = updates.withColumn(VERSION, F.lit(version).cast("bigint"))
        written = self._commit("changes", updates, version, note)
        live = [folder for _, folder in self._live()]
        sizes = [folder_size(self.spark, folder) for folder in live]
        if self.keys and sum(sizes[1:]) > sizes[0]:
            columns = written.drop(VERSION)
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
            full = self.read(schema).withColumn(VERSION, F.lit(version).cast("bigint"))
            self._commit("full", full, version, self.note() or "")

    def _commit(self, kind: str, rows: DataFrame, version: int, note: str | Callable[[DataFrame], str]) -> DataFrame:
        folder = f"{self.path}/{kind}-{version:020d}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder)
        make_marker(self.spark, f"{folder}/{COMMIT_MARKER}", note(written) if callable(note) else note)
        return written


def start_stream(
    stream: DataFrame,
    table: ResultTable,
    checkpoint_dir: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream``, merging the rows each micro-batch changes into ``table``; returns the running query.

    With ``processing_time`` (for example ``"1 minute"``) the query keeps
    running and picks up new input on that interval; without it, it processes
    the input available now and stops. Progress and operator state live in
    ``checkpoint_dir``; starting again with the same folder resumes after the
    last committed micro-batch.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(table.merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_stream(stream: DataFrame, table: ResultTable, checkpoint_dir: str) -> None:
    """Run ``stream`` over all input available now, merging each micro-batch into ``table``."""
    start_stream(stream, table, checkpoint_dir).awaitTermination()
