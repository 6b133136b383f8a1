"""Line dedup that can be undone: cuckoo filters in front of exact reference counts.

A :class:`LineIndex` holds three tables. ``postings`` lists which document has
which long line, packed in blocks per shard; ``counts`` has the exact number of
documents and the largest document of every line; ``filters`` has one cuckoo
filter per shard with the lines that are repeated often enough to be removed.
A document's lines are first tested against the filters, and only those that
pass are looked up in the counts. A cuckoo filter can forget, so documents can be
added and deleted without building the index anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyline.llm.storage import stored

_SPACE = b" \t\n\x0b\x0c\r"
_SLOTS = 4
_PART_BYTES = 16 << 20  # line keys that are tested against a filter at a time


class CuckooFilter:
    """Set of 16-byte keys with deletion; may report a key it does not hold, never the reverse.

    Keys are hashes already. A key's 16-bit mark lies in one of two buckets. When
    the last table is full, a further one of twice its size is opened.
    """

    def __init__(self, data: bytes | None = None, expected: int = 64) -> None:
        self.tables: list[np.ndarray] = []
        if data:
            sizes = np.frombuffer(data, dtype="<u4", count=1 + int.from_bytes(data[:4], "little"))[1:]
            marks = np.frombuffer(data, dtype="<u2", offset=4 * (1 + len(sizes)))
            for part in np.split(marks, np.cumsum(sizes * _SLOTS)[:-1]):
                self.tables.append(part.reshape(-1, _SLOTS).copy())
        else:
            self._open(1 << max(4, (int(expected / 0.8) // _SLOTS).bit_length()))

    def _open(self, buckets: int) -> None:
        self.tables.append(np.zeros((buckets, _SLOTS), dtype="<u2"))

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.tables), *map(len, self.tables)], dtype="<u4")
        return sizes.tobytes() + b"".join(t.tobytes() for t in self.tables)

    @staticmethod
    def _places(keys: bytes) -> tuple[np.ndarray, np.ndarray]:
        halves = np.frombuffer(keys, dtype="<u8").reshape(-1, 2)
        return halves[:, 0], (halves[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint64)

    @staticmethod
    def _other(bucket: np.ndarray, mark: np.ndarray, size: int) -> np.ndarray:
        return (bucket ^ (mark * np.uint64(0x5BD1E995))) & np.uint64(size - 1)

    def contains(self, keys: bytes) -> np.ndarray:
        """For each 16-byte key of ``keys``: whether it may be in the set."""
        place, mark = self._places(keys)
        found = np.zeros(len(mark), dtype=bool)
        for table in self.tables:
            first = place & np.uint64(len(table) - 1)
            for bucket in (first, self._other(first, mark, len(table))):
                found |= (table[bucket] == mark[:, None]).any(axis=1)
        return found

    def add(self, keys: bytes) -> None:
        for place, mark in zip(*self._places(keys), strict=True):
            self._place(place, mark)

    def _place(self, place: np.uint64, mark: np.uint64) -> None:
        table = self.tables[-1]
        bucket = place & np.uint64(len(table) - 1)
        path = []
        for turn in range(200):
            for at in (bucket, self._other(bucket, mark, len(table))):
                free = np.flatnonzero(table[at] == 0)
                if len(free):
                    table[at, free[0]] = mark
                    return
            slot = turn % _SLOTS
            path.append((at, slot))
            mark, table[at, slot] = np.uint64(table[at, slot]), mark
            bucket = at
        for at, slot in reversed(path):  # put everything back before opening a larger table
            mark, table[at, slot] = np.uint64(table[at, slot]), mark
        self._open(2 * len(table))
        self._place(place, mark)

    def remove(self, keys: bytes) -> None:
        """Forget keys that were added before.

        The newest table is searched first. Keys that share a place in a large table
        share one in every smaller table, so a mark left there still stands for the other key.
        """
        for place, mark in zip(*self._places(keys), strict=True):
            for table in reversed(self.tables):
                first = place & np.uint64(len(table) - 1)
                spots = [(at, s) for at in (first, self._other(first, mark, len(table))) for s in range(_SLOTS)]
                if spot := next((x for x in spots if table[x] == mark), None):
                    table[spot] = 0
                    break


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without ASCII white space at its ends and with A-Z lower-cased; None if it is short."""
    key = line.strip(_SPACE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxh3_128_digest(key)


def line_postings(docs: DataFrame, min_chars: int, shards: int) -> DataFrame:
    """Blocks (``shard``, ``keys``, ``doc_ids``) of the distinct long lines of each document."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[bytes] = []
            owners: list[int] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                keys += own
                owners += [doc_id] * len(own)
            if not keys:
                continue
            table = np.frombuffer(b"".join(keys), dtype="V16")
            shard = table.view("<u8").reshape(-1, 2)[:, 1] // np.uint64(65536) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            edges = np.flatnonzero(np.diff(shard[order].astype(np.int64), prepend=-1, append=-1))
            parts = [order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            ids = np.array(owners, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(shard[p[0]]) for p in parts], pa.int32()),
                    pa.array([table[p].tobytes() for p in parts], pa.binary()),
                    pa.array([ids[p] for p in parts], pa.list_(pa.int64())),
                ],
                names=["shard", "keys", "doc_ids"],
            )

    source = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    return source.mapInArrow(packed, "shard int, keys binary, doc_ids array<bigint>")


def _rows(postings: DataFrame) -> DataFrame:
    """The blocks as rows (``shard``, ``key``, ``doc_id``)."""
    return postings.select("shard", "keys", F.posexplode("doc_ids").alias("at", "doc_id")).select(
        "shard", F.expr("substring(keys, 16 * at + 1, 16)").alias("key"), "doc_id"
    )


def _counted(rows: DataFrame) -> DataFrame:
    """Documents per line; counting distinct ids spreads a frequent line over its documents first."""
    return rows.groupBy("shard", "key").agg(
        F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")
    )


@dataclass(frozen=True)
class LineIndex:
    """Index of the long lines of a set of documents; every change gives a new index."""

    postings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = 16, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
        """An index without documents. A shard's filter takes 2.5 bytes for each repeated line."""
        return cls(
            spark.createDataFrame([], "shard int, keys binary, doc_ids array<bigint>"),
            spark.createDataFrame([], "shard int, key binary, n_docs bigint, last_doc bigint"),
            spark.createDataFrame([], "shard int, filter binary"), shards, min_chars, min_docs,
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents whose ids the index does not hold yet. Rows with a null id are passed over."""
        batch = stored(line_postings(docs, self.min_chars, self.shards), "line-postings")
        counts = self.counts.union(_counted(_rows(batch))).groupBy("shard", "key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
        )
        return self._changed(self.postings.union(batch), stored(counts, "line-counts"))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take back the documents in ``doc_ids``; lines they had in common with few others are unique again."""
        rows, gone = _rows(self.postings), doc_ids.select("doc_id").where("doc_id is not null").distinct()
        touched = rows.join(gone, "doc_id", "left_semi").select("shard", "key").distinct()
        left = stored(rows.join(gone, "doc_id", "left_anti"), "line-rows")
        again = _counted(left.join(touched, ["shard", "key"], "left_semi"))
        counts = self.counts.join(touched, ["shard", "key"], "left_anti").unionByName(again)
        blocks = left.groupBy("shard", F.pmod(F.xxhash64("doc_id"), F.lit(64)).alias("part")).agg(
            F.collect_list(F.struct("key", "doc_id")).alias("all")
        ).select("shard", F.expr("unhex(array_join(transform(all, x -> hex(x.key)), ''))").alias("keys"), F.col("all.doc_id").alias("doc_ids"))
        return self._changed(stored(blocks, "line-postings"), stored(counts, "line-counts"))

    def _changed(self, postings: DataFrame, counts: DataFrame) -> LineIndex:
        """The next index: each shard's filter learns and forgets the lines that became, or ceased to be, repeated."""
        limit = F.col("n_docs") >= self.min_docs
        before, after = (c.where(limit).select("shard", "key") for c in (self.counts, counts))
        changes = after.join(before, ["shard", "key"], "left_anti").withColumn("add", F.lit(True)).union(
            before.join(after, ["shard", "key"], "left_anti").withColumn("add", F.lit(False))
        )

        def updated(key: tuple, old: pd.DataFrame, change: pd.DataFrame) -> pd.DataFrame:
            state = CuckooFilter(old["filter"][0] if len(old) else None, expected=len(change))
            state.remove(b"".join(change["key"][~change["add"].astype(bool)]))
            state.add(b"".join(change["key"][change["add"].astype(bool)]))
            return pd.DataFrame({"shard": [key[0]], "filter": [state.to_bytes()]})

        filters = self.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
            updated, "shard int, filter binary"
        )
        return replace(self, postings=postings, counts=counts, filters=stored(filters, "line-filters"))

    def removals(self) -> DataFrame:
        """``doc_id`` and ``keys`` of the lines each document loses: repeated ones of which a later document keeps a copy."""

        def passed(blocks: pa.Table, state: pa.Table) -> pa.Table:
            raw = b"".join(blocks["keys"].to_pylist()) if len(state) else b""
            hit = np.flatnonzero(CuckooFilter(state["filter"][0].as_py()).contains(raw)) if raw else np.zeros(0, np.int64)
            ids = pa.concat_arrays([c.flatten() for c in blocks["doc_ids"].chunks]) if raw else pa.array([], pa.int64())
            keys = [k.tobytes() for k in np.frombuffer(raw, dtype="V16")[hit]]
            return pa.table({"key": pa.array(keys, pa.binary()), "doc_id": ids.take(pa.array(hit))})

        # A shard's blocks are dealt out to parts of a bounded size, and each part gets the filter once.
        parts = self.postings.groupBy("shard").agg((1 + F.sum(F.octet_length("keys")) / _PART_BYTES).cast("int").alias("parts"))
        blocks = self.postings.join(parts, "shard").select(
            "shard", F.pmod(F.xxhash64("keys"), "parts").cast("int").alias("part"), "keys", "doc_ids"
        )
        filters = self.filters.join(parts, "shard").select("shard", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "filter")
        maybe = blocks.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(
            passed, "key binary, doc_id bigint"
        )
        repeated = self.counts.where(F.col("n_docs") >= self.min_docs).select("key", "last_doc")
        return maybe.join(repeated, "key").where("doc_id < last_doc").groupBy("doc_id").agg(
            F.collect_set("key").alias("keys")
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the repeated lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``.

        A null or empty text is one empty line and comes out as an empty text. A
        row without an id loses nothing. Columns named like the added ones are replaced.
        """
        min_chars = self.min_chars

        @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
        def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
            out = []
            for text, own in zip(texts, keys, strict=True):
                text = text or ""
                n = text.count("\n") + 1
                if own is not None and len(own):
                    drop = set(map(bytes, own))
                    kept = [x for x in text.split("\n") if line_key(x.encode(), min_chars) not in drop]
                    out.append(("\n".join(kept), n, n - len(kept)))
                else:
                    out.append((text, n, 0))
            return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

        own = self.removals().select(F.col("doc_id").alias("__doc"), F.col("keys").alias("__keys"))
        done = docs.join(own, F.col("doc_id") == F.col("__doc"), "left").withColumn("__line", without("text", "__keys"))
        return done.withColumns({c: F.col(f"__line.{c}") for c in ("text", "n_lines", "n_dropped")}).drop(
            "__doc", "__keys", "__line"
        )


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Clean ``docs`` of the lines it repeats, with a new index of a size that suits the table."""
    shards = 8 + docs.count() // 20_000
    return LineIndex.empty(docs.sparkSession, shards, min_chars, min_docs).insert(docs).clean(docs)
