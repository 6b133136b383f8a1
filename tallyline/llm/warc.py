"""Deterministic, sharded WARC archives of web pages.

Pages are sorted by id over all tasks. The ranges follow from the ids alone, and each
task writes its range to files that roll over at a compressed size; every record is a
gzip member of its own, with headers and digests made anew. Equal pages therefore give
equal files, whatever the partitions. A file is written under a temporary name and
renamed when complete, so a task that is repeated after a loss finds its files or
makes them again. The manifest, which Spark commits at the end, names all files.

Of pages with equal payloads the one with the smallest id is written in full;
the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20
MANIFEST = "file string, records bigint, bytes bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"


def _lines(first: str, fields: list[tuple[str, str | None]]) -> bytes:
    """A header block; control characters within values are percent-encoded."""
    text = first + "\r\n"
    for name, value in fields:
        if value is not None:
            text += f"{name}: " + "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in value) + "\r\n"
    return text.encode() + b"\r\n"


def record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, repeat: str = ""
) -> bytes:
    """One uncompressed WARC record. Its id is made of page id and payload; ``repeat`` tells equal ones apart."""
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    name = lambda page: f"<{_ID}{'' if page is None else page}:{digest}"
    http = _lines("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))])
    block = http if refers_to is not None else http + payload
    return _lines("WARC/1.1", [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"{name(page_id)}{repeat}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Refers-To", None if refers_to is None else f"{name(refers_to)}>"),
        ("WARC-Profile", None if refers_to is None else _PROFILE),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]) + block + b"\r\n\r\n"


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload an earlier page has already.

    Payloads under ``min_bytes`` are always written in full.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keys = pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= min_bytes)).select(
        "page_id", F.unhex(F.sha1(payload.cast("binary"))).alias("digest")
    )
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    return keys.join(first.where("refers_to < last").drop("last"), "digest").where("page_id > refers_to").distinct()


def _ranges(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Upper bounds of page ids that deal the pages into ranges of about ``shard_bytes``, at most 100,000.

    They are quantiles of the ids whose hash falls below a limit, some ten for each range.
    """
    size = pages.agg(F.count("page_id"), F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()
    ranges = min(100_000, 1 + size[1] // shard_bytes)
    some = F.pmod(F.xxhash64("page_id"), F.lit(1 + size[0] // (10 * ranges + 1000))) == 0
    ids = np.array([r[0] for r in pages.where(some & F.col("page_id").isNotNull()).select("page_id").collect()], dtype=np.int64)
    return np.sort(ids)[(np.arange(1, ranges) * len(ids)) // ranges] if len(ids) else ids


def write_archive(
    pages: DataFrame, folder: str, roll_bytes: int = 1 << 28, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
    level: int = 5, shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder`` and return the manifest.

    ``folder`` must be new and reachable from all executors. A null page is an
    empty payload. Repeated rows give repeated records; a page without an id is
    written in full. ``date`` stands in every record, so that equal input gives
    equal files. Each task writes a range of pages of about ``shard_bytes``.
    """
    bounds = _ranges(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard(page_id: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series(np.where(other < 0, np.searchsorted(bounds, page_id, side="right"), other % (len(bounds) + 1)))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task, roll = TaskContext.get().partitionId(), 0
        known: dict[tuple[int, bytes], int] = {}
        out, temporary, records = None, "", 0
        last, repeats = None, Counter()

        def finish() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            name = f"pages-{task:06d}-{roll:05d}.warc.gz"
            if store.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
                store.move(f"{root}/{temporary}", f"{root}/{name}")
            else:  # an earlier attempt of this task has written the same file
                store.delete_file(f"{root}/{temporary}")
            return pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch.column(k) for k in range(5)), strict=True):
                page = page_id.as_py()
                if digest.is_valid:  # stands before the page's own row
                    known = {k: v for k, v in known.items() if k[0] == page} | {(page, digest.as_py()): refers_to.as_py()}
                    continue
                payload = html.as_py() or b""
                earlier = known.get((page, hashlib.sha1(payload).digest())) if known else None
                if out is None:
                    temporary, records = f"_temporary-{uuid.uuid4().hex}", 0
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                if page is None:
                    repeat = f":{task}-{roll}-{records}"
                else:
                    repeats, last = repeats if page == last else Counter(), page
                    key = hashlib.sha1(payload).digest()
                    repeat = f":{repeats[key]}" if repeats[key] else ""
                    repeats[key] += 1
                out.write(gzip.compress(record(page, url.as_py(), payload, earlier, date, repeat), level, mtime=0))
                records += 1
                if out.tell() >= roll_bytes:
                    yield finish()
                    out, roll = None, roll + 1
        if out is not None:
            yield finish()

    store_path = folder.removeprefix("file://") if folder.startswith("file:///") else folder
    spark = pages.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store_path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.col("html").cast("binary").alias("html"),
        F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("bigint").alias("refers_to"),
    )
    notes = revisits(pages, min_bytes).select(
        F.col("page_id").cast("bigint").alias("page_id"), F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("binary").alias("html"), "digest", F.col("refers_to").cast("bigint").alias("refers_to"),
    )
    # Pages without an id are dealt out by their content.
    other = F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("url", "html"), F.lit(1 << 30))).otherwise(-1)
    ordered = rows.union(notes).repartitionById(len(bounds) + 1, shard(F.coalesce("page_id", F.lit(0)), other)).sortWithinPartitions(
        "page_id", F.col("digest").isNull(), "digest", "url", "html"
    )
    ordered.mapInArrow(written, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, one after the other."""
    data, inflate, parts = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(_READ)):
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("archive ends within a record")


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of a record, those of the HTTP response among them as ``http-...``, and its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {f"http-{k}": v for k, v in (x.split(": ", 1) for x in http.decode().split("\r\n")[1:])}, payload


def read_archive(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    """One row per record of the archive in ``folder``; with ``payload``, its bytes too (null for revisits).

    Size and digest are those of the full payload, also for revisits. The digest
    of every payload is checked.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), *[("payload", pa.binary())] * payload,
        ])
        number = lambda text: int(n) if (n := text.strip("<>").removeprefix(_ID).split(":")[0]) else None
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for raw in _members(stream):
                    fields, body = parse_record(raw)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    full = fields["WARC-Type"] == "response"
                    if full and b32encode(hashlib.sha1(body).digest()).decode() != digest:
                        raise ValueError(f"{name}: {fields['WARC-Record-ID']} does not match its digest")
                    rows.append({
                        "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                        "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To", "")),
                        "payload_digest": digest, "payload_bytes": int(fields["http-Content-Length"]),
                        "payload": body if full else None,
                    })
                    size += len(body) * payload
                    if len(rows) >= 10_000 or size > _READ * 16:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, min(files.count(), 10_000))).mapInArrow(
        read, RECORD + ", payload binary" * payload
    )
