"""Removal of passages that an earlier document has, by prefix-free parsing.

A rolling hash cuts every text into overlapping phrases: each run of windows (of
``length`` bytes) whose smallest hash is the same trigger is one phrase. Equal
windows have equal triggers wherever they stand, so texts with a passage in common
parse it into the same phrases, save at its ends.

The parse alone settles phrases that are the same everywhere. Where one trigger has
several phrases, the suffixes of these phrases, a small dictionary, are sorted; equal
windows become neighbours there and take the first document among them. Each trigger
belongs to one bucket of the dictionary, and each document to one chunk of the
corpus, so that no task holds more than its bucket or chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16  # bytes under the rolling hash; a power of two
_SLICE = 1 << 19
_CHUNK_BYTES = 6 << 20
_DICTIONARY = 20_000  # phrases sorted at a time
_LAST = (1 << 63) - 1
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA24BAED4963EE407)]


def _triggers(data: np.ndarray, length: int) -> np.ndarray:
    """Smallest hash of the grams in each window of ``length`` bytes."""
    h, span, turn = (data.astype(np.uint64) + np.uint64(1)) * _ODD[0], 1, 1
    while span < GRAM:
        h ^= h >> np.uint64(29)
        h = h[:-span] * _ODD[turn] + h[span:]
        span, turn = 2 * span, turn + 1
    h ^= h >> np.uint64(31)
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        h, span = np.minimum(h[:-span], h[span:]), 2 * span
    return np.minimum(h[:len(h) - (width - span)], h[width - span:]) if span < width else h


@dataclass
class Chunk:
    """Texts one after the other in ``data``, and their phrases: first window, number of windows, trigger, text."""

    ids: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    start: np.ndarray
    count: np.ndarray
    trigger: np.ndarray
    doc: np.ndarray


def parse_chunk(table: pa.Table, length: int) -> Chunk:
    """Parse the texts of ``table`` (``place``, ``text``), which is sorted already."""
    texts = [t or b"" for t in table["text"].to_pylist()]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    n_windows = max(0, len(data) - length + 1)
    # Phrases end with their text: one begins where a text does, and one where its last window has begun.
    edges = np.concatenate([[0], ends[:-1], ends - length + 1])
    starts, triggers = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a in range(0, n_windows, _SLICE):
        low = _triggers(data[a:a + _SLICE + length - 1], length)
        own = edges[(edges >= a) & (edges < a + len(low))] - a
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1, own]))
        starts.append(cuts + a)
        triggers.append(low[cuts])
    start, trigger = np.concatenate(starts), np.concatenate(triggers)
    count, doc = np.diff(start, append=n_windows), np.searchsorted(ends, start, side="right")
    fits = start + length <= ends[doc]
    return Chunk(table["place"].to_numpy(), ends, data, start[fits], count[fits], trigger[fits], doc[fits])


def _by_bucket(trigger: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """For each bucket that occurs, the positions of its triggers, in order."""
    bucket = ((trigger * _ODD[1] >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    return [(int(bucket[order[a]]), order[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


@dataclass
class Phrases:
    """Distinct phrases of a chunk whose triggers other documents have too.

    ``row`` is the phrase in the chunk for each occurrence, ``entry`` its distinct
    phrase; ``texts``, ``trigger`` and ``first`` (smallest document) describe those.
    """

    row: np.ndarray
    entry: np.ndarray
    texts: list[bytes]
    trigger: np.ndarray
    first: np.ndarray


def shared_phrases(chunk: Chunk, flags: pa.Table, length: int, buckets: int) -> Phrases:
    """The phrases worth looking up, given for each bucket which triggers other chunks have."""
    known, at = np.unique(chunk.trigger, return_inverse=True)
    common = np.zeros(len(known), dtype=bool)
    marks = dict(zip(flags["bucket"].to_pylist(), flags["flags"].to_pylist(), strict=True))
    for bucket, rows in _by_bucket(known, buckets):
        common[rows] = np.unpackbits(np.frombuffer(marks[bucket], np.uint8), count=len(rows))
    owner = chunk.ids[chunk.doc]
    low, high = np.full(len(known), _LAST), np.full(len(known), -_LAST)
    np.minimum.at(low, at, owner)
    np.maximum.at(high, at, owner)
    row = np.flatnonzero((common | (low < high))[at])
    raw, distinct = chunk.data.tobytes(), {}
    spans = zip(chunk.start[row].tolist(), (chunk.start + chunk.count + length - 1)[row].tolist(), strict=True)
    entry = np.fromiter((distinct.setdefault(raw[a:b], len(distinct)) for a, b in spans), np.int64, len(row))
    trigger, first = np.zeros(len(distinct), np.uint64), np.full(len(distinct), _LAST)
    trigger[entry] = chunk.trigger[row]
    np.minimum.at(first, entry, owner[row])
    return Phrases(row, entry, list(distinct), trigger, first)


def first_documents(texts: list[bytes], docs: np.ndarray, triggers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of each phrase, and for all windows in turn the smallest document that has them.

    ``docs`` is the first document of each phrase. Phrases may repeat.
    """
    distinct: dict[bytes, int] = {}
    which = np.fromiter((distinct.setdefault(t, len(distinct)) for t in texts), np.int64, len(texts))
    unique = list(distinct)
    first, trigger = np.full(len(unique), _LAST), np.zeros(len(unique), np.uint64)
    np.minimum.at(first, which, docs)
    trigger[which] = triggers
    counts = np.array([len(t) - length + 1 for t in unique], dtype=np.int64)
    offset = np.cumsum(counts) - counts
    least = np.repeat(first, counts)
    _, group, size = np.unique(trigger, return_inverse=True, return_counts=True)
    several = np.flatnonzero(size[group] > 1)
    several = several[np.argsort(group[several], kind="stable")]
    a = 0
    while a < len(several):  # some triggers at a time, with all their phrases
        b = np.searchsorted(group[several], group[several[min(a + _DICTIONARY, len(several)) - 1]], side="right")
        part, a = several[a:b], b
        data = np.frombuffer(b"".join([unique[k] for k in part]), dtype=np.uint8)
        n = counts[part]
        place = np.arange(n.sum()) + np.repeat(np.arange(len(part)) * (length - 1), n)
        windows = np.lib.stride_tricks.sliding_window_view(data, length)[place].view(f"S{length}").ravel()
        suffixes = np.argsort(windows)  # the dictionary's suffix array, to the depth that matters
        ordered = windows[suffixes]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        target = np.arange(n.sum()) + np.repeat(offset[part] - (np.cumsum(n) - n), n)
        lowest = np.minimum.reduceat(least[target][suffixes], new)
        least[target[suffixes]] = np.repeat(lowest, np.diff(new, append=len(suffixes)))
    n = counts[which]
    return n, least[np.arange(n.sum()) + np.repeat(offset[which] - (np.cumsum(n) - n), n)]


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (removed runs). Matches lie within documents and
    are judged on the input. A null text is empty. Rows with equal ids take
    nothing from each other; rows without an id count as the last ones.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + size // _CHUNK_BYTES
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("place"),
        F.col("text").cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(buckets)).alias("chunk"),
    )
    order = [("place", "ascending"), ("text", "ascending")]

    def triggers(key: tuple, table: pa.Table) -> pa.Table:
        known = np.unique(parse_chunk(table.sort_by(order), length).trigger)
        parts = _by_bucket(known, buckets)
        return pa.table({
            "chunk": pa.array([key[0].as_py()] * len(parts), pa.int64()), "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "triggers": pa.array([known[rows].tobytes() for _, rows in parts], pa.binary()),
        })

    def in_several(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(t, np.uint64) for t in table["triggers"].to_pylist()]
        known, times = np.unique(np.concatenate(rows), return_counts=True)
        common = known[times > 1]
        flags = [np.packbits(np.isin(r, common, assume_unique=True)).tobytes() for r in rows]
        return table.select(["chunk", "bucket"]).append_column("flags", pa.array(flags, pa.binary()))

    def dictionary(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        found = shared_phrases(parse_chunk(table.sort_by(order), length), flags, length, buckets)
        parts = _by_bucket(found.trigger, buckets)
        return pa.table({
            "chunk": pa.array([key[0].as_py()] * len(parts), pa.int64()), "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "texts": pa.array([b"".join([found.texts[k] for k in rows]) for _, rows in parts], pa.binary()),
            "sizes": pa.array([np.array([len(found.texts[k]) for k in rows], np.uint32).tobytes() for _, rows in parts], pa.binary()),
            "triggers": pa.array([found.trigger[rows].tobytes() for _, rows in parts], pa.binary()),
            "docs": pa.array([found.first[rows].tobytes() for _, rows in parts], pa.binary()),
        })

    def earlier(table: pa.Table) -> pa.Table:
        sizes = [np.frombuffer(x, np.uint32).astype(np.int64) for x in table["sizes"].to_pylist()]
        phrases: list[bytes] = []
        for text, size in zip(table["texts"].to_pylist(), sizes, strict=True):
            ends = np.cumsum(size)
            phrases += [text[a:b] for a, b in zip((ends - size).tolist(), ends.tolist(), strict=True)]
        docs = np.concatenate([np.frombuffer(x, np.int64) for x in table["docs"].to_pylist()])
        trigger = np.concatenate([np.frombuffer(x, np.uint64) for x in table["triggers"].to_pylist()])
        counts, least = first_documents(phrases, docs, trigger, length)
        owner = np.repeat(np.arange(len(phrases)), counts)
        hit = least < docs[owner]
        # Runs of windows that an earlier document has, by phrase.
        edge = np.concatenate([[True], owner[1:] != owner[:-1]])
        begin = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
        end = np.flatnonzero(hit & (np.concatenate([edge[1:], [True]]) | ~np.concatenate([hit[1:], [False]])))
        first_window, who = np.cumsum(counts) - counts, owner[begin]
        upto = np.cumsum([len(s) for s in sizes])
        out = []
        for low, high in zip([0, *upto[:-1]], upto, strict=True):
            a, b = np.searchsorted(who, [low, high])
            shift = first_window[who[a:b]]
            out.append(np.stack([who[a:b] - low, begin[a:b] - shift, end[a:b] - shift]).astype(np.uint32).tobytes())
        return table.select(["chunk", "bucket"]).append_column("runs", pa.array(out, pa.binary()))

    def cleaned(key: tuple, table: pa.Table, notes: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        chunk = parse_chunk(table, length)
        flags, runs = (notes.filter(notes[c].is_valid()) for c in ("flags", "runs"))
        found = shared_phrases(chunk, flags, length, buckets)
        later = chunk.ids[chunk.doc[found.row]] > found.first[found.entry]
        whole = found.row[later]
        begin, end = [chunk.start[whole]], [chunk.start[whole] + chunk.count[whole] - 1]
        marks = dict(zip(runs["bucket"].to_pylist(), runs["runs"].to_pylist(), strict=True))
        parts = [(rows, np.frombuffer(marks[b], np.uint32).reshape(3, -1)) for b, rows in _by_bucket(found.trigger, buckets)]
        if parts:
            entry = np.concatenate([rows[r[0]] for rows, r in parts])
            low, high = (np.concatenate([r[k] for _, r in parts]).astype(np.int64) for k in (1, 2))
            sort = np.argsort(entry, kind="stable")
            a, b = (np.searchsorted(entry[sort], found.entry[~later], side) for side in ("left", "right"))
            n = b - a
            run = sort[np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)]
            start = np.repeat(chunk.start[found.row[~later]], n)
            begin.append(start + low[run])
            end.append(start + high[run])
        size = len(chunk.data)
        change = np.bincount(np.concatenate(begin), minlength=size + 1) - np.bincount(
            np.concatenate(end) + length, minlength=size + 1
        )
        gone = np.cumsum(change)[:size] > 0
        starts = np.concatenate([[0], chunk.ends[:-1]])
        opens = gone & ~np.concatenate([[False], gone[:-1]])[:size]
        heads = starts[starts < chunk.ends]
        opens[heads] = gone[heads]
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], chunk.ends])])
        removed = total(gone)
        kept = [
            chunk.data[a:b][~gone[a:b]].tobytes() if n else chunk.data[a:b].tobytes()
            for a, b, n in zip(starts.tolist(), chunk.ends.tolist(), removed.tolist(), strict=True)
        ]
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "kept": pa.array(kept, pa.binary()),
            "n_bytes": chunk.ends - starts, "n_removed": removed, "n_spans": total(opens),
        })

    # The texts are shuffled by chunk once: Spark reuses that exchange, and the one of the flags, below.
    chunks = texts.groupBy("chunk")
    flags = chunks.applyInArrow(triggers, "chunk bigint, bucket bigint, triggers binary").groupBy("bucket").applyInArrow(
        in_several, "chunk bigint, bucket bigint, flags binary"
    )
    phrases = chunks.cogroup(flags.groupBy("chunk")).applyInArrow(
        dictionary, "chunk bigint, bucket bigint, texts binary, sizes binary, triggers binary, docs binary"
    )
    runs = phrases.groupBy("bucket").applyInArrow(earlier, "chunk bigint, bucket bigint, runs binary")
    notes = flags.unionByName(runs, allowMissingColumns=True)
    return chunks.cogroup(notes.groupBy("chunk")).applyInArrow(
        cleaned, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
