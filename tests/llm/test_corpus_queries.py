"""Every column of the corpus queries against plain Python over the whole tables."""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from hashlib import sha1, sha256
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyline.llm import queries
from tallyline.llm.storage import corpus_table

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in corpus_table(spark, sf0001, "documents").collect()}


def _rows(frame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, frame.select(*columns).collect()))


def test_quality_of_all_documents(spark, sf0001, texts):
    got = queries.quality_scores(spark, sf0001).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    good = {r.doc_id: r.quality for r in corpus_table(spark, sf0001, "labels").collect()}
    scores = [[r.score for r in got if r.held_out and good.get(r.doc_id) == q] for q in (0, 1)]
    assert np.mean(scores[1]) > 0.7 and (not scores[0] or np.mean(scores[0]) < np.mean(scores[1]) - 0.3)


def test_lines_that_documents_share(spark, sf0001, texts):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    repeated = {k: max(docs) for k, docs in holders.items() if len(k) >= 40 and len(docs) >= 5}
    want = []
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if repeated.get(key(x), doc) == doc]
        want.append((doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    got = _rows(queries.line_dedup_digests(spark, sf0001), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert got == sorted(want) and any(r[2] for r in want)


def test_passages_that_documents_repeat(spark, sf0001, texts):
    seen, want = set(), []
    for doc in sorted(texts):
        data = texts[doc].encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = b"\x01" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want.append((doc, len(data), sum(gone), len(re.findall(b"\x01+", gone)), sha256(kept).hexdigest()))
    got = _rows(queries.repeated_passages(spark, sf0001), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == want and any(r[2] for r in want)


def test_groups_of_near_copies(spark, sf0001, texts):
    prints = {}
    for doc, text in texts.items():
        words = re.findall(f"[^{SPACE}]+", text.translate(LOWER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in texts}
    for a, b in combinations(sorted(texts), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    want = [(doc, f"{prints[doc]:016x}", group[doc]) for doc in sorted(texts)]
    assert _rows(queries.near_duplicate_groups(spark, sf0001), "doc_id", "fingerprint", "component_id") == want
    assert any(doc != first for doc, _, first in want)


def test_records_of_the_page_archive(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in corpus_table(spark, sf0001, "pages").collect()}
    first: dict[bytes, int] = {}
    want = []
    for page in sorted(pages):
        data = pages[page]
        origin = first.setdefault(data, page)
        kind = ("response", None) if origin == page else ("revisit", origin)
        want.append((page, len(data), base64.b32encode(sha1(data).digest()).decode(), *kind))
    got = queries.page_archive(spark, sf0001).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == want


def test_nearest_vectors(spark, sf0001):
    rows = [r for r in corpus_table(spark, sf0001, "embeddings").collect() if r.embedding and None not in r.embedding]
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in rows}
    vectors = {k: v for k, v in vectors.items() if np.isfinite(v).all() and v.any()}
    ids, data = np.array(sorted(vectors)), np.stack([vectors[k] for k in sorted(vectors)])
    got = defaultdict(list)
    for r in queries.vector_neighbours(spark, sf0001).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == [k for k in ids.tolist() if k % 20 == 0]
    for query, found in got.items():
        scores = (data * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert [(r, v) for r, v, _ in found] == [(n + 1, int(ids[i])) for n, i in enumerate(order)]
        assert np.allclose([s for *_, s in found], scores[order], rtol=1e-12)
