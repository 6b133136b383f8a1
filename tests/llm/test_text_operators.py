"""Line dedup, passage repeats, near copies, decontamination and quality against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm import decontamination, line_dedup, quality, repeats, simhash

DOCS = "doc_id bigint, text string, lang string, keys string, place int, fp string, label string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: shared lines and passages, copies, near copies, empty, null and very long ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklé", k=rng.randint(2, 8))) for _ in range(300)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    common = [line(12) for _ in range(3)]
    out: dict[int, str | None] = {1: None, 2: "", 3: "\n\n", 4: "x", 5: line(40_000)}
    for k in range(6, 60):
        parts = [line(rng.randint(1, 30)) for _ in range(rng.randint(1, 8))]
        if k % 3 == 0:
            parts.insert(1, f"  {common[k % 2].upper() if k % 2 else common[0]}\t")
        if k % 7 == 0:
            parts += [common[2], common[2]]
        out[k] = "\n".join(parts)
    out[60], out[61] = out[10], out[10]
    out[62] = out[12] + " end"
    out[63] = "na " * 500
    out[64] = "na " * 700 + out[13][:200]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those the operators add, and a row without an id."""
    rows = [(k, t, "xx", "a", 1, "b", "c") for k, t in texts.items()] + [(None, texts[10], None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def _key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def _expected_lines(texts: dict[int, str | None], least: int = 5) -> dict[int, str]:
    holders = defaultdict(set)
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            holders[_key(line)].add(k)
    drop = {x: max(h) for x, h in holders.items() if len(x) >= 40 and len(h) >= least}
    return {k: "\n".join(x for x in (t or "").split("\n") if drop.get(_key(x), k) == k) for k, t in texts.items()}


def test_line_dedup_matches_brute_force(docs, texts):
    rows = line_dedup.dedup_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows if r.doc_id} == _expected_lines(texts)
    assert [r.text for r in rows if r.doc_id is None] == [texts[10]]
    assert all(r.n_lines == (texts[r.doc_id] or "").count("\n") + 1 for r in rows if r.doc_id)
    assert sum(r.n_dropped for r in rows) > 10


def test_line_index_takes_deletions_back(spark, docs, texts):
    parts = [docs.where(F.col("doc_id") % 2 == k) for k in (0, 1)]
    index = line_dedup.LineIndex.empty(spark, shards=3).insert(parts[0]).insert(parts[1])
    assert {r.doc_id: r.text for r in index.clean(docs.where("doc_id > 0")).collect()} == _expected_lines(texts)
    gone = [k for k in texts if k >= 40]
    fewer = index.delete(spark.createDataFrame([(k,) for k in [*gone, gone[0], None]], "doc_id bigint"))
    left = {k: t for k, t in texts.items() if k < 40}
    assert {r.doc_id: r.text for r in fewer.clean(docs.where("doc_id < 40")).collect()} == _expected_lines(left)
    again = fewer.insert(docs.where("doc_id >= 40"))
    assert {r.doc_id: r.text for r in again.clean(docs.where("doc_id > 0")).collect()} == _expected_lines(texts)


def test_cuckoo_filter_forgets_and_grows():
    rng = np.random.default_rng(3)
    keys = [rng.bytes(16) for _ in range(3000)]
    state = line_dedup.CuckooFilter(expected=10)
    state.add(b"".join(keys))
    assert len(state.tables) > 1
    state = line_dedup.CuckooFilter(state.to_bytes())
    assert state.contains(b"".join(keys)).all()
    state.remove(b"".join(keys[:1500]))
    assert state.contains(b"".join(keys[1500:])).all()
    assert state.contains(b"".join(keys[:1500])).mean() < 0.05


def test_cuckoo_filter_keeps_a_key_whose_mark_is_removed_from_a_newer_table():
    key = lambda place: place.to_bytes(8, "little") + (77).to_bytes(8, "little")
    old, new = key(3), key(3 + 16)  # one place in 16 buckets, two in 32
    state = line_dedup.CuckooFilter(expected=10)
    assert len(state.tables[0]) == 16
    state.add(old)
    state._open(32)
    state.add(new)
    state.remove(new)
    assert state.contains(old).all()
    state.remove(old)
    assert not state.contains(old + new).any()


def _expected_repeats(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    first: dict[bytes, int] = {}
    out = {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        keep = bytearray(b"\1" * len(data))
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i:i + length], k) < k:
                keep[i:i + length] = bytes(length)
        out[k] = bytes(b for b, q in zip(data, keep, strict=True) if q)
    return out


@pytest.mark.parametrize("chunk_bytes", [2_000, 1 << 20])
def test_repeats_match_brute_force(docs, texts, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeats, "_CHUNK_BYTES", chunk_bytes)
    rows = repeats.remove_repeats(docs).collect()
    expected = _expected_repeats(texts, 50)
    assert {r.doc_id: bytes(r.kept) for r in rows if r.doc_id} == expected
    assert [bytes(r.kept) for r in rows if r.doc_id is None] == [b""]
    assert all(r.n_bytes - r.n_removed == len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0) for r in rows)


def _simhash(text: str | None) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    marks = {k: _simhash(t) for k, t in texts.items()}
    assert {r.doc_id: r.fp % (1 << 64) for r in rows} == marks
    group = {k: k for k in marks}
    for _ in marks:
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2) for a in marks}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert group[61] == 10 and group[2] == 1


def test_components_join_long_chains(spark):
    chain = [(k + 1, k) for k in range(40)] + [(100, 99), (101, 99)]
    links = spark.createDataFrame(chain, "a bigint, b bigint")
    got = {r.a: r.label for r in simhash.components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {99: 99, 100: 99, 101: 99}


def test_one_of_each_group_of_near_copies_stays(spark, texts):
    long = [texts[k] for k in (12, 13, 14, 15)]
    rows = [(5, long[0]), (5, long[1]), (4, long[0]), (None, long[2]), (None, long[2]), (None, long[1]), (7, long[3]), (7, long[3])]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, fp string").repartition(3)
    got = simhash.without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted([(5, long[1], "own"), (4, long[0], "own"), (None, long[2], "own"), (7, long[3], "own")], key=str)
    assert simhash.without_near_duplicates(docs.limit(0)).isEmpty()


def test_documents_without_near_copies_are_not_moved(spark, docs):
    """Rows that come out together also lay together, even if no join may be broadcast for its size."""
    placed = docs.where("doc_id > 0").withColumn("home", F.spark_partition_id())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = simhash.without_near_duplicates(placed).select("home", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    homes = defaultdict(list)
    for row in rows:
        homes[row.part].append(row.home)
    together = [h for h in homes.values() if len(h) > 1]
    assert len({row.home for row in rows}) == 5 and together
    assert all(len(set(h)) == 1 for h in together)


def test_decontamination_sees_other_numbers_and_names(spark):
    # Questions made up for the test.
    item = "A train leaves the old station at 9 with Maria on board and drives 40 km. When does Maria see the coast?"
    rows = [
        (1, "Some text. " + item + " More text."),
        (2, item.replace("40", "75").replace("Maria", "Jonas").replace("km", "miles")),
        (3, item.replace("with Maria", "with Jonas").replace("9", "8")),
        (4, "A train leaves the old station and nobody knows where it goes."), (5, None), (6, ""), (None, item),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None), (10, "")], "item_id bigint, text string")
    got = decontamination.contaminated(docs, bench, share=0.95).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7), (None, 7)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, bench, share=0.95).collect()} == {3, 4, 5, 6}
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_decontamination_sees_other_names_that_open_sentences(spark):
    # Questions made up for the test.
    item = "Tom has 5 apples. Tom gives 2 apples to Ann. How many apples does Tom have left?"
    other = item.replace("Tom", "Sam").replace("5", "9").replace("2", "4")
    rows = [(1, other), (2, f"The End. {other} The Tom."), (3, other.replace("Sam has", "Eve has").replace("Sam gives", "Joe gives"))]
    rows += [(4, item.upper()), (5, item.lower())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = decontamination.contaminated(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.found, r.windows) for r in got} == {(k, 7, 13, 13) for k in (1, 2, 4, 5)}


def test_decontamination_finds_short_items_word_for_word(spark):
    # Questions made up for the test.
    items = [(1, "Who wrote Faust?"), (2, "42"), (3, "Name the river."), (4, "?!"), (5, "Why")]
    rows = [(1, "We asked: who wrote Faust? Nobody knew."), (2, "Who wrote Hamlet? It has 43 pages."), (3, "The answer is 42."), (4, "why"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.found, r.windows) for r in got} == {(1, 1, 1, 1), (3, 2, 1, 1), (4, 5, 1, 1)}


def test_decontamination_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "ne", "7", "po", "Ru") for b in ("n", "s", "t", "1", "")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(k, text(rng.randint(1, 25))) for k in range(60)]
    rows = [(k, text(rng.randint(0, 80))) for k in range(150)]
    for k in range(150, 400):  # items within other text, with some words changed
        own = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 2)):
            own[rng.randrange(len(own))] = rng.choice(words)
        rows.append((k, f"{text(5)} {' '.join(own)} {text(5)}"))
    rows += rows[200:220]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    every = [(d, i, *m) for d, t in rows for i, own in items if (m := decontamination.match(t, own, 5, 0.8))]
    assert sorted(map(tuple, got)) == sorted(every) and len(every) > 150


def test_quality_model_generalises(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 5 <> 0"))
    tested = docs.withColumn("score", quality.quality_score(F.col("text"), model)).join(labels, "doc_id").where("doc_id % 5 = 0")
    rows = tested.select("score", "quality").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_input(spark, docs):
    none = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 1)], "doc_id bigint, quality int")
    model = quality.train(docs, none)
    scores = [r.s for r in docs.select(quality.quality_score(F.col("text"), model).alias("s")).collect()]
    assert scores == [0.5] * len(scores)


@pytest.mark.parametrize("name", ["lines", "repeats", "simhash"])
def test_empty_tables(docs, name):
    run = {"lines": line_dedup.dedup_lines, "repeats": repeats.remove_repeats, "simhash": simhash.near_duplicates}
    assert run[name](docs.limit(0)).count() == 0
