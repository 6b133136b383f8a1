"""Streaming jobs: several micro-batches, a stop and a restart must give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyline.jobs import streaming
from tallyline.plans import posts, titles, visits
from tallyline.session import folder_size
from tallyline.sources.ingest import ingest_adjacency, ingest_posts, ingest_visits, visit_fields
from tallyline.sources.tables import read_table
from tallyline.streaming import analyses
from tallyline.streaming.analyses import StreamRun
from tallyline.streaming.sinks import ResultTable
from tallyline.streaming.sources import line_stream
from tallyline.streaming.upsert import SpanStore, apply_new_batches


def split_into_files(spark, lines, folder: str, parts: int) -> list[str]:
    """Write ``lines`` as ``parts`` Parquet folders by line_id range; returns the folders in order."""
    bounds = lines.approxQuantile("line_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("line_id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("line_id") <= edges[i + 1])
        path = f"{folder}/part{i:02d}"
        lines.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def staged(spark, part_dirs, landing):
    """Move one written part's file into the landing folder the stream watches."""
    os.makedirs(landing, exist_ok=True)
    for d in part_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(landing, f"{os.path.basename(d)}-{name}"))


def as_set(df, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {name: read_table(spark, sf0001, name) for name in ["title_lines", "stopwords", "link_lines",
                                                              "post_lines", "visit_lines"]}


def run_twice(spark, scratch, lines, job):
    parts = split_into_files(spark, lines, f"{scratch}/parts", 4)
    landing = f"{scratch}/landing"
    run = StreamRun(f"{scratch}/ckpt", f"{scratch}/table")
    staged(spark, parts[:2], landing)
    job(line_stream(spark, landing, max_files_per_trigger=1), run)
    staged(spark, parts[2:], landing)
    return job(line_stream(spark, landing, max_files_per_trigger=1), run)


def test_word_counts_restart(spark, scratch, tables):
    stop = tables["stopwords"]
    got = run_twice(spark, scratch, tables["title_lines"], lambda s, r: analyses.word_counts(s, stop, r))
    assert as_set(got, ["word", "count"]) == as_set(titles.title_count(tables["title_lines"], stop), ["word", "count"])


def test_tag_stats_restart_with_answers_before_questions(spark, scratch, tables):
    # Reverse the file order so that many answers arrive before their questions.
    lines = tables["post_lines"].withColumn("line_id", -F.col("line_id"))
    got = run_twice(spark, scratch, lines, analyses.tag_stats)
    expected = posts.tag_answer_stats(posts.question_answers(ingest_posts(tables["post_lines"])))
    cols = ["tag", "solved", "avg_solved", "unsolved", "avg_unsolved"]
    assert as_set(got, cols) == as_set(expected, cols)


def test_visit_streams_restart(spark, scratch, tables):
    lines = tables["visit_lines"]
    spans = run_twice(spark, f"{scratch}/span", lines, analyses.visitor_span)
    expected = visits.visitor_span(visit_fields(lines, twelve_hour_appointment=True))
    cols = ["visitor", "first_visit", "last_visit", "visits"]
    assert as_set(spans, cols) == as_set(expected, cols)
    windows = run_twice(spark, f"{scratch}/win", lines, analyses.hourly_windows)
    appts = ingest_visits(lines).where("appointment is not null")
    by_hour = appts.groupBy(F.date_trunc("hour", "appointment").cast("timestamp_ntz").alias("w")).count()
    assert as_set(windows, ["window_start", "appointments"]) == as_set(by_hour, ["w", "count"])
    firsts = run_twice(spark, f"{scratch}/dedup", lines, analyses.dedup_lines)
    expected_firsts = lines.groupBy("line").agg(F.min("line_id").alias("line_id"))
    assert as_set(firsts, ["line_id", "line"]) == as_set(expected_firsts, ["line_id", "line"])
    assert firsts.count() == firsts.select("line").distinct().count()


def test_span_upsert_rerun_is_noop(spark, scratch, tables):
    lines = visits.release_month(tables["visit_lines"]).withColumn("batch", F.coalesce("batch", F.lit("undated")))
    order = sorted(r.batch for r in lines.select("batch").distinct().collect() if r.batch != "undated")[:6]
    subset = lines.where(F.col("batch").isin(order))
    store = SpanStore(spark, f"{scratch}/store")
    apply_new_batches(store, subset.where(F.col("batch").isin(order[:3])))
    apply_new_batches(store, subset)  # the first three batches are skipped
    apply_new_batches(store, subset)  # everything already applied
    assert store.applied() == order and store.table.version() == 6
    expected = visits.visitor_span(visit_fields(subset.drop("batch"), twelve_hour_appointment=True))
    cols = ["visitor", "first_visit", "last_visit", "visits"]
    assert as_set(store.result(), cols) == as_set(expected, cols)


def test_punctuality_and_meeting_streams_restart(spark, scratch, tables):
    lines = tables["visit_lines"]
    hourly = run_twice(spark, f"{scratch}/hour", lines, analyses.hourly_punctuality)
    cols = ["hour", "visits", "late", "avg_late", "early", "avg_early", "avg_abs_error"]
    assert as_set(hourly, cols) == as_set(visits.hourly_punctuality(ingest_visits(lines)), cols)
    meetings = run_twice(spark, f"{scratch}/meet", lines, analyses.meeting_counts)
    assert as_set(meetings, ["meeting", "count"]) == as_set(visits.meeting_counts(ingest_visits(lines)), ["meeting", "count"])


def test_micro_batches_write_only_changed_rows(spark, scratch):
    table = ResultTable(spark, f"{scratch}/t", ["k"])
    table.merge(spark.range(10_000).selectExpr("id as k", "0L as v"), 0)
    base = folder_size(spark, f"{scratch}/t")
    for version in range(1, 6):
        table.merge(spark.createDataFrame([(7, version), (10_000 + version, version)], "k bigint, v bigint"), version)
        table.merge(spark.createDataFrame([(7, -1)], "k bigint, v bigint"), version)  # a replay changes nothing
    assert folder_size(spark, f"{scratch}/t") < 2 * base
    rows = {r.k: r.v for r in table.read("k bigint, v bigint").collect()}
    assert len(rows) == 10_005 and rows[7] == 5 and rows[8] == 0 and rows[10_003] == 3


def test_large_changes_are_merged_into_a_full_copy(spark, scratch):
    table = ResultTable(spark, f"{scratch}/t", ["k"])
    for version in range(6):
        table.merge(spark.range(1000 * (version + 1)).selectExpr("id as k", f"{version}L as v"), version, f"n{version}")
    assert any(name.startswith("full-") for name in os.listdir(f"{scratch}/t"))
    assert table.note() == "n5" and table.version() == 5
    assert {(r.v, r.n) for r in table.read("k bigint, v bigint").groupBy("v").agg(F.count("*").alias("n")).collect()} == {(5, 6000)}


def test_job_with_a_run_folder_goes_on_where_it_stopped(spark, scratch, sf0001):
    first = streaming.visit_stream_dedup(spark, sf0001, f"{scratch}/run").count()
    assert streaming.visit_stream_dedup(spark, sf0001, f"{scratch}/run").count() == first > 0
    assert len(os.listdir(f"{scratch}/run/checkpoint/commits")) <= 4  # no micro-batch without new files
