"""Operator tests against brute-force versions on small inputs the tests build."""

from __future__ import annotations

import random

from conftest import lines_df
from pyspark.sql import functions as F

from tallyline.operators.prefix import preceding_max
from tallyline.operators.ranking import competition_rank
from tallyline.operators.sampling import bernoulli_sample, keyed_sample
from tallyline.plans import visits
from tallyline.sources.ingest import ingest_visits
from tallyline.sources.reports import write_report
from tallyline.sources.text import read_key_values


def brute_rank(values):
    return [sum(1 for w in values if w < v) for v in values]


def test_competition_rank_agrees_with_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([0, 0, 0, 1, 2, 2, 5, 9, 9, 40]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, v bigint")
    expected = dict(enumerate(brute_rank(values)))
    for parts in (1, 3, None):
        assert {r.id: r["rank"] for r in competition_rank(df, "v", parts=parts).collect()} == expected


def test_preceding_max_matches_brute_force_across_buckets(spark):
    rng = random.Random(3)
    ids = sorted(rng.sample(range(10_000), 200))
    vals = [rng.choice([None, rng.randint(0, 1000)]) for _ in ids]
    df = spark.createDataFrame(list(zip(ids, vals)), "id bigint, v bigint").where(F.col("v").isNotNull())
    kept = [(i, v) for i, v in zip(ids, vals) if v is not None]
    expected = {}
    best = None
    for i, v in kept:
        expected[i] = best
        best = v if best is None else max(best, v)
    for width in (7, 500, 100_000):
        got = {r.id: r.m for r in preceding_max(df, "id", "v", "m", bucket_width=width).collect()}
        assert got == expected


def test_bernoulli_sample_is_subset_within_bounds(spark):
    df = spark.range(20_000)
    sample = bernoulli_sample(df, 0.1).collect()
    ids = [r.id for r in sample]
    assert len(ids) == len(set(ids))
    n, f = 20_000, 0.1
    assert abs(len(ids) - f * n) <= 5 * (n * f * (1 - f)) ** 0.5 + 1


def test_keyed_sample_is_reproducible(spark):
    df = spark.range(5000).withColumnRenamed("id", "line_id")
    a = {r.line_id for r in keyed_sample(df, F.col("line_id"), 0.1, 42).collect()}
    b = {r.line_id for r in keyed_sample(df, F.col("line_id"), 0.1, 42).collect()}
    assert a == b and 350 < len(a) < 650


def test_late_visit_lines_against_brute_force(spark):
    # Made-up appointments released out of order.
    appts = ["1/10/2010 9:00", "3/1/2010 9:00", "1/20/2010 9:00", "2/1/2010 9:00", "n/a", "1/15/2010 8:00"]
    v = ingest_visits(lines_df(spark, [",,,,,,,,,,," + a for a in appts]))
    got = sorted((r.line_id, r.lag_minutes) for r in visits.late_visit_lines(v).collect())
    assert got == [(20, 40 * 1440), (50, 45 * 1440 + 60)]


def test_report_round_trip(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("", 5), ("a", 1)], "word string, count bigint")
    line = F.concat_ws("\t", "word", F.col("count").cast("string"))
    write_report(df, f"{scratch}/r", line=line, order_by=["word"])
    back = sorted((r.key, r.value) for r in read_key_values(spark, f"{scratch}/r").collect())
    assert back == [("", "5"), ("a", "1"), ("b", "2")]
    text = [r.value for r in spark.read.text(f"{scratch}/r").collect()]
    assert text == ["\t5", "a\t1", "b\t2"]
