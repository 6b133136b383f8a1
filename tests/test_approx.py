"""Approximate and random queries on the sf0.01 tables, checked against exact brute-force values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyline.jobs import links as link_jobs
from tallyline.jobs import titles as title_jobs
from tallyline.jobs import visits as visit_jobs
from tallyline.plans import visits as visit_plan
from tallyline.plans.visits import visitor_key
from tallyline.sources.ingest import visit_fields


def test_distinct_link_targets_within_two_percent(spark, sf001):
    exact = link_jobs.link_edges(spark, sf001).select("dst").distinct().count()
    est = link_jobs.approx_distinct_link_targets(spark, sf001).first().targets_est
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_visitors_by_hour_within_five_percent(spark, sf001):
    v = visit_jobs.visits(spark, sf001)
    exact = {
        r.hour: r.n
        for r in v.where("appointment is not null")
        .groupBy(F.lpad(F.hour("appointment").cast("string"), 2, "0").alias("hour"))
        .agg(F.countDistinct(visitor_key()).alias("n"))
        .collect()
    }
    est = {r.hour: r.visitors_est for r in visit_jobs.approx_distinct_visitors_by_hour(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n


def test_offset_quantiles_rank_error(spark, sf001):
    by_hour = defaultdict(list)
    for r in visit_jobs.arrival_offsets(spark, sf001).collect():
        by_hour[r.hour].append(r.minutes)
    got = {r.hour: r for r in visit_jobs.approx_offset_quantiles(spark, sf001).collect()}
    assert got.keys() == by_hour.keys()
    for hour, values in by_hour.items():
        xs = sorted(values)
        n = len(xs)
        row = got[hour]
        assert row.visits == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            positions = [j + 1 for j, x in enumerate(xs) if x == value]
            assert positions and min(abs(j - target) for j in positions) <= slack


def test_approx_top_words_on_titles(spark, sf001):
    exact = {r.word: r["count"] for r in title_jobs.title_count(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.est for r in title_jobs.approx_top_words(spark, sf001).collect()}
    assert len(got) == min(10, len(exact))
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + 0.001 * total
    c10 = sorted(exact.values(), reverse=True)[9]
    assert all(word in got for word, c in exact.items() if c > c10 + 0.001 * total)


def test_sample_visits_is_a_bounded_subset(spark, sf001):
    valid = {
        r.line_id: r.raw.rstrip(",")
        for r in visit_jobs.visits(spark, sf001).where("arrival is not null and appointment is not null").collect()
    }
    sample = visit_jobs.sample_visits(spark, sf001).collect()
    ids = [r.line_id for r in sample]
    assert len(ids) == len(set(ids))
    assert all(valid[r.line_id] == r.line for r in sample)
    n, f = len(valid), 0.1
    assert abs(len(ids) - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1


def test_every_visitee_has_the_same_number_of_sampled_visits(spark, sf001):
    visits = visit_plan.valid_visits(visit_jobs.visits(spark, sf001)).select("line_id", "visitee_last", "visitee_first").collect()
    sample = visit_jobs.visits_per_visitee_sample(spark, sf001, k=3).collect()
    count = lambda rows: Counter((r.visitee_last, r.visitee_first) for r in rows)
    assert count(sample) == {who: min(3, n) for who, n in count(visits).items()}
    assert {r.line_id for r in sample} <= {r.line_id for r in visits} and len({r.line_id for r in sample}) == len(sample)
    assert visit_jobs.visits_per_visitee_sample(spark, sf001, k=0).isEmpty()


def test_sampled_visits_are_equally_likely(spark):
    line = "A,B,,,,,1/1/2010 9:00,,,,,1/1/2010 9:00,,,,,,,,X,{}"  # 60 visitees with 8 visits each
    lines = spark.createDataFrame([(k, line.format(k // 8)) for k in range(480)], "line_id bigint, line string")
    drawn = Counter(r.line_id % 8 for r in visit_plan.visits_per_visitee_sample(visit_fields(lines.repartition(3)), 2).collect())
    assert drawn.total() == 120 and len(drawn) == 8 and max(drawn.values()) < 40
