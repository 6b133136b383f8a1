"""Report sinks: every job's text report, written to a new folder and read back in order."""

from __future__ import annotations

import os
from tallyline.jobs import links as link_jobs
from tallyline.jobs import posts as post_jobs
from tallyline.jobs import titles as title_jobs
from tallyline.jobs import visits as visit_jobs


def report_lines(spark, folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    lines = []
    for name in parts:
        with open(os.path.join(folder, name), encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def test_word_count_report_is_ordered_by_word(spark, sf0001, scratch):
    counts = title_jobs.title_count(spark, sf0001, report_dir=f"{scratch}/r")
    lines = report_lines(spark, f"{scratch}/r")
    expected = {r.word: r["count"] for r in counts.collect()}
    assert len(lines) == len(expected)
    words = [line.split("\t", 1)[0] for line in lines]
    assert [w.encode() for w in words] == sorted(w.encode() for w in words)
    assert all(expected[line.split("\t", 1)[0]] == int(line.split("\t", 1)[1]) for line in lines)


def test_top_n_reports_ascend(spark, sf0001, scratch):
    title_jobs.top_titles(spark, sf0001, report_dir=f"{scratch}/t")
    counts = [int(line.split("\t")[1]) for line in report_lines(spark, f"{scratch}/t")]
    assert len(counts) == 10 and counts == sorted(counts)
    link_jobs.top_popular_links(spark, sf0001, report_dir=f"{scratch}/l")
    degrees = [int(line.split("\t")[1]) for line in report_lines(spark, f"{scratch}/l")]
    assert degrees == sorted(degrees)
    visit_jobs.top_meetings(spark, sf0001, report_dir=f"{scratch}/m")
    meetings = [int(line.rsplit("\t", 1)[1]) for line in report_lines(spark, f"{scratch}/m")]
    assert meetings == sorted(meetings)


def test_stats_and_league_reports(spark, sf0001, scratch):
    title_jobs.top_title_stats(spark, sf0001, report_dir=f"{scratch}/s")
    assert [line.split("\t")[0] for line in report_lines(spark, f"{scratch}/s")] == [
        "Mean", "Sum", "Minimum", "Maximum", "Variance"
    ]
    league = link_jobs.popularity_league(spark, sf0001, report_dir=f"{scratch}/g")
    lines = report_lines(spark, f"{scratch}/g")
    assert len(lines) == league.count()
    ranks = [int(line.split("\t")[1]) for line in lines]
    assert ranks == sorted(ranks)


def test_formatted_reports(spark, sf0001, scratch):
    post_jobs.tag_answer_stats(spark, sf0001, report_dir=f"{scratch}/q")
    lines = report_lines(spark, f"{scratch}/q")
    solved = [int(line.split(" \t ")[1].split("  ")[0]) for line in lines]
    assert solved == sorted(solved, reverse=True)
    visit_jobs.hourly_punctuality(spark, sf0001, report_dir=f"{scratch}/h")
    hours = [line.split("\t")[0] for line in report_lines(spark, f"{scratch}/h")]
    assert hours == sorted(hours) and all(len(h) == 2 for h in hours)
    visit_jobs.visitor_span(spark, sf0001, report_dir=f"{scratch}/v")
    spans = report_lines(spark, f"{scratch}/v")
    assert all(len(line.split("\t")) == 4 for line in spans)
