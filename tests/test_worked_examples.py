"""Small made-up inputs with ties, repeated and malformed lines, and results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from conftest import lines_df

from tallyline.operators.stats import integer_stats
from tallyline.plans import posts, titles, traps, visits
from tallyline.sources import ingest

POSTS = [
    "kind,post,accepted,parent,score,tag",
    "1,10,21,,5,java", "1,11,,,0,java", "1,12,,,1,perl", "1,12,,,1,perl", "1,13,24,,1,sql", "1,14,10,,1,sql", "1,14,7x,,1,sql",
    "2,21,,10,3,", "2,21,,10,3,", "2,22,,99,1,", "2,24,,11", "2,25,,x1,,",
]


def visit(name: str, arrival: str, appointment: str, visitee: str) -> str:
    """A log line of 28 fields; ``name`` is last,first,middle and ``visitee`` last,first."""
    return ",".join([name, "", "", "", arrival, "", "", "", "", appointment, *[""] * 7, visitee, *[""] * 7])


ANN = visit("Doe,Ann,", "3/1/2010 9:10", "3/1/2010 9:00", "Board,")
VISITS = [
    ANN, ANN,
    visit("Doe,Ann,", "", "3/2/2010 14:00", "Tours,Public"),
    visit("Roe,Bob,K", "3/2/2010 13:30", "3/2/2010 14:00", "Tours,Public"),
    visit("Roe,Bob,K", "n/a", "n/a", "Board,"),
    "x,y",
]


def rows(frame) -> set:
    return {tuple(r) for r in frame.collect()}


def test_questions(spark):
    parsed = ingest.ingest_posts(lines_df(spark, POSTS))
    questions = posts.question_answers(parsed)
    assert rows(posts.answer_count_histogram(questions)) == {(0, 3), (1, 1), (2, 1)}
    assert rows(posts.unanswered_questions(questions)) == {(12, "perl", False), (13, "sql", True), (14, "sql", True)}
    assert rows(posts.orphan_answers(questions)) == {(99, 1)}
    assert rows(posts.top_tags(questions, 1)) == {("sql", 2)}  # as many as java; the larger tag wins
    assert rows(posts.accepted_answer_check(parsed)) == {
        (10, "21", "own"), (13, "24", "other question"), (14, "10", "not an answer"), (14, "7x", "missing"),
    }


def test_visits(spark):
    lines = lines_df(spark, VISITS)
    parsed = ingest.visit_fields(lines, twelve_hour_appointment=True)
    assert rows(visits.top_visitees(parsed, 2)) == {("Board ", 3), ("Tours Public", 2)}
    assert rows(visits.top_visitors(parsed, 2)) == {("Ann  Doe ", 3), ("Bob K Roe ", 1)}
    assert rows(visits.visitee_punctuality(parsed)) == {
        ("Board ", 2, 2, -10.0, 0, 0.0, 10.0), ("Tours Public", 1, 0, 0.0, 1, 30.0, 30.0),
    }
    assert rows(visits.daily_visits(parsed)) == {(date(2010, 3, 1), 2, 2), (date(2010, 3, 2), 2, 1)}
    assert rows(visits.visit_duplicates(lines)) == {(ANN, 2, 0)}
    nine, two = datetime(2010, 3, 1, 9), datetime(2010, 3, 2, 14)
    assert rows(visits.visitor_span_corrected(parsed)) == {
        ("Ann  Doe ", nine, two, 3), ("Bob K Roe ", two, two, 1), ("y  x ", None, None, 0),
    }
    assert {(r.line_id, r.reason) for r in ingest.invalid_visit_lines(lines).collect()} == {
        (20, "arrival"), (40, "both"), (50, "both"),
    }
    assert rows(integer_stats(visits.top_meetings(parsed), "count", 10)) == {
        ("Mean", 0), ("Sum", 6), ("Minimum", 1), ("Maximum", 2), ("Variance", 0),
    }


def test_visitors_who_come_back(spark):
    times = [("Ann", "1/5/2010 9:00"), ("Ann", "3/1/2010 9:00"), ("Ann", "3/9/2010 9:00"), ("Bob", "3/1/2010 9:00"), ("Cy", "n/a")]
    parsed = ingest.ingest_visits(lines_df(spark, [visit(f"Doe,{name},", "", at, "Board,") for name, at in times]))
    january, march = date(2010, 1, 1), date(2010, 3, 1)
    assert rows(visits.visitor_retention(parsed)) == {(january, january, 1), (january, march, 1), (march, march, 1)}


def test_titles(spark):
    lines = lines_df(spark, ["a_a_b", "b the c", "", "The"])
    words = spark.createDataFrame([("the",), ("the ",), ("B",), ("B",)], "word string")
    stats = dict(rows(titles.top_title_stats_corrected(lines, words)))
    assert stats == {"Mean": pytest.approx(5 / 3), "Sum": 5.0, "Minimum": 1.0, "Maximum": 2.0, "Variance": pytest.approx(2 / 9)}
    assert rows(titles.stopword_effect(lines, words)) == {("the", 2, "the", 0), ("the ", 0, "the", 0), ("B", 0, "b", 2)}


def test_traps(spark):
    graph = [
        "a: c", "c: d d", "d: e", "e: c",  # c, d and e form a trap that a leads into
        "b: b",  # a trap of one
        "f: g", "g: f h", "h:",  # a circle with a way to a dead end
        "k: l", "l: k b",  # a circle that leads into another trap
        "m: n",  # n is only a target, and a dead end
    ]
    found = traps.rank_traps(ingest.ingest_web_graph(lines_df(spark, graph)))
    assert rows(found) == {("c", "c", 3), ("d", "c", 3), ("e", "c", 3), ("b", "b", 1)}
    assert traps.rank_traps(ingest.ingest_web_graph(lines_df(spark, ["a: b"]))).count() == 0
