"""Golden tests on small hand-traced inputs, including malformed and edge-case rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import lines_df

from tallyline.operators.stats import integer_stats
from tallyline.operators.topn import top_n
from tallyline.plans import  posts, titles, visits
from tallyline.sources.ingest import (
    ingest_adjacency,
    ingest_posts,
    ingest_visits,
    ingest_web_graph,
    invalid_adjacency_lines,
    invalid_post_lines,
    visit_fields,
)

TITLES = ["The_Lord_of_the_Rings", "List_of_Rings_(film)", "Lord,_lord", "film_list", "Rings", "Zoo"]
FIXTURE_DELIMS = "_,() "


def stopwords_df(spark, words):
    return spark.createDataFrame([(i + 1, w) for i, w in enumerate(words)], "line_no bigint, word string")


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# --------------------------------------------------------------------- titles


def test_title_count_fixture(spark):
    counts = titles.title_count(lines_df(spark, TITLES), stopwords_df(spark, ["the", "of", "List"]), FIXTURE_DELIMS)
    assert sorted(rows(counts, "word", "count")) == [("film", 2), ("list", 2), ("lord", 3), ("rings", 3), ("zoo", 1)]


def test_top_titles_tie_goes_to_larger_word_and_ascending_order(spark):
    counts = titles.title_count(lines_df(spark, TITLES), stopwords_df(spark, ["the", "of", "List"]), FIXTURE_DELIMS)
    top = top_n(counts, "count", "word", 3)
    assert rows(top, "word", "count") == [("list", 2), ("lord", 3), ("rings", 3)]


@pytest.mark.parametrize(
    "n, expected",
    [(3, [("Mean", 2), ("Sum", 8), ("Minimum", 2), ("Maximum", 3), ("Variance", 0)]),
     (10, [("Mean", 1), ("Sum", 11), ("Minimum", 1), ("Maximum", 3), ("Variance", 1)])],
)
def test_integer_stats_divide_by_parameter(spark, n, expected):
    counts = titles.title_count(lines_df(spark, TITLES), stopwords_df(spark, ["the", "of", "List"]), FIXTURE_DELIMS)
    assert rows(integer_stats(top_n(counts, "count", "word", n), "count", n), "stat", "value") == expected


def test_integer_stats_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "count bigint")
    assert integer_stats(empty, "count", 10).count() == 0


def test_tokenizer_trims_controls_lowercases_and_keeps_blank_words(spark):
    # Made-up titles with a BEL control character, a dotted capital I, final sigma and a trailing tab.
    lines = ["\x07_Abc", "İstanbul_ΟΔΟΣ", "Word\t", "", "   ", "a\x07b"]
    tokens = titles.tokenize_titles(lines_df(spark, lines))
    got = sorted(rows(tokens, "line_id", "pos", "word"))
    assert got == [
        (0, 1, ""),
        (0, 2, "abc"),
        (10, 1, "i̇stanbul"),
        (10, 2, "οδος"),
        (20, 1, "word"),
        (50, 1, "a\x07b"),
    ]


def test_stop_words_are_exact_strings(spark):
    # 'List' and 'the ' never match a lower-cased token; an empty entry removes the word ''.
    stop = stopwords_df(spark, ["List", "the ", "", "of", "of"])
    tokens = titles.tokenize_titles(lines_df(spark, ["List_of_the_\x07"]))
    kept = titles.remove_stopwords(tokens, stop)
    assert sorted(rows(kept, "pos", "word")) == [(1, "list"), (3, "the")]
    assert sorted(r.word for r in titles.stopword_list(stop).collect()) == ["", "List", "of", "the "]


def test_approx_top_words_bounds(spark):
    # More distinct words than the sketch follows.
    lines = [f"w{i % 300}_w{i % 7}_common" for i in range(3000)]
    df = lines_df(spark, lines).repartition(4)
    stop = stopwords_df(spark, ["zzz"])
    exact = {r.word: r["count"] for r in titles.title_count(df, stop).collect()}
    total = sum(exact.values())
    got = {r.word: r.est for r in titles.approx_top_words(df, stop, n=10, tracked=256).collect()}
    assert len(got) == 10
    bound = total / 20
    for word, est in got.items():
        assert abs(est - exact[word]) <= bound
    c10 = sorted(exact.values(), reverse=True)[9]
    for word, c in exact.items():
        if c > c10 + bound:
            assert word in got


# ---------------------------------------------------------------------- links

LINKS = ["1: 2 3 3", "2: 3 0", "3: 1 7", "4: 4", "5: 2", "6:"]


def test_adjacency_grammar_and_rejects(spark):
    # Made-up malformed lines: no space after the colon, double spaces, a non-numeric page, an overflow.
    lines = ["12:5 6", "12: 5  6 ", "x123: 4 5", "", "7: 99999999999999999999", "8: -1 0 8", "9:\t3"]
    df = lines_df(spark, lines)
    adj = ingest_adjacency(df)
    assert sorted(rows(adj, "line_id", "page", "links")) == [(0, 12, [5, 6]), (10, 12, [5, 6]), (50, 8, [-1, 0, 8])]
    rejected = sorted(r.line_id for r in invalid_adjacency_lines(df).collect())
    assert rejected == [20, 30, 40, 60]


# ------------------------------------------------------------------- pagerank

TRAP = ["A: B C D", "B: A D", "C: C", "D: B C"]
DEADEND = ["A: B C", "B: C", "D: A"]


def test_web_graph_ids_are_exact_strings(spark):
    # Made-up ids differing only by case, a trailing tab and an extra colon.
    adj = ingest_web_graph(lines_df(spark, ["Abc: abc Abc\t Portal:Name", "", "abc:"]))
    assert sorted(rows(adj, "page", "links")) == [("Abc", ["abc", "Abc\t", "Portal", "Name"]), ("abc", [])]


# ---------------------------------------------------------------------- posts

POSTS = [
    "1,1,11,,5,Java", "2,11,,1,3,", "2,12,,1,0,", "1,2,,,0,Java", "2,13,,2,1,",
    "1,3,99,,1,Java", "1,4,,,0,Go", "2,14,,77,0,", "3,15,,,0,",
]


def test_tag_answer_stats_fixture(spark):
    qa = posts.question_answers(ingest_posts(lines_df(spark, POSTS)))
    got = sorted(rows(posts.tag_answer_stats(qa), "tag", "solved", "avg_solved", "unsolved", "avg_unsolved"))
    assert got == [("", 0, -100.0, 1, 1.0), ("Go", 0, -100.0, 1, 0.0), ("Java", 1, 2.0, 2, 0.5)]
    corrected = sorted(rows(posts.tag_answer_stats(qa, corrected=True), "tag", "solved", "avg_solved"))
    assert corrected == [("", 0, None), ("Go", 0, None), ("Java", 2, 1.0)]


def test_post_ingest_rejects_and_duplicates(spark):
    # Made-up lines: header, comment, short line, bad parent, duplicate question with another tag.
    lines = ["kind,post,accepted,parent,score,tag", "#1,5,,,0,x", "1,7", "2,8,,x,0,", "1,9,,,0,b,c",
             "1,9,3,,0,a", "1,9,,,0,b ", "2,10,,9,0"]
    df = lines_df(spark, lines)
    assert sorted(r.line_id for r in invalid_post_lines(df).collect()) == [0, 10, 30]
    p = ingest_posts(df)
    assert p.count() == 5
    qa = {r.question_id: (r.tag, r.accepted, r.answers) for r in posts.question_answers(p).collect()}
    assert qa == {7: ("", False, 0), 9: ("b ", False, 1)}
    dup = rows(posts.duplicate_questions(p), "question_id", "copies", "tags")
    assert dup == [(9, 3, 3)]


def test_tag_stats_report_format(spark):
    stats = spark.createDataFrame(
        [("Java", 1, 0.25, 2, -100.0)], "tag string, solved bigint, avg_solved double, unsolved bigint, avg_unsolved double"
    )
    assert posts.tag_stats_lines(stats).first().line == "Java \t 1  0.3  |  2  -100.0"


# --------------------------------------------------------------------- visits

VISITS = [
    "Doe,Jo,A,,,,3/1/2010 8:50,,,,,3/1/2010 9:00,,,,,,,,Roe,Sam,,",
    "Doe,Jo,A,,,,3/2/2010 9:25:59 AM,,,,,3/2/2010 9:00,,,,,,,,Roe,Sam",
    "Doe,Jo,A,,,,2/31/2010 14:30,,,,,3/3/2010 14:30,,,,,,,,Poe,Al",
    "Lee,Kim,,,,,3/4/2010 9:00,,,,,3/5/2010 9:00,,,,,,,,Roe,Sam",
    "Lee,Kim,,,,,3/6/2010 9:00,,,,,3/5/2010 9:00,,,,,,,,Roe,Sam",
    "Lee,Kim,,,,,,,,,,3/5/2010 12:30,,,,,,,,Roe,Sam",
    "Fox,Max,B,,,,3/7/2010 10:00,,,,,n/a,,,,,,,,Poe,Al",
]


def test_visit_fixture(spark):
    v = visit_fields(lines_df(spark, VISITS), twelve_hour_appointment=True)
    report = [r.line for r in visits.punctuality_lines(visits.hourly_punctuality(v)).orderBy("hour").collect()]
    assert report == ["09\t3, 1, -25.0, 2, 725.0, 491.7", "14\t1, 0, 0.0, 0, 0.0, 0.0"]
    spans = visits.span_with_sentinels(visits.span_state(v))
    lines = [r.line for r in visits.visitor_span_lines(spans).orderBy("visitor").collect()]
    assert lines == [
        "Jo A Doe \t03/01/2010 09:00\t03/03/2010 02:30\t3",
        "Kim  Lee \t03/05/2010 12:30\t03/05/2010 09:00\t3",
        "Max B Fox \t01/01/3000 12:00\t01/01/1000 12:00\t0",
    ]
    assert rows(visits.top_meetings(v, 3), "meeting", "count") == [
        ("Fox Max B; Poe Al", 1), ("Doe Jo A; Roe Sam", 2), ("Lee Kim ; Roe Sam", 3)
    ]
    spans_str = {r.visitor: (r.first_visit, r.last_visit) for r in visits.visitor_span(v).collect()}
    assert spans_str["Max B Fox "] == ("3000-01-01 00:00", "1000-01-01 00:00")
    assert spans_str["Kim  Lee "] == ("2010-03-05 00:30", "2010-03-05 09:00")


def test_sample_visits_extremes(spark):
    v = ingest_visits(lines_df(spark, VISITS))
    everything = sorted(rows(visits.sample_visits(v, 1.0), "line_id", "line"))
    assert [r[0] for r in everything] == [0, 10, 20, 30, 40]
    assert everything[0][1] == "Doe,Jo,A,,,,3/1/2010 8:50,,,,,3/1/2010 9:00,,,,,,,,Roe,Sam"
    assert visits.sample_visits(v, 0.0).count() == 0
    assert visits.sample_visits(v, 5.0).count() == 5


def test_lenient_time_parse(spark):
    # Made-up time variants: padding, seconds with AM/PM, two-digit year, day rollover, date only, n/a.
    values = ["03/01/2010 08:05", "3/2/2010 9:25:59 PM", "1/5/10 7:00", "2/30/2011 0:00", "3/1/2010", "n/a",
              "  4/1/2012  13:61"]
    lines = [",,,,,,,,,,," + s for s in values]
    got = [r.appointment for r in ingest_visits(lines_df(spark, lines)).orderBy("line_id").collect()]
    assert got == [
        dt.datetime(2010, 3, 1, 8, 5), dt.datetime(2010, 3, 2, 9, 25), dt.datetime(10, 1, 5, 7, 0),
        dt.datetime(2011, 3, 2, 0, 0), None, None, dt.datetime(2012, 4, 1, 14, 1),
    ]


def test_offsets_ignore_the_session_time_zone(spark):
    # Made-up visits across the 2010 daylight-saving changes of New York: wall-clock minutes count.
    rows_in = [
        "A,B,,,,,3/13/2010 23:00,,,,,3/14/2010 2:30,,,,,,,,X,Y",
        "A,B,,,,,11/7/2010 0:30,,,,,11/7/2010 2:30,,,,,,,,X,Y",
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(rows(visits.arrival_offsets(ingest_visits(lines_df(spark, rows_in))), "line_id", "hour", "minutes"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(0, "02", 210), (10, "02", 120)]
