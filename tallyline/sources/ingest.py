"""Ingest: raw text lines into typed tables, with malformed lines set aside.

Each ingest is a narrow, per-row projection (split, regex, ``try_cast``) that
runs in the scan stage with no shuffle, so it scales with the number of input
splits. Valid and invalid lines come from the same parsed projection, so
together they account for every input ``line_id`` exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import (
    ADJACENCY_DELIMITERS,
    field,
    split_fields,
    split_on_chars,
    strict_integer,
)
from tallyline.functions.time import lenient_timestamp
from tallyline.operators.projection import evaluate_once

# ---------------------------------------------------------------------------
# Link graphs: "PAGE: T1 T2 ..." lines
# ---------------------------------------------------------------------------


def _tail(arr: str) -> Column:
    """All elements after the first (empty for arrays of length 0 or 1).

    The length is clamped at 0 because the optimizer may evaluate the
    expression on rows a later filter discards.
    """
    return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))


def _adjacency_tokens(line: Column) -> Column:
    return split_on_chars(line, ADJACENCY_DELIMITERS)


def _integer_adjacency(lines: DataFrame) -> DataFrame:
    tokens = _adjacency_tokens(F.col("line"))
    ids = F.transform(tokens, lambda t: strict_integer(t, "bigint"))
    parsed = evaluate_once(lines.select("line_id", "line", ids.alias("ids")))
    return parsed.withColumn(
        "valid", F.coalesce((F.size("ids") > 0) & F.forall("ids", lambda x: x.isNotNull()), F.lit(False))
    )


def ingest_adjacency(lines: DataFrame) -> DataFrame:
    """Integer link-graph lines into ``line_id, page, links array<bigint>``.

    Tokens are the maximal runs of characters other than ``:`` and space, so
    ``12:5 6``, ``12: 5  6 `` and ``12: 5 6`` read alike. A line is kept when
    it has a token and every token is a 64-bit base-10 integer; the first is
    the page and the rest, in order, its links (duplicates, self-links, 0 and
    negative targets kept; an empty array when there are none).
    """
    parsed = _integer_adjacency(lines).where("valid")
    return parsed.select(
        "line_id",
        F.get("ids", 0).alias("page"),
        _tail("ids").alias("links"),
    )


def invalid_adjacency_lines(lines: DataFrame) -> DataFrame:
    """The lines :func:`ingest_adjacency` rejects (empty, non-numeric or oversized ids)."""
    return _integer_adjacency(lines).where(~F.col("valid")).select("line_id", "line")


def ingest_web_graph(lines: DataFrame) -> DataFrame:
    """String-id web graph lines into ``line_id, page, links array<string>``.

    Ids are exact strings: tabs, case and decomposed accents are part of the
    id, and ``Portal:Name`` is the two tokens ``Portal`` and ``Name``. A line
    without tokens gives no row.
    """
    tokens = _adjacency_tokens(F.col("line"))
    return (
        lines.select("line_id", tokens.alias("tokens"))
        .where(F.size("tokens") > 0)
        .select(
            "line_id",
            F.get("tokens", 0).alias("page"),
            _tail("tokens").alias("links"),
        )
    )


def invalid_web_lines(lines: DataFrame) -> DataFrame:
    """Web-graph lines that give no adjacency row (no token: empty, blank or only colons)."""
    tokens = _adjacency_tokens(F.col("line"))
    return lines.where(F.coalesce(F.size(tokens), F.lit(0)) <= 0).select("line_id", "line")


# ---------------------------------------------------------------------------
# Q&A posts: "type,id,accepted,parent,score,tag" lines, no quoting
# ---------------------------------------------------------------------------

QUESTION = 1
ANSWER = 2


def _parsed_posts(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("line"))
    post_type = strict_integer(field(fields, 0), "int")
    post_id = strict_integer(field(fields, 1), "bigint")
    parent_id = strict_integer(field(fields, 3), "bigint")
    parsed = lines.select(
        "line_id",
        "line",
        post_type.alias("post_type"),
        post_id.alias("post_id"),
        field(fields, 2).alias("accepted_answer"),
        parent_id.alias("parent_id"),
        field(fields, 5).alias("tag"),
    )
    return evaluate_once(parsed).withColumn(
        "valid",
        F.coalesce(
            F.col("post_type").isNotNull()
            & F.col("post_id").isNotNull()
            & ((F.col("post_type") != ANSWER) | F.col("parent_id").isNotNull()),
            F.lit(False),
        ),
    )


def ingest_posts(lines: DataFrame) -> DataFrame:
    """Comma-separated post lines into a typed posts table.

    Columns ``line_id, post_type, post_id, accepted_answer, parent_id, tag``.
    Fields are the pieces between commas ('' past the end of a short line);
    a line is kept when its type and id are integers and, for an answer, its
    parent id is too. Tags and accepted ids are kept exactly as written.
    """
    return _parsed_posts(lines).where("valid").drop("line", "valid")


def invalid_post_lines(lines: DataFrame) -> DataFrame:
    """The post lines :func:`ingest_posts` rejects, as ``line_id, line``."""
    return _parsed_posts(lines).where(~F.col("valid")).select("line_id", "line")


def load_check(lines: DataFrame, source: str) -> DataFrame:
    """How many of the ``link_lines`` or ``post_lines`` are bad, and which comes first.

    One row: ``source, lines, bad_lines, first_bad_id, first_bad_line``. A line is bad
    when the ingest of its table gives no row for it.
    """
    parse = {"link_lines": _integer_adjacency, "post_lines": _parsed_posts}[source]
    bad = ~F.col("valid")
    counted = parse(lines).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("bad_lines"),
        F.min(F.when(bad, F.struct("line_id", "line"))).alias("first"),
    )
    return counted.select(
        F.lit(source).alias("source"),
        "lines",
        "bad_lines",
        F.col("first.line_id").alias("first_bad_id"),
        F.col("first.line").alias("first_bad_line"),
    )


# ---------------------------------------------------------------------------
# Visitor log: 28 comma-separated fields, no quoting
# ---------------------------------------------------------------------------

VISITOR_LAST, VISITOR_FIRST, VISITOR_MID = 0, 1, 2
ARRIVAL, APPOINTMENT = 6, 11
VISITEE_LAST, VISITEE_FIRST = 19, 20
RELEASE_DATE = 27


def visit_fields(
    lines: DataFrame, twelve_hour_appointment: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """Every visit line with the fields the analyses use (no line is dropped).

    ``appointment12`` is the appointment read on a 12-hour clock (hour 12 is
    0), which is how the visitor-span reports read it. Columns named in
    ``keep`` are passed through.
    """
    fields = split_fields(F.col("line"))
    cols = [
        "line_id",
        field(fields, VISITOR_LAST).alias("visitor_last"),
        field(fields, VISITOR_FIRST).alias("visitor_first"),
        field(fields, VISITOR_MID).alias("visitor_mid"),
        lenient_timestamp(field(fields, ARRIVAL)).alias("arrival"),
        lenient_timestamp(field(fields, APPOINTMENT)).alias("appointment"),
        field(fields, VISITEE_LAST).alias("visitee_last"),
        field(fields, VISITEE_FIRST).alias("visitee_first"),
        F.col("line").alias("raw"),
    ]
    if twelve_hour_appointment:
        cols.append(lenient_timestamp(field(fields, APPOINTMENT), twelve_hour=True).alias("appointment12"))
    return lines.select(*cols, *(keep or []))


def ingest_visits(lines: DataFrame) -> DataFrame:
    """Visitor-log lines into a typed visits table, one row per line.

    Columns ``line_id, visitor_last, visitor_first, visitor_mid, arrival,
    appointment, visitee_last, visitee_first, raw``. Arrival (field 6) and
    appointment (field 11) are parsed leniently (see
    :func:`tallyline.functions.time.lenient_timestamp`) and are NULL when
    unreadable; names are kept exactly as written.
    """
    return visit_fields(lines)


def invalid_visit_lines(lines: DataFrame) -> DataFrame:
    """Visit lines lacking a readable arrival or appointment, with the reason.

    ``reason`` is ``arrival`` or ``appointment`` when only that time is
    unreadable, ``both`` when neither parses.
    """
    visits = evaluate_once(ingest_visits(lines), "line_id", "raw", "arrival", "appointment")
    reason = (
        F.when(F.col("arrival").isNull() & F.col("appointment").isNull(), "both")
        .when(F.col("arrival").isNull(), "arrival")
        .otherwise("appointment")
    )
    return visits.where(F.col("arrival").isNull() | F.col("appointment").isNull()).select(
        "line_id", F.col("raw").alias("line"), reason.alias("reason")
    )

