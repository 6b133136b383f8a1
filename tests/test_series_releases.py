"""Visit series and release loads: late lines, stops and repeated loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.plans.visits import release_month
from tallyline.sources.tables import read_table
from tallyline.streaming import releases
from tallyline.streaming.analyses import StreamRun
from tallyline.streaming.releases import VisitArchive
from tallyline.streaming.series import visit_series
from tallyline.streaming.sources import line_stream
from conftest import lines_df


def _visit(name: str, appointment: str, release: str = "2012-01-27") -> str:
    fields = [""] * 28
    fields[0], fields[6], fields[11], fields[27] = name, "1/1/2012 9:00", appointment, release
    return ",".join(fields)


def test_late_lines_extend_and_join_series(spark, scratch):
    # Invented visits: 31 January 10:00 is exactly 30 days after 1 January 10:00.
    batches = [
        [_visit("A", "1/1/2012 10:00"), _visit("A", "1/31/2012 10:00"), _visit("B", "1/1/2012 10:00"), "n/a"],
        [_visit("A", "5/1/2012 8:00"), _visit("B", "1/31/2012 9:59"), _visit("B", "1/31/2012 9:59")],
        [_visit("A", "1/15/2012 10:00"), _visit("C", "never")],
    ]
    run, found = StreamRun(f"{scratch}/checkpoint", f"{scratch}/table"), []
    for n, lines in enumerate(batches):
        lines_df(spark, lines, start=1000 * n).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        for _ in range(2):  # the second run finds nothing new
            rows = visit_series(line_stream(spark, f"{scratch}/lines"), run).collect()
        found.append(sorted((r.visitor.strip(), f"{r.first_visit:%m-%d}", f"{r.last_visit:%m-%d}", r.visits) for r in rows))
    assert found == [
        [("A", "01-01", "01-01", 1), ("A", "01-31", "01-31", 1), ("B", "01-01", "01-01", 1)],
        [("A", "01-01", "01-01", 1), ("A", "01-31", "01-31", 1), ("A", "05-01", "05-01", 1), ("B", "01-01", "01-31", 3)],
        [("A", "01-01", "01-31", 3), ("A", "05-01", "05-01", 1), ("B", "01-01", "01-31", 3)],
    ]


def test_releases_load_once(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "visit_lines")
    early = release_month(lines).where(F.coalesce("batch", F.lit("x")) < "2011").select("line_id", "line")
    archive = VisitArchive(spark, f"{scratch}/archive")
    archive.load(early)
    first = {r.release: r for r in archive.releases().collect()}
    archive.load(lines)
    archive.load(lines)
    counts = {r.release: r for r in archive.releases().collect()}
    assert 0 < len(first) < len(counts) and all(counts[k] == r for k, r in first.items())
    assert all(r.lines == r.repeated + r.rejected + r.loaded for r in counts.values())
    assert sum(r.lines for r in counts.values()) == lines.count()
    assert archive.visits().count() == sum(r.loaded for r in counts.values())
    assert archive.rejected().count() == sum(r.rejected for r in counts.values())


def test_a_load_that_stopped_is_done_again(spark, scratch, monkeypatch):
    lines = lines_df(spark, [_visit("A", "1/1/2012 10:00"), _visit("A", "1/1/2012 10:00"), _visit("B", "x", "soon"), ""])
    archive = VisitArchive(spark, scratch)
    with monkeypatch.context() as m:
        m.setattr(archive.record, "merge", lambda *_: None)  # the lines are written, but not recorded
        archive.load(lines)
    assert archive.visits().count() == 0
    archive.load(lines)
    assert sorted(map(tuple, archive.releases().collect())) == [("", 2, 0, 2, 0), ("2012-01", 2, 1, 0, 1)]
    assert [r.visitor_last for r in archive.visits().collect()] == ["A"]


def test_more_lines_are_dealt_to_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(releases, "LINES_PER_TASK", 5)
    archive = VisitArchive(spark, scratch)
    archive.load(lines_df(spark, [_visit(f"Visitor {k}", "1/1/2012 10:00") for k in range(200)]))
    assert archive.visits().select(F.input_file_name()).distinct().count() > 20  # a session's shuffles have 8 parts
    assert [tuple(r) for r in archive.releases().collect()] == [("2012-01", 200, 0, 0, 200)]
