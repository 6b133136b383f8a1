"""Formatted report queries against lines rebuilt in Python from the typed results."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from tallyline.jobs import posts as post_jobs
from tallyline.jobs import visits as visit_jobs


def tenths(value: float) -> set[str]:
    """Accepted one-decimal forms: the nearest tenth of the exact binary value and of
    its shortest decimal form (they differ only beside a half), halves away from zero."""
    return {
        str(Decimal(v).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) for v in (value, repr(value))
    }


def matches(line: str, template: str, numbers: list[float]) -> bool:
    """Whether ``line`` is ``template`` with each ``{}`` filled by an accepted form of its number."""
    pieces = template.split("{}")
    rest = line
    for i, piece in enumerate(pieces[:-1]):
        if not rest.startswith(piece):
            return False
        rest = rest[len(piece):]
        for form in sorted(tenths(numbers[i]), key=len, reverse=True):
            if rest.startswith(form):
                rest = rest[len(form):]
                break
        else:
            return False
    return rest == pieces[-1]


def test_tag_stats_report_lines(spark, sf001):
    stats = sorted(post_jobs.tag_answer_stats(spark, sf001).collect(), key=lambda r: (-r.solved, r.tag.encode()))
    lines = [r.line for r in post_jobs.tag_stats_report(spark, sf001).collect()]
    assert len(lines) == len(stats)
    for line, r in zip(lines, stats):
        template = f"{r.tag} \t {r.solved}  {{}}  |  {r.unsolved}  {{}}"
        assert matches(line, template, [r.avg_solved, r.avg_unsolved]), line


def test_punctuality_report_lines(spark, sf001):
    rows = sorted(visit_jobs.hourly_punctuality(spark, sf001).collect(), key=lambda r: r.hour)
    lines = [r.line for r in visit_jobs.punctuality_report(spark, sf001).collect()]
    assert len(lines) == len(rows)
    for line, r in zip(lines, rows):
        template = f"{r.hour}\t{r.visits}, {r.late}, {{}}, {r.early}, {{}}, {{}}"
        assert matches(line, template, [r.avg_late, r.avg_early, r.avg_abs_error]), line


def twelve_hour(text: str) -> str:
    """'yyyy-MM-dd HH:mm' as 'MM/dd/yyyy hh:mm' on a 12-hour clock without AM/PM."""
    date, clock = text.split(" ")
    year, month, day = date.split("-")
    hour, minute = clock.split(":")
    h = int(hour) % 12 or 12
    return f"{month}/{day}/{year} {h:02d}:{minute}"


def test_visitor_span_report_lines(spark, sf001):
    spans = sorted(visit_jobs.visitor_span(spark, sf001).collect(), key=lambda r: r.visitor.encode())
    expected = [
        f"{r.visitor}\t{twelve_hour(r.first_visit)}\t{twelve_hour(r.last_visit)}\t{r.visits}" for r in spans
    ]
    assert [r.line for r in visit_jobs.visitor_span_report(spark, sf001).collect()] == expected
