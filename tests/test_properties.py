"""Property tests: results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tallyline.functions.time import lenient_timestamp
from tallyline.sources.ingest import ingest_adjacency, ingest_web_graph

# Made-up adjacency lines over a handful of small page ids, some malformed.
ids = st.integers(min_value=-2, max_value=12)
adjacency_line = st.one_of(
    st.builds(lambda p, ts: f"{p}: " + " ".join(map(str, ts)), st.integers(1, 12), st.lists(ids, max_size=6)),
    st.sampled_from(["", "x1: 2", "3:4  5 ", "7:"]),
)


def expected_time(text: str):
    """Brute-force reading of a lenient 'M/d/y H:m...' value (None when it does not match)."""
    m = re.match(r"^\s*(\d{1,4})/(\d{1,4})/(\d{1,4}) +(\d{1,4}):(\d{1,4})", text)
    if not m:
        return None
    month, day, year, hour, minute = (int(g) for g in m.groups())
    y = year + (month - 1) // 12
    mo = (month - 1) % 12 + 1
    start = dt.datetime(y, mo, 1)
    return start + dt.timedelta(minutes=(day - 1) * 1440 + hour * 60 + minute)


time_text = st.builds(
    lambda mo, d, y, h, mi, pad, tail: f"{pad}{mo}/{d}/{y} {h}:{mi:02d}{tail}",
    st.integers(1, 30), st.integers(1, 40), st.integers(10, 3000), st.integers(0, 30), st.integers(0, 99),
    st.sampled_from(["", " ", "\t"]), st.sampled_from(["", ":59", ":05 PM", " AM", "x"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(time_text, st.sampled_from(["", "n/a", "3/1/2010", "1/2/3 4"])), min_size=1, max_size=30))
def test_lenient_time_parse_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", lenient_timestamp("v").alias("t")).collect()}
    assert got == {i: expected_time(v) for i, v in enumerate(values)}
