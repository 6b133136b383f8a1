"""Visitor-log analyses: samples, punctuality, visitor spans, meetings and daily counts.

Every analysis starts from the narrow per-line projection of
:func:`tallyline.sources.ingest.visit_fields` (split, lenient time parse) in
the scan stage. Groupings by hour (24 keys), by day, by visitee or by visitor
all use map-side partial aggregation, so a visitee such as the public tours
office that holds a large share of all lines is reduced inside each task
before the single shuffle on the grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import field, split_fields, strip_trailing_commas
from tallyline.functions.time import hour_label, iso_minute, minutes_between, twelve_hour_minute
from tallyline.operators.aggregates import count_by, time_span
from tallyline.operators.prefix import preceding_max
from tallyline.operators.projection import evaluate_once
from tallyline.operators.sampling import bernoulli_sample, keyed_sample
from tallyline.operators.topn import top_n
from tallyline.session import reliable_checkpoint
from tallyline.sources.ingest import RELEASE_DATE

# Offsets (appointment minus arrival, minutes) kept by the punctuality analyses.
MIN_OFFSET, MAX_OFFSET = -1439, 1440

# Span values of a visitor without a readable appointment.
NO_FIRST_VISIT = (3000, 1, 1)
NO_LAST_VISIT = (1000, 1, 1)

# How late (in minutes behind the newest appointment seen) a line must be to count as late.
LATE_LINE_MINUTES = 30 * 1440


def valid_visits(visits: DataFrame, *cols: str) -> DataFrame:
    """Visits whose arrival and appointment both parse (only ``cols`` when given)."""
    needed = list(dict.fromkeys([*cols, "arrival", "appointment"])) if cols else visits.columns
    parsed = evaluate_once(visits, *needed)
    return parsed.where(F.col("arrival").isNotNull() & F.col("appointment").isNotNull())


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.select("line_id", strip_trailing_commas("raw").alias("line"))


def sample_visits(visits: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Each valid visit kept independently with probability ``fraction``: ``line_id, line``."""
    return _sample_rows(bernoulli_sample(valid_visits(visits, "line_id", "raw"), fraction, seed))


def keyed_visit_sample(visits: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Valid visits whose ``md5('<seed>:<line_id>')`` falls below ``fraction``: reproducible anywhere."""
    return _sample_rows(keyed_sample(valid_visits(visits, "line_id", "raw"), F.col("line_id"), fraction, seed))


def arrival_offsets(visits: DataFrame, *extra: Column) -> DataFrame:
    """``line_id, hour, minutes`` (plus ``extra`` columns) for offsets within -1439..1440."""
    minutes = minutes_between(F.col("arrival"), F.col("appointment"))
    extra_names = [f"_extra{i}" for i in range(len(extra))]
    visits = visits.select("line_id", "arrival", "appointment", *[c.alias(n) for c, n in zip(extra, extra_names)])
    return (
        valid_visits(visits)
        .select("line_id", hour_label(F.col("appointment")).alias("hour"), minutes.alias("minutes"), *extra_names)
        .where(F.col("minutes").between(MIN_OFFSET, MAX_OFFSET))
    )


def offset_summary(offsets: DataFrame, key: str) -> DataFrame:
    """Per ``key``: visits, late/early counts and means (0.0 when empty), mean absolute offset."""
    m = F.col("minutes")
    return offsets.groupBy(key).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(m < 0).cast("bigint").alias("late"),
        F.coalesce(F.avg(F.when(m < 0, m)), F.lit(0.0)).alias("avg_late"),
        F.count_if(m > 0).cast("bigint").alias("early"),
        F.coalesce(F.avg(F.when(m > 0, m)), F.lit(0.0)).alias("avg_early"),
        F.avg(F.abs(m)).cast("double").alias("avg_abs_error"),
    )


def hourly_punctuality(visits: DataFrame) -> DataFrame:
    """Lateness and earliness by appointment hour."""
    return offset_summary(arrival_offsets(visits), "hour")


def punctuality_lines(summary: DataFrame) -> DataFrame:
    """Report lines ``HH TAB visits, late, avg_late, early, avg_early, avg_abs_error`` with ``hour``."""
    line = F.format_string(
        "%s\t%d, %d, %.1f, %d, %.1f, %.1f",
        "hour", "visits", "late", "avg_late", "early", "avg_early", "avg_abs_error",
    )
    return summary.select(line.alias("line"), "hour")


def visitee_key() -> Column:
    """``visitee_last + ' ' + visitee_first``."""
    return F.concat_ws(" ", "visitee_last", "visitee_first")


def visitee_punctuality(visits: DataFrame) -> DataFrame:
    """Lateness and earliness per visitee."""
    offsets = arrival_offsets(visits, visitee_key()).withColumnRenamed("_extra0", "visitee")
    return offset_summary(offsets, "visitee")


def visitor_key() -> Column:
    """``first + ' ' + mid + ' ' + last + ' '``, exact strings, trailing space included."""
    return F.concat(F.concat_ws(" ", "visitor_first", "visitor_mid", "visitor_last"), F.lit(" "))


def meeting_key() -> Column:
    """``last first mid; visitee_last visitee_first`` with single-space joins."""
    return F.concat(
        F.concat_ws(" ", "visitor_last", "visitor_first", "visitor_mid"),
        F.lit("; "),
        F.concat_ws(" ", "visitee_last", "visitee_first"),
    )


def span_state(visits: DataFrame, appointment: str = "appointment12") -> DataFrame:
    """Per visitor: earliest, latest and number of readable appointments (NULL spans when none)."""
    return time_span(visits, visitor_key().alias("visitor"), appointment)


def _sentinel(ymd: tuple[int, int, int]) -> Column:
    return F.make_timestamp_ntz(F.lit(ymd[0]), F.lit(ymd[1]), F.lit(ymd[2]), F.lit(0), F.lit(0), F.lit(0))


def span_with_sentinels(state: DataFrame) -> DataFrame:
    """``visitor, first_ts, last_ts, visits`` with the sentinel dates for visitors without appointments."""
    return state.select(
        "visitor",
        F.coalesce("first_ts", _sentinel(NO_FIRST_VISIT)).alias("first_ts"),
        F.coalesce("last_ts", _sentinel(NO_LAST_VISIT)).alias("last_ts"),
        F.col("visits").cast("bigint").alias("visits"),
    )


def format_span(spans: DataFrame) -> DataFrame:
    """Spans as ``visitor, first_visit, last_visit`` strings (``yyyy-MM-dd HH:mm``) and ``visits``."""
    return spans.select(
        "visitor",
        iso_minute(F.col("first_ts")).alias("first_visit"),
        iso_minute(F.col("last_ts")).alias("last_visit"),
        "visits",
    )


def visitor_span(visits: DataFrame) -> DataFrame:
    """First and last appointment (12-hour reading) and appointment count per visitor."""
    return format_span(span_with_sentinels(span_state(visits)))


def visitor_span_corrected(visits: DataFrame) -> DataFrame:
    """First and last appointment on the 24-hour clock; NULL spans for visitors without any."""
    state = span_state(visits, "appointment")
    return state.select(
        "visitor",
        F.col("first_ts").alias("first_visit"),
        F.col("last_ts").alias("last_visit"),
        F.col("visits").cast("bigint").alias("visits"),
    )


def visitor_span_lines(spans: DataFrame) -> DataFrame:
    """Report lines ``visitor TAB MM/dd/yyyy hh:mm TAB MM/dd/yyyy hh:mm TAB visits`` with ``visitor``."""
    line = F.concat_ws(
        "\t",
        "visitor",
        twelve_hour_minute(F.col("first_ts")),
        twelve_hour_minute(F.col("last_ts")),
        F.col("visits").cast("string"),
    )
    return spans.select(line.alias("line"), "visitor")


def meeting_counts(visits: DataFrame) -> DataFrame:
    """Lines per visitor/visitee pair, every line counted."""
    return count_by(visits, meeting_key().alias("meeting"))


def top_meetings(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent pairs (larger string wins a tie), ascending ``(count, meeting)``."""
    return top_n(meeting_counts(visits), "count", "meeting", n)


def top_visitees(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` visitees with the most lines."""
    counts = count_by(visits, visitee_key().alias("visitee"))
    return top_n(counts, "count", "visitee", n)


def top_visitors(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` visitors with the most readable appointments."""
    spans = span_state(visits).select("visitor", F.col("visits").cast("bigint").alias("visits"))
    return top_n(spans, "visits", "visitor", n)


def daily_visits(visits: DataFrame) -> DataFrame:
    """Per appointment date: appointments, and how many of them have a readable arrival."""
    return (
        evaluate_once(visits, "appointment", "arrival")
        .where(F.col("appointment").isNotNull())
        .groupBy(F.to_date("appointment").alias("day"))
        .agg(F.count(F.lit(1)).alias("appointments"), F.count("arrival").alias("arrivals"))
    )


def visit_duplicates(lines: DataFrame) -> DataFrame:
    """Line texts on two or more rows: ``line, copies, first_line_id``."""
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )


def approx_distinct_visitors_by_hour(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per appointment hour."""
    keyed = visits.select("appointment", visitor_key().alias("visitor"))
    return (
        evaluate_once(keyed)
        .where(F.col("appointment").isNotNull())
        .groupBy(hour_label(F.col("appointment")).alias("hour"))
        .agg(F.approx_count_distinct("visitor", rsd).cast("bigint").alias("visitors_est"))
    )


def approx_offset_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour: exact visit count and approximate median and 90th percentile of offsets.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns actual values with a rank error of at most ``N / accuracy``.
    """
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (
        arrival_offsets(visits)
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("visits"), q.alias("q"))
        .select("hour", "visits", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )


def visitor_retention(visits: DataFrame) -> DataFrame:
    """How many visitors first seen in ``first_month`` have an appointment in ``month``.

    Each visitor is reduced to the set of their months, one entry per calendar month.
    """
    keyed = evaluate_once(visits.select("appointment", visitor_key().alias("visitor")))
    month = F.trunc(F.to_date("appointment"), "month")
    months = keyed.where(F.col("appointment").isNotNull()).groupBy("visitor").agg(F.collect_set(month).alias("months"))
    seen = months.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    return seen.groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("visitors"))


def visitors_in_common(visits: DataFrame, precision: int = 16) -> DataFrame:
    """About how many visitors have an appointment in both of two months: ``month, other_month, common_est``.

    Each month is reduced to one sketch of at most ``2 ** precision`` hashes, and the sketches
    are intersected in pairs. Months with fewer visitors than that are counted exactly.
    """
    keyed = evaluate_once(visits.select("appointment", visitor_key().alias("visitor"))).where(F.col("appointment").isNotNull())
    month = F.trunc(F.to_date("appointment"), "month").alias("month")
    sketches = keyed.groupBy(month).agg(F.theta_sketch_agg("visitor", precision).alias("seen")).transform(reliable_checkpoint)
    other = sketches.toDF("other_month", "other_seen")
    common = F.theta_sketch_estimate(F.theta_intersection("seen", "other_seen")).cast("bigint")
    return sketches.join(other, F.col("month") < F.col("other_month")).select("month", "other_month", common.alias("common_est"))


def visits_per_visitee_sample(visits: DataFrame, k: int = 10) -> DataFrame:
    """``k`` valid visits of every visitee at random, or all if there are fewer: ``line_id, visitee_last, visitee_first, line``.

    Every visit draws a number and the ``k`` smallest stay. Each task keeps only its own
    ``k`` smallest of a visitee, so those with very many visits are no burden.
    """
    drawn = valid_visits(visits, "line_id", "visitee_last", "visitee_first", "raw").withColumn("draw", F.rand())
    place = F.row_number().over(Window.partitionBy("visitee_last", "visitee_first").orderBy("draw"))
    return drawn.withColumn("place", place).where(F.col("place") <= k).select(
        "line_id", "visitee_last", "visitee_first", strip_trailing_commas("raw").alias("line")
    )


def late_visit_lines(visits: DataFrame, late_minutes: int = LATE_LINE_MINUTES) -> DataFrame:
    """Lines whose appointment is over ``late_minutes`` behind the newest earlier appointment."""
    # The narrow (line_id, appointment) projection is checkpointed: the running
    # maximum reads it twice (per-bucket maxima and per-row windows), and
    # rereading it is far cheaper than scanning and parsing the raw lines again.
    appts = (
        evaluate_once(visits, "line_id", "appointment").where(F.col("appointment").isNotNull()).transform(reliable_checkpoint)
    )
    with_max = preceding_max(appts, "line_id", "appointment", "newest_before")
    lag = minutes_between(F.col("appointment"), F.col("newest_before"))
    return with_max.where(F.col("newest_before").isNotNull() & (lag > late_minutes)).select(
        "line_id", "appointment", lag.alias("lag_minutes")
    )


def release_month(lines: DataFrame) -> DataFrame:
    """Each line with ``batch`` = its release month ``yyyy-MM``, or NULL when field 27 is not a date."""
    text = field(split_fields(F.col("line")), RELEASE_DATE)
    is_date = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return lines.withColumn("batch", F.when(is_date, F.substring(text, 1, 7)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests as an oracle.
# ---------------------------------------------------------------------------


def _lenient_sql(expr: str, twelve_hour: bool = False) -> str:
    pat = r"'^\s*(\d{1,4})/(\d{1,4})/(\d{1,4}) +(\d{1,4}):(\d{1,4})'"
    g = [f"try_cast(regexp_extract({expr}, {pat}, {i}) as bigint)" for i in range(1, 6)]
    hour = f"(case when {g[3]} = 12 then 0 else {g[3]} end)" if twelve_hour else g[3]
    return (
        f"(make_timestamp({g[2]}, 1, 1, 0, 0, 0) + to_months(cast({g[0]} - 1 as integer))"
        f" + to_minutes(({g[1]} - 1) * 1440 + {hour} * 60 + {g[4]}))"
    )


VISITS_SQL = f"""
with f as (select line_id, line, string_split(line, ',') as p from visit_lines)
select line_id,
       coalesce(p[1], '') as visitor_last, coalesce(p[2], '') as visitor_first, coalesce(p[3], '') as visitor_mid,
       cast({_lenient_sql("coalesce(p[7], '')")} as timestamp) as arrival,
       cast({_lenient_sql("coalesce(p[12], '')")} as timestamp) as appointment,
       cast({_lenient_sql("coalesce(p[12], '')", True)} as timestamp) as appointment12,
       coalesce(p[20], '') as visitee_last, coalesce(p[21], '') as visitee_first,
       line as raw
from f
"""

INGEST_VISITS_SQL = f"""
select line_id, visitor_last, visitor_first, visitor_mid, arrival, appointment, visitee_last, visitee_first, raw
from ({VISITS_SQL}) v
"""

INVALID_VISIT_LINES_SQL = f"""
select line_id, raw as line,
       case when arrival is null and appointment is null then 'both'
            when arrival is null then 'arrival' else 'appointment' end as reason
from ({VISITS_SQL}) v where arrival is null or appointment is null
"""

KEYED_VISIT_SAMPLE_SQL = f"""
select line_id, regexp_replace(raw, ',+$', '') as line from ({VISITS_SQL}) v
where arrival is not null and appointment is not null
  and ('0x' || substr(md5('42:' || cast(line_id as varchar)), 1, 8))::ubigint < 0.1 * 4294967296
"""

ARRIVAL_OFFSETS_SQL = f"""
select line_id, hour, minutes from (
  select line_id, lpad(cast(hour(appointment) as varchar), 2, '0') as hour,
         cast(date_diff('minute', arrival, appointment) as bigint) as minutes,
         visitee_last || ' ' || visitee_first as visitee
  from ({VISITS_SQL}) v where arrival is not null and appointment is not null
) o where minutes between -1439 and 1440
"""


def _offset_summary_sql(key: str) -> str:
    source = ARRIVAL_OFFSETS_SQL.replace("select line_id, hour, minutes from (", f"select line_id, {key}, minutes from (", 1)
    return f"""
select {key}, cast(count(*) as bigint) as visits,
       cast(count(*) filter (where minutes < 0) as bigint) as late,
       coalesce(avg(minutes) filter (where minutes < 0), 0.0) as avg_late,
       cast(count(*) filter (where minutes > 0) as bigint) as early,
       coalesce(avg(minutes) filter (where minutes > 0), 0.0) as avg_early,
       avg(abs(minutes)) as avg_abs_error
from ({source}) o group by {key}
"""


HOURLY_PUNCTUALITY_SQL = _offset_summary_sql("hour")
VISITEE_PUNCTUALITY_SQL = _offset_summary_sql("visitee")

_SPAN_SQL = f"""
select visitor_first || ' ' || visitor_mid || ' ' || visitor_last || ' ' as visitor,
       min(appointment12) as first_ts, max(appointment12) as last_ts, count(appointment12) as visits
from ({VISITS_SQL}) v group by 1
"""

VISITOR_SPAN_SQL = f"""
select visitor,
       coalesce(strftime(first_ts, '%Y-%m-%d %H:%M'), '3000-01-01 00:00') as first_visit,
       coalesce(strftime(last_ts, '%Y-%m-%d %H:%M'), '1000-01-01 00:00') as last_visit,
       cast(visits as bigint) as visits
from ({_SPAN_SQL}) s
"""

VISITOR_SPAN_CORRECTED_SQL = f"""
select visitor_first || ' ' || visitor_mid || ' ' || visitor_last || ' ' as visitor,
       min(appointment) as first_visit, max(appointment) as last_visit, cast(count(appointment) as bigint) as visits
from ({VISITS_SQL}) v group by 1
"""

MEETING_COUNTS_SQL = f"""
select visitor_last || ' ' || visitor_first || ' ' || visitor_mid || '; ' || visitee_last || ' ' || visitee_first
         as meeting, cast(count(*) as bigint) as count
from ({VISITS_SQL}) v group by 1
"""

TOP_MEETINGS_SQL = f"""
select meeting, count from ({MEETING_COUNTS_SQL}) m order by count desc, encode(meeting) desc limit 10
"""

MEETING_COUNT_STATS_SQL = f"""
with t as (select count as c from ({TOP_MEETINGS_SQL}) x),
a as (select count(*) as k, sum(c) as s, min(c) as mn, max(c) as mx, sum(c * c) as sq from t),
m as (select k, s, mn, mx, sq, s // 10 as mean from a where k > 0)
select stat, cast(value as bigint) as value from (
  select 'Mean' as stat, mean as value from m union all
  select 'Sum', s from m union all
  select 'Minimum', mn from m union all
  select 'Maximum', mx from m union all
  select 'Variance', (sq - 2 * mean * s + k * mean * mean) // 10 from m)
"""

TOP_VISITEES_SQL = f"""
select visitee_last || ' ' || visitee_first as visitee, cast(count(*) as bigint) as count
from ({VISITS_SQL}) v group by 1 order by count desc, encode(visitee) desc limit 10
"""

TOP_VISITORS_SQL = f"""
select visitor, cast(visits as bigint) as visits from ({_SPAN_SQL}) s
order by visits desc, encode(visitor) desc limit 10
"""

DAILY_VISITS_SQL = f"""
select cast(appointment as date) as day, cast(count(*) as bigint) as appointments,
       cast(count(arrival) as bigint) as arrivals
from ({VISITS_SQL}) v where appointment is not null group by 1
"""

VISIT_DUPLICATES_SQL = """
select line, cast(count(*) as bigint) as copies, min(line_id) as first_line_id
from visit_lines group by line having count(*) >= 2
"""

LATE_VISIT_LINES_SQL = f"""
with a as (select line_id, appointment from ({VISITS_SQL}) v where appointment is not null),
m as (select line_id, appointment,
             max(appointment) over (order by line_id rows between unbounded preceding and 1 preceding) as newest
      from a)
select line_id, appointment, cast(date_diff('minute', appointment, newest) as bigint) as lag_minutes
from m where newest is not null and date_diff('minute', appointment, newest) > 43200
"""

HOURLY_VISIT_WINDOWS_SQL = f"""
select date_trunc('hour', appointment) as window_start,
       date_trunc('hour', appointment) + interval 1 hour as window_end,
       cast(count(*) as bigint) as appointments
from ({VISITS_SQL}) v where appointment is not null group by 1, 2
"""

VISIT_STREAM_DEDUP_SQL = "select min(line_id) as line_id, line from visit_lines group by line"

VISITOR_RETENTION_SQL = f"""
with seen as (
  select distinct visitor_first || ' ' || visitor_mid || ' ' || visitor_last || ' ' as visitor,
         cast(date_trunc('month', appointment) as date) as month
  from ({INGEST_VISITS_SQL}) v where appointment is not null
),
firsts as (select visitor, min(month) as first_month from seen group by visitor)
select first_month, month, count(*) as visitors from seen join firsts using (visitor) group by first_month, month
"""

VISITORS_IN_COMMON_SQL = f"""
with seen as (
  select distinct visitor_first || ' ' || visitor_mid || ' ' || visitor_last || ' ' as visitor,
         cast(date_trunc('month', appointment) as date) as month
  from ({INGEST_VISITS_SQL}) v where appointment is not null
),
months as (select distinct month from seen),
common as (select a.month as m, b.month as o, count(*) as n from seen a join seen b using (visitor) where a.month < b.month group by all)
select a.month, b.month as other_month, coalesce(n, 0) as common_est
from months a join months b on a.month < b.month left join common on m = a.month and o = b.month
"""

VISIT_SERIES_SQL = f"""
with v as (
  select visitor_first || ' ' || visitor_mid || ' ' || visitor_last || ' ' as visitor, appointment
  from ({VISITS_SQL}) v where appointment is not null
),
gaps as (select *, lag(appointment) over (partition by visitor order by appointment) as before from v),
numbered as (
  select *, count(*) filter (before is null or date_diff('minute', before, appointment) >= 43200)
            over (partition by visitor order by appointment) as series
  from gaps
)
select visitor, min(appointment) as first_visit, max(appointment) as last_visit, count(*) as visits
from numbered group by visitor, series
"""

VISIT_RELEASE_LOAD_SQL = f"""
with v as (
  select coalesce(string_split(raw, ',')[28], '') as day, arrival is null or appointment is null as bad,
         row_number() over (partition by raw order by line_id) > 1 as again
  from ({VISITS_SQL}) v
)
select case when regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') and try_cast(day as date) is not null
            then day[1:7] else '' end as release,
       count(*) as lines, count(*) filter (again) as repeated, count(*) filter (bad and not again) as rejected,
       count(*) filter (not bad and not again) as loaded
from v group by 1
"""
