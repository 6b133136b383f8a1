"""How many visitors are in the building at once.

A sweep line over arrivals and departures. Stays are cut at midnight, so every day is
counted by itself and has at most one change of the count for each minute, however many
visitors come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import field, split_fields
from tallyline.functions.time import lenient_timestamp, minutes_between
from tallyline.operators.projection import evaluate_once
from tallyline.plans.visits import VISITS_SQL, _lenient_sql, visitor_key
from tallyline.sources.ingest import visit_fields

DEPARTURE, APPOINTMENT_END = 8, 12
DAY = 1440
# Longer stays are taken for errors.
LONGEST_STAY = DAY


def stays(lines: DataFrame) -> DataFrame:
    """``visitor``, ``arrival`` and length in ``minutes`` of every believable stay.

    A stay ends with the departure or, when that cannot be read, with the appointment.
    """
    fields = split_fields(F.col("line"))
    end = F.coalesce(*[lenient_timestamp(field(fields, k)) for k in (DEPARTURE, APPOINTMENT_END)])
    visits = visit_fields(lines.withColumn("end", end), keep=["end"])
    timed = evaluate_once(visits.select(visitor_key().alias("visitor"), "arrival", minutes_between(F.col("arrival"), F.col("end")).alias("minutes")))
    return timed.where(F.col("minutes").between(1, LONGEST_STAY))


def building_occupancy(lines: DataFrame) -> DataFrame:
    """``day``, ``peak`` (most visitors inside at one minute) and ``peak_at`` (the first such minute)."""
    begin = F.hour("arrival") * 60 + F.minute("arrival")
    end, first_day = begin + F.col("minutes"), F.to_date("arrival")
    part = lambda day, a, b: F.struct(day.alias("day"), a.cast("int").alias("begin"), b.cast("int").alias("end"))
    days = F.array(
        part(first_day, begin, F.least(end, F.lit(DAY))),
        part(F.date_add(first_day, 1), F.lit(0), end - DAY),
    )
    inside = stays(lines).select("visitor", F.inline(days)).where("end > begin")
    # A visitor has at most one row a day for each minute of arrival, and of those only what no earlier one covers.
    merged = inside.groupBy("day", "visitor", "begin").agg(F.max("end").alias("end"))
    before = Window.partitionBy("day", "visitor").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    alone = merged.withColumn("begin", F.greatest("begin", F.max("end").over(before))).where("end > begin")

    change = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))
    changes = alone.select("day", F.inline(change)).groupBy("day", "at").agg(F.sum("n").alias("n"))
    count = changes.withColumn("count", F.sum("n").over(Window.partitionBy("day").orderBy("at")))
    peak = count.groupBy("day").agg(F.max("count").alias("peak"), F.min_by("at", F.struct(-F.col("count"), "at")).alias("at"))
    date = [part("day") for part in (F.year, F.month, F.day)]
    minute = F.make_timestamp_ntz(*date, F.floor(F.col("at") / 60).cast("int"), F.col("at") % 60, F.lit(0))
    return peak.select("day", "peak", minute.alias("peak_at"))


# Reference SQL (DuckDB): every minute of every stay.
BUILDING_OCCUPANCY_SQL = f"""
with v as (
  select visitor_first || ' ' || visitor_mid || ' ' || visitor_last || ' ' as visitor, arrival,
         coalesce(cast({_lenient_sql("coalesce(string_split(raw, ',')[9], '')")} as timestamp),
                  cast({_lenient_sql("coalesce(string_split(raw, ',')[13], '')")} as timestamp)) as leaves
  from ({VISITS_SQL}) x
),
m as (
  select distinct visitor, arrival + to_minutes(unnest(range(0, date_diff('minute', arrival, leaves)))) as minute
  from v where date_diff('minute', arrival, leaves) between 1 and 1440
),
c as (select minute, count(*) as inside from m group by minute)
select cast(minute as date) as day, max(inside) as peak, min_by(minute, (-inside, minute)) as peak_at from c group by 1
"""
