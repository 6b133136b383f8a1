"""Visitors whose name is written in several ways.

Names are compared by keys instead of in pairs. Two last names of one length that differ
in one character are equal once the character at that place is taken out, so all names
with the same rest and place are within one replacement of each other. A name with one
character more becomes the shorter one when that character is taken out. Every name is
therefore linked to one other name per key, whatever the size of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import normalise_token
from tallyline.operators.components import components
from tallyline.plans.visits import VISITS_SQL
from tallyline.session import stored

# Shorter last names must be equal.
LEAST_LENGTH = 5
_SPELLING = ["visitor_last", "visitor_first", "visitor_mid"]


def name_links(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the ``id`` of names (``id``, ``last``, ``first``, ``mid``) one character apart in ``last``.

    They connect the same names as links between all such pairs would.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("last")),
        lambda k: F.struct(k.alias("place"), F.concat(F.substring("last", F.lit(1), k - 1), F.substring("last", k + 1, F.length("last"))).alias("rest")),
    )
    long = names.where(F.length("last") >= LEAST_LENGTH)
    cut = stored(long.select("id", "first", "mid", F.inline(shorter)), "name-keys")
    same_place = cut.groupBy("first", "mid", "place", "rest").agg(F.min("id").alias("b"), F.collect_set("id").alias("ids"))
    replaced = same_place.where("size(ids) > 1").select(F.explode("ids").alias("a"), "b").where("a <> b")
    whole = long.select("first", "mid", F.col("last").alias("rest"), F.col("id").alias("b"))
    return replaced.union(cut.join(whole, ["first", "mid", "rest"]).select(F.col("id").alias("a"), "b")).distinct()


def visitor_aliases(visits: DataFrame) -> DataFrame:
    """One row per spelling: its three parts, ``person`` (smallest ``line_id`` of all the person's lines) and ``lines``.

    Names are the same when they differ in case or outer white space only, or when in
    addition one character of a last name of at least five is inserted, deleted or replaced.
    """
    spellings = stored(
        visits.groupBy(*_SPELLING).agg(F.min("line_id").alias("first_line"), F.count("*").alias("lines")), "spellings"
    )
    parts = [normalise_token(c).alias(n) for c, n in zip(_SPELLING, ("last", "first", "mid"), strict=True)]
    named = spellings.select("*", *parts)
    names = stored(named.groupBy("last", "first", "mid").agg(F.min("first_line").alias("id")), "visitor-names")
    people = components(name_links(names)).withColumnsRenamed({"a": "id", "label": "person"})
    known = names.join(people, "id", "left").select("last", "first", "mid", F.coalesce("person", "id").alias("person"))
    return named.join(known, ["last", "first", "mid"]).select(*_SPELLING, "person", "lines")


# Reference SQL (DuckDB): all pairs of names, then all chains.
VISITOR_ALIASES_SQL = rf"""
with recursive s as (
  select visitor_last, visitor_first, visitor_mid, min(line_id) as first_line, count(*) as lines from ({VISITS_SQL}) v group by all
),
t as (select *, {", ".join(rf"lower(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) as {n}" for c, n in zip(_SPELLING, "lfm", strict=True))} from s),
n as (select l, f, m, min(first_line) as id from t group by all),
e as (
  select a.id as a, b.id as b from n a join n b on a.f = b.f and a.m = b.m
  where a.l = b.l or (length(a.l) >= {LEAST_LENGTH} and length(b.l) >= {LEAST_LENGTH} and levenshtein(a.l, b.l) = 1)
),
r as (select a, b from e union select r.a, e.b from r join e on r.b = e.a),
p as (select a as id, min(b) as person from r group by a)
select visitor_last, visitor_first, visitor_mid, person, lines from t join n using (l, f, m) join p using (id)
"""
