"""Groups of pages that no link leaves, where PageRank without taxation piles up.

Such a trap is a strongly connected group without a link to the outside. It is found
by spreading marks along links, one job a step, each over the pages marked last:

1. Pages from which a dead end can be reached are in no trap. On most graphs they are
   nearly all pages, and the later steps see only the rest.
2. Every page left takes the smallest page it can reach. Where a link joins two pages
   with different ones, its source can leave its group, and so can all pages before it.
3. What remains leads to one smallest page each; the trap is what that page reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.plans.pagerank import WEB_GRAPH_SQL, dead_end_pages
from tallyline.session import stored


def spread(start: DataFrame, links: DataFrame) -> DataFrame:
    """The pages of ``start`` and all that can be reached from them along ``links`` (``a`` to ``b``)."""
    reached = newest = stored(start.select("page").distinct(), "trap-spread")
    while not newest.isEmpty():
        following = newest.join(links, newest.page == links.a).select(F.col("b").alias("page")).distinct()
        newest = stored(following.join(reached, "page", "left_anti"), "trap-spread")
        reached = reached.union(newest)
    return reached


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every page of ``links`` the smallest page among itself and those it can reach: ``page, least``."""
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("page")).distinct().withColumn("least", F.col("page")), "trap-labels")
    while True:
        ahead = links.join(labels, links.b == labels.page).groupBy("a").agg(F.min("least").alias("ahead"))
        lower = F.least("least", "ahead")
        step = stored(
            labels.join(ahead.withColumnRenamed("a", "page"), "page", "left").select(
                "page", lower.alias("least"), (lower < F.col("least")).alias("moved")
            ),
            "trap-labels",
        )
        labels = step.select("page", "least")
        if step.where("moved").isEmpty():
            return labels


def rank_traps(adj: DataFrame) -> DataFrame:
    """One row per page in a trap: ``page``, ``trap`` (its smallest page) and ``size``."""
    links = stored(adj.select(F.col("page").alias("a"), F.explode("links").alias("b")).distinct(), "trap-links")
    back = lambda some: some.select(F.col("b").alias("a"), F.col("a").alias("b"))
    # Links of pages that reach no dead end; they lead only to such pages.
    lost = spread(dead_end_pages(adj), back(links))
    links = stored(links.join(lost.withColumnRenamed("page", "a"), "a", "left_anti").select("a", "b"), "trap-links")
    least = smallest_reachable(links)
    ends = links.join(least.select(F.col("page").alias("a"), F.col("least").alias("least_a")), "a").join(
        least.select(F.col("page").alias("b"), F.col("least").alias("least_b")), "b"
    )
    leaving = spread(ends.where("least_a <> least_b").select(F.col("a").alias("page")), back(links))
    roots = least.where("page = least").join(leaving, "page", "left_anti")
    traps = stored(spread(roots, links).join(least, "page").withColumnRenamed("least", "trap"), "traps")
    return traps.join(traps.groupBy("trap").agg(F.count(F.lit(1)).alias("size")), "trap").select("page", "trap", "size")


# Reference SQL (DuckDB) over all pairs of reachable pages, used by the tests.
RANK_TRAPS_SQL = f"""
with recursive e as (select distinct page as a, unnest(links) as b from ({WEB_GRAPH_SQL}) g),
reach as (select a, b from e union select reach.a, e.b from reach join e on reach.b = e.a),
leaving as (
  select distinct r.a from reach r left join reach q on q.a = r.b and q.b = r.a where q.a is null
)
select a as page, decode(min(encode(b))) as trap, count(*) as size from reach
where a not in (select a from leaving) group by a
"""
