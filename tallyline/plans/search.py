"""Search in page titles with an inverted index.

The index has a row for each word of each different title. A search reads only the rows
of its own words and adds up a score for every title that has one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.titles import REMOVE_STOPWORDS_SQL, remove_stopwords, tokenize_titles
from tallyline.session import stored

# How soon further occurrences of a word stop counting, and how much long titles are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def title_index(title_lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``word``, ``line_id`` (the first with the title), ``times`` in the title and the title's ``length`` in words."""
    titles = title_lines.groupBy("line").agg(F.min("line_id").alias("line_id"))
    words = remove_stopwords(tokenize_titles(titles), stopwords)
    # Dealt out by title once, for both the counts and the lengths.
    postings = words.repartition("line_id").groupBy("line_id", "word").agg(F.count("*").alias("times"))
    return postings.withColumn("length", F.sum("times").over(Window.partitionBy("line_id")))


def title_search(title_lines: DataFrame, stopwords: DataFrame, searches: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` best titles for each search: ``search``, ``place`` (from 1), ``title``, ``line_id``, ``score``.

    Rare words count more, as do words that stand several times in a short title. Titles without a
    word of the search are never found; of equal scores, the greater title comes first.
    """
    spark = title_lines.sparkSession
    index = stored(title_index(title_lines, stopwords), "title-index")
    size = index.agg(F.count_distinct("line_id").alias("titles"), F.sum("times").alias("words")).first()
    asked = spark.createDataFrame(list(enumerate(dict.fromkeys(searches))), "line_id bigint, line string")
    wanted = remove_stopwords(tokenize_titles(asked), stopwords).select(F.col("line_id").alias("number"), "word").distinct()
    hits = index.join(wanted.select("word").distinct(), "word")
    holders = hits.groupBy("word").agg(F.count("*").alias("holders"))

    rarity = F.log(1 + (size.titles - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = F.col("length") / ((size.words or 1) / (size.titles or 1))
    weight = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length)
    score = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + weight)
    found = hits.join(holders, "word").join(wanted, "word").groupBy("number", "line_id").agg(F.round(F.sum(score), 6).alias("score"))
    best = Window.partitionBy("number").orderBy(F.desc("score"))
    near = found.withColumn("place", F.rank().over(best)).where(F.col("place") <= n).drop("place")  # with all that tie
    titled = near.join(title_lines.select("line_id", F.col("line").alias("title")), "line_id")
    placed = titled.withColumn("place", F.row_number().over(best.orderBy(F.desc("score"), F.desc("title")))).where(F.col("place") <= n)
    return placed.join(asked.select(F.col("line_id").alias("number"), F.col("line").alias("search")), "number").select(
        "search", "place", "title", "line_id", "score"
    )


def title_search_sql(searches: Sequence[str], n: int = 10) -> str:
    """DuckDB SQL of :func:`title_search`."""
    rows = ", ".join(f"({k}, '{s}')" for k, s in enumerate(searches))
    return f"""
with asked(line_id, line) as (values {rows}),
q as (select distinct line_id as number, word from ({REMOVE_STOPWORDS_SQL.replace("title_lines", "asked")}) a),
t as (select line as title, min(line_id) as line_id from title_lines group by line),
i as (select line_id, word, count(*) as f from ({REMOVE_STOPWORDS_SQL}) r join t using (line_id) group by all),
l as (select line_id, sum(f) as len from i group by line_id),
d as (select word, count(*) as d from i group by word),
s as (
  select number, line_id, round(sum(
    ln(1 + ((select count(*) from l) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / (select avg(len) from l))
  ), 6) as score
  from q join i using (word) join d using (word) join l using (line_id) group by number, line_id
),
p as (
  select *, row_number() over (partition by number order by score desc, encode(title) desc) as place from s join t using (line_id)
)
select line as search, cast(place as integer) as place, title, p.line_id, score from p join asked on asked.line_id = number where place <= {n}
"""
