"""Title word analyses: tokenising, stop words, word counts, top words and their statistics.

Plan shape of the word count: Parquet scan -> split/explode (Generate) ->
anti join against the stop list -> partial hash
aggregate -> one shuffle on ``word`` -> final aggregate. Skewed words are
absorbed by the map-side partial aggregate, so no task sees all copies of a
frequent word. Top-N adds a ``TakeOrderedAndProject`` (per-task best N).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import TITLE_DELIMITERS, normalise_token, split_on_chars
from tallyline.operators.aggregates import count_by
from tallyline.operators.joins import anti_join_values, semi_join_values
from tallyline.operators.stats import integer_stats, real_stats
from tallyline.operators.topn import top_n
from tallyline.session import stored
from tallyline.sources.reports import tab_line


def tokenize_titles(title_lines: DataFrame, delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """One row per token: ``line_id, pos`` (1-based) and the normalised ``word``.

    Tokens are the maximal runs of characters outside ``delimiters``; each is
    trimmed of U+0000-U+0020 at both ends and lower-cased. A token that trims
    to ``''`` is kept as the word ``''``.
    """
    tokens = split_on_chars(F.col("line"), delimiters)
    return title_lines.select("line_id", F.posexplode(tokens).alias("pos0", "token")).select(
        "line_id", (F.col("pos0") + 1).cast("int").alias("pos"), normalise_token("token").alias("word")
    )


def stopword_list(stopwords: DataFrame) -> DataFrame:
    """The distinct stop words exactly as written (no trimming or case folding)."""
    return stopwords.select("word").distinct()


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokens whose word matches no stop word byte for byte (positions keep their gaps)."""
    return anti_join_values(tokens, "word", stopwords, "word")


def _words(title_lines: DataFrame, delimiters: str) -> DataFrame:
    words = split_on_chars(F.col("line"), delimiters)
    return title_lines.select(F.explode(words).alias("token")).select(normalise_token("token").alias("word"))


def title_words(title_lines: DataFrame, stopwords: DataFrame, delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """The kept words of all titles, one row per occurrence (only ``word``)."""
    return anti_join_values(_words(title_lines, delimiters), "word", stopwords, "word")


def title_count(title_lines: DataFrame, stopwords: DataFrame, delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """Occurrences of every normalised non-stop word: ``word, count``."""
    return count_by(title_words(title_lines, stopwords, delimiters), "word")


def stopword_effect(title_lines: DataFrame, stopwords: DataFrame, delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """What each stop-list entry removes, and what it misses: ``word, removed, plain, missed``.

    ``plain`` is the entry trimmed and lower-cased as tokens are. ``missed`` counts the
    tokens equal to it, unless ``plain`` is on the list itself and removes them.
    """
    listed = stopword_list(stopwords)
    plain = listed.select("word", normalise_token("word").alias("plain"))
    covered = plain.join(listed.select(F.col("word").alias("plain"), F.lit(True).alias("covered")), "plain", "left")
    sought = covered.select("word", "plain", F.inline(F.array(
        F.struct(F.col("word").alias("token"), F.lit(True).alias("exact")),
        F.struct(F.when(F.col("covered").isNull(), F.col("plain")).alias("token"), F.lit(False).alias("exact")),
    )))
    tokens = count_by(semi_join_values(_words(title_lines, delimiters), "word", sought, "token"), "word")
    found = sought.join(tokens.withColumnRenamed("word", "token"), "token", "left")
    total = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("count"))), F.lit(0)).cast("bigint")
    return found.groupBy("word", "plain").agg(
        total(F.col("exact")).alias("removed"), total(~F.col("exact")).alias("missed")
    ).select("word", "removed", "plain", "missed")


def top_titles(title_lines: DataFrame, stopwords: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words (larger word wins a tie), ascending ``(count, word)``."""
    return top_n(title_count(title_lines, stopwords), "count", "word", n)


def top_title_stats(title_lines: DataFrame, stopwords: DataFrame, n: int = 10) -> DataFrame:
    """Integer Mean, Sum, Minimum, Maximum, Variance of the top-``n`` counts, dividing by ``n``."""
    return integer_stats(top_titles(title_lines, stopwords, n), "count", n)


def top_title_stats_corrected(title_lines: DataFrame, stopwords: DataFrame, n: int = 10) -> DataFrame:
    """Real-valued statistics of the top-``n`` counts over the rows present."""
    return real_stats(top_titles(title_lines, stopwords, n), "count")


def approx_top_words(title_lines: DataFrame, stopwords: DataFrame, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``n`` most frequent words from one bounded sketch per task: ``word, est``.

    The sketch follows at most ``tracked`` words at a time; more give closer estimates.
    """
    top = title_words(title_lines, stopwords).agg(F.expr(f"approx_top_k(word, {int(n)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("word", "est"))


def title_phrases(title_lines: DataFrame, stopwords: DataFrame, n: int = 10, delimiters: str = TITLE_DELIMITERS) -> DataFrame:
    """The ``n`` pairs of adjacent words that most clearly stand together more often than by chance.

    Returns ``first_word, second_word, count, score``; the score is the log-likelihood
    ratio of the pair against words that follow each other independently. Pairs
    with a stop word do not count. Greater words win a tie.
    """
    tokens = split_on_chars(F.col("line"), delimiters)
    pairs = title_lines.select(tokens.alias("t")).where(F.size("t") > 1).select(
        F.inline(F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("v"), F.slice("t", 2, F.size("t") - 1).alias("w")))
    ).select(normalise_token("v").alias("v"), normalise_token("w").alias("w"))
    kept = anti_join_values(anti_join_values(pairs, "v", stopwords, "word"), "w", stopwords, "word")
    counts = stored(kept.groupBy("v", "w").agg(F.count(F.lit(1)).alias("k")), "title-pairs")
    total = F.lit(float(counts.agg(F.coalesce(F.sum("k"), F.lit(0))).first()[0]))
    sums = lambda word, name: counts.groupBy(word).agg(F.sum("k").cast("double").alias(name))
    k, a, b = F.col("k").cast("double"), F.col("a"), F.col("b")
    cells = [
        (k, a * b), (a - k, a * (total - b)), (b - k, (total - a) * b), (total - a - b + k, (total - a) * (total - b)),
    ]
    score = 2 * sum((F.when(o > 0, o * F.log(o * total / e)).otherwise(0.0) for o, e in cells), F.lit(0.0))
    scored = counts.join(sums("v", "a"), "v").join(sums("w", "b"), "w").where(k * total > a * b)
    return scored.select(
        F.col("v").alias("first_word"), F.col("w").alias("second_word"), F.col("k").alias("count"), F.round(score, 6).alias("score")
    ).orderBy(F.desc("score"), F.desc("first_word"), F.desc("second_word")).limit(n)


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Report lines ``word TAB count`` of a word count, with the word for ordering."""
    return counts.select(tab_line("word", "count").alias("line"), "word", "count")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests as an oracle.
# DuckDB lower-cases dotted capital I to a plain i and has no final-sigma
# rule (capital sigma after a cased letter and not before one), so both are
# rewritten before lower().
# ---------------------------------------------------------------------------

TITLE_TOKENS_SQL = r"""
with split as (
  select line_id, unnest(list_filter(regexp_split_to_array(line,
         '[\x{20}\x{09}\x{0D}\x{0A},;.?!:@()_*/\x{2D}]+'), lambda t: t <> '')) as token,
         generate_subscripts(list_filter(regexp_split_to_array(line,
         '[\x{20}\x{09}\x{0D}\x{0A},;.?!:@()_*/\x{2D}]+'), lambda t: t <> ''), 1) as pos
  from title_lines
), trimmed as (
  select line_id, pos, regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') as t from split
)
select line_id, cast(pos as integer) as pos,
       lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2', 'g')) as word
from trimmed
"""

TOKENIZE_TITLES_SQL = TITLE_TOKENS_SQL

REMOVE_STOPWORDS_SQL = f"""
select * from ({TITLE_TOKENS_SQL}) tok
where word not in (select word from stopwords)
"""

STOPWORD_LIST_SQL = "select distinct word from stopwords"

TITLE_COUNT_SQL = f"""
select word, cast(count(*) as bigint) as count from ({REMOVE_STOPWORDS_SQL}) kept group by word
"""

TOP_TITLES_SQL = f"""
select word, count from ({TITLE_COUNT_SQL}) c
order by count desc, encode(word) desc limit 10
"""

TOP_TITLE_STATS_SQL = f"""
with t as (select count as c from ({TOP_TITLES_SQL}) x),
a as (select count(*) as k, sum(c) as s, min(c) as mn, max(c) as mx, sum(c * c) as sq from t),
m as (select k, s, mn, mx, sq, s // 10 as mean from a where k > 0)
select stat, cast(value as bigint) as value from (
  select 'Mean' as stat, mean as value from m union all
  select 'Sum', s from m union all
  select 'Minimum', mn from m union all
  select 'Maximum', mx from m union all
  select 'Variance', (sq - 2 * mean * s + k * mean * mean) // 10 from m)
"""

TOP_TITLE_STATS_CORRECTED_SQL = f"""
with t as (select cast(count as double) as c from ({TOP_TITLES_SQL}) x),
a as (select count(*) as k, avg(c) as mean, sum(c) as s, min(c) as mn, max(c) as mx, var_pop(c) as v from t)
select stat, value from (
  select 'Mean' as stat, mean as value from a where k > 0 union all
  select 'Sum', s from a where k > 0 union all
  select 'Minimum', mn from a where k > 0 union all
  select 'Maximum', mx from a where k > 0 union all
  select 'Variance', v from a where k > 0)
"""

TITLE_COUNT_REPORT_RELOAD_SQL = f"""
select word as key, cast(count as varchar) as value from ({TITLE_COUNT_SQL}) c
"""

STOPWORD_EFFECT_SQL = f"""
with t as (select word, count(*) as n from ({TITLE_TOKENS_SQL}) tok group by word),
s as (select distinct word, lower(regexp_replace(word, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as plain from stopwords)
select s.word, coalesce(r.n, 0) as removed, plain,
       case when plain in (select word from stopwords) then 0 else coalesce(m.n, 0) end as missed
from s left join t r on r.word = s.word left join t m on m.word = s.plain
"""

TITLE_PHRASES_SQL = f"""
with tokens as materialized ({REMOVE_STOPWORDS_SQL}),
p as (select v.word as v, w.word as w, count(*)::double as k
      from tokens v join tokens w on w.line_id = v.line_id and w.pos = v.pos + 1 group by all),
s as (select v, w, k, sum(k) over () as t, sum(k) over (partition by v) as a, sum(k) over (partition by w) as b from p),
cells as (
  select v, w, k, unnest([k, a - k, b - k, t - a - b + k]) as o,
         unnest([a * b / t, a * (t - b) / t, (t - a) * b / t, (t - a) * (t - b) / t]) as e
  from s where k * t > a * b
)
select v as first_word, w as second_word, k::bigint as count,
       round(2 * sum(case when o > 0 then o * ln(o / e) else 0 end), 6) as score
from cells group by v, w, k order by score desc, encode(v) desc, encode(w) desc limit 10
"""
