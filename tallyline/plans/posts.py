"""Q&A post analyses: questions with their answer counts, and per-tag solved statistics.

The question/answer join is done as one aggregation: question rows and
answer rows are tagged, unioned and grouped by question id in a single
shuffle with map-side partial aggregation, so a question that draws a very
large number of answers is pre-counted inside each task instead of being
joined row by row. The per-tag statistics are a second, small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import strict_integer
from tallyline.operators.topn import top_n
from tallyline.sources.ingest import ANSWER, QUESTION

# Mean reported for an empty solved/unsolved class.
EMPTY_CLASS_MEAN = -100.0


def classify_posts(posts: DataFrame) -> DataFrame:
    """Questions and answers keyed by their question: ``question_id, is_question, accepted, tag``.

    Other post types are dropped; ``accepted`` is a non-empty accepted-answer
    field of a question (never matched against the answers).
    """
    kept = posts.where(F.col("post_type").isin(QUESTION, ANSWER))
    is_question = F.col("post_type") == QUESTION
    return kept.select(
        F.when(is_question, F.col("post_id")).otherwise(F.col("parent_id")).alias("question_id"),
        is_question.alias("is_question"),
        (is_question & (F.col("accepted_answer") != "")).alias("accepted"),
        "tag",
    )


def question_state(posts: DataFrame) -> DataFrame:
    """Per question id: ``best`` (max ``(tag, accepted)`` of its question rows), ``has_question``, ``answers``.

    Rows other than questions and answers are ignored. This is the state the
    streaming version keeps per question.
    """
    classified = classify_posts(posts)
    is_question = F.col("is_question")
    keyed = classified.select(
        "question_id",
        F.when(is_question, F.struct(F.col("tag"), F.col("accepted"))).alias("best"),
        is_question.cast("int").alias("q"),
        (~is_question).cast("int").alias("a"),
    )
    return keyed.groupBy("question_id").agg(
        F.max("best").alias("best"),
        F.max("q").alias("has_question"),
        F.sum("a").cast("bigint").alias("answers"),
    )


def questions_from_state(state: DataFrame) -> DataFrame:
    """``question_id, tag, accepted, answers, has_question`` from :func:`question_state`.

    An answer-only parent becomes a question with tag '' and accepted false.
    """
    return state.select(
        "question_id",
        F.coalesce(F.col("best.tag"), F.lit("")).alias("tag"),
        F.coalesce(F.col("best.accepted"), F.lit(False)).alias("accepted"),
        "answers",
        (F.col("has_question") == 1).alias("has_question"),
    )


def question_answers(posts: DataFrame) -> DataFrame:
    """Each question (answer-only parents included) with tag, accepted flag and answer count."""
    return questions_from_state(question_state(posts))


def tag_answer_stats(questions: DataFrame, corrected: bool = False) -> DataFrame:
    """Per tag: solved and unsolved counts and the mean answers of each class.

    By default a question is solved when it is accepted *and* has answers,
    and an empty class reports a mean of -100.0. With ``corrected=True`` an
    accepted question is solved whatever its answers and an empty class has a
    NULL mean.
    """
    solved = F.col("accepted") if corrected else (F.col("accepted") & (F.col("answers") > 0))
    empty = F.lit(None).cast("double") if corrected else F.lit(EMPTY_CLASS_MEAN)
    return questions.groupBy("tag").agg(
        F.count_if(solved).cast("bigint").alias("solved"),
        F.coalesce(F.avg(F.when(solved, F.col("answers"))), empty).alias("avg_solved"),
        F.count_if(~solved).cast("bigint").alias("unsolved"),
        F.coalesce(F.avg(F.when(~solved, F.col("answers"))), empty).alias("avg_unsolved"),
    )


def order_by_solved(stats: DataFrame) -> DataFrame:
    """Per-tag statistics in report order: solved descending, ties by tag."""
    return stats.orderBy(F.col("solved").desc(), F.col("tag"))


def tag_stats_lines(stats: DataFrame) -> DataFrame:
    """Report lines ``'%s \\t %d  %.1f  |  %d  %.1f'`` with the ordering columns."""
    line = F.format_string("%s \t %d  %.1f  |  %d  %.1f", "tag", "solved", "avg_solved", "unsolved", "avg_unsolved")
    return stats.select(line.alias("line"), "solved", "tag")


def parse_tag_stats(lines: DataFrame) -> DataFrame:
    """Lines of :func:`tag_stats_lines` (column ``value``) as columns again; the last tab ends the tag."""
    part = lambda k: F.regexp_extract(
        "value", r"(?s)\A(.*) \t (-?\d+)  (-?[\d.]+)  \|  (-?\d+)  (-?[\d.]+)\z", k
    )
    return lines.select(
        part(1).alias("tag"),
        part(2).cast("bigint").alias("solved"),
        part(3).cast("double").alias("avg_solved"),
        part(4).cast("bigint").alias("unsolved"),
        part(5).cast("double").alias("avg_unsolved"),
    )


def unanswered_questions(questions: DataFrame) -> DataFrame:
    """Questions with a question row and no answers."""
    return questions.where(F.col("has_question") & (F.col("answers") == 0)).select(
        "question_id", "tag", "accepted"
    )


def orphan_answers(questions: DataFrame) -> DataFrame:
    """Parent ids that have answers but no question row, with the answer count."""
    return questions.where(~F.col("has_question")).select(F.col("question_id").alias("parent_id"), "answers")


def answer_count_histogram(questions: DataFrame) -> DataFrame:
    """How many questions (with a question row) have each answer count."""
    return (
        questions.where("has_question")
        .groupBy("answers")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def top_tags(questions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tags with the most questions (larger tag wins a tie)."""
    counts = questions.where("has_question").groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))
    return top_n(counts, "questions", "tag", n).select("tag", "questions")


def duplicate_questions(posts: DataFrame) -> DataFrame:
    """Question ids on two or more question rows: copies and distinct tags among them."""
    return (
        posts.where(F.col("post_type") == QUESTION)
        .groupBy(F.col("post_id").alias("question_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("tag").alias("tags"))
        .where(F.col("copies") >= 2)
    )


def accepted_answer_check(posts: DataFrame) -> DataFrame:
    """What each question's accepted answer turns out to be: ``question_id, accepted_answer, state``.

    ``own``: an answer to this question; ``other question``: an answer, but to another
    one; ``not an answer``: a post of another type; ``missing``: no post has that id.
    One row per distinct pair; posts that share an id are reduced to one row before the
    joins, so repeated lines do not multiply.
    """
    named = (
        posts.where((F.col("post_type") == QUESTION) & (F.col("accepted_answer") != ""))
        .select(F.col("post_id").alias("question_id"), "accepted_answer")
        .distinct()
        .withColumn("named_id", strict_integer(F.col("accepted_answer")))
    )
    is_answer = F.col("post_type") == ANSWER
    own = posts.where(is_answer).select(
        F.col("post_id").alias("named_id"), F.col("parent_id").alias("question_id"), F.lit(True).alias("own")
    ).distinct()
    kinds = posts.groupBy(F.col("post_id").alias("named_id")).agg(F.max(is_answer).alias("answer"))
    state = (
        F.when(F.col("own"), "own")
        .when(F.col("answer"), "other question")
        .when(F.col("answer").isNotNull(), "not an answer")
        .otherwise("missing")
    )
    joined = named.join(own, ["named_id", "question_id"], "left").join(kinds, "named_id", "left")
    return joined.select("question_id", "accepted_answer", state.alias("state"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests as an oracle.
# ---------------------------------------------------------------------------

POSTS_SQL = r"""
with f as (select line_id, line, string_split(line, ',') as p from post_lines),
g as (
  select line_id, line,
         case when regexp_full_match(coalesce(p[1], ''), '-?[0-9]+') then try_cast(p[1] as integer) end as post_type,
         case when regexp_full_match(coalesce(p[2], ''), '-?[0-9]+') then try_cast(p[2] as bigint) end as post_id,
         coalesce(p[3], '') as accepted_answer,
         case when regexp_full_match(coalesce(p[4], ''), '-?[0-9]+') then try_cast(p[4] as bigint) end as parent_id,
         coalesce(p[6], '') as tag
  from f
)
select * from g
"""

INGEST_POSTS_SQL = f"""
select line_id, post_type, post_id, accepted_answer, parent_id, tag from ({POSTS_SQL}) g
where post_type is not null and post_id is not null and (post_type <> 2 or parent_id is not null)
"""

INVALID_POST_LINES_SQL = f"""
select line_id, line from ({POSTS_SQL}) g
where not (post_type is not null and post_id is not null and (post_type <> 2 or parent_id is not null))
"""

_QA_SQL = f"""
with p as ({INGEST_POSTS_SQL}),
q as (
  select post_id as question_id, max(struct_pack(t := encode(tag), a := accepted_answer <> '')) as best
  from p where post_type = 1 group by post_id
),
a as (select parent_id as question_id, count(*) as answers from p where post_type = 2 group by parent_id)
select coalesce(q.question_id, a.question_id) as question_id,
       coalesce(decode(q.best.t), '') as tag,
       coalesce(q.best.a, false) as accepted,
       cast(coalesce(a.answers, 0) as bigint) as answers,
       q.question_id is not null as has_question
from q full outer join a on q.question_id = a.question_id
"""

QUESTION_ANSWERS_SQL = f"select question_id, tag, accepted, answers from ({_QA_SQL}) x"


def _tag_stats_sql(corrected: bool) -> str:
    solved = "accepted" if corrected else "(accepted and answers > 0)"
    empty = "null" if corrected else "-100.0"
    return f"""
select tag,
       cast(count(*) filter (where {solved}) as bigint) as solved,
       coalesce(avg(answers) filter (where {solved}), {empty}) as avg_solved,
       cast(count(*) filter (where not {solved}) as bigint) as unsolved,
       coalesce(avg(answers) filter (where not {solved}), {empty}) as avg_unsolved
from ({_QA_SQL}) x group by tag
"""


TAG_ANSWER_STATS_SQL = _tag_stats_sql(False)
TAG_ANSWER_STATS_CORRECTED_SQL = _tag_stats_sql(True)

UNANSWERED_QUESTIONS_SQL = f"""
select question_id, tag, accepted from ({_QA_SQL}) x where has_question and answers = 0
"""

ORPHAN_ANSWERS_SQL = f"""
select question_id as parent_id, answers from ({_QA_SQL}) x where not has_question
"""

ANSWER_COUNT_HISTOGRAM_SQL = f"""
select answers, cast(count(*) as bigint) as questions from ({_QA_SQL}) x where has_question group by answers
"""

TOP_TAGS_SQL = f"""
select tag, cast(count(*) as bigint) as questions from ({_QA_SQL}) x where has_question
group by tag order by questions desc, encode(tag) desc limit 10
"""

DUPLICATE_QUESTIONS_SQL = f"""
select post_id as question_id, cast(count(*) as bigint) as copies, cast(count(distinct tag) as bigint) as tags
from ({INGEST_POSTS_SQL}) p where post_type = 1 group by post_id having count(*) >= 2
"""

ACCEPTED_ANSWER_CHECK_SQL = f"""
with p as ({INGEST_POSTS_SQL}),
q as (select distinct post_id as question_id, accepted_answer from p where post_type = 1 and accepted_answer <> ''),
n as (
  select *, case when regexp_full_match(accepted_answer, '-?[0-9]+') then try_cast(accepted_answer as bigint) end as id from q
)
select question_id, accepted_answer,
       case when exists (select 1 from p where p.post_id = n.id and post_type = 2 and parent_id = n.question_id) then 'own'
            when exists (select 1 from p where p.post_id = n.id and post_type = 2) then 'other question'
            when exists (select 1 from p where p.post_id = n.id) then 'not an answer'
            else 'missing' end as state
from n
"""
