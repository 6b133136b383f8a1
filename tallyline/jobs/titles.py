"""Title word jobs over ``title_lines`` and the ``stopwords`` side list of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.text import TITLE_DELIMITERS
from tallyline.plans import search
from tallyline.plans import titles as plan
from tallyline.session import new_work_folder, output_folder, stored
from tallyline.sources.reports import tab_line, write_report
from tallyline.sources.tables import read_table
from tallyline.sources.text import read_key_values, read_list

SEARCHES = ("river", "video game", "List of ships")


def _inputs(spark: SparkSession, data_dir: str, stopwords: str | None = None) -> tuple[DataFrame, DataFrame]:
    listed = read_list(spark, stopwords, name="word") if stopwords else read_table(spark, data_dir, "stopwords")
    return read_table(spark, data_dir, "title_lines"), listed


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised token of every title line, before stop words are removed."""
    return plan.tokenize_titles(read_table(spark, data_dir, "title_lines"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens without exact stop-word matches, positions unchanged."""
    titles, stopwords = _inputs(spark, data_dir)
    return plan.remove_stopwords(plan.tokenize_titles(titles), stopwords)


def stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word side list as the exact set of strings tokens are matched against."""
    return plan.stopword_list(read_table(spark, data_dir, "stopwords"))


def title_count(
    spark: SparkSession, data_dir: str, report_dir: str | None = None, delimiters: str = TITLE_DELIMITERS,
    stopwords: str | None = None,
) -> DataFrame:
    """Count of every normalised non-stop title word; writes ``word TAB count`` by word to ``report_dir``.

    ``stopwords`` names a text file with one stop word a line, in place of the data folder's list.
    """
    counts = stored(plan.title_count(*_inputs(spark, data_dir, stopwords), delimiters), "title-count")
    write_report(plan.word_count_lines(counts), output_folder(spark, report_dir, "title-count-report"), order_by=["word"])
    return counts


def top_titles(spark: SparkSession, data_dir: str, report_dir: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` most frequent title words; writes them in ascending (count, word) order."""
    top = stored(plan.top_titles(*_inputs(spark, data_dir), n=n), "top-titles")
    folder = output_folder(spark, report_dir, "top-titles-report")
    write_report(plan.word_count_lines(top), folder, order_by=["count", "word"], single_file=True)
    return top


def top_title_stats(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Integer statistics of the ten largest word counts (divides by ten, truncating)."""
    stats = stored(plan.top_title_stats(*_inputs(spark, data_dir), n=10), "top-title-stats")
    lines = stats.select(tab_line("stat", "value").alias("line"))
    write_report(lines, output_folder(spark, report_dir, "top-title-stats-report"), single_file=True)
    return stats


def top_title_stats_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact real statistics of the ten largest word counts over the rows present."""
    return plan.top_title_stats_corrected(*_inputs(spark, data_dir), n=10)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent title words from one bounded sketch per task."""
    return plan.approx_top_words(*_inputs(spark, data_dir), n=10)


def title_count_report_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word-count report as text to a new folder and read it back as key/value."""
    folder = new_work_folder(spark, "title-count-report")
    title_count(spark, data_dir, report_dir=folder)
    return read_key_values(spark, folder)


def stopword_effect(
    spark: SparkSession, data_dir: str, delimiters: str = TITLE_DELIMITERS, stopwords: str | None = None
) -> DataFrame:
    """What each stop-list entry removes from the titles, and what it misses by case or spaces."""
    return plan.stopword_effect(*_inputs(spark, data_dir, stopwords), delimiters)


def title_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, n: int = 10) -> DataFrame:
    """The ``n`` best-matching titles for each of ``searches``."""
    titles, stopwords = _inputs(spark, data_dir)
    return search.title_search(titles, stopwords, searches, n)


def title_phrases(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pairs of adjacent title words that most clearly belong together."""
    return plan.title_phrases(*_inputs(spark, data_dir), n=n)
