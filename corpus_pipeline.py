"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. :func:`run`
writes every result as Parquet and gives it to the next stage, so a stage never
repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import decontamination, line_dedup, mixing, quality, simhash
from tallyline.llm.queries import MIX_WEIGHTS, QUALITY_THRESHOLD, document_length, held_out
from tallyline.llm.storage import corpus_table, stored
from tallyline.session import bound_batches


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    bound_batches(spark)
    labels = corpus_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.train(docs, labels)
    return docs.where(quality.quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but the last of them."""
    bound_batches(spark)
    own = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}  # safe from the counts that dedup adds
    cleaned = line_dedup.dedup_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    restored = cleaned.withColumnsRenamed({new: old for old, new in own.items()})
    return restored.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    bound_batches(spark)
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    bound_batches(spark)
    return decontamination.without_benchmark(docs, corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents by the target weights; ``copies`` says how many epochs read each."""
    return mixing.mix(docs, document_length(F.col("tokens")), MIX_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
