"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over the whole
of its table: ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``
or ``conversations``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    byte_bpe,
    chat,
    decontamination,
    divergence,
    html_text,
    infilling,
    line_dedup,
    mixing,
    neighbours,
    quality,
    repeats,
    simhash,
    warc,
)
from tallyline.llm.storage import corpus_table
from tallyline.session import new_work_folder

# A document passes as good from this score on.
QUALITY_THRESHOLD = 0.3
# Documents of at least this many words count as long.
LONG_DOCUMENT_WORDS = 500
# Target weights by path in the tree of length, language and source; all others weigh 1.
MIX_WEIGHTS = {"long": 2.0, "long/en": 3.0, "short/en": 3.0}
# Rank file in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Part of the seed of every document's cuts.
INFILL_SEED = "42"


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by a checksum of the id, whose labels are never learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_length(tokens: Column) -> Column:
    """Domain of a document: ``long`` or ``short``."""
    return F.when(tokens >= LONG_DOCUMENT_WORDS, "long").otherwise("short")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 good, 0 bad)."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest log of every conversation, rendered for training."""
    return chat.format_chats(corpus_table(spark, data_dir, "conversations"))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document loses because a later document keeps a copy, and a digest of what is left."""
    cleaned = line_dedup.dedup_lines(corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, to every twentieth vector id."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on, and how often, so that lengths, languages and sources meet their weights."""
    docs = corpus_table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, document_length(F.col("tokens")), MIX_WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "tokens", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = html_text.main_text(corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each document loses because an earlier one has the same passage, and a digest of what is left."""
    cleaned = repeats.remove_repeats(corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document of its group of near copies."""
    groups = simhash.near_duplicates(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to a new work folder and list the records read back from them."""
    folder = new_work_folder(spark, "warc")
    warc.write_archive(corpus_table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(
        corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark")
    )


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that stand out in each."""
    return divergence.source_divergence(corpus_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, a digest of their ids, and one of the text decoded from them."""
    ranks = Path(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).read_bytes()
    tokens = byte_bpe.encode(corpus_table(spark, data_dir, "documents"), ranks, decoded=True)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilled_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document made into a fill-in-the-middle text: its form, part lengths and digest, and one of the text restored from it."""
    seed = F.concat(F.lit(f"{INFILL_SEED}:"), F.col("doc_id").cast("string"))
    made = corpus_table(spark, data_dir, "documents").select("doc_id", infilling.infilled(F.col("text"), seed).alias("m"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "m.n", "m.form", "m.prefix_chars", "m.middle_chars", digest(F.col("m.output")).alias("output_sha256"),
        digest(infilling.restored(F.col("m.output"), F.col("m.form"))).alias("restored_sha256"),
    )
