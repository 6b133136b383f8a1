"""The pipeline over real-looking documents with odd rows, copies and leaks planted among them."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.session import bound_batches

COPY, LEAK, NO_TEXT, EMPTY = 900_001, 900_002, 900_003, 900_004


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory) -> str:
    """Documents with extra columns named like those the stages add, and rows made up for the test."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    bench = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    good = docs.join(spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    model = good.where("n_chars > 1000").orderBy("doc_id").first()
    item = bench.orderBy(F.length("text").desc(), "item_id").first()
    odd = [
        (COPY, model.text, model.lang, model.source, model.n_chars),
        (LEAK, f"{model.text}\n{item.text}", model.lang, model.source, None),
        (None, model.text, None, None, None), (NO_TEXT, None, None, None, None), (EMPTY, "", "", "", 0),
    ]
    rows = docs.union(spark.createDataFrame(odd, docs.schema)).union(docs.limit(3))
    extra = {c: F.lit("own") for c in ("fp", "keys", "score", "label", "n_lines", "tokens", "domain", "component_id")}
    rows.withColumns(extra).write.parquet(f"{root}/documents.parquet")
    bench.write.parquet(f"{root}/benchmark.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
            assert docs.where("fp <> 'own' or tokens <> 'own' or n_lines <> 'own'").isEmpty(), name
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    good, lines, copies, leaks, mixed = kept
    assert {COPY, LEAK, None} <= set(good)
    assert sorted(map(str, lines)) == sorted(map(str, good))
    assert COPY not in copies and None not in copies
    assert len(set(copies)) == len(copies)
    assert LEAK not in leaks and len(leaks) > 0.9 * len(copies)
    assert mixed and set(mixed) <= set(leaks)
    assert docs.where("copies < 1 or copies is null").isEmpty()


def test_empty_documents_give_an_empty_mix(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def largest_batch(session) -> int:
    """Bytes of the largest batch in which Python gets 16 MB of long texts."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = session.range(0, 8000, 1, 1).select(F.repeat(F.lit("x"), 2000).alias("text"))
    return max(r.size for r in texts.mapInArrow(sizes, "size bigint").collect())


def test_long_texts_reach_python_in_small_batches(spark, folder):
    session = spark.newSession()
    corpus_pipeline.keep_good(session, session.read.parquet(f"{folder}/documents.parquet"), folder)
    assert largest_batch(session) < 5 << 20


def test_a_batch_limit_of_the_session_stays(spark):
    session = spark.newSession()
    assert largest_batch(session) > 15 << 20
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    bound_batches(session)
    assert largest_batch(session) < 2 << 20
