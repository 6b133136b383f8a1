"""Near duplicates by SimHash, found with a multi-index of Hamming balls.

Two fingerprints differ in at most two bits exactly when some value lies within
one bit of both. Each fingerprint therefore probes, segment by segment, every
value that differs from it in one bit of the segment, and itself; fingerprints
that meet at a value are linked to the smallest one there after a check of the
complete distance. A value can be met by 65 fingerprints at most, so no group of
near copies, however large, is ever expanded into pairs.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm.storage import stored
from tallyline.operators.components import components
from tallyline.operators.joins import split_by_values

SEGMENTS, SEGMENT_BITS = 4, 16
_SLICE = 1 << 16


def simhash(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of the word shingles of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space. A bit is set where
    over half the shingle hashes (XXH64) have it. A text of fewer words is one
    shingle; a text without words, and null, have fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, _SLICE):  # long texts are hashed piece by piece
        hashes = [xxh64_intdigest(line[a:b], seed) for a, b in zip(starts[k:k + _SLICE], ends[k:k + _SLICE], strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * ones > n).tolist())


def fingerprint(text: Column, words: int = 3, seed: int = 42) -> Column:
    """:func:`simhash` of a text column as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words, seed) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within two bits of each other.

    ``distinct`` has one row per fingerprint ``fp``. Every fingerprint is linked
    to the smallest one at each value it meets others at, which connects the same
    fingerprints as all pairs would.
    """
    segments = [
        F.transform(
            F.sequence(F.lit(s * SEGMENT_BITS), F.lit((s + 1) * SEGMENT_BITS - 1)),
            lambda bit: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)),
        )
        for s in range(SEGMENTS)
    ]
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = distinct.repartition(tasks, "fp").select("fp", F.explode(F.concat(F.array("fp"), *segments)).alias("value"))
    met = probes.groupBy("value").agg(F.min("fp").alias("b"), F.collect_set("fp").alias("others")).where("size(others) > 1")
    links = met.select(F.explode("others").alias("a"), "b")
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).distinct()


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """Every distinct ``fp`` and the smallest one (``label``) that a chain of links connects it to."""
    distinct = stored(fingerprints.select("fp").distinct(), "simhash-distinct")
    labels = components(fingerprint_links(distinct)).withColumnRenamed("a", "fp")
    return distinct.join(labels, "fp", "left").select("fp", F.coalesce("label", "fp").alias("label"))


def near_duplicates(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` for every row of ``docs`` with an id.

    Documents belong together when a chain of fingerprints, each within two bits
    of the next, connects them; ``component_id`` is the smallest ``doc_id`` of
    the group. Rows with a null id are left out; repeated rows stay repeated.
    """
    marked = stored(
        docs.where("doc_id is not null").select("doc_id", fingerprint(F.col("text"), words, seed).alias("fp")),
        "simhash-fingerprints",
    )
    grouped = fingerprint_groups(marked).join(marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "fp")
    smallest = grouped.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    groups = stored(grouped.join(smallest, "label").select("fp", "component_id"), "simhash-groups")
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each group of near copies.

    That with the smallest ``doc_id`` stays. Rows are told apart by id and text, so an id that stands
    on a copy and on a text of its own loses the copy only, and of rows that repeat both, one stays.
    Rows without an id take part and stay only where their group has no other.
    """
    key = ["__row1", "__row2"]
    keyed = docs.withColumns({k: F.xxhash64(F.lit(n), F.col("doc_id").isNull(), "doc_id", "text") for n, k in enumerate(key)})
    marked = stored(keyed.select("doc_id", *key, fingerprint(F.col("text"), words, seed).alias("fp")), "simhash-fingerprints")
    rows = marked.groupBy("fp", "doc_id", *key).agg(F.count("*").alias("times"))
    own = F.struct(F.col("doc_id").isNull(), "doc_id", *key)
    first = marked.groupBy("fp").agg(F.min(own).alias("own")).join(fingerprint_groups(marked), "fp")
    kept = first.groupBy("label").agg(F.min("own").alias("own")).select(*(F.col(f"own.{k}").alias(k) for k in key), F.lit(True).alias("kept"))
    # Few rows need attention: those that go, and those of which one must stay.
    noted = stored(
        rows.join(kept, key, "left").where("kept is null or times > 1").select(*key, F.coalesce("kept", F.lit(False)).alias("__once")),
        "simhash-copies",
    )
    # All other rows are unique and stay where they are.
    near, rest = split_by_values(keyed, key[0], noted, key[0])
    near = near.join(noted, key, "left").where(F.coalesce("__once", F.lit(True))).dropDuplicates(key)
    return rest.select(*docs.columns).union(near.select(*docs.columns))
