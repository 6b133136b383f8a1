"""How far the sources of a language differ in the words they use.

Words are counted without a table of words: every task writes down where each word of
its texts begins, sorts these pointers by the words behind them (multikey quicksort,
eight bytes at a time), and reads counts off the runs of equal words. The counts of all
tasks are then added up, and turned into whole-number shares that are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.buffers import flat, slices, unflat
from tallyline.llm.storage import stored

_SLICE = 8 << 20
_CELLS = 500_000
# Keeps the first 0 to 8 bytes of a big-endian key.
_FIRST_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], dtype=np.uint64)


def word_pointers(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of every word: a run of ASCII letters and non-ASCII characters within one text."""
    letter = np.append((data >= 128) | (((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))), False)
    change = letter[:-1] & ~np.concatenate([[False], letter[:-2]])
    heads = edges[:-1][edges[:-1] < edges[1:]]
    change[heads] = letter[heads]
    begin = np.flatnonzero(change)
    stop = letter[:-1] & ~letter[1:]
    stop[edges[1:][edges[:-1] < edges[1:]] - 1] = letter[edges[1:][edges[:-1] < edges[1:]] - 1]
    return begin, np.flatnonzero(stop) + 1 - begin


def sort_pointers(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by their words, and where in that order another word begins. Equal words keep their order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype=">u8", buffer=padded, strides=(1,))
    key = lambda rows, depth: eight[begin[rows] + depth].astype(np.uint64) & _FIRST_BYTES[np.clip(length[rows] - depth, 0, 8)]

    keys = key(slice(None), 0)
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    places, depth = np.arange(len(order)), 8
    while len(places):  # runs of several words that agree so far and go on
        run = np.cumsum(new[places])
        longest = np.zeros(run[-1] + 1, dtype=np.int64)
        np.maximum.at(longest, run, length[order[places]])
        places = places[((longest > depth) & (np.bincount(run) > 1))[run]]
        if len(places):
            run, keys = np.cumsum(new[places]), key(order[places], depth)
            sort = np.lexsort((keys, run))
            order[places], keys = order[places][sort], keys[sort]
            new[places] |= np.diff(keys, prepend=keys[:1]) != 0
            depth += 8
    return order, new


def _count_words(data: np.ndarray, edges: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, ...]:
    """Bytes and edges of the terms of each group, their groups, counts and documents."""
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data | 32, data)
    begin, length = word_pointers(data, edges)
    order, new = sort_pointers(data, begin, length)
    doc = np.searchsorted(edges, begin[order], side="right") - 1
    once = np.flatnonzero(new | (np.diff(doc, prepend=-1) != 0))  # a word's first place in each document
    word = np.cumsum(new)[once] - 1
    known, at = np.unique(word * groups + group[doc[once]], return_inverse=True)
    count = np.bincount(at, weights=np.diff(once, append=len(order)), minlength=len(known)).astype(np.int64)
    example = order[new][known // groups]
    size = length[example]
    ends = np.cumsum(size)
    text = data[np.repeat(begin[example] - ends + size, size) + np.arange(size.sum())]
    return text, np.concatenate([[0], ends]), known % groups, count, np.bincount(at, minlength=len(known))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` and the number of ``docs`` with it, over whole texts.

    A-Z are lower-cased. Nulls in any of the three columns count as empty strings, and
    every row counts as a document of its own.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = flat(batch["text"])
            lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
            sources = len(source.dictionary)
            group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
            for a, b in slices(edges, _SLICE):
                text, ends, kind, count, held = _count_words(
                    data[edges[a]:edges[b]], edges[a:b + 1] - edges[a], group[a:b], sources * len(lang.dictionary)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        lang.dictionary.take(pa.array(kind // sources)), source.dictionary.take(pa.array(kind % sources)),
                        unflat(text, ends, pa.string()), pa.array(count, pa.int64()), pa.array(held, pa.int64()),
                    ],
                    names=["lang", "source", "term", "count", "docs"],
                )

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(*columns, F.col("text").cast("binary").alias("text")).mapInArrow(
        counted, "lang string, source string, term string, count bigint, docs bigint"
    ).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, plus one, as a whole number."""
    return 1 + F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2), (total + 2 * terms).cast("decimal(20,0)"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of all sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    A language's vocabulary are the terms in at least ``min_docs`` of its documents. The
    divergence of two shares ``p`` and ``q`` is ``(p - q)² / (p + q)``. Rows of part ``pair``
    give, for each other source of the language (``item``), the sum over the vocabulary;
    those of part ``term`` give the ``top`` terms that stand out most in a source against
    its whole language. Ranks run from 1 for the largest value; ties go to the smaller item.

    Nulls count as empty strings. A source without terms is compared as well, and in a
    language without a vocabulary all values are 0. An empty table gives no rows. The result
    has a row for each pair of sources, so sources should be collections rather than single sites.
    """
    held = F.collect_list(F.struct("source", "count"))
    terms = stored(
        word_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), held.alias("held"))
        .where(F.col("docs") >= min_docs).drop("docs"),
        "vocabulary",
    )
    uses = terms.select("lang", "term", "total", F.inline("held"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    sums = uses.groupBy("lang", "source").agg(F.sum("count").alias("source_total"))
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = stored(
        docs.select(*names).distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0), "source-totals"
    )
    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "terms", _share(F.col("count"), F.col("source_total"), F.col("terms")).alias("p"),
        _share(F.col("total"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    p, q = F.col("p"), F.col("q")
    own = shares.where(p > q).select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value")
    )
    return _ranked(own, "term").where(F.col("rank") <= top).union(_ranked(_pairs(shares, groups), "pair"))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each pair of sources of a language, in both directions.

    The vocabulary is dealt into blocks, each a table of terms by sources, and only the sums of a block leave it.
    """
    sizes = groups.groupBy("lang").agg((1 + F.call_function("div", F.max("terms") * F.count("*"), F.lit(_CELLS))).alias("blocks"))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("source_total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    columns = groups.join(sizes, "lang").select(
        "lang", "source", absent.alias("p"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")
    )
    cells = shares.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "p")

    def compared(key: tuple, cells: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
        columns = columns.sort_values("source")
        names = columns["source"].to_numpy()
        row, terms = pd.factorize(cells["term"])
        table = np.repeat(columns["p"].to_numpy(np.int64)[:, None], len(terms), axis=1)
        table[pd.Index(names).get_indexer(cells["source"]), row] = cells["p"]
        out = []
        for k in range(len(names) - 1):
            gap, both = table[k + 1:] - table[k], table[k + 1:] + table[k]
            out.append((gap * gap // both).sum(axis=1))
        one, other = np.triu_indices(len(names), 1)
        value = np.concatenate([np.zeros(0, np.int64), *out])
        return pd.DataFrame({
            "lang": key[0], "source": np.concatenate([names[one], names[other]]), "item": np.concatenate([names[other], names[one]]),
            "value": np.concatenate([value, value]),
        })

    blocks = cells.groupBy("lang", "block").cogroup(columns.groupBy("lang", "block")).applyInPandas(
        compared, "lang string, source string, item string, value bigint"
    )
    return blocks.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
