"""Approximate nearest neighbours by inner product with one vantage-point tree per shard.

A tree splits its vectors by their distance from a vantage point. The triangle
inequality tells how near the vectors of a branch can be at best; a branch is
skipped when that distance, times a factor, exceeds the distance of the worst
neighbour found so far. Factor 1 skips nothing that matters and gives exact
results; larger factors skip more.

Inner products become distances when every vector gets one more component that
brings it to the length of the longest.

The trees are built once and written. Blocks of queries meet them shard by shard, first
one shard, then eight times as many in each round. A round only returns what beats the
neighbours of the rounds before, so the rows found follow the number of queries, not
the number of pairs of queries and shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import stored

LEAF_ROWS = 256
GROWTH = 8  # how many times more shards each round searches
_BLOCKS_PER_TREE = 16  # query blocks that one copy of a tree serves
_PAIRS = 1 << 16


def _places(query: np.ndarray) -> np.ndarray:
    """Place of each entry among those of its query, from 0; ``query`` is sorted."""
    return np.arange(len(query)) - np.searchsorted(query, query)


class VantageTree:
    """Vectors in tree order. Each node has rows ``start:end``; inner ones a vantage point and two children.

    Of equal vectors only the ``copies`` with the smallest ids are kept, as the
    others can never be among the nearest.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int) -> None:
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        keep = np.arange(len(ids)) - first < copies
        self.ids, self.vectors = ids[keep], vectors[keep].astype(np.float64)
        square = (self.vectors**2).sum(axis=1)
        self.reach = float(square.max())
        lifted = np.column_stack([self.vectors, np.sqrt(self.reach - square)])
        order = np.arange(len(self.ids))
        self.nodes: list[tuple] = []
        self._split(order, lifted, 0, len(order))
        self.ids, self.vectors = self.ids[order], self.vectors[order]

    def _split(self, order: np.ndarray, lifted: np.ndarray, start: int, end: int) -> int:
        own = len(self.nodes)
        self.nodes.append((start, end))
        if end - start > LEAF_ROWS:
            rows = lifted[order[start:end]]
            point = rows[np.argmax(((rows - rows.mean(axis=0)) ** 2).sum(axis=1))]
            away = np.sqrt(((rows - point) ** 2).sum(axis=1))
            sort = np.argsort(away, kind="stable")
            order[start:end], away, half = order[start:end][sort], away[sort], (end - start) // 2
            children = [
                (self._split(order, lifted, start, start + half), away[0], away[half - 1]),
                (self._split(order, lifted, start + half, end), away[half], away[-1]),
            ]
            self.nodes[own] = (start, end, point, children)
        return own

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.ids, self.vectors, self.reach, self.nodes), protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        """The tree that :meth:`to_bytes` packed."""
        tree = cls.__new__(cls)
        tree.ids, tree.vectors, tree.reach, tree.nodes = pickle.loads(data)
        return tree

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float, worst: np.ndarray | None = None) -> pd.DataFrame:
        """The ``k`` nearest found for each query, its own id excluded; only those that reach its score in ``worst``."""
        self.queries, self.own, self.k, self.factor = queries, ids, k, factor
        self.length = (queries**2).sum(axis=1)
        self.slack = 1e-10 * np.sqrt(self.length * self.reach)
        self.worst = np.full(len(ids), -np.inf) if worst is None else worst.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._visit(0, np.arange(len(ids)))
        self._keep_best()
        query, row, score = self.found[0]
        return pd.DataFrame({"query_id": ids[query], "vec_id": self.ids[row], "score": score})

    def _scores(self, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Inner products whose last digits do not depend on where a vector stands, so that equal vectors tie."""
        parts = [slice(a, a + _PAIRS) for a in range(0, len(row), _PAIRS)]
        return np.concatenate([np.zeros(0), *((self.queries[query[p]] * self.vectors[row[p]]).sum(axis=1) for p in parts)])

    def _keep_best(self) -> None:
        """Reduce what was found to the best ``k`` of each query and note the worst of them."""
        query, row, score = (np.concatenate(x) for x in zip(*self.found, strict=True))
        order = np.lexsort((-score, query))
        last = order[_places(query[order]) == self.k - 1]
        enough = np.full(len(self.own), -np.inf)
        enough[query[last]] = score[last]
        near = score >= enough[query] - self.slack[query]
        query, row = query[near], row[near]
        score = self._scores(query, row)
        order = np.lexsort((self.ids[row], -score, query))
        place = _places(query[order])
        last, best = order[place == self.k - 1], order[place < self.k]
        self.worst[query[last]] = np.maximum(self.worst[query[last]], score[last])
        self.found = [(query[best], row[best], score[best])]

    def _visit(self, node: int, active: np.ndarray) -> None:
        start, end, *inner = self.nodes[node]
        if not len(active):
            return
        if not inner:
            scores = self.queries[active] @ self.vectors[start:end].T
            at, column = np.nonzero(scores >= (self.worst - self.slack)[active][:, None])
            query, row = active[at], start + column
            other = self.own[query] != self.ids[row]
            self.found.append((query[other], row[other], scores[at, column][other]))
            if sum(len(f[0]) for f in self.found[1:]) > self.k * len(self.own) // 2:
                self._keep_best()
            return
        point, children = inner
        reach = self.reach + self.length[active]
        away = np.sqrt(np.maximum(0, reach + 0 - 2 * (self.queries[active] @ point[:-1])))
        nearest = [np.maximum(0, np.maximum(away - high, low - away)) for _, low, high in children]
        nearer = nearest[0] <= nearest[1]
        for turn in (0, 1):  # every query goes down its nearer branch first
            for side, (child, _, _) in enumerate(children):
                mine = nearer == (side == turn)
                if turn == 1:
                    limit = np.sqrt(np.maximum(0, reach - 2 * self.worst[active])) * (1 + 1e-9) + 1e-9
                    mine &= nearest[side] * self.factor <= limit
                self._visit(child, active[mine])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) and ``size`` of all vectors that have a direction and an id."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
        .withColumn("size", F.size("embedding"))
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; equal ids are the same vector,
    which is never its own neighbour. Ties go to the smaller id. Vectors that are
    null, zero or not finite, or that lack an id, take no part, and vectors of
    different lengths are not compared. The queries are searched in blocks of
    about ``block_rows``.
    """
    n_shards = 1 + vectors.count() // shard_rows
    usable = usable_vectors(vectors).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))

    def planted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(rows["vec_id"].to_numpy(np.int64), np.stack(rows["embedding"]), k + 1)
        return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "tree": [tree.to_bytes()]})

    trees = stored(usable.groupBy("size", "shard").applyInPandas(planted, "size int, shard bigint, tree binary"), "vector-trees")
    asked = stored(usable_vectors(queries).dropDuplicates(["vec_id"]), "vector-queries")
    n_blocks = 1 + asked.count() // block_rows
    block = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(n_blocks)).alias("block")
    copies = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((n_blocks - 1) // _BLOCKS_PER_TREE))))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "size": [key[0]], "part": [key[1] // _BLOCKS_PER_TREE], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "queries": [np.stack(rows["embedding"]).tobytes()], "worst": [rows["worst"].fillna(-np.inf).to_numpy(float).tobytes()],
        })

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, tree, *block in zip(*batch.columns, strict=True):
                ids, rows, worst = (np.frombuffer(b.as_py(), t) for b, t in zip(block, (np.int64, float, float), strict=True))
                hits = VantageTree.from_bytes(tree.as_py()).search(ids, rows.reshape(-1, size.as_py()), k, factor, worst)
                yield pa.RecordBatch.from_pandas(hits, preserve_index=False)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = vectors.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score double, rank int")
    start, step = 0, 1
    while start < n_shards:
        bounds = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
        blocks = asked.join(bounds, "vec_id", "left").groupBy("size", block).applyInPandas(
            packed, "size int, part int, ids binary, queries binary, worst binary"
        )
        shard = F.explode(F.expr(f"sequence({start}L, {min(n_shards, start + step) - 1}L)"))
        pairs = blocks.withColumn("shard", shard).join(copies, ["size", "shard", "part"])
        found = pairs.select("size", "tree", "ids", "queries", "worst").mapInArrow(
            searched, "query_id bigint, vec_id bigint, score double"
        )
        ranked = best.drop("rank").union(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = stored(ranked, "vector-neighbours")
        start, step = start + step, step * GROWTH
    return best.select("query_id", "rank", "vec_id", "score")
