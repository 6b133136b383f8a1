"""Quality classifier: boosted trees over document statistics.

The statistics describe the form of a text (characters, words, lines and their
repetition), so they need no language model and no vocabulary. Training bins
each statistic into a histogram and grows trees level by level on those bins.
The finished trees are flattened into arrays in which node ``i`` has children
``2i + 1`` and ``2i + 2``; scoring walks all rows of a batch down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_bytes", "log_words", "bytes_per_word", "lower", "upper", "digits", "stops", "other_marks", "non_ascii",
    "distinct_words", "repeated_neighbours", "marked_word_ends", "log_lines", "distinct_lines", "words_per_line",
    "lines_closed",
]

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _MARK, _HIGH = range(7)


def _byte_classes() -> np.ndarray:
    table = np.full(256, _MARK, dtype=np.uint8)
    table[ord("a"):ord("z") + 1] = _LOWER
    table[ord("A"):ord("Z") + 1] = _UPPER
    table[ord("0"):ord("9") + 1] = _DIGIT
    table[128:] = _HIGH
    table[list(b" \t\n\r\x0b\x0c")] = _SPACE
    table[list(b".,;:?")] = _STOP
    return table


_CLASSES = _byte_classes()


def text_statistics(text: bytes | None) -> list[float]:
    """The values named in ``FEATURES`` for one UTF-8 text; null counts as empty."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    counts = np.bincount(_CLASSES[np.frombuffer(text, dtype=np.uint8)], minlength=7)
    size, n = max(1, len(text) - int(counts[_SPACE])), max(1, len(words))
    ends = np.frombuffer(b"".join([w[-1:] for w in words]), dtype=np.uint8)
    return [
        np.log1p(len(text)), np.log1p(len(words)), size / n,
        *(counts[k] / size for k in (_LOWER, _UPPER, _DIGIT, _STOP, _MARK, _HIGH)),
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, float((_CLASSES[ends] == _MARK).sum()) / n,
        np.log1p(len(lines)), len(set(lines)) / len(lines), len(words) / len(lines),
        sum(line.endswith((b".", b"!", b"?")) for line in lines) / len(lines),
    ]


@dataclass
class TreeModel:
    """Flattened trees: per tree and node a statistic, a threshold and, in the last level, a value.

    A row goes left where its statistic is at most the threshold. ``prior`` is
    the log-odds before any tree.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        total, at = np.full(len(rows), self.prior), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
    min_weight: float = 2.0, ridge: float = 1.0,
) -> TreeModel:
    """Fit logistic boosted trees on histogram bins.

    With no rows, or labels of one kind only, the model is the (smoothed) share
    of good labels for every text.
    """
    rows, labels = np.asarray(rows, dtype=float).reshape(-1, len(FEATURES)), np.asarray(labels, dtype=float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, width = 2**depth - 1, rows.shape[1]
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return TreeModel(prior, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(cuts[j], rows[:, j], side="left") for j in range(width)], axis=1)
    total = np.full(len(labels), prior)
    model = TreeModel(
        prior, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    )
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            gain = np.zeros((count, width, bins))
            for j in range(width):
                cell = (node - first) * bins + binned[:, j]
                left_s, left_w = (
                    np.bincount(cell, v, count * bins).reshape(count, bins).cumsum(axis=1) for v in (slope, weight)
                )
                all_s, all_w = left_s[:, -1:], left_w[:, -1:]
                better = (
                    left_s**2 / (left_w + ridge) + (all_s - left_s) ** 2 / (all_w - left_w + ridge)
                    - all_s**2 / (all_w + ridge)
                )
                gain[:, j] = np.where((left_w >= min_weight) & (all_w - left_w >= min_weight), better, 0)
                gain[:, j, len(cuts[j]):] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, cut = best // bins, best % bins
            split = gain[np.arange(count), feature, cut] > 1e-9
            model.feature[t, first:first + count] = feature
            model.threshold[t, first:first + count] = [
                cuts[f][c] if s else np.inf for f, c, s in zip(feature, cut, split, strict=True)
            ]
            k = node - first
            node = 2 * node + 1 + (split[k] & (binned[np.arange(len(node)), feature[k]] > cut[k]))
        value = rate * np.bincount(node - inner, slope, inner + 1) / (
            np.bincount(node - inner, weight, inner + 1) + ridge
        )
        model.leaf[t] = value
        total += value[node - inner]
    return model


def train(docs: DataFrame, labels: DataFrame, train_rows: int = 20_000) -> TreeModel:
    """Fit the classifier on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). At most
    ``train_rows`` labelled documents, chosen by a hash of their id, are used;
    only their statistics reach the driver. Rows with a null id or label are
    left out, and so are ids whose labels contradict each other.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    )
    share = min(1.0, 0.95 * train_rows / max(1, labels.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(train_rows)

    @F.pandas_udf("array<double>")
    def statistics(text: pd.Series) -> pd.Series:
        return text.map(text_statistics, na_action=None)

    # The chosen ids are at most train_rows small rows, whatever the size of the corpus.
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen.select("doc_id", F.col("low").alias("label"))), "doc_id")
        .select("doc_id", "label", statistics("text").alias("stats")).toPandas()
    ).drop_duplicates("doc_id").sort_values("doc_id")
    return fit_trees(np.array(rows["stats"].tolist()), rows["label"].to_numpy())


def quality_score(text: Column, model: TreeModel) -> Column:
    """Probability that a text is of good quality; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([text_statistics(t) for t in texts]).reshape(-1, len(FEATURES))))

    return score(text.cast("binary"))
