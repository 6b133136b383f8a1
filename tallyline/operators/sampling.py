"""Row sampling: independent Bernoulli trials per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyline.functions.hashing import keyed_keep


def clamp_fraction(fraction: float) -> float:
    """A sampling probability forced into [0, 1]."""
    return min(max(float(fraction), 0.0), 1.0)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (clamped to [0, 1]).

    Sampling is per partition and needs no shuffle; without a seed each run
    draws a new sample.
    """
    f = clamp_fraction(fraction)
    if f <= 0.0:
        return df.limit(0)
    if f >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=f, seed=seed)


def keyed_sample(df: DataFrame, key: Column, fraction: float, seed: int) -> DataFrame:
    """Keep a row when the MD5 of ``'<seed>:<key>'`` falls below ``fraction``.

    The same rows are kept by any engine and on every run; rows are
    independent as long as ``key`` is unique.
    """
    return df.where(keyed_keep(key, seed, fraction))
