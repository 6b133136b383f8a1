"""Hash expressions for reproducible, engine-independent row selection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_unit_hash(key: Column, seed: int) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit integer.

    MD5 and hexadecimal conversion are defined identically in every SQL
    engine, so the same rows are chosen wherever the rule is evaluated.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_keep(key: Column, seed: int, fraction: float) -> Column:
    """True for the rows a keyed Bernoulli sample of ``fraction`` keeps."""
    fraction = min(max(float(fraction), 0.0), 1.0)
    return keyed_unit_hash(key, seed) < F.lit(fraction * 2**32)
