"""Reproducible train/test splits and cross-validation folds.

The side and the fold of a row depend only on its key and the seed: a uniform
number is taken from the MD5 of ``seed:purpose:key``.  Repartitioning, row order
or a rerun never move a row, and repeated rows with one key never straddle the
split.  Split and folds use different purposes, so they are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_unit(key: Column | str, seed: int, purpose: str) -> Column:
    """Uniform number in [0, 1) from the key, the seed and a purpose tag."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def is_train(key: Column | str, ratio: float = 0.8, seed: int = 42) -> Column:
    return hash_unit(key, seed, "split") < F.lit(ratio)


def fold_of(key: Column | str, k: int = 5, seed: int = 42) -> Column:
    return F.floor(hash_unit(key, seed, "fold") * k).cast("int")
