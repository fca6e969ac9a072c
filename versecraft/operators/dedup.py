"""Keep-first deduplication in a given order.

Spark rows have no order, so "first" is defined by ``order_by`` columns.  The
winner of each key is found with ``min_by(row, struct(order_by...))`` in a
grouped aggregate: Spark combines map-side before the shuffle, so a key that
holds a third of all rows is reduced to one row per input partition instead of
landing whole in one task (a window partitioned by the key would do that).
NULL keys form one group, as in a keep-first dedup over a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per distinct ``keys`` value: the one smallest in ``order_by`` order.

    Rows tied in ``order_by`` must be exact copies (either one is kept).  Output keeps the input's columns and
    their order.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order_by]
    payload = [c for c in order_by if c not in keys] + rest
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), order).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in cols])
