"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versecraft.llm.running import running_totals

ROW_BYTES = 8  # counted per row besides its text


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text plus a fixed cost per row; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def assign_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text", order: dict[str, Column] | None = None
) -> DataFrame:
    """Cut ``docs`` into ``n_shards`` contiguous runs of near-equal bytes.

    Running byte totals over the order (the id by default) place each row's middle
    on the line from 0 to all bytes, which is cut at equal targets, so a shard misses
    its target by one row's size at most.  Returns one row per input row: the id,
    size, text_crc32 (of the UTF-8 bytes, unsigned), shard and slot (position in the
    shard, gapless from 0), besides the order columns.

    Null texts count as empty (crc 0), null ids sort first, repeated rows are rows of
    their own, an empty table gives no rows, other columns are ignored.  With fewer
    rows than shards some shards stay empty.
    """
    order = order or {}
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        text_bytes(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        *(c.alias(name) for name, c in order.items()),
    ).checkpoint()
    placed = running_totals(rows, "size", [*order, "doc_id", "text_crc32", "size"])
    middle = (F.col("before") + F.col("size") / 2) * n_shards / F.col("total")
    placed = placed.withColumn("shard", F.least(F.floor(middle), F.lit(n_shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rank").alias("_first"))
    return (
        placed.join(F.broadcast(first), "shard")  # one row per shard
        .withColumn("slot", F.col("rank") - F.col("_first"))
        .select("doc_id", "size", "text_crc32", "shard", "slot", *order)
    )
