"""A stored table of latest text lookups, merged batch by batch.

Each merge writes a new version folder ``v=<n>`` holding the merged table and
the ids of the lookups it added, then marks it complete; readers take the
newest complete version.  Lookups already merged are skipped, so rerunning a
merge over the same rows changes nothing and writes no new version, and a
merge cut short leaves the previous version in force.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from versecraft.operators.lookups import latest_lookups, upsert_lookups
from versecraft.sources.models import is_complete, mark_complete

STORE_SCHEMA = (
    "artist_name STRING, track_name STRING, lookup_id BIGINT, lyrics STRING, fetched_at TIMESTAMP, n_lookups BIGINT"
)


def _versions(spark: SparkSession, store: str) -> list[int]:
    try:
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "_SUCCESS").load(f"{store}/v=*/_complete")
        paths = [r.path for r in listed.select("path").collect()]
    except AnalysisException:
        return []
    found = set()
    for p in paths:
        part = p.split("/v=")[-1].split("/")[0]
        if part.isdigit():
            found.add(int(part))
    return sorted(v for v in found if is_complete(spark, f"{store}/v={v}"))


def current(spark: SparkSession, store: str) -> tuple[int | None, DataFrame | None, DataFrame | None]:
    """(version, table, merged ids) of the newest complete version, or Nones."""
    versions = _versions(spark, store)
    if not versions:
        return None, None, None
    v = versions[-1]
    return (
        v,
        spark.read.schema(STORE_SCHEMA).parquet(f"{store}/v={v}/table"),
        spark.read.schema("lookup_id BIGINT").parquet(*(f"{store}/v={n}/merged_ids" for n in versions)),
    )


def merge_lookups(spark: SparkSession, store: str, lookups: DataFrame) -> DataFrame:
    """Merge raw lookups into the store by (artist_name, track_name); return the merged table."""
    version, table, merged = current(spark, store)
    if version is None:
        fresh, table_new, ids = lookups, latest_lookups(lookups), lookups.select("lookup_id")
        nxt = 0
    else:
        fresh = lookups.join(merged, "lookup_id", "left_anti")
        if fresh.isEmpty():
            return table
        table_new = upsert_lookups(table, fresh)
        ids = fresh.select("lookup_id")
        nxt = version + 1
    out = f"{store}/v={nxt}"
    table_new.write.mode("overwrite").parquet(f"{out}/table")
    ids.write.mode("overwrite").parquet(f"{out}/merged_ids")
    mark_complete(spark, out)
    return spark.read.schema(STORE_SCHEMA).parquet(f"{out}/table")
