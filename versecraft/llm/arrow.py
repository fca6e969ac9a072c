"""Run a per-text function over a table's texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from versecraft.session import ship_package

ROWS_AT_ONCE = 64  # texts turned into Python strings at a time


def map_texts(rows: DataFrame, text_col: str, new: pa.Schema, function: Callable[[list], dict]) -> DataFrame:
    """``rows`` with the text column replaced by the columns ``function`` computes.

    ``function`` takes a list of texts (null: None) and returns a list or array per
    column of ``new``.  Texts reach it a few at a time, so that a batch of long ones
    doesn't fill the worker's memory.
    """
    from pyspark.sql.pandas.types import from_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name != text_col]
    schema = StructType(kept + from_arrow_schema(new).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                got = function(part.column(text_col).to_pylist())
                columns = {f.name: part.column(f.name) for f in kept}
                columns |= {f.name: pa.array(got[f.name], f.type) for f in new}
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, schema)
