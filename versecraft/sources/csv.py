"""Corpus CSV files as dataframe tools write them.

Fields holding a comma, quote or line break are enclosed in double quotes with
inner quotes doubled; a header line comes first.  Reading needs ``multiLine``
(a quoted line break does not end a record) and ``escape='"'`` (a doubled quote
is one quote); leading and trailing spaces are data.  NULL and the empty string
are both written as an empty field and read back as NULL; the text ``NA`` stays
text.

A multi-line CSV file cannot be split, so read parallelism is one task per
file: write and land corpora as many files, not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from versecraft.sources.tables import CORPUS_SCHEMA

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing whatever the folder held."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )


def read_corpus_csv(spark: SparkSession, path: str, schema: str | StructType = CORPUS_SCHEMA) -> DataFrame:
    """Read corpus CSV under a declared schema (the five corpus columns by default).

    A field that fails its type becomes NULL; the rest of its record is kept.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .csv(path)
    )
