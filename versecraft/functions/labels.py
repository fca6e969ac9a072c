"""Genre names <-> label ids through an ordered label list.

The list index is the label id.  Lookups are exact (case-sensitive, no trim) and
run as literal map / array lookups, so they fold into generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label set of the genre classifier; the list index is the label id.
GENRES = ["pop", "country", "blues", "rock", "jazz", "reggae", "hip hop", "hyperpop", "unknown"]
UNKNOWN = "unknown"


def encode_label(c: Column | str, labels: list[str] = GENRES, unknown: str = UNKNOWN) -> Column:
    """Label id of a genre name; unmatched names and NULL get the id of ``unknown``."""
    col = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[x for i, g in enumerate(labels) for x in (F.lit(g), F.lit(i))])
    fallback = F.lit(labels.index(unknown)).cast("int")
    return F.coalesce(F.try_element_at(mapping, col), fallback).cast("int")


def decode_label(c: Column | str, labels: list[str] = GENRES) -> Column:
    """Genre name of a label id; NULL for ids outside the list, never an error."""
    col = F.col(c) if isinstance(c, str) else c
    return F.get(F.array(*[F.lit(g) for g in labels]), col.cast("int"))
