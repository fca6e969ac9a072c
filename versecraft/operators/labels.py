"""A label set read from a (label_id, genre) table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versecraft.functions import labels as L


@dataclass(frozen=True)
class LabelSet:
    """Genre names by label id (index = id; gaps are None)."""

    genres: tuple
    unknown: str = L.UNKNOWN

    @classmethod
    def from_table(cls, labels: DataFrame, unknown: str = L.UNKNOWN) -> "LabelSet":
        rows = labels.select("label_id", "genre").collect()
        top = max((r.label_id for r in rows), default=-1)
        genres = [None] * (top + 1)
        for r in rows:
            genres[r.label_id] = r.genre
        return cls(tuple(genres), unknown)

    @property
    def unknown_id(self) -> int:
        return self.genres.index(self.unknown)

    @property
    def known(self) -> list[str]:
        """The genre names other than the unknown one."""
        return [g for g in self.genres if g is not None and g != self.unknown]

    def encode(self, c: Column | str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        pairs = [x for i, g in enumerate(self.genres) if g is not None for x in (F.lit(g), F.lit(i))]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(self.unknown_id)).cast("int")

    def decode(self, c: Column | str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return F.get(F.array(*[F.lit(g).cast("string") for g in self.genres]), col.cast("int"))
