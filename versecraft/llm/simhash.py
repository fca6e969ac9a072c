"""Near duplicates by SimHash fingerprints within a few bits of each other.

Two fingerprints within d bits have a common point within d / 2 bits of both.  So
every fingerprint is sent to all points of its ball of that radius, and those that
meet at a point are linked to the smallest one there: no pair is ever missed, and a
point with many fingerprints gives one link each, not one per pair.

A ball of radius 2 has 2,081 points of 64 bits.  Most fingerprints have no neighbour
at all, so a first pass finds those that may have one.  Cut into three blocks, two
fingerprints within d bits differ by at most 2d / 3 bits outside the block where they
differ most; the same ball search there, over 42 bits, takes 131 points for d = 4.
Only fingerprints that meet another one in the first pass enter the second.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versecraft.llm.arrow import map_texts
from versecraft.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS = ((0, 21), (21, 42), (42, 64))
FINGERPRINT = pa.schema([("fingerprint", pa.int64())])

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased; words lie between ASCII white space; a text with fewer words
    than a shingle is one shingle; without words the fingerprint is 0.  A bit is set if
    over half of the shingles' XXH64 values (seed 42) have it.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))  # one past each word and its space
    last = ends[words_each - 1 :] or ends[-1:]
    hashes = [xxh64_intdigest(joined[start : end - 1], 42) for start, end in zip([0, *ends], last)]
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        some = np.array(hashes[start : start + 100_000], ">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def ball(bits: list[int], radius: int) -> Column:
    """Array of the masks that flip up to ``radius`` of the given bits."""
    masks = (sum(1 << b for b in flips) for n in range(radius + 1) for flips in combinations(bits, n))
    signed = (m - (1 << 64) if m >= 1 << 63 else m for m in masks)
    return F.expr("array(" + ",".join(f"bigint('{m}')" for m in signed) + ")")


def _points_without(block: tuple[int, int], radius: int) -> Column:
    """The ball around a fingerprint in the bits outside ``block``, hashed together with the block."""
    rest = [b for b in range(64) if not block[0] <= b < block[1]]
    outside = F.lit(-1 - (sum(1 << b for b in range(*block)))) if block[1] < 64 else F.lit((1 << block[0]) - 1)
    kept = F.col("fingerprint").bitwiseAND(outside)
    return F.transform(ball(rest, radius), lambda mask: F.xxhash64(F.lit(block[0]), kept.bitwiseXOR(mask)))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_distance`` bits into the same groups.

    ``prints`` holds distinct non-null ``fingerprint`` values.  Every link is between
    two fingerprints within the distance.  The distance must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: a ball search splits it in two halves")
    radius = (2 * max_distance // 3 + 1) // 2
    points = F.concat(*(_points_without(block, radius) for block in BLOCKS))
    at_point = Window.partitionBy("point")
    met = (
        prints.select("fingerprint", F.explode(points).alias("point"))
        .withColumn("n", F.count(F.lit(1)).over(at_point))
        .where("n > 1")
        .select("fingerprint")
        .distinct()
    )
    return (
        met.select("fingerprint", F.explode(ball(list(range(64)), max_distance // 2)).alias("mask"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))
        .withColumn("least", F.min("fingerprint").over(at_point))
        .select(F.col("fingerprint").alias("a"), F.col("least").alias("b"))
        .where("a != b")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Per input row: id, fingerprint (16 hex digits) and component_id.

    Fingerprints within ``max_distance`` bits are linked; ``component_id`` is the
    smallest id that links lead to, the row's own included.  Equal fingerprints are one
    node, so any number of copies adds no links.

    Null, empty and blank texts have fingerprint 0, linked like any other; rows with a
    null id are grouped too but never name a group, unless it has no id at all (null);
    repeated rows get the same answer each; an empty table gives no rows; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    rows = map_texts(
        rows, "_text", FINGERPRINT, lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}
    ).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    parts = connected_components(near_links(prints.select("fingerprint"), max_distance))
    grouped = prints.join(parts, prints["fingerprint"] == parts["node"]).select("fingerprint", "component", "least_id")
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    moved = grouped.join(least, "component").select(F.col("fingerprint").alias("node"), "component_id")
    named = prints.join(moved, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("node"), F.coalesce("component_id", "least_id").alias("component_id")
    )
    return rows.join(named, F.col("fingerprint") == F.col("node")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
