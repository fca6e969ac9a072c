"""Fingerprints of texts by consistent weighted sampling.

A text is a set of weighted terms: its pairs of successive words, each with its number of
occurrences.  For every sample, a term gets random numbers of its own (the same in every
text), from which follow a level just below its weight and a race time; the term with the
least time wins, and the winner and its level are the sample.  Two texts draw the same
sample with a probability equal to their generalised Jaccard similarity: the sum of the
lesser weights over the sum of the greater ones.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from versecraft.session import ship_package

SAMPLES = 128  # standard error of a likeness: at most 0.044
DRAW_BITS = 18  # distinct draws that terms are dealt; equal ones are told apart by the term's hash
TERMS_AT_ONCE = 256  # keeps their draws in the processor's cache
TEXTS_AT_ONCE = 64

# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿\U00020000-\U0003ffff]")


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random numbers that terms are dealt: rate r and time c from Gamma(2, 1), shift b from [0, 1)."""
    rng = np.random.Generator(np.random.PCG64(42))
    r, c = rng.gamma(2, 1, (2, 1 << DRAW_BITS)).astype(np.float32)
    b = rng.random(1 << DRAW_BITS, np.float32)
    turns = rng.integers(0, 1 << 63, SAMPLES, np.uint64) << np.uint64(1) | np.uint64(1)
    once = np.log(c) - r * (1 - b)  # log race time of a term that occurs once, whose level is 0
    return r, np.log(c), b, once, turns


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of successive words, lower-cased, and how often each occurs.

    Characters of scripts without spaces are words of their own.  A single word is a term.
    """
    from xxhash import xxh64_intdigest

    words = UNSPACED.sub(r" \g<0> ", text.lower()).split()
    distinct = set(words)
    number = dict(zip(distinct, map(xxh64_intdigest, distinct)))
    hashes = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    if len(hashes) > 1:
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(hashes, return_counts=True)


@lru_cache(maxsize=8)
def draw_samples(text: str) -> np.ndarray:
    """The text's samples, each hashed to 16 bits; all zero for a text without words.

    Texts met again soon after are not drawn for again.
    """
    r, log_c, b, once, turns = _draws()
    terms, weights = weighted_terms(text)
    best = np.full(SAMPLES, np.inf, np.float32)
    samples = np.zeros(SAMPLES, np.uint64)
    column = np.arange(SAMPLES)
    for repeated in (False, True):
        chosen = weights > 1 if repeated else weights == 1
        for start in range(0, int(chosen.sum()), TERMS_AT_ONCE):
            some = terms[chosen][start : start + TERMS_AT_ONCE]
            draw = ((some[:, None] * turns) >> np.uint64(64 - DRAW_BITS)).view(np.int64)
            if repeated:
                log_weight = np.log(weights[chosen][start : start + TERMS_AT_ONCE].astype(np.float32))[:, None]
                level = np.floor(log_weight / r[draw] + b[draw])
                times = log_c[draw] - r[draw] * (level - b[draw] + 1)
            else:
                times = once[draw]
            first = times.argmin(axis=0)
            time = times[first, column]
            won = some[first]
            if repeated:
                won = won ^ (level[first, column].astype(np.int64).astype(np.uint64) * np.uint64(0x94D049BB133111EB))
            better = time < best
            best[better], samples[better] = time[better], won[better]
    return ((samples * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int32)


def add_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with the text columns named in ``texts`` replaced by fingerprints of the given names.

    A fingerprint is an array of 128 numbers below 65,536; :func:`likeness` compares two.
    Null counts as an empty text.  Texts without words have the fingerprint of zeros;
    equal texts have equal fingerprints; repeated rows and other columns are kept as
    they are; an empty table gives no rows.
    """
    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name not in texts]
    schema = StructType(kept + [StructField(name, ArrayType(IntegerType())) for name in texts.values()])

    def draw(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = {f.name: part.column(f.name) for f in kept}
                drawn = [[draw_samples(t or "") for t in row] for row in zip(*(part.column(c).to_pylist() for c in texts))]
                for name, samples in zip(texts.values(), zip(*drawn)):
                    offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * SAMPLES)
                    columns[name] = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(samples)))
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(draw, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate of their texts' generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(SAMPLES)


def as_hex(fingerprint: str | Column) -> Column:
    """A fingerprint as text: four hex digits per sample."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 4, "0")), ""))
