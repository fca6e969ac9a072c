"""Phrases whose words occur together far more often than by chance, per language.

Counting every phrase of a corpus exactly would shuffle nearly as many rows as it has
words, and almost all of them are rare.  So two passes are made:

1. Every phrase is hashed.  Tasks summarise their own texts, and the summaries of each
   hash range are merged under Misra and Gries' rule: once there are more counters than
   the range may keep, all are lowered by the same amount and those at zero go.  With more
   counters than (phrases in the range) / (least count), what is taken off a counter stays
   below the least count, so no phrase that occurs so often is ever lost.
2. Phrases that survive are counted exactly, by their words.

The survivors travel as a bit table of fixed size.  Two phrases may share a bit, and a
range may keep a phrase too many: that costs time, never a wrong count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versecraft.session import ship_package

LONGEST = 3  # words in a phrase
LEAST_COUNT = 10
PHRASES_EACH = 2000  # reported per language
RANGE_BYTES = 32 << 20  # of text per hash range: bounds the memory of one summary
MAX_RANGE_BITS = 18  # more ranges than that would cut summaries into crumbs
TABLE_BITS = 1 << 28  # of the survivors' bit table, 32 MB in every Python worker
TOKENS_AT_ONCE = 1 << 20  # fits word numbers of 21 bits, three of which fit one key
BYTES_AT_ONCE = 8 << 20
SALTS = 8

STOP = b"."
PREPARE = bytes(b + 32 if 65 <= b <= 90 else STOP[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def _token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], int]]:
    """(lang, tokens, starts): lower-cased words with a stop between pieces and texts.

    Phrases begin at the first ``starts`` tokens only; the few after them complete the
    last ones and begin the next run.
    """
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size = 0

    def runs(lang: str, texts: list[bytes]) -> Iterator[tuple[str, list[bytes], int]]:
        tokens = (STOP.join(texts) + STOP).translate(PREPARE).replace(STOP, b" . ").split()
        for start in range(0, len(tokens), TOKENS_AT_ONCE):
            yield lang, tokens[start : start + TOKENS_AT_ONCE + LONGEST - 1], min(TOKENS_AT_ONCE, len(tokens) - start)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            waiting[lang].append(text.as_py())
            size += len(waiting[lang][-1])
            if size >= BYTES_AT_ONCE:
                for item in waiting.items():
                    yield from runs(*item)
                waiting.clear()
                size = 0
    for item in waiting.items():
        yield from runs(*item)


class _Run:
    """One run of tokens as numbers, with the hash of the phrase of each length at every start."""

    def __init__(self, lang: str, tokens: list[bytes], starts: int):
        from xxhash import xxh64_intdigest

        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        self.ids = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
        self.lang, self.words, self.starts = lang, list(number), starts
        self.stop = number.get(STOP, -1)
        hashes = np.fromiter(map(xxh64_intdigest, self.words), np.uint64, len(self.words))[self.ids]
        self.hashes = [hashes ^ np.uint64(xxh64_intdigest(lang.encode()))]
        for k in range(1, LONGEST):
            before = self.hashes[-1][: len(tokens) - k]
            self.hashes.append(_mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes[k:]))
        self.hashes[0] = _mix(self.hashes[0])

    def phrases(self, k: int) -> np.ndarray:
        """Where phrases of k + 1 words start: nowhere across a stop."""
        n = min(self.starts, max(0, len(self.ids) - k))
        inside = np.ones(n, bool)
        for i in range(k + 1):
            inside &= self.ids[i : i + n] != self.stop
        return np.flatnonzero(inside)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """Misra-Gries counters of the phrases of one hash range."""

    def __init__(self, mass: int, least_count: int):
        self.least_count = least_count
        self.capacity = 2 * mass // least_count + 1  # twice what the guarantee needs, so fewer rare phrases survive
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.lowered = 0
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_new = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.new.append((keys, counts))
        self.n_new += len(keys)
        if self.n_new > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.new)
        self.keys, self.counts = _total(np.concatenate(keys), np.concatenate(counts))
        self.new, self.n_new = [], 0
        if len(self.keys) > self.capacity:
            off = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            self.lowered += int(off)
            kept = self.counts > off
            self.keys, self.counts = self.keys[kept], self.counts[kept] - off

    def survivors(self) -> np.ndarray:
        """Keys that may have the least count: what was taken off is added back."""
        self.merge()
        return self.keys[self.counts + self.lowered >= self.least_count]


def _survivor_table(texts: DataFrame, least_count: int) -> bytes:
    """Bit table of all phrases that may occur ``least_count`` times in their language."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    range_bits = min(MAX_RANGE_BITS, (int(size) // RANGE_BYTES).bit_length())
    n_ranges, slice_bits = 1 << range_bits, TABLE_BITS >> range_bits
    schema = "range INT, is_data BOOLEAN, mass BIGINT, keys BINARY, repeated BINARY, repeats BINARY"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in map(lambda r: _Run(*r), _token_runs(batches)):
            keys = np.sort(np.concatenate([run.hashes[k][run.phrases(k)] for k in range(LONGEST)]))
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
            counts = np.diff(np.append(first, len(keys)))
            keys = keys[first]
            ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
            keys = (keys >> np.uint64(32 - range_bits)).astype(np.uint32)
            borders = np.searchsorted(ranges, np.arange(n_ranges + 1))
            rows = []
            for r in np.flatnonzero(np.diff(borders)):
                k, c = keys[borders[r] : borders[r + 1]], counts[borders[r] : borders[r + 1]]
                more = c > 1
                rows.append({"range": int(r), "is_data": False, "mass": int(c.sum())})
                rows.append({
                    "range": int(r), "is_data": True, "keys": k.tobytes(),
                    "repeated": k[more].tobytes(), "repeats": (c[more] - 1).astype(np.uint32).tobytes(),
                })
            yield pa.RecordBatch.from_pylist(rows, SUMMARIES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, mass, summary = None, 0, None

        def result() -> pa.RecordBatch:
            bits = np.zeros(slice_bits, bool)
            if summary is not None:
                bits[summary.survivors() >> np.uint32(33 - slice_bits.bit_length())] = True
            return pa.RecordBatch.from_pydict({"range": [at], "bits": [np.packbits(bits).tobytes()]}, SLICES)

        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["range"] != at:
                if at is not None:
                    yield result()
                at, mass, summary = row["range"], 0, None
            if not row["is_data"]:  # sorted before the data, so the capacity is known in time
                mass += row["mass"]
                continue
            summary = summary or Summary(mass, least_count)
            keys = np.frombuffer(row["keys"], np.uint32)
            summary.add(keys, np.ones(len(keys), np.int64))
            summary.add(np.frombuffer(row["repeated"], np.uint32), np.frombuffer(row["repeats"], np.uint32).astype(np.int64))
        if at is not None:
            yield result()

    summaries = texts.mapInArrow(summarise, schema).repartitionById(n_ranges, F.col("range"))
    slices = summaries.sortWithinPartitions("range", "is_data").mapInArrow(merge, "range INT, bits BINARY")
    table = np.zeros((n_ranges, slice_bits // 8), np.uint8)
    for row in slices.toLocalIterator():
        table[row.range] = np.frombuffer(row.bits, np.uint8)
    return table.tobytes()


SUMMARIES = pa.schema([
    ("range", pa.int32()), ("is_data", pa.bool_()), ("mass", pa.int64()),
    ("keys", pa.binary()), ("repeated", pa.binary()), ("repeats", pa.binary()),
])
SLICES = pa.schema([("range", pa.int32()), ("bits", pa.binary())])


def count_frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, words, n): exact counts of all phrases of up to three words that occur
    ``least_count`` times or more, and one row per language without a phrase, whose n is
    the number of its words.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    table = docs.sparkSession.sparkContext.broadcast(_survivor_table(texts, least_count))
    shift = np.uint64(65 - TABLE_BITS.bit_length())

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8)
        for run in map(lambda r: _Run(*r), _token_runs(batches)):
            phrases, words, n = [None], [0], [len(run.phrases(0))]
            for k in range(LONGEST):
                at = run.phrases(k)
                bit = run.hashes[k][at] >> shift
                at = at[(bits[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0]
                key = run.ids[at]
                for i in range(1, k + 1):
                    key = key << 21 | run.ids[at + i]
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                phrases += [b" ".join(run.words[run.ids[a + i]] for i in range(k + 1)) for a in at[first]]
                words += [k + 1] * len(first)
                n += counts.tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([run.lang] * len(n)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(words, pa.int32()), pa.array(n, pa.int64())],
                ["lang", "phrase", "words", "n"],
            )

    counted = texts.mapInArrow(tally, "lang STRING, phrase STRING, words INT, n BIGINT")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(
        F.col("phrase").isNull() | (F.col("n") >= least_count)
    )


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
    least_count: int = LEAST_COUNT, phrases_each: int = PHRASES_EACH,
) -> DataFrame:
    """Each language's most strongly bound phrases of two and three words.

    Words lie between spaces and tabs, A-Z lower-cased; phrases don't cross line breaks or
    any of . , ; : ! ?  A phrase of count ``a`` cut in two parts of counts l and r scores
    1,000,000 * a * a / (l * r), rounded down; its weakest cut counts (the first, if equal).
    A phrase is left out if a longer one that holds it occurs at least half as often.

    Returns lang, rank, phrase, a, l, r, n (words in the language) and score.  Texts
    without a language count as ``und``; null, empty and blank texts hold no phrases;
    repeated rows count each time; an empty table gives no rows; other columns are ignored.
    """
    counts = count_frequent_phrases(docs, text_col, lang_col, least_count).checkpoint()
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    frequent = counts.where("phrase IS NOT NULL")
    candidates = frequent.where("words > 1").withColumnRenamed("n", "a")

    part = lambda first, n: F.array_join(F.slice(F.split("phrase", " "), first, n), " ")
    longer = candidates.where("words > 2").select("lang", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"), "a")
    held = longer.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    candidates = candidates.join(held, ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < 50 * F.col("a"))
    )

    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    # A very common word is part of very many phrases: both sides are spread over salts.
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("words")), "salt": (F.crc32("phrase") % SALTS).cast("int")})
    parts = frequent.where(F.col("words") < LONGEST).select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), "salt", F.col("n").alias(count)), ["lang", side, "salt"])
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    scored = cuts.withColumn("score", _floor_ratio(whole("a") * whole("a"), whole("l") * whole("r")))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("s")).select("lang", "phrase", "s.*")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", F.crc32("phrase") % 32], ["lang"]):  # in small groups first, so that no task ranks a whole language
        weakest = weakest.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= phrases_each)
    return weakest.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def _floor_ratio(over: Column, under: Column) -> Column:
    """1,000,000 * over / under in whole numbers, rounded down."""
    return F.call_function("div", over * F.lit(1_000_000).cast("decimal(7,0)"), under)
