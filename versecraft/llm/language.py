"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to four bytes deep, with the counts of
what followed; four bytes hold a whole character of any script in everyday use.  A byte
costs -log2 of its probability after the longest context in which it was seen; each
shorter context entered costs an escape, whose probability is the share of new bytes
in that context (method C).  Trees stay as trained, so a byte's cost after four others
is a fixed number, and equal places of many texts are looked up once.  The language
with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versecraft.llm.arrow import ROWS_AT_ONCE, map_texts
from versecraft.session import ship_package

DEPTH = 4  # bytes of the longest context
PIECE = 1 << 20  # bytes of text looked up at a time, and different places counted before they are passed on
UNKNOWN = "und"
START = b"\n" * DEPTH  # context of a text's first byte

TRAINING_TEXTS = 10_000  # different texts per language to train on, about
ASCII_LETTER = re.compile("[A-Za-z]")
PREDICTION = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


def has_letter(text: str) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def grams(data: bytes) -> np.ndarray:
    """Each byte after the first ``DEPTH``, together with those before it."""
    b = np.frombuffer(data, np.uint8).astype(np.int64)
    n = max(len(b) - DEPTH, 0)
    out = b[:n].copy()
    for k in range(1, DEPTH + 1):
        out = (out << 8) | b[k : k + n]
    return out


def count_grams(rows: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(lang, gram, n) over all texts, lower-cased; each task adds up its own before the shuffle."""
    ship_package(rows.sparkSession)

    def merged(lang: str, parts: list) -> pa.RecordBatch:
        keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        n = np.bincount(inverse, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()), "gram": pa.array(keys), "n": pa.array(n)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts: dict[str, list] = {}
                for lang, text in zip(part.column(lang_col).to_pylist(), part.column(text_col).to_pylist()):
                    texts.setdefault(lang, []).append(text.lower().encode("utf-8"))
                for lang, some in texts.items():
                    data = START.join([b"", *some, b""])
                    for at in range(0, len(data) - DEPTH, PIECE):
                        own = counts.setdefault(lang, [])
                        own.append(np.unique(grams(data[at : at + PIECE + DEPTH]), return_counts=True))
                        if sum(len(k) for k, _ in own) > PIECE:
                            yield merged(lang, counts.pop(lang))
        for lang, own in counts.items():
            yield merged(lang, own)

    counted = rows.select(lang_col, text_col).mapInArrow(run, "lang STRING, gram BIGINT, n BIGINT")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted number is among the sorted keys, and where those that are stand."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, at[found]


class ByteTree:
    """Contexts of one language that occurred, longest first, with what a byte and an escape cost in them."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        """From different grams and how often each occurred."""
        self.levels = []
        for depth in range(DEPTH, -1, -1):
            keys, inverse = np.unique(keys & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            n = np.bincount(inverse, n, len(keys))
            contexts, first, kinds = np.unique(keys >> 8, return_index=True, return_counts=True)
            whole = np.add.reduceat(n, first) + kinds
            costs = np.log2(np.repeat(whole, kinds) / n).astype(np.float32)
            self.levels.append((keys, costs, contexts, np.log2(whole / kinds).astype(np.float32)))

    def bits(self, wanted: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each gram after the others."""
        total, left = np.zeros(len(wanted)), np.arange(len(wanted))
        for depth, (keys, costs, contexts, escapes) in zip(range(DEPTH, -1, -1), self.levels):
            some = wanted[left] & ((1 << 8 * (depth + 1)) - 1)
            seen, at = find(keys, some)
            total[left[seen]] += costs[at]
            left, some = left[~seen], some[~seen]
            known, at = find(contexts, some >> 8)
            total[left[known]] += escapes[at]
        total[left] += 8  # never seen at all: any of 256 bytes
        return total


class LanguageModel:
    """The byte trees of all languages."""

    def __init__(self, langs: list[str], trees: list[ByteTree]):
        self.langs, self.trees = langs, trees

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits per text and language, lower-cased."""
        total = np.zeros((len(texts), len(self.langs)))
        pieces: list[tuple[int, np.ndarray]] = []

        def add_up() -> None:
            places, inverse = np.unique(np.concatenate([g for _, g in pieces]), return_inverse=True)
            starts = np.cumsum([0, *(len(g) for _, g in pieces[:-1])])
            for k, tree in enumerate(self.trees):
                np.add.at(total[:, k], [i for i, _ in pieces], np.add.reduceat(tree.bits(places)[inverse], starts))
            pieces.clear()

        for i, text in enumerate(texts):
            data = START + text.lower().encode("utf-8")
            for at in range(0, len(data) - DEPTH, PIECE):
                pieces.append((i, grams(data[at : at + PIECE + DEPTH])))
                if sum(len(g) for _, g in pieces) >= PIECE:
                    add_up()
        if pieces:
            add_up()
        return total

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Per text its language and the probability if all were equally likely; ``und`` without a letter."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        lettered = [i for i, t in enumerate(texts) if self.langs and t is not None and has_letter(t)]
        for i, bits in zip(lettered, self.code_lengths([texts[i] for i in lettered])):
            best = int(bits.argmin())
            out[i] = self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
        return out


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Model of all languages of ``labelled``; rows without a language or text don't count.

    About ``max_texts`` different texts of each language are used, chosen by their hash; all,
    if there are fewer.  So the model, about 12 bytes for each different gram, doesn't grow
    with the corpus; the driver and every Python worker hold it.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    place = F.xxhash64("text").bitwiseAND(F.lit((1 << 32) - 1)) / F.lit(float(1 << 32))  # even over 0 to 1
    texts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()
    share = F.create_map(*(F.lit(x) for r in texts for x in (r["lang"], max_texts / max(r["n"], 1)))) if texts else F.lit(None)
    rows = rows.where(place < share[F.col("lang")]) if texts else rows
    counts = count_grams(rows, "lang", "text").checkpoint()
    langs = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    trees = []
    for lang in langs:
        own = counts.where(F.col("lang") == lang).select("gram", "n").toArrow()
        trees.append(ByteTree(own["gram"].to_numpy(), own["n"].to_numpy()))
    return LanguageModel(langs, trees)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) per input row.

    Texts that are null or have no letter get ``und`` with score 0, and so does every
    text if the model knows no language.  Ties go to the language first in code point
    order.  Repeated rows get the same answer; an empty table gives no rows; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    return map_texts(
        rows, "_text", PREDICTION, lambda texts: dict(zip(PREDICTION.names, zip(*shared.value.predict(texts))))
    )
