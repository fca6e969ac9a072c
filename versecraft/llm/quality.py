"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few shares and means.  Each feature is cut into bins, and the
model is a sum of look-up tables: one per feature and a few for pairs of features.
Training goes round the features, each time adding a small tree's steps to one table;
then the same for the pairs that explain most of what is left.  Scoring adds up one
cell of each table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versecraft.llm.arrow import map_texts

FEATURES = (
    "log_words", "word_length", "distinct_words", "short_words", "words_per_line", "repeated_lines",
    "symbols", "bars", "exclamations", "stops", "digits", "capitals",
)
SCHEMA = pa.schema([(name, pa.float32()) for name in FEATURES])
TRAINING_ROWS = 20_000  # labelled rows to train on, at most

BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
LEAVES = 4
SHRINK = 5.0  # added to a leaf's weight, so that thin leaves say little

CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))


def describe(text: str | None) -> tuple:
    """``FEATURES`` of a text; a null text counts as empty, and an empty one is all zeros."""
    data = (text or "").encode("utf-8")
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    having = lambda those: len(data) - len(data.translate(None, those))
    capitals = having(CAPITALS)
    return (
        np.log1p(n), sum(map(len, words)) / n, len(set(words)) / n, sum(len(w) <= 3 for w in words) / n,
        n / len(lines), 1 - len(set(lines)) / len(lines), having(b"#*$%&<>") / n, data.count(b"|") / n,
        data.count(b"!") / n, having(b".,") / n, having(b"0123456789") / n, capitals / (capitals + having(SMALL) + 1),
    )


def describe_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``FEATURES`` per input row."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    return map_texts(rows, "_text", SCHEMA, lambda texts: dict(zip(FEATURES, zip(*map(describe, texts)))))


def tree_steps(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step per bin of a small tree fitted to summed slopes and weights of ordered bins."""
    def gain(a, b):
        return slope[a:b].sum() ** 2 / (weight[a:b].sum() + SHRINK)

    leaves = [(0, len(slope))]
    for _ in range(LEAVES - 1):
        cuts = [
            (gain(a, c) + gain(c, b) - gain(a, b), a, c, b) for a, b in leaves for c in range(a + 1, b)
        ]
        if not cuts or max(cuts)[0] <= 1e-9:
            break
        _, a, c, b = max(cuts)
        leaves.remove((a, b))
        leaves += [(a, c), (c, b)]
    steps = np.zeros(len(slope))
    for a, b in leaves:
        steps[a:b] = slope[a:b].sum() / (weight[a:b].sum() + SHRINK)
    return steps


def quadrant_steps(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best cut of a table of bins into four quadrants."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1], t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    step = [a / (b + SHRINK) for a, b in zip(parts(s), parts(w))]
    gains = sum(a * b for a, b in zip(step, parts(s)))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    steps = np.empty(slope.shape)
    for (rows, cols), values in zip(((slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None))), step):
        steps[rows, cols] = values[i, j]
    return float(gains[i, j]), steps


class AdditiveModel:
    """Look-up tables over binned features; ``score`` gives the probability of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Fit to rows of features and labels 0 or 1; without rows every score is 0.5."""
        self.start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        quantiles = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
        self.edges, self.pair_edges = quantiles(BINS), quantiles(PAIR_BINS)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int, np.ndarray]] = []
        if not 0 < y.sum() < len(y):
            return
        bins, coarse = self._bins(x, self.edges), self._bins(x, self.pair_edges)
        total = np.full(len(y), self.start)

        def sums(where, size):
            p = 1 / (1 + np.exp(-total))
            return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

        for _ in range(ROUNDS):
            for table, where in zip(self.tables, bins):
                steps = RATE * tree_steps(*sums(where, len(table)))
                table += steps
                total += steps[where]
        shape = lambda i, j: (len(self.pair_edges[i]) + 1, len(self.pair_edges[j]) + 1)
        found = []
        for i in range(x.shape[1]):
            for j in range(i):
                if min(shape(i, j)) > 1:
                    where = coarse[i] * shape(i, j)[1] + coarse[j]
                    grid = [s.reshape(shape(i, j)) for s in sums(where, np.prod(shape(i, j)))]
                    found.append((quadrant_steps(*grid)[0], i, j, where))
        found = sorted(found, key=lambda f: (-f[0], f[1], f[2]))[:PAIRS]
        self.pairs = [(i, j, np.zeros(shape(i, j))) for _, i, j, _ in found]
        for _ in range(ROUNDS // 3):
            for (_, _, table), (*_, where) in zip(self.pairs, found):
                steps = RATE * quadrant_steps(*(s.reshape(table.shape) for s in sums(where, table.size)))[1]
                table += steps
                total += steps.ravel()[where]

    @staticmethod
    def _bins(x: np.ndarray, edges: list) -> list:
        return [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        coarse = self._bins(x, self.pair_edges)
        total = self.start + sum(table[where] for table, where in zip(self.tables, self._bins(x, self.edges)))
        total = total + sum(table[coarse[i], coarse[j]] for i, j, table in self.pairs)
        return 1 / (1 + np.exp(-total))


def train(described: DataFrame, labels: DataFrame, label_col: str, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Model from described texts and (doc_id, label) rows; null labels don't count.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id.  Of texts
    that share an id one is used, so that no more than that reach the driver.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .select(F.col("doc_id").alias("_labelled"), F.col(label_col).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled", "_label").limit(max_rows)
    )
    rows = described.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).groupBy("doc_id", "_label")
    rows = rows.agg(F.min(F.struct(*FEATURES)).alias("_features")).select("_features.*", "_label", "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", *FEATURES])
    return AdditiveModel(rows[list(FEATURES)].to_numpy(np.float64), rows["_label"].to_numpy(np.float64))


def score_quality(described: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) per described text; the score is the probability of label 1.

    Null and empty texts are scored like any other, as texts without words; repeated
    rows get the same score; an empty table gives no rows.
    """
    id_type = described.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": model.score(rows[list(FEATURES)].to_numpy(np.float64))})

    return described.mapInPandas(run, f"doc_id {id_type}, score DOUBLE")
