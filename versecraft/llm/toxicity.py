"""Toxic texts by a bidirectional gated recurrent network over words, trained here in numpy.

A text is read in overlapping windows of words.  Each word enters the network as a
vector of its own (by hash) and one of its characters (so unseen forms are close to
known ones).  The first is learned, besides how much more often toxic texts have the
word; the second holds the same figure for its first six letters, and fixed codes of its
first and last three.  Two recurrent layers read the window from both ends,
attention weighs their states, and a text is as toxic as its worst window.

Labels are given to texts, not to windows: training starts from the window whose words
lean most towards toxic texts, then takes the one that the network itself finds worst.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versecraft.llm.arrow import map_texts

WINDOW = 32  # words
STRIDE = 24
TRAINING_TEXTS = 3000  # labelled texts to train on, at most
EXCERPTS, EXCERPT_CHARS = 10, 2000  # of a longer labelled text, spread evenly over all of it, to train on

LEAN_BUCKETS, WORD_BUCKETS, CHAR_BUCKETS = 1 << 20, 1 << 15, 1 << 12
WORD_SIZE, CHAR_SIZE, STATE = 4, 3, 8
GATES = 3 * STATE  # update, reset, new
PIECE = 1 << 19  # bytes of a text split into words at a time
WINDOWS_AT_ONCE = 1024

SCORE = pa.schema([("score", pa.float64())])

# Lower-cased letters and all bytes of non-ASCII characters stay, anything else ends a word.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
MIX = np.uint32(0x9E3779B1)


def _bucket(codes: np.ndarray, size: int) -> np.ndarray:
    codes = codes * MIX
    return ((codes ^ (codes >> np.uint32(15))) * MIX >> np.uint32(33 - size.bit_length())).astype(np.int32)


def read_words(piece: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per word, the buckets of all of it, of its first six letters, and of its first and last three."""
    b = LETTERS[np.concatenate((np.zeros(1, np.uint8), piece, np.zeros(6, np.uint8)))]
    inside = b > 0
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:]) - 1
    if not len(starts):
        return (np.zeros(0, np.int32),) * 4
    wide = b.astype(np.uint32)
    triples = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]  # around each byte of the piece
    mixed = triples * MIX
    mixed ^= mixed >> np.uint32(15)
    mixed *= inside[1:-1]
    short = ends - starts < 4  # the second half of the first six letters would reach beyond the word
    head = triples[starts] * np.uint32(31) + np.where(short, np.uint32(0), triples[np.minimum(starts + 3, len(triples) - 1)])
    return (
        _bucket(np.add.reduceat(mixed, starts, dtype=np.uint32), LEAN_BUCKETS), _bucket(head, LEAN_BUCKETS),
        _bucket(triples[starts], CHAR_BUCKETS), _bucket(triples[ends], CHAR_BUCKETS),
    )


class Leanings:
    """How much more often texts labelled 1 have each word and each first six letters.

    In log odds, less two standard errors, so that chance weighs little; from 0 to 4.
    """

    def __init__(self, words: list[np.ndarray], heads: list[np.ndarray], y: np.ndarray):
        """From the distinct buckets of each text and its label."""
        self.words, self.heads = self._lean(words, y), self._lean(heads, y)

    @staticmethod
    def _lean(found: list[np.ndarray], y: np.ndarray) -> np.ndarray:
        having = np.zeros((2, LEAN_BUCKETS), np.float32)
        for buckets, label in zip(found, y):
            having[int(label), buckets] += 1
        lean = np.log((having[1] + 1) / (y.sum() + 2)) - np.log((having[0] + 1) / (len(y) - y.sum() + 2))
        return np.clip(lean - 2 * np.sqrt((1 / (having + 1)).sum(0)), 0, 4).astype(np.float32)


class Words:
    """Words of a text as the network takes them: ``ids`` of their learned vectors, and the ``given`` part of their input."""

    def __init__(self, data: bytes, lean: Leanings, codes: np.ndarray):
        found = [self._read(read_words(piece), lean, codes) for piece in _pieces(data)]
        self.ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in found)])
        self.given = np.concatenate([np.zeros((0, 2 + 2 * CHAR_SIZE), np.float32), *(given for _, given in found)])

    @staticmethod
    def _read(read: tuple, lean: Leanings, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, heads, first, last = read
        return ids % WORD_BUCKETS, np.column_stack([lean.words[ids], lean.heads[heads], codes[first], codes[last]])


def _pieces(data: bytes):
    """Bytes of a text in pieces that end between words, or after ``PIECE`` bytes without a space."""
    at = 0
    while at < len(data):
        end = len(data) if len(data) - at <= PIECE else data.rfind(b" ", at + 1, at + PIECE)
        end = at + PIECE if end < 0 else end
        yield np.frombuffer(data, np.uint8, end - at, at)
        at = end


def window_starts(n_words: int) -> np.ndarray:
    """First words of the windows that cover a text; the last one ends with the text, a text without words has none."""
    if not n_words:
        return np.zeros(0, np.int64)
    last = max(n_words - WINDOW, 0)
    return np.append(np.arange(0, last, STRIDE), last)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights of the network; ``p`` holds the learned ones by name.

    Arrays over windows have these last, so that each gate is one block of memory.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        size = WORD_SIZE + 2 + 2 * CHAR_SIZE
        self.codes = draw(CHAR_BUCKETS, CHAR_SIZE, scale=0.3)
        self.lean = Leanings([], [], np.zeros(0))
        self.p = {
            "words": draw(WORD_BUCKETS, WORD_SIZE, scale=0.05),
            "enter": draw(2 * GATES, size, scale=size**-0.5), "bias": np.zeros(2 * GATES, np.float32),
            "forth": draw(GATES, STATE, scale=STATE**-0.5), "back": draw(GATES, STATE, scale=STATE**-0.5),
            "attend": draw(2 * STATE, scale=0.1), "judge": draw(2 * STATE, scale=0.5), "base": np.zeros(1, np.float32),
        }
        self.slope, self.shift = 1.0, 0.0  # from a text's worst window to log odds

    def run(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log odds of windows from their inputs (word, window, input); ``mask`` (word, window) is 0 past a text's end."""
        length, n, _ = x.shape
        gates = self.p["enter"] @ x.transpose(0, 2, 1) + self.p["bias"][:, None]
        states = np.empty((length, 2 * STATE, n), np.float32)
        for way, (name, order) in enumerate((("forth", range(length)), ("back", range(length - 1, -1, -1)))):
            h = np.zeros((STATE, n), np.float32)
            for t in order:
                into, own = gates[t, way * GATES : (way + 1) * GATES], self.p[name] @ h
                both = sigmoid(into[: 2 * STATE] + own[: 2 * STATE])
                z, r = both[:STATE], both[STATE:]
                new = np.tanh(into[2 * STATE :] + r * own[2 * STATE :])
                if keep is not None:
                    keep.append((way, t, h, own, z, r, new))
                h = h + mask[t] * (1 - z) * (new - h)
                states[t, way * STATE : (way + 1) * STATE] = h
        weight = np.exp(self.p["attend"] @ states) * mask
        weight /= weight.sum(0) + 1e-9
        pooled = (weight[:, None] * states).sum(0)
        if keep is not None:
            keep += [states, weight, pooled]
        return self.p["judge"] @ pooled + self.p["base"]

    def gradients(self, ids: np.ndarray, given: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict:
        """Of the mean log loss over windows given as (word, window) arrays."""
        p, keep = self.p, []
        x = np.concatenate([p["words"][ids], given], axis=-1)
        logit = self.run(x, mask, keep)
        pooled, weight, states = keep.pop(), keep.pop(), keep.pop()
        d = (sigmoid(logit) - labels).astype(np.float32) / len(labels)
        g = {"judge": pooled @ d, "base": d.sum(keepdims=True), "forth": 0.0, "back": 0.0}
        d_pooled = p["judge"][:, None] * d
        d_weight = (states * d_pooled).sum(1)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["attend"] = (d_score[:, None] * states).sum((0, 2))
        d_states = weight[:, None] * d_pooled + d_score[:, None] * p["attend"][:, None]
        d_gates = np.zeros((len(ids), 2 * GATES, ids.shape[1]), np.float32)
        carried, last = None, None
        for way, t, h, own, z, r, new in reversed(keep):
            if way != last:
                carried, last = np.zeros_like(h), way
            name = ("forth", "back")[way]
            d_h = carried + d_states[t, way * STATE : (way + 1) * STATE]
            changed = d_h * mask[t]
            d_new = changed * (1 - z) * (1 - new * new)
            d_z = changed * (h - new) * z * (1 - z)
            d_r = d_new * own[2 * STATE :] * r * (1 - r)
            d_gates[t, way * GATES : (way + 1) * GATES] = np.concatenate([d_z, d_r, d_new])
            d_own = np.concatenate([d_z, d_r, d_new * r])
            g[name] = g[name] + d_own @ h.T
            carried = d_h - changed * (1 - z) + p[name].T @ d_own
        g["enter"], g["bias"] = (d_gates @ x).sum(0), d_gates.sum((0, 2))
        d_words = p["enter"][:, :WORD_SIZE].T @ d_gates
        g["words"] = np.stack([np.bincount(ids.ravel(), d_words[:, k].ravel(), WORD_BUCKETS) for k in range(WORD_SIZE)], 1)
        return g

    def window_odds(self, texts: list[Words]) -> list[np.ndarray]:
        """Log odds of each window of each text; a text without words has none."""
        starts = [window_starts(len(w.ids)) for w in texts]
        begins = np.cumsum([0, *(len(w.ids) for w in texts)])
        which = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        first, ends = np.concatenate(starts) + begins[which], begins[which + 1]
        ids, given = np.concatenate([w.ids for w in texts]), np.concatenate([w.given for w in texts])
        odds = [np.zeros(0)]
        for at in range(0, len(first), WINDOWS_AT_ONCE):
            some, end = first[at : at + WINDOWS_AT_ONCE], ends[at : at + WINDOWS_AT_ONCE]
            low, high = some[0], min(some[-1] + WINDOW, len(ids))
            x = np.concatenate([self.p["words"][ids[low:high]], given[low:high]], axis=-1)
            place = some + np.arange(WINDOW)[:, None]
            odds.append(self.run(x[np.minimum(place, high - 1) - low], (place < end).astype(np.float32)))
        return np.split(np.concatenate(odds), np.cumsum([len(s) for s in starts])[:-1])

    def odds_by_text(self, texts: list[Words], at_once: int = 64) -> list[np.ndarray]:
        """``window_odds`` of many texts, a few at a time to save memory."""
        return [o for at in range(0, len(texts), at_once) for o in self.window_odds(texts[at : at + at_once])]

    def scores(self, texts: list) -> np.ndarray:
        """Probability of label 1 per text; 0 for a text without a letter."""
        odds = self.window_odds([Words((t or "").encode("utf-8"), self.lean, self.codes) for t in texts])
        return np.array([sigmoid(self.slope * o.max() + self.shift) if len(o) else 0.0 for o in odds], np.float64)


def fit(texts: list[str], labels: np.ndarray, looks: int = 2, steps: int = 150, batch: int = 256, parts: int = 4) -> Network:
    """Network trained on texts labelled 0 or 1; without both labels it scores everything alike.

    While training, a text sees leanings drawn from the other parts of the texts only,
    as a new text would.
    """
    net, rng = Network(), np.random.default_rng(11)
    data = [t.encode("utf-8") for t in texts]
    read = [read_words(np.frombuffer(d, np.uint8)) for d in data]
    lettered = [i for i, r in enumerate(read) if len(r[0])]
    data, read = [data[i] for i in lettered], [read[i] for i in lettered]
    y = np.array([labels[i] for i in lettered], np.float32)
    if not 0 < y.sum() < len(y):
        net.slope, net.shift = 0.0, -30.0  # nothing to tell apart: no text counts as toxic
        return net
    known: list[Words] = [None] * len(y)
    part = np.arange(len(y)) % parts
    words, heads = ([np.unique(r[i]) for r in read] for i in (0, 1))
    net.lean = Leanings(words, heads, y)
    for k in range(parts):
        others = np.flatnonzero(part != k)
        lean = Leanings([words[i] for i in others], [heads[i] for i in others], y[others])
        for i in np.flatnonzero(part == k):
            known[i] = Words(data[i], lean, net.codes)
    del data, read, words, heads
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    step = 0
    for look in range(looks):
        if look:
            worst = [int(o.argmax()) for o in net.odds_by_text(known)]
        else:
            worst = [int(np.argmax([w.given[s : s + WINDOW, :2].sum() for s in window_starts(len(w.ids))])) for w in known]
        chosen = list(enumerate(worst))
        chosen += [(i, int(rng.integers(len(window_starts(len(known[i].ids)))))) for i in np.flatnonzero(y == 0)]
        ids, mask = np.zeros((WINDOW, len(chosen)), np.int32), np.zeros((WINDOW, len(chosen)), np.float32)
        given = np.zeros((WINDOW, len(chosen), 2 + 2 * CHAR_SIZE), np.float32)
        for c, (i, k) in enumerate(chosen):
            start = window_starts(len(known[i].ids))[k]
            own = slice(start, start + WINDOW)
            n = len(known[i].ids[own])
            ids[:n, c], given[:n, c], mask[:n, c] = known[i].ids[own], known[i].given[own], 1
        target = y[[i for i, _ in chosen]]
        for _ in range(steps):
            step += 1
            some = rng.integers(len(chosen), size=batch)
            for name, g in net.gradients(ids[:, some], given[:, some], mask[:, some], target[some]).items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                size = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
                net.p[name] -= (0.02 * size).astype(np.float32)
    # From the worst window to the probability that the text is toxic.
    worst = np.array([o.max() for o in net.odds_by_text(known)], np.float64)
    soft = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    for _ in range(50):
        p = sigmoid(net.slope * worst + net.shift)
        rows = np.stack([worst, np.ones_like(worst)], 1)
        move = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), rows.T @ (p - soft))
        net.slope, net.shift = net.slope - np.clip(move[0], -1, 1), net.shift - np.clip(move[1], -1, 1)
    return net


def excerpts(text: str) -> Column:
    """The text, or if it is long, pieces of it from beginning to end."""
    step = (F.length(text) - EXCERPT_CHARS) / (EXCERPTS - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(F.col(text), F.floor(i * step).cast("int") + 1, F.lit(EXCERPT_CHARS)))
    return F.when(F.length(text) <= EXCERPTS * EXCERPT_CHARS, F.col(text)).otherwise(F.array_join(pieces, "\n"))


def train(docs: DataFrame, labels: DataFrame, label_col: str, max_texts: int = TRAINING_TEXTS) -> Network:
    """Network for (doc_id, text) rows and (doc_id, label) rows; null labels and texts don't count.

    At most ``max_texts`` labelled rows are used, chosen by a hash of their id; very long
    texts are represented by excerpts from beginning to end.  Of texts that share an id
    one is used, so that no more than that reach the driver.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .select(F.col("doc_id").alias("_labelled"), F.col(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled", "_label").limit(max_texts)
    )
    rows = docs.select(F.col("doc_id").alias("_doc"), F.col("text").alias("_text")).where("text IS NOT NULL")
    rows = rows.join(F.broadcast(chosen), F.col("_doc") == F.col("_labelled")).groupBy("_doc", "_label")
    rows = rows.agg(F.min_by("_text", F.xxhash64("_text")).alias("_text")).select("_doc", excerpts("_text").alias("_text"), "_label").collect()
    rows = sorted(rows)
    return fit([r[1] for r in rows], np.array([r[2] for r in rows], np.float32))


def score_toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) per input row; the score is the probability that the text is toxic.

    All windows of a text are scored and the worst counts.  Null and empty texts, and
    texts without a letter, score 0; repeated rows score the same; an empty table gives
    no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    return map_texts(rows, "_text", SCORE, lambda texts: {"score": shared.value.scores(texts)})


def drop_toxic(docs: DataFrame, network: Network, least_score: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least_score``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    flag = pa.schema([("_toxicity_score", pa.float64())])
    rows = docs.withColumn("_toxicity_text", F.col(text_col))
    rows = map_texts(rows, "_toxicity_text", flag, lambda texts: {"_toxicity_score": shared.value.scores(texts)})
    return rows.where(F.col("_toxicity_score") < least_score).select(*docs.columns)
