"""Skip-gram word vectors of one piece of a corpus, learned by a few matrix products per hundred tokens."""

from __future__ import annotations

import numpy as np

TOKENS_AT_ONCE = 96
STEPS_AT_ONCE = 512  # whose pairs of neighbours are listed together
NOISE_WORDS = 32  # drawn for each step and shared by its tokens
NOISE_PER_PAIR = 5  # how many noise words each pair of neighbours is told from
LONGEST_STEP = 0.5  # of one vector at a time: a word that stands there often would overshoot


def first_vectors(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Small vectors that depend on a word's hash and the seed alone, so that all pieces start alike."""
    x = hashes.astype(np.uint64)[:, None] + np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24) - np.float32(0.5)) / np.float32(size)


def neighbours(sentence: np.ndarray, start: int, end: int, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each token from ``start`` to ``end`` and of all words of its sentence within its reach, in order."""
    at = np.arange(start, end)
    tokens, others = [], []
    for far in range(1, int(reach.max()) + 1):
        for step in (-far, far):
            there = np.clip(at + step, 0, len(sentence) - 1)
            near = (reach >= far) & (there == at + step) & (sentence[there] == sentence[at])
            tokens.append(at[near])
            others.append(there[near])
    token, other = np.concatenate(tokens), np.concatenate(others)
    order = np.argsort(token, kind="stable")
    return token[order], other[order]


def learn(words: np.ndarray, sentence: np.ndarray, vectors: np.ndarray, window: int, step_size: float, passes: int, seed: int) -> None:
    """Change ``vectors`` so that each word tells its neighbours from noise; every token is read in each pass.

    ``words`` holds each token's row in ``vectors`` and ``sentence`` the number of its sentence.
    The step shrinks evenly to almost nothing over all passes.
    """
    rng = np.random.default_rng(seed)
    context = np.zeros_like(vectors)
    often = np.cumsum(np.bincount(words, minlength=len(vectors)) ** 0.75)
    n, block = len(words), TOKENS_AT_ONCE * STEPS_AT_ONCE
    for first in (p * n + start for p in range(passes) for start in range(0, n, block)):
        start = first % n
        end = min(start + block, n)
        token, other = neighbours(sentence, start, end, rng.integers(1, window + 1, end - start))
        cuts = np.searchsorted(token, np.arange(start, end + TOKENS_AT_ONCE, TOKENS_AT_ONCE))
        noise = np.searchsorted(often, rng.random((len(cuts), NOISE_WORDS)) * often[-1], side="right")
        step = np.float32(step_size * max(1 - first / (passes * n), 1e-4))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                low = max(start + i * TOKENS_AT_ONCE - window, 0)
                met, place = np.unique(words[low : start + (i + 1) * TOKENS_AT_ONCE + window], return_inverse=True)
                k = len(met)
                pairs = np.bincount(place[token[a:b] - low] * k + place[other[a:b] - low], minlength=k * k).reshape(k, k)
                _one_step(vectors, context, met, pairs, noise[i], step)


def _one_step(vectors: np.ndarray, context: np.ndarray, met: np.ndarray, pairs: np.ndarray, noise: np.ndarray, step: np.float32) -> None:
    """Move the vectors of the words ``met`` towards their neighbours' contexts and away from those of ``noise``.

    ``pairs`` counts how often each of these words (row) has each of them (column) as a neighbour.
    """
    k, noise = len(met), np.unique(noise)
    own, others = vectors[met], context[np.concatenate([met, noise])]
    moves = own @ others.T
    moves[:, k:] *= -1
    np.exp(moves, out=moves)
    moves += 1
    np.divide(step * pairs, moves[:, :k], out=moves[:, :k], casting="same_kind")
    np.divide(step * np.float32(NOISE_PER_PAIR / len(noise)) * pairs.sum(1, keepdims=True), moves[:, k:], out=moves[:, k:], casting="same_kind")
    ours, theirs = _bounded(moves.sum(1)), _bounded(moves.sum(0))
    moves[:, k:] *= -1
    vectors[met] = own + ours * (moves @ others)
    change = theirs * (moves.T @ own)
    context[met] = others[:k] + change[:k]
    context[noise] += change[k:]


def _bounded(steps: np.ndarray) -> np.ndarray:
    """The factors that keep each vector's step within the longest one."""
    return np.minimum(1, LONGEST_STEP / np.maximum(steps, LONGEST_STEP))[:, None]
