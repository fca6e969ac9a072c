"""Phrases, ranked search and weighted fingerprints against plain Python; texts are made up."""

import math
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from versecraft.llm import collocations, lexical_search, weighted_sampling

LONG = "the quick word, and the quick other " * 20_000
ODD = [
    (1, "New York is not new. In new york we say: New York!", "en"), (2, None, "en"), (3, "", None), (4, " \t\n. ,", "de"),
    (5, LONG, "en"), (5, LONG, "en"), (None, "new york " * 12, None), (7, "ÄÖ ü\x0bü — 漢字 😀 " * 11, "de"), (8, "x" * 100_000, "en"),
] + [(10 + i, f"alpha beta gamma w{i} alpha beta. Delta w{i % 3}", "en" if i % 2 else None) for i in range(60)]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n BIGINT, phrase STRING, rank STRING"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 0, "x", "y") for row in ODD], SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_phrases(rows, least=10, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    out = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        longer = [(part, a) for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:])]
        held = {part for part, a in longer if 100 * a >= 50 * phrases[part]}
        scored = []
        for p, a in phrases.items():
            if p not in held:
                score, cut = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(docs):
    assert sorted(map(tuple, collocations.find_collocations(docs).collect())) == expected_phrases(ODD)
    assert sorted(map(tuple, collocations.find_collocations(docs, phrases_each=2).collect())) == expected_phrases(ODD, top=2)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_phrases_survive_many_ranges_and_short_runs(docs, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_BYTES", 100_000)
    monkeypatch.setattr(collocations, "TOKENS_AT_ONCE", 101)
    assert sorted(map(tuple, collocations.find_collocations(docs).collect())) == expected_phrases(ODD)


def test_a_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 1 << 32, 50_000), np.repeat(np.arange(40), 10)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = collocations.Summary(len(keys), 10)
    for part in np.array_split(keys, 60):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.survivors()
    assert summary.lowered > 0 and set(range(40)) <= set(kept.tolist()) and len(kept) < summary.capacity


def expected_search(rows, questions, top=20):
    term = re.compile(lexical_search.TERM)
    docs = [(i, Counter(term.findall(lower(t)))) for i, t, _ in rows]
    docs = [(i, c) for i, c in docs if c]
    n, total = len(docs), sum(c.total() for _, c in docs)
    named = [(i, c) for i, c in docs if i is not None]
    having = Counter(t for _, c in named for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in having.items()}
    out = []
    for item, text in questions:
        scored = []
        for i, c in named:
            m = 75 + 25 * c.total() * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in term.findall(lower(text)) if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_docs", [3, 64])
def test_search_equals_scoring_every_document(spark, docs, block_docs):
    questions = [(1, "new york"), (2, "Alpha, alpha w1 w2"), (3, None), (4, "?"), (5, "漢字 ü nowhere"), (6, "the quick delta w7")]
    asked = spark.createDataFrame(questions, "item_id INT, text STRING")
    index = lexical_search.index_documents(docs, block_docs=block_docs)
    for top in (3, 20):
        assert sorted(map(tuple, lexical_search.search(index, asked, top=top).collect())) == expected_search(ODD, questions, top)
    assert lexical_search.search(index, asked.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.index_documents(docs.limit(0)), asked).count() == 0


def test_counting_terms_takes_no_longer_than_a_few_splits(spark):
    rows = spark.range(0, 8000, 1, 8).select(F.concat(F.repeat(F.lit("New York, (new) york & 12 more: Ä! "), 150), "id").alias("v")).persist()
    rows.count()

    def seconds(numbers):
        runs = []
        for _ in range(3):
            start = time.perf_counter()
            rows.agg(F.sum(numbers)).collect()
            runs.append(time.perf_counter() - start)
        return min(runs)

    assert seconds(F.regexp_count("v", F.lit(lexical_search.TERM))) < 3 * seconds(F.size(F.split("v", "[ ,]+"))) + 0.3
    rows.unpersist()


def test_questions_in_several_lots_are_all_answered(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUESTIONS_AT_ONCE", 2)
    questions = [(i, f"w{i} gamma") for i in range(5)]
    found = lexical_search.search(lexical_search.index_documents(docs), spark.createDataFrame(questions, "item_id INT, text STRING"))
    assert sorted(map(tuple, found.collect())) == expected_search(ODD, questions)


def similarity(a, b):
    pairs = lambda t: Counter(zip(t.split(), t.split()[1:]))
    a, b = pairs(a), pairs(b)
    return (a & b).total() / (a | b).total()


def test_fingerprints_estimate_generalised_jaccard_similarity(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        base = rng.choice(words, 400)
        other = np.where(rng.random(400) < i / 150, rng.choice(words, 400), base)
        texts.append((i, " ".join(base) + " same again" * (i % 9), " ".join(other) + " same again" * (i % 4)))
    drawn = weighted_sampling.add_fingerprints(spark.createDataFrame(texts, "i INT, a STRING, b STRING"), {"a": "x", "b": "y"})
    got = {r.i: r.likeness for r in drawn.select("i", weighted_sampling.likeness("x", "y").alias("likeness")).collect()}
    off = np.array([got[i] - similarity(a, b) for i, a, b in texts])
    assert abs(off.mean()) < 0.012 and np.sqrt((off**2).mean()) < 0.05


def test_fingerprints_of_odd_texts(docs):
    rows = weighted_sampling.add_fingerprints(docs, {"text": "drawn"}).select("doc_id", "n", weighted_sampling.as_hex("drawn").alias("hex")).collect()
    by_id = defaultdict(set)
    for row in rows:
        assert re.fullmatch("[0-9a-f]{512}", row.hex)
        by_id[row.doc_id].add(row.hex)
    assert len(rows) == len(ODD) and len(by_id[5]) == 1
    assert by_id[2] == by_id[3] == {"0" * 512} != by_id[7]
    assert weighted_sampling.add_fingerprints(docs.limit(0), {"text": "drawn"}).count() == 0
