"""Trained operators: held-out accuracy on the shared tables, exactness on small made-up rows."""

import os

import numpy as np
import pytest

from tests.conftest import data_root
from versecraft.llm import jobs, language, quality, toxicity


@pytest.fixture(scope="module")
def labels(spark):
    return {r.doc_id: r for r in jobs.read(spark, os.path.join(data_root(), "sf0.01"), "labels").collect()}


def test_languages_of_held_out_documents(spark, sf001):
    lang = {r.doc_id: r.lang for r in jobs.read(spark, sf001, "documents").select("doc_id", "lang").collect()}
    rows = jobs.identify_document_languages(spark, sf001).where("held_out").collect()
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.98


def test_code_length_is_the_sum_of_symbol_costs():
    # After four zeros: 1 three times, 2 once.
    tree = language.ByteTree(np.array([1, 2]), np.array([3, 1]))
    seen, never, elsewhere = tree.bits(np.array([1, 0, 0x0908070601]))
    assert seen == pytest.approx(-np.log2(3 / 6))
    # Byte 0 was never seen: escapes from all five contexts, then one of 256 bytes.
    assert never == pytest.approx(-np.log2((2 / 6) ** 5 / 256))
    assert elsewhere == pytest.approx(-np.log2(3 / 6))  # unseen contexts cost nothing


def test_small_languages_in_other_scripts(spark):
    # Made-up corpus: much text with over 63 different bytes, and a few lines in scripts that share no letter with it.
    latin = " ".join(chr(c) * 3 for c in [*range(33, 127), *range(0xE0, 0xFF)])
    known = {"th": "แมวนั่งอยู่บนเสื่อในบ้าน", "lo": "ແມວນັ່ງຢູ່ເທິງເສື່ອໃນເຮືອນ", "hi": "बिल्ली घर में चटाई पर बैठी है", "mr": "मांजर घरात चटईवर बसले आहे"}
    rows = [(latin, "xx")] * 200 + [(t, lang) for lang, t in known.items()]
    model = language.train(spark.createDataFrame(rows, "text STRING, lang STRING"))
    new = {"th": "เสื่ออยู่ในบ้าน", "lo": "ເສື່ອຢູ່ໃນເຮືອນ", "hi": "चटाई घर में है", "mr": "चटई घरात आहे"}
    docs = spark.createDataFrame(list(new.items()), "doc_id STRING, text STRING")
    found = language.identify_languages(docs, model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {lang: lang for lang in new}


def test_odd_texts_have_no_language(spark):
    rows = spark.createDataFrame([(1, "the cat sat", "en"), (2, "le chat assis", "fr"), (3, None, "en"), (4, "12 34", None), (5, "", "en")], "doc_id INT, text STRING, lang STRING")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(rows, language.train(rows)).collect()}
    assert got == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}
    untrained = language.train(rows.limit(0))
    assert {r.lang_pred for r in language.identify_languages(rows, untrained).collect()} == {"und"}


def test_number_signs_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ² ①", "12_3!", "ª", "漢", "1a")] == [False, False, True, True, True]


def test_languages_learn_from_a_bounded_number_of_texts(spark):
    rows = [(lang, f"{lang} {i} " + word * 5) for i in range(400) for lang, word in (("en", "the house "), ("de", "das Haus "))]
    rows += [("fr", "la maison ")] * 3 + [(None, "x"), ("en", None)]
    docs = spark.createDataFrame(rows, "lang STRING, text STRING").repartition(2)
    whole, some = (language.train(docs, max_texts=n) for n in (10_000, 40))
    size = lambda model: [len(tree.levels[0][0]) for tree in model.trees]
    assert whole.langs == some.langs == ["de", "en", "fr"]
    assert size(some)[2] == size(whole)[2] and all(a < 0.6 * b for a, b in zip(size(some)[:2], size(whole)))


def test_long_labelled_texts_are_read_from_beginning_to_end(spark):
    text = "".join(f"{i:06d} " for i in range(20_000))
    got = spark.createDataFrame([(text,), ("short",)], "t STRING").select(toxicity.excerpts("t").alias("e")).collect()
    assert got[1].e == "short" and got[0].e.startswith("000000 ") and got[0].e.endswith("019999 ") and len(got[0].e) < 20_100
    assert all(any(f"{i:06d} " in got[0].e for i in range(start, start + 2000)) for start in range(0, 20_000, 2000))


def test_without_both_labels_no_text_is_toxic():
    assert all(toxicity.fit(texts, np.array(y, np.float32)).scores(["any words"])[0] < 0.01 for texts, y in (([], []), (["a b"], [1])))


def test_quality_of_held_out_documents(spark, sf001, labels):
    rows = [r for r in jobs.score_document_quality(spark, sf001).where("held_out").collect() if r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id].quality for r in rows]) > 0.9


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, (3000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality.AdditiveModel(x[:2000], y[:2000])
    assert np.mean((model.score(x[2000:]) > 0.5) == (y[2000:] == 1)) > 0.9
    assert quality.AdditiveModel(np.zeros((0, 3)), np.zeros(0)).score(x[:2]) == pytest.approx([0.5, 0.5])


def test_a_repeated_document_is_one_training_row(spark, monkeypatch):
    docs = spark.createDataFrame([(1, f"text number {i}") for i in range(50)] + [(2, "other")], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id BIGINT, label INT")
    monkeypatch.setattr(toxicity, "fit", lambda texts, y: (len(texts), y.tolist()))
    assert toxicity.train(docs, labels, "label") == (2, [1, 0])
    monkeypatch.setattr(quality, "AdditiveModel", lambda x, y: (len(x), y.tolist()))
    assert quality.train(quality.describe_texts(docs), labels, "label") == (2, [1, 0])


def test_toxicity_of_held_out_documents(spark, sf001, labels):
    rows = [r for r in jobs.score_document_toxicity(spark, sf001).where("held_out").collect() if r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id].toxic for r in rows]) > 0.88
    assert len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_network_gradients_match_differences():
    net, rng = toxicity.Network(), np.random.default_rng(0)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    ids, mask, y = rng.integers(0, 50, (6, 3)), np.ones((6, 3)), np.array([1, 0, 1.0])
    given = rng.normal(size=(6, 3, 2 + 2 * toxicity.CHAR_SIZE))
    mask[4:, 1] = 0

    def loss():
        odds = net.run(np.concatenate([net.p["words"][ids], given], -1), mask)
        return np.mean(np.log1p(np.exp(-odds)) * y + np.log1p(np.exp(odds)) * (1 - y))

    for name, g in net.gradients(ids, given, mask, y).items():
        at = (ids[2, 0], 1) if name == "words" else (0,) * net.p[name].ndim
        was = net.p[name][at]
        net.p[name][at] = was + 1e-2
        up = loss()
        net.p[name][at] = was - 1e-2
        assert (up - loss()) / 2e-2 == pytest.approx(float(g[at]), abs=1e-4)
        net.p[name][at] = was


def test_windows_cover_every_word():
    for n in (1, 31, 32, 33, 100, 1000):
        starts = toxicity.window_starts(n)
        assert set(range(n)) <= {s + k for s in starts for k in range(toxicity.WINDOW)}
    assert len(toxicity.window_starts(0)) == 0


def test_odd_texts_have_no_toxicity():
    net = toxicity.fit(["you fool", "fine day", "12"], np.array([1, 0, 0]), steps=2)
    assert list(net.scores([None, "", "12 !"])) == [0, 0, 0]
    assert 0 <= net.scores(["a" * 2_000_000 + " b" * 10_000])[0] <= 1
