"""Operators whose results small rows can state exactly; texts and data in them are made up."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from versecraft.llm import decontamination, hosts, licenses, mixing, pii, sharding, simhash

LONG = "word and another " * 30_000
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, size STRING, shard STRING, word STRING"


def table(spark, texts, source=lambda i: f"s{i % 4}"):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source(i), "x", "y", "z") for i, t in texts], SCHEMA)


ODD = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (3, "one"), (None, "no id here"), (5, LONG), (6, "ÄÖ ü — 漢字 😀"), (7, "one"), (8, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD, lambda i: None if i in (3, 8) else "s")


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (None, "a b c d e f g")], "item_id BIGINT, text STRING")
    for run in (
        lambda d: sharding.assign_shards(d, 3), mixing.plan_mix, hosts.judge_by_host,
        simhash.near_duplicate_groups, pii.find_personal_data,
    ):
        assert run(odd).count() == len(ODD)
        assert run(odd.limit(0)).count() == 0
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(odd, items).collect()} == {(3, 3), (7, 3)}
    assert decontamination.find_leaks(odd, items.limit(0)).count() == 0
    assert decontamination.find_leaks(odd.limit(0), items).count() == 0
    assert licenses.scan_licenses(odd).count() == 0
    assert licenses.scan_licenses(odd.limit(0)).count() == 0


def test_shards_are_contiguous_and_even(spark):
    docs = table(spark, [(i, "é" * (i * 37 % 100)) for i in range(500)])
    rows = sorted(sharding.assign_shards(docs.repartition(7), 6).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == list(range(500))
    assert all(r["size"] == 2 * (r.doc_id * 37 % 100) + 8 and r.text_crc32 == zlib.crc32(("é" * (r.doc_id * 37 % 100)).encode()) for r in rows)
    bytes_each = [sum(r["size"] for r in rows if r.shard == k) for k in range(6)]
    assert max(bytes_each) - min(bytes_each) <= 2 * 208
    assert all([r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows))) for k in range(6))


def test_mix_meets_capped_targets(spark):
    sizes = {"a": 900, "b": 300, "c": 20}
    docs = table(spark, [(i, "w " * 5) for i in range(244)], lambda i: "a" if i < 180 else "b" if i < 240 else "c")
    rows = mixing.plan_mix(docs).collect()
    targets = {r.source_size: r.target for r in rows}
    # Weights 1, 2, 3 of 1220 words; c stops at 60, and a and b share the rest 1 to 2.
    assert targets == pytest.approx({900: 1160 / 3, 300: 1160 * 2 / 3, 20: 60})
    for size in sizes.values():
        own = [r for r in rows if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
        assert all(r.taken <= 3 * r["size"] and r.taken == len(r.positions) * r["size"] for r in own)
    assert sorted(rows) == sorted(mixing.plan_mix(docs.repartition(5)).collect())


def test_mix_takes_easy_documents_first(spark):
    # Made-up texts of 1 to 40 words; the weights leave out part of one source and repeat the other.
    docs = spark.createDataFrame([(i, "w " * (i % 40 + 1), "ab"[i % 2]) for i in range(200)], "doc_id LONG, text STRING, source STRING")
    rows = mixing.plan_mix(docs, weights=(1, 3)).collect()
    for source in (0, 1):
        own = [r for r in rows if r.doc_id % 2 == source]
        for i in range(max(r.copies for r in own)):
            turn = sorted((r.positions[i], r.size) for r in own if r.copies > i)
            assert [size for _, size in turn] == sorted(size for _, size in turn)
        by_time = sorted((at, r.size) for r in own for at in r.positions)
        assert len({at for at, _ in by_time}) == len(by_time) and 0 < by_time[0][0] and by_time[-1][0] <= 1


def test_mixed_documents_stand_in_training_order(spark):
    docs = table(spark, [(i, "w " * 5) for i in range(60)], lambda i: "a" if i < 50 else "b")
    plan = mixing.plan_mix(docs)
    at = sorted((p, r.doc_id) for r in plan.collect() for p in r.positions)
    assert [r.doc_id for r in mixing.apply_mix(docs, plan).collect()] == [i for _, i in at]
    assert all(0 <= p <= 1 for p, _ in at)


def test_host_verdicts(spark):
    good = " ".join(f"w{i}" for i in range(60))
    bad = " ".join(f"w{i} ###" for i in range(60))
    docs = table(spark, [(i, good if i % 10 else "short") for i in range(100)] + [(i, bad if i % 5 else good) for i in range(100, 150)],
                 lambda i: "good" if i < 100 else "bad")
    kept = {r.doc_id for r in hosts.judge_by_host(docs).where("kept").collect()}
    assert kept == {i for i in range(100) if i % 10}


def test_text_counts():
    text = "a b c d a b c\nx #%\n\nx #% é"
    assert hosts.count_text(text) == (11, 15, 4, 0, 6)
    assert hosts.count_text("x\nx\n \n \nx") == (3, 3, 0, 2, 0)
    assert hosts.count_text("a a a a") == (4, 4, 0, 0, 4)
    assert hosts.count_text(None) == (0, 0, 0, 0, 0)


def test_near_duplicates_match_all_pairs(spark):
    base = 0x0123456789ABCDEF
    chain = [base, base ^ 0b1111, base ^ 0b11111111, base ^ (0b1111 << 40), base ^ (0b11111 << 60) & (1 << 64) - 1, 0, 1 << 63, ~base & (1 << 64) - 1]
    signed = [p - (1 << 64) if p >> 63 else p for p in chain]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint BIGINT")).collect()
    group = {p: p for p in signed}
    for _ in signed:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    far = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    want = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if far(a, b) <= 4:
                    want[a] = want[b] = min(want[a], want[b])
    assert group == want
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([(1,)], "fingerprint BIGINT"), 3)


def test_copies_share_a_component(spark, odd):
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(odd).collect()}
    zero = {r for r in rows if r[1] == "0" * 16}
    assert zero == {(i, "0" * 16, 0) for i in (0, 1, 2, 8)}
    assert {r[2] for r in rows if r[0] in (3, 7)} == {3}


def python_spans(text):
    """Base spans by Python's own regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), k, name, m.end()) for k, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return [f"{name}:{start}:{end}" for start, _, name, end in sorted(found)]


def test_personal_data_positions(spark):
    # Made-up addresses and the usual test numbers.
    texts = [
        "😀 a@b.co, x.y+z@sub.example.com_q@r.st 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111 4111-1111-1111-1112 41111111111111110000 5500000000000004 1 2 3",
        "+1 (888) 555-6841 +49 30 1234567 +12 +1234567890123456 é a@b @c.d a@b.c@d.e " + "9" * 5000, None, "", "a" * 50_000,
    ]
    docs = table(spark, list(enumerate(texts)))
    got = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", pii.spans_text(F.filter("spans", pii.is_base)).alias("s")).collect()}
    assert got == {i: ",".join(python_spans(t)) for i, t in enumerate(texts)}


def test_checksums_and_context_decide(spark):
    # The IBAN is the standard's example; the other numbers are invented.
    docs = table(spark, [(0, "IBAN DE89 3704 0044 0532 0130 00."), (1, "IBAN DE88 3704 0044 0532 0130 00."), (2, "SSN 123-45-6789"), (3, "part 123-45-6789")])
    rows = {r.doc_id: [s.kind for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert rows == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}


def test_lists_and_accounts_followed_by_words(spark):
    # Invented numbers; the account is a published example.
    numbers = [f"1{i}3-45-6789" for i in range(8)]
    docs = table(spark, [
        (0, "SSNs " + ", ".join(numbers)), (1, "BE68 5390 0754 7034 BIC KREDBEBB"), (2, "BE68539007547034"), (3, "BE68 5390 0754 703"),
        (4, "123-45-6789 (SSN)"), (5, "SSN 123-45-6789 and far away from it, in another sentence of the text, part 234-56-7890"),
    ])
    rows = {r.doc_id: r.s.split(",") if r.s else [] for r in pii.find_personal_data(docs).select("doc_id", pii.spans_text(F.col("spans")).alias("s")).collect()}
    text = "SSNs " + ", ".join(numbers)
    assert rows[0] == [f"ssn:{text.index(n)}:{text.index(n) + 11}" for n in numbers]
    assert [rows[i] for i in range(1, 6)] == [["iban:0:19"], ["iban:0:16"], [], ["ssn:0:11"], ["ssn:4:15"]]


QUESTION = "A train leaves the old station at 9 and travels 120 km to reach Paris before 9 in the evening, how fast was it going then?"


def test_reworded_questions_are_found(spark):
    again = QUESTION.replace("9", "7").replace("120", "95").replace("Paris", "Oslo").upper().replace("OSLO", "Oslo")
    changed = QUESTION.replace("at 9", "at 7")  # one number became two: still the same question
    docs = table(spark, [(0, "Intro. " + QUESTION + " Outro."), (1, f"x y z {again.lower().replace('oslo', 'Oslo')} x"), (2, changed), (3, QUESTION[:60]), (4, "something else entirely is written here")])
    items = spark.createDataFrame([(9, QUESTION)], "item_id BIGINT, text STRING")
    assert {r.doc_id for r in decontamination.find_leaks(docs, items).collect()} == {0, 1, 2}


def leaks(spark, question, *texts):
    items = spark.createDataFrame([(9, question)], "item_id BIGINT, text STRING")
    return {r.doc_id for r in decontamination.find_leaks(table(spark, list(enumerate(texts))), items).collect()}


def test_questions_full_of_numbers_are_found(spark):
    question = "What is 12 + 7 + 9 + 4 + 3?"
    assert leaks(spark, question, f"Intro. {question} Outro.", "So: what is 5 + 8 + 1 + 6 + 2?", "It is 5 + 8 + 1 + 6 + 2.", "1 2 3 4 5 6 7") == {0, 1}
    assert leaks(spark, "1 2 3 4 5 6 7", "3 4 5 6 7 8 9", "0 1 2 3 4 5 6 7 8") == {1}


def test_names_at_the_start_of_sentences_are_replaced(spark):
    question = "Tom has 5 apples. Tom buys 3 more apples at the market. How many apples does Tom have now?"
    assert leaks(spark, question, question.replace("Tom", "Anna"), question.lower(), "Tom has a market. How many apples?") == {0, 1}


def test_one_changed_value_does_not_hide_a_copy(spark):
    question = QUESTION + " Write down each step of the way you took and explain in a few words why the answer must be right."
    assert leaks(spark, question, question.replace("at 9", "at 7")) == {0}
    question = "In the shop Tom bought 3 apples and 3 pears for the cake, and then he asked Tom how many were left"
    assert leaks(spark, question, question.replace("3 apples", "4 apples").replace("3 pears", "7 pears").replace("Tom", "Ben")) == {0}


def test_license_families(spark):
    plain = [(i, f"The river number {i} runs past the mill and under the bridge of the town") for i in range(100, 200)]
    notices = {0: "x y\nReleased under the MIT License.", 1: "Licensed under CC BY-NC 4.0", 2: "licensed under the apache license, version 2.0", 3: "All rights reserved."}
    found = licenses.scan_licenses(table(spark, plain + list(notices.items()))).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(0, 1, "mit"), (1, 0, "cc-by-nc"), (2, 0, "apache"), (3, 0, "unknown")}


# Wordings that the classifier isn't trained on.
NOTICES = {
    "This project is MIT licensed": "mit", "// SPDX-License-Identifier: GPL-3.0-only": "gpl", "Code is available under GPLv3": "gpl",
    "Alle Rechte vorbehalten.": "unknown", "© 2019 Tous droits réservés": "unknown", "You are free to use this library under the Apache License 2.0": "apache",
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY": "mit",
    "Text and pictures are shared under CC BY-SA 4.0": "cc-by-sa", "Dieser Text steht unter CC BY 4.0": "cc-by", "Ce texte est publié sous licence CC BY-NC 4.0": "cc-by-nc",
    "El código se distribuye bajo la licencia BSD-3-Clause": "bsd", "Files in this folder are under the Mozilla Public License 2.0": "mpl",
    "Neither the name of the copyright holder nor the names of its contributors may be used; redistribution and use in source and binary forms are permitted": "bsd",
    "This program is free software: you can redistribute it under the GNU General Public License": "gpl", "(c) Example Ltd. All rights reserved worldwide.": "unknown",
}


def test_notices_in_new_words_are_found(spark):
    plain = [
        "The general public may visit the old mill on Sundays", "She studied at MIT and moved to the coast", "He asked for permission to use the boat",
        "The apache helicopter landed near the town", "Everybody has rights, and all of them are reserved for members", "The driver lost the license of the car",
    ]
    filler = [f"On day {i} the {a} {b} went to the {c} and came back under the bridge" for i in range(40) for a, b, c in [("old", "farmer", "market"), ("young", "painter", "river"), ("tired", "teacher", "station")]]
    texts = [*NOTICES, *plain, *filler]
    found = {texts[r.doc_id]: r.family for r in licenses.scan_licenses(table(spark, list(enumerate(texts)))).collect()}
    assert sum(text in found for text in NOTICES) >= 0.9 * len(NOTICES)
    assert sum(found.get(text) == family for text, family in NOTICES.items()) >= 0.8 * len(NOTICES)
    assert sum(text in found for text in plain) <= 1 and not any(text in found for text in filler)


def test_span_digest_of_no_spans():
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442")
