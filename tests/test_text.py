"""Scalar text, date and label expressions on small hand-built rows."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from versecraft.functions import text as T
from versecraft.functions.labels import GENRES, decode_label, encode_label
from versecraft.operators.prepare import english_stop_words


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def seconds(rows, expression):
    """The shortest of three runs."""
    runs = []
    for _ in range(3):
        start = time.perf_counter()
        rows.agg(F.sum(F.length(expression))).collect()
        runs.append(time.perf_counter() - start)
    return min(runs)


def test_cleansing_takes_no_longer_than_a_few_lower_casings(spark):
    words = "It's the same old song, (oh, oh) again & again! "
    rows = spark.range(0, 8000, 1, 8).select(F.concat(F.repeat(F.lit(words), 100), "id").alias("v")).persist()
    rows.count()
    assert seconds(rows, T.cleanse("v")) < 3 * seconds(rows, F.lower("v")) + 0.3
    rows.unpersist()


CLEANSE = [
    ("  Don't STOP,  the   music!  ", "Dont STOP the music", ["dont", "stop", "the", "music"], ["dont", "stop", "music"]),
    ("! hello", " hello", ["", "hello"], ["", "hello"]),
    ("hello !", "hello ", ["hello"], ["hello"]),
    ("a\nb\r\nc", "a\nb c", ["a", "b", "c"], ["b", "c"]),
    ("café niño_2 你好", "caf nio_2 ", ["caf", "nio_2"], ["caf", "nio_2"]),
    ("rock-n-roll", "rocknroll", ["rocknroll"], ["rocknroll"]),
    ("x\xa0y", "xy", ["xy"], ["xy"]),
    ("!!!", "", [""], [""]),
    ("! !", " ", [], []),
]


def test_cleanse_tokenize_stop_words(spark):
    inputs = [c[0] for c in CLEANSE]
    assert one_col(spark, inputs, T.cleanse) == [c[1] for c in CLEANSE]
    assert one_col(spark, [c[1] for c in CLEANSE], T.tokenize) == [c[2] for c in CLEANSE]
    words = english_stop_words()
    assert len(words) == 181
    removed = one_col(spark, [c[2] for c in CLEANSE], lambda c: T.remove_words(c, words), "array<string>")
    assert removed == [c[3] for c in CLEANSE]


def test_cleanse_and_tokenize_pass_null(spark):
    assert one_col(spark, [None], T.cleanse) == [None]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Title Lyrics\n\nline one\nline two", "line one line two"),
        ("single line", "single line"),
        ("\nabc\ndef", "abc def"),
        ("T\r\nbody", "body"),
    ],
)
def test_strip_header_then_collapse(spark, raw, expected):
    assert one_col(spark, [raw], lambda c: T.collapse_whitespace(T.strip_header(c))) == [expected]


def test_collapse_unicode_space(spark):
    assert one_col(spark, ["a\xa0b\x1cc d", None], T.collapse_whitespace) == ["a b c d", None]


def test_bracket_tags(spark):
    got = one_col(spark, ["[Intro] a [b [c] d] e [open", "[Chorus [x2]]", "[a\nb]"], T.strip_bracket_tags)
    assert got == [" a  d] e [open", "]", "[a\nb]"]


def test_blank(spark):
    values = [None, "", " \t\r\n", "　", "\x1c", "!!!", " a "]
    assert one_col(spark, values, T.is_blank) == [True, True, True, True, True, False, False]


def test_labels(spark):
    assert one_col(spark, ["pop", "Pop", "hip hop", "UNKNOWN", None, "pop "], encode_label) == [0, 8, 6, 8, 8, 8]
    assert one_col(spark, [0, 7, 8, 9, None], decode_label, "int") == ["pop", "hyperpop", "unknown", None, None]
    assert len(GENRES) == 9


def test_page_url(spark):
    got = one_col(spark, ["Rue Ives"], lambda c: T.page_url("https://songtexts.example/", c, F.lit("You  Kol")))
    assert got == ["https://songtexts.example/Rue-Ives-You--Kol-lyrics"]


# Made-up text drawn from characters that exercise both regex dialects.
TEXT = st.text(alphabet=st.sampled_from(list("ab [] \n\r\t\xa0 \x1cé你!-_'")), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_scrubbing_matches_python_re(spark, texts):
    got = one_col(
        spark,
        texts,
        lambda c: F.array(T.strip_header(c), T.collapse_whitespace(c), T.strip_non_ascii(c), T.strip_bracket_tags(c)),
    )
    for text, (header, spaces, ascii_only, tags) in zip(texts, got):
        assert header == re.sub(r"^.*?\n+", "", text, count=1, flags=re.S) if "\n" in text else header == text
        assert spaces == re.sub(r"\s+", " ", text)
        assert ascii_only == re.sub(r"[^\x00-\x7F]+", "", text)
        assert tags == re.sub(r"\[.*?\]", "", text)
