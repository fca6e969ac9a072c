"""Quality rules decided per host.

Single pages of a host often slip past a rule that the host as a whole breaks.
Failures of each rule are counted per host, the failure rates are shrunk towards
those of all hosts, so that a host with few pages isn't judged by chance, and each
document gets its host's verdict.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versecraft.llm.arrow import map_texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_HOST_RATE = 0.5  # of documents that fail one rule, after shrinking

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = pa.schema([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
RULES = ("short", "repetitive", "symbols")


def repeated_words(words: list) -> int:
    """Words inside any three-word window that occurs at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts of ``COUNTS`` for one text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def count_texts(texts: list) -> dict:
    return dict(zip(COUNTS.names, zip(*map(count_text, texts))))


def beta_prior(hosts: DataFrame, rule: str) -> tuple[float, float]:
    """Beta parameters that the hosts' failure rates suggest, by their mean and variance.

    What chance alone adds to the variance (more for hosts with few documents) is
    taken off; rates no more spread than by chance give a very strong prior.
    """
    rate = F.col(rule) / F.col("n")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if not mean or mean == 1:
        return (1e-3, 1.0) if not mean else (1.0, 1e-3)
    extra = spread - mean * (1 - mean) * noise
    strength = min(max(mean * (1 - mean) / extra - 1, 1.0), 1e6) if extra > 0 else 1e6
    return mean * strength, (1 - mean) * strength


def judge_by_host(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """Per input row: id, counts of its text, base_failed, host_rate and kept.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or mostly repeated ones.
    ``host_rate`` is the highest of the host's shrunk failure rates; ``kept`` needs a
    passed base and a host rate of at most ``max_rate``.  By default a host goes only if most
    of its documents break the same rule, for then one that passes does so by luck; where
    all hosts fail about equally often, none goes, and their good documents stay.

    Null and empty texts have no words and fail; rows without a host form one host;
    repeated rows each count; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("_host"), F.col(text_col).alias("_text"))
    rows = map_texts(rows, "_text", COUNTS, count_texts)
    rows = rows.withColumns({
        "_short": F.col("n_words") < MIN_WORDS,
        "_repetitive": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "_symbols": F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"),
    }).checkpoint()
    hosts = rows.groupBy(F.col("_host").alias("_of")).agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(f"_{rule}").alias(rule) for rule in RULES)
    ).checkpoint()
    rates = []
    for rule in RULES:
        fails, passes = beta_prior(hosts, rule)
        rates.append((F.col(rule) + fails) / (F.col("n") + fails + passes))
    hosts = hosts.select("_of", F.greatest(*rates).alias("host_rate"))
    failed = F.col("_short") | F.col("_repetitive")
    return rows.join(hosts, F.col("_host").eqNullSafe(F.col("_of")), "left").select(
        "doc_id", *COUNTS.names, failed.alias("base_failed"),
        (~failed & (F.col("host_rate") <= max_rate)).alias("kept"), "host_rate",
    )
