"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Built-in functions only.  ``regexp_extract_all`` gives what a pattern matches and
``split`` what lies between, so running sums of their lengths give the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of an international bank account number, by the country codes that use that length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}

# Patterns start only where a run of their characters starts and never give characters
# back, so that long runs without a match take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])(?:" + "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()
    ) + ")(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE = ("email", "ip", "card", "phone")
MUST_HOLD = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}  # a character without which a text has no match

# Words near a span that speak for its kind.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank",
    "ssn": "ssn|social|security",
}
CONTEXT_CHARS = 40  # before a span; after it, half as many
# How sure the pattern and its check alone make us; a context word adds CONTEXT_SCORE.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
CONTEXT_SCORE = 0.2
MIN_SCORE = 0.5  # for the kinds outside BASE; those in it need only their check


def _spans_of(kind: str, text: Column) -> Column:
    """Array of a text's matches of one kind, each with the length of the text before it since the last one,
    whether a context word is near, and whether it goes on a list: no letter since the last match."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.split(text, PATTERNS[kind], -1)
    near = lambda part: F.lower(part).rlike(rf"\b(?:{CONTEXT[kind]})")
    parts = F.arrays_zip(gaps.alias("gap"), F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(0))).alias("after"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    spans = F.transform(
        parts,
        lambda part, i: F.struct(
            F.lit(list(PATTERNS).index(kind)).alias("kind"), i.alias("i"), F.length(part["gap"]).alias("gap"), part["match"].alias("match"),
            (near(F.right(part["gap"], F.lit(CONTEXT_CHARS))) | near(F.left(part["after"], F.lit(CONTEXT_CHARS // 2)))).alias("context"),
            ((i > 0) & ~part["gap"].rlike(r"\p{L}")).alias("goes_on"),
        ),
    )
    spans = F.filter(spans, lambda span: span["match"].isNotNull())
    holds = F.contains(text, F.lit(MUST_HOLD[kind])) if kind in MUST_HOLD else F.lit(True)
    return F.when(holds & text.rlike(PATTERNS[kind]), spans)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN without spaces passes the mod-97 check."""
    moved = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))
    value = lambda c: F.when(c < "A", c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(c < "A", 10).otherwise(100) + value(c)) % 97).cast("int"),
    )
    return rest == 1


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id and its ``spans``, an array of (start, kind, end, score) in order of start.

    Positions count code points, the end is exclusive.  Spans of the base kinds (email,
    ip, card, phone) need a match that passes its check; the others also need
    ``MIN_SCORE``, which an SSN reaches only with a context word near it or its list.  Matches of
    one kind don't overlap; kinds may.

    Null and empty texts have no spans, repeated rows each get theirs, an empty table
    gives no rows, other columns are ignored.
    """
    text = F.col("_text")
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    found = F.flatten(F.array_compact(F.array(*(_spans_of(kind, text) for kind in PATTERNS))))
    rows = rows.select("_row", "doc_id", F.explode_outer(found).alias("s")).select("_row", "doc_id", "s.*")
    # Rows of one text lie in one partition, so the sums and the grouping below share a shuffle.
    rows = rows.repartition("_row")
    kind, match = F.col("kind"), F.col("match")
    digits = F.regexp_replace(match, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    valid = {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": luhn(digits),
        "phone": F.length(digits).between(9, 15),
        "iban": mod97(F.replace(match, F.lit(" "), F.lit(""))),
        "ssn": ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
    }
    pick = lambda values: F.coalesce(*(F.when(kind == i, values[k]) for i, k in enumerate(PATTERNS)))
    up_to = Window.partitionBy("_row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("list", F.count_if(~F.col("goes_on")).over(up_to))
    rows = rows.withColumn("context", F.max("context").over(Window.partitionBy("_row", "kind", "list")))
    score = pick({k: F.lit(v) for k, v in SCORES.items()}) + F.when(F.col("context"), CONTEXT_SCORE).otherwise(0.0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length(match)).over(up_to)).select(
        "_row", "doc_id",
        F.when(
            pick(valid) & ((kind < len(BASE)) | (score >= MIN_SCORE)),
            F.struct((F.col("end") - F.length(match)).alias("start"), kind, "end", F.round(score, 2).alias("score")),
        ).alias("span"),
    )
    spans = rows.groupBy("_row", "doc_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.element_at(F.array(*map(F.lit, PATTERNS)), s["kind"] + 1).alias("kind"),
        s["end"].alias("end"), s["score"].alias("score"),
    ))
    return spans.select("doc_id", named.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def is_base(span: Column) -> Column:
    return span["kind"].isin(*BASE)
