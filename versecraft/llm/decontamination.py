"""Benchmark questions in training documents, also with other numbers, names and units.

Texts become templates: numbers, mid-sentence names and units turn into typed
placeholders.  Five-word windows are joined by hash, as they stand and as templates.
Where nearly all windows of a question occur in a document, but not word for word, the
values behind the placeholders are compared: if a name that the question repeats, or several
numbers, are different values in the document, it isn't the same question asked anew.

Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
MIN_SHARE = 0.8  # of a question's windows
MAX_PLACEHOLDERS = WINDOW_WORDS - 1  # in a template window; without a word of its own only equal values count
MAX_NAMES = 2  # placeholders in a window where capitalised words at sentence starts count as names too
NAME_WEIGHT = 2  # of a repeated name against a repeated number or unit, which may be equal by chance
BROADCAST_ROWS = 1_000_000  # benchmark windows (16 bytes each) up to which they are broadcast

NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"  # private-use characters, placed before the value
CAPITAL = "\ue003"  # before a capitalised word that may be a name or just begin a sentence
AFTER_MARKS = "\ue004"
UNITS = (
    "km|m|cm|mm|miles?|feet|foot|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|ounces?|oz|litres?|liters?|l|ml|gallons?|"
    "seconds?|minutes?|min|hours?|h|days?|weeks?|months?|years?|dollars?|cents?|euros?|percent|degrees?"
)


def marked_words(text: Column) -> Column:
    """Lower-case words of a text; a mark before a word says that it is a number, a unit after one or a name.

    A name is a capitalised word after a lower-case word or a comma; other capitalised
    words, as at the start of a sentence, may be names.
    """
    text = F.regexp_replace(text, r"[.,](?<=[0-9][.,])(?=[0-9])", "")
    text = F.regexp_replace(text, rf"([0-9]+)[ -]?({UNITS})(?!\p{{L}})", f" {NUMBER}$1 {UNIT}$2 ")
    text = F.regexp_replace(text, rf"(?<![0-9{NUMBER}])([0-9]+)", f" {NUMBER}$1 ")
    text = F.regexp_replace(text, r"(\p{Lu}(?<=[\p{Ll},] \p{Lu})\p{Ll}+)", f"{NAME}$1")
    text = F.regexp_replace(text, rf"(\p{{Lu}}(?<![\p{{L}}\p{{M}}{NAME}]\p{{Lu}})\p{{Ll}}+)", f"{CAPITAL}$1")
    words = F.split(F.lower(text), rf"[^\p{{L}}\p{{M}}\p{{N}}{NUMBER}{UNIT}{NAME}{CAPITAL}]+")
    return F.array_remove(words, "")


def add_windows(rows: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``rows`` with the array ``windows`` of their ``marked`` words.

    For each window it says whether it is a ``template`` and has the ``hashes`` of its
    readings.  The first reading is the words as they stand.  Others have placeholders
    for the numbers, units and names, if a word is left beside them, and for all
    capitalised words too, if these are at most ``MAX_NAMES`` in all.  Fewer words than a window are one window, none have none.
    """
    many = size + 1  # a window's placeholders and, in steps of this, its possible names are one sum
    kept = rows.columns
    is_slot, is_capital = lambda w: (w >= NUMBER) & (w < CAPITAL), lambda w: (w >= CAPITAL) & (w < AFTER_MARKS)
    mark, word = lambda w: F.substring(w, 1, 1), lambda w: F.substring(w, F.lit(2), F.length(w))
    # Columns of their own, so that each is computed once per row and not once per window.
    rows = rows.select(
        "*",
        F.concat(
            F.transform("marked", lambda w: F.when(is_slot(w), 1).when(is_capital(w), many).otherwise(0)), F.array_repeat(F.lit(0), size)
        ).alias("_marks"),
        F.transform("marked", lambda w: F.when(is_slot(w) | is_capital(w), word(w)).otherwise(w)).alias("_plain"),
        F.transform("marked", lambda w: F.when(is_slot(w), mark(w)).when(is_capital(w), word(w)).otherwise(w)).alias("_named"),
        F.transform("marked", lambda w: F.when(is_slot(w), mark(w)).when(is_capital(w), NAME).otherwise(w)).alias("_wide"),
    )
    hashed = lambda words, i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
    first = F.sequence(F.lit(0), F.greatest(F.size("marked") - size, F.lit(0)))
    sums = F.transform(first, lambda i: sum((F.get("_marks", i + k) for k in range(1, size)), F.get("_marks", i)))
    slots = lambda n: n % many
    return rows.select(*kept, F.when(F.size("marked") > 0, F.transform(sums, lambda n, i: F.struct(
        (slots(n) <= MAX_PLACEHOLDERS).alias("template"),
        F.array_compact(F.array(
            hashed("_plain", i),
            F.when(slots(n).between(1, MAX_PLACEHOLDERS), hashed("_named", i)),
            F.when((n >= many) & (slots(n) + F.floor(n / many) <= MAX_NAMES), hashed("_wide", i)),
        )).alias("hashes"),
    ))).alias("windows"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE,
) -> DataFrame:
    """(doc_id, item_id, share, n_slots) for each benchmark item that a document holds.

    ``share`` is how many of the item's windows the document has, of all or of those
    that are templates, whichever is more; ``n_slots`` is how many placeholders the item
    has.  Their values must map consistently unless the document has ``min_share`` of
    the windows word for word.

    Items or documents without words match nothing; an item shorter than a window is
    found only as a whole document, and one that is all numbers, units and names only with
    its own values; equal items are each reported; repeated
    documents are reported once per id and text; a null id is reported as null; empty
    tables give no rows; other columns are ignored.
    """
    questions, slots = _benchmark_windows(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("_text")))
    keys = questions.select("window").distinct().checkpoint()
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    rows = rows.select(F.xxhash64("doc_id", "_text").alias("doc"), "doc_id", "_text")
    # The outer explode keeps Spark from testing the arrays' size in a filter that computes them anew for each window.
    met = (
        add_windows(rows.select("doc", "doc_id", marked_words(F.col("_text")).alias("marked")))
        .select("doc", "doc_id", F.posexplode_outer("windows.hashes").alias("doc_at", "hashes"))
        .select("doc", "doc_id", "doc_at", F.explode("hashes").alias("window"))
        .join(keys, "window", "left_semi")
        .checkpoint()
    )
    n_at = lambda which: F.size(F.collect_set(F.when(which, F.col("at"))))
    count = [n_at(F.lit(True)).alias("n"), n_at(F.col("template")).alias("n_template"), n_at(F.col("verbatim")).alias("n_verbatim")]
    sizes = questions.groupBy("item").agg(count[0].alias("n_windows"), count[1].alias("n_templates"))
    found = (
        met.select("doc", "doc_id", "window").distinct()
        .join(questions, "window")
        .groupBy("doc", "doc_id", "item", "item_id").agg(*count)
        .join(sizes, "item")
        .withColumn("share", F.greatest(F.col("n") / F.col("n_windows"), F.try_divide("n_template", "n_templates")))
        .where(F.col("share") >= min_share)
        .select("doc", "doc_id", "item", "item_id", "share", (F.col("n_verbatim") / F.col("n_windows") >= min_share).alias("verbatim"))
    )
    if slots.isEmpty():
        return found.select("doc_id", "item_id", "share", F.lit(0).cast("long").alias("n_slots"))
    found = found.checkpoint()
    changed = _changed_slots(rows, met, questions, slots, found.where("NOT verbatim"))
    n_slots = slots.groupBy("item").agg(F.count(F.lit(1)).alias("n_slots"))
    return found.join(changed, ["doc", "item"], "left_anti").join(n_slots, "item", "left").select(
        "doc_id", "item_id", "share", F.coalesce("n_slots", F.lit(0)).alias("n_slots")
    )


def _benchmark_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item, item_id, at, template, window, verbatim) of all items, and (item, at, value) of their placeholders."""
    items = items.distinct().select(
        F.xxhash64("item_id", "_text").alias("item"), "item_id", marked_words(F.col("_text")).alias("marked")
    ).checkpoint()
    questions = (
        add_windows(items).select("item", "item_id", F.posexplode_outer("windows").alias("at", "w"))
        .select("item", "item_id", "at", "w.template", F.posexplode("w.hashes").alias("reading", "window"))
        .select("item", "item_id", "at", "template", "window", (F.col("reading") == 0).alias("verbatim"))
        .checkpoint()
    )
    slots = items.select("item", F.posexplode("marked").alias("at", "value")).where(F.col("value").rlike(f"^[{NUMBER}{UNIT}{NAME}]"))
    return questions, slots


def _changed_slots(rows: DataFrame, met: DataFrame, questions: DataFrame, slots: DataFrame, found: DataFrame) -> DataFrame:
    """(doc, item) where repeated values of the question stand for several values in the document.

    Those that stay one value, and the words around them, outvote a single changed number.

    The document is read where most of the question's windows line up.
    """
    lined_up = (
        met.join(questions, "window")
        .join(found.select("doc", "item"), ["doc", "item"], "left_semi")
        .groupBy("doc", "item", (F.col("doc_at") - F.col("at")).alias("shift"))
        .agg(F.countDistinct("at").alias("n"))
        .groupBy("doc", "item")
        .agg(F.max_by("shift", F.struct("n", -F.col("shift"))).alias("shift"))
        .join(slots, "item")
    )
    valued = rows.join(lined_up.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    valued = valued.select("doc", marked_words(F.col("_text")).alias("valued"))
    weight = F.when(F.col("value").startswith(NAME), NAME_WEIGHT).otherwise(1)
    return (
        valued.join(lined_up, "doc")
        .select("doc", "item", "value", F.get("valued", F.col("shift") + F.col("at")).alias("now"))
        .where(F.substring("now", 1, 1) == F.substring("value", 1, 1))
        .groupBy("doc", "item", "value")
        .agg(F.count(F.lit(1)).alias("times"), F.countDistinct("now").alias("n"))
        .where("times > 1")
        .groupBy("doc", "item")
        .agg(F.sum(F.when(F.col("n") > 1, weight).otherwise(-weight)).alias("changed"))
        .where("changed > 1")
        .select("doc", "item")
    )
