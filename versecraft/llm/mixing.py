"""Mix sources to target weights along a curriculum.

Every source gets a share of the token budget by its weight, but no more than a
few passes over what it has.  A source's weight also changes over training time;
integrating that schedule gives how many of its tokens are due by any time, and
inverting the integral gives each document its position in training.  In each pass over
a source its easy documents, the short ones, come before the hard ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versecraft.llm.running import running_totals

WEIGHTS = (1, 2, 3)  # repeated over the sources in code point order
RAMPS = (-0.5, 0.0, 0.5)  # how much a source's weight rises over training, as weights repeat
MAX_PASSES = 3  # times a document may be taken


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, ramps: tuple = RAMPS, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Token target per source from (no_source, source, source_size) rows, one per source.

    The budget is the size of everything.  A target is weight times one common level,
    cut off at ``max_passes`` times the source's size; the level is raised until the
    targets fill the budget, which is where resharing the excess by weight ends.
    Each step reads two sums, never the sources themselves.
    """
    ranked = running_totals(sizes, "source_size", ["no_source", "source"])
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(values) + 1).cast("int"))
    ranked = ranked.select(
        "no_source", "source", "source_size", "total", pick(weights).cast("double").alias("weight"),
        pick(ramps).cast("double").alias("ramp"), (F.col("source_size") * max_passes).alias("most"),
    ).checkpoint()
    level = -1.0
    while True:
        capped = F.col("most") <= F.col("weight") * level
        full, free, total = ranked.agg(
            F.coalesce(F.sum(F.when(capped, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)),
            F.coalesce(F.max("total"), F.lit(0)),
        ).first()
        raised = (total - full) / free if free else level
        if raised <= level:
            break
        level = raised
    return ranked.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level)).drop("most", "total")


def plan_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple = WEIGHTS, ramps: tuple = RAMPS, max_passes: int = MAX_PASSES,
) -> DataFrame:
    """How often, and from when on, the mix takes each document.

    A source's documents stand in a fixed shuffled order, repeated ``max_passes``
    times; the mix takes those whose middle token comes before the source's target.
    That decides which documents are taken, not when: each pass runs from the shortest
    to the longest of those it takes.
    Returns one row per input row: id, size (words), source_size, target, copies,
    taken (copies times size), and positions, the training times in [0, 1] of its
    copies.  Reruns agree, since the order is a hash of id and text size.

    A null text has no words, a null source is a source of its own that comes last,
    repeated rows each count, an empty table gives no rows, other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).isNull().alias("no_source"),
        F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col).cast("string")).alias("_shuffled"),
    ).checkpoint()
    sizes = rows.groupBy("no_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, ramps, max_passes)
    placed = running_totals(rows, "size", ["_shuffled", "doc_id", "size"], ["no_source", "source"])
    placed = placed.drop("total", "rank").join(targets, ["no_source", "source"])
    passes = F.array(*(F.col("before") + F.col("size") / 2 + i * F.col("source_size") for i in range(max_passes)))
    whole = F.floor(F.try_divide("target", "source_size"))  # passes that take every document
    taken = placed.withColumn("copies", F.size(F.filter(passes, lambda at: at < F.col("target")))).withColumn(
        "_in_last", F.when(F.col("copies") > whole, F.col("size")).otherwise(0)
    )
    for size, before in (("size", "_easier"), ("_in_last", "_easier_in_last")):
        taken = running_totals(taken.drop("before"), size, ["size", "_shuffled", "doc_id", "copies"], ["no_source", "source"])
        taken = taken.drop("total", "rank").withColumnRenamed("before", before)
    starts = F.array(*(
        F.when(i < whole, F.col("_easier")).otherwise(F.col("_easier_in_last")) + F.col("size") / 2 + i * F.col("source_size")
        for i in range(max_passes)
    ))
    due = F.transform(F.slice(starts, 1, F.col("copies")), lambda at: _time_due(F.least(at / F.col("target"), F.lit(1.0)), F.col("ramp")))
    return taken.withColumn("positions", due).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "positions"
    )


def _time_due(share: Column, ramp: Column) -> Column:
    """When a source has given ``share`` of its tokens.

    Its weight runs from 1 - ramp to 1 + ramp, so by time t it has given
    (1 - ramp) t + ramp t^2 of them; this is the root of that in [0, 1].
    """
    steady = 1 - ramp
    return 2 * share / (steady + F.sqrt(steady * steady + 4 * ramp * share))


def apply_mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as the plan takes them: repeated or left out, in training order.

    Rows that share an id share one decision, also where the id is null.
    """
    plan = plan.groupBy(F.col("doc_id").alias("_mix_id")).agg(F.max("positions").alias("_mix_positions"))
    return (
        docs.join(plan.where(F.size("_mix_positions") > 0), F.col(id_col).eqNullSafe(F.col("_mix_id")))
        .withColumn("_mix_position", F.explode("_mix_positions"))
        .orderBy("_mix_position", "_mix_id")
        .select(*(docs[c] for c in docs.columns))
    )
