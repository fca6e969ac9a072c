"""Links between texts of which most of one also stands in the other.

A text is the set of its runs of successive words.  Two texts are near copies if they
share 4 in 5 of the runs of the shorter one.  So at least one of its rarest runs, one more
than it may lack, stands in the other: texts meet at those runs, and pairs that meet are
compared whole.

Many near copies of one text would still meet in all pairs.  As only groups of linked texts
are wanted, each text is first compared with the longest text that has the run.  After that,
texts are compared only with those of other groups.  No group is ever torn apart.

Lists of runs are much larger in memory than the texts' files, from which Spark guesses what
is small enough to send whole to every executor.  So the joins ask for a merge (``merged``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versecraft.operators.components import connected_components

RUN_WORDS = 5


def word_runs(words: str, length: int = RUN_WORDS) -> Column:
    """Hashes of the distinct runs of ``length`` words, in order of size; fewer words make one run, none no run.

    ``words`` names a column, so that its expression isn't evaluated again for every run.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(F.col(words), i, F.lit(length)), " ")))
    return F.when(F.size(words) > 0, F.array_sort(F.array_distinct(runs))).otherwise(F.array().cast("array<bigint>"))


def near_copy_links(texts: DataFrame) -> DataFrame:
    """(a, b): links that join all near copies into groups; ``texts`` has a unique id and its runs.

    Texts with null or no runs have no copies.  Not every pair of a group is linked.
    """
    named = texts.select("id", "runs", F.sha2(F.array_join("runs", ","), 256).alias("digest")).checkpoint().where(F.size("runs") > 0)
    sets = named.groupBy("digest").agg(F.min("id").alias("key"), F.any_value("runs").alias("runs")).select(
        "digest", "key", "runs", F.size("runs").alias("n")
    ).checkpoint()
    equal = named.select("id", "digest").join(merged(sets.select("digest", "key")), "digest").select(F.col("id").alias("a"), F.col("key").alias("b"))

    listed = sets.select("key", "n", F.explode("runs").alias("run"))
    spread = listed.groupBy("run").agg(F.count(F.lit(1)).alias("held_by"), F.max(F.struct("n", "key")).alias("longest")).where("held_by > 1")
    shared = listed.join(merged(spread), "run").checkpoint()
    # Runs that no other text has are the rarest of all, so they use up places first.
    own = Window.partitionBy("key")
    rare = shared.withColumn("place", F.row_number().over(own.orderBy("held_by", "run")) + F.col("n") - F.count(F.lit(1)).over(own)).where(
        "place <= floor(n / 5) + 1"
    ).select("run", "key", "n", "longest").checkpoint()

    first = _that_are_copies(rare.select("key", F.col("longest.key").alias("other")), sets).checkpoint()
    groups = connected_components(first)
    grouped = lambda rows: rows.join(merged(groups.withColumnRenamed("node", "key")), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    members = grouped(shared.select("run", "key", "n")).checkpoint()
    places = members.groupBy("run", "component").agg(F.max("n").alias("longest"))
    asked = grouped(rare.drop("longest")).select("run", "key", "n", F.col("component").alias("own"))
    abroad = asked.join(merged(places), "run").where("component != own AND longest >= n").select("run", "component", "key", "n")
    others = members.select("run", "component", F.col("key").alias("other"), F.col("n").alias("length"))
    rest = _that_are_copies(abroad.join(merged(others), ["run", "component"]).where("length >= n").select("key", "other"), sets)
    return equal.unionAll(first).unionAll(rest)


def merged(rows: DataFrame) -> DataFrame:
    """The rows as a side of a join that passes neither side through the driver."""
    return rows.hint("merge")


def _that_are_copies(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (key, other) that share 4 in 5 of the runs of one of them, as links."""
    one = sets.select("key", F.col("runs").alias("mine"))
    two = sets.select(F.col("key").alias("other"), "runs")
    shorter = F.least(F.size("mine"), F.size("runs"))
    return pairs.where("key != other").distinct().join(merged(one), "key").join(merged(two), "other").where(
        5 * F.size(F.array_intersect("mine", "runs")) >= 4 * shorter
    ).select(F.col("key").alias("a"), F.col("other").alias("b"))
