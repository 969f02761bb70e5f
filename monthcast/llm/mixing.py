"""Mixing of sources to target weights by repetition rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.llm.storage import count_words, read_table, stored, text_or_empty

#: Weights that the sources take in turn, in the order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the input, and the most copies of a document.
BUDGET, MOST_COPIES = 1.5, 2.0
#: Seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 32


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the words of each source.

    The budget is shared by weight. No source takes more than ``most`` times its
    size; what it leaves is shared among the others. Sorted by size over weight,
    the sources that reach their limit come first, so one running sum finds the
    level at which the rest is shared. The table has one row for each source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    rising = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    weighed = sizes.select(
        "source", "source_size", (F.col("source_size") * most).alias("_most"),
        F.array(*map(F.lit, weights))[turn].alias("_weight"),
    ).withColumn("_full_at", F.col("_most") / F.col("_weight"))
    everything = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    shared = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    # The first source that doesn't reach its limit sets the level for itself and all that follow.
    every = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(F.col("_level") < F.col("_full_at"), F.col("_level")), ignorenulls=True).over(every)
    return weighed.withColumn("_level", left / shared).select(
        "source", "source_size",
        F.least("_most", F.coalesce(level * F.col("_weight"), F.col("_most"))).alias("target"),
    )


def _copies(rate: Column, seed: Column) -> Column:
    """The whole part of ``rate``, plus one with the probability of its fraction, drawn from a hash of the id."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / float(1 << 53)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def repetitions(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every row of ``docs``.

    Size is the number of words; a null text has none. A null source is a source of
    its own, the last. Draws depend only on the id, so a rerun agrees; rows that
    share an id share their draw. An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(text_or_empty()).alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = stored(
        source_targets(totals, weights, budget, most)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
        "mix-rates",
    )
    same_source = sizes["source"].eqNullSafe(rates["source"])
    rated = sizes.join(rates, same_source).select("doc_id", sizes["source"], "size", "source_size", "target", "rate")

    draws = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(seed))).alias(f"_{seed}") for seed in range(SEEDS)]
    missed = [F.struct(F.abs(F.col(f"_{seed}") - F.col("target")), F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    seeds = stored(
        rated.groupBy("source").agg(F.first("target").alias("target"), *draws)
        .select(F.col("source").alias("_name"), F.array_min(F.array(*missed))["seed"].alias("seed")),
        "mix-seeds",
    )
    return rated.join(seeds, F.col("source").eqNullSafe(F.col("_name"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies(F.col("rate"), F.col("seed")).alias("copies")
    )


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words that the mix takes of it."""
    mixed = repetitions(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; a row it doesn't take is missing.

    Null texts have no words, and stay once or twice as chance has it; rows that share
    an id and a source share their number of copies. All columns are kept as they are.
    """
    key = F.struct("doc_id", "source").alias("key")
    copies = stored(repetitions(docs, weights, budget, most).select(key, "copies").distinct(), "mix-copies")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("key.doc_id")) & F.col("doc.source").eqNullSafe(F.col("key.source"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return rows.join(copies, same).select("doc", times).select("doc.*")
