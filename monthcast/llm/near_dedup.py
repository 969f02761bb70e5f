"""Near duplicates by MinHash with tensored banding.

A document is the set of its word shingles. ``HALVES`` small collections of
``ROWS`` minimum hashes are computed, and every pair of collections forms one
table key: 14 collections of 3 give 91 tables of 6 hashes each from 42 hashes
instead of 546. Two documents of similarity 0.8 share a table with probability
0.999. Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.llm.components import connected_components
from monthcast.llm.storage import bound_batches, read_table, stored
from monthcast.session import ship_package

HALVES, ROWS = 14, 3
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(11).integers(1, 1 << 63, HALVES * ROWS, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, kept while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 50_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_words = WordHashes()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``width``-word shingles; of all its words if there are fewer.

    Bytes are lower-cased and split as ASCII, so only A-Z change and only ASCII white space separates.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(width, len(one))
    count = len(one) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ one[k : k + count]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """One number for each small collection of minimum hashes."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):  # bounds the memory of a very long text
        hashed = shingles[start : start + 4096, None] * SEEDS
        hashed ^= hashed >> np.uint64(32)
        np.minimum(least, (hashed * MIX).min(axis=0), out=least)
    folded = np.zeros(HALVES, np.uint64)
    for column in least.reshape(HALVES, ROWS).T:
        folded = (folded ^ column) * MIX
        folded ^= folded >> np.uint64(31)
    return folded.view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set and its half keys."""

    @F.pandas_udf("n_shingles long, digest string, halves array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, width)
            rows.append((len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), half_keys(found)) if len(found) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "halves"])

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def _similar_size(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``doc``, ``hub``) whose shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    joined = pairs.join(left.hint("merge"), "doc").join(right.hint("merge"), "hub")
    return joined.where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("doc", "hub")


def _open_members(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc``, ``n`` and ``component`` of the members of buckets that hold more than one component."""
    placed = stored(
        buckets.join(labels.withColumnRenamed("node", "doc"), "doc", "left")
        .select("key", "doc", "n", F.coalesce("component", "doc").alias("component")),
        "near-placed",
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(stored(mixed.select("key"), "near-open"), "key").select("doc", "n", "component").distinct()


def _rare_first_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``members`` in different components that can be similar enough.

    Shingles are put in one order, those that few members have first. What two
    members share lies at or after the first shingle they share, so the shorter
    rest of the two from there on bounds their overlap. A passage that many members
    have comes last, where its rest is too short unless it alone makes them similar.
    """
    open_ = stored(members, "near-members")
    words = stored(
        sets.join(open_.withColumnRenamed("doc", "doc_id"), "doc_id")
        .select(F.col("doc_id").alias("doc"), "n", "component", F.explode("shingles").alias("shingle")),
        "near-shingles",
    )
    # The component with most members is compared with the others only, not within itself.
    sizes = stored(open_.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "near-sizes")
    uses = words.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("uses")).join(sizes, "component")
    uses = uses.groupBy("shingle").agg(F.sum("uses").alias("uses"), F.max(F.struct("size", "component"))["component"].alias("main"))
    common = words.join(stored(uses.where("uses > 1"), "near-uses"), "shingle")
    rest = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("uses"), F.desc("shingle")))
    entries = stored(
        common.withColumn("rest", rest).where(F.col("rest") * 100 >= F.col("n") * percent)
        .select("shingle", "doc", "n", "component", "rest", (F.col("component") == F.col("main")).alias("main")),
        "near-entries",
    )
    # Of two members the one with fewer shingles must share even more of its own.
    short = entries.where(F.col("rest") * (100 + percent) >= F.col("n") * (2 * percent))
    a, b = short.alias("a"), entries.alias("b")
    fits = (
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
        & (F.struct("a.n", "a.doc") < F.struct("b.n", "b.doc"))
        & (F.least("a.rest", "b.rest") * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent)
    )
    pairs = a.where("not main").join(b, fits).select(F.col("b.doc").alias("doc"), F.col("a.doc").alias("hub"))
    more = a.where("main").join(b.where("not main"), fits).select(F.col("b.doc").alias("doc"), F.col("a.doc").alias("hub"))
    return pairs.union(more).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles overlap by at
    least ``percent`` of their union; ``component_id`` is the smallest id that a
    chain of links reaches and ``kept`` marks that document. A text that is null,
    empty or only white space has no shingle and no link; a row without an id has
    no link either and is kept. Rows that share an id count as one document.

    Documents with the same set are one class from the start. In a table bucket
    every class is first compared with the shortest one and a drawn one, not with all
    others. Where members of a bucket then lie in different components, all pairs of
    them whose rarer shingles allow a link are compared. A link can be missed only where its
    documents share no table.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_batches(spark)
    rows = stored(sketches(docs, width), "near-sketches")
    classes = stored(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("halves").alias("halves")),
        "near-classes",
    )
    keys = F.array(*[
        F.xxhash64(F.lit(table), F.col("halves")[i], F.col("halves")[j])
        for table, (i, j) in enumerate(combinations(range(HALVES), 2))
    ])
    entries = classes.select("doc", "n", F.explode(keys).alias("key"))
    shared = stored(entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "near-keys")
    buckets = stored(entries.join(shared.hint("merge"), "key"), "near-buckets")

    candidates = buckets.select(F.col("doc").alias("doc_id")).distinct()

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, width).view(np.int64) for t in texts])

    sets = stored(
        docs.select("doc_id", "text").join(stored(candidates, "near-candidates").hint("merge"), "doc_id")
        .select("doc_id", shingles("text").alias("shingles")),
        "near-sets",
    )

    first = buckets.groupBy("key").agg(
        F.min(F.struct("n", "doc")).alias("shortest"), F.min(F.struct(F.xxhash64("doc"), "n", "doc")).alias("drawn")
    )
    hubs = first.select("key", F.explode(F.array(*[F.struct(f"{h}.doc", f"{h}.n") for h in ("shortest", "drawn")])).alias("hub"))
    hubs = stored(hubs.select("key", F.col("hub.doc").alias("hub"), F.col("hub.n").alias("hub_n")).distinct(), "near-hubs")
    pairs = buckets.join(hubs, "key").where((F.col("doc") != F.col("hub")) & _similar_size(F.col("n"), F.col("hub_n"), percent))
    tested = stored(pairs.select("doc", "hub").distinct(), "near-pairs")
    links = stored(_confirmed(tested, sets, percent), "near-links")
    labels = stored(connected_components(links), "near-components")

    larger = buckets.where("members > 2")  # two members have been compared
    pairs = _rare_first_pairs(_open_members(larger, labels), sets, percent)
    pairs = stored(pairs.join(tested, ["doc", "hub"], "left_anti"), "near-pairs")
    found = stored(_confirmed(pairs, sets, percent), "near-links")
    if not found.isEmpty():
        labels = stored(connected_components(links.union(found)), "near-components")

    grouped = classes.select("digest", "doc").join(labels.withColumnRenamed("node", "doc"), "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return rows.join(stored(grouped, "near-groups"), "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates, on two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), width=2)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Null and empty texts, rows without an id and rows that share one all stay, as an
    id can't tell these apart. All columns are kept as they are.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), width, percent)
    rows = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.min("kept").alias("kept"))
    dropped = stored(rows.where("rows = 1 and not kept").select("doc_id"), "near-dropped")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
