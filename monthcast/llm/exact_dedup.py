"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are equal when they agree after all white space is removed. The first
digit is the length in bytes, the following ones are successive bytes, read in
blocks of growing width. Each block splits the groups that the blocks before it
left, and only groups of two or more documents go on, until their texts have ended. Bytes are compared as they are, so no
digest decides about equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.storage import SPACE_PATTERN, read_table, stored, text_or_empty

#: Bytes compared in the first round, and by how much each round widens them.
FIRST_BYTES, WIDEN = 64, 64


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(text, SPACE_PATTERN, "")


def _bytes() -> Column:
    return without_spaces(F.coalesce("doc.text", F.lit(""))).cast("binary")


def _marked(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with ``keep_id``, ``group_size`` and ``kept``.

    Each round counts groups with map-side aggregation and joins the counts to
    the rows, so a text that a third of all rows share is spread over tasks by
    the adaptive skew join. The table of groups grows with the input, so it is
    never broadcast.
    """
    alone = (F.col("doc.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = rows.withColumns({"size": F.octet_length(_bytes()), "digit": F.substring(_bytes(), 1, FIRST_BYTES)})
    shared = rows.groupBy("size", "digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(shared.select("size", "digit", F.monotonically_increasing_id().alias("group")), "radix-groups")
    split = stored(
        rows.join(shared.hint("merge"), ["size", "digit"], "left").select("doc", "size", "group", F.monotonically_increasing_id().alias("row")),
        "radix-rows",
    )
    done = [split.where("group is null").select("doc", *alone)]
    rest, start, width = split.where("group is not null"), FIRST_BYTES, FIRST_BYTES * WIDEN

    while not rest.isEmpty():
        rows = rest.withColumn("digit", F.substring(_bytes(), start + 1, width))
        best = F.min(F.struct(
            (-F.length(F.coalesce("doc.text", F.lit("")))).alias("chars"), F.col("doc.doc_id").isNull().alias("no_id"),
            F.col("doc.doc_id").alias("id"), "row",
        )).alias("best")
        groups = rows.groupBy("group", "digit").agg(F.count(F.lit(1)).alias("n"), best).where("n > 1")
        groups = stored(groups.withColumn("next", F.monotonically_increasing_id()), "radix-groups")
        start, width = start + width, width * WIDEN
        split = rows.join(groups.hint("merge"), ["group", "digit"], "left").withColumn("open", F.col("n").isNotNull() & (F.col("size") > start))
        done.append(split.where("not open").select(
            "doc",
            F.when(F.col("n").isNull(), F.col("doc.doc_id")).otherwise(F.col("best.id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            (F.col("n").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
        ))
        if rest.where(F.col("size") > start).isEmpty():
            break
        rest = stored(split.where("open").select("doc", "size", F.col("next").alias("group"), "row"), "radix-rows")

    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are carried along
    (columns that bear the three new names are replaced). A null text counts as
    empty, and empty texts are equal to each other. Of equal texts the row with
    the most characters stays, then the one with the smallest ``doc_id`` (null
    last); of wholly repeated rows one stays. An empty table gives an empty
    result.
    """
    return _marked(docs.drop("keep_id", "group_size", "kept")).select("doc.*", "keep_id", "group_size", "kept")


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the row that stands for its text, the size of its group and a checksum of the text."""
    marked = mark_exact_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept",
        F.sha2(without_spaces(text_or_empty()).cast("binary"), 256).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as by :func:`mark_exact_duplicates`.

    Null and empty texts are one group. All columns are kept as they are.
    """
    return _marked(docs).where("kept").select("doc.*")
