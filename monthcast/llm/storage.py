"""Tables the text jobs read and write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.session import shared_dir

#: White space that separates words: the space and the ASCII control characters tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(rows: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs a read and no recomputation,
    and lets Spark plan what follows with the table's true size.
    """
    path = shared_dir(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def bound_batches(spark: SparkSession) -> None:
    """Limit what a Python worker receives at once by size, so that a run of very long texts fits."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
