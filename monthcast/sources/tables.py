"""Declared schemas and readers for the project's stored tables.

Reading with a declared schema (rather than inferring it) fixes column types
across workbook loads and lets the Parquet reader prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from monthcast.session import ship_package, use_utc

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

MARKET_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INDICATOR_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

SHOCK_SCHEMA = T.StructType(
    [
        T.StructField("shock_id", T.LongType()),
        T.StructField("shock", T.StringType()),
        T.StructField("start_ds", T.DateType()),
        T.StructField("end_ds", T.DateType()),
        T.StructField("scope", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("q", T.IntegerType()),
        T.StructField("sp", T.IntegerType()),
        T.StructField("sd", T.IntegerType()),
        T.StructField("sq", T.IntegerType()),
        T.StructField("s", T.IntegerType()),
        T.StructField("trend", T.StringType()),
    ]
)

SCHEMAS = {
    "fuel_prices": PRICE_SCHEMA,
    "fuel_markets": MARKET_SCHEMA,
    "market_quotes": QUOTE_SCHEMA,
    "macro_indicators": INDICATOR_SCHEMA,
    "price_shocks": SHOCK_SCHEMA,
    "model_specs": SPEC_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: Stored bytes whose rows one task can sort several times over within a few hundred MB of memory.
TASK_BYTES = 4 * 2**20


def tasks_for(spark: SparkSession, root: str, name: str) -> int:
    """How many tasks should share the rows of a stored table, so that none has more to hold when the table grows."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    stored = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getContentSummary(path).getLength()
    return -(-stored // TASK_BYTES)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from folder ``root`` with its declared schema."""
    use_utc(spark)
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fuel_prices")


def read_markets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fuel_markets")


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_quotes")


def read_indicators(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "macro_indicators")


def read_shocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_shocks")


def read_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_specs")
