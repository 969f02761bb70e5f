"""Workbook price loads: validation, quarantine and the clean long table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS
from monthcast.operators.panel import trim_names

K = SERIES_KEYS
CLEAN_COLUMNS = [*K, "time", "value", "published_at", "sheet"]


def quarantine_reason():
    """Why a raw price row cannot be used; null for a valid row."""
    v = F.col("value")
    return (
        F.when(F.col("time").isNull(), F.lit("null_time"))
        .when(v.isNull(), F.lit("null_value"))
        .when(F.isnan(v), F.lit("nan_value"))
        .when(v <= 0, F.lit("non_positive_value"))
    )


def validate_prices(prices: DataFrame) -> DataFrame:
    """Trim names and tag every raw row with its quarantine reason (or null)."""
    return trim_names(prices).withColumn("reason", quarantine_reason())


def clean_prices(validated: DataFrame) -> DataFrame:
    """Valid rows, one per distinct row of the output columns; ``note`` is dropped.

    Revisions and mid-month readings are different rows and stay.
    """
    return validated.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).dropDuplicates(CLEAN_COLUMNS)


def quarantined_prices(validated: DataFrame) -> DataFrame:
    """Invalid rows with their reason, all raw columns kept for inspection."""
    return validated.where(F.col("reason").isNotNull())


def write_ingest(validated: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean table and the quarantine beside it; returns both paths."""
    clean_path = f"{out_dir.rstrip('/')}/clean_prices"
    bad_path = f"{out_dir.rstrip('/')}/quarantine"
    clean_prices(validated).write.mode("errorifexists").parquet(clean_path)
    quarantined_prices(validated).write.mode("errorifexists").parquet(bad_path)
    return clean_path, bad_path
