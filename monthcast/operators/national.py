"""National price indexes from matched markets, and their projection."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS
from monthcast.functions import sarima as S
from monthcast.functions.distributions import Z95
from monthcast.operators.batching import as_table, months_after, series_batches, split_series
from monthcast.operators.sarima_models import fit_partitions, safe_predict

GROUP = ["country", "product", "unit"]
#: (1,1,1)(1,1,0) with a period of 12.
MODEL = S.Spec(1, 1, 1, 1, 1, 0, 12)
SCHEMA = (
    "country string, product string, unit string, ds date, projected boolean, n_matched long, price double, "
    "lower double, upper double, params array<double>, loglik double, status string"
)


def matched_index(logs: DataFrame) -> DataFrame:
    """``GROUP, ds, n_matched, y``: the log index of each country's price of a product.

    Its monthly change is the mean change of the markets with a price in both months, so a
    market that joins or leaves moves nothing.  The level is the mean log price of the latest
    month; earlier months follow from the changes, back to the first break in matched markets.
    """
    before = F.lag("y").over(Window.partitionBy(*SERIES_KEYS).orderBy("ds"))  # the panel has no missing months
    change = logs.select(*GROUP, "ds", "y", (F.col("y") - before).alias("dy"))
    monthly = change.groupBy(*GROUP, "ds").agg(F.count("dy").alias("n_matched"), F.avg("dy").alias("dy"), F.avg("y").alias("level"))
    later = Window.partitionBy(*GROUP).orderBy(F.desc("ds"))
    after = later.rowsBetween(Window.unboundedPreceding, -1)
    so_far = later.rowsBetween(Window.unboundedPreceding, 0)
    y = F.first("level").over(so_far) - F.coalesce(F.sum("dy").over(after), F.lit(0.0))
    linked = F.coalesce(F.min("n_matched").over(after), F.lit(1)) > 0
    return monthly.select(*GROUP, "ds", "n_matched", y.alias("y"), linked.alias("linked")).where("linked").drop("linked")


def national_price_projection(logs: DataFrame, steps: int = 12) -> DataFrame:
    """Each group's index months, its projected months, and a row without ``ds`` for its model and status."""

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = list(split_series(pdf, GROUP))
        fits = S.fit_all([(part["y"].to_numpy(dtype=float), MODEL) for _, part in groups])
        rows = []
        for (head, part), fit in zip(groups, fits):
            y = part["y"].to_numpy(dtype=float)
            rows += [
                {**head, "ds": ds, "projected": False, "n_matched": int(n), "price": math.exp(v)}
                for ds, n, v in zip(part["ds"], part["n_matched"], y)
            ]
            mean, se = safe_predict(y, fit, steps)
            if mean is None:
                rows.append({**head, "status": "failed" if fit.status == "ok" else fit.status})
                continue
            rows.append({**head, "params": fit.params.tolist(), "loglik": fit.loglik, "status": "ok"})
            rows += [
                {**head, "ds": ds, "projected": True, "price": math.exp(m), "lower": math.exp(m - Z95 * e), "upper": math.exp(m + Z95 * e)}
                for ds, m, e in zip(months_after(part["ds"].iloc[-1], steps), mean, se)
            ]
        return as_table(rows, SCHEMA)

    return series_batches(matched_index(logs), GROUP, SCHEMA, per_batch, fit_partitions(logs.sparkSession))
