"""Model jobs: SARIMA fits, diagnostics, predictions, backtests and model selection.

Each job reads the stored tables, builds the log-price panel L and runs the
grouped model steps.  Jobs that the project keeps as tables (model tables,
predictions, leaderboards) write them under the shared checkpoint folder and
return the written table, which also cuts the lineage before later readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS
from monthcast.operators import diagnostics, sarima_models as M
from monthcast.plans.prepare import log_panel
from monthcast.session import shared_dir
from monthcast.sources import tables

K = SERIES_KEYS
ORIGINAL = ((1, 1, 0), (0, 1, 1, 12))
#: The models that are compared, by label.
COMPARED = {"m0": ((1, 1, 1), (1, 1, 0, 12)), "m1": ((2, 1, 1), (0, 1, 0, 12)), "m2": ((0, 1, 1), (0, 1, 0, 12))}


def stored_specs(spark: SparkSession, root: str) -> list[dict]:
    return M.spec_rows(tables.read_specs(spark, root))


def model_row(rows, spec_id=None, order=ORIGINAL):
    """The stored specification by id, or by orders; orders missing from the table get a null id."""
    if spec_id is None:
        try:
            sid = M.find_spec_id(rows, *order)
        except KeyError:
            (p, d, q), (sp, sd, sq, s) = order
            return {"spec_id": None, "p": p, "d": d, "q": q, "sp": sp, "sd": sd, "sq": sq, "s": s, "trend": None}
    else:
        sid = spec_id
    for r in rows:
        if int(r["spec_id"]) == int(sid):
            return r
    raise KeyError(f"unknown spec_id {sid}")


def write_and_read(spark: SparkSession, df: DataFrame, purpose: str, out_dir: str | None = None) -> DataFrame:
    """Write a result table to shared storage and return it read back."""
    path = out_dir or shared_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def param_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every log-price series paired with every candidate specification."""
    rows = stored_specs(spark, root)
    same = M.distinct_candidates(rows)
    cand = F.array(*[
        F.struct(
            F.lit(int(r["spec_id"])).cast("bigint").alias("spec_id"),
            *[F.lit(int(r[c])).cast("int").alias(c) for c in ("p", "d", "q", "sp", "sd", "sq", "s")],
            F.lit(r["trend"]).cast("string").alias("trend"),
            F.lit(same[int(r["spec_id"])]).cast("bigint").alias("same_as"),
        )
        for r in rows
    ])
    series = log_panel(spark, root).select(*K).distinct()
    return series.select(*K, F.explode(cand).alias("c")).select(*K, "c.*")


def sarima_fit(spark: SparkSession, root: str, spec_id: int | None = None, maxiter: int = M.MAXITER,
               out_dir: str | None = None) -> DataFrame:
    """Fit the chosen specification on each whole log series; writes the model table."""
    rows = stored_specs(spark, root)
    models = M.sarima_fit(log_panel(spark, root), model_row(rows, spec_id), maxiter)
    return write_and_read(spark, models, "sarima_models", out_dir)


def fitted(spark: SparkSession, root: str, spec_id: int | None = None):
    """The stored log panel, the stored models of its series and their specification."""
    rows = stored_specs(spark, root)
    spec_row = model_row(rows, spec_id)
    logs = write_and_read(spark, log_panel(spark, root), "log_prices")  # read by the fits and again with the models
    models = write_and_read(spark, M.sarima_fit(logs, spec_row), "sarima_models")
    return logs, models, spec_row


def sarima_summary(spark: SparkSession, root: str, spec_id: int | None = None) -> DataFrame:
    logs, models, spec_row = fitted(spark, root, spec_id)
    return M.sarima_summary(logs, models, spec_row)


def standardized_residuals(spark: SparkSession, root: str, spec_id: int | None = None) -> DataFrame:
    logs, models, spec_row = fitted(spark, root, spec_id)
    return write_and_read(spark, M.standardized_residuals(logs, models, spec_row), "residuals")


def residual_tests(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.residual_tests(standardized_residuals(spark, root))


def residual_density(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return diagnostics.residual_density(standardized_residuals(spark, root), bins)


def residual_qq(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.residual_qq(standardized_residuals(spark, root))


def residual_acf(spark: SparkSession, root: str) -> DataFrame:
    from monthcast.operators.stats import acf

    return acf(standardized_residuals(spark, root), 10, value="resid")


def sarima_predict(spark: SparkSession, root: str, spec_id: int | None = None, h: int = 12) -> DataFrame:
    logs, models, spec_row = fitted(spark, root, spec_id)
    return M.sarima_predict(logs, models, spec_row, h)


def prediction_interval(spark: SparkSession, root: str, level: float = 0.95) -> DataFrame:
    return M.prediction_interval(sarima_predict(spark, root), level)


def sarima_projection(spark: SparkSession, root: str, spec_id: int | None = None, out_dir: str | None = None):
    """Hold-out projection: the written table of model rows and prediction rows."""
    rows = stored_specs(spark, root)
    proj = M.holdout_projection(log_panel(spark, root), model_row(rows, spec_id))
    return write_and_read(spark, proj, "sarima_projection", out_dir)


def workbook_to_sarima_projection(spark: SparkSession, root: str, spec_id: int | None = None) -> DataFrame:
    """Raw prices to log panel, 90% SARIMA fit per series and the test-period prediction."""
    return M.projection_months(sarima_projection(spark, root, spec_id))


def projection_status(spark: SparkSession, root: str, spec_id: int | None = None) -> DataFrame:
    return M.projection_models(sarima_projection(spark, root, spec_id))


def align_projection(spark: SparkSession, root: str) -> DataFrame:
    """Training data, test actuals, prediction mean and interval on one monthly axis."""
    from monthcast.operators.splits import split_fraction

    base = split_fraction(log_panel(spark, root), 0.9)
    fc = workbook_to_sarima_projection(spark, root).select(*K, "ds", "yhat", "lower", "upper")
    return base.join(fc, [*K, "ds"], "left").select(*K, "ds", "y", "split", "yhat", "lower", "upper")


def backtest(spark: SparkSession, root: str, spec_id: int | None = None, n0: int = 86, steps: int = 12,
             fixed_train: bool = True) -> DataFrame:
    rows = stored_specs(spark, root)
    return M.backtest(log_panel(spark, root), model_row(rows, spec_id), n0=n0, steps=steps, fixed_train=fixed_train)


def mae(spark: SparkSession, root: str, spec_id: int | None = None, n0: int = 86, steps: int = 12) -> DataFrame:
    return M.mae(backtest(spark, root, spec_id, n0, steps), steps)


def grid_search(spark: SparkSession, root: str, holdout: int = 12, steps: int = 12, out_dir: str | None = None):
    """Leaderboard of every candidate per series; written as the project's selection table."""
    rows = stored_specs(spark, root)
    board = M.grid_search(log_panel(spark, root), rows, n0_from_end=holdout, steps=steps)
    return write_and_read(spark, board, "leaderboard", out_dir).select(*K, "spec_id", "mae", "n_scored", "rank")


def top_models(spark: SparkSession, root: str, k: int = 5, board: DataFrame | None = None) -> DataFrame:
    """The k best candidates per series; pass a stored ``grid_search`` result as ``board`` to skip the grid."""
    return M.top_models(board if board is not None else grid_search(spark, root), k)


def refit_best(spark: SparkSession, root: str, out_dir: str | None = None,
               board: DataFrame | None = None) -> DataFrame:
    """Each series' winner refitted on the whole series; ``board`` as in :func:`top_models`."""
    rows = stored_specs(spark, root)
    board = board if board is not None else grid_search(spark, root)
    return write_and_read(spark, M.refit_best(log_panel(spark, root), board, rows), "chosen_models", out_dir)


def compare_models(spark: SparkSession, root: str, models=COMPARED, out_dir: str | None = None) -> DataFrame:
    """Scores of several models per series on its last 11 months; the predictions side by side are stored too."""
    rows = stored_specs(spark, root)
    named = {label: model_row(rows, order=order) for label, order in models.items()}
    predictions = write_and_read(spark, M.compared_predictions(log_panel(spark, root), named), "model_predictions")
    scores, wide = M.compare_models(predictions, named)
    wide.write.mode("errorifexists").parquet(out_dir or shared_dir(spark, "compared_predictions"))
    return scores.select(*K, "model", "spec_id", "mae", "n_scored", "best")


def select_differencing(spark: SparkSession, root: str, s: int = 12) -> DataFrame:
    """Seasonal (OCSB) and ordinary (repeated trend ADF) differencing orders per log series."""
    return M.select_differencing(log_panel(spark, root), s)


def auto_arima(spark: SparkSession, root: str, s: int = 12) -> DataFrame:
    """Stepwise order search by AIC per series; one row per candidate tried, the winner flagged."""
    return write_and_read(spark, M.auto_arima(log_panel(spark, root), s), "auto_arima_trace")


def exogenous_regression(spark: SparkSession, root: str, names=("producer_prices_union",), spec_id: int | None = None) -> DataFrame:
    """Coefficients of external indicators in a regression with seasonal ARIMA errors, per series."""
    from monthcast.operators.exogenous import join_exogenous

    names = list(names)
    rows = stored_specs(spark, root)
    joined = join_exogenous(log_panel(spark, root), tables.read_indicators(spark, root), names)
    return write_and_read(spark, M.exogenous_regression(joined, model_row(rows, spec_id), names), "exogenous_models")
