"""Seasonal ARIMA jobs over a panel: fits, diagnostics, predictions, backtests and search.

Every job groups the log-price panel by series key and fits inside one pandas
call per series with the NumPy solver in :mod:`monthcast.functions.sarima`.
Candidate specifications come from the fixed-size model table and travel to the
tasks as configuration, so a series is shuffled once however many candidates
it is fitted with.  Before fitting, the panel is repartitioned by key into an
explicit number of partitions: fits are small in bytes but heavy in CPU, and a
byte-based coalesce would otherwise leave cores idle.

A failed or too-short fit is reported in a ``status`` column and never fails
the job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS
from monthcast.functions import sarima as S
from monthcast.functions.distributions import Z95, norm_sf
from monthcast.functions.sarima import MAXITER, STARTS, fit_all
from monthcast.operators.batching import as_table, repeated, series_batches, series_bounds, split_series

K = SERIES_KEYS
#: Searches of each likelihood in the grid search, which fits every candidate to every series.
GRID_STARTS = 4
KEY_SCHEMA = "country string, market string, product string, unit string"


def fit_partitions(spark: SparkSession) -> int:
    """Number of tasks for model fitting: a few per core unless configured."""
    conf = spark.conf.get("spark.monthcast.fitPartitions", None)
    if conf:
        return int(conf)
    return max(8, 3 * spark.sparkContext.defaultParallelism)


def spec_rows(specs: DataFrame) -> list[dict]:
    """The model specification table as plain rows (a fixed, small configuration table)."""
    rows = [r.asDict() for r in specs.orderBy("spec_id").collect()]
    return rows


def to_spec(row: dict) -> S.Spec:
    return S.spec_from_row(row["p"], row["d"], row["q"], row["sp"], row["sd"], row["sq"], row["s"], row["trend"])


def find_spec_id(rows: list[dict], order, seasonal, trend=None) -> int:
    """Smallest spec_id with the given orders; trend null and 'n' are the same."""
    norm = (lambda t: "c" if t == "c" else "n")
    for r in rows:
        if (r["p"], r["d"], r["q"]) == tuple(order) and (r["sp"], r["sd"], r["sq"], r["s"]) == tuple(seasonal):
            if norm(r["trend"]) == norm(trend):
                return int(r["spec_id"])
    raise KeyError(f"no model specification with order {order} x {seasonal} and trend {trend}")


def _series(pdf: pd.DataFrame, value: str = "y"):
    pdf = pdf.sort_values("ds")
    return pdf, pdf[value].to_numpy(dtype=float)


def _head(pdf: pd.DataFrame) -> dict:
    return {k: pdf[k].iloc[0] for k in K}


def _prepared(logs: DataFrame, spark: SparkSession, cols=("ds", "y")) -> DataFrame:
    return logs.select(*K, *cols).repartition(fit_partitions(spark), *K)


MODEL_SCHEMA = (
    f"{KEY_SCHEMA}, spec_id bigint, params array<double>, loglik double, aic double, bic double, "
    "hqic double, nobs int, status string"
)


def _model_row(head, spec_id, f: S.Fit) -> dict:
    ok = f.status == "ok"
    return {
        **head,
        "spec_id": int(spec_id),
        "params": [float(v) for v in f.params] if ok else None,
        "loglik": f.loglik if ok else None,
        "aic": f.aic() if ok else None,
        "bic": f.bic() if ok else None,
        "hqic": f.hqic() if ok else None,
        "nobs": int(f.nobs),
        "status": f.status,
    }


def safe_predictions(wanted: list) -> list:
    """Mean and standard error of the next h values for each (series, fit, h); None, None without a sound model."""
    found: list = [(None, None)] * len(wanted)
    alike: dict[tuple, list] = {}
    for i, (_, f, h) in enumerate(wanted):
        if f.status == "ok" and h > 0:
            alike.setdefault((f.spec, h), []).append(i)
    for (spec, h), same in alike.items():
        means, covariances = S.predict_all([wanted[i][0] for i in same], spec, np.array([wanted[i][1].params for i in same]), h)
        errors = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
        for i, mean, se in zip(same, means, errors):
            if np.all(np.isfinite(mean)) and np.all(np.isfinite(se)):
                found[i] = mean, se
    return found


def safe_predict(y: np.ndarray, f: S.Fit, h: int):
    return safe_predictions([(y, f, h)])[0]


MODEL_COLUMNS = [c.strip().split(" ")[0] for c in MODEL_SCHEMA.split(",")]


def sarima_fit(logs: DataFrame, spec_row: dict, maxiter: int = MAXITER) -> DataFrame:
    """One model row per series: parameters, fit statistics and status."""
    spark = logs.sparkSession
    spec = to_spec(spec_row)
    spec_id = spec_row["spec_id"]

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        series = list(split_series(pdf, K))
        fits = fit_all([(rows["y"].to_numpy(dtype=float), spec) for _, rows in series], maxiter)
        return pd.DataFrame([_model_row(head, spec_id, f) for (head, _), f in zip(series, fits)], columns=MODEL_COLUMNS)

    return series_batches(logs.select(*K, "ds", "y"), K, MODEL_SCHEMA, per_batch, fit_partitions(spark))


def with_models(logs: DataFrame, models: DataFrame, spec: S.Spec, run, schema: str) -> DataFrame:
    """Apply ``run`` to batches of series that have a sound model of the specification.

    It takes a list of (key values, log prices, months, parameters) and returns rows, or a table.
    """
    names = [f"_p{i}" for i in range(spec.k_params)]  # plain numbers pass to and from the tasks much faster than arrays
    ok = models.where(F.col("status") == "ok").select(*K, *[F.col("params")[i].alias(name) for i, name in enumerate(names)])

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        bounds = series_bounds(pdf, K)
        heads = pdf[K].iloc[bounds[:-1]].to_dict("records")
        params = pdf[names].to_numpy(dtype=float)[bounds[:-1]]
        y, ds = pdf["y"].to_numpy(dtype=float), pdf["ds"].to_numpy()
        found = run([(head, y[i:j], ds[i:j], each) for head, i, j, each in zip(heads, bounds, bounds[1:], params)])
        return found if isinstance(found, pd.DataFrame) else as_table(found, schema)

    return series_batches(logs.select(*K, "ds", "y").join(ok, list(K)), K, schema, per_batch, fit_partitions(logs.sparkSession))


def sarima_summary(logs: DataFrame, models: DataFrame, spec_row: dict) -> DataFrame:
    """Coefficient table per fitted model with outer-product-of-gradients standard errors."""
    spec = to_spec(spec_row)
    names = spec.names()
    schema = (
        f"{KEY_SCHEMA}, name string, coef double, std_err double, z double, p_value double, "
        "lower double, upper double"
    )

    def run(series: list) -> list[dict]:
        rows = []
        errors = S.standard_errors([y for _, y, _, _ in series], spec, np.array([params for *_, params in series])) if series else []
        for (head, _, _, params), se in zip(series, errors):
            for name, c, e in zip(names, params, se):
                row = {**head, "name": name, "coef": float(c)}
                if np.isfinite(e) and e > 0:
                    z = float(c / e)
                    row |= {"std_err": float(e), "z": z, "p_value": float(2.0 * norm_sf(abs(z))),
                            "lower": float(c - Z95 * e), "upper": float(c + Z95 * e)}
                rows.append(row)
        return rows

    return with_models(logs, models, spec, run, schema)


def standardized_residuals(logs: DataFrame, models: DataFrame, spec_row: dict) -> DataFrame:
    """One-step-ahead errors divided by their predicted standard deviation, per month."""
    spec = to_spec(spec_row)
    schema = f"{KEY_SCHEMA}, ds date, resid double"

    def run(series: list) -> pd.DataFrame | list:
        if not series:
            return []
        found = S.standardized_residuals([y for _, y, _, _ in series], spec, np.array([params for *_, params in series]))
        return repeated([head for head, *_ in series], [len(errors) for errors in found], K).assign(
            ds=np.concatenate([ds[spec.burn :] for _, _, ds, _ in series]), resid=np.concatenate(found)
        )

    return with_models(logs, models, spec, run, schema)


def sarima_predict(logs: DataFrame, models: DataFrame, spec_row: dict, h: int = 12) -> DataFrame:
    """Mean prediction and its standard error for the next h months of each series."""
    spec = to_spec(spec_row)
    schema = f"{KEY_SCHEMA}, ds date, step int, yhat double, se double"

    def run(series: list) -> pd.DataFrame | list:
        if not series:
            return []
        means, covariances = S.predict_all([y for _, y, _, _ in series], spec, np.array([params for *_, params in series]), h)
        errors = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
        sound = np.flatnonzero(np.all(np.isfinite(errors), axis=1))
        last = np.array([series[i][2][-1] for i in sound], dtype="datetime64[M]")
        return repeated([series[i][0] for i in sound], [h] * len(sound), K).assign(
            ds=(last[:, None] + np.arange(1, h + 1)).ravel().astype("datetime64[D]").astype(object),
            step=np.tile(np.arange(1, h + 1), len(sound)), yhat=means[sound].ravel(), se=errors[sound].ravel(),
        )

    return with_models(logs, models, spec, run, schema)


def prediction_interval(predictions: DataFrame, level: float = 0.95) -> DataFrame:
    """Gaussian interval around each prediction, in log and in price units."""
    from monthcast.functions.distributions import norm_ppf

    z = float(norm_ppf((1.0 + level) / 2.0))
    lower = F.col("yhat") - F.lit(z) * F.col("se")
    upper = F.col("yhat") + F.lit(z) * F.col("se")
    return predictions.select(
        *K, "ds", "step", "yhat", lower.alias("lower"), upper.alias("upper"),
        F.exp(lower).alias("price_lower"), F.exp("yhat").alias("price_mid"), F.exp(upper).alias("price_upper"),
    )


PROJECTION_SCHEMA = (
    f"{KEY_SCHEMA}, kind string, ds date, step int, actual double, yhat double, se double, "
    "n int, n_train int, params array<double>, loglik double, status string"
)


def holdout_projection(logs: DataFrame, spec_row: dict, train_fraction: float = 0.9, min_months: int = 27,
                       maxiter: int = MAXITER) -> DataFrame:
    """Fit on the first floor(f n) months and predict the rest, per series.

    Returns model rows (kind 'model', one per series with its status) and
    prediction rows (kind 'prediction') in one table, so each series is fitted once.
    """
    spark = logs.sparkSession
    spec = to_spec(spec_row)
    cols = [c.strip().split(" ")[0] for c in PROJECTION_SCHEMA.split(",")]

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, todo = [], []
        for head, part in split_series(pdf, K):
            y = part["y"].to_numpy(dtype=float)
            n = len(y)
            k = int(math.floor(n * float(train_fraction)))
            model = {**{c: None for c in cols}, **head, "kind": "model", "n": n, "n_train": k}
            if n < min_months:
                rows.append({**model, "status": "too_short"})
            else:
                todo.append((model, y, k, part["ds"].to_numpy()))
        fits = fit_all([(y[:k], spec) for _, y, k, _ in todo], maxiter)
        predicted = safe_predictions([(y[:k], f, len(y) - k) for (_, y, k, _), f in zip(todo, fits)])
        for (model, y, k, ds), f, (mean, se) in zip(todo, fits, predicted):
            if mean is None:
                rows.append({**model, "status": f.status if f.status != "ok" else "failed"})
                continue
            rows.append({**model, "params": [float(v) for v in f.params], "loglik": f.loglik, "status": "ok"})
            for i in range(len(y) - k):
                rows.append({**model, "kind": "prediction", "ds": ds[k + i], "step": i + 1, "actual": float(y[k + i]),
                             "yhat": float(mean[i]), "se": float(se[i]), "status": "ok"})
        return pd.DataFrame(rows, columns=cols)

    return series_batches(logs.select(*K, "ds", "y"), K, PROJECTION_SCHEMA, per_batch, fit_partitions(spark))


def projection_months(projection: DataFrame) -> DataFrame:
    return projection.where(F.col("kind") == "prediction").select(
        *K, "ds", "step", "actual", "yhat", "se",
        (F.col("yhat") - F.lit(Z95) * F.col("se")).alias("lower"),
        (F.col("yhat") + F.lit(Z95) * F.col("se")).alias("upper"),
    )


def projection_models(projection: DataFrame) -> DataFrame:
    return projection.where(F.col("kind") == "model").select(*K, "n", "n_train", "params", "loglik", "status")


def _fold_origins(n: int, n0: int, steps: int):
    return list(range(n0, n, steps)) if n > n0 else []


def _fold_problems(y: np.ndarray, specs: list, n0: int, steps: int, fixed: bool):
    """(fold, train slice, test positions, spec index) for every fold and model of one series."""
    out = []
    for i, o in enumerate(_fold_origins(len(y), n0, steps)):
        start = o - n0 if fixed else 0
        for j in range(len(specs)):
            out.append((i, y[start:o], range(o, min(o + steps, len(y))), j))
    return out


def backtest_batch(series: list, specs: list, n0_of, steps: int, fixed: bool, maxiter: int, starts: int = STARTS):
    """Fit every fold of every series and model of a batch together.

    ``series`` holds (head, y, ds); ``n0_of(n)`` gives the initial size.
    Yields (head, y, ds, fold, test positions, spec index, predictions or None).
    """
    jobs = []
    for head, y, ds in series:
        n0 = n0_of(len(y))
        if n0 is None or n0 < 1:
            continue
        for fold, train, idx, j in _fold_problems(y, specs, n0, steps, fixed):
            jobs.append((head, y, ds, fold, train, idx, j))
    fits = fit_all([(train, specs[j]) for _, _, _, _, train, _, j in jobs], maxiter, starts)
    predicted = safe_predictions([(train, f, len(idx)) for (_, _, _, _, train, idx, _), f in zip(jobs, fits)])
    for (head, y, ds, fold, _, idx, j), (pred, _) in zip(jobs, predicted):
        yield head, y, ds, fold, idx, j, pred


def _batch_series(pdf: pd.DataFrame):
    return [(head, rows["y"].to_numpy(dtype=float), rows["ds"].to_numpy()) for head, rows in split_series(pdf, K)]


def backtest(logs: DataFrame, spec_row: dict, n0=None, steps: int = 12, fixed_train: bool = True,
             maxiter: int = MAXITER, n0_from_end: int | None = None) -> DataFrame:
    """Refit on each fold's training window and predict its test months.

    ``n0`` is a fixed initial size; ``n0_from_end`` sets it per series to
    n - n0_from_end instead.
    """
    spark = logs.sparkSession
    spec = to_spec(spec_row)
    schema = f"{KEY_SCHEMA}, fold int, ds date, y double, yhat double"
    cols = [*K, "fold", "ds", "y", "yhat"]
    n0_of = (lambda n: n0) if n0_from_end is None else (lambda n: n - n0_from_end)

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for head, y, ds, fold, idx, _, pred in backtest_batch(_batch_series(pdf), [spec], n0_of, steps,
                                                               fixed_train, maxiter):
            for j, t in enumerate(idx):
                rows.append({**head, "fold": fold, "ds": ds[t], "y": float(y[t]),
                             "yhat": None if pred is None else float(pred[j])})
        return pd.DataFrame(rows, columns=cols)

    return series_batches(logs.select(*K, "ds", "y"), K, schema, per_batch, fit_partitions(spark))


def mae(backtested: DataFrame, steps: int) -> DataFrame:
    """Mean absolute error of backtest predictions per series, pooled over folds (log units)."""
    scored = F.when(F.col("yhat").isNotNull(), F.abs(F.col("y") - F.col("yhat")))
    return backtested.groupBy(*K).agg(
        F.avg(scored).alias("mae"), F.count(scored).cast("int").alias("n_scored")
    ).select(*K, "mae", "n_scored", F.lit(steps).cast("int").alias("horizon"), F.lit("log").alias("scale"))


def distinct_candidates(rows: list[dict]) -> dict[int, int]:
    """Map each spec_id to the smallest spec_id of the same model (trend null == 'n')."""
    first: dict[tuple, int] = {}
    same = {}
    for r in sorted(rows, key=lambda r: r["spec_id"]):
        key = (r["p"], r["d"], r["q"], r["sp"], r["sd"], r["sq"], r["s"], "c" if r["trend"] == "c" else "n")
        first.setdefault(key, int(r["spec_id"]))
        same[int(r["spec_id"])] = first[key]
    return same


def grid_search(logs: DataFrame, rows: list[dict], n0_from_end: int = 12, steps: int = 12, maxiter: int = MAXITER,
                n0: int | None = None) -> DataFrame:
    """Backtest every candidate per series (expanding window) and rank by MAE.

    Each distinct model is fitted once per fold; duplicates (trend null vs 'n')
    reuse its score.  The rank rounds MAE to 6 decimals and breaks ties on
    spec_id, with failed candidates (null MAE) last.
    """
    spark = logs.sparkSession
    same = distinct_candidates(rows)
    distinct = sorted(set(same.values()))
    specs = {int(r["spec_id"]): to_spec(r) for r in rows}
    models = [specs[sid] for sid in distinct]
    schema = f"{KEY_SCHEMA}, spec_id bigint, mae double, n_scored int"
    cols = [*K, "spec_id", "mae", "n_scored"]
    n0_of = (lambda n: n0) if n0 is not None else (lambda n: n - n0_from_end)

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        def eligible(n: int) -> bool:
            start = n0_of(n)
            return start is not None and 1 <= start < n

        series = [s for s in _batch_series(pdf) if eligible(len(s[1]))]
        errs = {}
        for head, y, _, _, idx, j, pred in backtest_batch(series, models, n0_of, steps, False, maxiter, GRID_STARTS):
            key = (tuple(head.values()), distinct[j])
            e, failed = errs.get(key, ([], False))
            if pred is None or not np.all(np.isfinite(pred)):
                failed = True
            else:
                e = e + list(np.abs(y[list(idx)] - pred))
            errs[key] = (e, failed)
        out = []
        for head, _, _ in series:
            hk = tuple(head.values())
            for sid in sorted(same):
                e, failed = errs.get((hk, same[sid]), ([], True))
                out.append({**head, "spec_id": sid, "mae": None if failed or not e else float(np.mean(e)),
                            "n_scored": len(e)})
        return pd.DataFrame(out, columns=cols)

    board = series_batches(logs.select(*K, "ds", "y"), K, schema, per_batch, fit_partitions(spark))
    return rank_candidates(board)


def rank_candidates(board: DataFrame) -> DataFrame:
    rounded = F.floor(F.col("mae") * 1e6 + 0.5) / 1e6
    w = Window.partitionBy(*K).orderBy(rounded.asc_nulls_last(), F.col("spec_id").asc())
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def top_models(board: DataFrame, k: int = 5) -> DataFrame:
    """The k best candidates of each series from the leaderboard."""
    return board.where(F.col("rank") <= k).select(*K, "rank", "spec_id", "mae", "n_scored")


def refit_best(logs: DataFrame, board: DataFrame, rows: list[dict], maxiter: int = MAXITER) -> DataFrame:
    """Refit each series' winner (rank 1 among non-null MAE) on the whole series."""
    specs = {int(r["spec_id"]): to_spec(r) for r in rows}
    winners = board.where(F.col("mae").isNotNull()).withColumn(
        "_r", F.row_number().over(
            Window.partitionBy(*K).orderBy((F.floor(F.col("mae") * 1e6 + 0.5) / 1e6).asc(), F.col("spec_id").asc())
        )
    ).where(F.col("_r") == 1).select(*K, "spec_id", "mae")
    schema = (
        f"{KEY_SCHEMA}, spec_id bigint, mae double, params array<double>, loglik double, aic double, "
        "nobs int, status string"
    )
    spark = logs.sparkSession

    def run(series: pd.DataFrame, win: pd.DataFrame) -> pd.DataFrame:
        cols = [*K, "spec_id", "mae", "params", "loglik", "aic", "nobs", "status"]
        if series.empty or win.empty:
            return pd.DataFrame(columns=cols)
        series, y = _series(series)
        sid = int(win["spec_id"].iloc[0])
        f = fit_all([(y, specs[sid])], maxiter)[0]
        row = _model_row(_head(series), sid, f)
        row["mae"] = float(win["mae"].iloc[0])
        return pd.DataFrame([{c: row[c] for c in cols}])

    left = _prepared(logs, spark)
    right = winners.repartition(fit_partitions(spark), *K)
    return left.groupBy(*K).cogroup(right.groupBy(*K)).applyInPandas(run, schema)


def compared_predictions(logs: DataFrame, models: dict[str, dict], steps: int = 12, holdout: int = 11) -> DataFrame:
    """Every series' last ``holdout`` months beside the predictions of several models, from the months before.

    A row for each model and month; a series too short to be split has one row for
    each model, without a month.
    """
    schema = f"{KEY_SCHEMA}, model string, ds date, y double, yhat double"
    labels, specs = list(models), [to_spec(row) for row in models.values()]

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        series = _batch_series(pdf)
        rows = [{**head, "model": label} for head, y, _ in series if len(y) <= holdout for label in labels]
        for head, y, ds, _, idx, j, pred in backtest_batch(series, specs, lambda n: n - holdout, steps, True, MAXITER):
            rows += [
                {**head, "model": labels[j], "ds": ds[t], "y": float(y[t]), "yhat": None if pred is None else float(pred[i])}
                for i, t in enumerate(idx)
            ]
        return as_table(rows, schema)

    return series_batches(logs.select(*K, "ds", "y"), K, schema, per_batch, fit_partitions(logs.sparkSession))


def compare_models(predictions: DataFrame, models: dict[str, dict]) -> tuple[DataFrame, DataFrame]:
    """Scores per series and model, and the predictions side by side, from :func:`compared_predictions`."""
    err = F.abs(F.col("y") - F.col("yhat"))
    scores = predictions.groupBy(*K, "model").agg(F.avg(err).alias("mae"), F.count(err).cast("int").alias("n_scored"))
    rounded = F.floor(F.col("mae") * 1e6 + 0.5) / 1e6
    w = Window.partitionBy(*K).orderBy(rounded.asc_nulls_last(), F.col("model").asc())
    spec_id = F.coalesce(*[F.when(F.col("model") == label, F.lit(row["spec_id"]).cast("long")) for label, row in models.items()])
    scores = scores.withColumn("best", (F.row_number().over(w) == 1) & F.col("mae").isNotNull()).withColumn("spec_id", spec_id)
    side = [F.max(F.when(F.col("model") == label, F.col("yhat"))).alias(label) for label in models]
    return scores, predictions.where("ds is not null").groupBy(*K, "ds").agg(F.max("y").alias("y"), *side)


def select_differencing(logs: DataFrame, s: int = 12) -> DataFrame:
    """Per series: seasonal differencing D (OCSB test) and ordinary differencing d (trend ADF)."""
    from monthcast.functions.selection import choose_differencing

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bounds = series_bounds(pdf, K)
        values = pdf["y"].to_numpy(dtype=float)
        series = [values[i:j] for i, j in zip(bounds, bounds[1:])]
        sound = [i for i, y in enumerate(series) if np.all(np.isfinite(y))]
        found = dict(zip(sound, choose_differencing([series[i] for i in sound], s)))
        heads = {k: pdf[k].to_numpy()[bounds[:-1]] for k in K}
        D, d = (pd.Series([found.get(i, (None, None))[j] for i in range(len(series))], dtype=object) for j in (0, 1))
        return pd.DataFrame({**heads, "n": np.diff(bounds), "sd": D, "d": d})

    return series_batches(logs.select(*K, "ds", "y"), K, f"{KEY_SCHEMA}, n int, sd int, d int", run, fit_partitions(logs.sparkSession))


TRACE_SCHEMA = (
    f"{KEY_SCHEMA}, step int, p int, d int, q int, sp int, sd int, sq int, s int, trend string, "
    "aic double, status string, chosen boolean"
)


def trace_rows(head: dict, found, s: int = 12) -> list[dict]:
    """One row for each candidate that an order search tried, in order; one marked row if nothing could be tried."""
    if not found.tried:
        return [{**dict.fromkeys(c.split()[0] for c in TRACE_SCHEMA.split(", ")), **head, "step": 0, "status": "too_short", "chosen": False}]
    return [
        {**head, "step": i, "p": spec.p, "d": spec.d, "q": spec.q, "sp": spec.P, "sd": spec.D, "sq": spec.Q, "s": s,
         "trend": "c" if spec.trend else "n", "aic": fit.aic(), "status": fit.status, "chosen": fit is found.best}
        for i, (spec, fit) in enumerate(found.tried.items(), 1)
    ]


def auto_arima(logs: DataFrame, s: int = 12) -> DataFrame:
    """Stepwise seasonal ARIMA search by AIC per series, keeping the trace of candidates tried."""
    from monthcast.functions.selection import search_orders

    columns = [c.split()[0] for c in TRACE_SCHEMA.split(", ")]

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        series = _batch_series(pdf)
        rows = [row for (head, _, _), found in zip(series, search_orders([y for _, y, _ in series], s)) for row in trace_rows(head, found, s)]
        return pd.DataFrame(rows, columns=columns)

    return series_batches(logs.select(*K, "ds", "y"), K, TRACE_SCHEMA, per_batch, fit_partitions(logs.sparkSession))


def exogenous_regression(joined: DataFrame, spec_row: dict, names: list[str], maxiter: int = MAXITER) -> DataFrame:
    """y = b'x + u with u a seasonal ARIMA, by exact likelihood; a row per series and regressor."""
    spec = to_spec(spec_row)
    schema = f"{KEY_SCHEMA}, regressor string, beta double, std_err double, status string"
    names = list(names)

    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        bounds = series_bounds(pdf, K)
        heads = pdf[K].iloc[bounds[:-1]].to_dict("records")
        y, X = pdf["y"].to_numpy(dtype=float), pdf[names].to_numpy(dtype=float)
        months = pdf["ds"].to_numpy().astype("datetime64[M]").astype(int)
        known = ~(np.isnan(y) | np.isnan(X).any(axis=1))
        status, problems = ["too_short"] * len(heads), {}
        for i, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            at = start + np.flatnonzero(known[start:stop])
            if np.any(np.diff(months[at]) != 1):
                status[i] = "gaps"
            elif len(at):
                problems[i] = (y[at], spec, X[at])
        fits = dict(zip(problems, fit_all(list(problems.values()), maxiter)))
        equal: dict[int, list] = {}
        for i, f in fits.items():
            status[i] = f.status
            if f.status == "ok":
                equal.setdefault(len(problems[i][0]), []).append(i)
        errors = {}
        for same in equal.values():
            params, regressors = np.array([fits[i].params for i in same]), np.array([problems[i][2] for i in same])
            errors.update(zip(same, S.standard_errors([problems[i][0] for i in same], spec, params, regressors)))
        rows = []
        for i, head in enumerate(heads):
            for j, name in enumerate(names, -1 - len(names)):  # the coefficients stand before the variance
                row = {**head, "regressor": name, "status": status[i]}
                if i in errors:
                    row |= {"beta": float(fits[i].params[j]), "std_err": float(errors[i][j]) if np.isfinite(errors[i][j]) else None}
                rows.append(row)
        return as_table(rows, schema)

    return series_batches(joined.select(*K, "ds", "y", *names), K, schema, per_batch, fit_partitions(joined.sparkSession))
