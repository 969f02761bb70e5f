"""Choice of the futures symbol that would have hedged each price series best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast import SERIES_KEYS
from monthcast.operators.batching import series_batches, series_bounds
from monthcast.operators.sarima_models import KEY_SCHEMA, fit_partitions
from monthcast.session import shared_dir

K = SERIES_KEYS
#: Months that test a hedge, and fewest shared months that can choose one.
TEST_MONTHS, FEWEST_SHARED = 12, 24
#: Return rows of the series that are compared with a block of symbols at once.
SERIES_ROWS = 60_000
#: A variance below this share of the mean square is taken from the months themselves, as sums would lose digits.
SMALL = 1e-4
#: Pairs whose months are read one by one at once.
PAIRS = 10_000
HEDGE_SCHEMA = f"{KEY_SCHEMA}, order double, symbol string, n_shared int, ratio double, fit double, n_test int, reduction double"


def _table(owners: np.ndarray, days: np.ndarray, values: np.ndarray) -> dict:
    """A row of values for each owner over all days that occur, NaN where it has none."""
    calendar, at = np.unique(days.astype(np.int64), return_inverse=True)
    table = np.full((int(owners[-1]) + 1, len(calendar)), np.nan)
    table[owners, at] = values
    return {"days": calendar.tobytes(), "table": table.tobytes()}


def _read(days: bytes, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    days = np.frombuffer(days, dtype=np.int64)
    return days, np.frombuffer(table).reshape(-1, len(days))


def _series_block(pdf: pd.DataFrame) -> pd.DataFrame:
    bounds = series_bounds(pdf, K)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    names = {k: pdf[k].to_numpy()[bounds[:-1]] for k in K}
    return pd.DataFrame([{**names, **_table(owners, pdf["day"].to_numpy(), pdf["dy"].to_numpy(dtype=float))}])


def _symbol_block(pdf: pd.DataFrame) -> pd.DataFrame:
    symbols, owners = np.unique(pdf["symbol"].to_numpy(dtype=object), return_inverse=True)
    order = np.argsort(owners, kind="stable")
    found = _table(owners[order], pdf["day"].to_numpy()[order], pdf["ret"].to_numpy(dtype=float)[order])
    return pd.DataFrame([{"symbols": symbols, "symbol_days": found["days"], "symbol_table": found["table"]}])


def _moments(dy: np.ndarray, ret: np.ndarray, used: np.ndarray) -> tuple:
    """Number of used months, covariance, both variances and whether both returns move, for each pair (row).

    Months are added in order, so that the figures of a pair don't depend on the others in its block.
    """
    def total(x):
        return np.cumsum(np.where(used, x, 0.0), axis=1)[:, -1]

    n = used.sum(axis=1)
    with np.errstate(all="ignore"):
        y, x = dy - (total(dy) / n)[:, None], ret - (total(ret) / n)[:, None]
        spans = [np.where(used, v, -np.inf).max(axis=1) > np.where(used, v, np.inf).min(axis=1) for v in (dy, ret)]
        return n, total(y * x) / n, total(y * y) / n, total(x * x) / n, *spans


def _fits(dy: np.ndarray, ret: np.ndarray, choosing: np.ndarray, latest: np.ndarray) -> np.ndarray:
    """Squared correlation of every series with every symbol over the months that choose; -1 if not eligible.

    All pairs at once by products of matrices that are zero where a return is unknown.
    """
    known = ~np.isnan(ret)

    def centred(x, used):
        return np.where(used, x - (np.where(used, x, 0.0).sum(axis=1) / np.maximum(used.sum(axis=1), 1))[:, None], 0.0)

    y, x, a, b = centred(dy, choosing), centred(ret, known), choosing.astype(float), known.astype(float)
    n, y1, x1, y2, x2 = a @ b.T, y @ b.T, a @ x.T, (y * y) @ b.T, a @ (x * x).T
    with np.errstate(all="ignore"):
        vy, vx = y2 - y1 * y1 / n, x2 - x1 * x1 / n
        fits = (y @ x.T - y1 * x1 / n) ** 2 / (vy * vx)
    moves = [np.where(used, v, -np.inf).max(axis=1) > np.where(used, v, np.inf).min(axis=1) for v, used in ((dy, choosing), (ret, known))]
    eligible = (latest.astype(float) @ b.T > 0) & (n >= FEWEST_SHARED) & moves[0][:, None] & moves[1]
    doubtful = np.argwhere(eligible & ~((vy > SMALL * y2) & (vx > SMALL * x2)))
    for start in range(0, len(doubtful), PAIRS):
        i, j = doubtful[start : start + PAIRS].T
        _, cov, vy, vx, dy_moves, ret_moves = _moments(dy[i], ret[j], choosing[i] & known[j])
        with np.errstate(all="ignore"):
            fits[i, j] = np.where(dy_moves & ret_moves, cov * cov / (vy * vx), -1.0)
    return np.where(eligible & np.isfinite(fits), fits, -1.0)


def _best_of(names: dict, dy: tuple, symbols: np.ndarray, ret: tuple) -> pd.DataFrame:
    """The closest symbol of a block for each series of a block; no symbol where none is eligible."""
    (days, dy), (symbol_days, ret) = dy, ret
    there = ~np.isnan(dy)
    back = np.cumsum(there[:, ::-1], axis=1)[:, ::-1]
    _, mine, its = np.intersect1d(days, symbol_days, return_indices=True)
    out = pd.DataFrame({**names, "order": np.nan, "symbol": None, "n_shared": 0, "ratio": np.nan, "fit": np.nan, "n_test": 0, "reduction": np.nan})
    if not len(mine):
        return out
    dy, ret, there, back = dy[:, mine], ret[:, its], there[:, mine], back[:, mine]
    choosing = there & (back > TEST_MONTHS)
    fits = np.round(_fits(dy, ret, choosing, there & (back == TEST_MONTHS + 1)), 9)
    best = fits.argmax(axis=1)  # the first, so the smallest symbol, of equal ones
    rows = np.flatnonzero(fits[np.arange(len(fits)), best] >= 0)
    dy, ret, choosing, tests = dy[rows], ret[best[rows]], choosing[rows], (there & (back <= TEST_MONTHS))[rows]
    known = ~np.isnan(ret)
    n, cov, vy, vx, *_ = _moments(dy, ret, choosing & known)
    n_test, test_cov, test_vy, test_vx, moves, _ = _moments(dy, ret, tests & known)
    with np.errstate(all="ignore"):
        ratio, fit = cov / vx, cov * cov / (vy * vx)
        left = test_vy - 2 * ratio * test_cov + ratio * ratio * test_vx
        reduction = np.where((n_test >= 2) & moves, 1 - left / test_vy, np.nan)
    chosen = {"order": -np.round(fit, 9), "symbol": symbols[best[rows]], "n_shared": n, "ratio": ratio, "fit": fit, "n_test": n_test, "reduction": reduction}
    for name, values in chosen.items():
        column = out[name].to_numpy(copy=True)
        column[rows] = values
        out[name] = column
    return out


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            yield _best_of({k: getattr(row, k) for k in K}, _read(row.days, row.table), row.symbols, _read(row.symbol_days, row.symbol_table))


def choose_hedges(returns: DataFrame, quote_returns: DataFrame, most: int = 250_000) -> DataFrame:
    """The symbol whose monthly returns explain those of a series best, tested on its last 12 returns.

    ``returns`` holds ``K, ds, dy``; ``quote_returns`` holds ``symbol, ds, ret`` and
    should be a stored table, as it is read twice.  Series and symbols (about ``most`` rows
    at once) are packed into blocks, and each pair of blocks is compared by a few products of
    matrices, so that no pair of a series and a symbol ever becomes a row.  A series without an
    eligible symbol (24 shared months, the latest included) has counts of 0 and nulls.
    """
    spark = returns.sparkSession
    known = quote_returns.where("ret is not null")
    blocks = max(1, -(-known.count() // most))
    symbols = known.select("symbol", F.unix_date("ds").alias("day"), "ret").groupBy(F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
    path = shared_dir(spark, "symbol_blocks")
    symbols.applyInPandas(_symbol_block, "symbols array<string>, symbol_days binary, symbol_table binary").write.parquet(path)
    packed = series_batches(
        returns.select(*K, F.unix_date("ds").alias("day"), "dy"), K, f"{KEY_SCHEMA.replace('string', 'array<string>')}, days binary, table binary",
        _series_block, fit_partitions(spark), "day", SERIES_ROWS,
    )
    # A block of series meets all symbols in one task, which reads them one block after another.
    each = packed.crossJoin(spark.read.parquet(path).coalesce(1)).mapInPandas(_compare, HEDGE_SCHEMA)
    names = ["order", "symbol", "n_shared", "ratio", "fit", "n_test", "reduction"]
    best = each.groupBy(*K).agg(F.min(F.when(F.col("symbol").isNotNull(), F.struct(*names))).alias("best"))
    return best.select(
        *K, "best.symbol", F.coalesce("best.n_shared", F.lit(0)).alias("n_shared"), "best.ratio", "best.fit",
        F.coalesce("best.n_test", F.lit(0)).alias("n_test"), "best.reduction",
    )
