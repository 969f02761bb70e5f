"""Hand whole series to a function in batches, for fits that share work across series.

The frame is hash-partitioned on the series key into an explicit number of
tasks and sorted by key and time within each partition.  ``mapInPandas`` then
streams Arrow batches; a series cut by a batch boundary is carried over and
completed in the next batch, so every call sees whole series while memory
stays bounded by one Arrow batch (``spark.sql.execution.arrow.maxRecordsPerBatch``
rows) plus one series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _joined(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Successive batches put together until they have ``least`` rows."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        held.append(pdf)
        if sum(map(len, held)) >= least:
            yield pd.concat(held, ignore_index=True) if len(held) > 1 else pdf
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def series_batches(df: DataFrame, keys, schema: str, per_batch: Callable[[pd.DataFrame], pd.DataFrame],
                   n_partitions: int, order: str = "ds", least: int = 1) -> DataFrame:
    """``per_batch`` applied to whole series, sorted; ``least`` asks for batches of about that many rows."""
    keys = list(keys)
    staged = df.repartition(n_partitions, *keys).sortWithinPartitions(*keys, order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in _joined(batches, least):
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            tail = np.ones(len(pdf), dtype=bool)
            for k in keys:
                tail &= pdf[k].to_numpy() == pdf[k].iloc[-1]
            carry = pdf[tail]
            body = pdf[~tail]
            if len(body):
                yield per_batch(body)
        if carry is not None and len(carry):
            yield per_batch(carry)

    return staged.mapInPandas(run, schema)


def series_bounds(pdf: pd.DataFrame, keys) -> np.ndarray:
    """Where the series of a sorted batch begin, and its length; nulls in a key are equal."""
    columns = [pdf[k].to_numpy() for k in keys]
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.array([0, *(np.flatnonzero(changes) + 1), len(pdf)])


def split_series(pdf: pd.DataFrame, keys):
    """(key values, rows) for each series of a batch of :func:`series_batches`, which is sorted by key and time.

    Rows with a null in the key belong to no series.
    """
    columns = [pdf[k].to_numpy() for k in keys]
    named = ~np.any([pd.isna(column) for column in columns], axis=0)
    bounds = series_bounds(pdf, keys)
    for start, stop in zip(bounds, bounds[1:]):
        if start < stop and named[start]:
            yield {k: column[start] for k, column in zip(keys, columns)}, pdf.iloc[start:stop]


def months_after(last, steps: int) -> list:
    """The ``steps`` month starts that follow the month ``last``."""
    return (np.datetime64(last, "M") + np.arange(1, steps + 1)).astype("datetime64[D]").tolist()


def repeated(heads: list[dict], counts, keys) -> pd.DataFrame:
    """The key values of each series in as many rows as it has results."""
    counts = np.array(counts, dtype=int)
    return pd.DataFrame({k: np.repeat(np.array([head[k] for head in heads], dtype=object), counts) for k in keys})


def as_table(rows: list[dict], schema: str) -> pd.DataFrame:
    """Rows with the columns of ``schema``; a column that a row lacks is null there, whatever its type."""
    names = [part.split()[0] for part in schema.split(", ")]
    return pd.DataFrame({name: pd.Series([row.get(name) for row in rows], dtype=object) for name in names})
