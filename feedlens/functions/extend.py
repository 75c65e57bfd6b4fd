"""Hooks for users' own logic, in order of preference.

* ``scalar``: a function from Columns to a Column runs as built-in expressions;
  a function over pandas Series becomes an Arrow-batched pandas UDF.
* ``flat_map``: one row to many, through ``mapInPandas`` on whole batches.
* ``reduce_by_key``: an associative reducer, folded within each partition first
  and then once per key after the shuffle, so a hot key costs one partial value
  per partition, never all its rows in one task.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These helpers run in Python workers, which need not have this package
# installed: ship the module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys a partial fold holds before it passes its values on.
PARTIAL_KEYS = 100_000


def scalar(fn: Callable, return_type: str | None = None) -> Callable[..., Column]:
    """Wrap a user function for use in ``select``/``where``.

    Without ``return_type`` ``fn`` must build a Column from Columns (it stays in
    generated JVM code). With it, ``fn`` maps pandas Series to a Series and runs
    as a vectorized pandas UDF.
    """
    if return_type is None:
        return fn
    return F.pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
             ) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; it may return any number of rows."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, key: str | None, value: str,
                  fn: Callable, value_type: str) -> DataFrame:
    """Fold ``value`` with the associative ``fn`` per ``key`` (or over all rows when
    ``key`` is None): ``(key, value)`` rows, or one ``value`` row."""
    k = key or "_all"
    src = df.select((F.col(key) if key else F.lit(0)).alias(k), F.col(value))
    schema = f"`{k}` {'int' if key is None else dict(src.dtypes)[k]}, `{value}` {value_type}"

    def fold(series):
        return functools.reduce(fn, series.tolist())

    def per_key(pdf):
        return pdf.groupby(k, sort=False, dropna=False)[value].agg(fold).reset_index()

    def partial(batches):
        # Fold batch by batch, keeping one partial value per key; pass the
        # partials on whenever PARTIAL_KEYS keys are held, so memory stays
        # bounded whatever the partition holds.
        held = None
        for pdf in batches:
            if not len(pdf):
                continue
            part = per_key(pdf)
            held = part if held is None else per_key(pd.concat([held, part], ignore_index=True))
            if len(held) >= PARTIAL_KEYS:
                yield held
                held = None
        if held is not None:
            yield held

    def final(pdf):
        return pd.DataFrame({k: [pdf[k].iloc[0]], value: [fold(pdf[value])]})

    folded = (src.mapInPandas(partial, schema)
              .groupBy(k).applyInPandas(final, schema))
    return folded.select(value) if key is None else folded
