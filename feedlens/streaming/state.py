"""Running state per key kept by a user-supplied update function.

The update sees, for one key, the number of rows that arrived in the current
micro-batch and the key's stored value (None the first time) and returns the
new value. Only keys with new rows are visited; the state lives in the
query's checkpoint and survives restarts.

Rows are combined before the state shuffle: each input task turns its rows
into ``(key, rows)`` pairs, so a key holding a large share of a batch sends
one small row per task to the state operator rather than all of its rows.

Spark calls Python once for every group with new rows, which costs far more
than the update itself. So keys are dealt into a fixed number of groups, and
a group's state holds the values of all its keys.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

Update = Callable[[int, "int | None"], int]

# The state step runs in Python workers, which need not have this package
# installed: ship this module's functions by value rather than by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_new_rows(new_rows: int, stored: int | None) -> int:
    """The default update: a running count of rows."""
    return (stored or 0) + new_rows


# Distinct keys a combining task holds before it passes its pairs on; bounds
# the task's memory whatever the number of keys in its input.
COMBINE_KEYS = 100_000


def _collapse(parts: list[pd.Series]) -> pd.DataFrame:
    total = pd.concat(parts).groupby(level=0, dropna=False, sort=False).sum()
    return pd.DataFrame({"key": total.index.to_numpy(dtype=object),
                         "rows": total.to_numpy(dtype="int64")})


def _combine(batches):
    """Rows per key within one task, from Arrow batches of the key column."""
    parts, held = [], 0
    for pdf in batches:
        part = pdf.groupby("key", dropna=False, sort=False).size()
        parts.append(part)
        held += len(part)
        if held >= COMBINE_KEYS:
            yield _collapse(parts)
            parts, held = [], 0
    if parts:
        yield _collapse(parts)


# Groups that share the keys. A query keeps this number in its checkpoint, as its state
# is stored by group.
GROUPS = 8_192


def _stepper(update: Update):
    def step(_, batches, state):
        new_rows: dict[str | None, int] = {}
        for batch in batches:
            for key, rows in zip(batch["key"], batch["rows"].tolist()):
                new_rows[key] = new_rows.get(key, 0) + rows
        values = dict(zip(*state.get)) if state.exists else {}
        for key, rows in new_rows.items():
            values[key] = int(update(rows, values.get(key)))
        state.update((list(values), list(values.values())))
        yield pd.DataFrame({"key": pd.Series(list(new_rows), dtype=object), "n": [values[key] for key in new_rows]})
    return step


def keyed_state(stream: DataFrame, key_col: str, update: Update = add_new_rows) -> DataFrame:
    """``(key, n)`` rows for every key that received rows in a batch (update mode)."""
    keys = stream.select(F.col(key_col).cast("string").alias("key"))
    combined = keys.mapInPandas(_combine, "key string, rows long")
    dealt = combined.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(GROUPS)))
    return dealt.groupBy("group").applyInPandasWithState(
        _stepper(update), "key string, n long", "keys array<string>, ns array<long>", "update",
        GroupStateTimeout.NoTimeout)
