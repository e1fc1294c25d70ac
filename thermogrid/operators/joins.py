"""Join helpers: size-checked broadcast and null-safe natural joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.session import materialize

# Largest lookup shipped whole to every task, as stored bytes estimated by the optimizer (for a file scan: the
# bytes of the columns read). Lookups in this domain (grid points, municipal codes, population, thresholds, cell
# weights) hold tens of thousands of rows at national scale, far below it.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
# Largest derived side (rows, counted after it is stored) that is broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def plan_size_bound(df: DataFrame) -> int:
    """The optimizer's size estimate of `df` in bytes, computed from file sizes without running anything.

    For scans, projections, filters and aggregations of stored tables it is an upper bound of the data read; for
    plans it cannot bound (joins of large inputs) it is large, so such sides are never broadcast on it.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when the optimizer bounds the side below `max_bytes`; otherwise leave the join to Spark.

    No job runs for the check. An unhinted join is a shuffled join that adaptive execution may still turn into a
    broadcast once the real size of the side is known at run time.
    """
    return F.broadcast(df) if plan_size_bound(df) <= max_bytes else df


def broadcast_derived(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a small side computed from a larger plan (percentiles, assignments, weights).

    The side is first stored below the shared checkpoint folder, so its upstream plan runs once, and its stored
    rows are counted (at most `max_rows + 1`); it is broadcast only under that bound, else joined by shuffle.
    """
    if plan_size_bound(df) <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    stored = materialize(df)
    n = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if n <= max_rows else stored


def natural_join(left: DataFrame, right: DataFrame, how: str = "left", by: list[str] | None = None,
                 null_safe: bool = True) -> DataFrame:
    """Join on every shared column name (or `by`), with NULL matching NULL when `null_safe`.

    The key columns appear once in the result, taken from the left side (right side for a right join).
    """
    keys = by if by is not None else [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError("no shared columns to join on")
    lk, rk = left.alias("_l"), right.alias("_r")
    conds = [
        (F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) if null_safe else (F.col(f"_l.{k}") == F.col(f"_r.{k}")))
        for k in keys
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = lk.join(rk, cond, how)
    side = "_r" if how in ("right", "right_outer") else "_l"
    cols = [F.col(f"{side}.{k}").alias(k) for k in keys]
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    cols += [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    cols += [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*cols)
