"""Row-ordered series operators for heatwave episodes, as window expressions.

A series is the rows of one key (area code or grid cell) and one year, in date order. Windows count *rows*, not
calendar days: a missing day is simply absent, and the rows on both sides of it are neighbours. Windows never
cross a year. Every operator here uses the same partitioning (key, year) and ordering (date), so a chain of them
costs one shuffle and one sort; each series holds at most one year of days, so no task ever holds more than a
few hundred rows per series however skewed the keys are.

Missing values: a neighbour past the first or last row is NULL, and flags combine with three-valued AND/OR, so
an undecided edge stays NULL instead of becoming 0. Gap-filling operators read NULL as 0 and never return NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions.values import col_of


def series_window(keys: Sequence[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def _rows(w, start, end):
    return w.rowsBetween(start, end)


def rolling_mean_right(x: str | Column, w, k: int = 3) -> Column:
    """Mean of x over this row and the k-1 previous rows; NULL on the first k-1 rows or when any value is NULL.

    Written as an explicit sum in date order (oldest first) so the result is bit-stable across engines.
    """
    x = col_of(x)
    total = None
    for lag in range(k - 1, 0, -1):
        term = F.lag(x, lag).over(w)
        total = term if total is None else total + term
    total = x if total is None else total + x
    return total / float(k)


def any_of_next(flag: str | Column, w, n: int = 3) -> Column:
    """1 when the flag is 1 on this row or one of the next n-1 rows; 0 when all are 0; else NULL."""
    f = col_of(flag)
    cond = f == 1
    for lead in range(1, n):
        cond = cond | (F.lead(f, lead).over(w) == 1)
    return cond.cast("int")


def min_duration(flag: str | Column, w, n: int) -> Column:
    """1 when the row is 1 inside a run of at least n rows (n = 2 or 3), 0 when no window qualifies, else NULL.

    For n = 2 the windows are (previous, this) and (this, next); for n = 3 they are (two previous, this),
    (previous, this, next) and (this, two next). Three-valued logic keeps undecided edges NULL.
    """
    f = col_of(flag)
    if n == 2:
        cond = ((f == 1) & (F.lag(f, 1).over(w) == 1)) | ((f == 1) & (F.lead(f, 1).over(w) == 1))
    elif n == 3:
        p1, p2 = F.lag(f, 1).over(w), F.lag(f, 2).over(w)
        n1, n2 = F.lead(f, 1).over(w), F.lead(f, 2).over(w)
        cond = ((f == 1) & (p1 == 1) & (p2 == 1)) | ((f == 1) & (p1 == 1) & (n1 == 1)) | ((f == 1) & (n1 == 1) & (n2 == 1))
    else:
        raise ValueError("n must be 2 or 3")
    return cond.cast("int")


def lag_dilate(flag: str | Column, w) -> Column:
    """1 when the flag is 1 on this row or the previous one; 0 when both are 0; else NULL."""
    f = col_of(flag)
    return ((f == 1) | (F.lag(f, 1).over(w) == 1)).cast("int")


def fuse_gaps(df: DataFrame, flag: str, out: str, keys: Sequence[str], order: str = "date", max_gap: int = 3,
              blocker: str | None = None) -> DataFrame:
    """Fill short breaks between episodes.

    The flag is read with NULL as 0. A maximal run of 0 rows lying strictly between two 1 rows of the same series
    becomes 1 when its length is below `max_gap`. With `blocker`, the run is filled only if every row of it has
    blocker = 0 (a NULL blocker blocks). Leading and trailing runs of 0 stay 0. The result is never NULL.

    One pass is exact: runs are independent, so filling one never changes whether another qualifies.
    """
    w = series_window(keys, order)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    h = F.coalesce(F.col(flag), F.lit(0)).cast("int")
    rn = F.row_number().over(w)
    tmp = df.withColumn("_h", h).withColumn("_rn", rn)
    one_rn = F.when(F.col("_h") == 1, F.col("_rn"))
    tmp = tmp.withColumn("_p", F.last(one_rn, ignorenulls=True).over(before)) \
             .withColumn("_q", F.first(one_rn, ignorenulls=True).over(after))
    fill = F.col("_p").isNotNull() & F.col("_q").isNotNull() & ((F.col("_q") - F.col("_p") - 1) < max_gap)
    if blocker is not None:
        blocking = F.when(F.coalesce(F.col(blocker), F.lit(1)) != 0, 1).otherwise(0)
        tmp = tmp.withColumn("_blk", blocking)
        tmp = tmp.withColumn("_cb", F.sum("_blk").over(before))
        # blocking rows strictly between the previous 1 row (p) and the next one (q): cb(q-1) - cb(p)
        tmp = tmp.withColumn("_cbp", F.last(F.when(F.col("_h") == 1, F.col("_cb")), ignorenulls=True).over(before)) \
                 .withColumn("_cbq", F.first(F.when(F.col("_h") == 1, F.col("_cb") - F.col("_blk")), ignorenulls=True).over(after))
        fill = fill & ((F.col("_cbq") - F.col("_cbp")) == 0)
    res = F.when(F.col("_h") == 1, 1).when(fill, 1).otherwise(0).cast("int")
    return tmp.withColumn(out, res).drop("_h", "_rn", "_p", "_q", "_blk", "_cb", "_cbp", "_cbq")


def mf_episode_days(df: DataFrame, keys: Sequence[str], order: str = "date", peak: str = "spic", start: str = "sdeb",
                    interrupt: str = "sint", out: str = "mf_day", max_below: int = 3) -> DataFrame:
    """Days inside heat episodes found from peak, start and interruption flags (NULL flags read as 0).

    Scanning a series forward, a peak row not already inside an episode starts one: the episode reaches back over
    the unbroken run of start rows before it, and forward through start rows, crossing a run of fewer than
    `max_below` non-start rows only when none of them is an interruption and a start row follows. Rows with
    start = 1 inside an episode get 1, all other rows 0.

    Set form used here (exact when peak implies start and interruption excludes start, as the ordered
    thresholds p99.5 >= p97.5 >= p95 guarantee): start rows are linked to the previous start row when they are
    adjacent, or when the rows between are fewer than `max_below` and hold no interruption. Linked rows form a
    chain (one forward extension); adjacent rows form a run (one backward extension). A start row is in an
    episode when its chain holds a peak in its own run or in an earlier run. All windows share one partitioning
    and ordering, so this adds no shuffle to the series chain.
    """
    w = series_window(keys, order)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_excl = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    s = F.coalesce(F.col(start), F.lit(0)) == 1
    p = F.coalesce(F.col(peak), F.lit(0)) == 1
    i = F.coalesce(F.col(interrupt), F.lit(0)) == 1
    t = df.withColumn("_s", s).withColumn("_pk", p & s).withColumn("_i", i.cast("int"))
    t = t.withColumn("_rn", F.row_number().over(w)).withColumn("_cs", F.sum("_i").over(before))
    t = (
        t.withColumn("_prn", F.last(F.when(F.col("_s"), F.col("_rn")), ignorenulls=True).over(before_excl))
        .withColumn("_pcs", F.last(F.when(F.col("_s"), F.col("_cs")), ignorenulls=True).over(before_excl))
        .withColumn("_nbrk", F.first(F.when(~F.col("_s"), F.col("_rn")), ignorenulls=True).over(after))
        .withColumn("_npk", F.first(F.when(F.col("_pk"), F.col("_rn")), ignorenulls=True).over(after))
    )
    gap = F.col("_rn") - F.col("_prn") - 1
    between_int = (F.col("_cs") - F.col("_i")) - F.col("_pcs")
    linked = F.col("_prn").isNotNull() & ((gap == 0) | ((gap < max_below) & (between_int == 0)))
    t = t.withColumn("_chain", F.sum(F.when(F.col("_s") & ~linked, 1).otherwise(0)).over(before))
    # a peak at or before this row in the same chain, or a later peak before the end of this row's run
    t = t.withColumn("_lpc", F.last(F.when(F.col("_pk"), F.col("_chain")), ignorenulls=True).over(before))
    in_episode = F.col("_s") & (
        (F.col("_lpc") == F.col("_chain"))
        | (F.col("_npk").isNotNull() & (F.col("_nbrk").isNull() | (F.col("_npk") < F.col("_nbrk"))))
    )
    res = F.when(F.coalesce(in_episode, F.lit(False)), 1).otherwise(0).cast("int")
    return t.withColumn(out, res).drop("_s", "_pk", "_i", "_rn", "_cs", "_prn", "_pcs", "_nbrk", "_npk", "_chain", "_lpc")


def runs_of_ones(df: DataFrame, flag: str, keys: Sequence[str], order: str = "date") -> DataFrame:
    """Label each row with the id of its maximal run of consecutive flag = 1 rows (NULL outside runs)."""
    w = series_window(keys, order)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on = F.coalesce(F.col(flag), F.lit(0)) == 1
    prev_on = F.coalesce(F.lag(on, 1).over(w), F.lit(False))
    starts = F.when(on & ~prev_on, 1).otherwise(0)
    t = df.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(before))
    return t.withColumn("run_id", F.when(on, F.col("_run"))).drop("_start", "_run")


def run_lengths(df: DataFrame, flag: str, keys: Sequence[str], order: str = "date") -> DataFrame:
    """keys, value, start_date, end_date, n_days: every maximal run of rows with one value of `flag` in each series.

    NULL is a value of its own that equals NULL. Rows count, not calendar days, so a missing day neither ends a run nor adds to it.
    """
    w = series_window(keys, order)
    same = F.col(flag).eqNullSafe(F.lag(flag).over(w)) & (F.row_number().over(w) > 1)
    t = df.withColumn("_change", F.when(same, 0).otherwise(1))
    t = t.withColumn("_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return t.groupBy(*keys, "_run", F.col(flag).alias("value")).agg(
        F.min(order).alias("start_date"), F.max(order).alias("end_date"), F.count(F.lit(1)).alias("n_days")).drop("_run")
