"""Time windows over integer event times: sliding counts, tumbling counts, top-n.

Event times are integer epoch values (seconds or milliseconds); window bounds
are computed with integer arithmetic so they are aligned to the epoch and
half-open, ``[start, end)``.

Sliding windows are evaluated with panes: rows are first counted per
``(key, pane)`` where a pane is one slide long, so the raw rows are aggregated
once (with map-side partial aggregation) and only the much smaller pane counts
are fanned out to the ``size / slide`` windows that contain them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column, d: int) -> Column:
    """Exact floor division of a long column by a positive constant.

    The numerator is first made an exact multiple of ``d``, so the quotient is
    an integer and the division is exact for any epoch-sized value.
    """
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def pane_counts(df: DataFrame, keys: list[str], ts: str, slide: int) -> DataFrame:
    """Rows per key and pane ``floor(ts / slide)``, as ``keys + [_pane, _n]``."""
    pane = floor_div(F.col(ts), slide).alias("_pane")
    return df.groupBy(*keys, pane).agg(F.count(F.lit(1)).alias("_n"))


def sliding_counts(df: DataFrame, keys: list[str], ts: str, size: int, slide: int, out: str = "count") -> DataFrame:
    """Count rows per key and sliding window; windows end at multiples of ``slide``.

    Returns ``keys + [window_end, out]`` where ``window_end`` is in the unit of
    ``ts``. Only windows holding at least one row appear.
    """
    if size % slide != 0:
        raise ValueError("window size must be a multiple of the slide")
    panes_per_window = size // slide
    panes = pane_counts(df, keys, ts, slide)
    # A pane p lies in the windows ending at (p + 1) * slide ... (p + panes_per_window) * slide.
    fanned = panes.select(
        *keys,
        F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + panes_per_window)).alias("_end_pane"),
        "_n",
    )
    return fanned.groupBy(*keys, (F.col("_end_pane") * slide).alias("window_end")).agg(F.sum("_n").alias(out))


def tumbling_counts(df: DataFrame, keys: list[str], ts: str, size: int, out: str = "count") -> DataFrame:
    """Count rows per key and tumbling window; returns ``keys + [window_start, out]``."""
    return df.groupBy(*keys, (floor_div(F.col(ts), size) * size).alias("window_start")).agg(
        F.count(F.lit(1)).alias(out)
    )


def top_n_per_group(df: DataFrame, group: list[str], measure: str, tie: list[str], n: int, rank: str = "rank") -> DataFrame:
    """Keep the ``n`` rows with the largest ``measure`` per group, ties by ``tie`` ascending.

    ``row_number() <= n`` is planned as a window group limit, which Spark also
    applies before the shuffle, so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in tie])
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n).withColumn(rank, F.col(rank).cast("int"))
