"""Filters, payload joins, defaults and ordering over plain DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, exprs: dict[str, Column | str]) -> DataFrame:
    """Select, rename, cast or add constants: ``{output name: column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in exprs.items()])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (NULL never matches)."""
    return df.where(F.col(col) == F.lit(value))


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither NULL nor the empty string."""
    return df.where(F.col(col).isNotNull() & (F.col(col).cast("string") != ""))


def _payload_sides(left: DataFrame, right: DataFrame, on: str, left_text: str, right_text: str):
    lt = left.select(F.col(on), F.col(left_text).cast("string").alias("_lt"))
    rt = right.select(F.col(on), F.col(right_text).cast("string").alias("_rt"))
    return lt, rt


def join_payload(left: DataFrame, right: DataFrame, on: str, left_text: str, right_text: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` giving ``(on, payload)``; a pair's payload is 'left right'.

    Unmatched rows kept by an outer join carry their own side's text alone.
    The full outer join is planned as an inner join plus the two anti joins:
    each piece can use a broadcast or an adaptive skew-split join, which a
    single full outer join cannot, so one hot key does not stall a task.
    """
    lt, rt = _payload_sides(left, right, on, left_text, right_text)
    pairs = lt.join(rt, on, "inner").select(on, F.concat_ws(" ", "_lt", "_rt").alias("payload"))
    parts = [pairs]
    if how in ("left", "full"):
        parts.append(lt.join(rt.select(on).distinct(), on, "left_anti").select(on, F.col("_lt").alias("payload")))
    if how in ("right", "full"):
        parts.append(rt.join(lt.select(on).distinct(), on, "left_anti").select(on, F.col("_rt").alias("payload")))
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join type {how}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_left_default(left: DataFrame, right: DataFrame, on: str, keep: list[str], value: str, out: str, default: str) -> DataFrame:
    """Left join that writes ``default`` in ``out`` only when the left row found no match.

    A matched row whose right value is NULL keeps NULL: the default marks a
    missing partner, not a missing value.
    """
    r = right.select(F.col(on), F.col(value).alias("_v"), F.lit(True).alias("_matched"))
    j = left.select(on, *keep).join(r, on, "left")
    return j.select(on, *keep, F.when(F.col("_matched").isNull(), F.lit(default)).otherwise(F.col("_v").cast("string")).alias(out))


def join_left_not_null(left: DataFrame, right: DataFrame, on: str, cols: list[str], not_null: str) -> DataFrame:
    """Left join, projection, then a not-null test on a right column.

    The test rejects every padded row, so the optimizer turns the outer join
    into an inner join.
    """
    return left.join(right, on, "left").select(*cols).where(F.col(not_null).isNotNull())


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by column name without duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def sort_table(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Total order on ``keys``; Spark range-partitions so the sort runs in parallel."""
    return df.orderBy(*keys)
