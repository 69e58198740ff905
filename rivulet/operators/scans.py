"""Ordered scans per key (running sums, row numbers, gaps) that split hot keys.

A scan in ``order`` per key is a prefix computation. Done with one window
partitioned by the key, a key that holds a third of the rows would be scanned
by one task. Here each key's rows are cut into chunks by a chunk column that
never decreases along the order (a time bucket or an id range):

1. the rows are scanned inside each ``(key, chunk)`` group, in parallel;
2. one summary row per ``(key, chunk)`` is scanned per key, which is small;
3. the chunk summaries are joined back on ``(key, chunk)``, the partitioning
   the first step already has, so only the summaries are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.windows import floor_div


def _w(keys: list[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def running_sums(
    df: DataFrame, keys: list[str], order: list, chunk: Column, values: dict[str, Column], before: DataFrame | None = None
) -> DataFrame:
    """Add, for each ``out: value``, the sum of ``value`` over the key's rows up to this one.

    ``order`` must be unique within a key so the result is deterministic.
    With no ``keys`` the scan is global: only the per-chunk totals meet in one
    task, one row per chunk. ``before`` holds sums to start from (keys and a
    column per ``out``).
    """
    d = df.withColumn("_chunk", chunk)
    names = list(values)
    for i, n in enumerate(names):
        d = d.withColumn(f"_val{i}", values[n])
    local_w = _w(keys + ["_chunk"]).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_w = _w(keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    local = d.select("*", *[F.sum(f"_val{i}").over(local_w).alias(f"_local{i}") for i in range(len(names))])
    totals = d.groupBy(*keys, "_chunk").agg(*[F.sum(f"_val{i}").alias(f"_tot{i}") for i in range(len(names))])
    if before is not None:  # a null chunk comes before all others and joins with no row
        start = before.select(*keys, F.lit(None).cast(d.schema["_chunk"].dataType).alias("_chunk"), *[F.col(n).alias(f"_tot{i}") for i, n in enumerate(names)])
        totals = totals.unionByName(start)
    offsets = totals.select(*keys, "_chunk", *[F.coalesce(F.sum(f"_tot{i}").over(prev_w), F.lit(0)).alias(f"_off{i}") for i in range(len(names))])
    joined = local.join(offsets, keys + ["_chunk"], "inner")
    for i, n in enumerate(names):
        joined = joined.withColumn(n, (F.col(f"_off{i}") + F.col(f"_local{i}")).cast("long"))
    drop = ["_chunk"] + [f"{p}{i}" for i in range(len(names)) for p in ("_val", "_local", "_off")]
    return joined.drop(*drop)


def running_sum(df: DataFrame, keys: list[str], order: list, chunk: Column, value: Column, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one."""
    return running_sums(df, keys, order, chunk, {out: value})


def row_number_by(df: DataFrame, keys: list[str], order: list[str], chunk: Column, out: str) -> DataFrame:
    """Number the key's rows 1, 2, ... in ``order`` (unique within the key)."""
    return running_sum(df, keys, order, chunk, F.lit(1).cast("long"), out)


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap: int, chunk_size: int) -> DataFrame:
    """Sessions per key: sorted by ``ts``, rows at most ``gap`` apart share a session.

    Returns ``keys + [session_start, rows]``. Rows sharing a time are merged
    first. Each row finds its predecessor inside its time chunk, or the last
    time of the key's previous non-empty chunk; a session's start is carried
    across chunks through the per-chunk summaries, so a key's sessions are
    found by many tasks.
    """
    d = df.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_n")).withColumn("_chunk", floor_div(F.col(ts), chunk_size))
    per_chunk = d.groupBy(*keys, "_chunk").agg(F.min(ts).alias("_cmin"), F.max(ts).alias("_cmax"))
    prev_max = per_chunk.withColumn("_prev_max", F.lag("_cmax").over(_w(keys).orderBy("_chunk"))).select(*keys, "_chunk", "_prev_max")
    local_w = _w(keys + ["_chunk"]).orderBy(ts)
    flagged = (
        d.withColumn("_prev_local", F.lag(ts).over(local_w))
        .join(prev_max, keys + ["_chunk"], "inner")
        .withColumn("_prev", F.coalesce("_prev_local", "_prev_max"))
        .withColumn("_starts", F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") > gap))
        .withColumn("_open", F.last(F.when(F.col("_starts"), F.col(ts)), ignorenulls=True).over(local_w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    last_open = flagged.groupBy(*keys, "_chunk").agg(F.max(F.when(F.col("_starts"), F.col(ts))).alias("_last_open"))
    carry = last_open.withColumn(
        "_carry", F.last("_last_open", ignorenulls=True).over(_w(keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select(*keys, "_chunk", "_carry")
    starts = flagged.join(carry, keys + ["_chunk"], "inner").withColumn("session_start", F.coalesce("_open", "_carry"))
    return starts.groupBy(*keys, "session_start").agg(F.sum("_n").cast("long").alias("rows"))


def idle_fires(df: DataFrame, keys: list[str], ts: str, idle: int, chunk_size: int) -> DataFrame:
    """Rows ``keys + [fire_ts, count]``: at each time t followed by silence longer than ``idle``.

    ``fire_ts = t + idle`` and ``count`` is the number of the key's rows with
    time at or before t; the count never resets. The next time after t is
    found inside t's chunk, or is the first time of the key's next non-empty
    chunk.
    """
    d = df.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_n")).withColumn("_chunk", floor_div(F.col(ts), chunk_size))
    per_chunk = d.groupBy(*keys, "_chunk").agg(F.min(ts).alias("_cmin"))
    next_min = per_chunk.withColumn("_next_min", F.lead("_cmin").over(_w(keys).orderBy("_chunk"))).select(*keys, "_chunk", "_next_min")
    local_w = _w(keys + ["_chunk"]).orderBy(ts)
    with_next = d.withColumn("_next_local", F.lead(ts).over(local_w)).join(next_min, keys + ["_chunk"], "inner")
    with_next = with_next.withColumn("_next", F.coalesce("_next_local", "_next_min"))
    counted = running_sum(with_next.drop("_chunk"), keys, [ts], floor_div(F.col(ts), chunk_size), F.col("_n"), "count")
    fires = counted.where(F.col("_next").isNull() | (F.col("_next") - F.col(ts) > idle))
    return fires.select(*keys, (F.col(ts) + idle).alias("fire_ts"), "count")


def latest_at_or_before(points: DataFrame, at: str, facts: DataFrame, fact_at: str, values: list[str], chunk_size: int) -> DataFrame:
    """For each distinct ``at`` of ``points``, the fact row with the greatest ``fact_at <= at``.

    An as-of match without a global sort: the query times and the fact times
    are merged per time chunk and forward-filled there; the last fact of
    earlier chunks is carried through one summary row per chunk. Returns
    ``at, fact_at, *values`` (NULL when no fact is early enough).
    """
    q = points.select(F.col(at).alias("_t")).distinct().select("_t", F.lit(1).alias("_kind"), *[F.lit(None).alias(c) for c in [fact_at] + values])
    f = facts.select(F.col(fact_at).alias("_t"), F.lit(0).alias("_kind"), F.col(fact_at), *values)
    for c in [fact_at] + values:
        q = q.withColumn(c, F.col(c).cast(f.schema[c].dataType))
    u = q.unionByName(f).withColumn("_chunk", floor_div(F.col("_t"), chunk_size))
    packed = F.when(F.col("_kind") == 0, F.struct(*[F.col(c) for c in [fact_at] + values]))
    local_w = Window.partitionBy("_chunk").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_fact", packed).withColumn("_fill", F.last("_fact", ignorenulls=True).over(local_w))
    last_per_chunk = facts.groupBy(floor_div(F.col(fact_at), chunk_size).alias("_chunk")).agg(
        F.max_by(F.struct(*[F.col(c) for c in [fact_at] + values]), F.col(fact_at)).alias("_last")
    )
    chunks = u.select("_chunk").distinct().join(last_per_chunk, "_chunk", "left")
    carry = chunks.select(
        "_chunk", F.last("_last", ignorenulls=True).over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    out = u.where(F.col("_kind") == 1).join(carry, "_chunk", "left").withColumn("_m", F.coalesce("_fill", "_carry"))
    return out.select(F.col("_t").alias(at), *[F.col(f"_m.{c}").alias(c) for c in [fact_at] + values])


def neighbour(df: DataFrame, keys: list[str], order: list[str], chunk: Column, value: Column, out: str, ahead: bool = False) -> DataFrame:
    """Add ``out``, a one-field struct with ``value`` of the key's previous row (next row if ``ahead``).

    ``out`` is NULL for a key's first (last) row, so a NULL value can be told
    from a missing neighbour. ``order`` must be unique within a key and
    ``chunk`` must never decrease along it. A row at the edge of its chunk
    takes its neighbour from one summary row per chunk.
    """
    step, outer = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    d = df.withColumn("_chunk", chunk).withColumn("_value", F.struct(value.alias("value")))
    edges = d.groupBy(*keys, "_chunk").agg(outer("_value", F.struct(*order)).alias("_edge"))
    edges = edges.select(*keys, "_chunk", step("_edge").over(_w(keys).orderBy("_chunk")).alias("_carry"))
    local = d.withColumn("_local", step("_value").over(_w(keys + ["_chunk"]).orderBy(*order)))
    joined = local.join(edges, keys + ["_chunk"], "inner")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_chunk", "_value", "_local", "_carry")


def as_of(points: DataFrame, facts: DataFrame, keys: list[str], at: str, fact_at: str, ties: list[str], values: list[str], chunk_size: int) -> DataFrame:
    """Each row of ``points`` with ``values`` of its keys' latest fact at or before its time.

    Of facts at the same time the one with the greatest ``ties`` counts. Rows
    without such a fact get NULLs. Points and facts are merged per key and
    time chunk and filled forward there; the last fact of earlier chunks comes
    from one summary row per chunk. Keys and times must not be NULL.
    """
    fact = facts.groupBy(*keys, F.col(fact_at).alias("_t")).agg(F.max_by(F.struct(*values), F.struct(*ties)).alias("_fact"))
    merged = points.withColumn("_t", F.col(at)).withColumn("_is_point", F.lit(True)).unionByName(fact.withColumn("_is_point", F.lit(False)), allowMissingColumns=True)
    merged = merged.withColumn("_chunk", floor_div(F.col("_t"), chunk_size))
    so_far = _w(keys + ["_chunk"]).orderBy("_t", "_is_point").rowsBetween(Window.unboundedPreceding, 0)
    filled = merged.withColumn("_fill", F.last("_fact", ignorenulls=True).over(so_far)).where("_is_point")
    newest = merged.groupBy(*keys, "_chunk").agg(F.max_by("_fact", F.when(F.col("_fact").isNotNull(), F.col("_t"))).alias("_newest"))
    earlier = _w(keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = newest.select(*keys, "_chunk", F.last("_newest", ignorenulls=True).over(earlier).alias("_carry"))
    found = filled.join(carry, keys + ["_chunk"], "inner").withColumn("_fact", F.coalesce("_fill", "_carry"))
    return found.select(*points.columns, *[F.col(f"_fact.{v}").alias(v) for v in values])
