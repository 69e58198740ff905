"""Stateful stream operators with per-key state and event-time timeouts.

Each operator keeps one small state row per key, or per bucket of keys, in the
checkpointed state store. Rows of a key arrive in chunks per micro-batch; they are sorted by the
operator's order before use. Timeouts remove state once the watermark passes
the point where a key can no longer change the output.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import ListState, StatefulProcessor, StatefulProcessorHandle, TimerValues

# Keys with few rows each share this many states, as a call and a state for every key would cost more than its rows.
# A stream must keep the number that it was started with.
BUCKETS = 256


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("_bucket")


SEEN_STATE = T.StructType([T.StructField("first", T.ArrayType(T.LongType())), T.StructField("last", T.ArrayType(T.LongType()))])


def merged_intervals(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intervals of whole numbers, ends included, with those that touch or overlap made one; in rising order."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    apart = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1)[: len(first)])
    return first[apart], reach[np.append(apart[1:], len(first))[: len(apart)] - 1]


def land_once(messages: DataFrame, range_size: int = 1_000_000) -> DataFrame:
    """The messages of a topic stream without copies (same topic, partition and offset), at any distance.

    State holds the offsets seen as intervals. A topic's offsets rise without
    many gaps, so a range of ``range_size`` offsets soon needs a single one,
    however long the stream runs. Ranges of a partition are separate keys, and
    rows pass through in batches, so no task has to hold a partition at once.
    """

    columns = messages.columns

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for pdf in batches:
            offsets = pdf["offset"].to_numpy(np.int64)
            new = ~pdf["offset"].duplicated().to_numpy()
            if len(first):
                at = np.searchsorted(first, offsets, "right") - 1
                new &= (at < 0) | (offsets > last[at])
            first, last = merged_intervals(np.append(first, offsets), np.append(last, offsets))
            yield pdf.loc[new, columns]
        state.update((first.tolist(), last.tolist()))

    keyed = messages.withColumn("_range", F.floor(F.col("offset") / range_size))
    return keyed.groupBy("topic", "partition", "_range").applyInPandasWithState(
        step, messages.schema, SEEN_STATE, "append", GroupStateTimeout.NoTimeout
    )


EVENT_KEY = ["aid", "uid", "label", "ts"]

def _set_timer(state: GroupState, at_ms: int) -> None:
    """Let the key time out once the watermark passes ``at_ms``, or in the next batch if it has: a late row may come after that."""
    state.setTimeoutTimestamp(max(at_ms, state.getCurrentWatermarkMs() + 1))


TTL_OUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("aid", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]
)


def distinct_with_ttl(events: DataFrame, ttl_seconds: int = 60, delay: str = "10 minutes") -> DataFrame:
    """Streaming distinct that forgets an event after ``ttl_seconds`` without a sighting.

    The clock is the publish time: an event is emitted unless the same
    ``(aid, uid, label, ts)`` was last seen less than ``ttl_seconds`` before;
    every sighting restarts the idle time. Key state expires by event-time
    timeout once the watermark (publish time minus ``delay``) passes the end
    of the idle time.
    """
    ttl_us = ttl_seconds * 1_000_000

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["_pub_us", "partition", "offset"], kind="stable")
        last = state.get[0] if state.exists else None
        keep = []
        for t in pdf["_pub_us"].tolist():
            keep.append(last is None or t - last >= ttl_us)
            last = t if last is None else max(last, t)
        state.update((int(last),))
        _set_timer(state, int(last // 1000) + ttl_seconds * 1000)
        yield pdf.loc[keep, ["partition", "offset", "aid", "uid", "label", "ts"]]

    d = events.withColumn("_pub_us", F.unix_micros("publish_time")).withWatermark("publish_time", delay)
    state = T.StructType([T.StructField("last_us", T.LongType())])
    return d.groupBy(*EVENT_KEY).applyInPandasWithState(step, TTL_OUT, state, "append", GroupStateTimeout.EventTimeTimeout)


IDLE_OUT = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("fire_ts", T.LongType()), T.StructField("count", T.LongType())])


def idle_timeout_count(behavior: DataFrame, idle_s: int = 60, delay: str = "3 hours") -> DataFrame:
    """Per user, emit the running count each time the user is silent for more than ``idle_s``.

    Gaps inside the rows seen so far fire at once; the last time of a user
    fires from an event-time timer when the watermark passes it plus
    ``idle_s``. The count never resets. Rows later than the watermark are
    dropped by Spark before they reach the state.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (user,) = key
        if state.hasTimedOut:
            count, last, _ = state.get
            state.update((count, last, True))
            yield pd.DataFrame({"user_id": [user], "fire_ts": [last + idle_s], "count": [count]})
            return
        count, last, fired = state.get if state.exists else (0, None, False)
        ts = pd.concat(list(batches), ignore_index=True)["ts"].sort_values(kind="stable").tolist()
        fires = []
        for t in ts:
            if last is not None and not fired and t - last > idle_s:
                fires.append((user, last + idle_s, count))
            count += 1
            if last is None or t > last:
                last, fired = t, False
        state.update((count, last, fired))
        if not fired:
            _set_timer(state, (last + idle_s) * 1000 + 1)
        yield pd.DataFrame(fires, columns=["user_id", "fire_ts", "count"])

    d = behavior.where(F.col("ts").isNotNull()).select("user_id", "ts").withColumn("_et", F.timestamp_seconds("ts")).withWatermark("_et", delay)
    state = T.StructType([T.StructField("count", T.LongType()), T.StructField("last", T.LongType()), T.StructField("fired", T.BooleanType())])
    return d.groupBy("user_id").applyInPandasWithState(step, IDLE_OUT, state, "append", GroupStateTimeout.EventTimeTimeout)


SILENT_OUT = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("count", T.LongType())])


def silent_users(behavior: DataFrame, idle_ms: int = 60_000) -> DataFrame:
    """Per user, emit the running count once no row has arrived for ``idle_ms`` by the wall clock.

    Nothing else needs to arrive for that: Spark runs batches without data while
    timers are open. Event times play no part. The count never resets.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count = state.get[0] if state.exists else 0
        if state.hasTimedOut:
            state.update((count,))
            yield pd.DataFrame({"user_id": [key[0]], "count": [count]})
            return
        state.update((count + sum(len(pdf) for pdf in batches),))
        state.setTimeoutDuration(idle_ms)

    state = T.StructType([T.StructField("count", T.LongType())])
    return behavior.select("user_id").groupBy("user_id").applyInPandasWithState(step, SILENT_OUT, state, "append", GroupStateTimeout.ProcessingTimeTimeout)


CHANGELOG_OUT = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("aid", T.LongType()),
        T.StructField("is_add", T.BooleanType()),
        T.StructField("max_uid", T.LongType()),
    ]
)


def retract_changelog(records: DataFrame) -> DataFrame:
    """The per-ad maximum uid as retract/add pairs, in rec_id order within the stream.

    State holds each ad's current maximum; a record raising it emits
    ``(false, old)`` when there was one, then ``(true, new)``.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (aid,) = key
        cur = state.get[0] if state.exists else None
        out = []
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("rec_id", kind="stable")
        for rec, uid in zip(pdf["rec_id"].tolist(), pdf["uid"].tolist()):
            if cur is None or uid > cur:
                if cur is not None:
                    out.append((rec, aid, False, cur))
                out.append((rec, aid, True, uid))
                cur = uid
        state.update((int(cur),))
        yield pd.DataFrame(out, columns=["rec_id", "aid", "is_add", "max_uid"])

    state = T.StructType([T.StructField("max_uid", T.LongType())])
    return records.select("rec_id", "aid", "uid").groupBy("aid").applyInPandasWithState(step, CHANGELOG_OUT, state, "append", GroupStateTimeout.NoTimeout)


BUFFERED_OUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("aid", T.LongType()),
        T.StructField("created_ms", T.LongType()),
        T.StructField("creative_id", T.LongType()),
        T.StructField("triggered_by", T.StringType()),
    ]
)

JOIN_BLOCK = 50_000  # events joined at once


def tag_buffered_inputs(ads: DataFrame, events: DataFrame) -> DataFrame:
    """One input of both sides: ad rows arrive at ``created_ms``, events at ``ts``."""
    left = ads.select(
        F.lit(0).alias("side"), "aid", F.col("created_ms").alias("arrival"), "created_ms", "creative_id",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
    )
    right = events.select(
        F.lit(1).alias("side"), "aid", F.col("ts").alias("arrival"), F.lit(None).cast("long").alias("created_ms"),
        F.lit(None).cast("long").alias("creative_id"), "partition", "offset",
    )
    return left.unionByName(right)


class _BufferedJoin(StatefulProcessor):
    """Ad rows and waiting events of a bucket of ads, each in a list that only grows at its end."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ads = handle.getListState("ads", "aid long, created_ms long, creative_id long")
        self.waiting = handle.getListState("waiting", "aid long, partition int, offset long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["arrival", "side"], kind="stable", ignore_index=True)
        pdf = pdf.astype({"creative_id": "Int64"}).assign(at=pdf.index)
        new_ads = pdf.loc[pdf["side"] == 0, ["aid", "created_ms", "creative_id", "at"]]
        events = pdf.loc[pdf["side"] == 1, ["aid", "partition", "offset", "at"]]
        ads = pd.concat([_listed(self.ads, new_ads), new_ads], ignore_index=True)
        first = ads.drop_duplicates("aid").set_index("aid")
        waits = ~(events["aid"].map(first["at"]) < events["at"])
        new_waiting, events = events[waits], events[~waits]
        for start in range(0, len(events), JOIN_BLOCK):
            yield _joined(events.iloc[start : start + JOIN_BLOCK], ads, "right")
        opening = new_ads[new_ads["created_ms"] == new_ads["aid"].map(first["created_ms"])]
        if len(opening):
            waiting = pd.concat([_listed(self.waiting, new_waiting), new_waiting], ignore_index=True)
            yield _joined(opening, waiting, "left")
        for state, added in ((self.ads, new_ads), (self.waiting, new_waiting)):
            if len(added):
                columns = (added[c].astype(object).where(added[c].notna(), None) for c in added.columns.drop("at"))
                state.appendList(list(zip(*columns, strict=True)))

    def close(self) -> None:
        pass


def _listed(state: ListState, like: pd.DataFrame) -> pd.DataFrame:
    """The rows of a list state with the columns of ``like``; they arrived before all new ones."""
    rows = list(state.get()) if state.exists() else []
    return pd.DataFrame(rows, columns=like.columns.drop("at")).assign(at=-1).astype(like.dtypes)


def _joined(arriving: pd.DataFrame, earlier: pd.DataFrame, side: str) -> pd.DataFrame:
    """Each arriving row with the earlier ones of its ad."""
    pairs = arriving.merge(earlier, on="aid", suffixes=("", "_earlier"))
    return pairs[pairs["at_earlier"] < pairs["at"]].assign(triggered_by=side)[BUFFERED_OUT.fieldNames()]


def buffered_join(tagged: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Keep ad rows per aid; join each event with the ad rows already arrived, or hold it.

    An event finding earlier ad rows pairs with each ('right'). Otherwise it
    waits and pairs with the ad's first-arriving rows ('left'), including
    later exact copies of that first row. Rows of a key are taken in arrival
    order (ad rows first at equal times), so the input must arrive in that
    order across micro-batches. Ads share ``buckets`` states with the ad rows
    and the events that waited for them, in lists that a batch adds to without
    rewriting them; the session needs the RocksDB state store (``with_list_state``).
    """
    # Only an ad row may lack a value: pandas would turn a column with missing numbers into floats.
    filled = {c: F.when(F.col("side") == side, F.col(c)).otherwise(0).alias(c) for c, side in (("created_ms", 0), ("creative_id", 0), ("partition", 1), ("offset", 1))}
    dealt = tagged.where(F.col("aid").isNotNull()).select(_bucket("aid", buckets), "side", "aid", "arrival", *filled.values())
    return dealt.groupBy("_bucket").transformWithStateInPandas(_BufferedJoin(), BUFFERED_OUT, "Append", "None")


@contextmanager
def with_list_state(spark: SparkSession) -> Iterator[None]:
    """Start streams inside this block on the RocksDB state store, which list state needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


MATCH_OUT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("start_partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("stages", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

MATCH_STATE = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("id", "partition", "offset", "pub_us", "met")])


def pattern_match(messages: DataFrame, stages: dict, within_us: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Ordered pattern matches per user as a stream; rows as the batch ``operators.patterns``.

    ``messages`` carries ``id, partition, offset, publish_time``; ``stages``
    maps stage name to predicate, in pattern order. Users share ``buckets``
    states, each with the messages whose matches may still be open and the
    stages they meet. New messages follow these in publish order, and every
    match that ends with a new one emits one row per stage. With ``within_us``
    a match must end less than that after its first message (by publish time);
    older messages are dropped, at the latest by a timer once the watermark has
    passed them, which bounds the state. Messages must then arrive in publish
    order between micro-batches.
    """
    from rivulet.operators.patterns import stage_subsets

    names = list(stages)
    plans = [[names.index(n) for n in subset] for subset in stage_subsets(names)]
    columns = MATCH_STATE.fieldNames()

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        kept = pd.DataFrame(dict(zip(columns, state.get if state.exists else [[]] * len(columns), strict=True)), dtype="int64")
        new = pd.concat(list(batches), ignore_index=True)[columns].sort_values(["pub_us", "partition", "offset"], kind="stable")
        rows = pd.concat([kept.assign(new=False), new.assign(new=True)], ignore_index=True)
        ordered = rows.sort_values("id", kind="stable")
        yield _matches_ending_new(ordered, names, plans, within_us)
        if within_us is not None:
            newest = int(rows["pub_us"].max())
            rows = rows[rows["pub_us"] > newest - within_us]
            _set_timer(state, (newest + within_us) // 1000 + 1)
        state.update(tuple(rows[c].tolist() for c in columns))

    if within_us is not None:  # messages of the greatest time so far are not late
        messages = messages.withWatermark("publish_time", "1 millisecond")
    timeout = GroupStateTimeout.NoTimeout if within_us is None else GroupStateTimeout.EventTimeTimeout
    met = sum((F.when(p, 1 << i).otherwise(0) for i, p in enumerate(stages.values())), F.lit(0))
    flagged = messages.where(F.col("id").isNotNull()).select(
        _bucket("id", buckets), "id", "partition", "offset", "publish_time", F.unix_micros("publish_time").alias("pub_us"), met.alias("met")
    )
    return flagged.groupBy("_bucket").applyInPandasWithState(step, MATCH_OUT, MATCH_STATE, "append", timeout)


def _matches_ending_new(rows: pd.DataFrame, names: list[str], plans: list[list[int]], within_us: int | None) -> pd.DataFrame:
    """A row per stage of every match that ends with a new message; ``rows`` are in order within each user."""
    user, partition, offset, pub_us, met = (rows[c].to_numpy() for c in MATCH_STATE.fieldNames())
    new, n = rows["new"].to_numpy(), len(rows)
    following = []  # for every stage, the next message of the same user that meets it, or n
    for i in range(len(names)):
        meets = np.flatnonzero(met >> i & 1)
        after = np.append(meets, n)[np.searchsorted(meets, np.arange(n), "right")]
        following.append(np.where(np.append(user, 0)[after] == user, after, n))
    found = []
    for plan in plans:
        steps = np.flatnonzero(met >> plan[0] & 1)[None]
        for i in plan[1:]:
            later = following[i][steps[-1]]
            steps = np.vstack([steps, later])[:, later < n]
        ends = new[steps[-1]]
        if within_us is not None:
            ends &= pub_us[steps[-1]] - pub_us[steps[0]] < within_us
        steps = steps[:, ends]
        first, at = np.tile(steps[0], len(plan)), steps.ravel()
        stage = np.repeat(np.array([names[i] for i in plan], object), steps.shape[1])
        label = ",".join(names[i] for i in plan)
        values = (user[at], partition[first], offset[first], label, stage, partition[at], offset[at])
        found.append(pd.DataFrame(dict(zip(MATCH_OUT.fieldNames(), values, strict=True))))
    return pd.concat(found, ignore_index=True)


COUNT_WINDOW_OUT = T.StructType([T.StructField("aid", T.LongType()), T.StructField("n", T.IntegerType()), T.StructField("clicks", T.LongType())])
COUNT_WINDOW_STATE = T.StructType([T.StructField("n", T.LongType()), T.StructField("last", T.ArrayType(T.IntegerType()))])


def count_window_clicks(events: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Per ad, at every ``slide``-th event n, the clicks among its last ``size`` events.

    Rows as the batch form in ``plans.events``. State holds the ad's event
    count and its last ``size - 1`` labels, so a window may span micro-batches.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, last = state.get if state.exists else (0, [])
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["publish_time", "partition", "offset"], kind="stable")
        labels = pd.Series([*last, *pdf["label"]], dtype="int64")
        clicks = labels.rolling(size, min_periods=1).sum().astype("int64").iloc[len(last) :]
        out = pd.DataFrame({"aid": key[0], "n": range(n + 1, n + 1 + len(pdf)), "clicks": clicks.to_numpy()})
        state.update((n + len(pdf), labels.tolist()[-(size - 1) :]))
        yield out[out["n"] % slide == 0]

    return events.groupBy("aid").applyInPandasWithState(step, COUNT_WINDOW_OUT, COUNT_WINDOW_STATE, "append", GroupStateTimeout.NoTimeout)


TOP_SPEED_OUT = T.StructType(
    [
        T.StructField("car_id", T.LongType()),
        T.StructField("fire_ts", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)
TOP_SPEED_STATE = T.StructType(
    [
        T.StructField("baseline", T.DoubleType()),
        T.StructField("last_ts", T.LongType()),
        T.StructField("ts", T.ArrayType(T.LongType())),
        T.StructField("speed", T.ArrayType(T.IntegerType())),
        T.StructField("distance", T.ArrayType(T.DoubleType())),
    ]
)


def top_speed(readings: DataFrame, delta: float = 50.0, recent_ms: int = 10_000) -> DataFrame:
    """Each time a car has covered more than ``delta`` metres: its fastest reading of the last ``recent_ms``.

    A car's first reading is its baseline; a reading more than ``delta`` above
    the baseline fires and becomes the baseline. Otherwise the baseline stays,
    also when distance falls. Readings arrive in time order between
    micro-batches; copies (same car and time) count once, and readings with a
    distance that is no finite number are left out. State holds the baseline
    and, of the last ``recent_ms``, the readings that no later one is faster
    than, fastest first: the first is the answer of a firing.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        baseline, last_ts, recent = None, None, deque()
        if state.exists:
            baseline, last_ts, *columns = state.get
            recent = deque(zip(*columns, strict=True))
        out = []
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("ts", kind="stable")
        for ts, speed, distance in zip(pdf["ts"].tolist(), pdf["speed"].tolist(), pdf["distance"].tolist(), strict=True):
            if last_ts is not None and ts <= last_ts:
                continue
            last_ts = ts
            while recent and recent[0][0] <= ts - recent_ms:
                recent.popleft()
            if not pd.isna(speed):
                while recent and recent[-1][1] < speed:
                    recent.pop()
                recent.append((ts, int(speed), distance))
            if baseline is None:
                baseline = distance
            elif distance - baseline > delta:
                baseline = distance
                out.append((key[0], ts, *(recent[0] if recent else (None, None, None))))
        state.update((baseline, last_ts, *([r[i] for r in recent] for i in range(3))))
        yield pd.DataFrame(out, columns=TOP_SPEED_OUT.fieldNames()).astype({"ts": "Int64", "speed": "Int32"})

    finite = ~F.isnan("distance") & (F.abs("distance") < float("inf"))
    return readings.where(finite).groupBy("car_id").applyInPandasWithState(step, TOP_SPEED_OUT, TOP_SPEED_STATE, "append", GroupStateTimeout.NoTimeout)


SLIDING_OUT = T.StructType([T.StructField("window_end", T.LongType()), T.StructField("item_id", T.LongType()), T.StructField("views", T.LongType())])
SLIDING_STATE = T.StructType([T.StructField("closed", T.LongType()), *(T.StructField(name, T.ArrayType(T.LongType())) for name in ("item_id", "pane", "views"))])


def _best_per_window(item: np.ndarray, pane: np.ndarray, views: np.ndarray, first: int, last: int, width: int, n: int) -> list[np.ndarray]:
    """Window, item and views of the ``n`` most viewed items of the windows from ``first`` to ``last``; window w holds the ``width`` panes before w.

    Rows are sorted by item and pane. An item's last pane in a window stands for it there.
    """
    total = np.append(0, np.cumsum(views))
    new_item = np.append(True, item[1:] != item[:-1])
    key = np.cumsum(new_item) * (int(pane.max()) - int(pane.min()) + width + 1) + pane - int(pane.min())
    following = np.append(np.where(new_item[1:], np.iinfo(np.int64).max, pane[1:]), np.iinfo(np.int64).max)
    found = []
    for after in range(1, width + 1):
        window = pane + after
        at = np.flatnonzero((window >= first) & (window <= last) & (window <= following))
        start = np.searchsorted(key, key[at] + after - width)
        found.append((window[at], item[at], total[at + 1] - total[start]))
    window, item, views = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((item, -views, window))
    ordered = window[order]
    best = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < n]
    return [window[best], item[best], views[best]]


def top_items_per_window(views: DataFrame, n: int, size_s: int = 3600, slide_s: int = 300, buckets: int = BUCKETS) -> DataFrame:
    """Candidates for the ``n`` most viewed items of every sliding window, once it closes.

    ``views`` holds item_id and ts (epoch seconds); rows without an item only
    move the watermark, which trails the greatest ts by 1 ms. Items share
    ``buckets`` states that count views per pane of ``slide_s``, not per window.
    A window is summed from its panes when it closes, so a late view still
    counts in those of its windows that are open. Each bucket returns its own
    best ``n``: window_end (epoch seconds), item_id, views.
    """
    width = size_s // slide_s

    def with_all_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds a row without a view for every bucket: each must know which windows closed before its first view."""
        for i, batch in enumerate(batches):
            if i == 0:
                nothing = pa.nulls(buckets, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), nothing, nothing], ["_bucket", "item_id", "ts"])
            yield batch

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        closed, *kept = state.get if state.exists else (0, [], [], [])
        item, pane, views = (np.array(x, np.int64) for x in kept)
        for pdf in () if state.hasTimedOut else batches:
            new = pdf[(pdf["item_id"].notna() & pdf["pane"].notna()).to_numpy()]
            item, pane = np.append(item, new["item_id"].to_numpy(np.int64)), np.append(pane, new["pane"].to_numpy(np.int64))
            views = np.append(views, np.ones(len(new), np.int64))
        order = np.lexsort((pane, item))
        item, pane, views = item[order], pane[order], views[order]
        starts = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (pane[1:] != pane[:-1]))[: len(item)])
        if len(item):
            item, pane, views = item[starts], pane[starts], np.add.reduceat(views, starts)
        closing = max(closed, state.getCurrentWatermarkMs() // (slide_s * 1000))
        if closing > closed and len(item):
            end, best, seen = _best_per_window(item, pane, views, closed + 1, closing, width, n)
            yield pd.DataFrame({"window_end": end * slide_s, "item_id": best, "views": seen})
        still = pane + width > closing
        state.update((closing, item[still].tolist(), pane[still].tolist(), views[still].tolist()))
        _set_timer(state, 0)

    dealt = views.select(_bucket("item_id", buckets), "item_id", "ts").mapInArrow(with_all_buckets, "_bucket int, item_id long, ts long")
    # Spark drops rows behind the watermark. A view is late for good only when its last window has closed, so its event time is that much later.
    event_time = F.timestamp_seconds(F.col("ts") + size_s)
    panes = dealt.select("_bucket", "item_id", F.floor(F.col("ts") / slide_s).alias("pane"), event_time.alias("_et"))
    panes = panes.withWatermark("_et", f"{size_s * 1000 + 1} milliseconds")
    return panes.groupBy("_bucket").applyInPandasWithState(step, SLIDING_OUT, SLIDING_STATE, "append", GroupStateTimeout.EventTimeTimeout)
