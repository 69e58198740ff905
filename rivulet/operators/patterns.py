"""Ordered pattern matching over keyed event sequences.

Stages are named predicates in a fixed order. For every non-empty subset of
stages (kept in stage order) and every row meeting the subset's first stage,
a match starts at that row; each later stage takes the first later row of the
same key meeting it. A subset whose stage finds no row gives no match.

The search goes from the last stage back. Once every row knows the nearest
later match of each subset of the stages after some stage, a row meeting that
stage only puts itself in front of them. All stages scan the same sorted rows,
so the table is shuffled once, by key and chunk. A match that leaves its chunk
notes which subset is still open; one summary row per chunk completes it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stage_subsets(names: list[str]) -> list[list[str]]:
    """Every non-empty subset of ``names``, each in the given order."""
    out = []
    for k in range(1, len(names) + 1):
        out.extend([list(c) for c in combinations(names, k)])
    return out


def _completed(match: Column, later: Column) -> Column:
    """The steps of a match, with those of its open subset from the chunks after it; NULL if these hold none."""
    return F.when(match["open"].isNull(), match["steps"]).otherwise(F.concat(match["steps"], F.get(later, match["open"])))


def _put_before(step: Column) -> Callable[[Column, Column], Column]:
    """Puts a step before a match; where the chunk holds none, the match's subset stays open."""

    def put(match: Column, subset: Column) -> Column:
        steps = F.when(match.isNull(), step).otherwise(F.concat(step, match["steps"]))
        return F.struct(steps.alias("steps"), F.when(match.isNull(), subset).otherwise(match["open"]).alias("open"))

    return put


def pattern_match(df: DataFrame, key: str, order: list[str], stages: dict[str, Column], carry: list[str], chunk: Column) -> DataFrame:
    """Rows ``key, start_<c>..., stages, stage, <c>...`` for every stage of every match.

    ``stages`` maps stage name to predicate, in pattern order; ``carry`` are
    the columns identifying a row (such as partition and offset); ``order``
    must be unique within a key; ``chunk`` never decreases along it (for
    example the day of the first order column) and splits a key's rows for the
    scans. Rows whose key or chunk is NULL take no part.
    """
    names = list(stages)
    columns = [c for c in dict.fromkeys([*carry, *order]) if c != key]
    step_type = f"struct<stage:string,{','.join(f'`{c}`:{df.schema[c].dataType.simpleString()}' for c in carry)}>"
    match_type = f"struct<steps:array<{step_type}>,open:int>"

    # Subsets are numbered from the last stage back: stage i adds itself alone, then itself before each subset so far.
    none = F.array().cast(f"array<{match_type}>")
    rows = df.select(key, *columns, *[p.alias(f"_is{i}") for i, p in enumerate(stages.values())], chunk.alias("_chunk"), none.alias("_here"), none.alias("_after"))
    rows = rows.where(F.col(key).isNotNull() & F.col("_chunk").isNotNull())
    back = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    rows = rows.withColumn("_opens_chunk", F.lead(F.lit(1)).over(back).isNull())
    for i in reversed(range(len(names))):
        step = F.array(F.struct(F.lit(names[i]).alias("stage"), *carry)).cast(f"array<{step_type}>")
        alone = F.struct(step.alias("steps"), F.lit(None).cast("int").alias("open"))
        found = F.concat(F.array(alone), F.transform("_after", _put_before(step))).cast(f"array<{match_type}>")
        missing = F.array_repeat(F.lit(None).cast(match_type), 1 << (len(names) - 1 - i))
        rows = rows.withColumn("_found", F.when(F.col(f"_is{i}"), found))
        rows = rows.withColumn("_next", F.last("_found", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)))
        rows = rows.withColumn("_here", F.concat("_here", F.coalesce("_found", missing)))
        rows = rows.withColumn("_after", F.concat("_after", F.coalesce("_next", missing)))

    # The first row of a chunk sees the nearest match of every subset in it; chunks are scanned in the same way.
    first = F.zip_with("_here", "_after", lambda here, after: F.coalesce(here, after))
    later = rows.where("_opens_chunk").select(key, "_chunk", first.alias("_first"), F.array().cast(f"array<array<{step_type}>>").alias("_later"))
    chunks_back = Window.partitionBy(key).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    for size in (1 << i for i in range(len(names))):
        own = F.slice("_first", size, size)
        later = later.withColumn("_found", F.when(own[0].isNotNull(), F.transform(own, lambda m: _completed(m, F.col("_later")))))
        later = later.withColumn("_next", F.last("_found", ignorenulls=True).over(chunks_back))
        missing = F.array_repeat(F.lit(None).cast(f"array<{step_type}>"), size)
        later = later.withColumn("_later", F.concat("_later", F.coalesce("_next", missing)))

    starts = [F.col(c).alias(f"start_{c}") for c in carry]
    met = rows.where(F.exists("_here", lambda m: m.isNotNull())).join(later.select(key, "_chunk", "_later"), [key, "_chunk"], "inner")
    matches = F.array_compact(F.transform("_here", lambda m: F.when(m.isNotNull(), _completed(m, F.col("_later")))))
    out = met.select(key, *starts, F.explode(matches).alias("_steps"))
    out = out.select(key, *[f"start_{c}" for c in carry], F.array_join("_steps.stage", ",").alias("stages"), F.explode("_steps").alias("_s"))
    return out.select(key, *[f"start_{c}" for c in carry], "stages", F.col("_s.stage").alias("stage"), *[F.col(f"_s.{c}").alias(c) for c in carry])
