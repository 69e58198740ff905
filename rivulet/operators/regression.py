"""Linear models fitted from sums, so that tasks and time windows can be merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_squares(rows: DataFrame, keys: list[str | Column], features: list[Column], target: Column, ridge: float = 1e-6) -> DataFrame:
    """One linear model per group: the keys, ``rows`` (how many) and ``weights``.

    The weights, the constant term first, minimise the squared error plus
    ``ridge`` times their own squares, which also settles features that say the
    same or nothing. Tasks add up products of the columns and send one row per
    group; only that row of sums is solved. Rows with a NULL feature or target
    take no part.
    """
    columns = [F.lit(1.0), *(f.cast("double") for f in features), target.cast("double")]
    names = [f"_x{i}" for i in range(len(columns))]
    keyed = rows.select(*keys, *[c.alias(n) for c, n in zip(columns, names, strict=True)]).dropna(subset=names)
    key_names = [c for c in keyed.columns if c not in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names)) if i < len(features) + 1]
    sums = keyed.groupBy(*key_names).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("weights")
    )
    size = len(features) + 1

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = tuple(np.array(pairs).T)
        for batch in batches:
            products = np.zeros((len(batch), size + 1, size + 1))
            products[:, *at] = batch.column("weights").flatten().to_numpy().reshape(len(batch), -1)
            square = products[:, :size, :size]
            square = square + np.triu(square, 1).transpose(0, 2, 1) + ridge * np.eye(size)
            weights = np.linalg.solve(square, products[:, :size, size:])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * size, pa.int32()), pa.array(weights.ravel()))
            yield batch.set_column(batch.schema.get_field_index("weights"), "weights", lists)

    return sums.mapInArrow(solve, sums.schema)


def linear_score(weights: Column, features: list[Column]) -> Column:
    """What a model of ``least_squares`` predicts; NULL if a feature is."""
    terms = [F.get(weights, F.lit(i + 1)) * f.cast("double") for i, f in enumerate(features)]
    return sum(terms, F.get(weights, F.lit(0)))
