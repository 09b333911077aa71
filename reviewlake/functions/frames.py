"""Helpers for combining small aggregate results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates, each with its own columns, into one row.

    The rows are stacked (``unionByName`` with missing columns as NULL) and collapsed by a
    global aggregate that takes each column's single value.  No join is involved.
    """
    columns = [c for f in frames for c in f.columns]
    if len(set(columns)) != len(columns):
        raise ValueError(f"column names must be distinct: {columns}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
