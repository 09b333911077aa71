"""What differs between two versions of a review table, such as before and after a load.

Each version is reduced to digests of ranges: the rows of one year whose keys share a hash bucket.
Only rows of ranges with differing digests are shuffled and compared key by key.  Stored digests
(:func:`range_digests`) also compare a table with a copy elsewhere, without reading its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import utc_date
from reviewlake.schema import RECORD_KEY, REVIEW_COLUMNS

BUCKETS = 1024
RANGE = ["review_year", "bucket"]


def _digest(columns: list[str]) -> Column:
    """A hash of a row's values; NULL differs from every value, in each column."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name), F.col(name).isNull())])


def _in_ranges(reviews: DataFrame, buckets: int) -> DataFrame:
    if "review_year" not in reviews.columns:
        reviews = reviews.withColumn("review_year", F.year(utc_date(F.col("timestamp"))))
    return reviews.select(
        # rows without a valid date have a range of their own
        F.coalesce("review_year", F.lit(-1)).alias("review_year"),
        F.pmod(_digest(RECORD_KEY), F.lit(buckets)).cast("int").alias("bucket"),
        *RECORD_KEY, _digest(REVIEW_COLUMNS).alias("digest"),
    )


def _sums() -> list[Column]:
    """Rows and sums of both halves of their digests: these tell how often a row is repeated, need no
    order, and fit a long for 2^31 rows."""
    return [
        F.count("digest").alias("rows"),
        F.coalesce(F.sum(F.shiftrightunsigned("digest", 32)), F.lit(0)).alias("high"),
        F.coalesce(F.sum(F.col("digest").bitwiseAND(2**32 - 1)), F.lit(0)).alias("low"),
    ]


def range_digests(reviews: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``review_year, bucket, rows, high, low``: one row for each range that has rows."""
    return _in_ranges(reviews, buckets).groupBy(*RANGE).agg(*_sums())


def differing_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """``review_year, bucket`` of the ranges whose digests differ or that only one side has."""
    # a range has one row on each side, so equal ones are met twice
    return (
        before.unionByName(after).groupBy(*before.columns).agg(F.count("*").alias("sides"))
        .where("sides = 1").select(*RANGE).distinct()
    )


def changed_keys(before: DataFrame, after: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Record keys whose rows differ between two versions of a table.

    Columns: the key; ``change``, which is ``added``, ``removed`` or ``changed``; ``rows_before`` and
    ``rows_after``.  Repeated rows count, the order of rows does not.  NULL key parts equal each other.
    """
    ranges = differing_ranges(range_digests(before, buckets), range_digests(after, buckets))
    sides = [
        _in_ranges(reviews, buckets).join(ranges, RANGE, "left_semi").withColumn("is_new", F.lit(new))
        for reviews, new in ((before, False), (after, True))
    ]
    figures = (
        sides[0].unionByName(sides[1]).groupBy(*RECORD_KEY, "is_new").agg(*_sums())
        .groupBy(*RECORD_KEY).agg(
            F.coalesce(F.max(F.when(~F.col("is_new"), F.col("rows"))), F.lit(0)).alias("rows_before"),
            F.coalesce(F.max(F.when(F.col("is_new"), F.col("rows"))), F.lit(0)).alias("rows_after"),
            F.count_distinct("rows", "high", "low").alias("versions"), F.count("*").alias("sides"),
        )
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return figures.where("sides = 1 OR versions = 2").select(
        *RECORD_KEY, change.alias("change"), "rows_before", "rows_after"
    )
