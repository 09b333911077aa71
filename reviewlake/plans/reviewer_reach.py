"""Distinct reviewers per product over months, quarters and years, from stored monthly summaries.

Distinct counts don't add up, but sketches of the reviewers merge.  One is stored for each product
and month, so longer periods need no reviews, and new reviews change the months they fall in only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.columns import utc_date
from reviewlake.session import discard, exists, scratch_dir, stage

#: Binary logarithm of a sketch's size: about 1.2% standard error; small counts are nearly exact.
SKETCH_SIZE = 13
PERIODS = ["month", "quarter", "year"]
SUMMARY_SCHEMA = "asin string, review_count long, reviewers binary, month date"


def monthly_summaries(reviews: DataFrame) -> DataFrame:
    """``asin, review_count, reviewers, month``: a sketch of the reviewers of each product and month.

    Reviews without product, reviewer or time are left out.
    """
    month = F.trunc(utc_date("timestamp"), "month").alias("month")
    return (
        reviews.where("asin IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("asin", month)
        .agg(F.count("*").alias("review_count"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("reviewers"))
        .select("asin", "review_count", "reviewers", "month")
    )


def read_summaries(spark: SparkSession, location: str) -> DataFrame:
    """The summaries stored at ``location``, none if nothing is there."""
    if exists(spark, location):
        return spark.read.schema(SUMMARY_SCHEMA).parquet(location)
    return spark.createDataFrame([], SUMMARY_SCHEMA)


def add_reviews(reviews: DataFrame, location: str) -> None:
    """Add reviews to the summaries at ``location``, rewriting only the months that they fall in.

    Reviews that are added again count again in ``review_count``, but not as reviewers.
    """
    spark = reviews.sparkSession
    staging = scratch_dir(spark, "monthly-summaries")
    new = stage(monthly_summaries(reviews), f"{staging}/new")
    months = F.broadcast(new.select("month").distinct())
    stored = read_summaries(spark, location).join(months, "month", "left_semi").select(new.columns)
    merged = new.unionByName(stored).groupBy("asin", "month").agg(
        F.sum("review_count").alias("review_count"), F.hll_union_agg("reviewers").alias("reviewers")
    )
    (
        stage(merged, f"{staging}/merged")
        .repartitionByRange("month", "asin")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
        .parquet(location)
    )
    discard(spark, staging)


def reviewer_reach(summaries: DataFrame) -> DataFrame:
    """``asin, period, period_start, review_count, unique_reviewers`` of every month, quarter and year
    that a product has reviews in; the reviewers are an estimate."""
    period = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in PERIODS
    ])).alias("of")
    return (
        summaries.select("asin", "review_count", "reviewers", period)
        .groupBy("asin", "of.period", "of.period_start")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("unique_reviewers"),
        )
    )
