"""What reviews say over time and in words: rating changes, complaint terms and a volume forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import utc_date
from reviewlake.operators.analytics import NEGATIVE_MAX, POSITIVE_MIN

# Days in the "last year" that a product's past is compared with.
RECENT_DAYS = 365


def terms(text: Column) -> Column:
    """Lower-cased runs of Unicode letters, combining marks and decimal digits, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0), F.lower)


def product_rating_change(reviews: DataFrame) -> DataFrame:
    """Mean rating of each product in the last year against everything before it.

    The last year ends with the latest review of any product.  Products reviewed in only one of
    the two periods are left out, as are ratings outside 1 to 5 and reviews without a time.
    """
    dated = reviews.where(
        "asin IS NOT NULL AND rating BETWEEN 1 AND 5 AND timestamp > 0"
    ).select("asin", "rating", utc_date("timestamp").alias("day"))
    latest = dated.agg(F.max("day")).scalar()
    recent = F.col("day") > F.date_sub(latest, RECENT_DAYS)
    return (
        dated.withColumn("recent", recent).groupBy("asin")
        .agg(
            F.count_if("recent").alias("recent_reviews"),
            F.avg(F.when(F.col("recent"), F.col("rating"))).alias("recent_avg"),
            F.count_if(~F.col("recent")).alias("past_reviews"),
            F.avg(F.when(~F.col("recent"), F.col("rating"))).alias("past_avg"),
        )
        .where("recent_reviews > 0 AND past_reviews > 0")
        .withColumn("fell", F.col("recent_avg") < F.col("past_avg"))
    )


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """How much more often each word occurs in negative reviews than in positive ones.

    A review counts once for each word it holds.  ``lift`` is the ratio of the two shares, NULL for
    words that no positive review holds.
    """
    rated = reviews.where(
        F.col("text").isNotNull()
        & ((F.col("rating") <= NEGATIVE_MAX) | (F.col("rating") >= POSITIVE_MIN))
    ).select("text", (F.col("rating") <= NEGATIVE_MAX).alias("negative"))
    negatives = rated.agg(F.count_if("negative")).scalar()
    positives = rated.agg(F.count_if(~F.col("negative"))).scalar()
    return (
        rated.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term"), "negative")
        .groupBy("term")
        .agg(
            F.count_if("negative").alias("negative_reviews"),
            F.count_if(~F.col("negative")).alias("positive_reviews"),
        )
        .withColumn("negative_share", F.try_divide("negative_reviews", negatives))
        .withColumn("positive_share", F.try_divide("positive_reviews", positives))
        .withColumn("lift", F.try_divide("negative_share", "positive_share"))
    )


def review_forecast(reviews: DataFrame, months: int = 12) -> DataFrame:
    """Reviews expected in each of the next 1 to 12 months: (month, same_month_last_year, expected_reviews).

    Each month is expected to repeat the same month a year earlier, scaled by the growth of the last
    twelve months over the twelve before.  The month of the latest review counts only if that
    review is from its last day.  Without reviews in the earlier twelve months growth is taken as 1.
    """
    daily = reviews.where("timestamp > 0").groupBy(utc_date("timestamp").alias("day")).count()
    latest = daily.agg(F.max("day")).scalar()
    # first month to forecast
    start = F.trunc(F.date_add(latest, 1), "month")
    monthly = (
        daily.withColumn("month", F.trunc("day", "month")).groupBy("month").agg(F.sum("count").alias("reviews"))
        .withColumn("ahead", F.months_between(F.col("month"), start).cast("int"))
        .where("ahead BETWEEN -24 AND -1")
    )
    last_year = F.sum(F.when(F.col("ahead") >= -12, F.col("reviews")))
    growth = monthly.agg(
        F.coalesce(F.try_divide(last_year, F.sum(F.when(F.col("ahead") < -12, F.col("reviews")))), F.lit(1.0))
    ).scalar()
    coming = reviews.sparkSession.range(-12, months - 12).select(F.col("id").cast("int").alias("ahead"))
    return coming.join(monthly, "ahead", "left").select(
        F.add_months(start, F.col("ahead") + 12).alias("month"),
        F.coalesce("reviews", F.lit(0)).alias("same_month_last_year"),
        (F.coalesce("reviews", F.lit(0)) * growth).alias("expected_reviews"),
    ).where("month IS NOT NULL").orderBy("month")
