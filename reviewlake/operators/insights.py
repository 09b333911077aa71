"""Headline insights derived from the analytic queries.

Each insight is computed on Spark from small aggregates of the review table, never from
rows collected to the driver.  One-row results are stacked and collapsed into one row
(:func:`reviewlake.functions.frames.side_by_side`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import month_name, round_half_even, utc_date
from reviewlake.functions.frames import side_by_side
from reviewlake.operators.analytics import (
    NEGATIVE_MAX,
    POSITIVE_MIN,
    rating_distribution,
    reviews_by_month,
)

POSITIVE_SENTIMENT_MIN = 3.5


def sentiment_shares(reviews: DataFrame) -> DataFrame:
    """High (>= 4) and low (<= 2) rating shares as sums of already-rounded percentages."""
    dist = rating_distribution(reviews)
    p = F.col("percentage")
    return dist.agg(
        round_half_even(
            F.coalesce(F.sum(F.when(F.col("rating") >= POSITIVE_MIN, p)), F.lit(0.0))
        ).alias("high_ratings_pct"),
        round_half_even(
            F.coalesce(F.sum(F.when(F.col("rating") <= NEGATIVE_MAX, p)), F.lit(0.0))
        ).alias("low_ratings_pct"),
    )


def sentiment_label(avg_rating, threshold: float = POSITIVE_SENTIMENT_MIN):
    """'positive' when the mean rating reaches ``threshold``, else 'mixed' (also NULL)."""
    return F.when(avg_rating >= threshold, F.lit("positive")).otherwise(F.lit("mixed"))


def overall_sentiment(reviews: DataFrame, threshold: float = POSITIVE_SENTIMENT_MIN) -> DataFrame:
    """Mean rating and 'positive' when it reaches ``threshold``, else 'mixed'."""
    return reviews.agg(F.avg("rating").alias("avg_rating")).select(
        "avg_rating", sentiment_label(F.col("avg_rating"), threshold).alias("sentiment")
    )


def named_months(reviews: DataFrame) -> DataFrame:
    """Monthly seasonality with three-letter month names."""
    return reviews_by_month(reviews).select(
        "review_month",
        month_name(F.col("review_month")).alias("month_name"),
        "review_count",
        "avg_rating",
    )


def year_month_counts(reviews: DataFrame) -> DataFrame:
    """Rows, rating sum and rated rows per UTC (year, month): at most 12 rows a year."""
    d = utc_date(F.col("timestamp"))
    return (
        reviews.filter(F.col("timestamp").isNotNull())
        .groupBy(F.year(d).alias("y"), F.month(d).alias("m"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
        )
    )


def _peaks(ym: DataFrame) -> DataFrame:
    years = ym.groupBy("y").agg(F.sum("n").alias("n"))
    months = ym.groupBy("m").agg(F.sum("n").alias("n"))
    # Most rows first; ties go to the earlier year or month.
    peak_year = years.agg(F.max_by("y", F.struct(F.col("n"), -F.col("y"))).alias("peak_year"))
    peak_month = months.agg(F.max_by("m", F.struct(F.col("n"), -F.col("m"))).alias("_pm"))
    return side_by_side(peak_year, peak_month).select(
        F.col("peak_year").cast("int").alias("peak_year"),
        month_name(F.col("_pm")).alias("peak_month"),
    )


def peak_periods(reviews: DataFrame) -> DataFrame:
    """The year and the calendar month (name) with the most reviews."""
    return _peaks(year_month_counts(reviews))


def _yearly(ym: DataFrame) -> DataFrame:
    return ym.groupBy("y").agg(
        F.sum("n").alias("n"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated").cast("double")).alias("avg_rating"),
    )


def _trend(yearly: DataFrame) -> DataFrame:
    t = yearly.agg(
        F.min("y").alias("first_year"),
        F.max("y").alias("last_year"),
        F.min_by("avg_rating", F.col("y")).alias("first_avg"),
        F.max_by("avg_rating", F.col("y")).alias("last_avg"),
    )
    improving = F.coalesce(F.col("last_avg") > F.col("first_avg"), F.lit(False))
    return t.select(
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        "first_avg",
        "last_avg",
        F.when(improving, F.lit("improving")).otherwise(F.lit("declining")).alias("trend"),
    )


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Whether the last year's mean rating exceeds the first year's."""
    yearly = (
        reviews.filter(F.col("timestamp").isNotNull())
        .groupBy(F.year(utc_date(F.col("timestamp"))).alias("y"))
        .agg(F.avg("rating").alias("avg_rating"))
    )
    return _trend(yearly)


def _pace(yearly: DataFrame) -> DataFrame:
    return yearly.agg(
        F.count(F.lit(1)).alias("years_with_data"),
        F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "avg_reviews_per_year"
        ),
    )


def yearly_pace(reviews: DataFrame) -> DataFrame:
    """Number of years with reviews and mean reviews per such year."""
    yearly = (
        reviews.filter(F.col("timestamp").isNotNull())
        .groupBy(F.year(utc_date(F.col("timestamp"))).alias("y"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _pace(yearly)


def analysis_report(reviews: DataFrame, threshold: float = POSITIVE_SENTIMENT_MIN) -> DataFrame:
    """The headline findings of the review analysis as one row.

    Three scans of the review table feed it: a global aggregate (rows, distinct products
    and users, mean rating), the per-rating counts behind the rating shares, and the
    per-(year, month) counts behind peaks, trend and pace.
    """
    totals = reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("asin").alias("unique_products"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("rating").alias("avg_rating"),
    )
    ym = year_month_counts(reviews)
    yearly = _yearly(ym)
    trend = _trend(yearly).select("trend")
    return (
        side_by_side(totals, sentiment_shares(reviews), _peaks(ym), trend, _pace(yearly))
        .select(
            "total_reviews",
            "unique_products",
            "unique_users",
            "avg_rating",
            "high_ratings_pct",
            "low_ratings_pct",
            sentiment_label(F.col("avg_rating"), threshold).alias("sentiment"),
            "peak_year",
            "peak_month",
            "trend",
            "years_with_data",
            "avg_reviews_per_year",
        )
    )


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL over a view named ``reviews``, used by the test-suite.
# ---------------------------------------------------------------------------------------

_D = """(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER))"""
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_DIST = """dist AS (
  SELECT rating, round_even(CAST(count(*) AS DOUBLE) * 100.0
         / CAST(sum(count(*)) OVER () AS DOUBLE) * 100.0, 0) / 100.0 AS percentage
  FROM reviews WHERE rating IS NOT NULL GROUP BY rating)"""
_YM = f"""ym AS (
  SELECT CAST(year({_D}) AS INTEGER) AS y, CAST(month({_D}) AS INTEGER) AS m, count(*) AS n,
         sum(rating) AS rs, count(rating) AS rc
  FROM reviews WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
yearly AS (SELECT y, sum(n) AS n, sum(rs) / nullif(sum(rc), 0) AS a FROM ym GROUP BY y),
monthly AS (SELECT m, sum(n) AS n FROM ym GROUP BY m)"""

SENTIMENT_SHARES_SQL = f"""
WITH {_DIST}
SELECT round_even(coalesce(sum(percentage) FILTER (WHERE rating >= 4), 0.0) * 100, 0) / 100
         AS high_ratings_pct,
       round_even(coalesce(sum(percentage) FILTER (WHERE rating <= 2), 0.0) * 100, 0) / 100
         AS low_ratings_pct
FROM dist
"""

OVERALL_SENTIMENT_SQL = """
SELECT avg(rating) AS avg_rating,
       CASE WHEN avg(rating) >= 3.5 THEN 'positive' ELSE 'mixed' END AS sentiment
FROM reviews
"""

NAMED_MONTHS_SQL = f"""
SELECT CAST(month({_D}) AS INTEGER) AS review_month,
       {_MONTHS}[CAST(month({_D}) AS INTEGER)] AS month_name,
       count(*)::BIGINT AS review_count, avg(rating) AS avg_rating
FROM reviews WHERE "timestamp" IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

PEAK_PERIODS_SQL = f"""
WITH {_YM}
SELECT (SELECT y FROM yearly ORDER BY n DESC, y LIMIT 1) AS peak_year,
       (SELECT {_MONTHS}[m] FROM monthly ORDER BY n DESC, m LIMIT 1) AS peak_month
"""

RATING_TREND_SQL = f"""
WITH y AS (SELECT CAST(year({_D}) AS INTEGER) AS y, avg(rating) AS a
           FROM reviews WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT min(y) AS first_year, max(y) AS last_year, arg_min(a, y) AS first_avg,
       arg_max(a, y) AS last_avg,
       CASE WHEN arg_max(a, y) > arg_min(a, y) THEN 'improving' ELSE 'declining' END AS trend
FROM y
"""

YEARLY_PACE_SQL = f"""
WITH y AS (SELECT year({_D}) AS y, count(*) AS n FROM reviews
           WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT count(*)::BIGINT AS years_with_data,
       CAST(sum(n) AS DOUBLE) / nullif(count(*), 0) AS avg_reviews_per_year
FROM y
"""

ANALYSIS_REPORT_SQL = f"""
WITH {_DIST}, {_YM}
SELECT count(*)::BIGINT AS total_reviews, count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users, avg(rating) AS avg_rating,
       (SELECT round_even(coalesce(sum(percentage) FILTER (WHERE rating >= 4), 0.0) * 100, 0) / 100
          FROM dist) AS high_ratings_pct,
       (SELECT round_even(coalesce(sum(percentage) FILTER (WHERE rating <= 2), 0.0) * 100, 0) / 100
          FROM dist) AS low_ratings_pct,
       CASE WHEN avg(rating) >= 3.5 THEN 'positive' ELSE 'mixed' END AS sentiment,
       (SELECT y FROM yearly ORDER BY n DESC, y LIMIT 1) AS peak_year,
       (SELECT {_MONTHS}[m] FROM monthly ORDER BY n DESC, m LIMIT 1) AS peak_month,
       (SELECT CASE WHEN arg_max(a, y) > arg_min(a, y) THEN 'improving' ELSE 'declining' END
          FROM yearly) AS trend,
       (SELECT count(*) FROM yearly)::BIGINT AS years_with_data,
       (SELECT CAST(sum(n) AS DOUBLE) / nullif(count(*), 0) FROM yearly) AS avg_reviews_per_year
FROM reviews
"""
