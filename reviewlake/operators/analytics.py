"""Analytic queries over the review table.

Every function takes the review DataFrame (the ten stored columns; the date columns are
derived here from ``timestamp`` in UTC) and returns a lazy DataFrame.  Aggregations are
plain ``groupBy().agg()`` so Spark runs a partial (map-side) aggregate before the shuffle;
this keeps a product or reviewer that holds a large share of all rows from landing in one
task.  Top-k results use ``orderBy().limit()``, which Spark plans as a per-partition
top-k (``TakeOrderedAndProject``) instead of a global sort, and every top-k breaks ties
on its group key so results are deterministic.  Shares over all groups (``sum() over ()``)
are taken only after aggregation, when a handful of rows remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import pct, utc_date
from reviewlake.functions.frames import side_by_side

POSITIVE_MIN = 4.0
NEGATIVE_MAX = 2.0

RATING_CATEGORY_LABELS = {
    "positive": "Positive (4-5 stars)",
    "neutral": "Neutral (3 stars)",
    "negative": "Negative (1-2 stars)",
}

# Text-length bands in UTF-8 bytes: (upper bound exclusive, label); the last has no bound.
TEXT_LENGTH_BANDS = [
    (50, "Short (<50 chars)"),
    (200, "Medium (50-200 chars)"),
    (500, "Long (200-500 chars)"),
    (None, "Very Long (500+ chars)"),
]

# Title-length bands in UTF-8 bytes; a length of 0 is its own band.
TITLE_LENGTH_BANDS = [
    (1, "No Title"),
    (20, "Short Title"),
    (50, "Medium Title"),
    (None, "Long Title"),
]

# Reviewer segments by number of reviews: (upper bound inclusive, label).
USER_SEGMENTS = [
    (1, "Single Review"),
    (5, "Occasional Reviewer (2-5)"),
    (20, "Active Reviewer (6-20)"),
    (None, "Power Reviewer (20+)"),
]


def _band(value: Column, bands: list, inclusive: bool = False) -> Column:
    expr = None
    for bound, label in bands:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
            break
        cond = value <= bound if inclusive else value < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def user_segment(review_count: Column) -> Column:
    """Reviewer segment label for a per-user review count."""
    return _band(review_count, USER_SEGMENTS, inclusive=True)


def with_review_dates(df: DataFrame) -> DataFrame:
    """Add review_date, review_year and review_month (UTC) derived from ``timestamp``."""
    d = utc_date(F.col("timestamp"))
    return df.withColumns(
        {
            "review_date": d,
            "review_year": F.year(d),
            "review_month": F.month(d),
        }
    )


def _dated(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("timestamp").isNotNull()).withColumn(
        "_d", utc_date(F.col("timestamp"))
    )


def dataset_overview(reviews: DataFrame) -> DataFrame:
    """Rows, distinct products, users and years, and first and last review date."""
    d = utc_date(F.col("timestamp"))
    return reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("asin").alias("unique_products"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct(F.year(d)).alias("years_covered"),
        F.min(d).alias("earliest_review"),
        F.max(d).alias("latest_review"),
    )


def approx_dataset_overview(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dataset_overview`` with HyperLogLog++ distinct counts (no distinct shuffle)."""
    d = utc_date(F.col("timestamp"))
    total = F.count(F.lit(1))
    return reviews.agg(
        total.alias("total_reviews"),
        F.least(F.approx_count_distinct("asin", rsd), total).alias("unique_products"),
        F.least(F.approx_count_distinct("user_id", rsd), total).alias("unique_users"),
        F.least(F.approx_count_distinct(F.year(d), rsd), total).alias("years_covered"),
        F.min(d).alias("earliest_review"),
        F.max(d).alias("latest_review"),
    )


def missing_values(reviews: DataFrame, sentinels_as_missing: bool = False) -> DataFrame:
    """NULL counts of the key columns; optionally count '' text, 0.0 rating and 0 time too."""

    def missing(c: str, sentinel=None) -> Column:
        cond = F.col(c).isNull()
        if sentinels_as_missing and sentinel is not None:
            cond = cond | (F.col(c) == F.lit(sentinel))
        return F.count_if(cond)

    return reviews.agg(
        missing("rating", 0.0).alias("missing_ratings"),
        missing("title", "").alias("missing_titles"),
        missing("text", "").alias("missing_text"),
        missing("asin", "").alias("missing_asin"),
        missing("user_id", "").alias("missing_user_id"),
        missing("timestamp", 0).alias("missing_timestamp"),
    )


def completeness(reviews: DataFrame, sentinels_as_missing: bool = False) -> DataFrame:
    """Percentage of rows with a value per key column (NULL on empty input).

    By default only NULL is missing; with ``sentinels_as_missing`` a 0.0 rating and ''
    text count as missing too.
    """
    n = F.count(F.lit(1))

    def present(c: str, sentinel) -> Column:
        if sentinels_as_missing:
            return F.count_if(F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel)))
        return F.count(c)

    return reviews.agg(
        *[
            pct(present(c, sentinel), n).alias(f"{c}_completeness")
            for c, sentinel in [
                ("rating", 0.0),
                ("title", ""),
                ("text", ""),
                ("asin", ""),
                ("user_id", ""),
            ]
        ]
    )


def _with_share(counts: DataFrame, count_col: str = "count") -> DataFrame:
    # counts holds one row per group; the un-partitioned window runs on those few rows only.
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("percentage", pct(F.col(count_col), total))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count and share of every distinct non-NULL rating, ordered by rating."""
    counts = (
        reviews.filter(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _with_share(counts).orderBy("rating")


def rating_stats(reviews: DataFrame) -> DataFrame:
    """Mean, extremes, exact interpolated quartiles and population deviation of ratings.

    Spark's exact ``percentile`` keeps a count per distinct value, which stays small for a
    low-cardinality column such as the star rating.
    """
    r = F.col("rating")
    q = F.percentile(r, [0.25, 0.5, 0.75])
    return (
        reviews.filter(r.isNotNull())
        .agg(
            F.avg(r).alias("avg_rating"),
            F.min(r).alias("min_rating"),
            F.max(r).alias("max_rating"),
            q.alias("_q"),
            F.stddev_pop(r).alias("rating_stddev"),
        )
        .select(
            "avg_rating",
            "min_rating",
            "max_rating",
            F.col("_q")[1].alias("median_rating"),
            F.col("_q")[0].alias("q1_rating"),
            F.col("_q")[2].alias("q3_rating"),
            "rating_stddev",
        )
    )


def approx_rating_stats(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``rating_stats`` with quartiles from a quantile sketch (rank error <= n / accuracy)."""
    r = F.col("rating")
    q = F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy)
    return (
        reviews.filter(r.isNotNull())
        .agg(
            F.avg(r).alias("avg_rating"),
            F.min(r).alias("min_rating"),
            F.max(r).alias("max_rating"),
            q.alias("_q"),
            F.stddev_pop(r).alias("rating_stddev"),
        )
        .select(
            "avg_rating",
            "min_rating",
            "max_rating",
            F.col("_q")[1].alias("median_rating"),
            F.col("_q")[0].alias("q1_rating"),
            F.col("_q")[2].alias("q3_rating"),
            "rating_stddev",
        )
    )


def helpful_vote_quantiles(reviews: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Count, sketch-based p50/p90/p99 and maximum of helpful votes per review."""
    v = F.col("helpful_vote")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        reviews.filter(v.isNotNull())
        .agg(F.count(v).alias("reviews"), q.alias("_q"), F.max(v).alias("max_votes"))
        .select(
            "reviews",
            F.col("_q")[0].cast("long").alias("p50_votes"),
            F.col("_q")[1].cast("long").alias("p90_votes"),
            F.col("_q")[2].cast("long").alias("p99_votes"),
            "max_votes",
        )
    )


def reviews_by_year(reviews: DataFrame) -> DataFrame:
    """Per UTC year: rows, mean rating, distinct products and users."""
    return (
        _dated(reviews)
        .groupBy(F.year("_d").alias("review_year"))
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("asin").alias("unique_products"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .orderBy("review_year")
    )


def approx_reviews_by_year(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``reviews_by_year`` with HyperLogLog++ distinct counts, capped by the row count."""
    n = F.count(F.lit(1))
    return (
        _dated(reviews)
        .groupBy(F.year("_d").alias("review_year"))
        .agg(
            n.alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.least(F.approx_count_distinct("asin", rsd), n).alias("unique_products"),
            F.least(F.approx_count_distinct("user_id", rsd), n).alias("unique_users"),
        )
        .orderBy("review_year")
    )


def reviews_by_month(reviews: DataFrame) -> DataFrame:
    """Per calendar month pooled over years: rows and mean rating."""
    return (
        _dated(reviews)
        .groupBy(F.month("_d").alias("review_month"))
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
        .orderBy("review_month")
    )


def top_months(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The k calendar months with the most reviews."""
    return (
        _dated(reviews)
        .groupBy(F.month("_d").alias("review_month"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.desc("review_count"), F.asc("review_month"))
        .limit(k)
    )


def most_reviewed_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most reviews, with mean rating and distinct reviewers."""
    return (
        reviews.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("user_id").alias("unique_reviewers"),
        )
        .orderBy(F.desc("review_count"), F.asc("asin"))
        .limit(k)
    )


def top_rated_products(reviews: DataFrame, k: int = 10, min_reviews: int = 10) -> DataFrame:
    """The k best-rated products among those with at least ``min_reviews`` rated reviews."""
    return (
        reviews.filter(F.col("asin").isNotNull() & F.col("rating").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_pop("rating").alias("rating_stddev"),
        )
        .filter(F.col("review_count") >= min_reviews)
        .orderBy(F.desc("avg_rating"), F.asc("asin"))
        .limit(k)
    )


def most_active_users(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k reviewers with the most reviews, with mean rating given and products reviewed."""
    return (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating_given"),
            F.count_distinct("asin").alias("unique_products_reviewed"),
        )
        .orderBy(F.desc("review_count"), F.asc("user_id"))
        .limit(k)
    )


def rating_category(rating: Column) -> Column:
    """Positive (>= 4), Neutral (= 3), Negative (<= 2); other values give NULL."""
    return (
        F.when(rating >= POSITIVE_MIN, F.lit(RATING_CATEGORY_LABELS["positive"]))
        .when(rating == 3.0, F.lit(RATING_CATEGORY_LABELS["neutral"]))
        .when(rating <= NEGATIVE_MAX, F.lit(RATING_CATEGORY_LABELS["negative"]))
    )


def rating_categories(reviews: DataFrame) -> DataFrame:
    """Count and share of rated reviews per sentiment category, by count descending."""
    counts = (
        reviews.filter(F.col("rating").isNotNull())
        .groupBy(rating_category(F.col("rating")).alias("rating_category"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _with_share(counts).orderBy(F.desc("count"), F.asc_nulls_last("rating_category"))


def text_length_buckets(reviews: DataFrame) -> DataFrame:
    """Rows and mean rating per review-text length band (UTF-8 bytes); empty text excluded."""
    t = F.col("text")
    return (
        reviews.filter(t.isNotNull() & (t != ""))
        .groupBy(_band(F.octet_length(t), TEXT_LENGTH_BANDS).alias("review_length_category"))
        .agg(F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg_rating"))
        .orderBy(F.desc("count"), F.asc("review_length_category"))
    )


def title_length_buckets(reviews: DataFrame) -> DataFrame:
    """Rows and mean rating per title length band (UTF-8 bytes); NULL title counts as ''."""
    n = F.octet_length(F.coalesce(F.col("title"), F.lit("")))
    return (
        reviews.groupBy(_band(n, TITLE_LENGTH_BANDS).alias("title_length_category"))
        .agg(F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg_rating"))
        .orderBy(F.desc("count"), F.asc("title_length_category"))
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Monthly series (first day of the UTC month): rows, mean rating, products, users."""
    return (
        _dated(reviews)
        .groupBy(F.trunc("_d", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("asin").alias("unique_products"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .orderBy("month")
    )


def helpful_votes(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Rows and mean rating for the k largest distinct helpful-vote values."""
    return (
        reviews.filter(F.col("helpful_vote").isNotNull())
        .groupBy("helpful_vote")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg_rating"))
        .orderBy(F.desc("helpful_vote"))
        .limit(k)
    )


def verified_impact(reviews: DataFrame) -> DataFrame:
    """Rows, mean rating and share per verified-purchase flag."""
    counts = (
        reviews.filter(F.col("verified_purchase").isNotNull())
        .groupBy("verified_purchase")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg_rating"))
    )
    return _with_share(counts).orderBy("verified_purchase")


def year_month_volume(reviews: DataFrame) -> DataFrame:
    """Rows and mean rating per UTC (year, month)."""
    return (
        _dated(reviews)
        .groupBy(F.year("_d").alias("year"), F.month("_d").alias("month"))
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
        .orderBy("year", "month")
    )


def product_performance(reviews: DataFrame, k: int = 20, min_reviews: int = 5) -> DataFrame:
    """The k products with the highest rounded share of positive reviews (>= min_reviews)."""
    r = F.col("rating")
    return (
        reviews.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            F.avg(r).alias("avg_rating"),
            F.count_if(r >= POSITIVE_MIN).alias("positive_reviews"),
            F.count_if(r <= NEGATIVE_MAX).alias("negative_reviews"),
        )
        .filter(F.col("total_reviews") >= min_reviews)
        .withColumn("positive_percentage", pct(F.col("positive_reviews"), F.col("total_reviews")))
        .orderBy(F.desc("positive_percentage"), F.desc("total_reviews"), F.asc("asin"))
        .limit(k)
    )


def user_review_counts(reviews: DataFrame) -> DataFrame:
    """Rows per non-NULL reviewer, as (user_id, n)."""
    return (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def user_engagement(reviews: DataFrame) -> DataFrame:
    """Reviewer segments by review count: users per segment and mean reviews per user."""
    return (
        user_review_counts(reviews)
        .groupBy(user_segment(F.col("n")).alias("user_type"))
        .agg(F.count(F.lit(1)).alias("user_count"), F.avg("n").alias("avg_reviews_per_user"))
        .orderBy(F.desc("user_count"), F.asc("user_type"))
    )


def product_scorecard(reviews: DataFrame) -> DataFrame:
    """One row per product with volume, reviewers, rating spread, votes and verified share."""
    r = F.col("rating")
    d = utc_date(F.col("timestamp"))
    vp = F.col("verified_purchase")
    return (
        reviews.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("user_id").alias("unique_reviewers"),
            F.avg(r).alias("avg_rating"),
            F.stddev_pop(r).alias("rating_stddev"),
            F.count_if(r >= POSITIVE_MIN).alias("positive_reviews"),
            F.count_if(r <= NEGATIVE_MAX).alias("negative_reviews"),
            F.coalesce(F.sum("helpful_vote"), F.lit(0)).cast("long").alias("total_helpful_votes"),
            F.try_divide(F.count_if(vp == 1).cast("double"), F.count(vp).cast("double")).alias(
                "verified_share"
            ),
            F.min(d).alias("first_review"),
            F.max(d).alias("last_review"),
        )
        .select(
            "asin",
            "review_count",
            "unique_reviewers",
            "avg_rating",
            "rating_stddev",
            "positive_reviews",
            "negative_reviews",
            pct(F.col("positive_reviews"), F.col("review_count")).alias("positive_percentage"),
            "total_helpful_votes",
            "verified_share",
            "first_review",
            "last_review",
        )
    )


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: activity, products, mean rating given, segment, active period."""
    d = utc_date(F.col("timestamp"))
    return (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("asin").alias("unique_products"),
            F.avg("rating").alias("avg_rating_given"),
            F.coalesce(F.sum("helpful_vote"), F.lit(0)).cast("long").alias("helpful_votes"),
            F.min(d).alias("first_review"),
            F.max(d).alias("last_review"),
        )
        .select(
            "user_id",
            "review_count",
            "unique_products",
            "avg_rating_given",
            "helpful_votes",
            user_segment(F.col("review_count")).alias("user_type"),
            "first_review",
            "last_review",
        )
    )


# Ratings accepted as in range: whole and half stars from 1 to 5.
VALID_RATINGS = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def data_quality_report(reviews: DataFrame) -> DataFrame:
    """One row of NULL, sentinel, out-of-range and repetition counts.

    Three aggregates are combined: column checks in one pass, whole-row repeats through a
    distinct (partial aggregation removes repeats before the shuffle) and repeated record
    keys through a key count.
    """
    r = F.col("rating")
    checks = reviews.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(F.col("asin").isNull()).alias("null_asin"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(r == 0.0).alias("zero_rating"),
        F.count_if(r.isNotNull() & (r != 0.0) & ~r.isin(*VALID_RATINGS)).alias(
            "out_of_range_rating"
        ),
        F.count_if(F.col("timestamp") == 0).alias("zero_timestamp"),
        F.count_if(F.col("text") == "").alias("empty_text"),
        F.count_if(F.col("title") == "").alias("empty_title"),
    )
    distinct_rows = reviews.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    key_cols = ["asin", "timestamp", "user_id"]
    repeated_keys = (
        reviews.select(*key_cols)
        .dropna(how="any")
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") >= 2).alias("repeated_keys"))
    )
    return (
        side_by_side(checks, distinct_rows, repeated_keys)
        .select(
            "total_rows",
            "null_rating",
            "null_asin",
            "null_user_id",
            "null_timestamp",
            "zero_rating",
            "out_of_range_rating",
            "zero_timestamp",
            "empty_text",
            "empty_title",
            (F.col("total_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
            "repeated_keys",
        )
    )


def load_profile(reviews: DataFrame) -> DataFrame:
    """Rows, distinct products and users, and UTC date range of what the table holds."""
    d = utc_date(F.col("timestamp"))
    return reviews.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_distinct("asin").alias("unique_products"),
        F.count_distinct("user_id").alias("unique_users"),
        F.min(d).alias("earliest"),
        F.max(d).alias("latest"),
    )


def verify_load(reviews: DataFrame) -> DataFrame:
    """Headline figures after a load, in one aggregate."""
    d = utc_date(F.col("timestamp"))
    return reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("asin").alias("unique_products"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("rating").alias("avg_rating"),
        F.min(d).alias("earliest_review"),
        F.max(d).alias("latest_review"),
    )


def verify_year_counts(reviews: DataFrame, year_col: str | None = None) -> DataFrame:
    """Rows per review year; a NULL year is its own row.

    ``year_col`` names a stored year column (the partition column of a loaded table), which
    Spark answers from partition values; by default the year is derived from ``timestamp``.
    """
    year = F.col(year_col) if year_col else F.year(utc_date(F.col("timestamp")))
    return (
        reviews.groupBy(year.cast("int").alias("review_year"))
        .agg(F.count(F.lit(1)).alias("reviews_count"))
        .orderBy(F.asc_nulls_last("review_year"))
    )


def summary_snapshot(reviews: DataFrame) -> DataFrame:
    """One row over rated reviews: mean rating, rows and distinct products."""
    rated = reviews.filter(F.col("rating").isNotNull())
    return rated.agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("asin").alias("unique_products"),
    )


def materialized_rollup(reviews: DataFrame) -> DataFrame:
    """Additive per-(product, UTC month) aggregates that re-aggregate to table-wide figures."""
    r = F.col("rating")
    return (
        reviews.filter(F.col("asin").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("asin", F.trunc(utc_date(F.col("timestamp")), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count(r).alias("rated_count"),
            F.sum(r).alias("rating_sum"),
            F.count_if(r >= POSITIVE_MIN).alias("positive_count"),
            F.count_if(r <= NEGATIVE_MAX).alias("negative_count"),
            F.count_if(F.col("verified_purchase") == 1).alias("verified_count"),
            F.coalesce(F.sum("helpful_vote"), F.lit(0)).cast("long").alias("vote_sum"),
        )
    )


# ---------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL over a view named ``reviews``; the test-suite runs
# them next to the Spark functions above.  ``_D`` is the UTC date of ``timestamp``.
# ---------------------------------------------------------------------------------------

_D = """(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER))"""
_DATED = f"WITH r AS (SELECT *, {_D} AS d FROM reviews WHERE \"timestamp\" IS NOT NULL)"


def _pct_sql(part: str, whole: str) -> str:
    return f"round_even(CAST({part} AS DOUBLE) * 100.0 / CAST({whole} AS DOUBLE) * 100.0, 0) / 100.0"


DATASET_OVERVIEW_SQL = f"""
SELECT count(*)::BIGINT AS total_reviews, count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       count(DISTINCT year({_D}))::BIGINT AS years_covered,
       min({_D}) AS earliest_review, max({_D}) AS latest_review
FROM reviews
"""

MISSING_VALUES_SQL = """
SELECT count(*) FILTER (WHERE rating IS NULL)::BIGINT AS missing_ratings,
       count(*) FILTER (WHERE title IS NULL)::BIGINT AS missing_titles,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS missing_text,
       count(*) FILTER (WHERE asin IS NULL)::BIGINT AS missing_asin,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS missing_user_id,
       count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT AS missing_timestamp
FROM reviews
"""

COMPLETENESS_SQL = f"""
SELECT {_pct_sql('count(rating)', 'count(*)')} AS rating_completeness,
       {_pct_sql('count(title)', 'count(*)')} AS title_completeness,
       {_pct_sql('count(text)', 'count(*)')} AS text_completeness,
       {_pct_sql('count(asin)', 'count(*)')} AS asin_completeness,
       {_pct_sql('count(user_id)', 'count(*)')} AS user_id_completeness
FROM reviews
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*)::BIGINT AS count,
       {_pct_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM reviews WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""

RATING_STATS_SQL = """
SELECT avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       quantile_cont(rating, 0.5) AS median_rating, quantile_cont(rating, 0.25) AS q1_rating,
       quantile_cont(rating, 0.75) AS q3_rating, stddev_pop(rating) AS rating_stddev
FROM reviews WHERE rating IS NOT NULL
"""

REVIEWS_BY_YEAR_SQL = f"""
{_DATED}
SELECT CAST(year(d) AS INTEGER) AS review_year, count(*)::BIGINT AS review_count,
       avg(rating) AS avg_rating, count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM r GROUP BY 1 ORDER BY 1
"""

REVIEWS_BY_MONTH_SQL = f"""
{_DATED}
SELECT CAST(month(d) AS INTEGER) AS review_month, count(*)::BIGINT AS review_count,
       avg(rating) AS avg_rating
FROM r GROUP BY 1 ORDER BY 1
"""

TOP_MONTHS_SQL = f"""
{_DATED}
SELECT CAST(month(d) AS INTEGER) AS review_month, count(*)::BIGINT AS review_count
FROM r GROUP BY 1 ORDER BY review_count DESC, review_month LIMIT 5
"""

MOST_REVIEWED_PRODUCTS_SQL = """
SELECT asin, count(*)::BIGINT AS review_count, avg(rating) AS avg_rating,
       count(DISTINCT user_id)::BIGINT AS unique_reviewers
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
ORDER BY review_count DESC, asin LIMIT 10
"""

TOP_RATED_PRODUCTS_SQL = """
SELECT asin, count(*)::BIGINT AS review_count, avg(rating) AS avg_rating,
       stddev_pop(rating) AS rating_stddev
FROM reviews WHERE asin IS NOT NULL AND rating IS NOT NULL GROUP BY asin
HAVING count(*) >= 10 ORDER BY avg_rating DESC, asin LIMIT 10
"""

MOST_ACTIVE_USERS_SQL = """
SELECT user_id, count(*)::BIGINT AS review_count, avg(rating) AS avg_rating_given,
       count(DISTINCT asin)::BIGINT AS unique_products_reviewed
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY review_count DESC, user_id LIMIT 10
"""

RATING_CATEGORIES_SQL = f"""
SELECT CASE WHEN rating >= 4 THEN 'Positive (4-5 stars)'
            WHEN rating = 3 THEN 'Neutral (3 stars)'
            WHEN rating <= 2 THEN 'Negative (1-2 stars)' END AS rating_category,
       count(*)::BIGINT AS count,
       {_pct_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM reviews WHERE rating IS NOT NULL GROUP BY 1 ORDER BY count DESC
"""

TEXT_LENGTH_BUCKETS_SQL = """
SELECT CASE WHEN strlen(text) < 50 THEN 'Short (<50 chars)'
            WHEN strlen(text) < 200 THEN 'Medium (50-200 chars)'
            WHEN strlen(text) < 500 THEN 'Long (200-500 chars)'
            ELSE 'Very Long (500+ chars)' END AS review_length_category,
       count(*)::BIGINT AS count, avg(rating) AS avg_rating
FROM reviews WHERE text IS NOT NULL AND text != '' GROUP BY 1 ORDER BY count DESC
"""

TITLE_LENGTH_BUCKETS_SQL = """
SELECT CASE WHEN strlen(coalesce(title, '')) = 0 THEN 'No Title'
            WHEN strlen(coalesce(title, '')) < 20 THEN 'Short Title'
            WHEN strlen(coalesce(title, '')) < 50 THEN 'Medium Title'
            ELSE 'Long Title' END AS title_length_category,
       count(*)::BIGINT AS count, avg(rating) AS avg_rating
FROM reviews GROUP BY 1 ORDER BY count DESC
"""

MONTHLY_TREND_SQL = f"""
{_DATED}
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*)::BIGINT AS review_count,
       avg(rating) AS avg_rating, count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM r GROUP BY 1 ORDER BY 1
"""

HELPFUL_VOTES_SQL = """
SELECT helpful_vote, count(*)::BIGINT AS count, avg(rating) AS avg_rating
FROM reviews WHERE helpful_vote IS NOT NULL GROUP BY helpful_vote
ORDER BY helpful_vote DESC LIMIT 20
"""

VERIFIED_IMPACT_SQL = f"""
SELECT verified_purchase, count(*)::BIGINT AS count, avg(rating) AS avg_rating,
       {_pct_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM reviews WHERE verified_purchase IS NOT NULL GROUP BY verified_purchase
"""

YEAR_MONTH_VOLUME_SQL = f"""
{_DATED}
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*)::BIGINT AS review_count, avg(rating) AS avg_rating
FROM r GROUP BY 1, 2 ORDER BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT asin, count(*)::BIGINT AS total_reviews, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating >= 4)::BIGINT AS positive_reviews,
       count(*) FILTER (WHERE rating <= 2)::BIGINT AS negative_reviews,
       {_pct_sql('count(*) FILTER (WHERE rating >= 4)', 'count(*)')} AS positive_percentage
FROM reviews WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 5
ORDER BY positive_percentage DESC, total_reviews DESC, asin LIMIT 20
"""

USER_ENGAGEMENT_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN n = 1 THEN 'Single Review'
            WHEN n <= 5 THEN 'Occasional Reviewer (2-5)'
            WHEN n <= 20 THEN 'Active Reviewer (6-20)'
            ELSE 'Power Reviewer (20+)' END AS user_type,
       count(*)::BIGINT AS user_count, avg(n) AS avg_reviews_per_user
FROM u GROUP BY 1 ORDER BY user_count DESC
"""

PRODUCT_SCORECARD_SQL = f"""
SELECT asin, count(*)::BIGINT AS review_count, count(DISTINCT user_id)::BIGINT AS unique_reviewers,
       avg(rating) AS avg_rating, stddev_pop(rating) AS rating_stddev,
       count(*) FILTER (WHERE rating >= 4)::BIGINT AS positive_reviews,
       count(*) FILTER (WHERE rating <= 2)::BIGINT AS negative_reviews,
       {_pct_sql('count(*) FILTER (WHERE rating >= 4)', 'count(*)')} AS positive_percentage,
       coalesce(sum(helpful_vote), 0)::BIGINT AS total_helpful_votes,
       CAST(count(*) FILTER (WHERE verified_purchase = 1) AS DOUBLE)
         / nullif(count(verified_purchase), 0) AS verified_share,
       min({_D}) AS first_review, max({_D}) AS last_review
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
"""

REVIEWER_PROFILE_SQL = f"""
SELECT user_id, count(*)::BIGINT AS review_count, count(DISTINCT asin)::BIGINT AS unique_products,
       avg(rating) AS avg_rating_given, coalesce(sum(helpful_vote), 0)::BIGINT AS helpful_votes,
       CASE WHEN count(*) = 1 THEN 'Single Review'
            WHEN count(*) <= 5 THEN 'Occasional Reviewer (2-5)'
            WHEN count(*) <= 20 THEN 'Active Reviewer (6-20)'
            ELSE 'Power Reviewer (20+)' END AS user_type,
       min({_D}) AS first_review, max({_D}) AS last_review
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

DATA_QUALITY_REPORT_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE rating IS NULL)::BIGINT AS null_rating,
       count(*) FILTER (WHERE asin IS NULL)::BIGINT AS null_asin,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_user_id,
       count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT AS null_timestamp,
       count(*) FILTER (WHERE rating = 0)::BIGINT AS zero_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating != 0
                AND rating NOT IN (1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))::BIGINT AS out_of_range_rating,
       count(*) FILTER (WHERE "timestamp" = 0)::BIGINT AS zero_timestamp,
       count(*) FILTER (WHERE text = '')::BIGINT AS empty_text,
       count(*) FILTER (WHERE title = '')::BIGINT AS empty_title,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT asin, "timestamp", user_id FROM reviews
          WHERE asin IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
          GROUP BY ALL HAVING count(*) >= 2))::BIGINT AS repeated_keys
FROM reviews
"""

LOAD_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS total_count, count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users, min({_D}) AS earliest, max({_D}) AS latest
FROM reviews
"""

VERIFY_LOAD_SQL = f"""
SELECT count(*)::BIGINT AS total_reviews, count(DISTINCT asin)::BIGINT AS unique_products,
       count(DISTINCT user_id)::BIGINT AS unique_users, avg(rating) AS avg_rating,
       min({_D}) AS earliest_review, max({_D}) AS latest_review
FROM reviews
"""

VERIFY_YEAR_COUNTS_SQL = f"""
SELECT CAST(year({_D}) AS INTEGER) AS review_year, count(*)::BIGINT AS reviews_count
FROM reviews GROUP BY 1 ORDER BY 1 NULLS LAST
"""

SUMMARY_SNAPSHOT_SQL = """
SELECT avg(rating) AS avg_rating, count(*)::BIGINT AS total_reviews,
       count(DISTINCT asin)::BIGINT AS unique_products
FROM reviews WHERE rating IS NOT NULL
"""

MATERIALIZED_ROLLUP_SQL = f"""
SELECT asin, CAST(date_trunc('month', {_D}) AS DATE) AS month, count(*)::BIGINT AS review_count,
       count(rating)::BIGINT AS rated_count, sum(rating) AS rating_sum,
       count(*) FILTER (WHERE rating >= 4)::BIGINT AS positive_count, count(*) FILTER (WHERE rating <= 2)::BIGINT AS negative_count,
       count(*) FILTER (WHERE verified_purchase = 1)::BIGINT AS verified_count,
       coalesce(sum(helpful_vote), 0)::BIGINT AS vote_sum
FROM reviews WHERE asin IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""
