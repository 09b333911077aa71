"""Hand-made rows at the edges of each band, threshold and rounding rule."""

from __future__ import annotations

import pytest

from reviewlake.operators import analytics, insights
from reviewlake.schema import REVIEW_SCHEMA

DAY = 86_400_000
T2020 = 1_577_836_800_000  # 2020-01-01T00:00:00Z


def reviews(spark, rows):
    """Review rows made up for the test, given as dicts of the columns that matter; the
    rest are filled with ordinary values."""
    full = []
    for i, r in enumerate(rows):
        base = {
            "rating": 5.0, "title": "t", "text": "x", "images": "[]", "asin": f"B{i}",
            "parent_asin": "", "user_id": f"U{i}", "timestamp": T2020, "helpful_vote": 0,
            "verified_purchase": 1,
        }
        base.update(r)
        full.append(tuple(base[f.name] for f in REVIEW_SCHEMA.fields))
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_share_rounds_half_to_even(spark):
    # 1 of 32 is 3.125 %, which rounds to 3.12
    df = reviews(spark, [{"rating": 1.0}] + [{"rating": 5.0}] * 31)
    got = {r.rating: r.percentage for r in analytics.rating_distribution(df).collect()}
    assert got[1.0] == 3.12


def test_quartiles_and_population_deviation(spark):
    df = reviews(spark, [{"rating": v} for v in (1.0, 2.0, 4.0, 5.0)])
    r = analytics.rating_stats(df).first()
    assert (r.q1_rating, r.median_rating, r.q3_rating) == (1.75, 3.0, 4.25)
    assert round(r.rating_stddev, 6) == 1.581139


def test_top_rated_needs_ten_reviews(spark):
    rows = [{"asin": "A9", "rating": 5.0}] * 9 + [{"asin": "A10", "rating": 4.0}] * 10
    assert [r.asin for r in analytics.top_rated_products(reviews(spark, rows)).collect()] == ["A10"]


def test_rating_category_edges(spark):
    df = reviews(spark, [{"rating": v} for v in (0.0, 2.0, 2.5, 3.0, 3.5, 4.0)])
    got = {r.rating_category: r["count"] for r in analytics.rating_categories(df).collect()}
    assert got == {"Negative (1-2 stars)": 2, None: 2, "Neutral (3 stars)": 1, "Positive (4-5 stars)": 1}


@pytest.mark.parametrize(
    "text,band",
    [
        ("a" * 49, "Short (<50 chars)"),
        ("a" * 50, "Medium (50-200 chars)"),
        ("a" * 199, "Medium (50-200 chars)"),
        ("a" * 200, "Long (200-500 chars)"),
        ("a" * 499, "Long (200-500 chars)"),
        ("a" * 500, "Very Long (500+ chars)"),
        ("é" * 25, "Medium (50-200 chars)"),
    ],
)
def test_text_length_is_in_bytes(spark, text, band):
    got = analytics.text_length_buckets(reviews(spark, [{"text": text}, {"text": ""}])).collect()
    assert [(r.review_length_category, r["count"]) for r in got] == [(band, 1)]


def test_title_length_edges(spark):
    titles = ["", None, "a" * 19, "a" * 20, "a" * 49, "a" * 50]
    got = {r.title_length_category: r["count"] for r in
           analytics.title_length_buckets(reviews(spark, [{"title": t} for t in titles])).collect()}
    assert got == {"No Title": 2, "Short Title": 1, "Medium Title": 2, "Long Title": 1}


def test_product_performance_needs_five_reviews(spark):
    rows = [{"asin": "P4"}] * 4 + [{"asin": "P5"}] * 5
    assert [r.asin for r in analytics.product_performance(reviews(spark, rows)).collect()] == ["P5"]


def test_user_segments(spark):
    rows = []
    for user, n in [("u1", 1), ("u2", 2), ("u5", 5), ("u6", 6), ("u20", 20), ("u21", 21)]:
        rows += [{"user_id": user}] * n
    got = {r.user_type: r.user_count for r in analytics.user_engagement(reviews(spark, rows)).collect()}
    assert got == {
        "Single Review": 1,
        "Occasional Reviewer (2-5)": 2,
        "Active Reviewer (6-20)": 2,
        "Power Reviewer (20+)": 1,
    }


def test_single_year_trend_is_declining(spark):
    df = reviews(spark, [{"timestamp": T2020, "rating": 1.0}, {"timestamp": T2020 + DAY, "rating": 5.0}])
    assert insights.rating_trend(df).first().trend == "declining"


def test_dates_floor_milliseconds(spark):
    df = reviews(spark, [{"timestamp": T2020 - 1}, {"timestamp": T2020}, {"timestamp": 0}])
    r = analytics.dataset_overview(df).first()
    assert str(r.earliest_review) == "1970-01-01" and str(r.latest_review) == "2020-01-01"
    years = {x.review_year: x.reviews_count for x in analytics.verify_year_counts(df).collect()}
    assert years == {1970: 1, 2019: 1, 2020: 1}


def test_empty_input(spark):
    df = reviews(spark, [])
    assert tuple(analytics.missing_values(df).first()) == (0,) * 6
    assert all(v is None for v in analytics.completeness(df).first())
    assert all(v is None for v in analytics.rating_stats(df).first())
    p = insights.peak_periods(df).first()
    assert (p.peak_year, p.peak_month) == (None, None)
    s = insights.sentiment_shares(df).first()
    assert (s.high_ratings_pct, s.low_ratings_pct) == (0.0, 0.0)
    assert insights.overall_sentiment(df).first().sentiment == "mixed"
    assert insights.yearly_pace(df).first().avg_reviews_per_year is None


def test_sentinels_can_count_as_missing(spark):
    df = reviews(spark, [{"rating": 0.0, "text": "", "timestamp": 0}, {"rating": None}, {}, {}])
    plain = analytics.missing_values(df).first()
    strict = analytics.missing_values(df, sentinels_as_missing=True).first()
    assert (plain.missing_ratings, plain.missing_text, plain.missing_timestamp) == (1, 0, 0)
    assert (strict.missing_ratings, strict.missing_text, strict.missing_timestamp) == (2, 1, 1)
    c = analytics.completeness(df).first()
    cs = analytics.completeness(df, sentinels_as_missing=True).first()
    assert (c.rating_completeness, c.text_completeness) == (75.0, 100.0)
    assert (cs.rating_completeness, cs.text_completeness) == (50.0, 75.0)
