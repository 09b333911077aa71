"""Analytic queries compared with DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from reviewlake import jobs
from reviewlake.operators import analytics, insights
from tests.conftest import assert_same_rows, duck, tables_dir

# (job name, module holding its DuckDB statement, statement name, rows are ordered)
CASES = [
    ("dataset_overview", analytics, "DATASET_OVERVIEW_SQL", False),
    ("missing_values", analytics, "MISSING_VALUES_SQL", False),
    ("completeness", analytics, "COMPLETENESS_SQL", False),
    ("rating_distribution", analytics, "RATING_DISTRIBUTION_SQL", True),
    ("rating_stats", analytics, "RATING_STATS_SQL", False),
    ("reviews_by_year", analytics, "REVIEWS_BY_YEAR_SQL", True),
    ("reviews_by_month", analytics, "REVIEWS_BY_MONTH_SQL", True),
    ("top_months", analytics, "TOP_MONTHS_SQL", True),
    ("most_reviewed_products", analytics, "MOST_REVIEWED_PRODUCTS_SQL", True),
    ("top_rated_products", analytics, "TOP_RATED_PRODUCTS_SQL", True),
    ("most_active_users", analytics, "MOST_ACTIVE_USERS_SQL", True),
    ("rating_categories", analytics, "RATING_CATEGORIES_SQL", False),
    ("text_length_buckets", analytics, "TEXT_LENGTH_BUCKETS_SQL", False),
    ("title_length_buckets", analytics, "TITLE_LENGTH_BUCKETS_SQL", False),
    ("monthly_trend", analytics, "MONTHLY_TREND_SQL", True),
    ("helpful_votes", analytics, "HELPFUL_VOTES_SQL", True),
    ("verified_impact", analytics, "VERIFIED_IMPACT_SQL", False),
    ("year_month_volume", analytics, "YEAR_MONTH_VOLUME_SQL", True),
    ("product_performance", analytics, "PRODUCT_PERFORMANCE_SQL", True),
    ("user_engagement", analytics, "USER_ENGAGEMENT_SQL", False),
    ("product_scorecard", analytics, "PRODUCT_SCORECARD_SQL", False),
    ("reviewer_profile", analytics, "REVIEWER_PROFILE_SQL", False),
    ("data_quality_report", analytics, "DATA_QUALITY_REPORT_SQL", False),
    ("verify_load", analytics, "VERIFY_LOAD_SQL", False),
    ("verify_year_counts", analytics, "VERIFY_YEAR_COUNTS_SQL", False),
    ("sentiment_shares", insights, "SENTIMENT_SHARES_SQL", False),
    ("overall_sentiment", insights, "OVERALL_SENTIMENT_SQL", False),
    ("named_months", insights, "NAMED_MONTHS_SQL", True),
    ("peak_periods", insights, "PEAK_PERIODS_SQL", False),
    ("rating_trend", insights, "RATING_TREND_SQL", False),
    ("yearly_pace", insights, "YEARLY_PACE_SQL", False),
    ("analysis_report", insights, "ANALYSIS_REPORT_SQL", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module,sql_name,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, module, sql_name, ordered):
    d = tables_dir(folder)
    got = getattr(jobs, name)(spark, d).collect()
    expected = duck(d).sql(getattr(module, sql_name)).fetchall()
    assert_same_rows(got, expected, ordered)
