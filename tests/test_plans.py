"""Physical-plan properties: everything stays in the JVM, top-k avoids a global sort,
scans read only the columns a job needs, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.operators import cleaning
from reviewlake.schema import REVIEW_COLUMNS
from reviewlake.sources.tables import read_table
from tests.conftest import normalize, tables_dir

BATCH_JOBS = [
    "dataset_overview", "missing_values", "completeness", "rating_distribution", "rating_stats",
    "reviews_by_year", "reviews_by_month", "top_months", "most_reviewed_products",
    "top_rated_products", "most_active_users", "rating_categories", "text_length_buckets",
    "title_length_buckets", "monthly_trend", "helpful_votes", "verified_impact",
    "year_month_volume", "product_performance", "user_engagement", "analysis_report",
    "data_quality_report", "product_scorecard", "reviewer_profile", "dedup_records",
    "insert_new_only", "existing_key_overlap", "reconcile_load", "validate_records",
    "adapt_schema", "malformed_lines", "dedup_files", "ingestion_metrics",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize(
    "name",
    ["top_months", "most_reviewed_products", "top_rated_products", "most_active_users",
     "helpful_votes", "product_performance"],
)
def test_top_k_without_global_sort(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    df.collect()
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "name,allowed",
    [
        ("rating_distribution", {"rating"}),
        ("reviews_by_year", {"rating", "asin", "user_id", "timestamp"}),
        ("most_reviewed_products", {"rating", "asin", "user_id"}),
        ("verified_impact", {"rating", "verified_purchase"}),
        ("helpful_votes", {"rating", "helpful_vote"}),
    ],
)
def test_scans_read_only_needed_columns(spark, name, allowed):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    read = text.split("ReadSchema: struct<")[1].split(">")[0]
    cols = {c.split(":")[0] for c in read.split(",")}
    assert cols <= allowed
    assert "text" not in cols


def test_filters_reach_the_scan(spark):
    text = plan_text(jobs.most_reviewed_products(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(asin)]" in text


@pytest.mark.parametrize("name", ["reviews_by_year", "product_scorecard", "user_engagement",
                                  "dedup_records", "data_quality_report"])
def test_results_do_not_depend_on_partition_count(spark, name):
    d = tables_dir("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = normalize(getattr(jobs, name)(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        many = normalize(getattr(jobs, name)(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    if name == "dedup_records":
        # rows tied on every ranking column may differ in the columns the ranking ignores
        def pick(rows):
            return sorted(((r[4], r[7], r[6], r[8], r[2], r[1]) for r in rows), key=repr)

        assert pick(one) == pick(many)
    else:
        assert one == many


def test_cleaning_twice_equals_cleaning_once(spark):
    landed = read_table(spark, tables_dir("odd"), "landing_rows")
    once = cleaning.clean_landing_rows(landed, keep=["file_name", "row_no"])
    as_text = once.select(
        "file_name", "row_no", *[F.col(c).cast("string").alias(c) for c in REVIEW_COLUMNS]
    )
    twice = cleaning.clean_landing_rows(as_text, keep=["file_name", "row_no"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
