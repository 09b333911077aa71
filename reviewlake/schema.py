"""Schemas and column groups of the review domain."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TABLE_NAMES = {
    "reviews",
    "landing_rows",
    "review_lines",
    "landing_files",
    "file_ledger",
    "ingest_runs",
    "review_messages",
    "file_events",
}

# The loaded review table: ten stored columns.
REVIEW_COLUMNS = [
    "rating",
    "title",
    "text",
    "images",
    "asin",
    "parent_asin",
    "user_id",
    "timestamp",
    "helpful_vote",
    "verified_purchase",
]

REVIEW_SCHEMA = StructType(
    [
        StructField("rating", DoubleType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("images", StringType()),
        StructField("asin", StringType()),
        StructField("parent_asin", StringType()),
        StructField("user_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("helpful_vote", LongType()),
        StructField("verified_purchase", IntegerType()),
    ]
)

# Columns the load derives from ``timestamp``.
DATE_COLUMNS = ["review_date", "review_year", "review_month"]

LOADED_SCHEMA = StructType(
    REVIEW_SCHEMA.fields
    + [
        StructField("review_date", DateType()),
        StructField("review_year", IntegerType()),
        StructField("review_month", IntegerType()),
    ]
)

# Record key of a review: one product, one time, one reviewer.
RECORD_KEY = ["asin", "timestamp", "user_id"]

# String columns filled with '' by cleaning.
STRING_COLUMNS = ["title", "text", "images", "asin", "parent_asin", "user_id"]

# The twelve columns of the legacy JSON-lines export after conversion, in output order.
LEGACY_COLUMNS = [
    "overall",
    "verified",
    "reviewTime",
    "reviewerID",
    "asin",
    "style",
    "reviewerName",
    "reviewText",
    "summary",
    "unixReviewTime",
    "images",
    "vote",
]

# Raw legacy record with every field read as text (raw JSON for nested values).
LEGACY_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in LEGACY_COLUMNS])

# The external, loosely typed table declared over stored review files.
EXTERNAL_SCHEMA = StructType(
    [
        StructField("rating", FloatType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("asin", StringType()),
        StructField("user_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("helpful_vote", IntegerType()),
        StructField("verified_purchase", BooleanType()),
    ]
)

# Landed CSV rows as read: everything is text.
LANDING_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in REVIEW_COLUMNS])
