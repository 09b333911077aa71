"""Record validation and quarantine for landed CSV rows.

Rules are evaluated on the raw text, before any filling, and collected into an ordered
array of rule names with ``array_compact(array(when(broken, name), ...))``: one projection,
no shuffle.  Splitting into accepted and rejected rows uses the same column, so the two
parts always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import is_blank, is_number_text, parse_number

# Rule names, in the order they are reported.
RULES = [
    "asin_missing",
    "user_id_missing",
    "timestamp_invalid",
    "rating_invalid",
    "helpful_vote_invalid",
]


def _blank(c: Column) -> Column:
    return c.isNull() | is_blank(c)


def rule_checks(df: DataFrame) -> list[tuple[str, Column]]:
    """(rule name, broken-condition) pairs, in reporting order."""
    ts = F.col("timestamp")
    rating = F.col("rating")
    votes = F.col("helpful_vote")
    return [
        ("asin_missing", _blank(F.col("asin"))),
        ("user_id_missing", _blank(F.col("user_id"))),
        (
            "timestamp_invalid",
            ts.isNull() | ~is_number_text(ts) | ~F.coalesce(parse_number(ts) > 0, F.lit(False)),
        ),
        (
            "rating_invalid",
            rating.isNull()
            | ~is_number_text(rating)
            | ~F.coalesce(parse_number(rating).between(1.0, 5.0), F.lit(False)),
        ),
        (
            "helpful_vote_invalid",
            votes.isNotNull()
            & (~is_number_text(votes) | F.coalesce(parse_number(votes) < 0, F.lit(False))),
        ),
    ]


def errors_column(df: DataFrame) -> Column:
    """Ordered array of the rules a landed text row breaks (empty when none)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_checks(df)]))


def validate_records(landing_rows: DataFrame) -> DataFrame:
    """(file_name, row_no, errors) for every landed row."""
    return landing_rows.select("file_name", "row_no", errors_column(landing_rows).alias("errors"))


def split_valid(landing_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows carry ``reasons``, the broken rules joined by ','."""
    checked = landing_rows.withColumn("_errors", errors_column(landing_rows))
    accepted = checked.filter(F.size("_errors") == 0).drop("_errors")
    rejected = checked.filter(F.size("_errors") > 0).select(
        *landing_rows.columns, F.array_join("_errors", ",").alias("reasons")
    )
    return accepted, rejected


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same rules over a view named ``landing_rows`` (test-suite).
# ---------------------------------------------------------------------------------------

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_RULES_SQL = f"""
list_filter([
  CASE WHEN asin IS NULL OR regexp_full_match(asin, '\\s*') THEN 'asin_missing' END,
  CASE WHEN user_id IS NULL OR regexp_full_match(user_id, '\\s*') THEN 'user_id_missing' END,
  CASE WHEN "timestamp" IS NULL OR NOT regexp_full_match(trim("timestamp"), '{_NUM}')
            OR TRY_CAST(trim("timestamp") AS DOUBLE) <= 0 THEN 'timestamp_invalid' END,
  CASE WHEN rating IS NULL OR NOT regexp_full_match(trim(rating), '{_NUM}')
            OR NOT (TRY_CAST(trim(rating) AS DOUBLE) BETWEEN 1 AND 5) THEN 'rating_invalid' END,
  CASE WHEN helpful_vote IS NOT NULL AND (NOT regexp_full_match(trim(helpful_vote), '{_NUM}')
            OR TRY_CAST(trim(helpful_vote) AS DOUBLE) < 0) THEN 'helpful_vote_invalid' END
], lambda x: x IS NOT NULL)"""

VALIDATE_RECORDS_SQL = f"""
SELECT file_name, row_no, {_RULES_SQL} AS errors FROM landing_rows
"""

QUARANTINE_SQL = f"""
SELECT * EXCLUDE (e), array_to_string(e, ',') AS reasons
FROM (SELECT *, {_RULES_SQL} AS e FROM landing_rows)
WHERE len(e) > 0
"""
