"""Cleaning of landed review rows into the review table's typed schema.

Landed CSV rows arrive as text.  Cleaning is a single projection (no shuffle): strings are
filled with '', numbers are parsed from decimal text with fallbacks, flags become 0/1 and
the UTC date columns are derived from ``timestamp``.  All parsing is guarded
(``try_cast`` behind a number pattern), so dirty values never fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import is_number_text, parse_number, truthy_flag
from reviewlake.functions.columns import FALSE_WORDS, INTEGER_TEXT, TRUE_WORDS
from reviewlake.operators.analytics import with_review_dates
from reviewlake.schema import REVIEW_COLUMNS, STRING_COLUMNS


def number_or_zero(text: Column) -> Column:
    """Decimal number text as a double, else 0.0."""
    return F.coalesce(parse_number(text), F.lit(0.0))


def integer_or_zero(text: Column) -> Column:
    """Decimal number text truncated toward zero to a long, else 0.

    Integer text is cast directly, so long values keep full precision; other number text
    goes through a double.
    """
    t = F.trim(text)
    direct = F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))
    via_double = parse_number(t).try_cast("long")
    return F.coalesce(direct, via_double, F.lit(0).cast("long"))


def cleaned_columns(df: DataFrame) -> dict[str, Column]:
    """The ten review columns cleaned from text, keyed by name (absent inputs give fills)."""
    present = set(df.columns)

    def src(c: str) -> Column:
        return F.col(c).cast("string") if c in present else F.lit(None).cast("string")

    out: dict[str, Column] = {}
    for c in REVIEW_COLUMNS:
        if c in STRING_COLUMNS:
            out[c] = F.coalesce(src(c), F.lit(""))
    out["rating"] = number_or_zero(src("rating"))
    out["timestamp"] = integer_or_zero(src("timestamp"))
    out["helpful_vote"] = integer_or_zero(src("helpful_vote"))
    out["verified_purchase"] = truthy_flag(src("verified_purchase"))
    return out


def clean_landing_rows(landing_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed text rows -> typed review rows with review_date, review_year, review_month.

    ``keep`` lists extra input columns (such as ``file_name``, ``row_no``) to carry in front.
    """
    cols = cleaned_columns(landing_rows)
    extra = [F.col(c) for c in (keep or [])]
    typed = landing_rows.select(*extra, *[cols[c].alias(c) for c in REVIEW_COLUMNS])
    return with_review_dates(typed)


def bulk_cast(landing_rows: DataFrame) -> DataFrame:
    """Bulk-load casting: keep rows whose rating is number text, fill the rest.

    ``images`` and ``parent_asin`` are not carried.
    """
    present = set(landing_rows.columns)
    rating = F.col("rating").cast("string") if "rating" in present else F.lit(None).cast("string")
    cols = cleaned_columns(landing_rows)
    out = landing_rows.filter(is_number_text(rating)).select(
        parse_number(rating).alias("rating"),
        *[
            cols[c].alias(c)
            for c in ["title", "text", "asin", "user_id", "timestamp", "helpful_vote"]
        ],
        cols["verified_purchase"].alias("verified_purchase"),
    )
    return with_review_dates(out)


def _whole_number(text: Column) -> Column:
    t = F.trim(text)
    d = parse_number(t)
    direct = F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))
    return F.coalesce(direct, F.when(d == F.floor(d), d.try_cast("long")))


def typed_without_filling(landing_rows: DataFrame) -> DataFrame:
    """Landed text rows converted to the review types, with NULL for unreadable values."""
    vp = F.lower(F.trim(F.col("verified_purchase")))
    return landing_rows.select(
        parse_number(F.col("rating")).alias("rating"),
        "title",
        "text",
        "images",
        "asin",
        "parent_asin",
        "user_id",
        _whole_number(F.col("timestamp")).alias("timestamp"),
        _whole_number(F.col("helpful_vote")).alias("helpful_vote"),
        F.when(vp.isin(*TRUE_WORDS), F.lit(1))
        .when(vp.isin(*FALSE_WORDS), F.lit(0))
        .cast("int")
        .alias("verified_purchase"),
        F.col("file_name"),
        F.col("row_no"),
    )


def adapt_schema(reviews: DataFrame, landing_rows: DataFrame) -> DataFrame:
    """Combine the typed table with text-typed landed rows by column name.

    Landed values are converted without filling; columns missing on either side become
    NULL (``unionByName(allowMissingColumns=True)``).
    """
    landed = typed_without_filling(landing_rows)
    return reviews.unionByName(landed, allowMissingColumns=True).select(
        *REVIEW_COLUMNS, "file_name", "row_no"
    )


def message_record_columns(record: Column) -> dict[str, Column]:
    """Typed review columns from a parsed message (a VARIANT holding one JSON object).

    Text fields: missing or null -> ''.  rating: a number or numeric text, else 0.0.
    timestamp and helpful_vote: integers, else 0.  verified_purchase: 1 for true or 1.
    """

    def text(field: str) -> Column:
        return F.coalesce(F.try_variant_get(record, f"$.{field}", "string"), F.lit(""))

    def kind(field: str) -> Column:
        return F.schema_of_variant(F.variant_get(record, f"$.{field}", "variant"))

    numeric = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
    rating_kind = kind("rating")
    rating = (
        F.when(rating_kind.rlike(numeric), F.try_variant_get(record, "$.rating", "double"))
        .when(
            rating_kind == "STRING",
            parse_number(F.try_variant_get(record, "$.rating", "string")),
        )
    )

    def integer(field: str) -> Column:
        k = kind(field)
        v = F.try_variant_get(record, f"$.{field}", "long")
        return F.coalesce(F.when(k.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)"), v), F.lit(0)).cast(
            "long"
        )

    vk = kind("verified_purchase")
    verified = F.when(
        (vk == "BOOLEAN") & F.try_variant_get(record, "$.verified_purchase", "boolean"), 1
    ).when(
        vk.rlike(numeric) & (F.try_variant_get(record, "$.verified_purchase", "double") == 1.0),
        1,
    )
    return {
        "rating": F.coalesce(rating, F.lit(0.0)),
        "title": text("title"),
        "text": text("text"),
        "images": text("images"),
        "asin": text("asin"),
        "parent_asin": text("parent_asin"),
        "user_id": text("user_id"),
        "timestamp": integer("timestamp"),
        "helpful_vote": integer("helpful_vote"),
        "verified_purchase": F.coalesce(verified, F.lit(0)).cast("int"),
    }


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same cleaning over a view named ``landing_rows``, used by the
# test-suite.  ``LANDED_CLEAN_CTE`` is shared by the statements of other jobs.
# ---------------------------------------------------------------------------------------

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num_sql(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({c}), '{_NUM}') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END, 0.0)"
    )


def _int_sql(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({c}) AS BIGINT) "
        f"WHEN regexp_full_match(trim({c}), '{_NUM}') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT) END, 0)"
    )


_DATE_SQL = """(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER))"""

LANDED_CLEAN_CTE = f"""
clean AS (
  SELECT file_name, row_no,
         {_num_sql('rating')} AS rating,
         coalesce(title, '') AS title, coalesce(text, '') AS text,
         coalesce(images, '') AS images, coalesce(asin, '') AS asin,
         coalesce(parent_asin, '') AS parent_asin, coalesce(user_id, '') AS user_id,
         {_int_sql('"timestamp"')} AS "timestamp",
         {_int_sql('helpful_vote')} AS helpful_vote,
         CAST(CASE WHEN lower(trim(verified_purchase)) IN ('true', 't', 'yes', 'y', '1')
                   THEN 1 ELSE 0 END AS INTEGER) AS verified_purchase
  FROM landing_rows),
dated AS (
  SELECT *, {_DATE_SQL} AS review_date FROM clean)
"""

INGEST_CSV_SQL = f"""
WITH {LANDED_CLEAN_CTE}
SELECT rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote,
       verified_purchase, review_date, CAST(year(review_date) AS INTEGER) AS review_year,
       CAST(month(review_date) AS INTEGER) AS review_month
FROM dated
"""

BULK_LOAD_SQL = f"""
WITH {LANDED_CLEAN_CTE}
SELECT CAST(trim(l.rating) AS DOUBLE) AS rating, d.title, d.text, d.asin, d.user_id,
       d."timestamp", d.helpful_vote, d.verified_purchase, d.review_date,
       CAST(year(d.review_date) AS INTEGER) AS review_year,
       CAST(month(d.review_date) AS INTEGER) AS review_month
FROM dated d JOIN landing_rows l USING (file_name, row_no)
WHERE regexp_full_match(trim(l.rating), '{_NUM}')
"""

ADAPT_SCHEMA_SQL = f"""
SELECT rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote,
       verified_purchase, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS row_no
FROM reviews
UNION ALL
SELECT CASE WHEN regexp_full_match(trim(rating), '{_NUM}') THEN TRY_CAST(trim(rating) AS DOUBLE) END,
       title, text, images, asin, parent_asin, user_id,
       CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+') THEN TRY_CAST(trim("timestamp") AS BIGINT)
            WHEN regexp_full_match(trim("timestamp"), '{_NUM}')
             AND TRY_CAST(trim("timestamp") AS DOUBLE) = floor(TRY_CAST(trim("timestamp") AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(trim("timestamp") AS DOUBLE) AS BIGINT) END,
       CASE WHEN regexp_full_match(trim(helpful_vote), '[+-]?[0-9]+') THEN TRY_CAST(trim(helpful_vote) AS BIGINT)
            WHEN regexp_full_match(trim(helpful_vote), '{_NUM}')
             AND TRY_CAST(trim(helpful_vote) AS DOUBLE) = floor(TRY_CAST(trim(helpful_vote) AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(trim(helpful_vote) AS DOUBLE) AS BIGINT) END,
       CAST(CASE WHEN lower(trim(verified_purchase)) IN ('true', 't', 'yes', 'y', '1') THEN 1
                 WHEN lower(trim(verified_purchase)) IN ('false', 'f', 'no', 'n', '0') THEN 0
            END AS INTEGER),
       file_name, row_no
FROM landing_rows
"""
