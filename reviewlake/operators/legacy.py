"""Conversion of legacy JSON-lines review exports.

A line is parsed inside the JVM by ``from_json`` with an all-string schema, which yields each
field's text form (raw text for strings, compact JSON for objects and arrays).  Where text
alone cannot tell a number from text (``0`` versus ``"0"``), the line is also parsed to a
VARIANT, only for those rows.
Lines that are blank are skipped; lines that are not exactly one JSON object are reported
by :func:`malformed_lines` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import collapse_whitespace, is_blank, parse_number, utc_date
from reviewlake.functions.columns import (
    INTEGER_TEXT,
    NUMBER_TEXT,
    accept_repeated_keys,
    is_json_object,
)
from reviewlake.schema import LEGACY_COLUMNS, LEGACY_TEXT_SCHEMA

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object: (file_name, line_no, line)."""
    accept_repeated_keys(lines.sparkSession)
    return lines.filter(~is_blank(F.col("line")) & ~is_json_object(F.col("line"))).select(
        "file_name", "line_no", "line"
    )


# A JSON string literal, or a run of JSON structure between string literals.
_JSON_TOKEN = r'"(?:[^"\\]|\\.)*"|[^"]+'


def spaced_json(compact: Column) -> Column:
    """Compact JSON text with one space after each ',' and ':' outside string literals,
    the layout of Python's ``json.dumps`` defaults.  Tokens are split into string literals
    and structure, and only structure is re-spaced, so text inside strings is untouched."""
    tokens = F.regexp_extract_all(compact, F.lit(_JSON_TOKEN), 0)
    spaced = F.transform(
        tokens,
        lambda t: F.when(t.startswith('"'), t).otherwise(
            F.regexp_replace(F.regexp_replace(t, ",", ", "), ":", ": ")
        ),
    )
    return F.array_join(spaced, "")


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


# Text of a number equal to zero ("0", "-0.0", "0e5").
_ZERO_TEXT = r"^[+-]?0*(\.0*)?([eE][+-]?[0-9]+)?$"


def _is_zero_number(v: Column, field: str, text: Column) -> Column:
    """The field holds the number 0 (not the text "0").  The value's type is looked up
    only for zero-looking text, so most rows skip it."""
    return F.when(
        text.rlike(_ZERO_TEXT) & (text != ""), _kind(v, field).rlike(_NUMERIC)
    ).otherwise(F.lit(False))


def convert_lines(lines: DataFrame) -> DataFrame:
    """Legacy lines -> the twelve cleaned export columns, with file_name and line_no.

    One output row per line that is a JSON object; repeats are kept.  Field values come
    from their text form; a value's JSON type is looked up only where text alone cannot
    tell (a fractional epoch time, a zero that may be a number or text).
    """
    accept_repeated_keys(lines.sparkSession)
    parsed = lines.filter(is_json_object(F.col("line"))).select(
        "file_name",
        "line_no",
        "line",
        F.from_json(F.col("line"), LEGACY_TEXT_SCHEMA).alias("_j"),
    )
    # Parsed to a VARIANT only inside the rare branches that need a value's JSON type.
    v = F.try_parse_json(F.col("line"))

    def txt(field: str) -> Column:
        return F.col(f"_j.{field}")

    def plain(field: str) -> Column:
        return F.coalesce(txt(field), F.lit(""))

    def spaced(field: str) -> Column:
        return F.coalesce(collapse_whitespace(txt(field)), F.lit(""))

    # overall: a number, or decimal number text; anything else (booleans, objects, other
    # text) 0.0.  Numbers and number text have the same text form here.
    overall = F.coalesce(parse_number(txt("overall")), F.lit(0.0))
    # unixReviewTime: integer number or integer text; a fractional number is truncated
    # toward 0, fractional text gives 0.
    unix_text = F.trim(txt("unixReviewTime"))
    unix_time = F.coalesce(
        F.when(unix_text.rlike(INTEGER_TEXT), unix_text.try_cast("long")).when(
            unix_text.rlike(NUMBER_TEXT) & _kind(v, "unixReviewTime").rlike(_NUMERIC),
            F.try_variant_get(v, "$.unixReviewTime", "double").try_cast("long"),
        ),
        F.lit(0).cast("long"),
    )
    # verified: its text form, lower-cased, is true, 1 or yes.
    verified = F.coalesce(F.lower(txt("verified")).isin("true", "1", "yes"), F.lit(False))

    def nested(field: str) -> Column:
        t = txt(field)
        # "false" or "[1,2]" can also be a text, which is kept as it is
        is_text = F.when(
            t.startswith("{") | t.startswith("[") | (t == "false"), _kind(v, field) == "STRING"
        ).otherwise(F.lit(False))
        empty = t.isNull() | t.isin("", "[]", "{}", "false") | _is_zero_number(v, field, t)
        as_json = F.when(t.startswith("{") | t.startswith("["), spaced_json(t)).otherwise(t)
        return F.when(is_text, t).when(empty, F.lit("")).otherwise(as_json)

    cols = {
        "overall": overall,
        "verified": verified,
        "reviewTime": plain("reviewTime"),
        "reviewerID": plain("reviewerID"),
        "asin": plain("asin"),
        "style": nested("style"),
        "reviewerName": spaced("reviewerName"),
        "reviewText": spaced("reviewText"),
        "summary": spaced("summary"),
        "unixReviewTime": unix_time,
        "images": nested("images"),
        "vote": nested("vote"),
    }
    return parsed.select("file_name", "line_no", *[cols[c].alias(c) for c in LEGACY_COLUMNS])


def legacy_to_reviews(converted: DataFrame) -> DataFrame:
    """Map converted legacy rows onto the review table's columns and derive UTC dates.

    overall -> rating, summary -> title, reviewText -> text, reviewerID -> user_id,
    unixReviewTime (seconds) x 1000 -> timestamp, vote without commas -> helpful_vote,
    verified -> verified_purchase; parent_asin is ''.
    """
    vote = F.regexp_replace(F.col("vote"), ",", "")
    ts = F.col("unixReviewTime") * F.lit(1000)
    out = converted.select(
        F.col("overall").cast("double").alias("rating"),
        F.col("summary").alias("title"),
        F.col("reviewText").alias("text"),
        F.col("images"),
        F.col("asin"),
        F.lit("").alias("parent_asin"),
        F.col("reviewerID").alias("user_id"),
        ts.cast("long").alias("timestamp"),
        F.coalesce(
            F.when(F.trim(vote).rlike(INTEGER_TEXT), F.trim(vote).try_cast("long")),
            F.lit(0).cast("long"),
        ).alias("helpful_vote"),
        F.when(F.col("verified"), 1).otherwise(0).cast("int").alias("verified_purchase"),
    )
    d = utc_date(F.col("timestamp"))
    return out.withColumns(
        {"review_date": d, "review_year": F.year(d), "review_month": F.month(d)}
    )


# ---------------------------------------------------------------------------------------
# DuckDB statement of the malformed-line report over a view named ``review_lines``
# (test-suite).  DuckDB's JSON reader rejects a byte-order mark and trailing text.
# ---------------------------------------------------------------------------------------

MALFORMED_LINES_SQL = """
SELECT file_name, line_no, line FROM review_lines
WHERE NOT regexp_full_match(line, '[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*')
  AND coalesce(json_type(CASE WHEN json_valid(line) THEN line END), '') != 'OBJECT'

"""
