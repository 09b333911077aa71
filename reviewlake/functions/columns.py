"""Column expressions used across the jobs.

Everything here builds a ``Column`` that runs inside the JVM (whole-stage code generation),
so no job needs a Python UDF for parsing, dates or rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Decimal number text: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.  Matched after trimming spaces.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Integer text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Unicode white space as Python's str.split() sees it: Java's Unicode \s plus the four
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# Month names used in reports, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Flag text that means "true" in landed CSV files.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
# Flag text that means "false" in landed CSV files.
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(millis: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value (floor division by a day).

    Independent of the session time zone; a value too large for a date gives NULL.
    """
    days = F.floor(_col(millis) / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def utc_datetime_text(seconds: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of whole epoch seconds in UTC, independent of the session zone."""
    s = _col(seconds)
    day = F.floor(s / F.lit(86_400))
    sod = s - day * F.lit(86_400)
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(day.try_cast("int")), "yyyy-MM-dd"),
        F.floor(sod / 3600),
        F.floor(F.pmod(sod, F.lit(3600)) / 60),
        F.pmod(sod, F.lit(60)),
    )


def round_half_even(x: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, as ``rint(x * 10^p) / 10^p``."""
    scale = float(10**places)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part * 100 / whole`` in double precision, rounded half-to-even; NULL when whole is 0."""
    share = F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))
    return round_half_even(share, places)


def is_number_text(text: Column | str) -> Column:
    """True when the text, trimmed of spaces, is a decimal number; NULL text gives false."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMBER_TEXT), F.lit(False))


def parse_number(text: Column | str) -> Column:
    """Double value of decimal number text, else NULL ('NaN', '1d', '1,234' give NULL)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def truncate_to_long(x: Column | str) -> Column:
    """Truncate a double toward zero to a long; NULL when out of range."""
    return _col(x).try_cast("long")


def truthy_flag(text: Column | str, words: list[str] | None = None) -> Column:
    """1 when the trimmed, lower-cased text is one of ``words`` (default TRUE_WORDS), else 0."""
    w = words if words is not None else TRUE_WORDS
    return F.when(F.lower(F.trim(_col(text))).isin(*w), F.lit(1)).otherwise(F.lit(0))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN, " "))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only Unicode white space."""
    return F.regexp_replace(_col(text), WHITESPACE_RUN, "") == F.lit("")


def month_name(month: Column | str) -> Column:
    """Three-letter English month name of a month number 1-12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.try_element_at(names, _col(month))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, with JSON white space around it at most.

    It must be valid both as the one item of an array and as the one field of an object, which
    rules out a second value, a stray bracket or other text after the object.  Repeated keys are
    accepted when :func:`accept_repeated_keys` was called for the session.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    starts = F.btrim(text, F.lit(" \t\n\r")).startswith("{")
    return F.coalesce(starts & item.isNotNull() & field.isNotNull(), F.lit(False))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
