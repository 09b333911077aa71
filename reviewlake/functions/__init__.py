"""Column expressions shared by the jobs."""

from reviewlake.functions.columns import (
    MS_PER_DAY,
    NUMBER_TEXT,
    collapse_whitespace,
    is_blank,
    is_number_text,
    month_name,
    parse_number,
    pct,
    round_half_even,
    truncate_to_long,
    truthy_flag,
    utc_date,
    utc_datetime_text,
)
