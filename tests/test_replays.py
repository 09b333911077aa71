"""Late, repeated and replayed input, and rows without a valid date.  All rows are made up."""

import datetime

import pytest

from reviewlake.operators import dedup, legacy

SCHEMA = "topic string, msg_partition int, msg_offset long, msg_key string, value string, msg_time timestamp"


def message(offset, hour, value='{"asin": "a", "timestamp": 60000, "rating": 5}'):
    return ("t", 0, offset, None, value, datetime.datetime(2023, 11, 8, hour))


def test_text_votes_are_kept_as_they_are(spark):
    values = ['"false"', '"[]"', '"[1,2]"', '"{}"', "false", "[]", "[1,2]", '"1,234"', "0", '"0"']
    lines = [("f", k, f'{{"vote":{v}}}') for k, v in enumerate(values)]
    rows = legacy.convert_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    found = [r["vote"] for r in rows.orderBy("line_no").collect()]
    assert found == ["false", "[]", "[1,2]", "{}", "", "", "[1, 2]", "1,234", "", "0"]


def test_rows_without_a_year_are_compared(spark):
    schema = "asin string, timestamp long, user_id string, review_year int"
    stored = spark.createDataFrame([("a", 9, "u", None), ("b", 1, "u", 2000), ("c", 1, "u", 2001)], schema)
    batch = spark.createDataFrame([("a", 9, "u", None), ("b", 2, "u", 2000)], schema)
    new = dedup.insert_new_only(batch, stored, partition_col="review_year").collect()
    assert [r["asin"] for r in new] == ["b"]
    assert dedup.key_counts_for(stored, batch, "review_year").count() == 1
    near = dedup.in_partitions_of(stored, batch, "review_year")
    assert sorted(r["asin"] for r in near.collect()) == ["a", "b"]
