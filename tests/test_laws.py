"""Properties the jobs promise, checked on the test tables and on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.operators import dedup, legacy, validation
from reviewlake.schema import RECORD_KEY, REVIEW_COLUMNS
from reviewlake.sources.tables import read_table
from tests.conftest import tables_dir


def test_dedup_records_has_unique_keys_and_keeps_unique_rows(spark):
    d = tables_dir("odd")
    reviews = read_table(spark, d, "reviews")
    out = jobs.dedup_records(spark, d)
    assert out.count() == out.select(*RECORD_KEY).distinct().count()
    counts = reviews.groupBy(*RECORD_KEY).count().filter("count = 1").drop("count")
    singles = reviews.join(counts, RECORD_KEY, "left_semi")
    kept = out.join(counts, RECORD_KEY, "left_semi")
    assert singles.exceptAll(kept).count() == 0 and kept.exceptAll(singles).count() == 0


def test_dedup_keeps_most_voted_then_greatest_text(spark):
    rows = [
        (5.0, "t", "a", "[]", "B1", "", "U1", 10, 1, 1),
        (4.0, "t", "b", "[]", "B1", "", "U1", 10, 3, 1),
        (3.0, "t", "c", "[]", "B1", "", "U1", 10, 3, 0),
        (2.0, "t", "z", "[]", "B1", "", "U1", 10, None, 0),
        (1.0, None, None, None, None, None, "U2", None, None, None),
        (1.5, None, None, None, None, None, "U2", None, 2, None),
    ]
    df = spark.createDataFrame(rows, ",".join(
        f"{c} {t}" for c, t in zip(REVIEW_COLUMNS, [
            "double", "string", "string", "string", "string", "string", "string",
            "bigint", "bigint", "int"])))
    out = {(r.asin, r.user_id): r for r in dedup.dedup_records(df).collect()}
    assert out[("B1", "U1")].text == "c" and out[("B1", "U1")].rating == 3.0
    assert out[(None, "U2")].rating == 1.5


def test_quarantine_parts_add_up(spark):
    landed = read_table(spark, tables_dir("odd"), "landing_rows")
    accepted, rejected = validation.split_valid(landed)
    assert accepted.count() + rejected.count() == landed.count()
    assert accepted.join(rejected, ["file_name", "row_no"], "left_semi").count() == 0


def test_legacy_cleaning_cases(spark):
    # Made-up export lines covering the converter's type rules.
    lines = [
        '{"overall": 4.0, "verified": true, "reviewerID": "U1", "asin": "B1", '
        '"style": {"Size": "L"}, "reviewText": " a\\r\\n\\tb  c ", "unixReviewTime": 12.5, '
        '"images": ["a.jpg"], "vote": "1,234"}',
        '{"overall": "4.5", "verified": "YES", "unixReviewTime": "12", "vote": 0, "images": []}',
        '{"overall": "five", "verified": "y", "unixReviewTime": "12.5", "vote": 7}',
        '{"overall": null, "verified": 1.0, "vote": false, "images": {}}',
        '{"verified": 1, "vote": "0"}',
        "{}",
        "   ",
        "{bad",
        "42",
        "null",
        '[{"asin": "x"}]',
        '﻿{"overall": 4.0}',
    ]
    df = spark.createDataFrame(
        [("f.jsonl", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string"
    )
    got = {r.line_no: r for r in legacy.convert_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1].reviewText == "a b c" and got[1].unixReviewTime == 12 and got[1].vote == "1,234"
    assert got[1].images == '["a.jpg"]' and got[1].style == '{"Size": "L"}' and got[1].verified
    assert got[2].overall == 4.5 and got[2].verified and got[2].unixReviewTime == 12
    assert got[2].vote == "" and got[2].images == ""
    assert got[3].overall == 0.0 and not got[3].verified and got[3].unixReviewTime == 0
    assert got[3].vote == "7"
    assert got[4].overall == 0.0 and not got[4].verified and got[4].vote == "" and got[4].images == ""
    assert got[5].verified and got[5].vote == "0"
    assert got[6].overall == 0.0 and got[6].unixReviewTime == 0 and got[6].reviewerID == ""
    bad = sorted(r.line_no for r in legacy.malformed_lines(df).collect())
    assert bad == [8, 9, 10, 11, 12]


def test_results_do_not_depend_on_session_time_zone(spark):
    d = tables_dir("odd")
    base = jobs.monthly_trend(spark, d).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = jobs.monthly_trend(spark, d).collect()
        alerts = jobs.ingestion_metrics(spark, d).select("day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
    assert alerts == jobs.ingestion_metrics(spark, d).select("day").collect()


def test_rollup_re_aggregates_to_table_figures(spark):
    d = tables_dir("odd")
    rollup = jobs.materialized_rollup(spark, d)
    reviews = read_table(spark, d, "reviews").filter(
        F.col("asin").isNotNull() & F.col("timestamp").isNotNull()
    )
    a = rollup.agg(F.sum("review_count"), F.sum("rated_count"), F.sum("vote_sum")).first()
    b = reviews.agg(F.count(F.lit(1)), F.count("rating"), F.sum("helpful_vote")).first()
    assert tuple(a) == tuple(b)


def test_nested_values_are_spaced_like_python_json(spark):
    import json

    from reviewlake.operators.legacy import spaced_json

    # made-up nested values, including separators inside strings
    values = [
        {"Size:": " L", "Color:": " Olive"},
        ["a,b", "c:d", 'q"uote'],
        {"a": [1, 2.5, {"b": None, "c": True}], "d": {}},
        [],
    ]
    compact = [json.dumps(v, separators=(",", ":")) for v in values]
    df = spark.createDataFrame([(c,) for c in compact], "t string")
    got = [r.s for r in df.select(spaced_json(F.col("t")).alias("s")).collect()]
    assert got == [json.dumps(v) for v in values]
