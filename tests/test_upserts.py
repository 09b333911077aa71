"""Upserts: what is read and rewritten, and which rows stay."""

from __future__ import annotations

from reviewlake.operators.analytics import with_review_dates
from reviewlake.plans import ingest
from reviewlake.plans.table import ReviewTable
from reviewlake.schema import LANDING_TEXT_SCHEMA, REVIEW_SCHEMA
from tests.conftest import normalize

IN_2000, IN_2001, WITHOUT_DATE = 950_000_000_000, 980_000_000_000, 10**18


def review(asin, timestamp, text, votes=0, user="u"):
    return (5.0, "", text, "", asin, "", user, timestamp, votes, 1)


def table_of(spark, root, rows):
    table = ReviewTable(spark, f"{root}/table")
    table.append(with_review_dates(spark.createDataFrame(rows, REVIEW_SCHEMA)))
    return table


def merge(spark, table, rows, staging):
    """Merge ``rows`` into the table as text of one landed file."""
    landed = [
        ("f.csv", k, *(None if value is None else str(value) for value in row))
        for k, row in enumerate(rows)
    ]
    columns = ", ".join(f"`{c}` string" for c in LANDING_TEXT_SCHEMA.names)
    frame = spark.createDataFrame(landed, f"file_name string, row_no long, {columns}")
    return ingest.upsert_records(table, frame, str(staging))


def content(rows):
    return normalize(rows.select("asin", "timestamp", "text").collect())


def test_only_the_years_of_the_batch_are_read(spark, tmp_path):
    table = table_of(spark, tmp_path, [review("a", IN_2000, "old"), review("b", IN_2000, "kept")])
    other = tmp_path / "table" / "review_year=2001"
    other.mkdir()
    # made up for the test: any job that reads the year 2001 fails on this file
    (other / "damaged.parquet").write_text("not a Parquet file")
    merge(spark, table, [review("a", IN_2000, "new")], tmp_path / "staging")
    written = spark.read.parquet(f"{tmp_path}/table/review_year=2000")
    assert content(written) == [("a", IN_2000, "new"), ("b", IN_2000, "kept")]
    assert [f.name for f in other.iterdir()] == ["damaged.parquet"]


def test_odd_rows_stay_and_the_batch_wins(spark, tmp_path):
    stored = [
        review("a", IN_2000, "old"), review("a", IN_2000, "old"),  # both give way
        review("b", IN_2000, "twice"), review("b", IN_2000, "twice"),
        review(None, IN_2000, "no product"), review("a", None, "no time"),
        review("a", IN_2000, "no user", user=None), review("c", IN_2001, None),
        review("d", WITHOUT_DATE, "old"), review("e", WITHOUT_DATE, "kept"),
    ]
    landed = [
        review("a", IN_2000, "few votes", 1), review("a", IN_2000, "most votes", 2),
        review("d", WITHOUT_DATE, "new"), review(None, IN_2000, None),
    ]
    kept = [
        ("b", IN_2000, "twice"), ("b", IN_2000, "twice"), (None, IN_2000, "no product"),
        ("a", None, "no time"), ("a", IN_2000, "no user"), ("c", IN_2001, None),
        ("e", WITHOUT_DATE, "kept"),
    ]
    won = [("a", IN_2000, "most votes"), ("d", WITHOUT_DATE, "new"), ("", IN_2000, "")]
    table = table_of(spark, tmp_path, stored)
    for staging, rows in [("first", landed), ("again", landed), ("empty", [])]:
        assert content(merge(spark, table, rows, tmp_path / staging)) == normalize(kept + won)
