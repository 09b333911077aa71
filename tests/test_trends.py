"""Rating changes, complaint terms, forecasts, learned sentiment, daily loads and drop folders,
against plain-Python versions or worked values.  The small rows and files are made up for the tests."""

from __future__ import annotations

import csv
import datetime
import gzip
import io
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.operators import trends
from tests.conftest import tables_dir

FOLDERS = ["sf0.01", "odd"]


def rows(folder: str, table: str):
    return pq.read_table(os.path.join(tables_dir(folder), f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_rating_change(spark, folder):
    kept = [r for r in rows(folder, "reviews")
            if r["asin"] is not None and r["rating"] is not None and 1 <= r["rating"] <= 5
            and r["timestamp"] is not None and r["timestamp"] > 0]
    latest = max(r["timestamp"] // 86_400_000 for r in kept)
    periods = defaultdict(lambda: ([], []))
    for r in kept:
        periods[r["asin"]][r["timestamp"] // 86_400_000 <= latest - 365].append(r["rating"])
    expected = {
        asin: (len(new), sum(new) / len(new), len(old), sum(old) / len(old), sum(new) / len(new) < sum(old) / len(old))
        for asin, (new, old) in periods.items() if new and old
    }
    got = {r[0]: tuple(r)[1:] for r in jobs.product_rating_change(spark, tables_dir(folder)).collect()}
    assert got.keys() == expected.keys()
    for asin, values in expected.items():
        assert got[asin] == pytest.approx(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_complaint_terms(spark, folder):
    import regex

    counts, totals = defaultdict(lambda: [0, 0]), [0, 0]
    for r in rows(folder, "reviews"):
        if r["text"] is None or r["rating"] is None or 2 < r["rating"] < 4:
            continue
        positive = r["rating"] >= 4
        totals[positive] += 1
        for term in {t.lower() for t in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", r["text"])}:
            counts[term][positive] += 1
    got = {r.term: r for r in jobs.complaint_terms(spark, tables_dir(folder)).collect()}
    assert {t: [r.negative_reviews, r.positive_reviews] for t, r in got.items()} == counts
    for r in got.values():
        negative, positive = r.negative_reviews / totals[0], r.positive_reviews / totals[1]
        assert r.negative_share == pytest.approx(negative)
        assert r.lift == (pytest.approx(negative / positive) if positive else None)


def test_forecast_repeats_the_year_with_its_growth(spark):
    def ms(year, month, day):
        return int(datetime.datetime(year, month, day, tzinfo=datetime.timezone.utc).timestamp() * 1000)

    times = [ms(2021, 3, 1)] * 2 + [ms(2022, 3, 1)] * 3 + [ms(2022, 12, 31)]
    reviews = spark.createDataFrame([(t,) for t in times], "timestamp bigint")
    got = trends.review_forecast(reviews).collect()
    assert [r.month for r in got] == [datetime.date(2023, m, 1) for m in range(1, 13)]
    assert [r.expected_reviews for r in got] == [0, 0, 6, 0, 0, 0, 0, 0, 0, 0, 0, 2]
    assert trends.review_forecast(reviews.limit(0)).collect() == []


def test_sentiment_after_an_observed_job(spark):
    spark.range(3).observe(Observation("rows"), F.count("*")).collect()
    assert jobs.sentiment_model(spark, tables_dir("odd")).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_sentiment_beats_the_share_of_positive_reviews(spark, folder):
    got = jobs.sentiment_model(spark, tables_dir(folder)).collect()
    assert len(got) == sum(1 for r in rows(folder, "reviews") if (r["text"] or "").strip())
    taught = [(r.positive_probability, r.rating >= 4) for r in got
              if r.rating is not None and (1 <= r.rating <= 2 or 4 <= r.rating <= 5)]
    share = sum(y for _, y in taught) / len(taught)

    def loss(pairs):
        return -sum(math.log(p if y else 1 - p) for p, y in pairs) / len(taught)

    assert loss(taught) < loss([(share, y) for _, y in taught])


@pytest.mark.parametrize("folder", FOLDERS)
def test_hours_add_up_to_days(spark, folder):
    hours = jobs.hourly_ingestion_metrics(spark, tables_dir(folder)).collect()
    days = jobs.ingestion_metrics(spark, tables_dir(folder)).collect()
    for column in ["runs", "succeeded", "failed", "skipped", "running", "rows_loaded", "bytes_read"]:
        assert sum(h[column] for h in hours) == sum(d[column] for d in days)
    assert sum(h.slow_runs for h in hours) == sum(
        1 for r in rows(folder, "ingest_runs") if (r["duration_s"] or 0) > 600
    )
    for h in hours:
        assert h.alert == ((h.error_rate or 0) > 0.05 or h.slow_runs > 0)


def test_days_add_what_one_load_would(spark):
    folder = tables_dir("sf0.01")
    days = jobs.load_day_by_day(spark, folder).collect()
    keys = [r.load_day for r in days]
    assert keys == sorted(set(keys))
    stored = len(rows("sf0.01", "reviews"))
    for day in days:
        stored += day.rows_appended
        assert day.table_rows == stored
    assert sum(d.rows_appended for d in days) == jobs.ingest_idempotent(spark, folder).count()
