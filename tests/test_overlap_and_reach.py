"""Overlapping files and reviewer reach against plain Python.  Small rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from reviewlake import jobs
from reviewlake.operators.overlap import overlapping_files
from reviewlake.plans import reviewer_reach as reach
from reviewlake.schema import REVIEW_COLUMNS
from tests.conftest import tables_dir

FOLDERS = ["sf0.01", "odd"]


def rows(folder, table):
    return pq.read_table(os.path.join(tables_dir(folder), f"{table}.parquet")).to_pylist()


def plain_overlaps(landed):
    files = defaultdict(set)
    for r in landed:
        files[r["file_name"]].add(tuple(r[c] for c in REVIEW_COLUMNS))
    return sorted(
        (a, b, len(own), len(own & other), len(own & other) / len(own))
        for a, own in files.items() for b, other in files.items() if a != b and 10 * len(own & other) >= len(own)
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_overlapping_files(spark, folder):
    found = jobs.overlapping_files(spark, tables_dir(folder)).collect()
    assert sorted(tuple(r) for r in found) == plain_overlaps(rows(folder, "landing_rows"))


def test_common_records_and_small_files(spark):
    parts = {"a": range(20), "b": range(18, 40), "c": [0, *range(100, 109)], "d": [0, *range(200, 230)],
             "e": [0, None], "f": [None], "g": range(20)}
    landed = [{c: None if k is None else f"{c}{k}" for c in REVIEW_COLUMNS} | {"file_name": name}
              for name, own in parts.items() for k in own for _ in range(2)]
    schema = ", ".join(f"{c} string" for c in ["file_name", *REVIEW_COLUMNS])
    frame = spark.createDataFrame([[r[c] for c in ["file_name", *REVIEW_COLUMNS]] for r in landed], schema)
    assert sorted(tuple(r) for r in overlapping_files(frame).collect()) == plain_overlaps(landed)
    assert overlapping_files(frame.limit(0)).count() == 0


def exact_reach(reviews):
    people, counts = defaultdict(set), defaultdict(int)
    for r in reviews:
        if None in (r["asin"], r["user_id"], r["timestamp"]):
            continue
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=r["timestamp"] // 86_400_000)
        for period, month in (("month", day.month), ("quarter", (day.month - 1) // 3 * 3 + 1), ("year", 1)):
            key = r["asin"], period, day.replace(month=month, day=1)
            people[key].add(r["user_id"])
            counts[key] += 1
    return {k: (counts[k], len(v)) for k, v in people.items()}


def assert_close(found, exact):
    found = {(r["asin"], r["period"], r["period_start"]): (r["review_count"], r["unique_reviewers"]) for r in found}
    assert {k: n for k, (n, _) in found.items()} == {k: n for k, (n, _) in exact.items()}
    for k, (_, people) in exact.items():
        assert abs(found[k][1] - people) <= max(0.05 * people, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reviewer_reach(spark, folder):
    assert_close(jobs.reviewer_reach(spark, tables_dir(folder)).collect(), exact_reach(rows(folder, "reviews")))


def test_new_reviews_change_their_months_only(spark, tmp_path):
    day = 86_400_000
    first = [("P", f"u{k}", k % 200 * day) for k in range(4000)]
    second = [("P", f"u{k}", 40 * day) for k in range(3000, 9000)] + [("Q", "u1", 40 * day), (None, "u1", 0)]
    schema, location = "asin string, user_id string, timestamp long", f"{tmp_path}/summaries"
    reach.add_reviews(spark.createDataFrame(first, schema), location)
    before = {m: os.listdir(f"{location}/{m}") for m in os.listdir(location) if m.startswith("month")}
    reach.add_reviews(spark.createDataFrame(second, schema), location)
    changed = {m for m, files in before.items() if os.listdir(f"{location}/{m}") != files}
    assert changed == {"month=1970-02-01"}
    exact = exact_reach([dict(zip(("asin", "user_id", "timestamp"), r)) for r in first + second])
    assert_close(reach.reviewer_reach(reach.read_summaries(spark, location)).collect(), exact)
