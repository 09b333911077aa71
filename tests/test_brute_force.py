"""Jobs without a fixed SQL statement, checked against plain-Python versions or against
their exact counterparts within the stated tolerances."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from reviewlake import jobs
from tests.conftest import tables_dir
from tests.test_legacy import convert


def _rows(folder: str, table: str):
    return pq.read_table(os.path.join(tables_dir(folder), f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_records_keeps_the_best_version(spark, folder):
    def rank(r):
        # NULL lowest, then value order; strings compare by code point
        return tuple((v is not None, v if v is not None else 0 if i == 0 else "")
                     for i, v in enumerate((r["helpful_vote"], r["text"], r["title"])))

    best: dict = {}
    for r in _rows(folder, "reviews"):
        k = (r["asin"], r["timestamp"], r["user_id"])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    got = {(r.asin, r.timestamp, r.user_id): r for r in jobs.dedup_records(spark, tables_dir(folder)).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        g = got[k]
        assert (g.helpful_vote, g.text, g.title) == (r["helpful_vote"], r["text"], r["title"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_convert_and_ingest_maps_converted_rows(spark, folder):
    expected = []
    for r in _rows(folder, "review_lines"):
        c = convert(r["line"])
        if c is None:
            continue
        (overall, verified, _, reviewer, asin, _, _, text, summary, unix, images, vote) = c
        v = vote.replace(",", "").strip()
        expected.append((
            overall, summary, text, images, asin, "", reviewer, unix * 1000,
            int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else 0, 1 if verified else 0,
        ))
    got = [tuple(r)[:10] for r in jobs.convert_and_ingest(spark, tables_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _within(estimate, exact, rel=0.05, small=None):
    if small is not None and exact < 40:
        return abs(estimate - exact) <= small
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_jobs_within_tolerance(spark, folder):
    d = tables_dir(folder)
    a = jobs.approx_dataset_overview(spark, d).first()
    e = jobs.dataset_overview(spark, d).first()
    assert a.total_reviews == e.total_reviews
    assert (a.earliest_review, a.latest_review) == (e.earliest_review, e.latest_review)
    for c in ["unique_products", "unique_users", "years_covered"]:
        assert _within(a[c], e[c]) and a[c] <= a.total_reviews
    exact_years = {r.review_year: r for r in jobs.reviews_by_year(spark, d).collect()}
    for r in jobs.approx_reviews_by_year(spark, d).collect():
        x = exact_years[r.review_year]
        assert (r.review_count, round(r.avg_rating or 0, 9)) == (x.review_count, round(x.avg_rating or 0, 9))
        for c in ["unique_products", "unique_users"]:
            assert _within(r[c], x[c], small=2) and r[c] <= r.review_count

    ratings = sorted(x["rating"] for x in _rows(folder, "reviews") if x["rating"] is not None)
    votes = sorted(x["helpful_vote"] for x in _rows(folder, "reviews") if x["helpful_vote"] is not None)

    def rank_ok(values, v, p, slack):
        n = len(values)
        lo = values.index(v)
        hi = len(values) - values[::-1].index(v)
        target = p * n
        return lo - slack * n <= target <= hi + slack * n

    s = jobs.approx_rating_stats(spark, d).first()
    for col, p in [("q1_rating", 0.25), ("median_rating", 0.5), ("q3_rating", 0.75)]:
        assert rank_ok(ratings, s[col], p, 0.01)
    q = jobs.helpful_vote_quantiles(spark, d).first()
    assert q.reviews == len(votes) and q.max_votes == votes[-1]
    for col, p in [("p50_votes", 0.5), ("p90_votes", 0.9), ("p99_votes", 0.99)]:
        assert rank_ok(votes, q[col], p, 0.001)


def test_migrate_tables_copies_every_table_whole(spark):
    d = tables_dir("odd")
    report = {r.table_name: r for r in jobs.migrate_tables(spark, d).collect()}
    assert set(report) == {"reviews", "landing_rows", "file_ledger", "ingest_runs"}
    for name, r in report.items():
        n = pq.read_metadata(os.path.join(d, f"{name}.parquet")).num_rows
        assert r.source_rows == r.migrated_rows == n


def test_run_sql_binds_tables_and_parameters(spark):
    d = tables_dir("odd")
    out = jobs.run_sql(
        spark,
        d,
        "SELECT count(*) AS n FROM {ingest_runs} WHERE status = :status",
        status="failed",
    ).first()
    expected = sum(1 for r in _rows("odd", "ingest_runs") if r["status"] == "failed")
    assert out.n == expected
