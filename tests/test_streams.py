"""Streams end with the same rows as the batch load, also when stopped and restarted."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from reviewlake import jobs
from reviewlake.plans import ingest
from reviewlake.plans.table import ReviewTable
from reviewlake.sources.tables import read_table
from reviewlake.streaming import files as file_streams
from tests.conftest import assert_same_rows, duck, tables_dir


def _split_listing(folder_in: str, out: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(folder_in, "landing_files.parquet")).sort_by("modified_at")
    n = table.num_rows
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = os.path.join(out, f"listing_{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def test_stream_batch_union_matches_duckdb(spark):
    for folder in ["sf0.01", "odd"]:
        d = tables_dir(folder)
        got = jobs.stream_batch_union(spark, d).collect()
        expected = duck(d).sql(file_streams.STREAM_BATCH_UNION_SQL).fetchall()
        assert_same_rows(got, expected)


def test_rerun_of_idempotent_load_appends_nothing(spark):
    d = tables_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="rerun-")
    table = ReviewTable(spark, f"{root}/table", existing=read_table(spark, d, "reviews"))
    args = (
        read_table(spark, d, "landing_files"),
        read_table(spark, d, "landing_rows"),
        read_table(spark, d, "file_ledger"),
        f"{root}/ledger",
        f"{root}/rejects",
    )
    ingest.ingest_idempotent(table, *args, reconciliation_location=f"{root}/recon")
    first = table.stored().count()
    ingest.ingest_idempotent(table, *args, reconciliation_location=f"{root}/recon")
    assert table.stored().count() == first > 0
    # replaying after a crash between the data and the ledger also adds nothing
    ingest.ingest_idempotent(
        table, args[0], args[1], args[2], f"{root}/other-ledger", f"{root}/rejects"
    )
    assert table.stored().count() == first
    recon = spark.read.parquet(f"{root}/recon").collect()
    assert recon and all(0 <= r.loaded_keys <= r.source_keys for r in recon)
    assert all(r.missing_keys == r.source_keys - r.loaded_keys for r in recon)
