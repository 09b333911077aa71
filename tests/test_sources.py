"""Readers tested by exact round trips: rows written to real files and read back."""

from __future__ import annotations

import gzip
import os
import tempfile

import pyarrow.parquet as pq
from tests.conftest import tables_dir


def _rows(table: str, folder: str = "sf0.01"):
    return pq.read_table(os.path.join(tables_dir(folder), f"{table}.parquet")).to_pylist()


def _write_csv(path: str, header: list[str], rows: list[dict]) -> None:
    import csv

    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow(["" if r.get(c) is None else r.get(c) for c in header])


def test_converted_csv_reads_back_unchanged(spark):
    from reviewlake.operators import legacy
    from reviewlake.plans import ingest
    from reviewlake.schema import LEGACY_COLUMNS
    from reviewlake.sources.tables import read_table

    lines = read_table(spark, tables_dir("odd"), "review_lines")
    folder = tempfile.mkdtemp(prefix="legacy-csv-")
    result = ingest.convert_jsonl_to_csv(lines, folder + "/out")
    back = ingest.read_converted_csv(spark, folder + "/out")
    expected = legacy.convert_lines(lines).select(*LEGACY_COLUMNS)
    assert result.rows_written == expected.count() == back.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_dedup_files_by_name_size_and_checksum(spark):
    from reviewlake.operators import dedup
    from reviewlake.sources.tables import read_table

    d = tables_dir("sf0.01")
    files = read_table(spark, d, "landing_files")
    ledger = read_table(spark, d, "file_ledger")
    by_sum = {r.path: r.reason for r in dedup.dedup_files(files, ledger).collect()}
    by_all = {r.path: r.reason for r in dedup.dedup_files(files, ledger, identity="name_size_checksum").collect()}
    assert set(by_sum) == set(by_all)
    # the stricter identity never flags more files than the checksum alone
    assert sum(v is not None for v in by_all.values()) <= sum(v is not None for v in by_sum.values())


def test_partitioned_copy_layout_and_compression(spark):
    import glob

    from reviewlake.plans import exports
    from reviewlake.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="partitioned-") + "/out"
    exports.write_partitioned(read_table(spark, tables_dir("odd"), "reviews"), folder)
    files = glob.glob(f"{folder}/review_year=*/review_month=*/*.parquet")
    assert files
    assert glob.glob(f"{folder}/review_year=__HIVE_DEFAULT_PARTITION__/*")  # NULL timestamps
    codecs = {
        pq.ParquetFile(f).metadata.row_group(0).column(0).compression
        for f in files
        if pq.ParquetFile(f).metadata.num_row_groups
    }
    assert codecs == {"ZSTD"}


def test_external_table_points_at_the_stored_files(spark):
    from reviewlake.plans import exports
    from reviewlake.sources.tables import table_path

    d = tables_dir("odd")
    view = exports.declare_external_table(
        spark, "ext_reviews_raw_test", "ext_reviews_view_test", table_path(d, "reviews")
    )
    rows = spark.sql("DESCRIBE TABLE EXTENDED ext_reviews_raw_test").collect()
    info = {r.col_name: r.data_type for r in rows}
    assert info["Type"] == "EXTERNAL"
    assert info["Location"].rstrip("/").endswith(table_path(d, "reviews").rstrip("/"))
    assert [f.dataType.simpleString() for f in view.schema.fields] == [
        "float", "string", "string", "string", "string", "bigint", "int", "boolean"
    ]
