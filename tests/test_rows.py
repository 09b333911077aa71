"""Row-level jobs (cleaning, validation, deduplication, monitoring, loads) compared with
DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from reviewlake import jobs
from reviewlake.operators import analytics, cleaning, dedup, legacy, monitoring, validation
from reviewlake.plans import exports, ingest
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    ("ingest_csv", cleaning.INGEST_CSV_SQL),
    ("bulk_load", cleaning.BULK_LOAD_SQL),
    ("validate_records", validation.VALIDATE_RECORDS_SQL),
    ("quarantine", validation.QUARANTINE_SQL),
    ("valid_files", dedup.VALID_FILES_SQL),
    ("file_fingerprints", dedup.FILE_FINGERPRINTS_SQL),
    ("dedup_files", dedup.DEDUP_FILES_SQL),
    ("insert_new_only", dedup.INSERT_NEW_ONLY_SQL),
    ("existing_key_overlap", dedup.EXISTING_KEY_OVERLAP_SQL),
    ("reconcile_load", dedup.RECONCILE_LOAD_SQL),
    ("source_profile", dedup.SOURCE_PROFILE_SQL),
    ("ingestion_metrics", monitoring.INGESTION_METRICS_SQL),
    ("ingestion_alerts", monitoring.INGESTION_ALERTS_SQL),
    ("malformed_lines", legacy.MALFORMED_LINES_SQL),
    ("ingest_idempotent", ingest.INGEST_IDEMPOTENT_SQL),
    ("ctas_processed", exports.CTAS_PROCESSED_SQL),
    ("summary_snapshot", analytics.SUMMARY_SNAPSHOT_SQL),
    ("materialized_rollup", analytics.MATERIALIZED_ROLLUP_SQL),
    ("existing_data", analytics.LOAD_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql):
    d = tables_dir(folder)
    got = getattr(jobs, name)(spark, d).collect()
    expected = duck(d).sql(sql).fetchall()
    assert_same_rows(got, expected)


MORE = [
    ("adapt_schema", cleaning.ADAPT_SCHEMA_SQL),
    ("export_tsv", exports.EXPORT_TSV_SQL),
    ("write_partitioned", exports.WRITE_PARTITIONED_SQL),
    ("external_table", exports.EXTERNAL_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_more_match_duckdb(spark, folder, name, sql):
    d = tables_dir(folder)
    got = getattr(jobs, name)(spark, d).collect()
    expected = duck(d).sql(sql).fetchall()
    assert_same_rows(got, expected)
