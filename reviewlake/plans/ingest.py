"""Ingestion jobs: JSON lines to CSV, CSV rows to the review table, and replay-safe loads.

Each job is a plan of DataFrame transforms with I/O only at its ends.  The replay-safe load
writes data first and the file ledger last: if a run dies between the two, its rerun finds
the files unrecorded, reprocesses them, and the record-key anti join against the table
drops every row that was already appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import utc_date
from reviewlake.operators import cleaning, dedup, legacy
from reviewlake.plans.table import LoadReport, ReviewTable, append_with_report
from reviewlake.schema import LEGACY_COLUMNS, LOADED_SCHEMA, RECORD_KEY
from reviewlake.session import scratch_dir, stage

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def ingest_csv(table: ReviewTable, landing_rows: DataFrame) -> LoadReport:
    """Clean landed text rows, append them in key order and report before and after."""
    return append_with_report(table, cleaning.clean_landing_rows(landing_rows))


def bulk_load(table: ReviewTable, landing_rows: DataFrame) -> tuple[DataFrame, LoadReport]:
    """Cast many landed CSV files' rows, drop rows without a usable rating, append the rest.

    Returns the cast rows (without images and parent_asin, which bulk loads do not carry)
    and the load report; the stored rows get '' for the two uncarried columns.
    """
    cast = cleaning.bulk_cast(landing_rows)
    filled = cast.withColumns({"images": F.lit(""), "parent_asin": F.lit("")})
    return cast, append_with_report(table, filled)


@dataclass
class ConversionResult:
    rows_written: int
    converted: DataFrame
    malformed: DataFrame


def convert_jsonl_to_csv(lines: DataFrame, csv_dir: str) -> ConversionResult:
    """Convert legacy JSON lines to one CSV folder with a header (replacing the target).

    Lines are parsed once, into a staged table: the CSV is written from its rows, and ``converted``
    is the same rows with their file and line number.  The row count comes from an ``Observation``
    on the write itself, not a further pass.
    """
    staging = scratch_dir(lines.sparkSession, "converted-lines")
    converted = stage(legacy.convert_lines(lines), f"{staging}/rows")
    obs = Observation("converted")
    (
        converted.select(*LEGACY_COLUMNS)
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .csv(csv_dir)
    )
    return ConversionResult(
        rows_written=int(obs.get["rows"]),
        converted=converted,
        malformed=legacy.malformed_lines(lines),
    )


def read_converted_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the converter's CSV back with the twelve columns' types (bound by name)."""
    raw = spark.read.options(header="true", multiLine="true", escape='"').csv(csv_dir)
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in LEGACY_COLUMNS}
    return raw.select(
        F.col("overall").try_cast("double").alias("overall"),
        (F.lower(F.col("verified")) == "true").alias("verified"),
        *[text[c].alias(c) for c in ["reviewTime", "reviewerID", "asin", "style"]],
        *[text[c].alias(c) for c in ["reviewerName", "reviewText", "summary"]],
        F.col("unixReviewTime").try_cast("long").alias("unixReviewTime"),
        text["images"].alias("images"),
        text["vote"].alias("vote"),
    )


def convert_and_ingest(
    spark: SparkSession, lines: DataFrame, csv_dir: str, table: ReviewTable
) -> tuple[ConversionResult, LoadReport]:
    """JSON lines -> cleaned CSV -> review-table columns -> appended to the table."""
    result = convert_jsonl_to_csv(lines, csv_dir)
    rows = legacy.legacy_to_reviews(read_converted_csv(spark, csv_dir))
    return result, append_with_report(table, rows)


def record_rejections():
    """Reasons a cleaned row cannot be loaded, joined by ','; '' when it is acceptable."""
    checks = [
        ("asin_missing", F.col("asin") == ""),
        ("user_id_missing", F.col("user_id") == ""),
        ("timestamp_invalid", F.col("timestamp") <= 0),
        ("rating_invalid", ~F.col("rating").between(1.0, 5.0)),
    ]
    return F.array_join(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])), ",")


@dataclass
class IdempotentLoad:
    appended: DataFrame
    rejected: DataFrame
    reconciliation: DataFrame
    files: DataFrame


LEDGER_COLUMNS = ["name", "size", "checksum", "processed_at", "status"]


@dataclass
class ValidatedBatch:
    """The files to load; all their rows, cleaned; those rejected; the best row of each other key."""

    files: DataFrame
    cleaned: DataFrame
    rejected: DataFrame
    best: DataFrame


def validate_batch(
    files: DataFrame, ledger: DataFrame, landing_rows: DataFrame, staging: str
) -> ValidatedBatch:
    """Pick the new, valid files and clean their rows once, into ``staging`` (a fresh shared folder)."""
    load = dedup.new_files(files, ledger, (".csv",))
    batch = landing_rows.join(load.select("file_name"), "file_name", "left_semi")
    cleaned = stage(
        cleaning.clean_landing_rows(batch, keep=["file_name", "row_no"])
        .withColumn("_reasons", record_rejections()),
        f"{staging}/cleaned",
    )
    rejected = cleaned.filter(F.col("_reasons") != "").select(
        "file_name", "row_no", F.col("_reasons").alias("reasons")
    )
    accepted = cleaned.filter(F.col("_reasons") == "").drop("_reasons")
    return ValidatedBatch(load, cleaned.drop("_reasons"), rejected, dedup.keep_best_per_key(accepted))


def ingest_idempotent(
    table: ReviewTable,
    files: DataFrame,
    landing_rows: DataFrame,
    ledger_existing: DataFrame,
    ledger_location: str,
    quarantine_location: str,
    reconciliation_location: str | None = None,
) -> IdempotentLoad:
    """Load new, valid files once: skip recorded checksums, validate, quarantine rejects,
    deduplicate within the batch and against the table, append, then record the files and
    (with ``reconciliation_location``) the per-file key reconciliation."""
    spark = table.spark
    ledger = read_ledger(spark, ledger_existing, ledger_location)
    staging = scratch_dir(spark, "staged-load")
    batch = validate_batch(files, ledger, landing_rows, staging)
    # The table is read once: the stored rows of each key of the batch are counted, from which come
    # both the new rows and the reconciliation after the append.  While nothing partitioned is
    # stored, there are no years to leave out.
    keys = batch.cleaned.select(*RECORD_KEY, "review_year").distinct()
    year = "review_year" if table.exists() else None
    before = stage(dedup.key_counts_for(table.current(), keys, year), f"{staging}/key_counts")
    new = stage(
        batch.best.join(before.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        .select(*LOADED_SCHEMA.fieldNames()),
        f"{staging}/new",
    )
    # a file that is loaded again after a crash replaces its own rejects
    (
        batch.rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name").parquet(quarantine_location)
    )
    table.append(new)
    (
        batch.files.select(
            F.col("file_name").alias("name"),
            F.col("size_bytes").alias("size"),
            F.lower(F.col("etag")).alias("checksum"),
            F.current_timestamp().alias("processed_at"),
            F.lit("success").alias("status"),
        )
        .write.mode("append")
        .parquet(ledger_location)
    )
    # Stored rows per key after the append: the counts from before plus one per new row,
    # so the table is not read a second time.
    after = (
        before.select(*RECORD_KEY, "_stored")
        .unionByName(new.select(*RECORD_KEY).withColumn("_stored", F.lit(1).cast("long")))
        .groupBy(*RECORD_KEY)
        .agg(F.sum("_stored").alias("_stored"))
    )
    recon = dedup.reconcile_counts(batch.cleaned.select("file_name", *RECORD_KEY), after)
    if reconciliation_location:
        recon.withColumn("reconciled_at", F.current_timestamp()).write.mode("append").parquet(
            reconciliation_location
        )
    return IdempotentLoad(appended=new, rejected=batch.rejected, reconciliation=recon, files=batch.files)


def load_day_by_day(
    table: ReviewTable,
    files: DataFrame,
    landing_rows: DataFrame,
    ledger_existing: DataFrame,
    ledger_location: str,
    quarantine_location: str,
) -> DataFrame:
    """Run the replay-safe load once for each UTC day on which files changed, in order, on one table
    and ledger; one row per day with what it added.

    Running a day again adds nothing.  Days are few (one per date); rows never reach the driver.
    """
    spark = table.spark
    dated = files.withColumn("load_day", utc_date(F.unix_millis("modified_at")))
    days = [r.load_day for r in dated.select("load_day").distinct().orderBy("load_day").collect()]
    report = []
    for day in days:
        load = ingest_idempotent(
            table, dated.where(F.col("load_day") == F.lit(day)).drop("load_day"), landing_rows,
            ledger_existing, ledger_location, quarantine_location,
        )
        read = landing_rows.join(load.files.select("file_name"), "file_name", "left_semi")
        report.append((
            day, load.files.count(), read.count(), load.rejected.count(), load.appended.count(),
            table.current().count(),
        ))
    return spark.createDataFrame(
        report,
        "load_day date, files_loaded bigint, rows_read bigint, rows_rejected bigint, "
        "rows_appended bigint, table_rows bigint",
    )


def read_ledger(spark: SparkSession, existing: DataFrame, location: str) -> DataFrame:
    """The ledger as earlier runs left it: ``existing`` rows plus those recorded at
    ``location`` (if any)."""
    recorded = read_if_exists(spark, location)
    base = existing.select(*LEDGER_COLUMNS)
    return base if recorded is None else base.unionByName(recorded.select(*LEDGER_COLUMNS))


def read_if_exists(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame | None:
    """The Parquet data at ``location``, or None when nothing was written there yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def upsert_records(table: ReviewTable, batch_rows: DataFrame, staging: str) -> DataFrame:
    """Merge a batch into the partitioned table; the incoming row wins each key conflict.

    Only the review_year partitions that the batch touches are read and rewritten: the batch's
    best rows and then the merged rows of those years are staged in ``staging``, and the years are
    swapped in with a dynamic partition overwrite.  Upserting the same batch twice gives the same
    table.
    """
    rank = ["helpful_vote", "text", "title", "file_name", "row_no"]
    cleaned = cleaning.clean_landing_rows(batch_rows, keep=["file_name", "row_no"])
    # The batch gives the years, the keys and the rows: its best rows are picked once.
    incoming = stage(
        dedup.keep_best_per_key(cleaned, rank).select(*LOADED_SCHEMA.fieldNames()),
        f"{staging}/incoming",
    )
    affected = dedup.in_partitions_of(table.stored(), incoming, "review_year", read_first=True)
    table.replace_years(stage(dedup.upsert(affected, incoming), f"{staging}/merged"))
    return table.stored()


# ---------------------------------------------------------------------------------------
# DuckDB statement of the rows a replay-safe load appends, over views named after the
# stored tables (test-suite).  The streaming loads must end with the same rows.
# ---------------------------------------------------------------------------------------

INGEST_IDEMPOTENT_SQL = f"""
WITH cand AS (
  SELECT * FROM landing_files
  WHERE suffix(file_name, '.csv') AND size_bytes > 0
    AND lower(etag) NOT IN (SELECT lower(checksum) FROM file_ledger WHERE status = 'success')
  QUALIFY row_number() OVER (PARTITION BY lower(etag) ORDER BY path) = 1),
{cleaning.LANDED_CLEAN_CTE.replace("FROM landing_rows)", "FROM landing_rows WHERE file_name IN (SELECT file_name FROM cand))")},
ok AS (
  SELECT * FROM dated
  WHERE asin != '' AND user_id != '' AND "timestamp" > 0 AND rating BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY asin, "timestamp", user_id
                             ORDER BY helpful_vote DESC, text DESC, title DESC) = 1)
SELECT rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote,
       verified_purchase, review_date, CAST(year(review_date) AS INTEGER) AS review_year,
       CAST(month(review_date) AS INTEGER) AS review_month
FROM ok ANTI JOIN (SELECT asin, "timestamp", user_id FROM reviews
                   WHERE asin IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL) s
  ON ok.asin = s.asin AND ok."timestamp" = s."timestamp" AND ok.user_id = s.user_id
"""
