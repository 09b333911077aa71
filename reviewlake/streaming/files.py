"""File-driven, replay-safe loads on Structured Streaming.

A stream of file arrivals (a landing-folder listing or file-system events) drives
``foreachBatch``.  Each micro-batch skips recorded checksums, validates, quarantines rejects and
keeps the best version of each record key.  Keys that the table held before the stream stay as they
are.  Of a key that the stream added itself, a later and better version replaces the stored row, so
how files fall into batches doesn't matter.

What a batch will change is stored before the table changes, and the ledger is written last.  A
batch that was interrupted anywhere is replayed from the checkpoint: rows that it stored are found,
and an interrupted replacement is carried out again from its stored copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators import dedup
from reviewlake.plans.ingest import (
    INGEST_IDEMPOTENT_SQL,
    LEDGER_COLUMNS,
    read_if_exists,
    validate_batch,
)
from reviewlake.plans.table import ReviewTable
from reviewlake.schema import LOADED_SCHEMA, RECORD_KEY
from reviewlake.session import discard, exists, scratch_dir, stage
from reviewlake.streaming.messages import (
    IDENTITY,
    STREAM_MESSAGES_SQL,
    apply_trigger,
    clean_messages,
    parse_messages,
    run_or_return,
)


#: What makes one version of a record better than another, greatest first.
VERSION = ["helpful_vote", "text", "title"]
LEDGER_SCHEMA = (
    "name string, size long, checksum string, processed_at timestamp, status string, batch_id long"
)
KEY_SCHEMA = "asin string, timestamp long, user_id string"


def _changes(table: ReviewTable, best: DataFrame, added: DataFrame | None) -> DataFrame:
    """Rows of ``best`` that the table lacks or, with ``replaces``, that are better than the row
    which the stream ``added`` for their key."""
    year = "review_year" if table.exists() else None
    held = dedup.key_counts_for(table.current(), best.select(*RECORD_KEY, "review_year"), year)
    if added is None:
        new = best.join(held.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        return new.select(*LOADED_SCHEMA.fieldNames(), F.lit(False).alias("replaces"))
    ours = added.select(*RECORD_KEY).distinct()
    others = held.select(*RECORD_KEY).join(ours, RECORD_KEY, "left_anti")
    versions = dedup.in_partitions_of(table.stored(), best, "review_year").select(
        *RECORD_KEY, F.struct(*VERSION).alias("stored_version")
    )
    return (
        best.join(others, RECORD_KEY, "left_anti").join(versions, RECORD_KEY, "left")
        .withColumn("replaces", F.col("stored_version").isNotNull())
        .where(~F.col("replaces") | (F.struct(*VERSION) > F.col("stored_version")))
        .select(*LOADED_SCHEMA.fieldNames(), "replaces")
    )


def _apply(table: ReviewTable, changes: DataFrame, merged: str) -> None:
    """Append new rows; rewrite the years in which rows are replaced, by way of ``merged``."""
    years = changes.where("replaces").select(F.col("review_year").alias("year")).distinct()
    if years.isEmpty():
        table.append(changes)
        return
    in_years = F.col("review_year").eqNullSafe(F.col("year"))  # a time without a valid date has none
    kept = table.stored().join(F.broadcast(years), in_years, "left_semi").join(
        changes.select(*RECORD_KEY), RECORD_KEY, "left_anti"
    ).select(*LOADED_SCHEMA.fieldNames())
    rewritten = changes.join(F.broadcast(years), in_years, "left_semi").drop("replaces")
    table.replace_years(stage(kept.unionByName(rewritten), merged))
    table.append(changes.join(F.broadcast(years), in_years, "left_anti"))


def load_files_batch(
    table: ReviewTable,
    files: DataFrame,
    rows_for: Callable[[DataFrame], DataFrame],
    ledger_existing: DataFrame,
    ledger_location: str,
    quarantine_location: str,
    state_location: str,
    batch_id: int,
) -> None:
    """Load the files of one micro-batch (see module notes).

    ``state_location`` keeps the keys that each batch added and the years that it rewrote.  Only one
    stream at a time may write to the table.
    """
    spark = table.spark
    merged = f"{state_location}/merged/batch_id={batch_id}"
    if exists(spark, f"{merged}/_SUCCESS"):
        table.replace_years(spark.read.schema(LOADED_SCHEMA).parquet(merged))
    # a replayed batch does not count the files that it recorded itself as known
    ledger = ledger_existing.select(*LEDGER_COLUMNS)
    recorded = read_if_exists(spark, ledger_location, LEDGER_SCHEMA)
    if recorded is not None:
        others = recorded.where(F.col("batch_id") != batch_id)
        ledger = ledger.unionByName(others.select(*LEDGER_COLUMNS))

    staging = scratch_dir(spark, "staged-batch")
    batch = validate_batch(files, ledger, rows_for(files), staging)
    load = stage(batch.files, f"{staging}/files")
    batch.rejected.write.mode("overwrite").parquet(f"{quarantine_location}/batch_id={batch_id}")
    keys = f"{state_location}/added"
    best = stage(batch.best.select(*LOADED_SCHEMA.fieldNames()), f"{staging}/best")
    changes = stage(_changes(table, best, read_if_exists(spark, keys, KEY_SCHEMA)), f"{staging}/changes")
    if not exists(spark, f"{keys}/batch_id={batch_id}/_SUCCESS"):
        changes.select(*RECORD_KEY).write.mode("overwrite").parquet(f"{keys}/batch_id={batch_id}")
    _apply(table, changes, merged)
    load.select(
        F.col("file_name").alias("name"),
        F.col("size_bytes").alias("size"),
        F.lower(F.col("etag")).alias("checksum"),
        F.current_timestamp().alias("processed_at"),
        F.lit("success").alias("status"),
    ).select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(
        f"{ledger_location}/batch_id={batch_id}"
    )
    discard(spark, staging)


def stream_file_loads(
    table: ReviewTable,
    arrivals: DataFrame,
    rows_for: Callable[[DataFrame], DataFrame],
    ledger_existing: DataFrame,
    ledger_location: str,
    quarantine_location: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list:
    """Ingest each arriving file once.

    ``arrivals`` is a stream of (path, file_name, size_bytes, modified_at, etag);
    ``rows_for`` returns the landed rows of a batch of files.  Use
    ``processing_time="30 seconds"`` to poll, or ``available_now`` to process what is there
    and stop; either way a later run resumes from the same checkpoint.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        load_files_batch(
            table,
            batch,
            rows_for,
            ledger_existing,
            ledger_location,
            quarantine_location,
            f"{checkpoint}/loads",
            batch_id,
        )

    writer = arrivals.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    query = apply_trigger(writer, available_now, processing_time).start()
    return run_or_return([query], available_now and not processing_time)


LOADING_EVENTS = ("created", "modified", "moved")


def stream_event_loads(
    table: ReviewTable,
    events: DataFrame,
    listing: DataFrame | Callable[[], DataFrame],
    rows_for: Callable[[DataFrame], DataFrame],
    ledger_existing: DataFrame,
    ledger_location: str,
    quarantine_location: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list:
    """Load the files named by file-system events.

    Events that create, modify or move a file name a candidate path; deletions and paths
    missing from the listing (temporary files) are ignored.  A path named again after it
    was loaded is skipped by the checksum rule.  Pass ``listing`` as a function to re-read
    a listing that keeps growing: a DataFrame keeps the file list it was created with.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        paths = (
            batch.filter(F.col("event_type").isin(*LOADING_EVENTS))
            .select(F.col("file_path").alias("path"))
            .distinct()
        )
        current_listing = listing() if callable(listing) else listing
        files = current_listing.join(paths, "path", "left_semi")
        load_files_batch(
            table,
            files,
            rows_for,
            ledger_existing,
            ledger_location,
            quarantine_location,
            f"{checkpoint}/loads",
            batch_id,
        )

    writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    query = apply_trigger(writer, available_now, processing_time).start()
    return run_or_return([query], available_now and not processing_time)


def stream_new_keys(
    table: ReviewTable,
    messages: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list:
    """Append streamed messages whose record key the table does not hold yet.

    Among new messages sharing a key, the earliest (msg_time, msg_partition, msg_offset)
    wins.  The anti join against the table makes a replayed batch append nothing, and drops
    redelivered messages, however late, as their keys are stored.
    """
    staging = f"{checkpoint}/staged"

    def run(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_messages(batch)
        first = dedup.keep_best_per_key(
            cleaned, ["msg_time", "msg_partition", "msg_offset"], lowest=True
        )
        year = "review_year" if table.exists() else None
        new = dedup.insert_new_only(first, table.current(), partition_col=year).select(
            *LOADED_SCHEMA.fieldNames()
        )
        table.append(stage(new, f"{staging}/batch_id={batch_id}"))

    parsed = parse_messages(messages)
    writer = parsed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    query = apply_trigger(writer, available_now, processing_time).start()
    return run_or_return([query], available_now and not processing_time)


# ---------------------------------------------------------------------------------------
# DuckDB statement of the summary after the stream/batch union, over views named after
# the stored tables (test-suite).
# ---------------------------------------------------------------------------------------

STREAM_BATCH_UNION_SQL = f"""
WITH ing AS (SELECT * FROM ({INGEST_IDEMPOTENT_SQL}) x),
base AS (
  SELECT rating, asin, "timestamp", user_id FROM reviews
  UNION ALL SELECT rating, asin, "timestamp", user_id FROM ing),
msg AS (
  SELECT s.*, t.msg_time FROM ({STREAM_MESSAGES_SQL}) s
  JOIN (SELECT DISTINCT ON (topic, msg_partition, msg_offset)
               topic, msg_partition, msg_offset, msg_time FROM review_messages) t
    USING (topic, msg_partition, msg_offset)),
new AS (
  SELECT msg.* FROM msg ANTI JOIN (
    SELECT asin, "timestamp", user_id FROM base
    WHERE asin IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL) b
    ON msg.asin = b.asin AND msg."timestamp" = b."timestamp" AND msg.user_id = b.user_id
  QUALIFY row_number() OVER (PARTITION BY msg.asin, msg."timestamp", msg.user_id
                             ORDER BY msg_time, msg_partition, msg_offset) = 1),
final AS (SELECT rating, asin FROM base UNION ALL SELECT rating, asin FROM new)
SELECT avg(rating) AS avg_rating, count(*)::BIGINT AS total_reviews,
       count(DISTINCT asin)::BIGINT AS unique_products
FROM final WHERE rating IS NOT NULL
"""

__all__ = [
    "IDENTITY",
    "load_files_batch",
    "stream_file_loads",
    "stream_event_loads",
    "stream_new_keys",
]
