"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.  Every job reads
the tables it needs there and returns a DataFrame.  Jobs that write (loads, exports,
streams) do their writing under the shared ``spark.checkpoint.dir`` folder before they
return, and return the written rows read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import analytics, cleaning, dedup, differences, insights, legacy, monitoring
from reviewlake.operators import overlap, sentiment, trends, validation
from reviewlake.plans import exports, ingest
from reviewlake.plans import reviewer_reach as reach
from reviewlake.plans.table import ReviewTable, existing_data_profile
from reviewlake.schema import LOADED_SCHEMA, REVIEW_COLUMNS, TABLE_NAMES
from reviewlake.session import scratch_dir
from reviewlake.sources.tables import read_table, table_path


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


# --- analytics -------------------------------------------------------------------------


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct products, users and years, and first and last review date."""
    return analytics.dataset_overview(_reviews(spark, tables_dir))


def approx_dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_overview with sketch-based distinct counts for very large tables."""
    return analytics.approx_dataset_overview(_reviews(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the key review columns (sentinels count as values)."""
    return analytics.missing_values(_reviews(spark, tables_dir))


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows with a value in each key column, in percent."""
    return analytics.completeness(_reviews(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of every distinct rating, ordered by rating."""
    return analytics.rating_distribution(_reviews(spark, tables_dir))


def rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, extremes, exact quartiles and population deviation of ratings."""
    return analytics.rating_stats(_reviews(spark, tables_dir))


def approx_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rating_stats with sketch-based quartiles."""
    return analytics.approx_rating_stats(_reviews(spark, tables_dir))


def helpful_vote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based p50/p90/p99 of helpful votes per review, with count and maximum."""
    return analytics.helpful_vote_quantiles(_reviews(spark, tables_dir))


def reviews_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean rating, distinct products and users per UTC year."""
    return analytics.reviews_by_year(_reviews(spark, tables_dir))


def approx_reviews_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reviews_by_year with sketch-based distinct counts."""
    return analytics.approx_reviews_by_year(_reviews(spark, tables_dir))


def reviews_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating per calendar month, all years pooled."""
    return analytics.reviews_by_month(_reviews(spark, tables_dir))


def top_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five calendar months with the most reviews."""
    return analytics.top_months(_reviews(spark, tables_dir))


def most_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most reviews."""
    return analytics.most_reviewed_products(_reviews(spark, tables_dir))


def top_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated products with at least ten rated reviews."""
    return analytics.top_rated_products(_reviews(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten reviewers with the most reviews."""
    return analytics.most_active_users(_reviews(spark, tables_dir))


def rating_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rated reviews that are positive, neutral or negative."""
    return analytics.rating_categories(_reviews(spark, tables_dir))


def text_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating per review-text length band (UTF-8 bytes)."""
    return analytics.text_length_buckets(_reviews(spark, tables_dir))


def title_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating per title length band (UTF-8 bytes)."""
    return analytics.title_length_buckets(_reviews(spark, tables_dir))


def product_rating_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products' mean rating in the last year against their own past."""
    return trends.product_rating_change(_reviews(spark, tables_dir))


def complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words by how much more often negative reviews use them than positive ones."""
    return trends.complaint_terms(_reviews(spark, tables_dir))


def review_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected reviews in each month of the coming year."""
    return trends.review_forecast(_reviews(spark, tables_dir))


def sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned probability that each review text is positive."""
    return sentiment.sentiment_model(_reviews(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series of rows, mean rating, distinct products and users."""
    return analytics.monthly_trend(_reviews(spark, tables_dir))


def helpful_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating for the twenty largest helpful-vote values."""
    return analytics.helpful_votes(_reviews(spark, tables_dir))


def verified_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean rating and share of verified and unverified purchases."""
    return analytics.verified_impact(_reviews(spark, tables_dir))


def year_month_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating per UTC year and month."""
    return analytics.year_month_volume(_reviews(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty products with the highest share of positive reviews (at least five reviews)."""
    return analytics.product_performance(_reviews(spark, tables_dir))


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer segments by review count, with users and mean reviews per user."""
    return analytics.user_engagement(_reviews(spark, tables_dir))


def product_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product volume, reviewers, rating spread, votes and verified share."""
    return analytics.product_scorecard(_reviews(spark, tables_dir))


def reviewer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reviewer activity, products, mean rating given, segment and active period."""
    return analytics.reviewer_profile(_reviews(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, sentinel, out-of-range and repetition counts in one row."""
    return analytics.data_quality_report(_reviews(spark, tables_dir))


def verify_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the table after a load."""
    return analytics.verify_load(_reviews(spark, tables_dir))


def verify_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per review year."""
    return analytics.verify_year_counts(_reviews(spark, tables_dir))


# --- insights --------------------------------------------------------------------------


def sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and low rating shares as sums of rounded per-rating shares."""
    return insights.sentiment_shares(_reviews(spark, tables_dir))


def overall_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and whether overall sentiment is positive or mixed."""
    return insights.overall_sentiment(_reviews(spark, tables_dir))


def named_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly seasonality with month names."""
    return insights.named_months(_reviews(spark, tables_dir))


def peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year and the calendar month with the most reviews."""
    return insights.peak_periods(_reviews(spark, tables_dir))


def rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the last year's mean rating beats the first year's."""
    return insights.rating_trend(_reviews(spark, tables_dir))


def yearly_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years with reviews and mean reviews per such year."""
    return insights.yearly_pace(_reviews(spark, tables_dir))


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline findings of the review analysis in one row."""
    return insights.analysis_report(_reviews(spark, tables_dir))


def existing_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the review table holds before a load (zeros when it does not exist)."""
    return existing_data_profile(spark, table_path(tables_dir, "reviews"))


# --- ad-hoc SQL ------------------------------------------------------------------------

DEFAULT_AD_HOC_SQL = """
SELECT review_year, count(*) AS reviews, round(avg(rating), 3) AS avg_rating,
       count(DISTINCT asin) AS products
FROM (SELECT *, year(date_from_unix_date(CAST(floor(`timestamp` / 86400000) AS INT)))
                AS review_year
      FROM {reviews} WHERE `timestamp` IS NOT NULL)
GROUP BY review_year ORDER BY review_year
"""


# The default statement's result in DuckDB SQL over a view named ``reviews`` (test-suite).
YEARLY_SUMMARY_SQL = """
SELECT review_year, count(*)::BIGINT AS reviews, round(avg(rating), 3) AS avg_rating,
       count(DISTINCT asin)::BIGINT AS products
FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER))
                     AS INTEGER) AS review_year
      FROM reviews WHERE "timestamp" IS NOT NULL)
GROUP BY review_year ORDER BY review_year
"""


def run_sql(spark: SparkSession, tables_dir: str, statement: str, **args) -> DataFrame:
    """Run an analyst's Spark SQL statement; ``{reviews}`` (and any other stored table name
    in braces) refers to that table, and ``args`` are bound as named parameters."""
    names = [n for n in sorted(TABLE_NAMES) if "{" + n + "}" in statement]
    frames = {n: read_table(spark, tables_dir, n) for n in names}
    return spark.sql(statement, args or None, **frames)


def ad_hoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default analyst statement: yearly rows, mean rating and products."""
    return run_sql(spark, tables_dir, DEFAULT_AD_HOC_SQL)


# --- files and ledger ------------------------------------------------------------------


def file_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, size, checksum and modification time of every landed file."""
    return dedup.file_fingerprints(read_table(spark, tables_dir, "landing_files"))


def valid_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with a supported suffix and a non-zero size."""
    return dedup.valid_files(read_table(spark, tables_dir, "landing_files"))


def dedup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each valid landed file was processed before or repeats another in the batch."""
    return dedup.dedup_files(
        read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "file_ledger")
    )


def overlapping_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files of which another file holds a tenth of the records or more."""
    return overlap.overlapping_files(_landed(spark, tables_dir))


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and header columns of each landed CSV file."""
    return dedup.source_profile(read_table(spark, tables_dir, "landing_files"))


# --- records ---------------------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_rows")


def _cleaned_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_landing_rows(_landed(spark, tables_dir), keep=["file_name", "row_no"])


def dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with one row per record key, keeping the most-voted version."""
    return dedup.dedup_records(_reviews(spark, tables_dir)).select(*REVIEW_COLUMNS)


def existing_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, how many stored rows share one of its record keys."""
    return dedup.existing_key_overlap(
        _cleaned_batch(spark, tables_dir), _reviews(spark, tables_dir)
    )


def insert_new_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose record key is not stored yet."""
    batch = _cleaned_batch(spark, tables_dir).select("file_name", "row_no", *REVIEW_COLUMNS)
    return dedup.insert_new_only(batch, _reviews(spark, tables_dir)).select(
        "file_name", "row_no", *REVIEW_COLUMNS
    )


def reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, its keys loaded, missing and stored more than once."""
    return dedup.reconcile(_cleaned_batch(spark, tables_dir), _reviews(spark, tables_dir))


def load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys that the replay-safe load added to the stored reviews, removed or changed."""
    return differences.changed_keys(_reviews(spark, tables_dir), ingest_idempotent(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integrity rules each landed row breaks."""
    return validation.validate_records(_landed(spark, tables_dir))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split landed rows: write rejects to a reject table, load the accepted rows, and
    return the rejects read back."""
    accepted, rejected = validation.split_valid(_landed(spark, tables_dir))
    location = scratch_dir(spark, "quarantine")
    rejected.write.mode("append").parquet(location)
    _fresh_table(spark, "accepted").append(cleaning.clean_landing_rows(accepted))
    return spark.read.parquet(location)


def adapt_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and landed rows combined by column name in the table's types."""
    return cleaning.adapt_schema(_reviews(spark, tables_dir), _landed(spark, tables_dir))


# --- legacy JSON lines -----------------------------------------------------------------


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank JSON-lines export lines that are not one JSON object."""
    return legacy.malformed_lines(read_table(spark, tables_dir, "review_lines"))


def convert_jsonl_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy JSON lines converted to the twelve cleaned CSV columns (the CSV is written too)."""
    lines = read_table(spark, tables_dir, "review_lines")
    result = ingest.convert_jsonl_to_csv(lines, scratch_dir(spark, "legacy-csv"))
    return result.converted


def _fresh_table(spark: SparkSession, label: str) -> ReviewTable:
    name = f"reviewlake_{label}_{uuid.uuid4().hex[:10]}"
    return ReviewTable(spark, scratch_dir(spark, label), name=name)


def convert_and_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy JSON lines converted, written as CSV, mapped to the table and appended."""
    lines = read_table(spark, tables_dir, "review_lines")
    table = _fresh_table(spark, "converted")
    ingest.convert_and_ingest(spark, lines, scratch_dir(spark, "legacy-csv"), table)
    return table.stored()


# --- loads -----------------------------------------------------------------------------


def ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV rows cleaned, appended in key order and verified."""
    table = _fresh_table(spark, "ingest_csv")
    ingest.ingest_csv(table, _landed(spark, tables_dir))
    return table.stored()


def bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV rows with a usable rating cast, filled and appended."""
    table = _fresh_table(spark, "bulk_load")
    ingest.bulk_load(table, _landed(spark, tables_dir))
    return table.stored().drop("images", "parent_asin")


def ingest_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing folder once into a table whose existing rows are the stored reviews."""
    table = ReviewTable(
        spark, scratch_dir(spark, "idempotent"), existing=_reviews(spark, tables_dir)
    )
    ingest.ingest_idempotent(
        table,
        read_table(spark, tables_dir, "landing_files"),
        _landed(spark, tables_dir),
        read_table(spark, tables_dir, "file_ledger"),
        scratch_dir(spark, "ledger"),
        scratch_dir(spark, "rejects"),
        scratch_dir(spark, "reconciliation"),
    )
    return table.stored()


def load_day_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder loaded one day at a time into one lasting table; what each day added."""
    root = scratch_dir(spark, "day-by-day")
    return ingest.load_day_by_day(
        ReviewTable(spark, f"{root}/table", existing=_reviews(spark, tables_dir)),
        read_table(spark, tables_dir, "landing_files"),
        _landed(spark, tables_dir),
        read_table(spark, tables_dir, "file_ledger"),
        f"{root}/ledger",
        f"{root}/rejects",
    )


# --- run log ---------------------------------------------------------------------------


def hourly_ingestion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ingestion health from the run log, flagging hours that need attention."""
    return monitoring.hourly_ingestion_metrics(read_table(spark, tables_dir, "ingest_runs"))


def ingestion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ingestion health from the run log."""
    return monitoring.ingestion_metrics(read_table(spark, tables_dir, "ingest_runs"))


def ingestion_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append alerts to an alert table and return them read back."""
    location = scratch_dir(spark, "alerts")
    monitoring.ingestion_alerts(read_table(spark, tables_dir, "ingest_runs")).write.mode(
        "append"
    ).parquet(location)
    return spark.read.parquet(location)


# --- exports and maintenance -----------------------------------------------------------


def ctas_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A processed copy of rated reviews saved as a catalog table."""
    name = f"reviewlake_processed_{uuid.uuid4().hex[:10]}"
    return exports.save_table(
        exports.processed(_reviews(spark, tables_dir)), name, scratch_dir(spark, "processed")
    )


def export_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated reviews exported as tab-separated lines."""
    folder = scratch_dir(spark, "tsv")
    exports.export_tsv(_reviews(spark, tables_dir), folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def summary_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline figures appended to a summary table."""
    location = scratch_dir(spark, "summary")
    exports.append_summary(_reviews(spark, tables_dir), location)
    return spark.read.parquet(location).select("avg_rating", "total_reviews", "unique_products")


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table rewritten partitioned by year and month, read back."""
    folder = scratch_dir(spark, "partitioned")
    exports.write_partitioned(_reviews(spark, tables_dir), folder)
    schema = exports.PARTITIONED_SCHEMA
    return exports.read_partitioned(spark, folder, schema).select(*schema.fieldNames())


def materialized_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive per-product-and-month aggregates stored as a table."""
    name = f"reviewlake_rollup_{uuid.uuid4().hex[:10]}"
    return exports.store_rollup(_reviews(spark, tables_dir), scratch_dir(spark, "rollup"), name)


def reviewer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviewers per product, month, quarter and year, from stored monthly summaries."""
    location = scratch_dir(spark, "reviewer-summaries")
    reach.add_reviews(_reviews(spark, tables_dir), location)
    return reach.reviewer_reach(reach.read_summaries(spark, location))


def external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored review files declared as a typed external table."""
    suffix = uuid.uuid4().hex[:10]
    return exports.declare_external_table(
        spark,
        f"reviewlake_reviews_raw_{suffix}",
        f"reviewlake_reviews_external_{suffix}",
        table_path(tables_dir, "reviews"),
    )


def migrate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register four stored tables in a fresh catalog database (over their files) and
    migrate every table of that database to a new store."""
    database = f"reviewlake_src_{uuid.uuid4().hex[:10]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{scratch_dir(spark, 'catalog')}'"
    )
    for name in ["reviews", "landing_rows", "file_ledger", "ingest_runs"]:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet "
            f"LOCATION '{table_path(tables_dir, name)}'"
        )
    return exports.migrate_tables(spark, database, scratch_dir(spark, "migrated"))


# --- streams ---------------------------------------------------------------------------
# Each stream job reads stored tables as file streams, runs until everything available is
# processed (``availableNow``) and returns what its sinks hold.


def stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review messages parsed, deduplicated and appended by a checkpointed stream."""
    from reviewlake.streaming import messages
    from reviewlake.streaming.sources import table_stream

    root = scratch_dir(spark, "stream-messages")
    messages.ingest_messages(
        table_stream(spark, tables_dir, "review_messages"),
        f"{root}/table",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/table").select(
        *messages.IDENTITY, *LOADED_SCHEMA.fieldNames()
    )


def stream_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute statistics of the message stream by event time, late messages included."""
    from reviewlake.streaming import messages
    from reviewlake.streaming.sources import table_stream

    root = scratch_dir(spark, "stream-minutes")
    messages.stream_minute_stats(
        table_stream(spark, tables_dir, "review_messages"), f"{root}/partials", f"{root}/checkpoint"
    )
    messages.minute_rollup(spark.read.parquet(f"{root}/partials")).write.mode(
        "overwrite"
    ).parquet(f"{root}/rollup")
    return spark.read.parquet(f"{root}/rollup").orderBy("minute")


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of streamed reviews stored, with alerts for anomalous ones."""
    from reviewlake.streaming import messages
    from reviewlake.streaming.sources import table_stream

    root = scratch_dir(spark, "stream-alerts")
    messages.stream_alerts(
        table_stream(spark, tables_dir, "review_messages"),
        f"{root}/features",
        f"{root}/alerts",
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/alerts").drop("batch_id")


def unusual_product_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a product's streamed reviews departed from its own last week."""
    from reviewlake.streaming import product_watch
    from reviewlake.streaming.sources import table_stream

    root = scratch_dir(spark, "product-watch")
    product_watch.watch_products(
        table_stream(spark, tables_dir, "review_messages"), f"{root}/days", f"{root}/alerts", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/alerts")


def _file_stream_job(spark: SparkSession, tables_dir: str, label: str, events: bool) -> DataFrame:
    from reviewlake.streaming import files as file_streams
    from reviewlake.streaming.sources import table_stream

    root = scratch_dir(spark, label)
    table = ReviewTable(spark, f"{root}/table", existing=_reviews(spark, tables_dir))
    landed = _landed(spark, tables_dir)
    common = dict(
        rows_for=lambda files: landed,
        ledger_existing=read_table(spark, tables_dir, "file_ledger"),
        ledger_location=f"{root}/ledger",
        quarantine_location=f"{root}/rejects",
        checkpoint=f"{root}/checkpoint",
    )
    if events:
        file_streams.stream_event_loads(
            table,
            table_stream(spark, tables_dir, "file_events"),
            lambda: read_table(spark, tables_dir, "landing_files"),
            **common,
        )
    else:
        file_streams.stream_file_loads(
            table, table_stream(spark, tables_dir, "landing_files"), **common
        )
    return table.stored()


def stream_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new landed file ingested once by a checkpointed file stream."""
    return _file_stream_job(spark, tables_dir, "stream-files", events=False)


def stream_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polling load in its process-what-is-there-and-stop mode (same checkpoint rules)."""
    return _file_stream_job(spark, tables_dir, "stream-incremental", events=False)


def stream_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files named by file-system events ingested once."""
    return _file_stream_job(spark, tables_dir, "stream-events", events=True)


def stream_batch_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch landing files, then the message stream, feed one table; then its summary."""
    from reviewlake.streaming import files as file_streams
    from reviewlake.streaming.sources import table_stream

    root = scratch_dir(spark, "stream-batch-union")
    table = ReviewTable(spark, f"{root}/table", existing=_reviews(spark, tables_dir))
    ingest.ingest_idempotent(
        table,
        read_table(spark, tables_dir, "landing_files"),
        _landed(spark, tables_dir),
        read_table(spark, tables_dir, "file_ledger"),
        f"{root}/ledger",
        f"{root}/rejects",
    )
    file_streams.stream_new_keys(
        table, table_stream(spark, tables_dir, "review_messages"), f"{root}/checkpoint"
    )
    exports.append_summary(table.current(), f"{root}/summary")
    return spark.read.parquet(f"{root}/summary").select(
        "avg_rating", "total_reviews", "unique_products"
    )
