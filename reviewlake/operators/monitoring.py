"""Ingestion health from the run log: daily metrics and alerts.

Metrics are one grouped aggregate per UTC day.  Alerts are a union of two filters (days
with a high error rate, runs slower than a limit); thresholds and severities are
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _utc_day(col: str):
    """UTC calendar day of a timestamp column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def _utc_hour(col: str):
    """Start of the UTC hour of a timestamp column, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_micros(F.col(col)) / F.lit(3_600_000_000)) * 3600)


def ingestion_metrics(runs: DataFrame, granularity: str = "day") -> DataFrame:
    """One row per UTC day (or hour, ``granularity="hour"``) of started_at: attempts by
    status, error rate, volume, throughput and durations."""
    status = F.col("status")
    succeeded = F.count_if(status == "success")
    failed = F.count_if(status == "failed")
    skipped = F.count_if(status == "skipped_duplicate")
    success_secs = F.sum(F.when(status == "success", F.col("duration_s")))
    return (
        runs.groupBy(
            (_utc_hour("started_at") if granularity == "hour" else _utc_day("started_at")).alias(
                granularity
            )
        )
        .agg(
            F.count(F.lit(1)).alias("runs"),
            succeeded.alias("succeeded"),
            failed.alias("failed"),
            skipped.alias("skipped"),
            F.count_if(status == "running").alias("running"),
            F.try_divide(failed.cast("double"), (succeeded + failed + skipped).cast("double")).alias(
                "error_rate"
            ),
            F.sum("rows_loaded").cast("long").alias("rows_loaded"),
            F.sum("bytes_read").cast("long").alias("bytes_read"),
            F.avg("duration_s").alias("avg_duration_s"),
            F.max("duration_s").alias("max_duration_s"),
            F.percentile(F.col("duration_s"), 0.95).alias("p95_duration_s"),
            F.try_divide(F.sum("rows_loaded").cast("double"), success_secs / 60.0).alias(
                "rows_per_minute"
            ),
        )
        .orderBy(granularity)
    )


def hourly_ingestion_metrics(
    runs: DataFrame, max_error_rate: float = 0.05, max_duration_s: float = 600.0
) -> DataFrame:
    """One row per UTC hour with runs: attempts by status, volume, durations and an ``alert`` for
    hours above either limit (equal values do not alert)."""
    slow = runs.groupBy(_utc_hour("started_at").alias("hour")).agg(
        F.count_if(F.col("duration_s") > max_duration_s).alias("slow_runs")
    )
    alert = (F.col("error_rate") > max_error_rate) | (F.col("slow_runs") > 0)
    return (
        ingestion_metrics(runs, "hour").drop("p95_duration_s", "rows_per_minute").join(slow, "hour")
        .withColumn("alert", F.coalesce(alert, F.lit(False)))
        .orderBy("hour")
    )


def ingestion_alerts(
    runs: DataFrame,
    max_error_rate: float = 0.05,
    max_duration_s: float = 600.0,
    error_severity: str = "warning",
    slow_severity: str = "warning",
) -> DataFrame:
    """Alerts for days whose error rate exceeds ``max_error_rate`` and for runs slower than
    ``max_duration_s`` (equal values do not alert)."""
    status = F.col("status")
    failed = F.count_if(status == "failed")
    attempts = F.count_if(status.isin("success", "failed", "skipped_duplicate"))
    days = (
        runs.groupBy(_utc_day("started_at").alias("day"))
        .agg(F.try_divide(failed.cast("double"), attempts.cast("double")).alias("rate"))
        .filter(F.col("rate") > max_error_rate)
        .select(
            F.lit("high_error_rate").alias("alert_type"),
            F.date_format(F.col("day"), "yyyy-MM-dd").alias("subject"),
            F.lit(error_severity).alias("severity"),
            F.col("rate").alias("value"),
            F.timestamp_seconds(F.unix_date(F.col("day")).cast("long") * 86_400).alias("at"),
        )
    )
    slow = runs.filter(F.col("duration_s") > max_duration_s).select(
        F.lit("slow_file").alias("alert_type"),
        F.col("run_id").cast("string").alias("subject"),
        F.lit(slow_severity).alias("severity"),
        F.col("duration_s").alias("value"),
        F.col("finished_at").alias("at"),
    )
    return days.unionByName(slow)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over a view named ``ingest_runs`` (test-suite).
# ---------------------------------------------------------------------------------------

_DAY = "CAST(timezone('UTC', started_at) AS DATE)"

INGESTION_METRICS_SQL = f"""
SELECT {_DAY} AS day, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'success')::BIGINT AS succeeded,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'skipped_duplicate')::BIGINT AS skipped,
       count(*) FILTER (WHERE status = 'running')::BIGINT AS running,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE status IN ('success', 'failed', 'skipped_duplicate')), 0)
         AS error_rate,
       sum(rows_loaded)::BIGINT AS rows_loaded, sum(bytes_read)::BIGINT AS bytes_read,
       avg(duration_s) AS avg_duration_s, max(duration_s) AS max_duration_s,
       quantile_cont(duration_s, 0.95) AS p95_duration_s,
       CAST(sum(rows_loaded) AS DOUBLE)
         / nullif(sum(duration_s) FILTER (WHERE status = 'success') / 60.0, 0) AS rows_per_minute
FROM ingest_runs GROUP BY 1 ORDER BY 1
"""

INGESTION_ALERTS_SQL = f"""
WITH d AS (
  SELECT {_DAY} AS day,
         CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE status IN ('success', 'failed', 'skipped_duplicate')), 0)
           AS rate
  FROM ingest_runs GROUP BY 1)
SELECT 'high_error_rate' AS alert_type, strftime(day, '%Y-%m-%d') AS subject,
       'warning' AS severity, rate AS value, CAST(day AS TIMESTAMP) AS at
FROM d WHERE rate > 0.05
UNION ALL
SELECT 'slow_file', CAST(run_id AS VARCHAR), 'warning', duration_s, timezone('UTC', finished_at)
FROM ingest_runs WHERE duration_s > 600
"""
