"""Exports and table maintenance: processed copies, TSV export, partitioned rewrites,
rollups, external tables, summary snapshots and catalog migration."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reviewlake.functions import utc_date, utc_datetime_text
from reviewlake.functions.frames import side_by_side
from reviewlake.operators import analytics
from reviewlake.schema import REVIEW_SCHEMA

PROCESSED_COLUMNS = [
    "rating",
    "title",
    "text",
    "asin",
    "user_id",
    "timestamp",
    "helpful_vote",
    "verified_purchase",
]


def processed(reviews: DataFrame) -> DataFrame:
    """Rated rows only, the flag as 0/1 and the review time as UTC 'yyyy-MM-dd HH:mm:ss'."""
    return reviews.filter(F.col("rating").isNotNull()).select(
        "rating",
        "title",
        "text",
        "asin",
        "user_id",
        "timestamp",
        "helpful_vote",
        F.when(F.col("verified_purchase") == 1, 1).otherwise(0).cast("int").alias(
            "verified_purchase"
        ),
        F.when(
            F.col("timestamp").isNotNull(), utc_datetime_text(F.floor(F.col("timestamp") / 1000))
        ).alias("review_date"),
    )


def save_table(df: DataFrame, name: str, location: str, mode: str = "overwrite") -> DataFrame:
    """Save ``df`` as a catalog table stored at ``location`` and return the table."""
    df.write.mode(mode).format("parquet").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def _escape(c: Column) -> Column:
    # backslash first, so the escapes added next are not doubled
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def tsv_lines(reviews: DataFrame) -> DataFrame:
    """One tab-separated line per rated row; NULL fields are '' and text is escaped."""
    fields = [
        F.col("rating").cast("string"),
        _escape(F.col("title")),
        _escape(F.col("text")),
        _escape(F.col("asin")),
        _escape(F.col("user_id")),
        F.col("timestamp").cast("string"),
        F.col("helpful_vote").cast("string"),
        F.when(F.col("verified_purchase") == 1, "1").otherwise("0"),
    ]
    return reviews.filter(F.col("rating").isNotNull()).select(
        F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line")
    )


def export_tsv(reviews: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with plain text files of tab-separated lines."""
    tsv_lines(reviews).write.mode("overwrite").text(folder)


# The review columns plus the two partition columns, as a partitioned copy reads back.
PARTITIONED_SCHEMA = StructType(
    REVIEW_SCHEMA.fields
    + [StructField("review_year", IntegerType()), StructField("review_month", IntegerType())]
)


def with_year_month(reviews: DataFrame) -> DataFrame:
    """Add review_year and review_month (UTC) derived from ``timestamp``."""
    d = utc_date(F.col("timestamp"))
    return reviews.withColumns({"review_year": F.year(d), "review_month": F.month(d)})


def write_partitioned(
    reviews: DataFrame, folder: str, by: tuple[str, ...] = ("review_year", "review_month"),
    codec: str = "zstd",
) -> None:
    """Overwrite ``folder`` with compressed Parquet partitioned by UTC year and month.

    Rows are clustered by the partition columns first, so each task writes few partitions.  The
    rest of the record key lets a product's month spread over tasks.
    """
    (
        with_year_month(reviews)
        .repartitionByRange(*by, "asin", "timestamp", "user_id")
        .sortWithinPartitions(*by, "asin")
        .write.mode("overwrite")
        .option("compression", codec)
        .partitionBy(*by)
        .parquet(folder)
    )


def read_partitioned(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read a partitioned copy back with partition columns typed by ``schema``."""
    return spark.read.schema(schema).parquet(folder)


def append_summary(reviews: DataFrame, location: str) -> None:
    """Append one row of headline figures over rated reviews to the summary table.

    The figures are computed by a distributed aggregate and written by the executors; no
    review row reaches the driver.
    """
    analytics.summary_snapshot(reviews).withColumn(
        "snapshot_at", F.current_timestamp()
    ).write.mode("append").parquet(location)


def store_rollup(reviews: DataFrame, location: str, name: str | None = None) -> DataFrame:
    """Store the per-(product, month) additive rollup at ``location`` (registered in the
    catalog as ``name`` when given) and return the stored table."""
    rollup = analytics.materialized_rollup(reviews)
    if name:
        return save_table(rollup, name, location)
    rollup.write.mode("overwrite").parquet(location)
    return reviews.sparkSession.read.parquet(location)


def rollup_totals(rollup: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Re-aggregate a stored rollup (by product, by month, or overall) without the reviews."""
    sums = [
        F.sum(c).alias(c)
        for c in [
            "review_count",
            "rated_count",
            "rating_sum",
            "positive_count",
            "negative_count",
            "verified_count",
            "vote_sum",
        ]
    ]
    grouped = rollup.groupBy(*by) if by else rollup
    return grouped.agg(*sums).withColumn(
        "avg_rating", F.try_divide(F.col("rating_sum"), F.col("rated_count").cast("double"))
    )


EXTERNAL_COLUMNS_SQL = """
CAST(rating AS FLOAT) AS rating, title, text, asin, user_id,
CAST(`timestamp` AS BIGINT) AS `timestamp`,
TRY_CAST(helpful_vote AS INT) AS helpful_vote,
CASE verified_purchase WHEN 1 THEN true WHEN 0 THEN false END AS verified_purchase
"""


def declare_external_table(
    spark: SparkSession, raw_name: str, view_name: str, location: str
) -> DataFrame:
    """Register the files at ``location`` as a catalog table (no copy) and expose them with
    the external schema through a view over it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {raw_name} USING parquet LOCATION '{location}'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {EXTERNAL_COLUMNS_SQL} FROM {raw_name}"
    )
    return spark.table(view_name)


def migrate_tables(
    spark: SparkSession,
    database: str,
    target_root: str,
    transform: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Export, transform and re-import every table of ``database`` under ``target_root``.

    Returns (table_name, source_rows, migrated_rows) per table.  Each table is copied by
    its own distributed job; the counts are aggregates over the source and the re-imported
    copy, combined lazily.
    """
    names = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    reports = []
    for name in sorted(names):
        src = spark.table(f"{database}.{name}")
        out = transform(name, src) if transform else src
        target = f"{target_root.rstrip('/')}/{name}"
        out.write.mode("overwrite").parquet(target)
        back = spark.read.parquet(target)
        reports.append(
            side_by_side(
                src.agg(F.count(F.lit(1)).alias("source_rows")),
                back.agg(F.count(F.lit(1)).alias("migrated_rows")),
            ).select(F.lit(name).alias("table_name"), "source_rows", "migrated_rows")
        )
    if not reports:
        return spark.createDataFrame([], "table_name string, source_rows bigint, migrated_rows bigint")
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the processed copy and the TSV lines over a view named ``reviews``
# (test-suite).
# ---------------------------------------------------------------------------------------

CTAS_PROCESSED_SQL = """
SELECT rating, title, text, asin, user_id, "timestamp", helpful_vote,
       CAST(CASE WHEN verified_purchase = 1 THEN 1 ELSE 0 END AS INTEGER) AS verified_purchase,
       strftime(make_timestamp(CAST(floor("timestamp" / 1000) AS BIGINT) * 1000000),
                '%Y-%m-%d %H:%M:%S') AS review_date
FROM reviews WHERE rating IS NOT NULL
"""

EXPORT_TSV_SQL = r"""
SELECT concat_ws(chr(9),
  coalesce(CAST(rating AS VARCHAR), ''),
  coalesce(replace(replace(replace(replace(title, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), ''),
  coalesce(replace(replace(replace(replace(text, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), ''),
  coalesce(replace(replace(replace(replace(asin, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), ''),
  coalesce(replace(replace(replace(replace(user_id, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), ''),
  coalesce(CAST("timestamp" AS VARCHAR), ''),
  coalesce(CAST(helpful_vote AS VARCHAR), ''),
  CASE WHEN verified_purchase = 1 THEN '1' ELSE '0' END) AS line
FROM reviews WHERE rating IS NOT NULL
"""

WRITE_PARTITIONED_SQL = """
SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS INTEGER)
            AS review_year,
          CAST(month(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS INTEGER)
            AS review_month
FROM reviews
"""

EXTERNAL_TABLE_SQL = """
SELECT CAST(rating AS FLOAT) AS rating, title, text, asin, user_id, "timestamp",
       TRY_CAST(helpful_vote AS INTEGER) AS helpful_vote,
       CASE verified_purchase WHEN 1 THEN true WHEN 0 THEN false END AS verified_purchase
FROM reviews
"""
