"""The loaded review table: Parquet files partitioned by review_year.

Rows are appended in record-key order within each year: the batch is range-partitioned on
(review_year, asin, timestamp, user_id) and sorted within partitions before the write, so
a busy year spans several tasks and files, each file's row groups cover narrow key ranges
(Parquet min/max statistics then skip row groups on key filters), and no task receives a
whole year.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import analytics
from reviewlake.schema import LOADED_SCHEMA, RECORD_KEY
from reviewlake.session import empty_frame

log = logging.getLogger(__name__)

PARTITION_COLUMN = "review_year"
LOAD_COLUMN = "load_id"
SORT_COLUMNS = [PARTITION_COLUMN, *RECORD_KEY]


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class ReviewTable:
    """A review table stored at ``location``, optionally registered in the catalog as
    ``name``.  ``existing`` holds rows stored elsewhere that count as already loaded (for
    example an older table kept read-only); key checks and profiles see both."""

    spark: SparkSession
    location: str
    name: str | None = None
    existing: DataFrame | None = None

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.location)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        if self.name and self.spark.catalog.tableExists(self.name):
            return True
        hpath, fs = self._fs()
        return fs.exists(hpath)

    def create_if_absent(self) -> None:
        """Create the catalog table over ``location`` if it is not registered yet."""
        if self.name and not self.spark.catalog.tableExists(self.name):
            hpath, fs = self._fs()
            fs.mkdirs(hpath)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(LOADED_SCHEMA)}) "
                f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) "
                f"LOCATION '{self.location}'"
            )

    def stored(self) -> DataFrame:
        """Rows written at ``location`` (empty if nothing was written yet)."""
        if self.name and self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
            return self.spark.table(self.name).select(*LOADED_SCHEMA.fieldNames())
        if self.exists():
            return (
                self.spark.read.schema(LOADED_SCHEMA)
                .parquet(self.location)
                .select(*LOADED_SCHEMA.fieldNames())
            )
        return empty_frame(self.spark, LOADED_SCHEMA)

    def current(self) -> DataFrame:
        """Everything the table holds: the existing rows plus the stored ones."""
        stored = self.stored()
        if self.existing is None:
            return stored
        return analytics.with_review_dates(self.existing).select(
            *LOADED_SCHEMA.fieldNames()
        ).unionByName(stored)

    def append(self, rows: DataFrame) -> None:
        """Append typed rows (with date columns) in key order within each year."""
        # insertInto binds by position: the partition column goes last, as the table has it.
        columns = [c for c in LOADED_SCHEMA.fieldNames() if c != PARTITION_COLUMN]
        ordered = (
            rows.select(*columns, PARTITION_COLUMN)
            .repartitionByRange(*SORT_COLUMNS)
            .sortWithinPartitions(*SORT_COLUMNS)
        )
        if self.name:
            self.create_if_absent()
            ordered.write.insertInto(self.name)
        else:
            ordered.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(self.location)

    def put_load(self, rows: DataFrame, load_id: int) -> None:
        """Store the rows of one numbered load, in place of what an interrupted attempt at the same
        load stored.  For tables that are filled in this way only."""
        (
            rows.select(*LOADED_SCHEMA.fieldNames(), F.lit(load_id).alias(LOAD_COLUMN))
            .repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(*SORT_COLUMNS)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN, LOAD_COLUMN).parquet(self.location)
        )

    def replace_years(self, rows: DataFrame) -> None:
        """Replace the stored years that ``rows`` has by its rows, which must be stored elsewhere."""
        (
            rows.select(*LOADED_SCHEMA.fieldNames())
            .repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(*SORT_COLUMNS)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN).parquet(self.location)
        )

    def profile(self) -> DataFrame:
        """Rows, distinct products and users, and date range already held (zeros if absent)."""
        if self.existing is None and not self.exists():
            return self.spark.createDataFrame(
                [(0, 0, 0, None, None)],
                "total_count bigint, unique_products bigint, unique_users bigint, "
                "earliest date, latest date",
            )
        return analytics.load_profile(self.current())

    def verify(self) -> tuple[DataFrame, DataFrame]:
        """(headline figures, rows per stored review_year) after a load."""
        cur = self.current()
        return analytics.verify_load(cur), analytics.verify_year_counts(cur, PARTITION_COLUMN)


@dataclass
class LoadReport:
    """What a load saw before and after appending: small aggregate rows on the driver
    (one profile row before, one verification row after, one row per review_year)."""

    before: Row
    after: Row
    year_counts: list[Row]


def append_with_report(table: ReviewTable, rows: DataFrame) -> LoadReport:
    """Profile the table, append ``rows``, verify, and log both reports.

    Only one-row aggregates and per-year counts reach the driver, never review rows.
    """
    before = table.profile().first()
    log.info("before load: %s", before.asDict())
    table.append(rows)
    after, years = table.verify()
    report = LoadReport(before=before, after=after.first(), year_counts=years.collect())
    log.info("after load: %s", report.after.asDict())
    log.info("rows per year: %s", {r.review_year: r.reviews_count for r in report.year_counts})
    return report


def existing_data_profile(spark: SparkSession, location: str) -> DataFrame:
    """What the table at ``location`` holds before a load; zeros with NULL dates when no
    table exists there yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame(
            [(0, 0, 0, None, None)],
            "total_count bigint, unique_products bigint, unique_users bigint, "
            "earliest date, latest date",
        )
    return analytics.load_profile(spark.read.parquet(location))
