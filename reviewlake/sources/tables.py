"""Access to the stored tables of the review domain.

Each table is a Parquet data set ``<tables_dir>/<name>.parquet``.  Reading goes through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schema import TABLE_NAMES


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    if name not in TABLE_NAMES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLE_NAMES)}")
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> None:
    """Register the stored tables as temporary views under their own names (for SQL)."""
    for name in names or sorted(TABLE_NAMES):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
