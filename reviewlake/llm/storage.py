"""Scratch tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers that are sent to every executor at most, some 40 MB.
BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new path below the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str, zstd_level: int | None = None) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back: what follows neither repeats its
    work nor depends on the executors that did it.  ``zstd_level`` asks for more compression."""
    spark = frame.sparkSession
    path = shared_folder(spark, label)
    writer = frame.write
    if zstd_level:
        writer = writer.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": str(zstd_level)})
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def sent_if_small(frame: DataFrame) -> DataFrame:
    """A stored frame of ids and numbers, to be joined to texts: marked to be sent to every executor
    if it has at most ``BROADCAST_ROWS`` rows, which spares the texts a shuffle."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
