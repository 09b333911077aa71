"""Files that repeat part of another file, which checksums of whole files miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.schema import REVIEW_COLUMNS
from reviewlake.session import scratch_dir, stage

#: A file is listed with another that holds at least one in so many of its records.
ONE_IN = 10


def overlapping_files(landing_rows: DataFrame) -> DataFrame:
    """``file_name, other_file, records, shared_records, shared_share``: ordered pairs of files of
    which the second holds at least a tenth of the first one's distinct records.

    Records are equal if all review columns are, as text.  Two such files also share a record if the
    first one's most common records, short of a tenth, are left out.  So records that most files have
    don't make files meet.
    """
    spark = landing_rows.sparkSession
    staging = scratch_dir(spark, "overlapping-files")
    digest = F.unhex(F.sha2(F.to_json(F.array(*REVIEW_COLUMNS)), 256)).alias("record")
    records = stage(landing_rows.select("file_name", digest).distinct(), f"{staging}/records")
    sizes = records.groupBy("file_name").agg(F.count("*").alias("records"))
    held = records.groupBy("record").agg(F.count("*").alias("n_files")).where("n_files > 1")

    most_common = Window.partitionBy("file_name").orderBy(F.desc("n_files"), "record")
    telling = (
        records.join(held, "record").withColumn("place", F.row_number().over(most_common))
        .join(sizes, "file_name").where(F.col("place") * ONE_IN >= F.col("records"))
    )
    others = records.withColumnRenamed("file_name", "other_file")
    met = stage(
        telling.join(others, "record").where("file_name <> other_file")
        .select("file_name", "other_file").distinct(),
        f"{staging}/met",
    )
    shared = (
        met.join(records, "file_name").join(others, ["other_file", "record"])
        .groupBy("file_name", "other_file").agg(F.count("*").alias("shared_records"))
    )
    return shared.join(sizes, "file_name").where(F.col("shared_records") * ONE_IN >= F.col("records")).select(
        "file_name", "other_file", "records", "shared_records",
        (F.col("shared_records") / F.col("records")).alias("shared_share"),
    )
