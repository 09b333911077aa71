"""Session-level helpers: where a job may write scratch output.

Jobs never pick a machine-local temporary folder.  Intermediate tables, stream
checkpoints and staged rewrites go under the shared folder named by the session's
``spark.checkpoint.dir``, which every executor can reach on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder set in ``spark.checkpoint.dir``, or else the SparkContext's
    checkpoint folder (``sc.setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/reviewlake/{label}-{uuid.uuid4().hex[:12]}"


def recommended_settings(total_cores: int, input_bytes: int, shared_dir: str) -> dict[str, str]:
    """Session settings for running the jobs on a cluster.

    Shuffle partitions are sized so each holds about 256 MB of the input (at least two per
    core); adaptive execution then coalesces small partitions and splits skewed ones, so a
    product or reviewer holding a large share of rows does not make one task the
    bottleneck of a join.  ``shared_dir`` must be reachable by every executor.
    """
    target = 256 * 1024 * 1024
    partitions = max(2 * total_cores, -(-input_bytes // target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.checkpoint.dir": shared_dir,
    }


def stage(df, location: str):
    """Write ``df`` once to Parquet at ``location`` (a shared folder) and return it read
    back.  This cuts the lineage like ``checkpoint()`` but computes the plan only once;
    later steps, task retries and lost executors read the staged files instead of
    re-running the plan."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder is there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def discard(spark: SparkSession, location: str) -> None:
    """Delete a scratch folder that this run made and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def empty_frame(spark: SparkSession, schema):
    """An empty DataFrame of ``schema`` built on the JVM side (no Python rows)."""
    from pyspark.sql import functions as F

    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
