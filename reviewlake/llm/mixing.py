"""Mix sources to target weights by systematic sampling of whole documents.

Within a source every document is expected as often as the source's target exceeds its size.
Documents stand in a fixed order by size, and their expected copies are summed up along it from one
random offset; a document is taken once for each whole number that its part of the sum crosses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents, stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: A source's target is at most this many times its size.
MOST_COPIES = 3.0


def word_count(text: F.Column) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    # white space at an end leaves an empty text there
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")
    return F.size(words).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source, source_size``, one row a source).

    Sources share the total size by weight.  A target stops at ``most_copies`` times the size; the
    excess goes to the others by weight.  So targets are ``min(most_copies * size, level * weight)``
    for one level; sources stop in the order of ``size / weight``, which a running sum follows.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1
    )
    cap = F.col("source_size") * F.lit(float(most_copies))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    levels = (
        sizes.withColumn("weight", weight).withColumn("cap", cap)
        .withColumn("total", F.sum("source_size").over(whole))
        # the level if the sources before this one have stopped and no other has
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
    )
    # later levels hold too, but they are lower: the first source that does not stop has it
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    return levels.withColumn("level", level.over(whole)).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix(documents: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
        most_copies: float = MOST_COPIES) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for each row of ``documents``.

    Sizes are word counts; a NULL source is a source of its own.  Runs with the same rows and seed
    agree.  Documents of size 0 may be taken too, which adds no words.  Rows that are equal in
    ``doc_id``, ``source`` and size are interchangeable.
    """
    spark = documents.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Dividing rows by ranges reads them twice, first for a sample: texts are counted before that.
    sizes = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        "mixing-sizes",
    )
    # Positions need one fixed order: it is written once.  The row number within a part of that
    # order comes from the id that Spark gives rows, so no source is gathered in one task.
    ordered = stored(
        sizes.repartitionByRange(parts, "source", "size", F.xxhash64("doc_id"), "doc_id")
        .sortWithinPartitions("source", "size", F.xxhash64("doc_id"), "doc_id")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", 33)),
        "mixing-order",
    )
    runs = ordered.groupBy("source", "part").agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    runs = stored(runs, "mixing-runs")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    targets = source_targets(
        runs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies
    )
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    starts = runs.withColumn(
        "start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_row")
    ).select("source", "part", "start")
    targets = targets.withColumn("offset", offset).withColumnRenamed("source", "whose")
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("whose"))).select(
        F.col("source").alias("its_source"), F.col("part").alias("its_part"), "start",
        "source_size", "target", "offset",
    )
    position = F.col("start") + F.col("row")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(
        F.lit(0.0)
    )
    crossed = F.floor((position + 1) * expected + F.col("offset")) - F.floor(
        position * expected + F.col("offset")
    )
    same_run = F.col("source").eqNullSafe(F.col("its_source")) & (F.col("part") == F.col("its_part"))
    return ordered.join(starts, same_run).select(
        "doc_id", "source", "size", "source_size", "target", crossed.alias("copies")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix of all documents takes from each."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", taken, "source", "copies"
    )
