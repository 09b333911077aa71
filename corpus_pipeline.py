"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and write token ids.

Each stage takes the documents that the stage before it kept and returns those that it keeps, with
the columns of ``documents``.  The last writes binary shards and returns their manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, jaccard_join, mixing, quality_classifier, training_order
from reviewlake.llm.storage import read_documents, sent_if_small, shared_folder, stored


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    model = quality_classifier.fit_to_labels(docs, read_documents(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.score(model, docs["text"]) >= quality_classifier.ACCEPTED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows that share that id, one stays.  Rows without an id stay.
    """
    linked = stored(jaccard_join.linked_documents(docs), "near-duplicates")
    gone = stored(linked.where("doc_id <> component_id").select("doc_id"), "later-copies")
    left = docs.join(sent_if_small(gone), "doc_id", "left_anti")
    repeated = stored(linked.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1"), "repeated-ids")
    if repeated.isEmpty():
        return left.select(docs.columns)
    once = left.join(sent_if_small(repeated), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return left.join(sent_if_small(repeated), "doc_id", "left_anti").select(docs.columns).union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    held = stored(
        decontamination.contaminated(docs, read_documents(spark, sf_dir, "benchmark"))
        .select("doc_id").distinct(),
        "contaminated",
    )
    return docs.join(sent_if_small(held), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, which may be never.

    Rows that repeat an id, or have none, are each taken as often as the one taken most.
    """
    copies = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.max("copies").cast("int").alias("mixed_copies")
    )
    taken = docs.join(sent_if_small(stored(copies, "mix")), docs["doc_id"].eqNullSafe(F.col("mixed_id")))
    copy = F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))).alias("mixed_copy")
    return taken.select(*[docs[c] for c in docs.columns], copy).drop("mixed_copy")


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids as binary shards in training order; the manifest of their sequences."""
    path = shared_folder(spark, "corpus-shards")
    return training_order.write_training_order(docs, training_order.ranks_path(), path).manifest


STAGES = [
    ("quality classifier", accept_quality),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
