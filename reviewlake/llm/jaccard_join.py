"""Documents linked by the Jaccard similarity of their sets of five-word shingles.

The join is exact.  It leaves out work that relations between sets make needless:

* Equal sets are one set, whichever documents have it.
* A set of which over a quarter of the shingles are in no other set links with nothing.
* Of the rest, only sets that share a rare shingle meet.  These form clusters, each compared by
  tasks that hold two blocks of it at most.
* Within a task, index lists are ordered by set size, and blocks of sizes that cannot link are
  skipped.  A set's overlaps with all others are derived from those of the set before it, by the
  index lists of only the shingles in which the two differ.
* In a cluster of many blocks, most sets are soon connected through its first block.  Only the
  others are compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.components import connected_components
from reviewlake.llm.storage import read_documents, sent_if_small, stored
from reviewlake.llm.words import WordHashes, shingles

#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Sets of a cluster that one block holds, about.
BLOCK = 128
#: Texts whose sets a task holds at a time.
TEXTS = 1000
#: Shingles with a hash below this share of all are looked up to leave out sets without a partner.
#: It must exceed the quarter that a linked set may have alone, with room for chance.
LOOKED_UP = 0.375


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, at most ``TEXTS`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.iloc[start : start + TEXTS]


def _signed(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, content, looked_up``: the size of each document's set, a digest of it,
    and its shingles with a low hash.  These are NULL for copies within a partition, which add
    nothing to the first one's.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, done = WordHashes(), set()
        limit = np.uint64(LOOKED_UP * 2**64)
        for batch in _in_parts(batches):
            rows = []
            for text in batch["text"]:
                own = np.unique(shingles(text, memo))
                content = _digest(own)
                low = None if content in done else own[: np.searchsorted(own, limit)].view(np.int64)
                done.add(content)
                rows.append((len(own), content, low))
            frame = pd.DataFrame(rows, columns=["n_shingles", "content", "looked_up"])
            frame.insert(0, "doc_id", batch["doc_id"].array)
            yield frame

    return documents.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, content long, looked_up array<long>"
    )


def _digest(values: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(values.tobytes(), seed=len(values)) - 2**63


def _lonely_shingles(signed: DataFrame) -> DataFrame:
    """``content, n_alone``: how many of a set's looked-up shingles no other set has."""
    return (
        signed.select("content", F.explode("looked_up").alias("shingle"))
        .groupBy("shingle").agg(F.min("content").alias("content"), F.max("content").alias("last"))
        .where("content = last").groupBy("content").agg(F.count("*").alias("n_alone"))
    )


def _candidate_sets(documents: DataFrame, candidates: DataFrame, repeated: DataFrame) -> DataFrame:
    """``set_id, n, shingles`` for each of the ``candidates`` (``doc_id, content``) once.

    ``repeated`` are the ids that several rows of ``documents`` have.
    """

    def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordHashes()
        for batch in _in_parts(batches):
            sets = [np.unique(shingles(text, memo)) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "set_id": [_digest(s) for s in sets],
                "n": [len(s) for s in sets], "shingles": [s.view(np.int64) for s in sets],
            })

    ids = sent_if_small(stored(candidates.select("doc_id").distinct(), "candidate-ids"))
    sets = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInPandas(
        shingle_sets, "doc_id long, set_id long, n long, shingles array<long>"
    )
    if not repeated.isEmpty():
        # rows with one id can be copies, or have other texts that another id stands for
        wanted = candidates.withColumnRenamed("content", "set_id")
        several = sets.join(repeated, "doc_id", "left_semi").join(wanted, ["doc_id", "set_id"], "left_semi")
        once = several.groupBy("doc_id", "set_id").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles"))
        sets = sets.join(repeated, "doc_id", "left_anti").unionByName(once)
    return sets.drop("doc_id")


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """``set_id, n, shingles, rare``: sets that can link, with the shingles that others have too.

    ``rare`` are those of its rarest shingles of which it shares one with every set it links with.
    """
    single = stored(sets.select("set_id", "n", F.explode_outer("shingles").alias("shingle")), "shingles")
    common = single.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    ranked = (
        single.join(common, "shingle").groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("ranked"))
    )
    # of the rarest n - ceil(0.75 n) + 1 shingles, those that only this set has come first
    first = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - (F.col("n") - F.size("ranked"))
    return ranked.where(first > 0).select(
        "set_id", "n", F.col("ranked.shingle").alias("shingles"),
        F.slice(F.col("ranked.shingle"), F.lit(1), first.cast("int")).alias("rare"),
    )


def linked_pairs(sizes: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of linked sets, by position; ``sizes`` may count elements that ``sets`` leave out."""
    order = np.argsort(sizes, kind="stable")
    # sets of sizes a factor of 4/3 apart cannot link, so only neighbouring size classes are met
    classes = np.floor(np.log(sizes[order]) / np.log(100 / PERCENT) + 1e-9).astype(np.int64)
    classes -= classes[0]
    width = int(classes[-1]) + 3
    lengths = np.array([len(sets[k]) for k in order])
    elements, tokens = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    owners = np.repeat(np.arange(len(order)), lengths)
    keys = tokens * width + np.repeat(classes, lengths) + 1
    by_key = np.argsort(keys, kind="stable")
    keys, postings = keys[by_key], owners[by_key]
    bounds = np.concatenate([[0], np.cumsum(lengths)])

    def count(own: np.ndarray, size_class: int) -> np.ndarray:
        """How many of the elements each set of a neighbouring size class has."""
        start = np.searchsorted(keys, own * width + size_class)
        end = np.searchsorted(keys, own * width + size_class + 3)
        n = end - start
        at = np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        return np.bincount(postings[at], minlength=len(order))

    ordered = sizes[order]
    before, before_class, overlap = None, -1, None
    for k in range(len(order)):
        own = np.sort(tokens[bounds[k] : bounds[k + 1]])
        if before_class == classes[k]:
            gone = np.setdiff1d(before, own, assume_unique=True)
            new = np.setdiff1d(own, before, assume_unique=True)
        if before_class == classes[k] and len(gone) + len(new) < len(own):
            overlap = overlap + count(new, classes[k]) - count(gone, classes[k])
        else:
            overlap = count(own, classes[k])
        before, before_class = own, classes[k]
        common = overlap[:k]
        for j in np.flatnonzero(100 * common >= PERCENT * (ordered[:k] + ordered[k] - common)):
            yield int(order[j]), int(order[k])


def _links(members: DataFrame, *key: str) -> DataFrame:
    """``a, b``: links that connect what the links within each group of ``members`` connect."""

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        ids, parent, kept = group["set_id"].to_numpy(), list(range(len(group))), []

        def root(k: int) -> int:
            while parent[k] != k:
                parent[k] = parent[parent[k]]
                k = parent[k]
            return k

        if len(group) > 1:
            for a, b in linked_pairs(group["n"].to_numpy(), list(group["shingles"])):
                if root(a) != root(b):
                    parent[root(a)] = root(b)
                    kept.append((ids[a], ids[b]))
        return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")

    return members.groupBy(*key).applyInPandas(connect, "a long, b long")


def _compared(sets: DataFrame) -> DataFrame:
    """``a, b``: links that connect all sets which any links connect."""
    keys = sets.select("set_id", F.explode_outer("rare").alias("shingle"))
    hubs = keys.groupBy("shingle").agg(F.min("set_id").alias("hub"))
    clusters = connected_components(
        keys.join(hubs, "shingle").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    ).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    members = stored(
        sets.drop("rare").join(clusters, "set_id").join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")),
        "cluster-members",
    )
    every_block = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    with_first = members.withColumn(
        "block", F.explode(F.when(F.col("block") == 0, every_block).otherwise(F.array("block")))
    )
    links = stored(_links(with_first, "cluster", "block"), "links")

    large = members.where("n_blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("part"))
    placed = large.select("cluster", "set_id").join(parts, "set_id", "left").withColumn(
        "part", F.coalesce("part", "set_id")
    )
    main = placed.groupBy("cluster", "part").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max(F.struct("n", "part"))["part"].alias("main")
    )
    # a cluster can hold most sets, so what is known of each cluster goes to the sets
    apart = placed.join(sent_if_small(stored(main, "main-parts")), "cluster").where("part <> main").select("cluster", "set_id")
    groups = apart.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_groups"))
    apart = stored(
        apart.join(sent_if_small(stored(groups, "groups-apart")), "cluster")
        .withColumn("group", F.pmod(F.xxhash64("set_id"), F.col("n_groups")).cast("int")),
        "sets-apart",
    )
    asking = large.join(apart.select("set_id", "group"), "set_id").withColumn("block", F.explode(every_block))
    split = stored(apart.select("cluster", "n_groups").distinct(), "split-clusters")
    asked = large.join(sent_if_small(split), "cluster").withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))
    )
    rest = asking.unionByName(asked.drop("n_groups"))
    return links.union(_links(rest, "cluster", "group", "block"))


def linked_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts that are NULL or without
    words have no shingles and link with nothing, nor with each other.  Repeated rows count as one
    text; of rows with one ``doc_id`` and different texts, each counts.  Rows with a NULL id link
    only with equal sets.
    """
    signed = stored(_signed(documents), "shingle-sets")
    sets = signed.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    candidates = stored(
        sets.join(_lonely_shingles(signed), "content", "left")
        .where(100 * F.coalesce("n_alone", F.lit(0)) <= (100 - PERCENT) * F.col("n_shingles"))
        .select(F.col("first_id").alias("doc_id"), "content"),
        "candidates",
    )
    repeated = stored(signed.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    shared = stored(_shared_shingles(_candidate_sets(documents, candidates, repeated)), "shared-shingles")
    components = connected_components(_compared(shared))
    placed = stored(
        sets.join(components, F.col("content") == F.col("node"), "left").drop("node"), "placed-sets"
    )
    lowest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("lowest"))
    found = placed.join(sent_if_small(stored(lowest, "component-ids")), "component", "left").select(
        "content", "n_shingles", F.coalesce("lowest", "first_id").alias("component_id")
    )
    return signed.join(found, ["content", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicates among all documents."""
    return linked_documents(read_documents(spark, tables_dir))
