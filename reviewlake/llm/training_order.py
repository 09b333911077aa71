"""Token ids of a corpus as fixed-stride binary shards in training order.

Documents are encoded and cut into sequences of one length.  A keyed Feistel permutation over the
number of sequences gives each its global slot, by walking along cycles until a value is in range.
Slots go to shards by range.  In a shard file each slot takes the same number of bytes, so a reader
that stopped goes on at any slot by seeking to it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents, shared_folder, stored
from reviewlake.llm.tokenizing import byte_level_ids
from reviewlake.llm.words import mixed

SEQUENCE_TOKENS = 2048
SHARD_SLOTS = 8192
ROUNDS = 4
#: Two zero bytes end each slot, as text files are written with a separator after every row.
SEPARATOR = "\u0000\u0000"


def slots(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots below ``size`` of the sequences ``index``: a permutation that ``key`` selects."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    values = np.asarray(index, dtype=np.uint64).copy()
    waiting = np.ones(len(values), dtype=bool)
    while waiting.any():
        left, right = values[waiting] >> shift, values[waiting] & mask
        for round_ in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + round_ + 1) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (mixed(right ^ salt) & mask)
        values[waiting] = left << shift | right
        waiting = values >= size
    return values.astype(np.int64)


@dataclass
class Shards:
    """Where shards were written, and which documents each sequence holds.

    ``manifest`` has ``slot, shard, row, doc_ids, n_tokens``: ``row`` is the slot's place in the
    shard, ``doc_ids`` the documents in text order, ``n_tokens`` the ids before padding.
    """

    path: str
    sequence_tokens: int
    manifest: DataFrame


def write_training_order(
    documents: DataFrame, ranks_file: str, path: str, key: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS, shard_slots: int = SHARD_SLOTS,
) -> Shards:
    """Write ``documents`` (``doc_id, text``) below ``path`` as ``shard=<n>`` folders of one file.

    An end-of-text id follows each document, also an empty or NULL one; repeated rows are written
    as often as they occur.  The last sequence of each input partition is padded with that id.
    The sequences are stored, compressed, before they are placed, as their number decides the order.
    No documents give no shards.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, bytes, int]]:
        """Sequences of a partition: their documents, ids and number of ids before padding."""
        encode = byte_level_ids(ranks_file)
        end = int(encode.end_of_text).to_bytes(2, "little")
        stride = 2 * sequence_tokens
        pending, held = bytearray(), []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                pending += encode(text) + end
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                held.append(doc_id)
                at = 0
                while len(pending) - at >= stride:
                    yield held, bytes(pending[at : at + stride]), sequence_tokens
                    at += stride
                    held = [doc_id] if len(pending) > at else []
                del pending[:at]
        if pending:
            n = len(pending) // 2
            yield held, bytes(pending) + end * (sequence_tokens - n), n

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, rows = TaskContext.get().partitionId(), []
        columns = ["part", "at", "doc_ids", "ids", "n_tokens"]
        for at, (held, ids, n) in enumerate(cut(batches)):
            rows.append((part, at, held, ids, n))
            if len(rows) == 512:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    sequences = "part int, at long, doc_ids array<long>, ids binary, n_tokens int"
    numbered = stored(documents.mapInPandas(number, sequences), "sequences", zstd_level=9)
    # one row for each input partition
    counts = dict(numbered.groupBy("part").agg(F.count("*")).orderBy("part").collect())
    first, total = {}, 0
    for part, n in counts.items():
        first[part], total = total, total + n

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(slots(index.to_numpy(), total, key))

    starts = documents.sparkSession.createDataFrame(
        list(first.items()), "part int, first long"
    )
    # sequences are compressed while they are shuffled
    smaller = F.pandas_udf(lambda ids: ids.map(lambda b: zlib.compress(b, 1)), "binary")
    restored = F.pandas_udf(lambda ids: ids.map(zlib.decompress), "binary")
    shard = F.expr(f"slot div {shard_slots}").cast("int").alias("shard")
    slotted = numbered.join(F.broadcast(starts), "part").withColumn("slot", slot_of(F.col("first") + F.col("at")))
    (
        slotted.select(shard, "slot", smaller("ids").alias("ids"))
        .repartitionById(max(1, -(-total // shard_slots)), F.col("shard"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", restored("ids").cast("string").alias("value"))
        .write.partitionBy("shard").option("lineSep", SEPARATOR).text(path)
    )
    manifest = slotted.select("slot", shard, (F.col("slot") % shard_slots).alias("row"), "doc_ids", "n_tokens")
    return Shards(path, sequence_tokens, manifest)


def open_shard(file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The ids of a shard file, one row a slot, mapped from disk rather than read."""
    return np.memmap(file, dtype="<u2", mode="r").reshape(-1, sequence_tokens + 1)[:, :-1]


def ranks_path() -> str:
    """The byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards in training order and return the manifest."""
    documents = read_documents(spark, tables_dir)
    return write_training_order(documents, ranks_path(), shared_folder(spark, "shards")).manifest
