"""Documents packed into training sequences of nearly equal compute cost.

Attention within a document costs the square of its length, everything else its length.  So
sequences of equally many tokens differ in cost by the documents they hold.  Each task packs pools
of documents: in descending order of length, each goes to the sequence of lowest cost that has room
for it.  A document is cut only where it is longer than a sequence or none of the cheapest has room.

Every sequence of a pool gets filled; what is left starts the next pool.  After a task's last pool
the rest, shorter than a sequence, makes sequences with lengths of powers of two.  So no sequence
needs padding.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents
from reviewlake.llm.tokenizing import byte_level_ids

SEQUENCE_TOKENS = 2048
#: Attention costs as much as the rest for a document of this many tokens; about six times the
#: width of a transformer's layers.
EQUAL_COST_TOKENS = 6 * 1024
#: Tokens that a task packs at a time.
POOL_TOKENS = 2**21
#: Sequences asked for room before a document is cut.
ASKED = 32
END_ID = 1
#: Text that the vocabulary's library takes for one special token, wherever it stands.
SPECIAL = "<|endoftext|>"

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def cost(n_tokens: int) -> float:
    """The estimated cost of a document, or a part of one, in a sequence."""
    return n_tokens + n_tokens * n_tokens / EQUAL_COST_TOKENS


def assign(lengths: list[int], rooms: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences with ``rooms`` tokens each by documents of these ``lengths``.

    Rows are ``(document, start, length, sequence, offset)``.  Documents that are not or only partly
    assigned don't fit in all rooms together.
    """
    cheapest = [(0.0, k) for k, room in enumerate(rooms) if room]
    used, placed = [0] * len(rooms), []
    for document in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        start, rest = 0, lengths[document]
        while rest and cheapest:
            asked = []
            while cheapest and len(asked) < ASKED:
                asked.append(heapq.heappop(cheapest))
                if rooms[asked[-1][1]] - used[asked[-1][1]] >= rest:
                    break
            at = -1 if rooms[asked[-1][1]] - used[asked[-1][1]] >= rest else 0
            so_far, sequence = asked.pop(at)
            for other in asked:
                heapq.heappush(cheapest, other)
            length = min(rest, rooms[sequence] - used[sequence])
            placed.append((document, start, length, sequence, used[sequence]))
            used[sequence] += length
            start, rest = start + length, rest - length
            if used[sequence] < rooms[sequence]:
                heapq.heappush(cheapest, (so_far + cost(length), sequence))
        if not cheapest:
            break
    return placed


class Pool:
    """Documents of one task that wait to be packed, as ``(doc_id, doc_tokens, start, ids)``."""

    def __init__(self, first_sequence: int, sequence_tokens: int):
        self.next_sequence = first_sequence
        self.sequence_tokens = sequence_tokens
        self.waiting: list[tuple[int | None, int, int, np.ndarray]] = []
        self.size = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Take a document; as many whole sequences as it fills are made at once."""
        whole = len(ids) - len(ids) % self.sequence_tokens
        for start in range(0, whole, self.sequence_tokens):
            self._place(doc_id, len(ids), start, ids[start : start + self.sequence_tokens], self.next_sequence, 0)
            self.next_sequence += 1
        if whole < len(ids):
            self.waiting.append((doc_id, len(ids), whole, ids[whole:]))
            self.size += len(ids) - whole

    def _place(self, doc_id, doc_tokens, start, ids, sequence, offset) -> None:
        self.rows.append((doc_id, start, ids.astype("<u4").tobytes(), doc_tokens, sequence, offset))

    def pack(self, last: bool = False) -> None:
        """Fill sequences with the waiting documents; with ``last``, so that nothing is left."""
        rooms = [self.sequence_tokens] * (self.size // self.sequence_tokens)
        if last:
            rest = self.size % self.sequence_tokens
            rooms += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        assigned = [0] * len(self.waiting)
        for document, start, length, sequence, offset in assign([len(w[3]) for w in self.waiting], rooms):
            doc_id, doc_tokens, first, ids = self.waiting[document]
            self._place(doc_id, doc_tokens, first + start, ids[start : start + length],
                        self.next_sequence + sequence, offset)
            assigned[document] = start + length
        self.next_sequence += len(rooms)
        self.waiting = [(i, n, first + done, ids[done:]) for (i, n, first, ids), done
                        in zip(self.waiting, assigned) if done < len(ids)]
        self.size -= sum(rooms)

    def taken(self) -> pd.DataFrame:
        """The pieces placed since the last call."""
        rows, self.rows = self.rows, []
        frame = pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        return frame.astype({"doc_id": "Int64"})


def pack(documents: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """The pieces of ``documents`` (``doc_id, text``) in sequences of ``sequence_tokens`` at most.

    Columns: ``doc_id``; ``start``, the ids of the document before the piece; ``ids``, unsigned
    32-bit little-endian; ``doc_tokens``, the document's ids; ``sequence_id``; ``offset``, the
    piece's place in the sequence.  ``end_id`` follows each document, also a NULL or empty one.
    Repeated rows are each packed.  Sequences have ``sequence_tokens`` ids but for a few in each
    input partition, whose lengths are powers of two.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_level_ids(ranks_file)
        special = int(encode.end_of_text).to_bytes(2, "little")
        pool = Pool(TaskContext.get().partitionId() << 40, sequence_tokens)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                parts = text.split(SPECIAL) if text else [""]
                content = special.join(encode(part) if part else b"" for part in parts)
                ids = np.append(np.frombuffer(content, "<u2").astype("<u4"), np.uint32(end_id))
                pool.add(None if pd.isna(doc_id) else int(doc_id), ids)
                if pool.size >= POOL_TOKENS:
                    pool.pack()
                if len(pool.rows) >= 4096:
                    yield pool.taken()
        pool.pack(last=True)
        yield pool.taken()

    return documents.select("doc_id", "text").mapInPandas(pieces, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_documents(spark, tables_dir), ranks_file).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
