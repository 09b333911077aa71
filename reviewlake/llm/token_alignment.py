"""How the tokens of one tokenizer line up with those of another, over a corpus.

Tokens of both tokenizers that overlap in a text are linked.  For each pair of ids an inverted
index holds the documents with such links as bitmaps: of multiplicities, one plane for each binary
digit.  A plane's set bits times its digit's value add up to the pair's links; the set bits of all
planes merged are its documents.  The totals of the corpus go back to documents through the same
bitmaps, so texts are read and encoded once.

The index is made in blocks of documents.  Only totals of pairs, a row for each pair and block, are
grouped by pair.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents, stored
from reviewlake.llm.tokenizing import BYTE_LEVEL_PIECES, byte_ranks, spaced_parts

#: Words after which a block of documents ends.
BLOCK_WORDS = 2**19
#: Characters of words remembered between blocks.
REMEMBERED_CHARACTERS = 2**23
B_IDS = 2**16
SPACE_MARK = "▁"

FACTS = "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>"
INDEXED = (
    f"block long, doc_ids array<long>, {FACTS}, pairs array<long>, pair_links array<long>, "
    "pair_documents array<long>, planes array<struct<places:binary,octets:binary,bits:binary>>"
)


def overlaps(a_ends: list[int], b_ends: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Positions of overlapping tokens, and for each common end how many tokens of both end by it.

    Both lists hold the tokens' end offsets and end alike.
    """
    links, common, i, j = [], [], 0, 0
    while i < len(a_ends):
        links.append((i, j))
        a, b = a_ends[i], b_ends[j]
        i, j = i + (a <= b), j + (b <= a)
        if a == b:
            common.append((i, j))
    return links, common


class AlignedWords(dict):
    """The number of each word seen, and per word: token counts, links and groups.

    A word is taken with a space before it.  ``valid`` is 0 if its tokens don't give back its bytes.
    """

    def __init__(self, ranks_file: str, model_file: str):
        import sentencepiece
        import tiktoken

        ranks = byte_ranks(ranks_file)
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.a_lengths = {token: len(content) for content, token in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if len(self.b) > B_IDS:
            raise ValueError("the second vocabulary needs more than 16 bits an id")
        self.b_bytes = [self._content(k) for k in range(len(self.b))]
        self.forget()

    def _content(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        if self.b.is_byte(token):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def forget(self) -> None:
        self.clear()
        self.characters = 0
        self.groups: list[bytes] = []
        self.n_a, self.n_b, self.n_groups, self.n_links, self.valid = (array("q") for _ in range(5))
        self.links = array("q")

    def __missing__(self, word: str) -> int:
        content = (" " + word).encode()
        b_ids = self.b.encode(word) if word else [self.b.piece_to_id(SPACE_MARK)]
        b_tokens = [self.b_bytes[k] for k in b_ids]
        valid = b"".join(b_tokens) == content
        links, groups = [], []
        a_ids = self.a.encode_ordinary(" " + word) if valid else []
        if valid:
            a_ends = list(accumulate(map(self.a_lengths.__getitem__, a_ids)))
            b_ends = list(accumulate(map(len, b_tokens)))
            found, common = overlaps(a_ends, b_ends)
            links = [a_ids[i] * B_IDS + b_ids[j] for i, j in found]
            i = j = 0
            for a_end, b_end in common:
                groups.append(",".join(map(str, a_ids[i:a_end])) + "|" + ",".join(map(str, b_ids[j:b_end])))
                i, j = a_end, b_end
        self.groups.append(";".join(groups).encode())
        self.n_a.append(len(a_ids))
        self.n_b.append(len(b_ids))
        self.n_groups.append(len(groups))
        self.n_links.append(len(links))
        self.valid.append(valid)
        self.links.extend(links)
        self.characters += len(word)
        number = self[word] = len(self.valid) - 1
        return number


@lru_cache(maxsize=1)
def aligned_words(ranks_file: str, model_file: str) -> AlignedWords:
    """The worker process's own words, kept from task to task."""
    return AlignedWords(ranks_file, model_file)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(values[order], first) if len(keys) else values[:0]


def bitmap(places: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of each place as its non-zero octets: place, number of the octet, bits.

    Rows are sorted by place and document.
    """
    octets = documents >> 3
    first = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(octets, prepend=-1) != 0))
    bits = (1 << (documents & 7)).astype(np.uint8)
    merged = np.bitwise_or.reduceat(bits, first) if len(first) else bits
    return places[first].astype("<i4"), octets[first].astype("<i4"), merged


def merged_documents(planes: list[tuple], n_places: int) -> np.ndarray:
    """How many documents each place has in any plane."""
    places, octets, bits = (np.concatenate(part) for part in zip(*planes))
    keys = places.astype(np.int64) << 32 | octets
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    either = np.bitwise_or.reduceat(bits[order], first)
    return np.bincount(places[order][first], np.bitwise_count(either), n_places).astype(np.int64)


class Block:
    """Documents whose words are being gathered."""

    def __init__(self, words: AlignedWords):
        self.words = words
        self.doc_ids: list[int | None] = []
        self.digests: list[str] = []
        self.lengths: list[int] = []
        self.numbers = array("q")

    def add(self, doc_id: int | None, text: str | None) -> None:
        numbers = list(map(self.words.__getitem__, spaced_parts(text))) if text else []
        if not all(map(self.words.valid.__getitem__, numbers)):
            numbers = []
        groups = b";".join(map(self.words.groups.__getitem__, numbers))
        self.doc_ids.append(doc_id)
        self.digests.append(hashlib.sha256(groups).hexdigest() if numbers else "")
        self.lengths.append(len(numbers))
        self.numbers.extend(numbers)

    def index(self, block: int) -> pd.DataFrame:
        """The block's row: facts of its documents and the bitmaps of its pairs."""
        n, words = len(self.doc_ids), self.words
        numbers = np.array(self.numbers, dtype=np.int64)
        documents = np.repeat(np.arange(n), self.lengths)
        row: dict = {"block": block, "doc_ids": self.doc_ids, "digests": self.digests}
        for name in ("n_a", "n_b", "n_groups", "n_links"):
            values = np.array(getattr(words, name))
            row[name] = np.bincount(documents, values[numbers], n).astype(np.int64)

        # how often each document has each word, then each pair
        keys, times = np.unique(numbers * n + documents, return_counts=True)
        numbers, documents = keys // n, keys % n
        n_links = np.array(words.n_links)
        own = n_links[numbers]
        starts = (np.cumsum(n_links) - n_links)[numbers]
        at = np.repeat(starts - (np.cumsum(own) - own), own) + np.arange(own.sum())
        pairs, places = np.unique(np.array(words.links, dtype=np.int64)[at], return_inverse=True)
        keys, times = _summed(places * n + np.repeat(documents, own), np.repeat(times, own))
        places, documents = keys // n, keys % n

        planes, links = [], np.zeros(len(pairs), dtype=np.int64)
        for digit in range(int(times.max(initial=0)).bit_length()):
            has = (times >> digit & 1).astype(bool)
            plane = bitmap(places[has], documents[has])
            links += np.bincount(plane[0], np.bitwise_count(plane[2]), len(pairs)).astype(np.int64) << digit
            planes.append(plane)
        row["pairs"], row["pair_links"] = pairs, links
        row["pair_documents"] = merged_documents(planes, len(pairs)) if planes else links
        row["planes"] = [dict(zip(("places", "octets", "bits"), (p.tobytes() for p in plane))) for plane in planes]
        return pd.DataFrame([row])


def returned_scores(planes: list, scores: np.ndarray, n_documents: int) -> np.ndarray:
    """For each document the sum over its links of the scores of their pairs."""
    total = np.zeros(n_documents, dtype=np.int64)
    for digit, plane in enumerate(planes):
        places, octets = np.frombuffer(plane["places"], "<i4"), np.frombuffer(plane["octets"], "<i4")
        bits = np.unpackbits(np.frombuffer(plane["bits"], np.uint8)[:, None], axis=1, bitorder="little")
        at, bit = np.nonzero(bits)
        np.add.at(total, octets[at].astype(np.int64) * 8 + bit, scores[places[at]] << digit)
    return total


def align(documents: DataFrame, ranks_file: str, model_file: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level rank file (a) with those of a piece model (b).

    Returns, for each row of ``documents`` (``doc_id, text``), ``doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256``, and for each linked pair of ids ``a, b, n_links,
    n_documents, is_best``.

    Each text is encoded with a space before it; strings of special tokens are plain text.  Two
    tokens are linked where their bytes overlap; offsets at which tokens of both end cut a text into
    groups.  ``is_best`` marks the pairs with the most links of their b id, ties included;
    ``n_best`` counts a document's links of such pairs and ``count_sum`` adds up the totals of its
    links' pairs.  ``groups_sha256`` is a digest of the groups' ids, as ``a1,a2|b1;a3|b2,b3``.
    Texts that are NULL or empty, or whose tokens don't give back their bytes, have no tokens: their
    figures are 0 and the digest is empty.  Repeated rows each count.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = aligned_words(ranks_file, model_file)
        number, block = TaskContext.get().partitionId() << 32, Block(words)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.add(None if pd.isna(doc_id) else int(doc_id), text)
                if len(block.numbers) >= BLOCK_WORDS or len(block.doc_ids) >= BLOCK_WORDS:
                    yield block.index(number)
                    if words.characters > REMEMBERED_CHARACTERS:
                        words.forget()
                    number, block = number + 1, Block(words)
        if block.doc_ids:
            yield block.index(number)
        if words.characters > REMEMBERED_CHARACTERS:
            words.forget()

    blocks = stored(documents.select("doc_id", "text").mapInPandas(index, INDEXED), "token-pair-index")
    in_blocks = blocks.select(
        "block", F.explode(F.arrays_zip("pairs", "pair_links", "pair_documents")).alias("of")
    ).select("block", F.col("of.pairs").alias("pair"), "of.pair_links", "of.pair_documents")
    totals = in_blocks.groupBy("pair").agg(
        F.sum("pair_links").alias("n_links"), F.sum("pair_documents").alias("n_documents")
    ).withColumn("b", F.col("pair") % B_IDS)
    highest = totals.groupBy("b").agg(F.max("n_links").alias("highest"))
    pairs = stored(
        totals.join(highest, "b").withColumn("is_best", F.expr("n_links = highest")).drop("highest"),
        "token-pairs",
    )
    of_blocks = (
        in_blocks.select("block", "pair").join(pairs, "pair").groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("pair", "n_links", "is_best"))).alias("scores"))
        .select("block", F.col("scores.n_links").alias("totals"), F.col("scores.is_best").alias("best"))
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                n = len(row.doc_ids)
                totals, best = (np.array([] if v is None else v, dtype=np.int64) for v in (row.totals, row.best))
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, dtype="Int64"), "n_a": row.n_a, "n_b": row.n_b,
                    "n_groups": row.n_groups, "n_links": row.n_links,
                    "n_best": returned_scores(row.planes, best, n),
                    "count_sum": returned_scores(row.planes, totals, n), "groups_sha256": row.digests,
                })

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    facts = blocks.drop("pairs", "pair_links", "pair_documents").join(of_blocks, "block", "left")
    scored = facts.mapInPandas(score, f"{columns}, groups_sha256 string")
    a = F.expr(f"pair div {B_IDS}")
    return scored, pairs.select(a.alias("a"), "b", "n_links", "n_documents", "is_best")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens line up under the byte-level and the piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks_file = os.path.join(folder, "byte_bpe_50k.tiktoken")
    model_file = os.path.join(folder, "piece_bpe_32k.model")
    return align(read_documents(spark, tables_dir), ranks_file, model_file)[0]
