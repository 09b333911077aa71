"""Packed documents, put together again and compared with the tokenizer's own ids."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from reviewlake.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def expected_ids(text):
    library = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture
def texts():
    r = np.random.default_rng(4)
    words = ["lorem", "ipsum", "unbelievably", "12,5", "naïve", "日本"]
    rows = {k: " ".join(r.choice(words, int(r.lognormal(3.5, 1.2)) + 1)) for k in range(150)}
    return rows | {500: None, 501: "", 502: " ", 503: "a  b \n\n c ", 504: "word " * 9000,
                   505: "one<|endoftext|> two <|endoftext|>", 506: "<|endoftext|>", 507: "x" * 3000}


def test_pieces_restore_documents(documents, texts, monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 1500)  # several pools in a task
    pieces = packing.pack(documents(texts).repartition(2), RANKS, sequence_tokens=256).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert ids
        by_document[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        by_sequence[p["sequence_id"]].append((p["offset"], len(ids)))
    assert by_document.keys() == texts.keys()
    for doc_id, own in by_document.items():
        ids = []
        for start, part, doc_tokens in sorted(own):
            assert start == len(ids)
            ids += part
        assert ids == expected_ids(texts[doc_id]) and doc_tokens == len(ids)
    short = 0
    for own in by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        short += end < 256
        assert end == 256 or end.bit_count() == 1
    assert short <= 2 * 8


def test_packed_documents(spark, documents, tmp_path):
    rows = [(None, "some text", "s"), (3, "some text", "s"), (3, "some text", "s")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = packing.packed_documents(spark, str(tmp_path)).collect()
    ids = expected_ids("some text")
    assert sorted({(r["doc_id"] or 0, r["doc_tokens"]) for r in found}) == [(0, len(ids)), (3, len(ids))]
    for r in found:
        part = np.array(ids[r["start"] : r["start"] + r["length"]], dtype="<u4")
        assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    assert sum(r["length"] for r in found) == 3 * len(ids)
    assert packing.pack(documents({}), RANKS).count() == 0


def test_costs_are_balanced():
    r = np.random.default_rng(0)
    lengths = np.minimum(r.lognormal(5, 1, 3000).astype(int) + 1, 2000).tolist()
    n = sum(lengths) // 2048
    placed = packing.assign(lengths, [2048] * n)
    used, costs = np.zeros(n), np.zeros(n)
    for _, _, length, sequence, _ in placed:
        used[sequence] += length
        costs[sequence] += packing.cost(length)
    in_order = np.zeros(n + 1)  # the same documents one after another
    at = 0
    for length in lengths:
        in_order[at // 2048] += packing.cost(length)
        at += length
    assert (used == 2048).all()
    assert costs.std() < in_order[:n].std() / 2
    cut = {d for d, start, *_ in placed if start}
    assert sum(lengths[d] for d in cut) < sum(lengths) / 20  # only short documents fill the gaps
