"""Round trips through shards of token ids."""

import glob
import os
import re

import numpy as np
import pytest

from reviewlake.llm.tokenizing import ByteLevelIds
from reviewlake.llm.training_order import open_shard, ranks_path, slots, write_training_order


@pytest.mark.parametrize("size", [1, 2, 3, 100, 1025])
def test_slots_are_a_permutation(size):
    first, second = (slots(np.arange(size), size, key) for key in (1, 2))
    assert sorted(first) == sorted(second) == list(range(size))
    if size > 50:
        assert (first != second).mean() > 0.9 and (np.diff(first) == 1).mean() < 0.1


def test_round_trip(documents, tmp_path):
    texts = {k: f"Text  {k} has\n some words. " * (k % 7) for k in range(1, 80)} | {80: None, 81: "", 82: "é\n " * 3000}
    frame = documents(texts)
    path = str(tmp_path / "shards")
    written = write_training_order(frame, ranks_path(), path, key=3, sequence_tokens=32, shard_slots=50)
    manifest = written.manifest.orderBy("slot").collect()
    assert [r["slot"] for r in manifest] == list(range(len(manifest)))
    shards = {int(re.search(r"shard=(\d+)", f)[1]): open_shard(f, 32) for f in glob.glob(f"{path}/*/part*")}
    assert [len(shards[k]) for k in sorted(shards)][:-1] == [50] * (len(shards) - 1)
    encode = ByteLevelIds(ranks_path())
    ids = {k: encode.encoding.encode_ordinary(t or "") + [encode.end_of_text] for k, t in texts.items()}
    got = {k: 0 for k in texts}
    for r in manifest:  # what a sequence holds are pieces of its documents, one after another
        row = shards[r["shard"]][r["row"]].tolist()
        ends = row[: r["n_tokens"]].count(encode.end_of_text)
        assert len(r["doc_ids"]) - ends in (0, 1) and len(row) == 32
        assert row[r["n_tokens"] :] == [encode.end_of_text] * (32 - r["n_tokens"])
        for k in r["doc_ids"][1:-1]:
            assert " ".join(map(str, ids[k])) in " ".join(map(str, row))
        for k in r["doc_ids"]:
            got[k] += 1
    assert all(got.values()) and sum(r["n_tokens"] for r in manifest) == sum(map(len, ids.values()))


def test_no_documents(documents, tmp_path):
    path = str(tmp_path / "shards")
    assert write_training_order(documents({}), ranks_path(), path).manifest.count() == 0
    assert not [f for f in os.listdir(path) if f.startswith("shard")]
