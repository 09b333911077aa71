"""Alignments of two tokenizers, compared with whole texts encoded by their own libraries."""

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from reviewlake.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def plain_alignments(texts):
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    # byte-level vocabularies write each byte as a printable character
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    octets = {chr(k): k for k in shown} | {
        chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in shown)}
    results, counts = {}, Counter()
    for doc_id, text in texts.items():
        results[doc_id] = None
        if not text:
            continue
        content = (" " + text).encode()
        tokens = a.encode(" " + text, add_special_tokens=False)
        a_ids, b_ids = tokens.ids, b.encode(text)
        a_bytes = [bytes(octets[c] for c in a.id_to_token(k)) for k in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k)
                   else b.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
        if b"".join(a_bytes) != content or b"".join(b_bytes) != content:
            continue
        a_ends = [sum(map(len, a_bytes[: k + 1])) for k in range(len(a_ids))]
        b_ends = [sum(map(len, b_bytes[: k + 1])) for k in range(len(b_ids))]
        links = [(x, y) for x, s, e in zip(a_ids, [0, *a_ends], a_ends)
                 for y, t, f in zip(b_ids, [0, *b_ends], b_ends) if s < f and t < e]
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(",".join(str(x) for x, e in zip(a_ids, a_ends) if start < e <= end) + "|"
                          + ",".join(str(x) for x, e in zip(b_ids, b_ends) if start < e <= end))
            start = end
        counts.update(links)
        results[doc_id] = len(a_ids), len(b_ids), groups, links
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    found = {}
    for doc_id, row in results.items():
        if row is None:
            found[doc_id] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = row
        found[doc_id] = (n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
                         sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    return found, counts


ODD = ["", None, " ", "  ", " a", "a ", "a  b", "a   b c", "\n", "a\n b", "a \n\n b ", "\ta", "x\x1c y", "x \x1c y",
       "<|endoftext|> and <s> </s> <unk> <0x41>", "▁", "a ▁b", "mixed ▁ mark", " a   b ",
       "don't we'll I'M", "日本語 の テキスト", "emoji 👩‍👩‍👧 ok", "é ́x", "a  b", "\x00 \x00", "� x"]


def test_alignments(documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_WORDS", 300)  # several blocks
    texts = dict(enumerate(ODD))
    texts |= {100 + k: f"token number {k % 7} of unbelievable alignments, " * (k % 5 + 1) for k in range(60)}
    texts |= {200: "the " * 3000 + "end", 201: "x" * 5000}
    found, pairs = token_alignment.align(documents(texts).repartition(3), *FILES)
    expected, counts = plain_alignments(texts)
    assert {r["doc_id"]: tuple(r[f] for f in FIELDS) for r in found.collect()} == expected
    assert {(r["a"], r["b"]): r["n_links"] for r in pairs.collect()} == counts
    the = pairs.where("n_links >= 3000").first()
    assert the["n_documents"] < 100 and the["is_best"]


def test_no_documents_and_repeated_rows(documents):
    assert token_alignment.align(documents({}), *FILES)[0].count() == 0
    rows = [(None, "one text", "s"), (1, "one text", "s"), (1, "one text", "s"), (2, None, None)]
    found = token_alignment.align(documents(rows), *FILES)[0].collect()
    assert sorted((r["doc_id"] or 0, r["count_sum"]) for r in found) == [(0, 6), (1, 6), (1, 6), (2, 0)]
