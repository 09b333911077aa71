"""Rules, scores, counts and mixes of documents, compared with plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import mixing, quality_classifier, quality_rules, token_counts
from reviewlake.llm.tokenizing import count_batch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "  é x 𝒳y", 6: "a b " * 5000, 7: "| $$ <b>\nx\nx\n\nx"}


def prose(seed, n=200):
    """Made-up sentences of common words."""
    r = random.Random(seed)
    words = r.choices("the a of river house old tree green walks over under stands bird sings".split(), k=n)
    return " ".join(w + ("." if r.random() < 0.1 else "") for w in words)


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rules(documents):
    junk = {100 + k: prose(k).replace(" ", "$$$ ") for k in range(20)}
    texts = ODD | {10 + k: prose(k) for k in range(60)} | junk
    texts[80] = "x " + " ".join(f"w{i % 9}" for i in range(30)) + " end"
    frame = documents(texts)
    table = quality_rules.likeness_table(frame, documents({k: "" for k in range(10, 50)}))
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(frame, table).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        expected = measured(text)
        assert tuple(found[key])[1:6] == expected
        assert found[key]["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    assert all(found[k]["kept"] for k in range(10, 70))
    assert not any(found[k]["kept"] for k in junk)
    empty = documents({})
    assert quality_rules.quality_rules(empty, quality_rules.likeness_table(empty, empty)).count() == 0


def test_symbols_anywhere_in_words_count(documents):
    # text corrupted on purpose: symbols after words are in the corpus, the others are new
    good = {k: prose(k) for k in range(60)}
    corpus = documents(good | {100 + k: prose(k).replace(" ", "$$$ ") for k in range(20)})
    table = quality_rules.likeness_table(corpus, documents({k: "" for k in range(40)}))
    before = {200 + k: prose(k).replace(" ", " $$$") for k in range(10)}
    inside = {300 + k: re.sub(r"\S(?=\S)", "$", prose(k)) for k in range(10)}
    scored = quality_rules.quality_rules(documents(good | before | inside), table)
    assert {r["doc_id"] for r in scored.where("kept").collect()} == good.keys()


def test_likeness_sees_characters_at_all_positions(documents):
    # made-up words of the same two halves: only what meets in their middle differs
    texts = {k: "abcd " * 30 for k in range(20)} | {k: "cdab " * 30 for k in range(20, 40)}
    frame = documents(texts)
    table = quality_rules.likeness_table(frame, documents({k: "" for k in range(20)}))
    likeness = {r["doc_id"]: r["likeness"] for r in quality_rules.quality_rules(frame, table).collect()}
    assert min(likeness[k] for k in range(20)) > 0.1 + max(likeness[k] for k in range(20, 40))


def test_classifier(spark, documents):
    texts = {k: prose(k, 5 + k) for k in range(100)} | {k: prose(k).upper().replace(" ", "!! ") for k in range(100, 200)}
    labelled = documents(texts).selectExpr("text", "int(doc_id < 100) AS label")
    model = quality_classifier.fit(labelled)
    unseen = documents(ODD | {10: prose(999), 11: prose(998).upper().replace(" ", "!! ")})
    scores = dict(unseen.select("doc_id", quality_classifier.score(model, unseen["text"])).collect())
    assert scores.keys() == {*ODD, 10, 11} and all(0 <= s <= 1 for s in scores.values())
    assert scores[10] > 0.9 and scores[11] < 0.1
    with pytest.raises(ValueError):
        quality_classifier.fit(labelled.where("label = 1"))


@pytest.mark.parametrize(("name", "drops"), [("word_bpe_49k.json", True), ("word_bpe_49k.json", False),
                                             ("piece_bpe_32k.model", False)])
def test_token_counts_equal_the_library(spark, documents, tmp_path, name, drops):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    special = {20: "a <|endoftext|>b <|ENDOFTEXT|>", 21: "Été  A\x1cb\x85c", 22: "x\r\n\r\ny", 23: "x y", 24: "x\n y"}
    texts = ODD | special | {k: prose(k) for k in range(30, 40)}
    cache = str(tmp_path / "cache")
    expected = dict(zip(texts, count_batch(file)([t or "" for t in texts.values()])))
    for frame in (documents({k: t for k, t in texts.items() if k % 2}), documents(texts), documents({})):
        found = {r["doc_id"]: r for r in token_counts.count_tokens(frame, file, cache, drops).collect()}
        assert {k: r["n_tokens"] for k, r in found.items()} == {k: expected[k] for k in found}
        assert all(r["n_bytes"] == len((texts[k] or "").encode()) for k, r in found.items())
    stored = [r["content"] for r in spark.read.parquet(cache).collect()]
    assert len(stored) == len(set(stored))  # nothing was encoded twice


def shared_out(sizes):
    """Targets by handing out the rest again and again."""
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, full, rest = dict.fromkeys(sizes, 0.0), set(), sum(sizes.values())
    while rest > 1e-9 and len(full) < len(sizes):
        whole, given = sum(weight[s] for s in sizes if s not in full), rest
        rest = 0.0
        for s in sizes:
            if s not in full:
                target[s] += given * weight[s] / whole
        for s in sizes:
            if target[s] > 3 * sizes[s]:
                rest += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                full.add(s)
    return target


def test_mix(documents):
    r = random.Random(5)
    rows = [(k, "w " * r.randint(0, 40), r.choice(["a", "a", "a", "b", "c", "é", None])) for k in range(3000)]
    rows += [(3000, "w w w", "tiny"), (3001, None, "none"), (3001, None, "none")]
    first = mixing.mix(documents(rows)).collect()
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix(documents(rows)).collect()))
    assert Counter(x["doc_id"] for x in first) == Counter(k for k, _, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for x in first:
        sizes[x["source"]] += x["size"]
        taken[x["source"]] += x["size"] * x["copies"]
        assert 0 <= x["copies"] <= 3
    expected = shared_out(sizes)
    for x in first:
        assert x["source_size"] == sizes[x["source"]]
        assert x["target"] == pytest.approx(expected[x["source"]])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 45
    assert mixing.mix(documents({})).count() == 0


def test_mix_counts_words_between_ascii_white_space(documents):
    texts = ODD | {
        10: "\n a\x0bb\fc\rd\te \t", 11: "a\u00a0b\u2003c\x1cd\x85e", 12: "\x00 \x00", 13: "\r\n", 14: " a", 15: "a ",
    }
    found = {r["doc_id"]: r["size"] for r in mixing.mix(documents(texts)).collect()}
    assert found == {k: len(WORD.findall(text or "")) for k, text in texts.items()}


def test_mix_reads_each_text_once(spark, documents):
    read = spark.sparkContext.accumulator(0)

    def noted(text):
        read.add(1)
        return text

    rows = documents([(k, "w " * (k % 7), "ab"[k % 2]) for k in range(200)])
    rows = rows.withColumn("text", F.udf(noted, "string")("text"))
    assert mixing.mix(rows).count() == 200
    assert read.value == 200
