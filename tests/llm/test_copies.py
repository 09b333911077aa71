"""Near-duplicates, shared passages and benchmark items, compared with plain Python."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, jaccard_join
from reviewlake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(seed, n=120):
    """Words made up at random."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(n))


def edited(base, seed, edits):
    r = random.Random(seed)
    words = base.split(" ")
    for _ in range(edits):
        words[r.randrange(len(words))] = f"edit{r.randrange(10**6)}"
    return " ".join(words)


def components(texts):
    def shingles(t):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {k: shingles(t) for k, t in texts.items()}
    lowest = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, two in sets.items():
                if one and 100 * len(one & two) >= 75 * len(one | two) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return {k: (len(sets[k]), lowest[k]) for k in texts}


def test_linked_documents(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)  # the larger group takes several blocks
    base = text(0)
    texts = {k: edited(base, k, k % 6) for k in range(1, 60)}
    texts |= {k: text(k // 4) + (" more" * (k % 4)) for k in range(100, 140)}
    texts |= {200: None, 201: "", 202: " \n", 203: "Two words", 204: "two\x0bWORDS", 205: "É a b c d e", 206: "é a b c d e"}
    texts |= {210: "x " * 20_000, 211: "x x x x x x"}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             jaccard_join.linked_documents(documents(texts)).collect()}
    assert found == components(texts)
    assert jaccard_join.linked_documents(documents({})).count() == 0
    assert jaccard_join.linked_documents(documents([(1, "a b", "s"), (1, "a b", "s")])).count() == 2


def test_texts_are_cut_into_shingles_once_unless_they_can_link(documents, spark):
    # made-up texts that have nothing in common
    passes = spark.sparkContext.accumulator(0)
    read = F.udf(lambda t: passes.add(1) or t).asNondeterministic()
    frame = documents({k: text(k) for k in range(20)}).withColumn("text", read("text"))
    assert jaccard_join.linked_documents(frame).where("doc_id = component_id").count() == 20
    assert passes.value == 20


def test_repeated_rows_and_ids(documents):
    base = text(0, 100)
    near, far = edited(base, 1, 3), edited(base, 2, 9)
    rows = [(5, base), (5, base), (5, base.upper()), (6, far), (6, far), (7, near), (7, text(3)), (8, text(3)),
            (8, text(4)), (3, edited(text(4), 5, 1)), (None, base), (None, text(9)), (9, text(9))]
    found = jaccard_join.linked_documents(documents([(i, t, "s") for i, t in rows])).collect()
    keyed = {k: t for k, (i, t) in enumerate(rows) if i is not None}  # each row on its own
    linked = {k: lowest for k, (_, lowest) in components(keyed).items()}
    members = {}
    for k, lowest in linked.items():
        members.setdefault(lowest, []).append(rows[k][0])
    expected = [(rows[k][0], min(members[lowest])) for k, lowest in linked.items()]
    assert sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"]) == sorted(expected)
    assert sorted(r["component_id"] for r in found if not r["doc_id"]) == [5, 9]


def test_linked_pairs_of_random_sets():
    r = np.random.default_rng(1)
    for _ in range(30):
        base = r.integers(0, 400, 60)
        sets = [np.unique(np.concatenate([base[r.random(60) < r.choice([0.5, 0.9, 1])], r.integers(0, 400, r.integers(1, 9))]))
                for _ in range(40)]
        sizes = np.array([len(s) for s in sets]) + r.integers(0, 3, 40)
        expected = {(i, j) for i in range(40) for j in range(i) if 100 * (c := len(np.intersect1d(sets[i], sets[j])))
                    >= 75 * (sizes[i] + sizes[j] - c)}
        assert {(max(p), min(p)) for p in jaccard_join.linked_pairs(sizes, sets)} == expected


def test_components_of_chains(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(50, 49), (49, 60), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, 49: 49, 50: 49, 60: 49}


def test_contaminated(spark, documents):
    rows = [(1, "Anna has 12 apples and gives 5 apples to Bert before Anna walks 3 km home again"),
            (2, text(2, 30)), (3, None), (4, ""), (5, "only three words")]
    items = spark.createDataFrame(rows, "item_id long, text string").selectExpr("*", "1 AS windows")
    other = "Carl has 7 apples and gives 2 apples to Dora before Carl walks 9 miles home again"
    mixed = "Carl has 7 apples and gives 7 apples to Carl before Dora walks 7 miles home again"
    texts = {10: f"{text(10)} {rows[0][1]} {text(11)}", 11: f"{other} {text(12)}", 12: text(13), 13: None, 14: "",
             15: f"x {rows[1][1]}", 16: text(2, 12), 17: "only three words", 18: mixed}
    found = {(r["doc_id"], r["item_id"]): r["consistency"] for r in
             decontamination.contaminated(documents(texts), items).collect()}
    assert found == {(10, 1): 1.0, (11, 1): 1.0, (15, 2): 1.0, (17, 5): 1.0}
    assert decontamination.contaminated(documents({}), items).count() == 0
    assert decontamination.contaminated(documents(texts), items.limit(0)).count() == 0


def test_items_with_runs_of_numbers_and_names(spark, documents):
    numbers = "Sort these numbers 5 3 9 1 7 2 8 4 6 0 in ascending order"
    names = "Which is longest: Rhine Elbe Oder Weser Ems Main Neckar Isar Inn Lech or none"
    items = spark.createDataFrame([(1, numbers), (2, names)], "item_id long, text string")
    earlier = "Sort these numbers 4 4 1 1 4 4 1 1 4 4 in ascending order"
    texts = {10: f"{text(10)} {numbers} {text(11)}", 11: f"{text(12)} {names}", 12: f"{earlier} {text(13)} {numbers}"}
    found = {(r["doc_id"], r["item_id"]): r["consistency"] for r in
             decontamination.contaminated(documents(texts), items).collect()}
    assert found == {(10, 1): 1.0, (11, 2): 1.0, (12, 1): 1.0}


def test_lists_of_values_and_merged_values(spark, documents):
    question = "Anna has 12 apples and gives 5 apples to Bert before Anna walks 3 km home again"
    merged = "Carl has 7 apples and gives 7 apples to Carl before Carl walks 7 km home again"
    items = spark.createDataFrame([(1, "5 3 9 1 7 2 8 4 6 0"), (2, question)], "item_id long, text string")
    texts = {10: "results table " + " ".join(map(str, range(11, 22))), 11: f"{text(1)} 5 3 9 1 7 2 8 4 6 0 {text(2)}",
             12: f"{text(3)} {merged} {text(4)}"}
    found = decontamination.contaminated(documents(texts), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(11, 1)]
