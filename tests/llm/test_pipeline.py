"""The corpus pipeline over small tables made up for the test."""

import random

import corpus_pipeline


def prose(seed, n=150):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(n))


def test_stages(spark, tmp_path):
    texts = {k: prose(k) for k in range(120)} | {k: prose(k).upper().replace(" ", "!! ") for k in range(120, 160)}
    texts |= {200: texts[5], 201: texts[6] + " end", 202: prose(202) + " " + prose(999, 40) + " end", 203: prose(203)}
    rows = [(k, t, "en", f"s{k % 2}", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 120), 0) for k in range(160)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected = [{*range(120), 200, 201, 202, 203}, {*range(120), 202, 203}, {*range(120), 203}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
        assert sorted(r["doc_id"] for r in docs.collect()) == sorted(ids), name

    manifest = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {i for r in manifest for i in r["doc_ids"]} <= expected[2]
    assert sorted(r["slot"] for r in manifest) == list(range(len(manifest)))
