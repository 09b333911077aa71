"""Rules that keep or drop documents: repetition, length and likeness to trusted text.

Likeness is the log-likelihood ratio of a document's hashed n-grams between two multinomials, one
of trusted documents and one of the whole corpus, divided by the number of n-grams.  The n-grams
are the pairs of neighbouring characters at every position of a word, and its last character alone,
so every character counts with both neighbours, also in words never seen.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.arrays import paired, words
from reviewlake.llm.storage import read_documents

#: A power of two.
BUCKETS = 8192
#: Trusted documents that the target is estimated from, at most.
TRUSTED_DOCUMENTS = 20_000
#: Documents of which the mean log-likelihood ratio is lower are dropped.
LEAST_LIKENESS = -0.3
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def _pairs(text: F.Column) -> F.Column:
    # the pair is looked ahead at, and one character taken, so that pairs overlap
    return F.regexp_extract_all(text, F.lit(r"(?=(\S\S?))\S"), F.lit(1))


def _bucket(pair: F.Column) -> F.Column:
    return F.hash(pair).bitwiseAND(BUCKETS - 1)


def likeness_table(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket, trusted documents against all.

    ``trusted`` (``doc_id``) must be small enough to send to every executor; the query below
    bounds it.  Every bucket has one pseudo-count, shared out as in the corpus for the target.
    """
    marks = F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted")).distinct())
    # words repeat a lot: each is taken apart once, with the number of its occurrences
    of_words = (
        documents.select("doc_id", "text")
        .join(marks, "doc_id", "left")
        .select("trusted", F.explode(words(F.col("text"))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))
    )
    counts = (
        of_words.select("n", "n_trusted", F.explode(_pairs(F.col("word"))).alias("pair"))
        .groupBy("pair").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
        .groupBy(_bucket(F.col("pair")).alias("bucket")).agg(F.sum("n"), F.sum("n_trusted"))
    )
    found = {bucket: (n, n_trusted) for bucket, n, n_trusted in counts.collect()}
    total = sum(n for n, _ in found.values()) + BUCKETS
    total_trusted = sum(n for _, n in found.values()) + BUCKETS
    table = []
    for bucket in range(BUCKETS):
        n, n_trusted = found.get(bucket, (0, 0))
        share = (n + 1) / total
        # the corpus has the weight of one pseudo-count a bucket in the target
        table.append(math.log((n_trusted + share * BUCKETS) / total_trusted / share))
    return table


def quality_rules(documents: DataFrame, table: list[float]) -> DataFrame:
    """Measures and verdict for each row of ``documents`` (``doc_id, text``).

    ``table`` is the result of :func:`likeness_table`.  Columns: ``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, words in windows of eight that the text has twice or more;
    ``base_failed``; ``likeness``; ``kept``.  NULL texts count as empty and fail.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in table)), ",").cast("array<double>")

    frame = documents.select(
        "doc_id",
        words(text).alias("words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        _pairs(text).alias("pairs"),
    )
    frame = frame.withColumns({
        "n_words": F.size("words").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "h1": F.transform("words", lambda w: F.xxhash64(w)),
        "likeness": F.aggregate(
            "pairs", F.lit(0.0), lambda total, pair: total + F.get(ratios, _bucket(pair))
        ) / F.greatest(F.size("pairs"), F.lit(1)),
    }).drop("words", "lines", "pairs")
    # hashes of windows of two, four and eight words
    frame = frame.withColumn("h2", paired(F.col("h1"), F.col("h1"), 1)).drop("h1")
    frame = frame.withColumn("h4", paired(F.col("h2"), F.col("h2"), 2)).drop("h2")
    frame = frame.withColumn("h8", paired(F.col("h4"), F.col("h4"), 4)).drop("h4")
    # equal windows are neighbours in the sorted array; texts without any skip the sort
    ranked = F.sort_array(F.transform("h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    frame = frame.withColumn(
        "ranked", F.when(F.size(F.array_distinct("h8")) < F.size("h8"), ranked)
    ).drop("h8")
    repeated = F.filter(
        "ranked",
        lambda e, k: (e["h"] == F.get("ranked", k + 1)["h"])
        | ((k > 0) & (e["h"] == F.get("ranked", F.greatest(k - 1, F.lit(0)))["h"])),
    )
    frame = frame.withColumn("starts", F.sort_array(F.transform(repeated, lambda e: e["i"])))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")
        ),
        lambda a: a["n"],
    )
    frame = frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return frame.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~failed & (F.col("likeness") >= LEAST_LIKENESS)).alias("kept"), "likeness",
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules for all documents, with those of good quality by their label as trusted ones."""
    documents = read_documents(spark, tables_dir)
    trusted = (
        read_documents(spark, tables_dir, "labels").where("quality = 1")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    )
    return quality_rules(documents, likeness_table(documents, trusted))
