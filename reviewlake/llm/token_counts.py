"""Token counts of documents, with a cache keyed by content and tokenizer version.

A count is looked up by two digests: of the document's content, with runs of white space made one
space, and of the tokenizer's file.  Only distinct contents that the cache lacks are encoded; their
counts are appended to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents, shared_folder, stored
from reviewlake.llm.tokenizing import count_batch, part_counts

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer_file: str, cache: str, drops_white_space: bool = False
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``documents`` (``doc_id, text``).

    ``tokenizer_file`` must be readable on every executor.  ``cache`` is a folder of Parquet files
    in shared storage, made if it is absent; a run that fails leaves it unchanged or with whole
    new counts, and two runs at once may both add the same count.  ``drops_white_space`` says that
    the tokenizer's result does not depend on how much white space parts two words; only then is
    white space normalised and are counts of single words reused.  NULL texts count as empty;
    repeated rows are kept.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.regexp_replace(text, "[ \n]+", " ") if drops_white_space else text
    texts = documents.select("doc_id", text.alias("text"), F.sha2(content, 256).alias("content"))
    keyed = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                "content"), "token-count-keys")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    if not known.isEmpty():
        texts = texts.join(known, "content", "left_anti")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = part_counts(tokenizer_file) if drops_white_space else count_batch(tokenizer_file)
        for batch in batches:
            yield pd.DataFrame({"tokenizer": version, "content": batch["content"],
                                "n_tokens": count(batch["text"])})

    misses = texts.groupBy("content").agg(F.first("text").alias("text"))
    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)

    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the word-level vocabulary, with a new cache.

    ``over_limit`` marks documents of more than 2,048 tokens.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer,
                          shared_folder(spark, "token-count-cache"), drops_white_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
