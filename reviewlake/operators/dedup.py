"""File- and record-level deduplication.

File identity is the content checksum (MD5), so renamed copies are caught.  Record identity
is the key (asin, timestamp, user_id).  Membership tests against the stored table are
semi/anti joins on the key; Spark picks a broadcast hash join when the batch side is small
and a sort-merge join otherwise (adaptive execution re-plans at runtime and splits skewed
partitions).  The key is a composite of product, time and reviewer, so a product that holds
a large share of rows does not concentrate one join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.cleaning import LANDED_CLEAN_CTE
from reviewlake.functions.columns import WHITESPACE_RUN
from reviewlake.schema import RECORD_KEY, REVIEW_COLUMNS

VALID_SUFFIXES = (".csv", ".json", ".jsonl")


def has_suffix(name: Column, suffixes: tuple[str, ...]) -> Column:
    """True when the name ends with one of ``suffixes`` (case-sensitive)."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def valid_files(files: DataFrame, suffixes: tuple[str, ...] = VALID_SUFFIXES) -> DataFrame:
    """Listed files with a supported suffix (case-sensitive) and a size above 0."""
    return files.filter(
        has_suffix(F.col("file_name"), suffixes) & (F.col("size_bytes") > 0)
    ).select("path", "file_name", "size_bytes", "modified_at")


def file_fingerprints(files: DataFrame) -> DataFrame:
    """(path, name, size, checksum, modified_at) of every listed file.

    The checksum is the MD5 the store reports for the file's bytes; see
    :func:`reviewlake.sources.files.list_files` for computing it from the bytes.
    """
    return files.select(
        "path",
        F.col("file_name").alias("name"),
        F.col("size_bytes").alias("size"),
        F.lower(F.col("etag")).alias("checksum"),
        "modified_at",
    )


def source_profile(files: DataFrame, expected: list[str] = REVIEW_COLUMNS) -> DataFrame:
    """Per listed CSV file with a first line: size, header names (trimmed, in order), their
    count, and whether they are exactly the ``expected`` names as a set."""
    strip = "^" + WHITESPACE_RUN + "|" + WHITESPACE_RUN + "$"
    names = F.transform(F.split(F.col("first_line"), ","), lambda x: F.regexp_replace(x, strip, ""))
    wanted = F.array(*[F.lit(c) for c in expected])
    return (
        files.filter(F.col("file_name").endswith(".csv") & F.col("first_line").isNotNull())
        .withColumn("column_names", names)
        .select(
            "path",
            "size_bytes",
            F.size("column_names").alias("column_count"),
            "column_names",
            (
                (F.size(F.array_except("column_names", wanted)) == 0)
                & (F.size(F.array_except(wanted, "column_names")) == 0)
            ).alias("matches_table"),
        )
    )


def known_checksums(ledger: DataFrame, status: str = "success") -> DataFrame:
    """Distinct checksums the ledger records with the given status."""
    return ledger.filter(F.col("status") == status).select(
        F.lower(F.col("checksum")).alias("_known")
    ).distinct()


def file_identity(name: Column, size: Column, checksum: Column, identity: str) -> Column:
    """Identity of a file: its checksum alone (renamed copies match) or name, size and
    checksum together (``identity="name_size_checksum"``)."""
    if identity == "checksum":
        return F.lower(checksum)
    if identity == "name_size_checksum":
        return F.concat_ws("|", name, size.cast("string"), F.lower(checksum))
    raise ValueError(f"unknown file identity {identity!r}")


def dedup_files(
    files: DataFrame,
    ledger: DataFrame,
    suffixes: tuple[str, ...] = VALID_SUFFIXES,
    identity: str = "checksum",
) -> DataFrame:
    """Flag valid files whose content was processed before or repeats an earlier file.

    reason is 'known_checksum' (ledger success), else 'repeat_in_batch' when another valid
    file with the same identity comes first by (modified_at, path), else NULL.
    """
    valid = files.filter(
        has_suffix(F.col("file_name"), suffixes) & (F.col("size_bytes") > 0)
    ).withColumn(
        "_sum", file_identity(F.col("file_name"), F.col("size_bytes"), F.col("etag"), identity)
    )
    known = (
        ledger.filter(F.col("status") == "success")
        .select(
            file_identity(F.col("name"), F.col("size"), F.col("checksum"), identity).alias("_known")
        )
        .distinct()
    )
    first = valid.groupBy("_sum").agg(
        F.min(F.struct("modified_at", "path"))["path"].alias("_first_path")
    )
    flagged = (
        valid.join(known, valid["_sum"] == known["_known"], "left")
        .join(first, "_sum")
        .withColumn(
            "reason",
            F.when(F.col("_known").isNotNull(), F.lit("known_checksum")).when(
                F.col("path") != F.col("_first_path"), F.lit("repeat_in_batch")
            ),
        )
    )
    return flagged.select(
        "path",
        "file_name",
        "etag",
        F.col("reason").isNotNull().alias("is_duplicate"),
        "reason",
    )


def new_files(
    files: DataFrame,
    ledger: DataFrame,
    suffixes: tuple[str, ...] = (".csv",),
) -> DataFrame:
    """Files to load: valid suffix, size > 0, checksum not recorded as loaded, and one file
    per checksum (the smallest path)."""
    valid = files.filter(has_suffix(F.col("file_name"), suffixes) & (F.col("size_bytes") > 0))
    known = known_checksums(ledger)
    fresh = valid.join(known, F.lower(valid["etag"]) == known["_known"], "left_anti")
    return keep_best_per_key(
        fresh.withColumn("_sum", F.lower("etag")), ["path"], ["_sum"], lowest=True
    ).drop("_sum")


def keep_best_per_key(
    df: DataFrame,
    rank: list[str] | None = None,
    key: list[str] = RECORD_KEY,
    lowest: bool = False,
) -> DataFrame:
    """One row per record key: the row with the largest ``rank`` columns, compared in
    order (default most helpful votes, then the greatest text, then the greatest title;
    NULL is lowest).  With ``lowest`` the smallest wins.  NULL key parts group together.

    This is an aggregation (``max``/``min`` of the row as a struct), so each map task keeps
    only its best row per key before the shuffle: a key repeated many times is reduced
    where it is read instead of being sorted in one task.
    """
    rank = rank or ["helpful_vote", "text", "title"]
    # the ranking columns come first, so the row is compared by them; each value is held once
    row = F.struct(*rank, *[c for c in df.columns if c not in rank])
    pick = F.min(row) if lowest else F.max(row)
    return df.groupBy(*key).agg(pick.alias("_best")).select(*[F.col("_best")[c].alias(c) for c in df.columns])


def dedup_records(reviews: DataFrame) -> DataFrame:
    """The review table reduced to one row per record key, keeping the most-voted version."""
    return keep_best_per_key(reviews)


def stored_keys(reviews: DataFrame, key: list[str] = RECORD_KEY) -> DataFrame:
    """Record keys of stored rows; rows with a NULL key part never match and are dropped."""
    return reviews.select(*key).dropna(how="any", subset=key)


def in_partitions_of(
    stored: DataFrame, batch: DataFrame, partition_col: str, read_first: bool = False
) -> DataFrame:
    """Stored rows in the partitions that ``batch`` has rows for, and in the NULL partition.

    A timestamp without a valid date has a NULL year, which no join on equality finds.  With
    ``read_first`` the partitions, which are few, are read from ``batch`` at once: Spark then skips
    the files of all others and joins nothing.  This suits a batch that is stored already.
    """
    partitions = batch.select(partition_col).distinct()
    unlisted = F.col(partition_col).isNull()
    if read_first:
        listed = [row[0] for row in partitions.dropna().collect()]
        return stored.where(F.col(partition_col).isin(listed) | unlisted)
    listed = stored.join(partitions, partition_col, "left_semi")
    return listed.select(*stored.columns).union(stored.where(unlisted))


def insert_new_only(
    batch: DataFrame,
    reviews: DataFrame,
    key: list[str] = RECORD_KEY,
    partition_col: str | None = None,
) -> DataFrame:
    """Batch rows whose key is not yet stored (all repeats within the batch are kept).

    ``partition_col`` names a column derived from the key on both sides (``review_year``
    of a table partitioned by it); adding it to the join keys does not change the result
    but lets Spark prune stored partitions the batch cannot match (dynamic partition
    pruning), so a load reads only the years it touches.
    """
    if partition_col and partition_col in batch.columns and partition_col in reviews.columns:
        # A semi join on the partition column is prunable at runtime; the anti join is not.
        reviews = in_partitions_of(reviews, batch, partition_col)
    return batch.join(stored_keys(reviews, key), key, "left_anti")


def upsert(reviews: DataFrame, batch: DataFrame, key: list[str] = RECORD_KEY) -> DataFrame:
    """Stored rows whose key is not in the batch, plus the batch rows (the batch wins).

    ``batch`` must already hold one row per key.  Stored rows with a NULL key part never
    equal a batch key and are always kept.
    """
    kept = reviews.join(batch.select(*key), key, "left_anti")
    return kept.unionByName(batch.select(*reviews.columns))


def stored_key_counts(reviews: DataFrame, keys: DataFrame, key: list[str] = RECORD_KEY) -> DataFrame:
    """Rows stored per record key, for the keys listed in ``keys`` only.

    The semi join runs before the aggregation, so only matching stored rows are counted.
    """
    return (
        stored_keys(reviews, key)
        .join(keys.select(*key).distinct(), key, "left_semi")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_stored"))
    )


def existing_key_overlap(batch: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per file: batch rows, stored rows sharing one of its keys, and a duplicate flag."""
    file_keys = batch.select("file_name", *RECORD_KEY).distinct()
    counts = stored_key_counts(reviews, file_keys)
    hits = (
        file_keys.join(counts, RECORD_KEY, "inner")
        .groupBy("file_name")
        .agg(F.sum("_stored").alias("stored_hits"))
    )
    rows = batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("batch_rows"))
    out = rows.join(hits, "file_name", "left").withColumn(
        "stored_hits", F.coalesce(F.col("stored_hits"), F.lit(0)).cast("long")
    )
    dup = F.col("stored_hits") > 0
    return out.select(
        "file_name",
        "batch_rows",
        "stored_hits",
        dup.alias("is_duplicate"),
        F.when(dup, F.lit("records already exist")).alias("reason"),
    )


def key_counts_for(
    reviews: DataFrame, keys: DataFrame, partition_col: str | None = None
) -> DataFrame:
    """Stored rows per record key, for the listed keys stored at least once.

    With ``partition_col`` (a column of both sides derived from the key, such as
    ``review_year``), only the stored partitions the keys can fall in are read.
    """
    if partition_col and partition_col in keys.columns and partition_col in reviews.columns:
        reviews = in_partitions_of(reviews, keys, partition_col)
    return stored_key_counts(reviews, keys)


def reconcile(batch: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per file: source rows and keys, keys loaded, missing, and stored more than once."""
    file_keys = batch.select("file_name", *RECORD_KEY).distinct()
    return reconcile_counts(batch, stored_key_counts(reviews, file_keys))


def reconcile_counts(batch: DataFrame, counts: DataFrame) -> DataFrame:
    """``reconcile`` from per-key stored counts (``_stored``) that are already known."""
    file_keys = batch.select("file_name", *RECORD_KEY).distinct()
    per_key = file_keys.join(counts, RECORD_KEY, "left")
    keys = per_key.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("source_keys"),
        F.count_if(F.col("_stored") >= 1).alias("loaded_keys"),
        F.count_if(F.col("_stored") >= 2).alias("duplicated_keys"),
    )
    rows = batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("source_rows"))
    return rows.join(keys, "file_name", "left").select(
        "file_name",
        "source_rows",
        "source_keys",
        "loaded_keys",
        (F.col("source_keys") - F.col("loaded_keys")).alias("missing_keys"),
        "duplicated_keys",
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over views named after the stored tables, used by
# the test-suite.
# ---------------------------------------------------------------------------------------

_STORED_KEYS = """stored AS (
  SELECT asin, "timestamp", user_id, count(*) AS n FROM reviews
  WHERE asin IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
  GROUP BY ALL)"""

VALID_FILES_SQL = """
SELECT path, file_name, size_bytes, timezone('UTC', modified_at) AS modified_at
FROM landing_files
WHERE (suffix(file_name, '.csv') OR suffix(file_name, '.json') OR suffix(file_name, '.jsonl'))
  AND size_bytes > 0
"""

FILE_FINGERPRINTS_SQL = """
SELECT path, file_name AS name, size_bytes AS size, lower(etag) AS checksum,
       timezone('UTC', modified_at) AS modified_at
FROM landing_files
"""

DEDUP_FILES_SQL = """
WITH v AS (
  SELECT * FROM landing_files
  WHERE (suffix(file_name, '.csv') OR suffix(file_name, '.json') OR suffix(file_name, '.jsonl'))
    AND size_bytes > 0),
r AS (
  SELECT v.*, row_number() OVER (PARTITION BY lower(etag) ORDER BY modified_at, path) AS rk,
         lower(etag) IN (SELECT lower(checksum) FROM file_ledger WHERE status = 'success') AS known
  FROM v)
SELECT path, file_name, etag,
       (known OR rk > 1) AS is_duplicate,
       CASE WHEN known THEN 'known_checksum' WHEN rk > 1 THEN 'repeat_in_batch' END AS reason
FROM r
"""

INSERT_NEW_ONLY_SQL = f"""
WITH {LANDED_CLEAN_CTE}, {_STORED_KEYS}
SELECT c.file_name, c.row_no, c.rating, c.title, c.text, c.images, c.asin, c.parent_asin,
       c.user_id, c."timestamp", c.helpful_vote, c.verified_purchase
FROM clean c ANTI JOIN stored s
  ON c.asin = s.asin AND c."timestamp" = s."timestamp" AND c.user_id = s.user_id
"""

EXISTING_KEY_OVERLAP_SQL = f"""
WITH {LANDED_CLEAN_CTE}, {_STORED_KEYS},
fk AS (SELECT DISTINCT file_name, asin, "timestamp", user_id FROM clean),
hits AS (
  SELECT fk.file_name, sum(s.n) AS h FROM fk
  JOIN stored s ON fk.asin = s.asin AND fk."timestamp" = s."timestamp" AND fk.user_id = s.user_id
  GROUP BY fk.file_name),
rows AS (SELECT file_name, count(*) AS n FROM clean GROUP BY file_name)
SELECT rows.file_name, rows.n::BIGINT AS batch_rows, coalesce(h, 0)::BIGINT AS stored_hits,
       coalesce(h, 0) > 0 AS is_duplicate,
       CASE WHEN coalesce(h, 0) > 0 THEN 'records already exist' END AS reason
FROM rows LEFT JOIN hits USING (file_name)
"""

RECONCILE_LOAD_SQL = f"""
WITH {LANDED_CLEAN_CTE}, {_STORED_KEYS},
fk AS (SELECT DISTINCT file_name, asin, "timestamp", user_id FROM clean),
k AS (
  SELECT fk.file_name, count(*) AS source_keys,
         count(*) FILTER (WHERE s.n >= 1) AS loaded_keys,
         count(*) FILTER (WHERE s.n >= 2) AS duplicated_keys
  FROM fk LEFT JOIN stored s
    ON fk.asin = s.asin AND fk."timestamp" = s."timestamp" AND fk.user_id = s.user_id
  GROUP BY fk.file_name),
rows AS (SELECT file_name, count(*) AS n FROM clean GROUP BY file_name)
SELECT rows.file_name, rows.n::BIGINT AS source_rows, source_keys::BIGINT AS source_keys,
       loaded_keys::BIGINT AS loaded_keys, (source_keys - loaded_keys)::BIGINT AS missing_keys,
       duplicated_keys::BIGINT AS duplicated_keys
FROM rows LEFT JOIN k USING (file_name)
"""

SOURCE_PROFILE_SQL = """
WITH n AS (
  SELECT path, size_bytes,
         list_transform(string_split(first_line, ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS names
  FROM landing_files WHERE suffix(file_name, '.csv') AND first_line IS NOT NULL)
SELECT path, size_bytes, CAST(len(names) AS INTEGER) AS column_count, names AS column_names,
       list_sort(list_distinct(names)) = list_sort(['rating', 'title', 'text', 'images', 'asin',
         'parent_asin', 'user_id', 'timestamp', 'helpful_vote', 'verified_purchase'])
         AS matches_table
FROM n
"""
