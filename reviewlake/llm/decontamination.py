"""Benchmark items found in documents, also with other numbers, names or units.

Texts become templates: numbers, capitalised names and units of measure turn into typed
placeholders.  Windows of five template words are joined by hash.  A document holds an item when it
has three quarters of the item's windows and, over these, the values behind the placeholders map
one to one from the item's to the document's.  An item of hardly more than placeholders, such as a
list of numbers, fits any other list: it must be found word for word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.arrays import paired, words
from reviewlake.llm.storage import read_documents, sent_if_small, stored

WINDOW = 5
LEAST_SHARE = 0.75
LEAST_CONSISTENCY = 0.75
#: Item windows that are sent to every executor at most; beyond it the join shuffles.
BROADCAST_WINDOWS = 1_000_000
UNITS = (
    "mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?"
    "|inch(?:es)?|feet|foot|ft|yards?|miles?|pounds?|lbs?|ounces?|oz|gallons?|liters?|litres?"
    "|met(?:er|re)s?|kilomet(?:er|re)s?|grams?|kilograms?|dollars?|euros?|cents?|percent|degrees?"
)


#: Words that stood behind a placeholder: numbers and capitalised names.
VALUE = r"[0-9]|^\p{Lu}\p{Ll}++[.,;:!?)]*$"


def template(text: F.Column) -> F.Column:
    """The text with typed placeholders, in lower case; every word stays one word."""
    text = F.regexp_replace(text, r"(?<!\S)[-+$€£]?[0-9]++(?:[.,:/][0-9]++)*+%?(?=[\s.,;:!?)]|$)", "\u0001n")
    text = F.regexp_replace(text, rf"(?<=\u0001n\s)(?:{UNITS})(?=[\s.,;:!?)]|$)", "\u0001u")
    text = F.regexp_replace(text, r"(?<!\S)\p{Lu}\p{Ll}++(?=[\s.,;:!?)]|$)", "\u0001p")
    return F.lower(text)


def _with_windows(frame: DataFrame, *kept: str) -> DataFrame:
    """Add ``windows``, the hashes of five successive template words; a shorter text has one."""
    frame = frame.select(*kept, words(template(F.col("text"))).alias("form"))
    frame = frame.select(
        *kept,
        F.transform("form", lambda w: F.xxhash64(w)).alias("h1"),
        F.when(F.size("form").between(1, WINDOW - 1), F.array(F.xxhash64(F.col("form")))).alias("short"),
    )
    frame = frame.withColumn("h2", paired(F.col("h1"), F.col("h1"), 1))
    frame = frame.withColumn("h4", paired(F.col("h2"), F.col("h2"), 2))
    return frame.select(
        *kept, F.coalesce("short", paired(F.col("h4"), F.col("h1"), WINDOW - 1)).alias("windows")
    )


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, share, consistency`` for each document that holds an item.

    ``documents`` has ``doc_id, text``, ``items`` has ``item_id, text``.  Texts that are NULL or
    without words match nothing.  An item of fewer than five words is found only as a whole text.
    Repeated rows with one id give one result.
    """
    wanted = _with_windows(items.where("item_id IS NOT NULL"), "item_id").select(
        "item_id", F.explode_outer(F.array_distinct("windows")).alias("window")
    )
    wanted = stored(wanted.distinct(), "item-windows")
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted, sizes = F.broadcast(wanted), F.broadcast(sizes)
    found = (
        _with_windows(documents, "doc_id")
        .select("doc_id", F.explode_outer(F.array_distinct("windows")).alias("window"))
        .join(wanted, "window")
        .groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("n_found"))
        .join(sizes, "item_id")
        .where(F.col("n_found") >= LEAST_SHARE * F.col("n_windows"))
    )
    found = stored(
        found.select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("share")),
        "item-candidates",
    )
    return found.join(_consistency(documents, items, found, wanted), ["doc_id", "item_id"], "left").select(
        "doc_id", "item_id", "share", F.coalesce("consistency", F.lit(1.0)).alias("consistency")
    ).where(F.col("consistency") >= LEAST_CONSISTENCY)


def _slots(frame: DataFrame, key: str, side: str) -> DataFrame:
    """Each window of the texts with its hash and the placeholders' values in it."""
    frame = frame.select(key, "text", words(F.col("text")).alias("raw"))
    frame = _with_windows(frame, key, "raw")
    return frame.select(key, "raw", F.posexplode_outer("windows").alias("at", "window")).select(
        key, "window", F.col("at").alias(f"{side}_at"),
        F.array(*[F.get("raw", F.col("at") + k) for k in range(WINDOW)]).alias(side),
    )


def _consistency(
    documents: DataFrame, items: DataFrame, found: DataFrame, wanted: DataFrame
) -> DataFrame:
    """For each candidate pair, how far the item's values and the document's stand for each other.

    A value that meets several others counts with the most frequent; of the item's values and the
    document's, the less consistent side counts.  A pair with three quarters of these windows alike
    word for word is consistent; other pairs are not if the item has fewer than five literal words.
    """
    ids = sent_if_small(stored(found.select("doc_id").distinct(), "item-documents"))
    in_items = _slots(items, "item_id", "own")
    in_documents = _slots(documents.join(ids, "doc_id", "left_semi"), "doc_id", "theirs").join(
        wanted, "window", "left_semi"
    )
    same = F.col("own") == F.col("theirs")
    # windows at one distance from the item's lie together in the document
    placed = (
        found.select("doc_id", "item_id").join(in_items, "item_id")
        .join(in_documents, ["doc_id", "window"])
        .groupBy("doc_id", "item_id", (F.col("theirs_at") - F.col("own_at")).alias("shift"))
        .agg(F.collect_set(F.struct("own_at", "own", "theirs", same.alias("same"))).alias("places"))
    )
    # one place for each window of the item: among the most others, then among the most literal ones
    met = (
        placed.select(
            "doc_id", "item_id", F.size("places").alias("n"),
            F.size(F.filter("places", lambda p: p["same"])).alias("n_same"),
            (-F.col("shift")).alias("early"), F.explode("places").alias("place"),
        )
        .groupBy("doc_id", "item_id", F.col("place.own_at").alias("own_at"))
        .agg(
            F.max(F.struct("n", "n_same", "early", "place")).alias("best"),
            F.max("place.same").cast("int").alias("literal"),
        )
        .select("doc_id", "item_id", "best.place.own", "best.place.theirs", "literal")
    )
    literal = met.groupBy("doc_id", "item_id").agg(F.avg("literal").alias("literal"))
    form = words(template(F.col("text")))
    n_plain = F.size(F.filter(form, lambda w: ~w.startswith("\u0001")))
    plain = items.groupBy("item_id").agg(F.max(n_plain >= WINDOW).alias("has_plain"))
    pairs = met.select(
        "doc_id", "item_id", F.explode(F.arrays_zip("own", "theirs")).alias("pair")
    ).where(F.col("pair.own").rlike(VALUE) | (F.lower("pair.own") != F.lower("pair.theirs")))
    pairs = pairs.groupBy("doc_id", "item_id", "pair").agg(F.count("*").alias("n"))
    sides = pairs.select(
        "doc_id", "item_id", "n",
        F.explode(F.array(
            F.struct(F.lit("own").alias("side"), F.col("pair.own").alias("value")),
            F.struct(F.lit("theirs").alias("side"), F.col("pair.theirs").alias("value")),
        )).alias("of"),
    )
    mapped = (
        sides.groupBy("doc_id", "item_id", "of").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
        .groupBy("doc_id", "item_id", "of.side").agg((F.sum("most") / F.sum("n")).alias("consistency"))
        .groupBy("doc_id", "item_id").agg(F.min("consistency").alias("consistency"))
    )
    return (
        literal.join(mapped, ["doc_id", "item_id"], "left").join(plain, "item_id")
        .select(
            "doc_id", "item_id",
            F.when(F.col("literal") >= LEAST_SHARE, 1.0).when(~F.col("has_plain"), 0.0)
            .otherwise(F.coalesce("consistency", F.lit(1.0))).alias("consistency"),
        )
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that the stored documents hold."""
    return contaminated(
        read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark")
    )
