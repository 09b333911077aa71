"""Personal data in texts: strict patterns, and looser spans judged by weak supervision.

Strict patterns find e-mail and network addresses, card and telephone numbers.  Looser patterns
propose further spans.  On each of those a few labelers vote: its format, a list of known prefixes
and domains, its check digits or ranges, and the words before it.  Expectation-maximisation
estimates from all votes, without labelled data, how reliable each labeler is and how likely each
pattern of votes is personal data.  These likelihoods train a naive Bayes classifier over the
spans' features, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents, stored

KINDS = ("email", "ip", "card", "phone")
#: Each pattern starts where the one before ended or where no longer match can begin, which finds
#: the same matches as without that condition, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this has no match of the kind.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
LOOSE = {
    "email": r"[\p{L}0-9._%+-]++ ?(?:\(at\)|\[at\]|@) ?[\p{L}0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[\p{L}0-9-]++)++",
    "number": r"(?<![\p{L}0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?![ .-]?[0-9])(?!\p{L})",
}
CONTEXT = 24
CONTEXT_WORDS = (
    r"(?i)\b(?:e-?mail|mail|contact|kontakt|contacto|courriel|correo|phone|tel|telefon|t[ée]l[ée]phone"
    r"|tel[ée]fono|mobile|handy|m[óo]vil|call|fax|card|karte|carte|tarjeta|visa|mastercard|iban)\b[^\n]{0,12}$"
)
AGAINST_WORDS = r"(?i)\b(?:order|invoice|version|isbn|issn|doi|page|number|no|nr|id)\b[^\n]{0,6}$"
KNOWN_DOMAINS = r"(?i)(?:\.|\(dot\)|\[dot\]) ?(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|it|nl|ch|at|io)$"
KNOWN_PREFIXES = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5)|\+|\(?0[1-9]|\([2-9])"
LABELERS = ("format", "gazetteer", "check", "context")
ITERATIONS = 50
DECISION = 0.5


def _spans(text: Column, pattern: str) -> Column:
    """Matches as ``struct(start, end, value)``, in code points, end exclusive."""
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    both = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches,
                      lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("value")))
    placed = F.aggregate(
        both,
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.array_append(a["spans"], F.struct(
                (a["at"] + x["gap"]).alias("start"),
                (a["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                x["value"].alias("value"),
            )).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
        F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)),
    )
    return total % 10 == 0


def _octets_fit(value: Column) -> Column:
    return ~F.exists(F.split(value, r"\."), lambda p: ~p.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return _octets_fit(value)
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """Spans of one kind that the strict pattern finds and its check confirms."""
    return F.filter(_spans(text, STRICT[kind]), lambda s: _holds(kind, s["value"]))


def _votes(spans: DataFrame) -> DataFrame:
    """Add a vote of each labeler: 1 for personal data, 0 against, NULL for no opinion."""
    value, before = F.col("value"), F.col("before")
    is_email = F.col("kind") == "email"
    n = F.length(_digits(value))
    plain = value.rlike(r"^[0-9]+$")
    grouped = value.rlike(r"^[+(]?[0-9]{1,4}[) .-]{1,2}[0-9]") & ~value.rlike(r"^[0-9]+[.][0-9]+$")
    return spans.withColumns({
        "format": F.when(is_email | (n >= 16) | grouped, 1).when(plain, 0).cast("int"),
        "gazetteer": F.when(
            F.when(is_email, value.rlike(KNOWN_DOMAINS)).otherwise(value.rlike(KNOWN_PREFIXES)), 1
        ).cast("int"),
        # a mistyped card number fails, so a failure says nothing
        "check": F.when(F.col("kind") == "card", F.when(_passes_luhn(value), 1))
        .when(F.col("kind") == "phone", n.between(9, 13).cast("int")).cast("int"),
        "context": F.when(before.rlike(CONTEXT_WORDS), 1).when(before.rlike(AGAINST_WORDS), 0).cast("int"),
    })


def reliabilities(patterns: list[tuple[tuple[int | None, ...], int]]) -> dict[tuple, float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    ``patterns`` has each pattern of votes with its number of spans: 81 at most, however large the
    corpus.  Labelers count as independent given the truth and start as right in 7 of 10 cases.
    """
    prior, right = 0.5, [[0.7, 0.7] for _ in LABELERS]  # of spans without and with personal data
    posterior: dict[tuple, float] = {}
    for _ in range(ITERATIONS):
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for (no, yes), vote in zip(right, votes):
                if vote is not None:
                    odds += math.log(yes / (1 - no)) if vote else math.log((1 - yes) / no)
            posterior[votes] = 1 / (1 + math.exp(-odds))
        total = sum(n for _, n in patterns)
        prior = (1 + sum(n * posterior[v] for v, n in patterns)) / (2 + total)
        for k in range(len(LABELERS)):
            for truth in (0, 1):
                weight = [(v[k], n * (posterior[v] if truth else 1 - posterior[v]))
                          for v, n in patterns if v[k] is not None]
                # seven right votes of ten come before the data
                right[k][truth] = (7 + sum(w for v, w in weight if v == truth)) / (
                    10 + sum(w for _, w in weight))
    return posterior


def _features(spans: DataFrame) -> DataFrame:
    value = F.col("value")
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]+", "9")
    return spans.withColumn("features", F.array(
        F.concat(F.lit("shape "), F.col("kind"), F.lit(" "), F.substring(shape, 1, 12)),
        F.concat(F.lit("digits "), F.col("kind"), F.lit(" "), F.length(_digits(value))),
        F.concat_ws(" ", F.lit("votes"), *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in LABELERS]),
    ))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data for each row of ``documents`` (``doc_id, text``).

    Columns: ``doc_id``; ``strict`` and ``added``, arrays of ``struct(kind, start, end)``.  Added
    spans do not overlap strict ones.  NULL texts have none.  Rows with one ``doc_id`` must agree in
    their text, or each gets the spans added for all of them.
    """
    text = F.col("text")
    found = documents.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    strict = []
    for order, kind in enumerate(KINDS):
        needed = text.contains(NEEDED[kind]) if NEEDED[kind] else text.rlike("[0-9]")
        spans = F.transform(strict_spans(text, kind), lambda s: F.struct(
            F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["start"], s["end"]))
        none = F.array().cast("array<struct<order:int,kind:string,start:int,end:int>>")
        strict.append(F.when(needed, spans).otherwise(none))
    found = found.withColumn("strict", F.concat(*strict))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    loose = F.concat(
        F.when(text.rlike(r"@|\(at\)|\[at\]"), _spans(text, LOOSE["email"])).otherwise(none),
        F.when(text.rlike("[0-9]"), _spans(text, LOOSE["number"])).otherwise(none),
    )
    found = found.withColumn("loose", loose)
    apart = F.filter("loose", lambda s: ~F.exists(
        "strict", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    near = F.transform(apart, lambda s: F.struct(
        s["start"], s["end"], s["value"],
        F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1,
                    F.least(s["start"], F.lit(CONTEXT))).alias("before")))
    # strict spans and candidates are few against the texts: they are found once
    found = stored(found.select("doc_id", "strict", near.alias("near")), "personal-data-spans")

    candidates = found.select("doc_id", F.explode("near").alias("s")).select("doc_id", "s.*")
    n = F.length(_digits(F.col("value")))
    kind = F.when(F.col("value").rlike("@|at[)\\]]"), "email").when(n >= 16, "card").otherwise("phone")
    candidates = _features(_votes(candidates.withColumn("kind", kind)))
    patterns = [
        (tuple(r[c] for c in LABELERS), r["n"])
        for r in candidates.groupBy(*LABELERS).agg(F.count("*").alias("n")).collect()
    ]
    if not patterns:
        none = F.array().cast("array<struct<order:int,kind:string,start:int,end:int>>")
        return found.select("doc_id", "strict", none.alias("added"))
    likely = documents.sparkSession.createDataFrame(
        [(*votes, p) for votes, p in reliabilities(patterns).items()],
        ", ".join(f"{c}_vote int" for c in LABELERS) + ", likely double",
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_vote")) for c in LABELERS]
    candidates = candidates.join(F.broadcast(likely), same)

    # Naive Bayes: each feature's log odds under the estimated labels, with one count each
    totals = candidates.agg(F.sum("likely").alias("yes"), F.sum(1 - F.col("likely")).alias("no")).first()
    odds = (
        candidates.select(F.explode("features").alias("feature"), "likely").groupBy("feature")
        .agg(F.log((F.sum("likely") + 1) / (totals["yes"] + 2)
                   / ((F.sum(1 - F.col("likely")) + 1) / (totals["no"] + 2))).alias("odds"))
    )
    prior = math.log((totals["yes"] + 1) / (totals["no"] + 1))
    place = ["doc_id", "kind", "start", "end"]
    chosen = (
        candidates.select(*place, F.explode("features").alias("feature")).distinct()
        .join(odds, "feature").groupBy(*place).agg(F.sum("odds").alias("odds"))
        .where(F.col("odds") + prior > math.log(DECISION / (1 - DECISION)))
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = chosen.groupBy("doc_id").agg(
        F.collect_list(F.struct(order.alias("order"), "kind", "start", "end")).alias("added"))
    return found.select("doc_id", "strict").join(added, "doc_id", "left").select(
        "doc_id", "strict", F.coalesce("added", F.array().cast(added.schema["added"].dataType)).alias("added"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, tables_dir))
    counts = [F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(F.col("strict")), 256).alias("base_sha256"),
        _joined(F.concat("strict", "added")).alias("spans"), F.size("added").alias("n_added"),
    )
