"""Days on which a product's reviews depart from the product's own recent past, as they arrive.

One stream counts reviews per product and day of arrival, which Spark adds up before the shuffle,
and stores each day once it is over.  A second one follows these days.  So the state of a product
gets one row a day, however many reviews it has.  It holds the days of the last week, and is removed
when the product had no reviews for that long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewlake.streaming.messages import IDENTITY, apply_trigger, clean_messages, parse_messages, run_or_return

PAST_DAYS = 7
#: A day has many reviews if it has this many, and this many times the usual number.
LEAST_REVIEWS, TIMES_USUAL = 5, 2.0
#: A mean rating needs this many ratings, on the day and before, and is unusual at this distance.
LEAST_RATINGS, STARS_APART = 3, 1.0

DAY_MS = 86_400_000
#: Number of the UTC day of a window, from 1970.
DAY = "CAST(floor(unix_seconds(window.start) / 86400) AS INT)"
FIGURES = ("reviews", "ratings", "stars")
STATE_SCHEMA = "days array<int>, reviews array<long>, ratings array<long>, stars array<double>"
PAST_SCHEMA = (
    "asin string, day int, reviews long, ratings long, stars double, "
    "past_days int, past_reviews long, past_ratings long, past_stars double"
)


def recent_past(past_days: int) -> Callable:
    """A function that adds to each day of a product what its reviews were in the days before.

    Days without such a past are remembered, but not returned.  Most products have few reviews, so
    the time goes into passing columns for each product: a day's number and ``FIGURES`` come as one.
    """

    def add(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = dict(zip(state.get[0], zip(*state.get[1:]))) if state.exists else {}
        new = [row.tolist() for frame in rows for row in frame["figures"]]
        judged = []
        for day, reviews, ratings, stars in sorted(new, key=itemgetter(0)):
            day, figures = int(day), (int(reviews), int(ratings), stars)
            known = {d: past for d, past in known.items() if d >= day - past_days}
            if known:
                past = [sum(column) for column in zip(*known.values())]
                judged.append((*key, day, *figures, day - min(known), *past))
            known[day] = figures
        state.update((list(known), *map(list, zip(*known.values()))))
        # a day reaches this function only after it is over
        unused = (max(known) + past_days + 2) * DAY_MS
        state.setTimeoutTimestamp(max(unused, state.getCurrentWatermarkMs() + 1))
        if judged:
            yield pd.DataFrame(judged, columns=[c.split()[0] for c in PAST_SCHEMA.split(", ")])

    return add


def product_days(reviews: DataFrame) -> DataFrame:
    """Reviews, ratings from 1 to 5 and their sum for each product and UTC day of arrival.

    Reviews without a product or a time of arrival are left out.
    """
    rating = F.when(F.col("rating").between(1.0, 5.0), F.col("rating"))
    return (
        reviews.where("asin <> ''").groupBy("asin", F.window("msg_time", "1 day"))
        .agg(F.count("*").alias("reviews"), F.count(rating).alias("ratings"),
             F.coalesce(F.sum(rating), F.lit(0.0)).alias("stars"))
    )


def unusual_days(days: DataFrame) -> DataFrame:
    """Product days with many more reviews than usual, or with another mean rating.

    ``days`` has the columns of ``PAST_SCHEMA``.  A product's first day has no past to depart from.
    """
    mean, past_mean = F.try_divide("stars", "ratings"), F.try_divide("past_stars", "past_ratings")
    usual = F.try_divide("past_reviews", "past_days")
    rated = F.least("ratings", "past_ratings") >= LEAST_RATINGS
    many = (F.col("reviews") >= LEAST_REVIEWS) & (F.col("reviews") >= TIMES_USUAL * usual)
    reason = F.concat_ws(
        ",",
        F.when(many, "many_reviews"),
        F.when(rated & (mean - past_mean >= STARS_APART), "better_ratings"),
        F.when(rated & (past_mean - mean >= STARS_APART), "worse_ratings"),
    )
    return days.select(
        "asin", F.date_from_unix_date("day").alias("day"), "reviews", usual.alias("usual_reviews"),
        mean.alias("avg_rating"), past_mean.alias("usual_rating"), reason.alias("reason"),
    ).where("reason <> ''")


def watch_products(
    messages: DataFrame,
    days_location: str,
    alerts_location: str,
    checkpoint: str,
    past_days: int = PAST_DAYS,
    delay: str = "1 hour",
    available_now: bool = True,
    processing_time: str | None = None,
) -> list:
    """Append the figures of each product's days, once they are over by ``delay``, and its unusual days.

    Messages that come later than that are left out, and redelivered ones count once.  A run on the
    same checkpoint goes on with the state that the last one left.  Returns the two queries; with a
    processing-time trigger they are still running.
    """
    finite = available_now and not processing_time

    def start(frame: DataFrame, location: str, name: str) -> list:
        writer = frame.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{checkpoint}/{name}"
        )
        return run_or_return([apply_trigger(writer, available_now, processing_time).start(location)], finite)

    arrived = messages.withWatermark("msg_time", delay).dropDuplicatesWithinWatermark(IDENTITY)
    days = product_days(clean_messages(parse_messages(arrived)))
    counted = start(days, days_location, "days")

    finished = messages.sparkSession.readStream.schema(days.schema).parquet(days_location)
    with_past = (
        # later files have later days only
        finished.select("asin", F.array(*[c.cast("double") for c in (F.expr(DAY), *map(F.col, FIGURES))])
                        .alias("figures"), F.col("window.end").alias("closed"))
        .withWatermark("closed", "0 seconds").groupBy("asin")
        .applyInPandasWithState(
            recent_past(past_days), PAST_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    return counted + start(unusual_days(with_past), alerts_location, "alerts")
