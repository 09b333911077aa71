"""Learn sentiment from rated reviews and score every review text."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import is_blank
from reviewlake.operators.trends import terms
from reviewlake.session import scratch_dir

# Hashed word features; memory on the driver grows with this, not with the reviews.
FEATURES = 1 << 16


def sentiment_model(reviews: DataFrame) -> DataFrame:
    """The learned probability that each review with a text is positive.

    Reviews rated 4 to 5 teach "positive" and those rated 1 to 2 "negative"; only the words of title
    and text are looked at.  With one kind of teaching review only, every review gets that kind; with
    none, 0.5.
    """
    words = F.concat(terms(F.coalesce("title", F.lit(""))), terms(F.col("text")))
    kept = reviews.where(~is_blank("text")).select(
        "asin", "user_id", "timestamp", "rating", words.alias("words"),
        F.when(F.col("rating").between(4, 5), 1.0).when(F.col("rating").between(1, 2), 0.0).alias("label"),
    )
    features = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True).transform(kept)
    taught = features.where("label IS NOT NULL")
    kinds = [r.label for r in taught.select("label").distinct().collect()]
    columns = ["asin", "user_id", "timestamp", "rating"]
    if len(kinds) < 2:
        probability = F.lit(kinds[0] if kinds else 0.5)
        return kept.select(*columns, probability.alias("positive_probability"))
    # A fitted model refers to its session, which cannot be sent to executors once any job in it has
    # used an Observation.  A stored one does not.
    path = scratch_dir(reviews.sparkSession, "sentiment-model")
    LogisticRegression(maxIter=50, regParam=0.01).fit(taught).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(features).select(
        *columns, vector_to_array("probability")[1].alias("positive_probability")
    )
