"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics.  Every class of the labelled documents has
a Gaussian with its own mean and a covariance that is shrunk towards the pooled one and towards
a multiple of the identity.  A document's score is the posterior of class 1, from the difference
of the two log densities; the Cholesky factors are computed once and sent with the function.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents, sent_if_small

#: A document is accepted from this score on.
ACCEPTED = 0.3
TOWARDS_POOLED = 0.3
TOWARDS_IDENTITY = 0.01

_BYTES = np.arange(256)


def _among(characters: str) -> np.ndarray:
    return np.isin(_BYTES, np.frombuffer(characters.encode(), dtype=np.uint8))


_CLASSES = np.array([
    _among(" \t\n\r\x0b\x0c"),
    _among(string.ascii_uppercase),
    _among(string.digits),
    _among(".,;:?'\"-()"),
    _among("!"),
    _among("#*$%&<>@^~=+_/\\{}[]`"),
    _among("|"),
    (_BYTES >= 0xC0),  # first bytes of characters beyond ASCII
], dtype=float)
N_FEATURES = 12
#: Shares of these classes in ordinary prose.  They count as so many characters or words of each
#: text, so a text of a few words does not get extreme statistics.
_PROSE = np.array([0.165, 0.02, 0.002, 0.03, 0.0002, 0.0002, 0.0002, 0.02])
_PROSE_CHARACTERS, _PROSE_WORDS, _PROSE_WORD_BYTES = 60.0, 12.0, 5.2


def features(text: str | None) -> np.ndarray:
    """Transformed statistics of a text; NULL counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    characters = len(data) - counts[0x80:0xC0].sum()
    words = data.split()
    n = len(words) + _PROSE_WORDS
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares = (_CLASSES @ counts + _PROSE_CHARACTERS * _PROSE) / (characters + _PROSE_CHARACTERS)
    return np.concatenate([
        np.sqrt(shares),
        [
            np.log((sum(map(len, words)) + _PROSE_WORD_BYTES * _PROSE_WORDS) / n),
            # distinct words, against what a text of this length has in general
            np.log((len(set(words)) + _PROSE_WORDS) / n) + 0.12 * np.log(n),
            np.sqrt((len(lines) - len(set(lines)) + 0.02) / (len(lines) + 2)),
            np.sqrt((sum(a == b for a, b in zip(words, words[1:])) + 0.02) / n),
        ],
    ])


@dataclass
class Discriminant:
    """Two Gaussians: per class the mean, the inverse Cholesky factor and the log constant."""

    means: list[np.ndarray]
    whitenings: list[np.ndarray]
    constants: list[float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row of features."""
        density = [
            c - 0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1)
            for m, w, c in zip(self.means, self.whitenings, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit to ``labelled`` (``text, label`` with labels 0 and 1; other labels are ignored).

    Every partition gives its sums of the vectors and of their products, so what reaches the
    driver is three arrays per class, whatever the number of documents.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + N_FEATURES + N_FEATURES**2))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                x = features(text)
                total[int(label)] += np.concatenate([[1.0], x, np.outer(x, x).ravel()])
        yield pd.DataFrame([(k, i, v) for k in (0, 1) for i, v in enumerate(total[k])],
                           columns=["label", "at", "value"])

    rows = (
        labelled.where(F.col("label").isin(0, 1)).select("text", "label")
        .mapInPandas(sums, "label int, at int, value double")
        .groupBy("label", "at").agg(F.sum("value").alias("value")).collect()
    )
    total = np.zeros((2, 1 + N_FEATURES + N_FEATURES**2))
    for label, at, value in rows:
        total[label, at] = value
    counts = total[:, 0]
    if counts.min() < 1:
        raise ValueError("both classes need labelled documents")
    means = total[:, 1 : 1 + N_FEATURES] / counts[:, None]
    scatter = total[:, 1 + N_FEATURES :].reshape(2, N_FEATURES, N_FEATURES)
    scatter = scatter - counts[:, None, None] * np.einsum("ki,kj->kij", means, means)
    pooled = scatter.sum(axis=0) / counts.sum()
    whitenings, constants = [], []
    for k in (0, 1):
        own = (1 - TOWARDS_POOLED) * scatter[k] / counts[k] + TOWARDS_POOLED * pooled
        level = max(np.trace(own) / N_FEATURES, 1e-6)
        own = (1 - TOWARDS_IDENTITY) * own + TOWARDS_IDENTITY * level * np.eye(N_FEATURES)
        factor = np.linalg.cholesky(own)
        whitenings.append(np.linalg.inv(factor))
        constants.append(float(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum()))
    return Discriminant(list(means), whitenings, constants)


def score(model: Discriminant, text: Column) -> Column:
    """A text's score, 0 to 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def posterior(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype=float)
        return pd.Series(model.scores(np.stack([features(t) for t in texts])))

    return posterior(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_to_labels(documents: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit to the labelled documents outside the held-out fifth."""
    known = labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit(documents.select("doc_id", "text").join(sent_if_small(known), "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the fifth of the ids that is held out of fitting."""
    documents = read_documents(spark, tables_dir)
    model = fit_to_labels(documents, read_documents(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
