"""Small frames of documents for the corpus operators."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a frame from ``{doc_id: text}`` or ``[(doc_id, text, source)]``.

    It also has columns whose names the operators use for their own.
    """

    def build(rows):
        rows = [(i, t, "s") for i, t in rows.items()] if isinstance(rows, dict) else rows
        frame = spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], SCHEMA)
        clashing = ["words", "content", "n", "key", "score", "size", "copies", "windows", "label", "spans"]
        return frame.selectExpr("*", *[f"'own' AS {name}" for name in clashing])

    return build
