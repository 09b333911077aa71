"""Column expressions over arrays: words of texts and hashes of word windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array for NULL."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def paired(hashes: Column, other: Column, shift: int) -> Column:
    """Hashes of each element with the element of ``other`` that lies ``shift`` places later.

    The last ``shift`` elements have no partner and are left out.
    """
    n = F.greatest(F.size(hashes) - shift, F.lit(0))
    return F.zip_with(
        F.slice(hashes, F.lit(1), n), F.slice(other, F.lit(shift + 1), n),
        lambda a, b: F.xxhash64(a, b),
    )
