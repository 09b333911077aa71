"""Number-text parsing checked against Python on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlake.functions import is_number_text, parse_number, truthy_flag
from reviewlake.operators.cleaning import integer_or_zero

PATTERN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

pieces = st.sampled_from(
    ["", " ", "  ", "+", "-", "0", "1", "12", "4.5", ".5", "5.", "e3", "E-2", "1,234", "NaN",
     "1d", "bad", "\t", "007", "9" * 20, "inf"]
)
texts = st.lists(pieces, min_size=0, max_size=4).map("".join)


def python_number(t: str | None):
    if t is None:
        return None
    s = t.strip(" ")
    return float(s) if PATTERN.fullmatch(s) else None


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=30))
def test_number_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        "t",
        is_number_text("t").alias("ok"),
        parse_number("t").alias("v"),
        integer_or_zero(df["t"]).alias("i"),
        truthy_flag("t").alias("f"),
    ).collect()
    for r in rows:
        expected = python_number(r.t)
        assert r.ok == (expected is not None)
        assert r.v == expected
        s = (r.t or "").strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", s) and abs(int(s)) < 2**63:
            assert r.i == int(s)
        elif expected is not None and abs(expected) < 2**63:
            assert r.i == int(expected)
        assert r.f == (1 if (r.t or "").strip(" ").lower() in {"true", "t", "yes", "y", "1"} else 0)
