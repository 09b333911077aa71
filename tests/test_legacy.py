"""The legacy converter compared with a line-by-line Python version of the same rules."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from reviewlake import jobs
from tests.conftest import tables_dir

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"\s*[+-]?[0-9]+\s*")


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def _empty(v) -> bool:
    return v is None or v == "" or v == [] or v == {} or v is False or (_is_number(v) and v == 0)


def convert(line: str):
    """One output tuple for an object line, None for blank or malformed lines."""
    if line.strip() == "":
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    overall = obj.get("overall")
    if _is_number(overall):
        overall = float(overall)
    elif isinstance(overall, str) and NUMBER.fullmatch(overall.strip(" ")):
        overall = float(overall.strip(" "))
    else:
        overall = 0.0
    t = obj.get("unixReviewTime")
    if isinstance(t, int) and not isinstance(t, bool):
        unix = t
    elif isinstance(t, float):
        unix = int(t) if math.isfinite(t) else 0
    elif isinstance(t, str) and INTEGER.fullmatch(t):
        unix = int(t)
    else:
        unix = 0
    verified = obj.get("verified", "")
    verified = (("none" if verified is None else _text(verified)).lower()) in ("true", "1", "yes")

    def spaced(k):
        return " ".join(_text(obj.get(k)).split())

    return (
        overall,
        verified,
        _text(obj.get("reviewTime")),
        _text(obj.get("reviewerID")),
        _text(obj.get("asin")),
        "" if _empty(obj.get("style")) else _text(obj.get("style")),
        spaced("reviewerName"),
        spaced("reviewText"),
        spaced("summary"),
        unix,
        "" if _empty(obj.get("images")) else _text(obj.get("images")),
        "" if _empty(obj.get("vote")) else _text(obj.get("vote")),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_converter_matches_line_by_line_version(spark, folder):
    d = tables_dir(folder)
    rows = pq.read_table(os.path.join(d, "review_lines.parquet")).to_pylist()
    expected = {}
    for r in rows:
        out = convert(r["line"])
        if out is not None:
            expected[(r["file_name"], r["line_no"])] = out
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.convert_jsonl_to_csv(spark, d).collect()}
    assert set(got) == set(expected)
    diffs = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not diffs, diffs[:3]
