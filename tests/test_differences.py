"""Changed keys against plain Python.  Small rows are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from reviewlake import jobs
from reviewlake.operators import differences
from reviewlake.schema import RECORD_KEY, REVIEW_COLUMNS
from reviewlake.sources.tables import read_table
from tests.conftest import tables_dir


def plain_changes(before, after):
    keys = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate((before, after)):
        for r in rows:
            keys[tuple(r[c] for c in RECORD_KEY)][side][tuple(r[c] for c in REVIEW_COLUMNS)] += 1
    return {
        key: ("changed" if a and b else "removed" if a else "added", a.total(), b.total())
        for key, (a, b) in keys.items() if a != b
    }


def found_changes(frame):
    rows = frame.collect()
    found = {tuple(r[c] for c in RECORD_KEY): (r["change"], r["rows_before"], r["rows_after"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_what_a_load_changed(spark):
    folder = tables_dir("sf0.01")
    before, after = read_table(spark, folder, "reviews"), jobs.ingest_idempotent(spark, folder)
    expected = plain_changes(before.collect(), after.collect())
    assert found_changes(differences.changed_keys(before, after)) == expected != {}
    assert found_changes(jobs.load_changes(spark, folder)) == expected


def test_repeats_nulls_and_few_ranges(spark):
    reviews = read_table(spark, tables_dir("odd"), "reviews").select(*REVIEW_COLUMNS)
    rows = [r.asDict() for r in reviews.collect()]
    dice = random.Random(5)
    after = [dict(r) for r in rows]
    after[0]["text"], after[0]["title"] = after[0]["title"], after[0]["text"]
    after[1]["user_id"] = None
    after[2]["title"] = None if after[2]["title"] == "" else ""
    after[3]["timestamp"] = None
    after += [after[4], after[4]]
    del after[5]
    dice.shuffle(after)
    changed = spark.createDataFrame([[r[c] for c in REVIEW_COLUMNS] for r in after], reviews.schema)
    assert found_changes(differences.changed_keys(reviews, changed)) == plain_changes(rows, after)
    ranges = differences.differing_ranges(*map(differences.range_digests, (reviews, changed)))
    assert 1 < ranges.count() <= 8
    assert differences.changed_keys(reviews, reviews).count() == 0
    assert differences.changed_keys(reviews.limit(0), reviews.limit(0)).count() == 0
