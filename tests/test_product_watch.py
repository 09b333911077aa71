"""The stream of unusual product days against a batch calculation.  Small rows are made up for the test."""

from __future__ import annotations

import datetime
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlake.streaming import product_watch as watch
from tests.conftest import tables_dir

START = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def rounded(frame):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in frame.collect())


def test_only_days_with_a_past_are_returned():
    class State:
        hasTimedOut = exists = False

        def update(self, value):
            self.exists, self.get = True, value

        def setTimeoutTimestamp(self, timestamp):
            self.timeout = timestamp

        def getCurrentWatermarkMs(self):
            return 0

    state, add = State(), watch.recent_past(7)

    def returned(*days):
        rows = pd.DataFrame({"figures": [np.array([day, 2, 1, 5], dtype=float) for day in days]})
        return [row for frame in add(("A",), iter([rows]), state) for row in frame.itertuples(index=False, name=None)]

    # a frame for each product takes longer than its figures do
    assert returned(10) == []
    assert returned(13, 12) == [("A", 12, 2, 1, 5.0, 2, 2, 1, 5.0), ("A", 13, 2, 1, 5.0, 3, 4, 2, 10.0)]
    assert returned(30) == [] and state.get[0] == [30]
