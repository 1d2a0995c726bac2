"""As-of joins against a plain search, and what they fill in."""

from __future__ import annotations

import datetime as dt
import random
from ledgerlake.operators.asof import as_of_join


def test_as_of_join_equals_a_plain_search(spark):
    rng, start = random.Random(6), dt.datetime(2026, 1, 1)
    history = [(rng.choice("ab"), start + dt.timedelta(hours=rng.randrange(2000)), rng.randrange(9)) for _ in range(60)]
    history += [(key, time, value + 1) for key, time, value in history[:10]]  # equal times
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, start.date() + dt.timedelta(days=rng.randrange(-5, 100))])) for i in range(400)]
    joined = as_of_join(spark.createDataFrame(rows, "id int, k string, day date"), spark.createDataFrame(history, "k string, at timestamp_ntz, v int"),
                        "k", "day", "at", "v", "found").collect()
    assert len(joined) == len(rows)
    for row in joined:
        fitting = [(time, value) for key, time, value in history if key == row["k"] and row["day"] and time.date() <= row["day"]]
        assert (tuple(row["found"]) if row["found"] else None) == (max(fitting) if fitting else None)
