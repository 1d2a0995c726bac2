"""Hard negatives against a search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives as H

SCHEMA = "vec_id long, kind int, embedding array<double>, positives int, length string"


def plain_negatives(rows, anchors):
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    def score(a, b):
        return sum(x * y for x, y in zip(vectors[a][1], vectors[b][1]))
    for anchor in anchors:
        scores = sorted((-score(anchor, i), i) for i in vectors)
        own = [(-s, i) for s, i in scores if i != anchor and vectors[i][0] == vectors[anchor][0]][:5]
        for best, positive in own:
            fitting = [(-s, i) for s, i in scores if vectors[i][0] != vectors[anchor][0] and 30 * best <= -100 * s <= 90 * best]
            yield from ((anchor, positive, rank, i, best, s) for rank, (s, i) in enumerate(fitting[:10], 1))


@pytest.mark.parametrize("spread", [0.05, 0.4, 3.0])
def test_negatives_equal_a_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(H, "BUCKET_ROWS", 37)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 5)
    rng = random.Random(12)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 5 % 4, [c * rng.choice([0.1, 1, 1, 2]) + rng.gauss(0, spread) for c in centres[rng.randrange(4)]]) for i in range(400)]
    rows += [(i + 400, i % 3, rows[i][2]) for i in range(60)]  # equal vectors tie
    rows += [(500, 1, [0.0] * 6), (501, 2, rows[3][2][:4]), (510, 77, rows[5][2])]
    odd = [(600, None, rows[0][2]), (610, 1, None), (620, 1, [1.0, None]), (630, 1, [math.nan] * 6), (640, 1, [math.inf] * 6), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*row, 1, "clash") for row in [*rows, *rows[:50], *odd]], SCHEMA).repartition(5)
    found = H.hard_negatives(table, F.col("id") % 10 == 0, "vec_id", "kind", "embedding")
    expected = sorted(plain_negatives(rows, [i for i, *_ in rows if i % 10 == 0]))
    assert len(expected) > 200 and sorted(map(tuple, found.collect())) == expected


def test_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(table, F.col("id") % 10 == 0, "vec_id", "kind", "embedding").count() == 0


def test_coordinate_ranges_prune_and_lose_nothing():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 4)) * 256 // 1
    lists = np.argsort(H._directions(vectors)[0], 0).astype(np.int32)
    bucket = H.Bucket(np.arange(3000).tobytes(), ["a"] * 3000, vectors.tobytes(), lists.tobytes())
    read = 0
    for vector in vectors[:50]:
        length = np.sqrt((vector ** 2).sum())
        for share in (0.2, 0.7, 0.95):
            score = share * length * bucket.longest
            found = bucket.candidates(vector / length, length, score)
            assert set(np.flatnonzero(vectors @ vector >= score)) <= set(found.tolist())
            read += len(found)
    assert read < 0.3 * 50 * 3 * 3000
