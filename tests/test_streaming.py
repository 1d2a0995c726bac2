"""Streams drain to the batch result and resume from their checkpoints."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
from ledgerlake.streaming import bronze as SB
from tests.compare import rows_of_spark

AS_OF = "2026-12-31"
NOW = "2027-01-01 00:00:00"


def split_table(src_folder: str, name: str, dest: str, parts: int = 3, only=None) -> None:
    """Copy a table as ``parts`` files in sub-folders (arrival order); ``only``
    picks which parts to write now."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    size = -(-table.num_rows // parts)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        d = os.path.join(dest, f"part{i}")
        os.makedirs(d, exist_ok=True)
        pq.write_table(table.slice(i * size, size), os.path.join(d, f"{name}.parquet"))


def same(a, b):
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_late_redeliveries_land_once_without_reading_history(spark, tmp_path):
    """Offsets in random batches, with gaps, repeats and a replayed batch; earlier messages are unreadable when the last comes."""
    rng, path = random.Random(2), str(tmp_path / "landed")
    sent = [(p, o) for p in range(3) for o in [*range(0, 40), *range(19_995, 20_020)]]
    batches = [rng.sample(sent, 60) for _ in range(4)] + [sent]
    seen: set[tuple[int, int]] = set()
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame([*batch, *batch[:5]], "kafka_partition int, kafka_offset long")
        if number == 4:
            for file in (tmp_path / "landed").glob("batch_id=*/*.parquet"):
                file.write_bytes(b"made unreadable for the test")
        for _ in range(1 + number % 2):  # a replay gives the same rows
            landed = {tuple(row) for row in SB.land_new(rows, path, number, ["kafka_partition", "kafka_offset"]).collect()}
            assert landed == set(batch) - seen
        seen |= landed
    state = SB.landed_intervals(spark, path, 5).orderBy("kafka_partition", "first").collect()
    assert [tuple(row) for row in state] == [(p, *x) for p in range(3) for x in [(0, 39), (19_995, 20_019)]]
