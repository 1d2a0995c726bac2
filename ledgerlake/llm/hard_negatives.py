"""Mine hard negatives by pruned inner-product search over length buckets.

Vectors are packed into buckets of similar length, longest first.  A bucket also
holds, for each coordinate, its rows sorted by that coordinate of their direction.
A score that an anchor still needs gives a smallest cosine for a bucket, and that a
feasible range of every coordinate.  The ranges of the anchor's largest coordinates
are cut out of the sorted lists and intersected; only rows in all of them are scored.

Anchors meet the buckets in blocks, first to find their positives and then their
negatives.  Each task sends on only the best rows of each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import shuffle_width, stored

POSITIVES, NEGATIVES = 5, 10
# A negative scores at least and at most these percentages of the positive's score.
LOW, HIGH = 30, 90
SCALE = 256
BUCKET_ROWS, ANCHOR_ROWS, FOCUS = 4096, 512, 5
_BLOCK = "ids binary, labels array<string>, vectors binary, lists binary, positives array<array<struct<id: long, score: long>>>"
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and scaled integer ``vector`` of the rows that take part, each id once."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.where(~F.coalesce(broken, F.lit(True)) & F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull())
    scaled = F.transform(vector, lambda x: F.floor(x * scale))
    return (kept.groupBy(F.col(f"`{id_col}`").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(f"`{label_col}`").cast("string").alias("label"), scaled.alias("vector"))).alias("row"))
            .select("id", "row.*"))


def _matrix(vectors: list[list[int]]) -> np.ndarray:
    """The vectors as rows of one width, the shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((matrix ** 2).sum(1))
    return matrix / np.maximum(lengths, 1e-300)[:, None], lengths


def pack(rows: DataFrame, size: int, with_lists: bool) -> DataFrame:
    """Blocks of at most ``size`` rows ``id, label, vector, positives`` of similar length, the longest first."""
    def run(batches: Iterator[pa.RecordBatch]):
        waiting: list[tuple] = []
        for batch in batches:
            waiting += zip(*(column.to_pylist() for column in batch.columns))
            while len(waiting) >= size:
                yield block(waiting[:size])
                waiting = waiting[size:]
        if waiting:
            yield block(waiting)

    def block(part: list[tuple]) -> pa.RecordBatch:
        ids, labels, vectors, positives = zip(*part)
        matrix = _matrix(vectors)
        lists = np.argsort(_directions(matrix)[0], 0).astype(np.int32).tobytes() if with_lists else b""
        row = np.array(ids, np.int64).tobytes(), labels, matrix.tobytes(), lists, positives
        kinds = [pa.binary(), pa.list_(pa.string()), pa.binary(), pa.binary(),
                 pa.list_(pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64())])))]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)],
                                          names=["ids", "labels", "vectors", "lists", "positives"])

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (rows.withColumn("length", -length).repartitionByRange(shuffle_width(rows.sparkSession), "length", "id")
            .sortWithinPartitions("length", "id").select("id", "label", "vector", "positives").mapInArrow(run, _BLOCK))


class Bucket:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, ids: bytes, labels: list[str], vectors: bytes, lists: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.array(labels)
        self.vectors = np.frombuffer(vectors).reshape(len(self.ids), -1)
        self.directions, lengths = _directions(self.vectors)
        self.longest = float(lengths.max())
        if lists:
            self.lists = np.frombuffer(lists, np.int32).reshape(self.vectors.shape)
            self.sorted = np.take_along_axis(self.directions, self.lists, 0)

    def candidates(self, direction: np.ndarray, length: float, score: float, focus: int = FOCUS) -> np.ndarray:
        """Rows that may reach ``score`` with an anchor; none that does is missing."""
        everything = np.arange(len(self.ids))
        if score <= 0:
            return everything
        cosine = score / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return everything[:0]
        # A direction within the angle of that cosine has each coordinate between these two.
        width = direction.size if direction.size < self.sorted.shape[1] else self.sorted.shape[1]
        chosen = np.argsort(-np.abs(direction[:width]))[:focus]
        angle, own = np.arccos(max(cosine, -1.0)), np.arccos(np.clip(direction[chosen], -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - 1e-9, np.cos(np.maximum(own - angle, 0)) + 1e-9
        cuts = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right")) for f, a, b in zip(chosen, low, high)]
        found = everything
        for at in np.argsort([b - a for a, b in cuts]):  # the shortest list first
            (start, end), f = cuts[at], chosen[at]
            if end - start == len(everything):
                break
            if len(found) == len(everything):
                found = self.lists[start:end, f]
            else:
                found = found[(self.directions[found, f] >= low[at]) & (self.directions[found, f] <= high[at])]
        return found


def search(buckets: DataFrame, anchors: DataFrame, count: int, low: int = LOW, high: int = HIGH) -> DataFrame:
    """The best ``count`` rows of each bucket for each anchor: of its own label, or between the bounds of each of its positives.

    An anchor with ``positives`` gets negatives, one without gets rows of its own label.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        needed: dict[bytes, list] = {}  # per block of anchors, the scores that rows must still reach
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                bucket, block, found = Bucket(*values[:4]), Bucket(*values[4:7], b""), []
                goals = needed.setdefault(values[4], [None] * len(block.ids))
                for i, positives in enumerate(values[7]):
                    goals[i] = look(bucket, block, i, positives, goals[i], found)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 5)], names=names)

    def look(bucket: Bucket, block: Bucket, i: int, positives: list[dict], goals: list[float] | None, found: list[tuple]) -> list[float]:
        # Scores are integers, so a negative scores at least the next one above the lower bound.
        goals = goals or [-(-low * p["score"] // 100) for p in positives] or [-np.inf]
        length = float(np.sqrt((block.vectors[i] ** 2).sum()))
        at = bucket.candidates(block.directions[i], length, min(goals))
        same = bucket.labels[at] == block.labels[i]
        at = at[~same if positives else same & (bucket.ids[at] != block.ids[i])]
        width = min(bucket.vectors.shape[1], block.vectors.shape[1])
        scores, ids = bucket.vectors[at, :width] @ block.vectors[i, :width], bucket.ids[at]
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        for k, positive in enumerate(positives or [{"id": None, "score": None}]):
            first = np.searchsorted(-scores, -(high * positive["score"] // 100)) if positives else 0
            last = min(first + count, int(np.searchsorted(-scores, -goals[k], "right")))
            found += ((int(block.ids[i]), positive["id"], positive["score"], int(a), int(b))
                      for a, b in zip(ids[first:last], scores[first:last]))
            if last - first == count:
                goals[k] = max(goals[k], float(scores[last - 1]))
        return goals

    names = [part.split()[0] for part in _FOUND.split(", ")]
    columns = ["ids", "labels", "vectors", "lists"]
    blocks = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in columns[:3]], F.col("positives").alias("anchor_positives"))
    # Whole blocks meet: the stated anchors against all rows.
    return buckets.select(*columns).crossJoin(blocks).mapInArrow(run, _FOUND)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "id", label_col: str = "label", vector_col: str = "vector",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score clearly lower.

    A score is the inner product of ``floor(scale * x)`` over all components; it is
    exact below 2**53.  An anchor's positives are the ``positives`` best other rows of
    its label.  Negatives score from ``low`` to ``high`` percent of the positive.  Ties
    go to the smaller id.  ``is_anchor`` is a condition on ``id``, which holds the ids.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part.  Of rows with one id, the least by label and vector counts.  Shorter vectors
    are filled up with zeros.  Anchors without positives or fitting negatives, and
    empty tables, give no rows.  Other columns are ignored.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    none = F.array().cast("array<struct<id: long, score: long>>")
    known = stored(usable(rows, id_col, label_col, vector_col, scale).withColumn("positives", none), "vectors")
    buckets, anchors = stored(pack(known, BUCKET_ROWS, True), "vector-buckets"), known.where(is_anchor)

    def best(found: DataFrame, groups: list[str], count: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.col("score").desc(), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= count)

    near = best(search(buckets, stored(pack(anchors, ANCHOR_ROWS, False), "anchors"), positives), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    blocks = stored(pack(anchors.drop("positives").join(near, "id"), ANCHOR_ROWS, False), "anchors-with-positives")
    return best(search(buckets, blocks, negatives, low, high), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
