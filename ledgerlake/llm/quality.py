"""A quality score learned from preference pairs (Bradley-Terry), with a quantile threshold.

A document is preferred to another when its quality label is higher.  The chance
that it is preferred is a logistic function of the difference of the two scores,
and a score is linear in features of the whole text.  So the weights come from a
logistic regression on feature differences.  The threshold is a quantile of the
scores of all documents: about the share of the low label, where scores are sparsest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import stored, utf8
from ledgerlake.sources.tables import read_table

# The model is fitted on at most this many labelled documents, picked by a hash of their id.
MAX_LABELLED = 20_000
PAIRS = 200_000
FOLDS = 5
CUT = 0.3
FEATURES = ("upper_share", "digit_share", "space_share", "line_share", "sentence_share", "exclamation_share",
            "bar_share", "other_symbol_share", "repeat_share", "distinct_share", "word_length", "log_words")

_CLASSES = np.zeros((256, 9), np.int64)
for _column, _members in enumerate([range(65, 91), range(48, 58), b" ", b"\n", b".,;:?", b"!", b"|"]):
    _CLASSES[list(_members), _column] = 1
_CLASSES[list(range(97, 123)) + list(range(128, 256)), 7] = 1
_CLASSES[33:127, 8] = 1 - _CLASSES[33:127, :8].sum(1)


def features(text: bytes) -> np.ndarray:
    """The features of a whole UTF-8 text; all zero for a text without words."""
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES))
    upper, digit, space, line, stop, bang, bar, lower, other = np.bincount(
        np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    n, size = len(words), len(text)
    repeats = sum(map(eq, words, words[1:]))
    return np.array([upper / max(upper + lower, 1), digit / size, space / size, line / size, stop / size, bang / size,
                     bar / size, other / size, repeats / n, len(set(words)) / n, min((size - n) / n, 50), np.log(n)])


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, features)`` per document; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = [features(text) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["id", "features"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(run, schema)


@dataclass
class QualityModel:
    """Centre, scale and weights of the features, and the raw score at the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre) / self.scale @ self.weights

    def raw_column(self, rows: DataFrame) -> DataFrame:
        """The raw score of each row of a table with ``features``, in the one column ``raw``."""
        weights = self.weights / self.scale
        terms = F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, weight: x * weight)
        return rows.select(F.aggregate(terms, F.lit(-float(self.centre @ weights)), lambda total, x: total + x).alias("raw"))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``CUT`` lies exactly at the threshold."""
        shifted = self.raw(rows) - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def fit(rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, penalty: float = 1.0, seed: int = 9) -> QualityModel:
    """Weights from preference pairs drawn from ``rows``, all 0 without both labels; the threshold stays at 0."""
    good, bad = np.flatnonzero(labels > 0.5), np.flatnonzero(labels < 0.5)
    width = len(FEATURES)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    model = QualityModel(rows.mean(0), np.maximum(rows.std(0), 1e-9), np.zeros(width), 0.0)
    z, rng = (rows - model.centre) / model.scale, np.random.default_rng(seed)
    gap = z[rng.choice(good, pairs)] - z[rng.choice(bad, pairs)]
    for _ in range(25):  # Newton steps on the logistic loss of the feature differences
        chance = 1 / (1 + np.exp(np.clip(gap @ model.weights, -500, 500)))
        slope = penalty * model.weights - gap.T @ chance
        curve = penalty * np.eye(width) + (gap * (chance * (1 - chance))[:, None]).T @ gap
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return model


def train(rows: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> QualityModel:
    """Fit on documents ``(id, features)`` and ``labels`` ``(doc_id, quality)``.

    Only ids whose CRC-32 is not divisible by ``FOLDS`` are used, at most ``limit``; the
    threshold comes from all documents.  Without both labels every score equals ``CUT``.
    Null labels and ids whose labels disagree say nothing and are left out.
    """
    known = (labels.where(~held_out("doc_id")).groupBy(F.col("doc_id").alias("id"))
             .agg(F.avg(F.col("quality").cast("double")).alias("quality")).where("quality in (0, 1)"))
    sample = rows.join(known, "id").orderBy(F.xxhash64("id"), "id").limit(limit).collect()
    labels = np.array([r["quality"] for r in sample])
    model = fit(np.array([r["features"] for r in sample]).reshape(-1, len(FEATURES)), labels)
    if model.weights.any():
        model.threshold = sparsest_quantile(model.raw_column(rows), float(np.mean(labels < 0.5)))
    return model


def sparsest_quantile(scores: DataFrame, share: float, spread: float = 0.02, steps: int = 40) -> float:
    """The middle of the widest gap between neighbouring quantiles within ``spread`` of ``share``."""
    shares = np.clip(np.linspace(share - spread, share + spread, steps + 1), 0, 1).tolist()
    found = np.array(scores.agg(F.percentile_approx("raw", shares, 10_000)).first()[0])
    widest = int(np.argmax(np.diff(found)))
    return float((found[widest] + found[widest + 1]) / 2)


def held_out(id_col: str):
    """Whether the CRC-32 of the id as text is divisible by ``FOLDS``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(False))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``CUT``, with all their columns."""
    at, schema = docs.columns.index(text_col), docs.schema

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = np.array([features(text) for text in utf8(batch.column(at))]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(model.score(rows) >= CUT))

    plain = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])
    return docs.toDF(*plain.names).mapInArrow(run, plain).toDF(*docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, whether it was held out, and the predicted label."""
    rows = stored(text_features(read_table(spark, folder, "documents")), "quality-features")
    model = train(rows, read_table(spark, folder, "labels"))

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            values = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], names=["id", "score"])

    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        F.when(F.col("score") >= CUT, 1).otherwise(0).alias("predicted"))
