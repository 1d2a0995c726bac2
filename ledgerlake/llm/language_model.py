"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

An n-gram seen c times is stored under the levels 1 to 1 + log2(c).  Its count is
read back by probing level after level until one is missing, so the filter holds
quantised counts without holding the n-grams.  Bigram counts are smoothed with
unigram probabilities.

Counting and look-ups of single words move in packed arrays: each group of texts
sends one array per slice of the hash space.  Words above a fixed share of all
tokens, of which there can only be ``1 / HEAVY_SHARE``, are broadcast with their
exact counts; all other words are looked up where their slice was counted.  The
filter is broadcast up to a size budget; beyond it, it stays in its slices and the
n-grams of each group of texts are probed there, with the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import shuffle_width, stored, utf8
from ledgerlake.llm.hashing import MIX, mix, range_hashes
from ledgerlake.sources.tables import read_table

HEAVY_SHARE = 1e-5
BITS_PER_ENTRY = 8
# Largest filter, in bytes, that is broadcast; every Python worker holds a copy.
FILTER_BUDGET = 256 << 20
# Weight of the unigram probability, as a number of pseudo-counts.
SMOOTHING = 500.0
FOLDS, TEST_FOLD = 7, 2
_GROUP = 4 << 20
_END = np.uint64(0x5851F42D4C957F2D)
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_COUNT_OF_LEVEL = np.r_[0.0, 1.0, 1.45 * 2.0 ** np.arange(1, 63)]


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of some texts, each text closed by one end token; and whose they are."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    edge = np.flatnonzero(np.diff(_WHITE[data], prepend=True))
    starts, ends = edge[::2], edge[1::2]
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_of = np.searchsorted(begins, starts, "right") - 1
    out = np.full(len(starts) + len(texts), _END)
    owner = np.empty(len(out), np.int64)
    place = np.arange(len(starts)) + text_of
    out[place], owner[place] = range_hashes(data, starts, ends), text_of
    owner[np.searchsorted(text_of, np.arange(len(texts)), "right") + np.arange(len(texts))] = np.arange(len(texts))
    return out, owner


def pairs(found: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token (the end token at the start of a text) and a hash of both."""
    before = np.r_[_END, found[:-1]]
    before[np.r_[True, owner[1:] != owner[:-1]]] = _END
    return before, mix(before * MIX + found)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts of about ``_GROUP`` bytes at a time."""
    for batch in batches:
        texts, start, size = utf8(batch.column(1)), 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size > _GROUP or end == len(texts):
                yield batch.slice(start, end - start), texts[start:end]
                start, size = end, 0


def _sliced(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Where each of ``slices`` (a power of two) equal parts of the hash space ends in sorted ``hashes``."""
    bounds = np.arange(1, slices, dtype=np.uint64) << np.uint64(65 - slices.bit_length())
    return np.r_[0, np.searchsorted(hashes, bounds), len(hashes)]


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[t]) for x, (_, t) in zip(zip(*rows) if rows else [[]] * len(fields), fields)],
                                      names=[name for name, _ in fields])


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(float))[1]


def _cells(hashes: np.ndarray, level: int, size) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of an entry among ``size`` and its three bits in it."""
    entry = mix(hashes + np.uint64(level * int(_END) % 2**64))
    one, six = np.uint64(1), np.uint64(63)
    bits = one << (entry & six) | one << (entry >> np.uint64(6) & six) | one << (entry >> np.uint64(12) & six)
    return (entry >> np.uint64(18)) % size, bits


def build_filter(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter's cells for one slice of n-grams."""
    levels = _levels(counts)
    cells = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        np.bitwise_or.at(cells, *_cells(hashes[levels >= level], level, np.uint64(len(cells))))
    return cells


class CountFilter:
    """The whole filter, its slices one after the other."""

    def __init__(self, slices: list[np.ndarray]):
        self.cells = np.concatenate(slices)
        self.sizes = np.array([len(x) for x in slices], np.uint64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.shift = np.uint64(65 - len(slices).bit_length())

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The highest level of each entry below which none is missing."""
        levels, alive = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        part = (hashes >> self.shift).astype(np.int64) if len(self.sizes) > 1 else np.zeros(len(hashes), np.int64)
        for level in range(1, 63):
            cell, bits = _cells(hashes[alive], level, self.sizes[part[alive]])
            alive = alive[self.cells[self.offsets[part[alive]] + cell] & bits == bits]
            if not len(alive):
                break
            levels[alive] = level
        return levels

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Estimated counts: the middle of each entry's level."""
        return _COUNT_OF_LEVEL[self.levels(hashes)]


def log_chances(words: np.ndarray, both: np.ndarray, owner: np.ndarray, n: int, mass: float, smoothing: float) -> np.ndarray:
    """Log10 probability of each of ``n`` texts from the counts of its tokens and token pairs.

    The last token is an end token, whose count is also the context of each text's first one.
    """
    first = np.r_[True, owner[1:] != owner[:-1]]
    context = np.where(first, words[-1], np.r_[0.0, words[:-1]])
    chance = (np.minimum(both, context) + smoothing * (words + 1) / mass) / (context + smoothing)
    return np.bincount(owner, np.log10(chance), n)


_MODEL = "slice int, n_tokens long, n_words long, hashes binary, counts binary, cells binary"


def count_ngrams(docs: DataFrame, slices: int, text_col: str = "text") -> DataFrame:
    """Count words and word pairs of ``docs``; one row per slice of the hash space."""
    schema = "slice int, kind int, hashes binary, counts binary"

    def count(batches: Iterator[pa.RecordBatch]):
        for _, texts in _groups(batches):
            found, owner = tokens(texts)
            rows = []
            for kind, grams in enumerate((found, pairs(found, owner)[1])):
                hashes, counts = np.unique(grams, return_counts=True)
                ends = _sliced(hashes, slices)
                rows += [(i, kind, hashes[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
                         for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            yield _rows(schema, rows)

    def merge(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.frombuffer(b"".join(x[2] for x in parts), np.uint64)
        counts = np.frombuffer(b"".join(x[3] for x in parts), np.uint32)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)))
        return hashes[first], np.add.reduceat(counts, first) if len(first) else counts

    def build(batches: Iterator[pa.RecordBatch]):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for part, members in groupby(rows, itemgetter(0)):
            kinds = {kind: merge(list(x)) for kind, x in groupby(members, itemgetter(1))}
            empty = np.empty(0, np.uint64), np.empty(0, np.int64)
            words, counts = kinds.get(0, empty)
            grams, times = kinds.get(1, empty)
            cells = build_filter(np.r_[words, grams], np.r_[counts, times])
            yield _rows(_MODEL, [(part, int(counts.sum()), len(words), words.tobytes(), counts.tobytes(), cells.tobytes())])

    return (docs.select(F.lit(0), F.col(text_col).cast("string")).mapInArrow(count, schema)
            .repartition("slice").sortWithinPartitions("slice", "kind").mapInArrow(build, _MODEL))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                smoothing: float = SMOOTHING, filter_budget: int = FILTER_BUDGET) -> tuple[DataFrame, int]:
    """Score ``docs`` by a model of ``training``; also returns the number of training tokens.

    Columns: ``id``, ``n_tokens``, ``n_known``, ``base_score`` (exact unigram counts,
    add-one) and ``score`` (the bigram model), both as log10 probabilities.  Null and
    empty texts consist of the end token.  Without training texts every count is zero.
    A filter of more than ``filter_budget`` bytes is not broadcast but probed slice by slice.
    """
    spark = docs.sparkSession
    slices = 1 << (4 * shuffle_width(spark) - 1).bit_length()
    model = stored(count_ngrams(training, slices, text_col), "ngram-counts")
    total, distinct, size = (x or 0 for x in model.agg(F.sum("n_tokens"), F.sum("n_words"), F.sum(F.length("cells"))).first())
    whole = size <= filter_budget

    def heavy(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for hashes, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes, counts = np.frombuffer(hashes, np.int64), np.frombuffer(counts, np.int64)
                often = counts >= total * HEAVY_SHARE
                yield pa.RecordBatch.from_arrays([pa.array(hashes[often]), pa.array(counts[often])], names=["word", "times"])

    often = model.select("hashes", "counts").mapInArrow(heavy, "word long, times long").toPandas()
    order = np.argsort(often["word"].to_numpy(np.int64).view(np.uint64))
    words = often["word"].to_numpy(np.int64).view(np.uint64)[order]
    times = often["times"].to_numpy(np.int64)[order]
    cells = [np.zeros(1, np.uint64)] * slices
    for row in model.select("slice", "cells").toLocalIterator() if whole else ():
        cells[row["slice"]] = np.frombuffer(row["cells"], np.uint64)
    shared = spark.sparkContext.broadcast((words, times, CountFilter(cells)))
    del cells
    mass = total + distinct + 1
    log_total = np.log10(total + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]):
        words, times, filter_ = shared.value
        for number, (rows, texts) in enumerate(_groups(batches)):
            group = TaskContext.get().partitionId() << 32 | number
            found, owner = tokens(texts)
            n = len(texts)
            both, probes = pairs(found, owner)[1], []
            if whole:
                distinct_words, back = np.unique(found, return_inverse=True)
                sums = log_chances(filter_.counts(distinct_words)[back], filter_.counts(both), owner, n, mass, smoothing)
            else:
                sums = np.zeros(n)
                grams, places = np.unique(np.r_[found, both], return_inverse=True)
                ends = _sliced(grams, slices)
                probes = [(group, -3, np.r_[places, owner].astype(np.uint32).tobytes())]
                probes += [(group, slices + i, grams[a:b].tobytes()) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            # Frequent words are counted here, all others where their slice is.
            at = np.minimum(np.searchsorted(words, found), max(len(words) - 1, 0))
            common = words[at] == found if len(words) else np.zeros(len(found), bool)
            base = np.bincount(owner[common], np.log10(times[at[common]] + 1.0), n)
            known = np.bincount(owner[common], minlength=n)
            rest = np.flatnonzero(~common)
            rest = rest[np.argsort(found[rest])]
            ends = _sliced(found[rest], slices)
            out = [(group, -1, x.tobytes()) for x in [np.stack([np.bincount(owner, minlength=n), known, base, sums])]]
            out += [(group, -2, owner[rest].astype(np.uint32).tobytes())]
            out += [(group, i, found[rest[a:b]].tobytes()) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            out += probes
            ids = pa.array([rows.column(0).to_pylist()] + [None] * (len(out) - 1), pa.list_(rows.schema.field(0).type))
            yield pa.RecordBatch.from_arrays([*_rows("group long, slice int, data binary", out).columns, ids],
                                             names=["group", "slice", "data", "ids"])

    def look_up(batches: Iterator[pa.RecordBatch]):
        """Answer each group's words of a slice with their counts, in the same order."""
        words = times = None
        for batch in batches:
            rows = []
            for part, group, data, counts in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.frombuffer(data, np.uint64)
                if group < 0:
                    here, words, times = part, found, np.frombuffer(counts, np.int64)
                    continue
                answer = np.zeros(len(found), np.int64)
                if words is not None and here == part and len(words):
                    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                    answer = np.where(words[at] == found, times[at], 0)
                rows.append((group, part, answer.astype(np.uint32).tobytes()))
            yield _rows("group long, slice int, data binary", rows)

    def probe(batches: Iterator[pa.RecordBatch]):
        """Answer each group's n-grams of a slice with their levels in the slice's part of the filter."""
        here = part = None
        for batch in batches:
            rows = []
            for number, group, data in zip(*(c.to_pylist() for c in batch.columns)):
                if group < 0:
                    here, part = number, CountFilter([np.frombuffer(data, np.uint64)])
                    continue
                grams = np.frombuffer(data, np.uint64)
                levels = part.levels(grams) if here == number else np.zeros(len(grams))
                rows.append((group, number, levels.astype(np.uint8).tobytes()))
            yield _rows("group long, slice int, data binary", rows)

    def finish(batches: Iterator[pa.RecordBatch]):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, itemgetter(0)):
            parts = {x[1]: x for x in members}  # one group of texts: its owners, its sums, then the answers by slice
            owner = np.frombuffer(parts[-2][2], np.uint32)
            ids = parts[-1][3]
            n_tokens, known, base, sums = np.frombuffer(parts[-1][2]).reshape(4, -1)
            counts = np.frombuffer(b"".join(x[2] for i, x in parts.items() if 0 <= i < slices), np.uint32)
            if not whole:
                levels = np.frombuffer(b"".join(x[2] for i, x in parts.items() if i >= slices), np.uint8)
                words, both, owners = np.frombuffer(parts[-3][2], np.uint32).reshape(3, -1)
                found = _COUNT_OF_LEVEL[levels]
                sums = log_chances(found[words], found[both], owners, len(ids), mass, smoothing)
            base = base + np.bincount(owner, np.log10(counts + 1.0), len(ids)) - n_tokens * log_total
            known = known + np.bincount(owner, counts > 0, len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, id_arrow), pa.array(n_tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base),
                 pa.array(sums)], names=["id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema[id_col].dataType
    id_arrow = pa.int64() if isinstance(id_type, T.LongType) else pa.int32() if isinstance(id_type, T.IntegerType) else pa.string()
    schema = T.StructType([*T.StructType.fromDDL("group long, slice int, data binary"), T.StructField("ids", T.ArrayType(id_type))])
    scored = stored(docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(score, schema), "text-scores")
    asked = scored.where(F.col("slice").between(0, slices - 1)).select("slice", "group", "data", F.lit(None).cast("binary").alias("counts"))
    counted = model.select("slice", F.lit(-1).cast("long").alias("group"), F.col("hashes").alias("data"), "counts")
    answers = (asked.unionByName(counted).repartition("slice").sortWithinPartitions("slice", "group")
               .mapInArrow(look_up, "group long, slice int, data binary"))
    if not whole:
        filters = model.select((F.col("slice") + slices).alias("slice"), F.lit(-1).cast("long").alias("group"), F.col("cells").alias("data"))
        answers = answers.unionByName(scored.where(F.col("slice") >= slices).select("slice", "group", "data").unionByName(filters)
                                      .repartition("slice").sortWithinPartitions("slice", "group")
                                      .mapInArrow(probe, "group long, slice int, data binary"))
    out = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double")])
    return (scored.where("slice < 0").unionByName(answers, allowMissingColumns=True)
            .repartition("group").sortWithinPartitions("group", "slice").mapInArrow(finish, out)), int(total)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of the six training folds out of seven."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == TEST_FOLD, F.lit(False))
    scores, total = score_texts(docs, docs.where(~held_out))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score")
