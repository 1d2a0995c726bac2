"""Near duplicates by SimHash, linked through deletion-variant signatures.

A fingerprint's bit is set when more than half of a text's word shingles have it
set in their hash.  Two fingerprints that differ in at most ``k`` bits are found
by cutting them into ``k // 2 + 1`` segments: in one of these they differ in at
most one bit.  So each segment is indexed once per bit position with that bit
taken out, and fingerprints that share such a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import stored, utf8
from ledgerlake.llm.components import components
from ledgerlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; zero for a text without words."""
    tokens = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(tokens) < words:
        hashes = [digest(b" ".join(tokens), _SEED)]
    else:
        hashes = [digest(x, _SEED) for x in map(b" ".join, zip(*(tokens[i:] for i in range(words))))]
    values = np.array(hashes, np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(values), _CHUNK):
        counts += np.unpackbits(values[start:start + _CHUNK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(values)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(id, fp)`` per document; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            values = np.array([fingerprint(text, words) for text in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fp"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def variants(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows ``(key, fp)``: each segment with each one of its bits taken out."""
    segments = max_distance // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    keys = [F.expr(f"transform(sequence(0, {high - low - 1}), bit -> xxhash64({low}, bit, "
                   f"shiftrightunsigned(fp, {low}) & shiftrightunsigned(-1L, {64 - high + low}) & ~shiftleft(1L, bit)))")
            for low, high in zip(bounds, bounds[1:])]
    return prints.select(F.explode(F.concat(*keys)).alias("key"), "fp")


def _spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one key that are connected, without all pairs.

    Each fingerprint is compared with those not reached yet and leaves them once
    it is reached, so a dense group of n gives n - 1 links.
    """
    out, rest = [], values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count(rest ^ here) <= max_distance
            if near.any():
                out.append((np.full(near.sum(), here), rest[near]))
                queue.extend(rest[near])
                rest = rest[~near]
    return out


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that keep every connected group connected."""
    short = 8

    def find(keys: np.ndarray, values: np.ndarray):
        """Runs of a few fingerprints are compared all at once, longer ones one by one."""
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        lengths = np.diff(np.r_[starts, len(keys)])
        length_of = np.repeat(lengths, lengths)
        found = []
        for step in range(1, short):
            same = np.flatnonzero((keys[step:] == keys[:-step]) & (length_of[step:] <= short))
            same = same[np.bitwise_count(values[same] ^ values[same + step]) <= max_distance]
            found.append((values[same], values[same + step]))
        for i in np.flatnonzero(lengths > short):
            found += _spanning_links(values[starts[i]:starts[i] + lengths[i]], max_distance)
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]):
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut:
                yield find(keys[:cut], values[:cut])
                keys, values = keys[cut:], values[cut:]
        if len(keys):
            yield find(keys, values)

    signatures = variants(prints.select("fp").distinct(), max_distance)
    return (signatures.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document ``id``, ``fp`` and ``component_id``, the smallest id reachable over links.

    Texts without words share the fingerprint zero and are linked like others.
    Ids that are null are passed over when the smallest is taken.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    roots = components(links(prints, max_distance))
    lowest = prints.groupBy("fp").agg(F.min("id").alias("low"))
    placed = lowest.join(roots, lowest.fp == roots.node, "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = placed.join(smallest, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group: the one with the smallest id.

    Rows without an id cannot be told apart and stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    dropped = groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
