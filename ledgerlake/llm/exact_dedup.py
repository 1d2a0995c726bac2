"""Exact duplicates, found with an extendible-hash index kept on shared files.

Texts are equal when they are identical after each run of white space became
one space.  The index works like a classic extendible hash table, built in bulk:

1. every text gets a 64-bit key; the bytes that will be sent for the keys, copies
   in different batches included, are summed over equal slices of the key space;
2. a directory starts with one bucket and doubles until no bucket gets more than
   ``bucket_bytes`` or an owner's even share (or ``MAX_DEPTH`` is reached), so each
   bucket is one contiguous key range;
3. each owner task takes a run of whole buckets of about equal weight, sorted by
   key.  Texts with the same key form a chain and are compared byte by byte.

Copies are merged inside every batch before the shuffle, so that a text which
makes up a third of the corpus reaches its owner as one row per batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import shuffle_width, stored, utf8
from ledgerlake.sources.tables import read_table

# The directory has at most 2**MAX_DEPTH entries, which bounds what the driver holds.
MAX_DEPTH = 16
# Spark's usual number of rows in an Arrow batch, in which copies are merged.
BATCH_ROWS = 10_000
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RUN = re.compile(rb" {2,}")


def normalise(text: bytes) -> bytes:
    """Replace every run of space, tab, line feed, VT, FF and CR by one space."""
    text = text.translate(_SPACES)
    return _RUN.sub(b" ", text) if b"  " in text else text


def hash_key(digest: bytes, bits: int = 64) -> int:
    """The first ``bits`` bits of a digest, as a signed 64-bit key in key order."""
    top = int.from_bytes(digest[:8], "big") >> (64 - bits) << (64 - bits)
    return top - (1 << 63)


def _slot(keys: list[int]) -> np.ndarray:
    """The slice of the key space, out of ``2**MAX_DEPTH``, that each key lies in."""
    return (np.array(keys, np.int64) >> (64 - MAX_DEPTH)).astype(np.int64) + (1 << (MAX_DEPTH - 1))


def grow_directory(weights: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of each slot, after doubling the directory for overfull buckets.

    ``weights`` holds the bytes of each of ``2**n`` equal slices of the key
    space.  A bucket is named by its first slot.
    """
    full = len(weights).bit_length() - 1
    local, depth = np.zeros(1, np.int64), 0
    while depth < full:
        overfull = (local == depth) & (weights.reshape(1 << depth, -1).sum(1) > capacity)
        if not overfull.any():
            break
        depth += 1
        local = np.where(np.repeat(overfull, 2), depth, np.repeat(local, 2))
    free = full - np.repeat(local, len(weights) >> depth)
    return np.arange(len(weights)) >> free << free


def _assign_owners(buckets: np.ndarray, weights: np.ndarray, owners: int) -> np.ndarray:
    """Deal whole buckets, in key order, to owner tasks of about equal weight."""
    per_bucket = np.bincount(buckets, weights, minlength=len(weights))
    before = np.cumsum(per_bucket) - per_bucket / 2
    return np.minimum(before * owners // max(per_bucket.sum(), 1), owners - 1).astype(np.int32)[buckets]


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 64) -> DataFrame:
    """One row per document: ``id``, ``text_key``, ``text_sha256`` and ``text_bytes``."""
    def keys(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = [normalise(text) for text in utf8(batch.column(1))]
            digests = [hashlib.sha256(text).digest() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([hash_key(d, bits) for d in digests], pa.int64()),
                 pa.array([d.hex() for d in digests], pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())],
                names=["id", "text_key", "text_sha256", "text_bytes"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("text_key", T.LongType()), T.StructField("text_sha256", T.StringType()),
                           T.StructField("text_bytes", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(keys, schema)


def _before(a, b) -> bool:
    """Whether id ``a`` is preferred to ``b``: the smaller one; null only without another."""
    return a is not None and (b is None or a < b)


def sent_bytes(keys: DataFrame) -> np.ndarray:
    """The bytes sent for each of ``2**MAX_DEPTH`` slices of the key space: a text goes out once per batch that holds it."""
    batches = keys.count() // BATCH_ROWS + 1
    sizes = (keys.groupBy("text_key", "text_sha256", "text_bytes").agg(F.count("*").alias("copies"))
             .groupBy((F.shiftright("text_key", 64 - MAX_DEPTH) + (1 << (MAX_DEPTH - 1))).alias("slot"))
             .agg(F.sum(F.col("text_bytes") * F.least("copies", F.lit(batches))).alias("bytes")).collect())
    weights = np.zeros(1 << MAX_DEPTH)
    for row in sizes:
        weights[row["slot"]] = row["bytes"]
    return weights


def build_index(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_bytes: int = 64 << 20, bits: int = 64) -> DataFrame:
    """Write the index of ``docs`` and return it: one whole row per distinct text.

    The row is the one with the smallest id.  It keeps all columns of ``docs``
    and adds ``index_bucket``, ``index_sha256`` and ``index_copies``.  ``keys``
    is the result of ``text_keys`` for the same rows.
    """
    spark = docs.sparkSession
    weights, width = sent_bytes(keys), shuffle_width(spark)
    buckets = grow_directory(weights, min(bucket_bytes, weights.sum() / width))
    owners = _assign_owners(buckets, weights, width)
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    n = len(docs.columns)

    def merge_copies(batches: Iterator[pa.RecordBatch]):
        """Keep one row per distinct text of a batch, with its number of copies."""
        for batch in batches:
            seen: dict[bytes, list] = {}
            ids = batch.column(id_at).to_pylist()
            for i, text in enumerate(map(normalise, utf8(batch.column(text_at)))):
                entry = seen.setdefault(text, [i, 0])
                entry[1] += 1
                if _before(ids[i], ids[entry[0]]):
                    entry[0] = i
            digests = [hashlib.sha256(text).digest() for text in seen]
            found = [hash_key(d, bits) for d in digests]
            slots = _slot(found)
            rows = batch.take(pa.array([i for i, _ in seen.values()], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(owners[slots], pa.int32()), pa.array(found, pa.int64()),
                 pa.array(buckets[slots], pa.int32()), pa.array([d.hex() for d in digests], pa.string()),
                 pa.array([copies for _, copies in seen.values()], pa.int64())], names=names)

    def chain(batches: Iterator[pa.RecordBatch]):
        """Merge equal texts of a key-ordered stream; ``nodes`` is the chain of the current key."""
        key, nodes = None, []
        for batch in batches:
            done = []
            found, ids = batch.column(n + 1).to_pylist(), batch.column(id_at).to_pylist()
            copies = batch.column(n + 4).to_pylist()
            for i, text in enumerate(map(normalise, utf8(batch.column(text_at)))):
                if found[i] != key:
                    done += nodes
                    key, nodes = found[i], []
                node = next((x for x in nodes if x["text"] == text), None)
                if node is None:
                    nodes.append({"text": text, "id": ids[i], "row": (batch, i), "copies": copies[i]})
                    continue
                node["copies"] += copies[i]
                if _before(ids[i], node["id"]):
                    node |= {"id": ids[i], "row": (batch, i)}
            yield from emit(done)
            for node in nodes:  # the chain goes on in the next batch; let go of this one
                source, i = node["row"]
                node["row"] = (source.take(pa.array([i])), 0)
        yield from emit(nodes)

    def emit(nodes: list[dict]):
        start = 0
        for end in range(1, len(nodes) + 1):
            if end == len(nodes) or nodes[end]["row"][0] is not nodes[start]["row"][0]:
                part = nodes[start:end]
                rows = part[0]["row"][0].take(pa.array([x["row"][1] for x in part], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:n], rows.column(n + 2), rows.column(n + 3),
                     pa.array([x["copies"] for x in part], pa.int64())], names=kept)
                start = end

    plain = [f"c{i}" for i in range(n)]
    names = [*plain, "owner", "key", "index_bucket", "index_sha256", "index_copies"]
    kept = [*plain, "index_bucket", "index_sha256", "index_copies"]
    columns = [T.StructField(name, field.dataType) for name, field in zip(plain, docs.schema, strict=True)]
    tail = [T.StructField("index_bucket", T.IntegerType()), T.StructField("index_sha256", T.StringType()),
            T.StructField("index_copies", T.LongType())]
    key_fields = [T.StructField("owner", T.IntegerType()), T.StructField("key", T.LongType())]
    index = (docs.toDF(*plain).mapInArrow(merge_copies, T.StructType([*columns, *key_fields, *tail]))
             .repartitionById(width, F.col("owner")).sortWithinPartitions("key")
             .mapInArrow(chain, T.StructType([*columns, *tail])))
    return stored(index, "exact-index").toDF(*docs.columns, *[f.name for f in tail])


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the smallest id stays.

    Null texts count as empty.  Rows without an id stay only if no copy has one.
    An empty table stays empty.  All columns are kept as they are.
    """
    keys = stored(text_keys(docs, id_col, text_col), "exact-keys")
    index = build_index(docs, keys, id_col, text_col)
    return index.toDF(*[f"c{i}" for i in range(len(index.columns))]).select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its text's digest.

    Repeated rows are copies of each other and each gets a row.  ``keep_id`` is
    null only where no row of the group has an id; ``kept`` is then false.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    keys = stored(text_keys(docs), "exact-keys")
    groups = build_index(docs, keys).select(F.col("doc_id").alias("keep_id"), F.col("index_copies").alias("group_size"),
                                            F.col("index_sha256").alias("text_sha256"))
    return keys.join(groups, "text_sha256").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")
