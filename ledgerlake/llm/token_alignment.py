"""Align the tokens of two tokenizers and measure how steadily their ids correspond.

Both tokenizers cut a text at byte offsets.  Offsets where both cut end a group of
tokens, found as the common keys of two dictionaries from end offset to index.  In a
group, tokens whose bytes overlap are linked.  How many documents hold a pair of ids
linked tells how well the pair corresponds, for example to carry embeddings from one
vocabulary to the other.

Neither tokenizer joins text across the start of a space, so each distinct word is
aligned once.  Pairs of ids are counted in Spark: each run of texts sends every pair
once, with the number of its documents, and gets the corpus-wide counts back.  They
come as sorted rows, the pairs of a run before its documents, so that a task holds one
run at a time, however many it gets.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.batches import stored
from ledgerlake.llm.encoding import OTHER_SPACE, Remembered, TextEncoder, Words, expand, text_groups
from ledgerlake.sources.tables import read_table

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
GROUP_BYTES = 4 << 20
_SPACE = "▁"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The end offsets that two ascending lists share, and how many tokens on each side end up to each of them."""
    ends, others = ({end: i for i, end in enumerate(x.tolist(), 1)} for x in (first, second))
    common = sorted(ends.keys() & others.keys())
    return np.array(common, np.int64), *(np.fromiter(map(x.__getitem__, common), np.int64, len(common)) for x in (ends, others))


class Aligner:
    """Aligns texts, each preceded by a space, between a byte-level and a piece tokenizer."""

    def __init__(self, first: bytes, second: bytes):
        from sentencepiece import SentencePieceProcessor
        self.first = TextEncoder(first, plain_specials=True, limit=200_000)
        self.second = SentencePieceProcessor(model_proto=second)
        byte_of = byte_characters()
        self.first_bytes = {i: bytes(map(byte_of.__getitem__, entry)) if byte_of.keys() >= set(entry) else entry.encode()
                            for entry, i in self.first.model.get_vocab(with_added_tokens=True).items()}
        pieces = list(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(_SPACE, " ").encode()
                             for i, piece in enumerate(pieces)]
        self.first_sizes = np.zeros(max(self.first_bytes) + 1, np.int64)
        self.first_sizes[list(self.first_bytes)] = list(map(len, self.first_bytes.values()))
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        self.inner = np.array([f"{i}," for i in range(max(len(self.first_sizes), len(pieces)))], object)
        self.space = self.second.piece_to_id(_SPACE)
        self.known = Remembered(self.learn, limit=200_000)

    def learn(self, words: list[bytes]) -> list[tuple]:
        """For each word, which begins with a space: groups as text, packed links, tokens on both sides and groups.

        An empty tuple means that a tokenizer does not give the word's bytes back.  All
        words are aligned as one text, since both sides end a token where a word ends.
        """
        first = [ids.tolist() for ids in self.first(pa.array(words, pa.large_binary()))]
        second = [ids or [self.space] for ids in self.second.encode([word[1:].decode() for word in words], num_threads=1)]
        out, whole = [()] * len(words), [
            i for i, word in enumerate(words) if b"".join(map(self.first_bytes.__getitem__, first[i])) == word
            == b"".join(map(self.second_bytes.__getitem__, second[i]))]
        if not whole:
            return out
        left, right = (np.fromiter(chain.from_iterable(ids[i] for i in whole), np.int64) for ids in (first, second))
        left_ends, right_ends = np.cumsum(self.first_sizes[left]), np.cumsum(self.second_sizes[right])
        common, left_cuts, right_cuts = common_ends(left_ends, right_ends)
        # Between two neighbouring ends of either side lies one link, and no link reaches over a common end.
        ends = np.union1d(left_ends, right_ends)
        links = (left[np.searchsorted(left_ends, ends)] << 32 | right[np.searchsorted(right_ends, ends)]).astype("<i8").tobytes()
        # Each group reads "a1,a2|b1;": its ids on both sides take their places in one list.
        text = np.empty(len(left) + len(right), object)
        for ids, cuts, before, mark in ((left, left_cuts, np.append(0, right_cuts[:-1]), "|"), (right, right_cuts, left_cuts, ";")):
            parts = self.inner[ids]
            parts[cuts - 1] = [f"{i}{mark}" for i in ids[cuts - 1].tolist()]
            text[np.arange(len(ids)) + np.repeat(before, np.diff(cuts, prepend=0))] = parts
        text = text.tolist()
        words_end = np.cumsum([len(words[i]) for i in whole])
        bounds = zip(*(np.append(0, np.searchsorted(x, words_end, "right")).tolist() for x in (left_ends, right_ends, common, ends)))
        start = next(bounds)
        for i, end in zip(whole, bounds):
            out[i] = ("".join(text[start[0] + start[1]:end[0] + end[1]]).encode(), links[8 * start[3]:8 * end[3]],
                      end[0] - start[0], end[1] - start[1], end[2] - start[2])
            start = end
        return out

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text a digest of its groups and its numbers of tokens, groups and links; and the links of all."""
        spaced = pa.array([b" " + text if text else text for text in texts.to_pylist()], pa.large_binary())
        words = Words(spaced, at_spaces=True)
        found = self.known(words.distinct)
        # Other white space may join with a following space, and a word that is not given back spoils its text.
        odd = np.fromiter((not x or bool(OTHER_SPACE.search(word.decode())) for x, word in zip(found, words.distinct)), bool, len(found))
        again = {*np.searchsorted(words.ends, np.flatnonzero(odd[words.index]), "right").tolist()} if odd.any() else set()
        found = [x or (b"", b"", 0, 0, 0) for x in found]
        sizes = np.array([x[2:] for x in found], np.int64).reshape(-1, 3)
        links, ends = expand(words.index, [x[1] for x in found], "<i8")
        bounds = np.append(0, words.ends)
        counts = np.diff(np.append(np.zeros((1, 3), np.int64), np.cumsum(sizes[words.index], 0), 0)[bounds], axis=0)
        at = np.append(0, ends)[bounds]
        rows, pieces = [], []
        groups, index = [x[0] for x in found], words.index.tolist()
        for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            text, own = b"".join(map(groups.__getitem__, index[a:b])), links[at[i]:at[i + 1]]
            if i in again:
                text, packed, *counts[i] = self.learn([spaced[i].as_py()])[0] or (b"", b"", 0, 0, 0)
                own = np.frombuffer(packed, "<i8")
            rows.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
            pieces.append(own)
        n_links = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return rows, counts, n_links, np.concatenate(pieces) if pieces else links


@lru_cache(maxsize=1)
def aligner(first: bytes, second: bytes) -> Aligner:
    """One aligner per worker process, so that later tasks know its words."""
    return Aligner(first, second)


_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def finished_runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add ``n_best`` and ``count_sum`` to the documents of sorted runs.

    A batch has ``step``, ``place``, ``total`` and ``document``.  Run ``r`` has its pairs at
    step ``2r``, with twice the pair's documents in ``total``, plus one for a best pair,
    and then its documents at step ``2r + 1``, whose links are places of pairs.
    """
    run, totals = None, np.zeros(0, np.int64)
    for batch in batches:
        steps = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(steps)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if steps[start] >> 1 != run:
                run, totals = steps[start] >> 1, np.zeros(0, np.int64)
            part = batch.slice(start, end - start)
            if steps[start] % 2 == 0:
                places = part.column(1).to_numpy()
                if places.max() >= len(totals):
                    totals = np.append(totals, np.zeros(max(places.max() + 1, 2 * len(totals)) - len(totals), np.int64))
                totals[places] = part.column(2).to_numpy()
                continue
            *columns, links = part.column(3).flatten()
            found = totals[np.frombuffer(b"".join(links.to_pylist()), "<u4")]
            ends = np.append(0, np.cumsum(columns[4].to_numpy()))
            sums = (np.diff(np.append(0, np.cumsum(x))[ends]) for x in (found & 1, found >> 1))
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums)], names=names)


def align_documents(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text",
                    group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers in every document; returns the documents and the pairs of ids.

    The documents have ``id``, ``n_a`` and ``n_b`` (tokens of each tokenizer),
    ``n_groups``, ``n_links``, ``groups_sha256`` (of all groups as ``a1,a2|b1;a3|b2``),
    ``n_best`` (links whose pair is in as many documents as any pair with the same
    first id) and ``count_sum`` (that number of documents, over all links).  The pairs
    have ``a``, ``b``, ``documents`` and ``is_best``.

    ``first`` is the path of a byte-level ``.json`` tokenizer and ``second`` of a
    ``.model`` piece tokenizer, both on the driver.  Texts are encoded with a space in
    front and special tokens as plain text.  Null and empty texts, and texts that a
    tokenizer does not give back byte for byte, have no tokens: zeros and an empty
    digest.  Repeated rows count each, other columns are ignored.
    """
    spark, data = docs.sparkSession, []
    for path in (first, second):
        with open(path, "rb") as file:
            data.append(file.read())
    models = spark.sparkContext.broadcast(tuple(data))
    document = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(f"{_COUNTS}, links binary")])
    schema = T.StructType([*T.StructType.fromDDL("run long, place long, pairs long, documents long"), T.StructField("document", document)])
    out = T.StructType([*document.fields[:-1], *T.StructType.fromDDL("n_best long, count_sum long")])

    def find(batches: Iterator[pa.RecordBatch]):
        """For each run of texts, a row for every pair that it links and one for every document."""
        run, task = aligner(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in text_groups(batch.column(1), group_bytes):
                digests, counts, n_links, links = run(texts)
                pairs = pa.array(links).dictionary_encode()
                links, n_pairs = pairs.indices.to_numpy(), len(pairs.dictionary)
                held = pa.array(np.repeat(np.arange(len(texts)), n_links) * max(n_pairs, 1) + links).unique().to_numpy() % max(n_pairs, 1)
                packed, ends = links.astype("<u4").tobytes(), (np.append(0, np.cumsum(n_links)) * 4).tolist()
                columns = [batch.column(0)[part], *counts.T, n_links, digests, [packed[a:b] for a, b in zip(ends, ends[1:])]]
                documents = pa.StructArray.from_arrays([pa.array(x, field.type) for x, field in zip(columns, kinds[-1])], fields=list(kinds[-1]))
                for size, values in ((n_pairs, [np.arange(n_pairs), pairs.dictionary, np.bincount(held, minlength=n_pairs), None]),
                                     (len(texts), [None, None, None, documents])):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(size, task)), *(
                        pa.nulls(size, kind) if x is None else x if isinstance(x, pa.Array) else pa.array(x, kind)
                        for x, kind in zip(values, kinds[1:]))], names=schema.names)
                task += 1

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
    kinds = [field.type for field in to_arrow_schema(schema)]
    runs = stored(rows.mapInArrow(find, schema), "aligned-texts")
    sent = runs.where("place IS NOT NULL").drop("document")
    pairs = sent.groupBy("pairs").agg(F.sum("documents").alias("documents"))
    first_id = F.shiftright("pairs", 32)
    best = pairs.groupBy(first_id.alias("a")).agg(F.max("documents").alias("most"))
    pairs = stored(pairs.withColumn("a", first_id).join(best, "a").select(
        "a", F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b"), "documents", (F.col("documents") == F.col("most")).alias("is_best"),
        "pairs"), "id-pairs")
    totals = sent.select("run", "place", "pairs").join(pairs, "pairs").select(
        (F.col("run") * 2).alias("step"), "place", (F.col("documents") * 2 + F.col("is_best").cast("long")).alias("total"))
    texts = runs.where("place IS NULL").select((F.col("run") * 2 + 1).alias("step"), "document")
    aligned = (totals.unionByName(texts, allowMissingColumns=True).repartition(F.shiftright("step", 1)).sortWithinPartitions("step")
               .mapInArrow(lambda batches: finished_runs(batches, out.names), out))
    return aligned, pairs.drop("pairs")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in each document.

    ``tokenizers`` is the folder with both files; it defaults to the environment
    variable TOKENIZER_DIR.
    """
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in (FIRST, SECOND)]
    aligned, _ = align_documents(read_table(spark, folder, "documents"), *paths)
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
