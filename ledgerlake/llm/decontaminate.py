"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders, all
other words are lower-cased and stripped of punctuation.  Names are also read as plain
words, so that unchanged wording matches in any case.  Windows of five template
words of the documents are hash-joined with those of the benchmark.  Windows that lie
at the same distance from the item's begin form a passage, joined with nearby ones
whose values agree.  It counts as a copy of the item when it covers at least 80 % of
the item's windows and the placeholders are consistent: each value in the item stands
for one value in the document and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import stored, utf8
from ledgerlake.llm.hashing import MIX, range_hashes
from ledgerlake.sources.tables import read_table

WINDOW = 5
SIMILARITY = 0.8
# Units that are recognised after a number.
UNITS = frozenset("""mm cm m km in ft yd mi inches inch feet foot yards miles mile metres meters metre meter
    kilometres kilometers mg g kg t lb lbs oz grams gram kilograms pounds pound ounces tons ml cl l litres liters
    litre liter gallons cups s sec min h hr hrs ms seconds second minutes minute hours hour days day weeks week
    months month years year percent % dollars dollar euros euro cents cent usd eur kmh mph km/h m/s w kw v""".split())
NUMBER, UNIT, NAME = 1, 2, 3
# Document windows are first looked up in a bit map of this many bits (16 MB), whatever the benchmark's size.
FILTER_BITS = 1 << 27
# Texts are scanned together up to this many bytes; longer ones in pieces that end at white space.
_PIECE = 1 << 20

_LETTER, _DIGIT, _PERCENT = 1, 2, 3
_CLASS = np.zeros(256, np.uint8)
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_CLASS[48:58], _CLASS[37] = _DIGIT, _PERCENT
_CHAR_BYTES = np.select([np.arange(256) < 192, np.arange(256) < 224, np.arange(256) < 240], [1, 2, 3], 4)
_STOPS = np.isin(np.arange(256), list(b".!?:;|"))

@dataclass
class Words:
    """The words of one or more texts: byte ranges, hashes of the template and placeholder types.

    ``readings`` holds the same hashes where title-case words that begin a line are
    plain words, and where all title-case words are.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    kinds: np.ndarray
    readings: tuple[np.ndarray, ...]

    def values(self, start: int, width: int) -> list[str]:
        """The words of a window in lower case."""
        return [self.data[self.starts[i]:self.ends[i]].decode().lower() for i in range(start, start + width)]

    def slots(self, start: int, width: int) -> list[str | None]:
        """The values that stand behind the placeholders of a window, null for other words."""
        return [x if kind else None for x, kind in zip(self.values(start, width), self.kinds[start:start + width])]

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and hashes of the windows, for each reading those that differ from the ones before."""
        seen = []
        for hashes in (self.hashes, *self.readings):
            found = windows(hashes, width)
            new = np.ones(len(found), bool)
            for other in seen:
                new &= found != other
            seen.append(found)
            at = np.flatnonzero(new)
            yield at, found[at]


def _lower(data: bytes) -> bytes:
    """The text in lower case, with every character as many bytes long as before."""
    if data.isascii():
        return data.lower()
    text = data.decode()
    lower = text.lower().encode()
    if len(lower) != len(data):
        lower = "".join(x if len(x.encode()) == len(c.encode()) else c for c in text for x in [c.lower()]).encode()
    return lower


def _scan(data: bytes) -> tuple[np.ndarray, ...]:
    """Starts, ends, hashes, first byte's class and title case of the words of one piece, its stops and line breaks."""
    raw, lower = np.frombuffer(data, np.uint8), np.frombuffer(_lower(data), np.uint8)
    kind = _CLASS[raw]
    inner = np.flatnonzero((raw[1:-1] == 46) | (raw[1:-1] == 44)) + 1
    kind[inner[(kind[inner - 1] == _DIGIT) & (kind[inner + 1] == _DIGIT)]] = _DIGIT  # 1,250.5 is one number
    change = kind[1:] != kind[:-1]
    starts = np.flatnonzero(np.r_[True, change] & (kind > 0))
    ends = np.flatnonzero(np.r_[change, True] & (kind > 0)) + 1
    upper = np.r_[0, np.cumsum(raw != lower, dtype=np.int32)]
    first = np.minimum(starts + _CHAR_BYTES[raw[starts]], ends)
    title = (upper[starts] < upper[first]) & (upper[first] == upper[ends]) & (first < ends)
    return starts, ends, range_hashes(lower, starts, ends), kind[starts], title, np.flatnonzero(_STOPS[raw]), np.flatnonzero(raw == 10)


_UNIT_HASHES = np.sort(np.concatenate([_scan(unit.encode())[2][:1] for unit in sorted(UNITS)]))
_PLACEHOLDERS = np.array([0, 1, 2, 3], np.uint64) * MIX


def template(data: bytes, begins: np.ndarray | tuple = (0,)) -> Words:
    """The template of a UTF-8 text, or of several that start at the bytes ``begins``.

    Words are runs of letters or of digits, so ``5km`` is a number and a unit.
    A unit counts as one after a number.  Title-case words are names unless they
    begin a sentence or a text.
    """
    parts, at = [], 0
    while at < len(data):
        end = at + _PIECE
        if end < len(data):
            end = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end)) + 1 or end
            while data[end] & 0xC0 == 0x80:  # not inside a character
                end -= 1
        starts, ends, *more, stops, breaks = _scan(data[at:end])
        parts.append((starts + at, ends + at, *more, stops + at, breaks + at))
        at = end
    starts, ends, hashes, first, title, stops, breaks = (np.concatenate(x) for x in zip(*parts or [_scan(b" ")]))
    number = first == _DIGIT
    after_number = np.r_[False, number][:len(number)]
    before = np.r_[0, ends][:len(ends)]
    sentence, line = (np.searchsorted(x, starts) > np.searchsorted(x, before) for x in (stops, breaks))
    opening = np.searchsorted(starts, begins)
    sentence[opening[opening < len(starts)]] = True
    unit = np.zeros(len(number), bool)
    unit[after_number] = np.isin(hashes[after_number], _UNIT_HASHES)
    kinds = np.where(number, NUMBER, np.where(unit, UNIT, np.where(title & ~sentence, NAME, 0)))
    typed = np.where(kinds > 0, _PLACEHOLDERS[kinds], hashes)
    name = kinds == NAME
    return Words(data, starts, ends, typed, kinds, tuple(np.where(plain, hashes, typed) for plain in (name & line, name)))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` template words."""
    out = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:len(out) + i]) * MIX
        out ^= out >> np.uint64(29)
    return out


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """All template windows of the benchmark, in each reading of its names; an item below five words is one shorter window."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = template(text)
                width = min(WINDOW, len(words.hashes))
                total, plain = len(words.hashes) - width + 1, bool((words.kinds == 0).any())
                rows += [(item, h, i, words.slots(i, width), total, width, plain) for at, found in (words.windows(width) if width else ())
                         for i, h in zip(at.tolist(), found.view(np.int64).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 7, [
                    batch.schema.field(0).type, pa.int64(), pa.int32(), pa.list_(pa.string()), pa.int32(), pa.int32(), pa.bool_()])],
                names=["item", "hash", "at", "slots", "windows", "width", "plain"])

    schema = T.StructType([T.StructField("item", items.schema[id_col].dataType), T.StructField("hash", T.LongType()),
                           T.StructField("at", T.IntegerType()), T.StructField("slots", T.ArrayType(T.StringType())),
                           T.StructField("windows", T.IntegerType()), T.StructField("width", T.IntegerType()),
                           T.StructField("plain", T.BooleanType())])
    return items.select(F.col(id_col), F.col(text_col).cast("string")).distinct().mapInArrow(run, schema)


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit per possible slot of a window hash, set for the benchmark's windows."""
    slot = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        bits = np.frombuffer(row["bits"], np.uint8)
        out[(row["part"] - 1) * len(bits):][:len(bits)] = bits
    return out


def _one_to_one(slots: Column) -> Column:
    """Whether each value of the item stands for one value of the document and the other way round."""
    sides = [F.size(F.array_distinct(F.transform(slots, side))) for side in (lambda x: x.slots, lambda x: x.seen)]
    return (F.size(slots) == sides[0]) & (F.size(slots) == sides[1])


def _joined(passage: Column, other: Column) -> Column:
    """The passage with another alignment's windows, if those are new and the values of both agree."""
    slots = F.array_union(passage.slots, other.slots)
    more = F.size(F.array_except(other.found, passage.found)) > 0
    return F.when(more & _one_to_one(slots), F.struct(
        F.least(passage.first_word, other.first_word).alias("first_word"),
        F.array_union(passage.found, other.found).alias("found"), slots.alias("slots"))).otherwise(passage)


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          similarity: float = SIMILARITY) -> DataFrame:
    """Passages of benchmark ``items`` in ``docs``, one row each.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (of the passage's template),
    ``similarity`` (share of the item's windows found) and ``changed`` (number of
    placeholders with another value than in the item).  An item without a plain word,
    such as ``42``, is found only with its own values.  Null and empty texts, in
    either table, match nothing; repeated rows are reported once.
    """
    spark = docs.sparkSession
    known = stored(benchmark_windows(items), "benchmark-windows")
    widths = sorted(row[0] for row in known.select("width").distinct().collect())  # at most five values
    bits = spark.sparkContext.broadcast(_bit_map(known))

    def search(texts: list[bytes], first: int):
        """Windows of some texts, scanned as one, that the benchmark may hold."""
        begins, table = np.cumsum([0, *(len(text) + 1 for text in texts)]), bits.value
        words = template(b"\n".join(texts), begins)
        text_of = np.searchsorted(begins, words.starts, "right") - 1
        offset = np.searchsorted(words.starts, begins)
        for width in widths:
            for at, found in words.windows(width):
                slot = found & np.uint64(FILTER_BITS - 1)
                hits = np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                hits = hits[text_of[at[hits]] == text_of[at[hits] + width - 1]]
                for i, text, value in zip(at[hits].tolist(), text_of[at[hits]].tolist(), found[hits].view(np.int64).tolist()):
                    yield first + text, value, i - int(offset[text]), words.values(i, width)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows, texts, size = [], [], 0
            for i, text in enumerate(values := utf8(batch.column(1))):
                texts.append(text)
                size += len(text)
                if size > _PIECE // 2 or i == len(values) - 1:
                    rows += search(texts, i + 1 - len(texts))
                    texts, size = [], 0
            at, hashed, starts, slots = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(hashed, pa.int64()),
                 pa.array(starts, pa.int32()), pa.array(slots, pa.list_(pa.string()))],
                names=["doc", "hash", "word", "seen"])

    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("hash", T.LongType()),
                           T.StructField("word", T.IntegerType()), T.StructField("seen", T.ArrayType(T.StringType()))])
    found = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)
    pairs = F.filter(F.arrays_zip("slots", "seen"), lambda x: x.slots.isNotNull())
    # An item of placeholders alone would match everything of their kinds, so its values must be unchanged.
    alignments = (found.join(known, "hash").where(F.col("plain") | (F.col("slots") == F.col("seen"))).groupBy("doc", "item", (F.col("word") - F.col("at")).alias("start")).agg(
                      F.min("word").alias("first_word"), F.first("windows").alias("windows"),
                      F.collect_set("at").alias("found"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"))
                  .where(_one_to_one(F.col("slots"))))
    # Words added or left out shift the rest of a copy, so it goes on in an alignment that begins nearby.
    near = Window.partitionBy("doc", "item").orderBy("start").rangeBetween(-WINDOW, WINDOW)
    part = F.struct((-F.size("found")).alias("order"), "start", "first_word", "found", "slots")
    passages = (alignments.withColumn("near", F.collect_list(part).over(near))
                .where(F.size(F.array_distinct(F.flatten("near.found"))) / F.col("windows") >= similarity)
                .withColumn("whole", F.aggregate(F.array_sort("near"), F.struct("first_word", "found", "slots"), _joined))
                .withColumn("similarity", F.size("whole.found") / F.col("windows"))
                .where(F.col("similarity") >= similarity))
    # A copy is reported once, by the alignment that finds most of it.
    rank = F.struct("similarity", F.size("found"), -F.col("start"))
    return (passages.withColumn("rank", rank).withColumn("best", F.max("rank").over(near)).where("rank = best")
            .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "whole.first_word", "similarity",
                    F.size(F.filter("whole.slots", lambda x: x.slots != x.seen)).alias("changed")))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that hold a benchmark item; rows without an id stay."""
    found = leaks(docs, items, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a benchmark item in the documents."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
