"""Find personal data: exact patterns, and a character tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their standard forms.  The tagger is trained on those spans, some rewritten into
forms that the patterns do not know.  It reads overlapping windows; every kind has
a digit or an at sign, which may be written as a word, so windows without either hold
no span and are not read.  Spans that a window's edge cuts are joined across windows.
The spans of all windows of a text are then reconciled: the set without overlaps
that has the largest total weight stays.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import stored
from ledgerlake.llm.char_tagger import WINDOW, CharTagger, encode, tags_of
from ledgerlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# The tagger is trained on at most this many distinct windows, picked by a hash of their text.
MAX_WINDOWS = 1500
STRIDE = WINDOW // 2
_SIGN = re.compile("[0-9@]")
# The signs of an e-mail address, also written as words: "name at host dot org", "name(at)host.org".
_AT = re.compile(r"@|[(\[{<] ?at ?[)\]}>]|(?<=\w)\s+at\s+(?=\w)", re.IGNORECASE)
_DOT = re.compile(r"(?<=\w)(?:\.| ?[(\[{<] ?dot ?[)\]}>] ?|\s+dot\s+)(?=\w)", re.IGNORECASE)
# An address has at most this many characters on each side of its at sign.
_SIDE = 254
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign outwards, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(kind, start, end)`` of all patterns, by start, then kind."""
    if not _SIGN.search(text):
        return []
    out = [(0, *span) for span in _emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out, key=lambda x: (x[1], x[0]))


def candidate_windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit, or words around an at sign."""
    steps = {m.start() // STRIDE for m in re.finditer("[0-9]", text)}
    for sign in _AT.finditer(text):
        first = text.rfind(" ", max(sign.start() - _SIDE, 0), sign.start()) + 1 or max(sign.start() - _SIDE, 0)
        last = text.find(" ", sign.end(), sign.end() + _SIDE)
        steps.update(range(first // STRIDE, (min(sign.end() + _SIDE, len(text)) if last < 0 else last) // STRIDE + 1))
    return sorted({max(step - back, 0) * STRIDE for step in steps for back in (0, 1) if step * STRIDE < len(text)})


_SPANS = "array<struct<kind: int, start: long, end: long>>"


def _span_array(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
    kind = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.array([[dict(zip(("kind", "start", "end"), x)) for x in row] for row in rows], pa.list_(kind))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, its pattern ``spans`` and its candidate ``windows`` for the tagger."""
    def run(batches: Iterator[pa.RecordBatch]):
        window = pa.struct([("start", pa.int64()), ("text", pa.string())])
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _span_array([find_patterns(text) for text in texts]),
                 pa.array([[{"start": i, "text": text[i:i + WINDOW]} for i in candidate_windows(text)] for text in texts],
                          pa.list_(window))], names=["id", "spans", "windows"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(
        f"spans {_SPANS}, windows array<struct<start: long, text: string>>")])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def disguise(kind: int, value: str, rng: random.Random) -> str:
    """The same personal data in a form that the patterns do not know."""
    if kind == 0:
        if rng.random() < 0.6:  # other names, so that the tagger learns the form and not the corpus's addresses
            a, b, c = ("".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))) for _ in range(3))
            value = f"{rng.choice([a, f'{a}.{b}', f'{a[0]}_{b}'])}@{c}.{rng.choice(['com', 'org', 'net', 'de', 'co.uk'])}"
        return value.replace("@", rng.choice([" at ", "(at)", " @ "]))
    if kind == 3:
        digits = re.sub("[^0-9]", "", value)[-10:]
        a, b, c = digits[:-7], digits[-7:-4], digits[-4:]
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}"])
    return value


def train(windows: list[tuple[str, list[tuple[int, int, int]]]], seed: int = 2, **options) -> CharTagger:
    """Train the tagger on windows with labelled spans, each also with its spans disguised."""
    rng, x, y = random.Random(seed), [], []
    for text, spans in windows:
        x.append(encode(text))
        y.append(tags_of(spans))
        if any(kind in (0, 3) for kind, *_ in spans) and all(start >= 0 and end <= WINDOW for _, start, end in spans):
            out, moved, at = "", [], 0
            for kind, start, end in spans:
                if start >= at:
                    out += text[at:start]
                    new = disguise(kind, text[start:end], rng)
                    moved.append((kind, len(out), len(out) + len(new)))
                    out, at = out + new, end
            x.append(encode(out + text[at:]))
            y.append(tags_of(moved))
    return CharTagger(len(KINDS)).fit(np.array(x), np.array(y), **options) if x else CharTagger(len(KINDS))


def reconcile(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
    """The non-overlapping spans with the largest total weight."""
    spans = sorted({(end, start, kind): weight for kind, start, end, weight in sorted(spans, key=lambda x: x[3])}.items())
    ends, best = [x[0][0] for x in spans], [(0.0, None)]
    for i, ((end, start, kind), weight) in enumerate(spans):
        before = int(np.searchsorted(ends[:i], start, "right"))
        taken = best[before][0] + weight
        best.append((taken, (before, (kind, start, end))) if taken > best[i][0] else (best[i][0], None))
    out, i = [], len(spans)
    while i:
        if best[i][1]:
            i, span = best[i][1]
            out.append(span)
        else:
            i -= 1
    return out[::-1]


def whole_spans(windows: list[tuple[int, str]], found: list[list]) -> list[tuple[int, int, int, float]]:
    """The plausible spans in a text's ``windows``, those that an edge cuts joined across neighbouring windows."""
    out, cut, stretch, begin, last = [], [], "", 0, None
    for (start, text), spans in zip(windows, found):
        if last is None or start - last != STRIDE:
            stretch, begin, cut = "", start, []
        stretch, last, before, cut = stretch[:start - begin] + text, start, cut, []
        for kind, a, b, weight in spans:
            if b > len(text):
                continue
            a, b = start + a, start + b
            if a == start > 0:
                head = next((x for x in before if x[0] == kind and x[1] < a), None)
                if not head:
                    continue
                a, weight = head[1], head[3] + weight
            if b == start + WINDOW:
                cut.append((kind, a, b, weight))
            elif _plausible(kind, a - begin, b - begin, stretch):
                out.append((kind, a, b, weight))
    return out


def _plausible(kind: int, start: int, end: int, text: str) -> bool:
    """Whether a tagged span stands alone, has its kind's signs, and passes a card's checksum."""
    around, span = text[max(start - 1, 0):start] + text[end:end + 1], text[start:end]
    digits = re.sub("[^0-9]", "", span)
    if any(map(str.isalnum, around)):
        return False
    if kind == 0:
        sign = _AT.search(span)
        return bool(sign and sign.start() and _DOT.search(span, sign.end()))
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else bool(digits)


def add_tagged(scanned: DataFrame, model: CharTagger) -> DataFrame:
    """Add ``tagged``: what the tagger finds outside the pattern spans."""
    shared = scanned.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        tagger = shared.value
        for batch in batches:
            windows = [(i, w["start"], w["text"]) for i, row in enumerate(batch.column(2).to_pylist()) for w in row]
            found: dict[int, list] = {}
            for first in range(0, len(windows), 1024):
                part = windows[first:first + 1024]
                for (i, start, text), spans in zip(part, tagger.decode(np.array([encode(text) for *_, text in part]))):
                    found.setdefault(i, []).append(((start, text), spans))
            known = batch.column(1).to_pylist()
            tagged = [[x for x in reconcile(whole_spans(*zip(*found[i])) if i in found else []) if all(x[2] <= s["start"] or x[1] >= s["end"] for s in known[i])]
                      for i in range(len(known))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _span_array(tagged)], names=["id", "spans", "tagged"])

    return scanned.mapInArrow(run, T.StructType([*scanned.schema.fields[:2], T.StructField("tagged", scanned.schema["spans"].dataType)]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Per document ``id``, ``spans`` of the patterns and ``tagged`` spans of the trained tagger.

    Positions are code points, ends exclusive.  Null and empty texts have no spans;
    without any digit or at sign in the table the tagger stays untrained and unused.
    """
    scanned = stored(scan(docs, id_col, text_col), "personal-data")
    inside = F.filter("spans", lambda s: (s.end > F.col("w.start")) & (s.start < F.col("w.start") + WINDOW))
    labels = F.transform(inside, lambda s: F.struct(s.kind.alias("kind"), (s.start - F.col("w.start")).alias("start"),
                                                    (s.end - F.col("w.start")).alias("end")))
    # Each text once, so that copies cannot fill the sample.
    windows = (scanned.select("spans", F.explode("windows").alias("w")).select("w.text", labels.alias("labels"))
               .groupBy("text").agg(F.min("labels").alias("labels")).orderBy(F.xxhash64("text"), "text"))
    # Windows with an at sign written as a word are mostly plain prose, so they get a share of their own.
    signed = F.col("text").rlike(_SIGN.pattern)
    sample = windows.where(signed).limit(max_windows).collect() + windows.where(~signed).limit(max_windows // 4).collect()
    return add_tagged(scanned, train([(r["text"], [tuple(x) for x in r["labels"]]) for r in sample]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts per kind, and all spans as text."""
    def listed(spans):
        ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x.start, x.kind, x.end)))
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",")

    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.expr(f"size(filter(spans, x -> x.kind = {k}))").cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.concat("spans", "tagged")).alias("spans"))
