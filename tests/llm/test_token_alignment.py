"""Token alignment against a plain search over all pairs of tokens."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.token_alignment import FIRST, SECOND, align_documents, byte_characters, finished_runs

TEXTS = ["it's  a\n\n test \t of 123  things ", "<|endoftext|> <s> inside <0x0A>", "a\xa0  b　 c", " ", "", None, "x" * 700, "ünï 😀 çà",
         "!!\x0b ?? \x1c ..", "\r\n a \r\n", "don't 'salad", "  a  b ", "a▁b c", "a\x00b", "a \n", "a\n  b\n \n c  ", "same text here", "same text here"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (FIRST, SECOND)]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    return paths, first, second


def plainly_aligned(text, first, second):
    """Groups as text, token counts and links of one text, from the byte range of every token."""
    if not text:
        return "", 0, 0, 0, []
    byte_of, whole, sides = byte_characters(), f" {text}".encode(), []
    for side, ids in enumerate((first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text))):
        at, tokens = 0, []
        for i in ids:
            if side == 0:
                data = bytes(byte_of[c] for c in first.id_to_token(i))
            elif second.is_byte(i):
                data = bytes([int(second.id_to_piece(i)[3:5], 16)])
            else:
                data = second.id_to_piece(i).replace("▁", " ").encode()
            if whole[at:at + len(data)] != data:
                return "", 0, 0, 0, []
            tokens.append((i, at, at := at + len(data)))
        if at != len(whole):
            return "", 0, 0, 0, []
        sides.append(tokens)
    cuts = sorted({end for _, _, end in sides[0]} & {end for _, _, end in sides[1]})
    groups = ["|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in sides)
              for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, a, b in sides[0] for j, c, d in sides[1] if a < d and c < b]
    return ";".join(groups), len(sides[0]), len(sides[1]), len(groups), links


def test_alignment_equals_a_plain_search(spark, tokenizers):
    paths, first, second = tokenizers
    rng = random.Random(13)
    texts = TEXTS + ["".join(rng.choices(["word", " ", "the", "é", ".", "\n", "ing", "9", "  ", "日本"], k=rng.choice([5, 40]))) for _ in range(80)]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, `a.run` int")
    aligned, pairs = align_documents(docs.repartition(3), *paths, group_bytes=300)
    rows = {row["id"]: row for row in aligned.collect()}
    assert len(rows) == len(texts) + 1
    plain = {i: plainly_aligned(text, first, second) for i, text in [*enumerate(texts), (None, "no id")]}
    held = collections.Counter(pair for *_, links in plain.values() for pair in set(links))
    most = collections.defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert {(r["a"], r["b"]): (r["documents"], r["is_best"]) for r in pairs.collect()} == {p: (n, n == most[p[0]]) for p, n in held.items()}
    for i, (groups, n_a, n_b, n_groups, links) in plain.items():
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(rows[i]) == (i, n_a, n_b, n_groups, len(links), digest, sum(held[p] == most[p[0]] for p in links),
                                  sum(held[p] for p in links)), texts[i or 0]


def test_tables_without_tokens(spark, tokenizers):
    docs = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    aligned, pairs = align_documents(docs, *tokenizers[0])
    assert [tuple(row) for row in aligned.collect()] == [(1, 0, 0, 0, 0, "", 0, 0)] * 2 and pairs.count() == 0
    assert align_documents(docs.where(F.lit(False)), *tokenizers[0])[0].count() == 0


def test_runs_are_finished_one_at_a_time():
    kind = pa.struct({"id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
                      "groups_sha256": pa.string(), "links": pa.binary()})
    rows, taken = [], 0
    for run in range(50):  # pair p of a run is in p + run documents, and best if p is odd
        rows += [(2 * run, place, 2 * (place + run) + place % 2, None) for place in (2, 0, 1)]
        rows += [(2 * run + 1, None, None, (10 * run + i, 1, 1, 1, len(links), "", np.array(links, "<u4").tobytes()))
                 for i, links in enumerate([[0, 1, 1, 2], [], [2]])]

    def batches():
        nonlocal taken
        for start in range(0, len(rows), 4):
            taken += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows[start:start + 4]), [pa.int64()] * 3 + [kind])], names=["step", "place", "total", "document"])

    found = {}
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    for batch in finished_runs(batches(), names):
        found |= {row["id"]: (row["n_best"], row["count_sum"]) for row in batch.to_pylist()}
        assert taken <= max(found) // 10 * 6 // 4 + 2
    assert found == {10 * run + i: x for run in range(50) for i, x in enumerate([(2, 4 + 4 * run), (0, 0), (0, 2 + run)])}
