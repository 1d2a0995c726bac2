"""Token files and their wavelet matrices against plain arrays and the tokenizer library."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from ledgerlake.llm import token_files
from ledgerlake.llm.encoding import encoder, text_groups
from ledgerlake.llm.wavelet import TokenFile, write_matrix

TEXTS = ["it's  a\n\n test \t of 123  things ", "<|endoftext|> inside", "a\xa0b　 c", " ", "", None, "x" * 5000, "ünï 😀 çà",
         "!!\x0b ?? \x1c ..", "same text", "same text", "word " * 20_000, "\r\n a \r\n", "don't 'salad", "Æ.Ö"]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


@pytest.mark.parametrize("size", [0, 1, 8, 65_536, 65_537, 200_001])
@pytest.mark.parametrize("top", [1, 2, 50_257, 70_000])
def test_matrix_answers_like_a_plain_array(size, top):
    rng, out = np.random.default_rng(size), io.BytesIO()
    values = (rng.zipf(1.3, size) % top).astype(np.uint32)
    assert write_matrix(values, pa.table({"id": [1]}), out) == len(out.getvalue())
    file = TokenFile(out)
    assert len(file) == size and (file.tokens() == values).all()
    for at in rng.integers(0, size, 8).tolist() if size else []:
        token = int(values[at])
        places = np.flatnonzero(values == token)
        assert file.token(at) == token and file.count(token) == len(places)
        assert file.count(token, at // 2, at) == ((places >= at // 2) & (places < at)).sum()
        assert file.find(token, len(places) // 2) == places[len(places) // 2] and file.find(token, len(places)) == -1
    assert file.count(2**31) == 0 and file.find(top + 1) == -1
    with pytest.raises(IndexError):
        file.token(size)


def test_encoded_words_join_to_the_ids_of_the_library():
    with open(tokenizer_path(), "rb") as file:
        data = file.read()
    for plain in (False, True):
        encode = encoder(data, plain)
        expected = [ids.tolist() for ids in encode.ids([text or "" for text in TEXTS])]
        for size in (10, 1 << 20):
            groups = list(text_groups(pa.array(TEXTS), size))
            assert [i for part, _ in groups for i in range(part.start, part.stop)] == list(range(len(TEXTS)))
            assert [ids.tolist() for _, texts in groups for ids in encode(texts)] == expected


def test_files_hold_all_documents_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path())
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "without id", None), (3, "a repeated id", "x"), (3, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.tokens` string").repartition(5)
    manifest = token_files.write_token_files(docs, tokenizer_path(), str(tmp_path), file_tokens=1000)
    got = sorted(map(tuple, token_files.read_token_files(manifest, str(tmp_path), T.LongType()).collect()), key=lambda row: row[1])
    assert [row[0] for row in got] == [None, *sorted(row[0] for row in rows if row[0] is not None)]
    at, left = 0, [(i, text) for i, text, _ in rows]
    for doc, start, n_tokens, check in got:
        ids = {text: np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4") for i, text in left if i == doc}
        text = next(text for text, x in ids.items() if (len(x), zlib.crc32(x.tobytes())) == (n_tokens, check))
        left.remove((doc, text))
        assert start == at
        at += n_tokens
    assert not left and manifest.count() > 2
    assert {row["file"] for row in manifest.collect()} == {name for name in os.listdir(tmp_path) if name.endswith(".wm")}


def test_an_empty_table_gives_no_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, tokenizer_path(), str(tmp_path))
    assert token_files.read_token_files(manifest, str(tmp_path), T.LongType()).count() == 0
