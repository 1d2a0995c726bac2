"""Write a corpus as files of token ids in document order, and read them back.

Documents are range-partitioned by id, so every file holds consecutive documents
and the files follow each other.  Each file is a wavelet matrix (``wavelet``), which
also answers how often and where a token occurs.  Files are written under temporary
names and renamed when complete; a manifest lists those that count.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import shared_files, shuffle_width, stored
from ledgerlake.llm.encoding import encoder, text_groups
from ledgerlake.llm.wavelet import TokenFile, write_matrix
from ledgerlake.session import work_path
from ledgerlake.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END = 2
# A file is closed once it holds this many tokens (about 32 MB).
FILE_TOKENS = 1 << 24
MANIFEST = "part int, number int, file string, documents long, tokens long, bytes long"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_token: int | None = END, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode ``docs`` into files below ``folder`` and return the manifest, one row per file.

    Documents come in ascending order of id, null ids first and repeated ids by their
    text's hash.  Null and empty texts have no tokens but the end token, which
    ``end_token=None`` leaves out.  Special tokens are recognised inside texts, as the
    tokenizer does by default, but none are added.  ``tokenizer`` is the path of a
    ``.json`` tokenizer file on the driver.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    system, path = shared_files(folder)
    system.create_dir(path, recursive=True)
    end = np.array([] if end_token is None else [end_token], "<u4")

    def run(batches: Iterator[pa.RecordBatch]):
        encode, task, number = encoder(model.value), TaskContext.get(), 0
        ids, tokens, ends, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            system, path = shared_files(folder)
            name = f"tokens-{task.partitionId():06d}-{number:05d}.wm"
            temporary = f"{path}/_temporary-{name}-{task.taskAttemptId()}"
            documents = pa.table({"id": pa.concat_arrays(ids), "end": np.cumsum(np.concatenate(ends))})
            with system.open_output_stream(temporary, compression=None) as out:
                n_bytes = write_matrix(np.concatenate(tokens), documents, out)
            system.move(temporary, f"{path}/{name}")
            row = task.partitionId(), number, name, len(documents), size, n_bytes
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names=names)

        for batch in batches:
            for part, texts in text_groups(batch.column(1)):
                ids.append(batch.column(0)[part])
                found = [x for text in encode(texts) for x in (text, end)]
                tokens.append(np.concatenate(found))
                ends.append(np.fromiter(map(len, found), np.int64, len(found)).reshape(-1, 2).sum(1))
                size += len(tokens[-1])
                if size >= file_tokens:
                    yield close()
                    ids, tokens, ends, size, number = [], [], [], 0, number + 1
        if tokens:
            yield close()

    names = [part.split()[0] for part in MANIFEST.split(", ")]
    kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    ordered = rows.repartitionByRange(shuffle_width(spark), "id", "hash").sortWithinPartitions("id", "hash")
    return stored(ordered.select("id", "text").mapInArrow(run, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, folder: str, id_type: T.DataType) -> DataFrame:
    """One row per document: ``id``, ``start`` (the tokens of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    width = shuffle_width(manifest.sparkSession)
    before = F.sum("tokens").over(Window.orderBy("part", "number")) - F.col("tokens")  # one small row per file
    files = manifest.select("file", before.alias("start"), F.row_number().over(Window.orderBy("part", "number")).alias("n"))

    def run(batches: Iterator[pa.RecordBatch]):
        system, path = shared_files(folder)
        for batch in batches:
            for name, first in zip(*(column.to_pylist() for column in batch.columns)):
                with system.open_input_file(f"{path}/{name}") as stream:
                    file = TokenFile(stream)
                    data = memoryview(file.tokens().tobytes())
                ends = file.documents["end"].to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                checks = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([file.documents["id"].combine_chunks(), pa.array(starts + first, pa.int64()),
                                                  pa.array(ends - starts, pa.int64()), pa.array(checks, pa.int64())],
                                                 names=["id", "start", "n_tokens", "ids_crc32"])

    schema = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL("start long, n_tokens long, ids_crc32 long")])
    return files.repartitionById(width, F.col("n") % width).select("file", "start").mapInArrow(run, schema)


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared working folder and return what they hold per document.

    ``tokenizer`` defaults to the byte-level tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    docs, target = read_table(spark, folder, "documents"), work_path(spark, "tokens")
    manifest = write_token_files(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), target)
    return read_token_files(manifest, target, docs.schema["doc_id"].dataType).withColumnRenamed("id", "doc_id")
