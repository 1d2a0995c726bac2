"""Token counts with a digest cache, so that each distinct text is encoded once.

Counts are stored by the digest of the content and the digest of the tokenizer
file.  Documents are joined with the stored counts; only distinct texts without
one are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import stored, utf8
from ledgerlake.session import work_path
from ledgerlake.sources.tables import read_or_empty, read_table

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
CACHE_SCHEMA = "content_sha256 binary, tokenizer_sha256 string, n_tokens long"
_KNOWN_CHUNKS = 500_000
_GROUP = 1 << 20
_CHUNK = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
# White space other than the four characters above, by any definition.
_OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]")


class TokenCounter:
    """Counts tokens as the library does for a ``.json`` or ``.model`` file.

    A byte-level tokenizer never joins text across the start of white space, so
    counts of white-space-delimited chunks are remembered and summed.  Texts with
    special tokens or rare white space, and other tokenizers, are encoded whole.
    """

    def __init__(self, name: str, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.known: dict[str, int] = {}
        self.special = None
        if name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            self.model = SentencePieceProcessor(model_proto=data)
            self.encode = lambda texts: [len(ids) for ids in self.model.encode(texts, num_threads=1)]
            return
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_buffer(data)
        self.model.no_truncation()
        self.model.no_padding()
        self.encode = lambda texts: [len(x) for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        spec = json.loads(data)
        split = spec.get("pre_tokenizer") or {}
        if (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                and not spec.get("normalizer")):
            words = [re.escape(token["content"]) for token in spec.get("added_tokens") or []]
            self.special = re.compile("|".join([*words, _OTHER_SPACE.pattern]))

    def __call__(self, texts: list[str]) -> list[int]:
        whole = [i for i, text in enumerate(texts) if self.special is None or self.special.search(text)]
        counts = dict(zip(whole, self.encode([texts[i] for i in whole])))
        chunks = {i: _CHUNK.findall(text) for i, text in enumerate(texts) if i not in counts}
        if len(self.known) > _KNOWN_CHUNKS:
            self.known.clear()
        new = list(set().union(*chunks.values()).difference(self.known))
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            self.known.update(zip(part, self.encode(part)))
        counts |= {i: sum(map(self.known.__getitem__, parts)) for i, parts in chunks.items()}
        return [counts[i] for i in range(len(texts))]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, n_bytes, n_tokens)`` per document, from the cache at ``cache``.

    ``tokenizer`` is the path of a tokenizer file on the driver; its content is
    sent to the tasks.  Null texts count as empty and have no tokens.  Repeated
    texts and rows share one cache entry.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        data = file.read()
    version, name, model = hashlib.sha256(data).hexdigest(), os.path.basename(tokenizer), spark.sparkContext.broadcast(data)
    content = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = stored(docs.select(F.col(id_col).alias("id"), F.octet_length(content).cast("long").alias("n_bytes"),
                               F.unhex(F.sha2(content, 256)).alias("content_sha256")), "token-keys")

    def counts() -> DataFrame:
        known = read_or_empty(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer_sha256") == version)
        return known.groupBy("content_sha256").agg(F.max("n_tokens").alias("n_tokens"))

    def distinct(batches: Iterator[pa.RecordBatch]):
        """Each text of a batch once, so that frequent copies do not meet in one task."""
        for batch in batches:
            texts = list(dict.fromkeys(utf8(batch.column(0))))
            yield pa.RecordBatch.from_arrays([pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], names=["content_sha256", "text"])

    def encode(batches: Iterator[pa.RecordBatch]):
        counter, seen = TokenCounter(name, model.value), set()
        for batch in batches:
            new = {d: i for i, d in enumerate(batch.column(0).to_pylist()) if d not in seen}
            seen.update(new)
            texts = batch.column(1).take(pa.array(list(new.values()), pa.int64())).to_pylist()
            found, start, size = [], 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size > _GROUP or end == len(texts):
                    found += counter(texts[start:end])
                    start, size = end, 0
            yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.binary()), pa.array([version] * len(new), pa.string()),
                                              pa.array(found, pa.int64())], names=["content_sha256", "tokenizer_sha256", "n_tokens"])

    missing = keyed.select("content_sha256").distinct().join(counts(), "content_sha256", "left_anti")
    texts = docs.select(F.col(text_col).cast("string")).mapInArrow(distinct, "content_sha256 binary, text string")
    (texts.repartition("content_sha256").join(missing.hint("shuffle_hash"), "content_sha256", "left_semi")
     .mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache))
    return keyed.join(counts(), "content_sha256").select("id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` defaults to the byte-level tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.  The run starts with an empty cache.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return (count_tokens(read_table(spark, folder, "documents"), tokenizer, work_path(spark, "token-cache"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
