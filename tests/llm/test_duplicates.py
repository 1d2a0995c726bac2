"""Exact and near duplicates against brute force, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm import components, exact_dedup, simhash

SCHEMA = "doc_id long, text string, row string, c0 int"


def made_up_docs() -> list[tuple]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    docs = [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 5, 40, 300]))) for _ in range(120)]
    docs += [text.replace(" ", "\n\t", 1) for text in docs[:30]] + [docs[50]] * 60
    docs += [text + f" end{i}" for i, text in enumerate(t for t in docs[:120] if len(t) > 800)]
    docs += ["Ünï ÀB", "ünï àb", "a b", "a b", " a b", None, None, "", "long " * 50_000]
    rows = [(i, text, "x", i) for i, text in enumerate(docs)]
    return rows + [rows[3], rows[3], (None, docs[5], "x", 0), (None, "only without id", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).repartition(5)


def normalised(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_exact_groups_match_brute_force(docs):
    groups = {}
    for doc_id, text, *_ in made_up_docs():
        groups.setdefault(normalised(text), []).append(doc_id)
    keep = {text: min((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    for bits in (64, 3):  # with three bits, most texts share a key and are told apart by their bytes
        keys = exact_dedup.text_keys(docs, bits=bits)
        index = exact_dedup.build_index(docs, keys, bucket_bytes=2000, bits=bits)
        got = {r["index_sha256"]: (r["doc_id"], r["index_copies"]) for r in index.collect()}
        assert got == {hashlib.sha256(t.encode()).hexdigest(): (keep[t], len(ids)) for t, ids in groups.items()}


def test_drop_copies_keeps_columns_and_handles_an_empty_table(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({normalised(row[1]) for row in made_up_docs()})
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_copies_in_many_batches_are_dealt_to_all_owners(spark):
    rows = [(i, f"text {i % 200} " + "word " * 50) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    index = exact_dedup.build_index(docs, exact_dedup.text_keys(docs))
    per_owner = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_owner) == 200 and len(per_owner) == 8 and max(per_owner) < 60


def test_bytes_sent_count_copies_once_per_batch(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BATCH_ROWS", 10)
    docs = spark.createDataFrame([(i, "often" if i < 60 else f"rare{i}") for i in range(99)], "doc_id long, text string")
    weights = exact_dedup.sent_bytes(exact_dedup.text_keys(docs))
    assert weights.sum() == 10 * len("often") + 39 * len("rare60")


def test_directory_doubles_only_where_buckets_are_overfull():
    weights = np.ones(64)
    weights[5] = 100
    buckets = exact_dedup.grow_directory(weights, 20)
    totals = np.bincount(buckets, weights)
    assert buckets[5] == 5 and (totals[totals > 20] == 100).all()
    assert len(set(buckets)) < 12 and (np.diff(buckets) >= 0).all()


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_groups_match_brute_force(docs):
    rows = [r for r in made_up_docs() if len(r[1] or "") < 10_000]
    got = {(r["id"], r["fp"] % (1 << 64)): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, fingerprint(text)) for i, text, *_ in rows]
    assert {p for p in got if p[0] in dict(prints)} == set(prints)
    everything = list(got)
    group = {p: {p} for p in everything}
    for a in everything:
        for b in everything:
            if (a[1] ^ b[1]).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    for p in everything:
        assert got[p] == min((i for i, _ in group[p] if i is not None), default=None)


def test_near_dedup_keeps_one_of_each_group(spark, docs):
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).where("id is not null").collect()}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {None} == groups
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_links_lose_no_connection(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(60)]
    dense = [prints[0] ^ 1 << rng.randrange(40) ^ 1 << rng.randrange(40) for _ in range(300)]
    prints += dense + [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for p in prints[:60] for _ in range(3)]
    values = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), distance)
    for limit in (0, 10**6):  # by rounds of star contraction, and in one task
        roots = {r["node"]: r["root"] for r in components.components(found, limit).collect()}
        label = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a in values:
                low = min(label[b] for b in values if ((a ^ b) % (1 << 64)).bit_count() <= distance)
                changed |= low < label[a]
                label[a] = min(low, label[a])
        assert {v: roots.get(v, v) for v in values} == label
