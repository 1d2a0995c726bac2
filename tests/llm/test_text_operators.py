"""The other text operators against brute force, round trips and held-out data."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, language_model, licences, mixing, personal_data, quality, token_counts, warc

SCHEMA = "doc_id long, text string, source string, size string, row int"


def docs_of(spark, texts, sources=None):
    rows = [(i, text, sources[i % len(sources)] if sources else "s", "clash", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "without id", None, None, None)], SCHEMA).repartition(3)


QUESTION = "Last week Anna Berg drove 120 km in 3 hours and then rested before she met Carl at the old harbour"


def test_changed_questions_are_found_and_others_are_not(spark):
    filler = "some other words stand here and there without any meaning at all"
    texts = [f"{filler} {QUESTION} {filler}", f"{filler}. {QUESTION.replace('120', '85').replace('Carl', 'Omar')} {filler}",
             QUESTION.upper(), filler, None, "", "12 " * 3000,
             QUESTION.replace("120 km in 3", "7 km in 7"),  # one value for two is not a renaming
             QUESTION[:40]]
    items = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "tiny item"), (4, "")], "item_id int, text string")
    docs = docs_of(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontaminate.leaks(docs, items).collect()}
    assert found.pop((0, 1)) == 0 and found.pop((1, 1)) == 2 and found.pop((2, 1)) == 0
    assert not {doc for doc, _ in found} & {3, 4, 5, 6, 7, 8}
    kept = decontaminate.drop_leaks(docs, items)
    assert kept.columns == docs.columns and {None, 3, 4, 5, 6, 7, 8} <= {r["doc_id"] for r in kept.collect()}
    assert decontaminate.leaks(docs.limit(0), items).count() == decontaminate.leaks(docs, items.limit(0)).count() == 0


def test_items_with_repeating_patterns_are_found(spark):
    asked = ["what is the sum of 3, 8, 12, 7, 9, 15",
             "so Alice has 3 apples, Bob has 4 apples, Carol has 5 apples",
             "in the year " + " ".join(f"then {w} came to the house" for w in "one two three four five six seven eight".split())]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    texts = [f"before it {text} and after it" for text in asked]
    texts += [texts[1].replace("Bob", "Omar").replace("5", "6"), texts[2].replace("four came", "four really came"),
              texts[1].replace("4", "3")]  # one value for two is not a renaming
    found = sorted((r["doc_id"], r["item_id"], r["first_word"], r["changed"]) for r in decontaminate.leaks(docs_of(spark, texts), items).collect())
    assert found == [(0, 0, 2, 0), (1, 1, 2, 0), (2, 2, 2, 0), (3, 1, 2, 2), (4, 2, 2, 0)]


def test_items_are_found_in_any_case_and_after_any_text(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Where did Anna Berg meet Carl Holm in May?")], "item_id int, text string")
    texts = ["no stop at the end", "Who wrote Hamlet?", "A heading\nWho wrote Hamlet?", "A heading\nWho wrote Macbeth?",
             "where did anna berg meet carl holm in may", "WHERE DID ANNA BERG MEET CARL HOLM IN MAY?", "who wrote it"]
    docs = docs_of(spark, texts).coalesce(1)
    found = sorted((r["doc_id"], r["item_id"], r["changed"]) for r in decontaminate.leaks(docs, items).collect())
    assert found == [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 2, 0), (5, 2, 0)]


def test_items_without_plain_words_need_their_own_values(spark):
    items = spark.createDataFrame([(1, "42"), (2, "3 8 12 7 9 15"), (3, "to 7")], "item_id int, text string")
    texts = ["I have 7 apples here", "the answer is 42 again", "sums of 3 8 12 7 9 15 here", "sums of 2 4 6 8 10 11 here", "from 5 to 9"]
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs_of(spark, texts), items).collect()} == {(1, 1), (2, 2), (4, 3)}


def test_word_hashes_do_not_depend_on_what_stands_around_them():
    text = "Übung macht den Meister, 1,250.5 km weit! " * 60_000  # several pieces long
    words = decontaminate.template(text.encode())
    assert len(set(words.hashes.tolist())) <= 9 and len(words.hashes) == 7 * 60_000


def test_mix_meets_targets_and_splits_blocks_exactly(spark):
    rng = random.Random(8)
    texts = [None, ""] + ["w " * rng.choice([1, 30, 400]) for _ in range(400)]
    docs = docs_of(spark, texts, ["a", "b", "b", "b", "c", None])
    measured = mixing.measure(docs)
    rows = mixing.mix(measured, shards=4, blocks_per_shard=8)[0].select("row.doc_id", "source", "size", "target", "source_size", "pieces").collect()
    assert len(rows) == len(texts) + 1
    sizes, taken, goal = collections.Counter(), collections.Counter(), {}
    shards = collections.Counter()
    for r in rows:
        words = sum(p["words"] for p in r["pieces"])
        assert words <= 2 * r["size"] and all(p["shard"] in range(4) for p in r["pieces"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += words
        goal[r["source"]] = r["target"]
        shards.update({p["shard"]: p["words"] for p in r["pieces"]})
    weight, left, target = {"a": 5, "b": 2, "c": 1, None: 5}, dict(sizes), {}
    total = 1.5 * sum(sizes.values())
    while True:  # fill up, and share the excess again
        level = (total - sum(target.values())) / sum(weight[s] for s in left)
        full = [s for s in left if weight[s] * level > 2 * sizes[s]]
        if not full:
            break
        target |= {s: 2 * left.pop(s) for s in full}
    target |= {s: weight[s] * level for s in left}
    assert all(abs(goal[s] - target[s]) < 1e-6 and abs(taken[s] - target[s]) <= 201 for s in sizes)
    assert max(shards.values()) < 1.6 * min(shards.values())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns[:5] == docs.columns
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] == whole[r["doc_id"]] and len(r["text"].split()) == r["mix_words"] for r in mixed.collect())
    assert mixing.mixed_documents(mixed).columns == mixed.columns  # a mix can be mixed again
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mixed_documents(docs.repartition(7)).collect(), key=str)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_follow_the_size_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    mixed = mixing.mixed_documents(docs_of(spark, ["w " * 50] * 200, ["a", "b"]))
    sizes = [r[1] for r in mixed.groupBy("mix_shard").agg(F.sum("mix_words")).collect()]
    assert sum(sizes) == 15_004 and len(sizes) == 16 and max(sizes) < 2000
    places = mixed.select("mix_shard", F.spark_partition_id().alias("partition")).distinct().collect()
    assert len(places) == len({r["partition"] for r in places}) == 16


def test_quality_orders_held_out_documents(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(500)]
    good = [" ".join(rng.choices(words, k=80)) + "." for _ in range(150)]
    bad = [" ".join([w] * 20 for w in []) + " ".join(w for x in rng.choices(words, k=5) for w in [x] * 16) for _ in range(60)]
    docs = docs_of(spark, [*good, *bad, None, ""])
    rows = quality.text_features(docs)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(210)] + [(3, None), (4, 0)], "doc_id long, quality int")
    model = quality.train(rows, labels)
    held = {r["id"] for r in rows.where(quality.held_out("id")).collect()}
    score = {i: model.score(quality.features((t or "").encode())[None])[0] for i, t in enumerate([*good, *bad])}
    assert min(score[i] for i in held if i < 150) > max(score[i] for i in held if 150 <= i < 210)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and 145 <= kept.where("doc_id < 150").count() and kept.where("doc_id between 150 and 209").count() <= 3
    # The threshold follows the scores of all documents, not only the labelled ones.
    assert quality.train(rows.where("id < 140 OR id >= 150"), labels, limit=60).threshold != model.threshold
    untrained = quality.train(rows, labels.limit(0))
    assert quality.keep_good(docs, untrained).count() == docs.count()


def test_token_counts_equal_the_library_and_are_cached(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    texts = ["it's  a\n\n test \t of 123  things ", "<|endoftext|> inside", "a\xa0b　 c", " ", "", None, "x" * 5000, "ünï 😀 çà",
             "!!\x0b ?? \x1c ..", "same text", "same text", "word " * 20_000, "\r\n a \r\n"]
    library = Tokenizer.from_file(path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    docs, cache = docs_of(spark, texts), str(tmp_path / "cache")
    for _ in range(2):
        got = {r["id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path, cache).collect()}
        assert got.pop(None) and got == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) + 1  # nothing is encoded again


def test_licence_spans_match_a_plain_search(spark):
    scanner, rng = licences.LicenceScanner(), random.Random(5)
    vocabulary = [w.decode() for w in scanner.codes] + ["other"] * 5
    for _ in range(60):
        words = [w.encode() for w in rng.choices(vocabulary, k=60)]
        codes = [scanner.codes.get(w, -1) for w in words]
        runs = [[scanner.codes[w] for w in licences.words(t.encode())] for _, t in licences.TEMPLATES]
        known = {tuple(r[i:j]) for r in runs for i in range(len(r)) for j in range(i + 1, len(r) + 1)}
        for at, _, length in scanner.automaton.matches(codes):
            assert length == max((n for n in range(at + 2) if n == 0 or tuple(codes[at + 1 - n:at + 1]) in known))
    notice = licences.TEMPLATES[1][1].replace("free of charge", "without charge")
    docs = docs_of(spark, [f"x {notice} y", "the MIT License and the apache\nlicense", None, "", "all rights " * 9000])
    rows = {r["id"]: r for r in licences.scan_licences(docs).collect()}
    assert [s["label"] for s in rows[0]["spans"]] == ["mit"] and 0.8 <= rows[0]["score"] < 1
    assert [tuple(p) for p in rows[1]["phrases"]] == [(1, "mit"), (5, "apache")]
    assert rows[2]["n_words"] == rows[3]["n_words"] == 0 and not rows[4]["spans"]


def test_whole_licence_texts_and_their_parts_are_labelled(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    names = sorted(os.listdir(folder))
    texts = [open(os.path.join(folder, name), encoding="utf-8").read() for name in names]
    body = texts[names.index("mit.txt")].split("\n\n")[1]
    rows = {r["id"]: r for r in licences.scan_licences(docs_of(spark, [*texts, f"some code {body} more code"])).collect()}
    for i, name in enumerate([*names, "mit.txt"]):
        assert {s["label"] for s in rows[i]["spans"]} == {name[:-4].split("_")[0]} and rows[i]["score"] == 1, name


def test_language_scores_match_plain_counts(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["The", "cat", "sat", "on", f"w{i}", f"w{i % 9}"], k=rng.choice([1, 9, 60]))) for i in range(90)]
    texts += [None, "", "cat sat " * 30_000]
    docs = docs_of(spark, texts)
    training = docs.where("doc_id % 3 > 0")
    scores, total = language_model.score_texts(docs, training)
    split = [(t or "").lower().split() + [None] for t in texts]
    counts = collections.Counter(w for i, words in enumerate(split) if i % 3 for w in words)
    assert total == sum(counts.values())
    for r in scores.where("id is not null").collect():
        words = split[r["id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert language_model.score_texts(docs, docs.limit(0))[1] == 0
    assert language_model.score_texts(docs.limit(0), training)[0].count() == 0


def test_filter_returns_the_level_of_each_count():
    rng = np.random.default_rng(7)
    keys = np.unique(rng.integers(0, 2**63, 20_000).astype(np.uint64))
    counts = np.resize([1, 2, 7, 100], len(keys))
    found = language_model.CountFilter([language_model.build_filter(keys, counts)]).counts(keys)
    assert (found >= language_model._COUNT_OF_LEVEL[language_model._levels(counts)]).all() and np.median(found / counts) < 1.5
    absent = language_model.CountFilter([language_model.build_filter(keys, counts)]).counts(keys + np.uint64(1))
    assert (absent > 0).mean() < 0.1


def test_archives_round_trip_and_are_reproducible(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", "ünï", None, "", "x" * 300_000, "<p>a</p>"] + [f"<p>{i}</p>" for i in range(60)]
    pages = spark.createDataFrame([(i, f"http://h/ä {i}", t) for i, t in enumerate(html)] + [(6, "http://h/ä 6", "<p>a</p>"), (None, None, "n")],
                                  "page_id long, url string, html string")
    files = []
    for name, frame in (("a", pages), ("b", pages.repartition(7))):
        folder = str(tmp_path / name)
        manifest = warc.write_archives(frame, folder, file_bytes=2000, shards=3)
        files.append({f: hashlib.sha256((tmp_path / name / f).read_bytes()).hexdigest() for f in os.listdir(folder) if f.endswith(".gz")})
        assert {r["file"] for r in manifest.collect()} == set(files[-1])
    assert files[0] == files[1] and len(files[0]) > 3
    got = collections.Counter(tuple(r) for r in warc.read_archives(manifest, folder).collect())
    last = {}
    for i, text in enumerate(html):
        last[text or ""] = i
    def row(i, text, kind, original):
        data = (text or "").encode()
        return i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), kind, original
    expected = [row(i, t, "response", None) if last[t or ""] == i else row(i, t, "revisit", last[t or ""]) for i, t in enumerate(html)]
    assert got == collections.Counter([*expected, row(6, "<p>a</p>", "revisit", 6), row(None, "n", "response", None)])
    assert gzip.decompress((tmp_path / "a" / min(files[0])).read_bytes()).startswith(b"WARC/1.1\r\n")


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    parts = ["a.b", "@", ".", "+", "1", "23", "255", "-", " ", "(", ")", "4111 1111 1111 1111", "x.org", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=12))
        expected = [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if
                    k == 0 or k == 1 and all(int(x) < 256 for x in m[0].split("."))
                    or k == 2 and 12 <= sum(map(str.isdigit, m[0])) <= 19 and personal_data._luhn(re.sub("[^0-9]", "", m[0]))
                    or k == 3 and 9 <= sum(map(str.isdigit, m[0])) <= 15]
        assert personal_data.find_patterns(text) == sorted(expected, key=lambda x: (x[1], x[0])), text


def test_tagger_finds_held_out_and_disguised_spans(spark):
    rng = random.Random(3)
    def made_up(i):  # invented phone numbers and addresses
        value = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}" if i % 2 else f"user{rng.randrange(99)}@mail{i % 7}.example.com"
        return " ".join(rng.choices(["the", "and", "there", "over", "tion"], k=6)) + f" {value} " + " ".join(rng.choices(["of", "in", "her"], k=5))
    windows = [(t, personal_data.find_patterns(t)) for t in map(made_up, range(500))]
    model = personal_data.train(windows[:400], epochs=6)
    found = model.decode(np.array([personal_data.encode(t) for t, _ in windows[400:]]))
    hits = sum(set(s) <= {x[:3] for x in f} for (_, s), f in zip(windows[400:], found))
    assert hits >= 80
    docs = docs_of(spark, [*(t for t, _ in windows[:60]), None, "", "no signs here", "long " * 30_000 + "call +1 (300) 555-1234 now"])
    rows = {r["id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(rows) == docs.count() and rows[63]["spans"][0]["start"] == 150_005
    assert not rows[60]["spans"] and not rows[62]["tagged"]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_disguised_addresses_are_read_and_cut_spans_joined():
    prose = "the and there over tion " * 9
    # The addresses are made up; the last is longer than a window's stride on both sides.
    for value in ("jane.doe(at)example.com", "peter at example dot org", f"{'long.name.' * 7}x(at){'host.' * 9}org"):
        text, start, end = f"{prose}{value} {prose}", len(prose), len(prose) + len(value)
        read = [(i, text[i:i + personal_data.WINDOW]) for i in personal_data.candidate_windows(text)]
        tagged = [[(0, max(start - i, 0), min(end - i, personal_data.WINDOW), 1.0)]
                  if i < end and start < i + personal_data.WINDOW else [] for i, _ in read]
        assert {x[:3] for x in personal_data.whole_spans(read, tagged)} == {(0, start, end)}


def test_long_stretches_take_time_in_proportion():
    text = "7 " * 2_000_000
    windows = [(i, text[i:i + personal_data.WINDOW]) for i in range(0, len(text) - personal_data.WINDOW, personal_data.STRIDE)]
    # The tagged digits are made up; each window has one that stands alone.
    found = personal_data.whole_spans(windows, [[(3, 2, 3, 1.0)]] * len(windows))
    assert len(found) == len(windows)


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(personal_data, "train", lambda windows: seen.extend(windows) or personal_data.CharTagger(4))
    # The phone numbers are made up.
    docs = docs_of(spark, [f"call +1 (300) 555-{i if i < 20 else 7:04} now" for i in range(300)])
    personal_data.find_personal_data(docs, max_windows=20)
    assert len(seen) == len({text for text, _ in seen}) == 20 and all(spans == [(3, 5, 22)] for _, spans in seen)


def test_reconciled_spans_do_not_overlap_and_weigh_most():
    spans = [(0, 0, 5, 2.0), (1, 4, 9, 3.0), (0, 9, 12, 1.0), (2, 0, 12, 3.5)]
    assert personal_data.reconcile(spans) == [(1, 4, 9), (0, 9, 12)]
