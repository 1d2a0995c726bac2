"""The bigram scores against plain counts, and the filter in slices against the broadcast one."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest

from ledgerlake.llm.language_model import SMOOTHING, log_chances, score_texts

END = "</s>"


def made_up_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 80))) for _ in range(n)]
    return [*texts, texts[0], None, "", " \t\n", "only unseen words"]


def test_scores_follow_plain_bigram_counts(spark):
    texts = made_up_texts(300, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {row["id"]: row["score"] for row in score_texts(docs, docs.where("doc_id < 200"))[0].collect()}

    def tokens(text):
        return [*(text or "").split(), END]

    single, double = collections.Counter(), collections.Counter()
    for text in texts[:200]:
        single.update(tokens(text))
        double.update(zip([END, *tokens(text)], tokens(text)))
    mass = sum(single.values()) + len(single) + 1

    def kept(count):  # the filter keeps only the magnitude of a count
        return count if count < 2 else 1.45 * 2 ** (count.bit_length() - 1)

    errors = []
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words = [kept(single[word]) for word in tokens(text)]
        both = [kept(double[pair]) for pair in zip([END, *tokens(text)], tokens(text))]
        contexts = [kept(single[END]), *words[:-1]]
        plain = sum(math.log10((min(b, c) + SMOOTHING * (w + 1) / mass) / (c + SMOOTHING)) for w, b, c in zip(words, both, contexts))
        exact = log_chances(np.array(words, float), np.array(both, float), np.zeros(len(words), int), 1, mass, SMOOTHING)[0]
        assert exact == pytest.approx(plain)
        errors.append(abs(found[number] - plain) / abs(plain))
    # The filter takes about 4 % of all n-grams for more frequent than they are, so single texts differ a little.
    assert np.median(errors) < 0.01 and max(errors) < 0.25


def test_a_filter_beyond_its_budget_gives_the_same_scores(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(120, 4))), "doc_id long, text string").repartition(4)
    training = docs.where("doc_id % 3 > 0")
    whole, sliced = (sorted(map(tuple, score_texts(docs, training, filter_budget=budget)[0].collect())) for budget in (1 << 20, 0))
    assert whole == sliced and len(whole) == docs.count()
    assert score_texts(docs.limit(0), training, filter_budget=0)[0].count() == 0
    assert score_texts(docs, docs.limit(0), filter_budget=-1)[0].count() == docs.count()
