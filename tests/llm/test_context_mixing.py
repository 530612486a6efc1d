"""The mixed predictions against a plain loop over words and bits, and on held-out text.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tixlake.llm import context_mixing, language_model
from tixlake.llm.context_mixing import BITS, LEAN, OWN


def plain_log_probability(at, codes, contexts, train, shares):
    """One word's probability, bit by bit, as the longest context says."""
    total = 0.0
    for place in range(BITS):
        shift = BITS - place

        def like(i, bits):
            return codes[i] >> (BITS - bits) == codes[at] >> (BITS - bits)

        p = sum(shares[(codes[at] >> (shift - 1)) << (shift - 1):((codes[at] >> (shift - 1)) + 1) << (shift - 1)])
        p /= sum(shares[(codes[at] >> shift) << shift:((codes[at] >> shift) + 1) << shift])
        for lean, context in zip(LEAN, contexts):
            others = [i for i in range(len(codes)) if train[i] and i != at and context[i] == context[at]]
            p = (sum(like(i, place + 1) for i in others) + lean * p) / (sum(like(i, place) for i in others) + lean)
        total += math.log(min(max(p, 1e-6), 1 - 1e-6))
    return total


def test_predictions_match_a_plain_loop():
    rng = random.Random(3)
    codes = [rng.choice([0, 1, 2, 5, 4000, OWN + 7, 2 * OWN - 1]) for _ in range(120)]
    contexts = [[rng.randrange(k) for _ in codes] for k in (2, 5, 30)]
    train = [rng.random() < 0.8 for _ in codes]
    shares = np.full(2 * OWN, 1 / (2 * OWN))
    found = context_mixing.log_probabilities(np.array(codes, np.uint16), [context_mixing.joined(np.array(c)) for c in contexts],
                                             np.array(train), context_mixing.overall(shares))
    expected = [plain_log_probability(i, codes, contexts, train, shares.tolist()) for i in range(len(codes))]
    assert found.tolist() == pytest.approx(expected, rel=1e-3, abs=1e-3)


def test_probabilities_of_all_codes_add_up_to_one():
    codes = np.r_[np.repeat([3, 9, OWN + 1], 50), np.arange(2 * OWN)].astype(np.uint16)
    train = np.arange(len(codes)) < 150
    same = context_mixing.joined(np.zeros(len(codes), np.int64))
    found = context_mixing.log_probabilities(codes, [same] * 3, train, context_mixing.overall(np.full(2 * OWN, 1 / (2 * OWN))), rate=0.0)
    assert np.exp(found[150:].astype(float)).sum() == pytest.approx(1, abs=0.02)


def made_up_texts(n):
    """Texts in which most words follow from the one before."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    following = {w: rng.choices(words, k=3) for w in words}
    texts = []
    for i in range(n):
        text = [rng.choice(words)]
        while len(text) < 60:
            text.append(rng.choice(following[text[-1]]) if rng.random() < 0.9 else rng.choice(words))
        texts.append((i, " ".join(text)))
    return texts


def test_more_training_text_gives_better_scores(spark):
    texts = made_up_texts(1200)
    scores = []
    for n in (200, 1200):
        docs = spark.createDataFrame(texts[:n], "doc_id long, text string").repartition(4)
        held_out = language_model.score_texts(docs, F.col("doc_id") < 50).where("held_out")
        scores.append(held_out.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first())
    assert scores[1].score > 0.9 * scores[0].score
    assert all(s.score > 0.9 * s.base for s in scores)


def test_small_and_large_buckets_keep_every_word(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_texts(300) + [(300, None), (301, ""), (None, "x " * 3000), (302, "x " * 3000), (302, "x " * 3000)],
                                 "doc_id long, text string").repartition(3)
    whole = language_model.context_scores
    monkeypatch.setattr(language_model, "context_scores", lambda *args: whole(*args, bucket_words=2000))
    found = language_model.score_texts(docs, F.col("doc_id").isNotNull() & (F.col("doc_id") < 30)).collect()
    assert len(found) == 305
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)
    first, second = (r.score for r in found if r.doc_id == 302)
    assert first == pytest.approx(second, rel=0.01)
