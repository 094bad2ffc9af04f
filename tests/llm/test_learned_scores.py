"""The language model and the toxicity score: exact recursions and held-out accuracy."""

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from helpers_llm import ODD, lower, prose, table, words
from slotpack.llm import language_model, toxicity


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.random((5, 3))
    texts = [np.array([1, 4, 0, 2]), np.array([3]), np.array([2, 2])]
    for text, got in zip(texts, language_model.forward_log10(texts, start, move, emit)):
        total = sum(start[p[0]] * emit[text[0], p[0]] * math.prod(
            move[a, b] * emit[x, b] for a, b, x in zip(p, p[1:], text[1:]))
            for p in itertools.product(range(3), repeat=len(text)))
        assert abs(10 ** got - total) < 1e-12


def test_base_counts_are_exact_and_the_model_beats_them(spark):
    tongue = lambda i: prose(i, 150, 60).replace("w", "ab"[i % 2])
    texts = [*ODD, *[tongue(i) for i in range(60)]]
    learned = [i for i in range(len(texts)) if i % 5]
    got = {r["doc_id"]: r for r in language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    count = Counter(w for i in learned for w in [*words(lower(texts[i])), None])
    total, types = sum(count.values()), len(count)
    for i, text in enumerate(texts):
        tokens = [*words(lower(text)), None]
        want = sum(math.log10((count[w] + 1) / (total + types + 1)) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(tokens), total)
        assert got[i]["n_known"] == sum(w in count for w in tokens)
        assert abs(got[i]["base_score"] - want) < 1e-6
    held_out = [i for i in range(10, len(texts)) if i % 5 == 0]
    assert sum(got[i]["score"] for i in held_out) > sum(got[i]["base_score"] for i in held_out)


def test_toxicity_finds_unseen_toxic_documents(spark):
    texts = [prose(i) + (" nasty" if i % 3 == 0 else "") for i in range(300)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(300, None), (7777, 1)],
                                   "doc_id long, toxic int")
    scores = toxicity.toxic_scores(docs, labels).collect()
    assert len(scores) == len(texts) and all(0 <= r["score"] <= 1 for r in scores)
    held_out = [r for r in scores if r["held_out"] and r["doc_id"] < 300]
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in held_out) >= 0.9 * len(held_out) > 0
    assert toxicity.toxic_scores(docs.limit(0), labels).count() == 0


def test_word_pairs_with_equal_beginnings_are_different_features():
    pairs = [toxicity.features(t, toxicity.WordNumbers()) for t in ("kindness matters", "kindling matterhorn")]
    swapped = [toxicity.features(t, toxicity.WordNumbers()) for t in ("kindness matterhorn", "kindling matters")]
    # The four texts share all single words two by two; what is left are the pairs of whole words.
    assert set(pairs[0]) - set(swapped[0]) - set(swapped[1]) and set(pairs[1]) - set(swapped[0]) - set(swapped[1])
