"""Language-model scores against a direct computation, and held-out likelihood."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm.katz_model import Level, document_scores, katz_scores


def tokens_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [None]


def direct_model(texts, order):
    """Function giving p(w | h) for a tuple h of up to ``order`` - 1 words, and the word counts."""
    grams = [Counter() for _ in range(order + 1)]
    for tokens in map(tokens_of, texts):
        padded = [""] * (order - 1) + tokens
        for i in range(order - 1, len(padded)):
            for n in range(1, order + 1):
                grams[n][tuple(padded[i - n + 1 : i + 1])] += 1

    def level(counts):
        times = Counter(counts.values())
        return Level(sum(counts.values()), len(counts), [times[r] for r in range(7)])

    levels = [level(counts) for counts in grams]
    less = lambda gram: float(levels[len(gram)].discounted(np.array([grams[len(gram)][gram]]))[0])

    @cache
    def probability(h, x):
        if not h:
            return less((x,)) / levels[1].total if grams[1][(x,)] else levels[1].left_over()
        after = [g[-1] for g in grams[len(h) + 1] if g[:-1] == h]
        context = sum(grams[len(h) + 1][(*h, y)] for y in after)
        if x in after:
            return less((*h, x)) / context
        if not after:
            return probability(h[1:], x)
        left = 1 - sum(less((*h, y)) / context for y in after)
        return probability(h[1:], x) * left / (1 - sum(probability(h[1:], y) for y in after))

    return probability, Counter({x: n for (x,), n in grams[1].items()})


TRAIN = ["a b c a b", "A b\td", "the cat the dog the cow", "", None, "a b c a b", "b é a"] + ["of the"] * 9
OTHER = ["a c x y", "the cat sat", "", "é é", None]


@pytest.mark.parametrize(("order", "size"), [(1, 4), (2, 4), (2, 1_000_000), (3, 4), (3, 1_000_000), (4, 9)])
def test_equals_direct_computation(spark, order, size):
    rows = [(i, t, 1, "x") for i, t in enumerate(TRAIN + OTHER)] + [(None, "a", 1, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, score int, chunk string")
    out = katz_scores(table, F.col("doc_id") < len(TRAIN), order, size, size).collect()
    assert len(out) == len(rows) - 1
    probability, words = direct_model(TRAIN, order)
    for h in [("", "", ""), ("", "", "a"), ("x", "of", "the"), ("c", "a", "b"), ("x", "x", "x")]:
        h = h[4 - order :]
        known = sum(probability(h, x) for x in words)
        assert known + probability(h, "never seen") == pytest.approx(1)
    for r in out:
        tokens = tokens_of((TRAIN + OTHER)[r.doc_id])
        padded = [""] * (order - 1) + tokens
        steps = ((tuple(padded[i : i + order - 1]), x) for i, x in enumerate(tokens))
        assert r.score == pytest.approx(sum(math.log10(probability(h, x)) for h, x in steps))
        base = [(words[x] + 1) / (words.total() + len(words) + 1) for x in tokens]
        assert r.base_score == pytest.approx(sum(map(math.log10, base)))
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(words[x] > 0 for x in tokens))
        assert r.train_tokens == words.total()


def test_nothing_to_train_on(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.score for r in katz_scores(table, F.lit(False)).collect()] == [0, 0]
    assert katz_scores(table.limit(0), F.lit(True)).count() == 0


def test_model_beats_single_words(spark, small_dir):
    rows = [r for r in document_scores(spark, small_dir).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
