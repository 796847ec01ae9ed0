"""The recurrent language network: its slopes, its accuracy and odd texts."""

from __future__ import annotations

import numpy as np
import pytest

from stockroom.llm.language_id import ByteNetwork, document_languages, identify, learn_languages, letter_runs


def test_slopes_equal_small_differences():
    network = ByteNetwork.untrained(["a", "b", "c"], width=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words = np.frombuffer(b"katzemausetigerr", np.uint8).reshape(4, 4)
    labels = np.array([0, 1, 2, 1])
    slopes = network.slopes(words, labels)[1]
    random = np.random.default_rng(1)
    for name, weights in network.weights.items():
        for _ in range(12):
            i, j = random.integers(weights.shape[0]), random.integers(weights.shape[1])
            j = words[0, j % 4] if name.endswith("byte") else j
            old = weights[i, j]
            losses = []
            for change in (1e-5, -1e-5):
                weights[i, j] = old + change
                losses.append(network.slopes(words, labels)[0])
            weights[i, j] = old
            assert slopes[name][i, j] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-7)


def test_held_out_accuracy(spark, medium_dir):
    found = document_languages(spark, medium_dir)
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").filter("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_odd_texts(spark):
    # Made-up texts in two made-up languages.
    rows = [(i, "x", "bla blub blib " * 5) for i in range(20)] + [(i, "y", "kroz krez krat " * 5) for i in range(20, 40)]
    learnt = spark.createDataFrame([*rows, (41, None, "bla"), (42, "x", None)], "doc_id long, lang string, text string")
    network = learn_languages(learnt, width=4, steps=100)
    assert network.languages == ["x", "y"]
    texts = ["bla blub", None, "", "12 !?\n—", "kroz" * 20_000, "KROZ krez", "KROZ krez", "kroz 5 krat"]
    table = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(table, network).collect()}
    assert [found[i][0] for i in range(len(texts))] == ["x", "und", "und", "und", "y", "y", "y", "y"]
    assert found[5] == found[6]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert identify(table.limit(0), network).count() == 0
    untaught = learn_languages(learnt.limit(0))
    assert {r.lang_pred for r in identify(table, untaught).collect()} == {"und"}


def test_long_words_are_cut():
    assert letter_runs(b"Ab1cd " + b"x" * 50) == [b"ab", b"cd", b"x" * 24, b"x" * 24, b"xx"]
    assert letter_runs(None) == []
