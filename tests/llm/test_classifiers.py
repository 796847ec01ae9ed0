"""Accuracy of the text classifiers on labels they have not seen."""

from __future__ import annotations

import numpy as np
import pytest

from stockroom.llm.quality import document_quality, form_features, learn_quality, score_quality
from stockroom.llm.severity import fit_ordinal, learn_severity, score_severity

# Invented texts: plain sentences, shouting, and made-up swear words.
PLAIN = "the quick brown fox number {} jumps over a lazy dog, and then it sleeps. it wakes again."
JUNK = "BUY!! NOW!! {} $$$ *** BUY!! NOW!! BUY!! NOW!! %%%"


def test_quality_on_held_out_labels(spark, medium_dir):
    scores = {r.doc_id: r for r in document_quality(spark, medium_dir).collect()}
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    held_out = [(scores[r.doc_id].score, r.quality) for r in labels if scores[r.doc_id].held_out]
    good, bad = ([s for s, q in held_out if q == want] for want in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.97
    assert len(scores) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()


def test_quality_without_bad_examples_and_odd_rows(spark):
    rows = [(i, PLAIN.format(i) if i % 4 else JUNK.format(i), 1, "x") for i in range(200)]
    rows += [(900, None, 1, "x"), (901, "", 1, "x"), (901, "", 1, "x"), (902, "word " * 100_000, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, row string")
    model = learn_quality(docs, docs.filter("doc_id < 100 and doc_id % 4 > 0"), docs.filter("doc_id < 200"), 0.75)
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "row", "score"]
    out = scored.collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert all((r.score > 0.7) == (r.doc_id % 4 > 0) for r in out if r.doc_id < 200)
    nothing = learn_quality(docs, docs.limit(0), docs, 0.6)
    assert score_quality(docs, nothing).first().score == pytest.approx(0.6)
    assert score_quality(docs.limit(0), model).count() == 0
    assert np.isfinite(form_features(b"\xff\x00")).all()


def test_ordinal_thresholds_are_learnt():
    random = np.random.default_rng(2)
    features = random.normal(size=(3000, 3))
    hidden = features @ [2.0, -1.0, 0.0] + random.logistic(size=3000)
    weights, thresholds = fit_ordinal(features, np.digitize(hidden, [-1.0, 0.5, 2.0]), 4, steps=1500)
    assert weights == pytest.approx([2, -1, 0], abs=0.2)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.2)


def test_severity_grows_with_abuse(spark):
    abuse = ["grolk", "snarvle", "blimfut", "quargish", "zonkelt", "frubbed", "wexling"]
    rows = []
    for i in range(400):
        bad = [abuse[(i + k) % 7] for k in range(i // 4 % 7 + 1)] if i % 4 == 0 else []
        rows.append((i, PLAIN.format(i) + " " + " ".join(bad), 3))
    docs = spark.createDataFrame([*rows, (900, None, 3), (901, "", 3)], "doc_id long, text string, grade int")
    known = docs.filter("doc_id < 300")
    model = learn_severity(docs, known.filter("doc_id % 4 = 0"), known.filter("doc_id % 4 > 0"))
    out = {r.doc_id: r for r in score_severity(docs, model).collect()}
    assert all(out[i].toxic == (i % 4 == 0) for i in range(400))
    assert not out[900].toxic and not out[901].toxic
    one, seven = (np.mean([out[i].severity for i in range(0, 400, 4) if i // 4 % 7 == k]) for k in (0, 6))
    assert seven > one + 1
    assert score_severity(docs.limit(0), model).count() == 0
    harmless = learn_severity(docs, docs.limit(0), docs)
    assert not any(r.toxic for r in score_severity(docs, harmless).collect())
