"""Benchmark passages against a plain search of all windows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from stockroom.llm.decontamination import benchmark_overlap, find_passages, remove_passages
from stockroom.llm.phrase_index import PhraseIndex


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_search(text, items, window):
    words, hit, met = words_of(text), set(), set()
    for item, phrase in items:
        phrase = words_of(phrase)
        size = min(window, len(phrase))
        for i in range(len(phrase) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == phrase[i : i + size]:
                    hit |= {*range(j, j + size)}
                    met |= {item}
    return len(words), hit, met


def test_index_finds_all_occurrences():
    text = np.random.default_rng(3).integers(0, 4, 3000)
    text[1000:1400] = text[:400]
    index = PhraseIndex(text, 3)
    for size in (1, 2, 5):
        phrases = np.random.default_rng(size).integers(1, 4, (20, size))
        which, at = index.locate(phrases)
        found = sorted(zip(which.tolist(), at.tolist(), strict=True))
        assert found == [
            (k, i)
            for k, p in enumerate(phrases)
            for i in range(len(text) - size + 1)
            if (text[i : i + size] == p).all()
        ]


@pytest.mark.parametrize("slice_words", [10, 1_000_000])
def test_equals_plain_search(spark, slice_words):
    # Made-up items and documents over few words, so that they overlap often.
    random = np.random.default_rng(11)
    draw = lambda n: " ".join(random.choice(["Alpha", "beta", "É", "42", "x-y"], n))
    items = [(i, draw(n)) for i, n in enumerate([1, 3, 6, 9, 12, 12])][1:] + [(7, None), (8, "...")]
    texts = [None, "", "!?", items[3][1] * 2, "new " + items[2][1].upper() + ", new", *map(draw, [5, 40, 400])]
    texts += [texts[-1]]
    docs = spark.createDataFrame([(i, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), 4, 50, slice_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, hit, met = plain_search(texts[row.doc_id], items, 4)
        assert row.found.n_words == n
        assert {i for s in row.found.spans for i in range(s.start, s.end)} == hit
        assert row.found["items"] == sorted(met)


def test_cutting_keeps_the_rest(spark):
    docs = spark.createDataFrame(
        [(1, "Été. One two, THREE four! End", 5), (2, "one two three", 5), (3, None, 5)],
        "doc_id long, text string, spans int",
    )
    bench = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    rows = remove_passages(docs, bench).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "Été. ! End", 2: "one two three", 3: None}
    assert rows[0].spans == 5
    assert remove_passages(docs, bench.limit(0)).count() == 3
    assert remove_passages(docs.limit(0), bench).count() == 0


def test_overlap_job(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    rows = benchmark_overlap(spark, small_dir).collect()
    assert len(rows) == len(docs)
    assert any(r.contaminated for r in rows)
    some = [r for r in rows if r.contaminated][:5] + [r for r in rows if not r.contaminated][:2]
    for r in some:
        n, hit, met = plain_search(docs[r.doc_id], items, 10)
        names = ",".join(sorted(map(str, met)))
        assert (r.n_words, r.n_hit, r.n_items) == (n, len(hit), len(met))
        assert r.items_sha256 == hashlib.sha256(names.encode()).hexdigest()
