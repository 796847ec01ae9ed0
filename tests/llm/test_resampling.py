"""Importance resampling against a direct computation."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from stockroom.llm.resampling import kth_row, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text, longest, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % size for run in runs]


def expected(docs, targets, percent, min_words, longest, size, seed):
    source, target = Counter(), Counter()
    for _, text in docs:
        source.update(buckets(text, longest, size)[1])
    for text in targets:
        target.update(buckets(text, longest, size)[1])
    rows = []
    for doc, text in docs:
        n_words, own = buckets(text, longest, size)
        weight = sum(
            math.floor(
                1000
                * math.log((target[b] + 1) * (source.total() + size) / ((source[b] + 1) * (target.total() + size)))
            )
            for b in own
        )
        h = int(sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((n_words, doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in rows if r[0] >= min_words), key=lambda r: (-r[4], r[1]))
    rank = {r[1]: i + 1 for i, r in enumerate(order[: len(order) * percent // 100])}
    return sorted((*r[1:], rank.get(r[1])) for r in rows)


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 50), (1, 100), (1, 0)])
def test_equals_a_direct_draw(spark, longest, percent):
    random = np.random.default_rng(3)
    words = ["Bolt", "nut", "Œil", "7", "steel", "oil", "felt", "glue"]
    text = lambda n: ", ".join(random.choice(words, n))
    docs = [(i, text(int(n))) for i, n in enumerate(random.integers(0, 40, 300))]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "steel " * 5000)]
    targets = [text(30).replace("nut", "oil") for _ in range(5)] + [None]
    found = resample(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"),
        spark.createDataFrame([(t,) for t in targets], "text string"),
        percent=percent, min_words=5, longest_run=longest, buckets=50, seed=9,
    )
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(docs, targets, percent, 5, longest, 50, 9)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 6 + [(None, "a b c")], "doc_id long, text string")
    found = resample(docs, docs.select("text").limit(0), percent=50, min_words=1).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [(r.score, r["rank"]) for r in found if r.doc_id is None] == [(None, None)]
    assert resample(docs.limit(0), docs.select("text")).count() == 0


def test_kth_row_among_ties(spark):
    rows = [(int(s), i) for i, s in enumerate(np.random.default_rng(4).integers(0, 9, 500))]
    table = spark.createDataFrame(rows, "score long, doc_id long").repartition(5)
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    for k in (1, 77, 250, 500):
        assert tuple(kth_row(table, k, pivots=5)) == order[k - 1]
    assert kth_row(table, 501, pivots=5) is None
    assert kth_row(table, 0) is None
