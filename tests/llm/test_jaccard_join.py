"""Near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from stockroom.llm.components import connected_components
from stockroom.llm.jaccard_join import jaccard_join, one_of_each_class

SCHEMA = "doc_id long, text string, copies int, row string"


def brute_force(texts, size=5, threshold=0.8):
    """Class (smallest index) and links of each text."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)})
    links = {
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if i != j and len(a & b) >= threshold * len(a | b)
    }
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            label[i] = min(label[i], label[j])
    return label, [sum(i == k for i, _ in links) for k in range(len(texts))]


def made_up_texts():
    """Random words with groups of copies and of lightly edited copies."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [None, "", "?!", "one two", "One, two!", "one two three"]
    for _ in range(8):
        base = draw.choices(words, k=draw.choice([8, 60, 300]))
        for _ in range(draw.choice([1, 3, 15])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    label, links = brute_force(texts)
    assert sum(n > 3 for n in links) > 10
    for block in (60_000, 2000):
        rows = jaccard_join(table, block_grams=block).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {
            i: (label[i], links[i]) for i in range(len(texts))
        }
        assert sum(r.is_first for r in rows) == len(set(label))


def test_one_document_of_each_class_stays(spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [
        (5, long, 1, "a"),
        (3, long.upper(), 2, "b"),
        (3, long.upper(), 2, "b"),
        (9, long + " more", 3, None),
        (None, "alone here", 4, "c"),
        (4, None, 5, "d"),
        (6, "", 6, "e"),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    out = one_of_each_class(table)
    assert out.columns == table.columns
    assert {(r.doc_id, r.copies) for r in out.collect()} == {(3, 2), (None, 4), (4, 5)}
    assert out.count() == 3
    assert one_of_each_class(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = random.Random(1).sample(range(100, 1000), 60)
    edges = [*zip(chain, chain[1:], strict=False)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == {
        **{i: min(chain) for i in chain},
        **{i: 7 for i in range(7, 40)},
    }
