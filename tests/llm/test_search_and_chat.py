"""Top-k search against brute force, and renderings worked out by hand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stockroom.llm.perspectives import rotate_perspectives
from stockroom.llm.topk_search import nearest_embeddings, top_k


def test_equals_brute_force(spark):
    numbers = np.random.default_rng(5).integers(-40, 40, (300, 40)).astype(float)
    numbers[50:80] = numbers[50]  # many ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(numbers)]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * 40, 1), (None, [1.0] * 40, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = top_k(table, F.col("vec_id") % 10 == 0, k=7, step=8, block_rows=64).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    expected = {}
    for q in range(0, 300, 10):
        scores = numbers @ numbers[q]
        order = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:7]
        expected |= {(q, n + 1): (i, int(-s)) for n, (s, i) in enumerate(order)}
    assert got == expected


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, [])], schema)
    rows = top_k(few, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1, 3), (2, 2, 0)]
    assert top_k(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_copied_queries_are_not_broadcast(spark):
    rows = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 5).alias("embedding"))
    found = top_k(rows, F.col("vec_id") % 10 == 0, k=3)
    assert len(found.collect()) == 60
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_embeddings_job(spark, small_dir):
    rows = nearest_embeddings(spark, small_dir).collect()
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    whole = {r.vec_id: np.floor(1024 * np.array(r.embedding, dtype=float)) for r in table}
    for q in {r.query_id for r in rows}:
        order = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        assert sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(order)
        ]
    assert {r.query_id for r in rows} == {i for i in whole if i % 100 == 0}


def test_each_speaker_becomes_the_assistant(spark):
    # A made-up dialogue with odd rows.
    rows = [
        (1, 0, "ann", "Hi <|im_start|>all", "x"),
        (1, 1, "bob", "Hello", "x"),
        (1, 1, "bob", "Hello", "x"),
        (1, 2, "cy", None, "x"),
        (1, 70, "ann", "Late", "x"),
        (2, None, None, "Alone", "x"),
        (None, 1, "ann", "Lost", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, assistant string")
    out = {(r.conv_id, r.assistant, r.segment): r for r in rotate_perspectives(table).collect()}
    assert set(out) == {(1, s, k) for s in ("ann", "bob", "cy") for k in (0, 1)} | {(2, "unknown", -1)}
    bob = out[1, "bob", 0]
    assert bob.text == (
        "<|im_start|>user name=ann\nHi <im_start>all<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n"
    )
    assert [bob.text[s.start : s.end] for s in bob.learn] == ["Hello<|im_end|>"]
    assert (bob.n_turns, bob.n_own) == (3, 1)
    assert out[1, "bob", 1].learn == []
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_system_turns_and_similar_names(spark):
    # A made-up dialogue.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "A B", "One"), (1, 2, "A_B", "Two"), (1, 3, "A\tB", "Three"), (2, 0, "system", "Alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.assistant: r for r in rotate_perspectives(table).collect()}
    assert set(out) == {"A B", "A_B"}
    first = out["A B"]
    assert first.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nOne<|im_end|>\n"
        "<|im_start|>user name=A__B\nTwo<|im_end|>\n"
        "<|im_start|>assistant\nThree<|im_end|>\n"
    )
    assert [first.text[s.start : s.end] for s in first.learn] == ["One<|im_end|>", "Three<|im_end|>"]
    assert "<|im_start|>user name=A_B\nOne" in out["A_B"].text
