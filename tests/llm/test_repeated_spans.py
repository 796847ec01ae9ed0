"""Removal of repeated passages on made-up documents."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from stockroom.llm.repeated_spans import Words, documents_without_repeats, remove_repeated_spans, split_sentences

PASSAGE = "The first line of it has words. It goes on with a few more! And does it end here?"


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, run int, key string")
    out = remove_repeated_spans(docs, min_words=8, **options)
    assert out.columns == ["doc_id", "text", "run", "key", "n_removed"]
    return out.collect()


@given(st.lists(st.sampled_from(["a", "İ", ".", "!", ",", ";", " ", "\n", "\r", "\u2003", "b c d e f g h "]), max_size=60))
def test_sentences_are_counted_as_they_are_split(parts):
    text = "".join(parts)
    split, sizes = split_sentences(text)
    assert "".join(split) == text
    assert Words(text).sentence_sizes().tolist() == [n for n in sizes.tolist() if n]


def test_passage_stays_in_the_first_document(spark):
    rows = cleaned(
        spark,
        [
            (3, f"Something else. {PASSAGE} The end.", 1, "a"),
            (1, f"Own start here.\n{PASSAGE}\nOwn end.", 1, None),
            (2, PASSAGE.upper().replace(" ", "  "), 1, "b"),
            (4, "Nothing in common with others. At all.", 1, "c"),
            (5, "At all. Yes.", 1, "c"),
            (None, f"{PASSAGE} Last.", None, None),
        ],
    )
    out = {r.doc_id: (r.text, r.n_removed) for r in rows}
    assert out[1] == (f"Own start here.\n{PASSAGE}\nOwn end.", 0)
    assert out[2] == ("", 3)
    assert out[3] == ("Something else. The end.", 3)
    assert out[4] == ("Nothing in common with others. At all.", 0)
    assert out[5] == ("At all. Yes.", 0)
    assert out[None] == (" Last.", 3)


def test_repeats_inside_a_document_and_odd_rows(spark):
    rows = cleaned(
        spark,
        [
            (1, f"{PASSAGE} Between. {PASSAGE}", 1, "a"),
            (2, None, 1, "a"),
            (3, "", 1, "a"),
            (4, "one", 1, "a"),
            (5, "Twice the same row. It stays in both of them.", 1, "a"),
            (5, "Twice the same row. It stays in both of them.", 1, "a"),
            (6, "few shared. words.", 1, "a"),
            (7, "few shared. words.", 1, "a"),
        ],
    )
    out = {r.doc_id: r.text for r in rows}
    assert len(rows) == 8
    assert out[1] == f"{PASSAGE} Between."
    assert (out[2], out[3], out[4]) == (None, "", "one")
    assert out[5].startswith("Twice") and out[7] == "few shared. words."
    assert cleaned(spark, []) == []


def test_one_long_sentence_repeats_by_itself(spark):
    """Its neighbours differ, so no run of whole sentences repeats."""
    long = "It has a good many words in its first part, " + "then some more of them to make it long, " * 2 + "and an end."
    rows = cleaned(spark, [(1, f"One start. {long} One end.", 1, "a"), (2, f"Other start. {long} Other end.", 1, "a")])
    assert {r.doc_id: r.text for r in rows} == {
        1: f"One start. {long} One end.",
        2: "Other start. Other end.",
    }


def test_passage_from_the_middle_of_long_sentences(spark):
    """Made-up words without any mark; only those in between repeat."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = words("shared", 60)
    texts = [f"{words('a', 30)} {shared} {words('b', 30)}", f"{words('c', 40)} {shared.upper()} {words('d', 7)}"]
    texts += [f"{words('e', 9)} {words('shared', 24)} {words('f', 9)}", f"{words('g', 9)} {words('shared', 25)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_spans(docs).collect()}
    assert out == {
        0: (texts[0], 0),
        1: (f"{words('c', 40)} {words('d', 7)}", 1),
        2: (texts[2], 0),
        3: (words("g", 9), 1),
    }


def test_no_window_of_words_repeats_afterwards(spark, medium_dir):
    """Fifty words in a row are left in one document only."""
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    owner = {}
    for row in sorted(remove_repeated_spans(docs).collect(), key=lambda r: r.doc_id):
        words = (row.text or "").lower().split()
        for i in range(len(words) - 49):
            assert owner.setdefault(tuple(words[i : i + 50]), row.doc_id) == row.doc_id


def test_documents_job(spark, medium_dir):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    after = documents_without_repeats(spark, medium_dir).collect()
    assert {r.doc_id for r in after} == set(before)
    assert all((r.text == before[r.doc_id]) == (r.n_removed == 0) for r in after)
    assert 0 < sum(r.n_removed > 0 for r in after) < len(after) / 2
