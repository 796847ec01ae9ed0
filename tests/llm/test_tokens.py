"""Packing and token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockroom.llm.packing import assign_pieces, pack_documents, packed_documents
from stockroom.llm.token_counts import count_in_chunks, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PACKER = f"{FOLDER}/word_bpe_49k.json"
COUNTER = f"{FOLDER}/byte_bpe_50k.json"

# Invented texts that strain a tokenizer's word boundaries.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  ",
    "Plain words, it's fine.",
    "a  b\t\tc \n\n d   ",
    "ΑΣ ΟΔΟΣ Straße É é ́x ñ",
    "x<|endoftext|>y <|endoftext|> z <|startoftext|>",
    "<|ENDOFTEXT|> a<|EndOfText|>.",
    " no-break space\u0085next\x1cfield\x0bv",
    "End. end, END!! it's. 's, don't... a1: <|endoftext|>. x.'s É. B... h\u0331. H\u0331, ?! x*** I\u0307!",
    "1234 5 678,90 ... !!! ??",
    "😀😀 日本語の文章 한국어",
    "long" * 3000,
    "word and another one " * 900 + "\n",
    "same text",
    "same text",
]


def table(spark, texts):
    rows = [(i, t, "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int")


def test_pieces_hold_every_id_once(spark):
    tokenizer = Tokenizer.from_file(PACKER)
    pieces = pack_documents(table(spark, ODD_TEXTS), PACKER, max_tokens=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(ODD_TEXTS):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        found = b"".join(p.token_ids for p in sorted(by_doc[i], key=lambda p: p.start))
        assert np.frombuffer(found, "<u4").tolist() == expected
        assert {p.doc_tokens for p in by_doc[i]} == {len(expected)}
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64


def test_pool_pads_less_than_one_sequence_and_evens_out_cost():
    lengths = np.random.default_rng(1).integers(1, 200, 2000)
    placed = assign_pieces(lengths, 256, 1.0, 0.01)
    used, cost, in_order = defaultdict(int), defaultdict(float), defaultdict(float)
    for _, _, n, to, _ in placed:
        used[to] += n
        cost[to] += n + 0.01 * n * n
    # The same texts packed one after the other, to compare with.
    ends = np.cumsum(lengths)
    for n, end in zip(lengths, ends, strict=True):
        first = min(n, (end - 1) % 256 + 1)
        for part, at in ((first, end - 1), (n - first, end - 1 - first)):
            in_order[at // 256] += part + 0.01 * part * part
    spread = lambda costs: np.std(list(costs.values()))
    assert spread(cost) < 0.6 * spread(in_order)
    assert sum(used.values()) == lengths.sum()
    assert len(used) == -(-lengths.sum() // 256)
    assert max(used.values()) <= 256


def test_packing_nothing(spark):
    assert pack_documents(table(spark, []), PACKER).count() == 0


def test_packed_documents_checksum(spark, small_dir):
    tokenizer = Tokenizer.from_file(PACKER)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    pieces = packed_documents(spark, small_dir, FOLDER).collect()
    assert {p.doc_id for p in pieces} == set(texts)
    for p in pieces[:100]:
        ids = tokenizer.encode(texts[p.doc_id], add_special_tokens=False).ids + [1]
        own = np.array(ids[p.start : p.start + p.length], dtype="<u4")
        assert p.ids_crc32 == zlib.crc32(own.tobytes())
    assert sum(p.length for p in pieces) > 0.99 * 2048 * (len({p.sequence_id for p in pieces}) - 1)


@pytest.mark.parametrize("chunk", [50, 1000, 32_768])
def test_counts_equal_the_library(spark, chunk):
    tokenizer = Tokenizer.from_file(COUNTER)
    counted = count_tokens(table(spark, ODD_TEXTS), COUNTER, chunk, 8).collect()
    assert len(counted) == len(ODD_TEXTS)
    for row in counted:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False)), repr(text[:50])


def test_overlap_widens_over_an_unbroken_word():
    """Every letter is a token here, and a blank belongs to the letter after it."""
    starts = lambda text: np.array([i for i, c in enumerate(text) if i == 0 or text[i - 1] != " "])
    text = "ab " + "x" * 400 + " cd ef" * 30
    assert count_in_chunks(text, starts, 40, 4) == len(starts(text))
