"""Exact token counts of whole texts, huge ones included.

A tokenizer that works on words never joins a word with the white space after
it, so the place where a word ends and white space follows is a stable
boundary: the tokens on either side do not depend on the other side. Ordinary
texts are therefore counted word by word, each distinct word only once.

A huge text is encoded in overlapping chunks with character offsets. Two
neighbouring chunks are spliced at a stable boundary inside their overlap at
which a token of either chunk begins; tokens before it count from the left
chunk, the others from the right one. Where the overlap holds no such place (one
unbroken word, say), the right chunk starts earlier, twice as far each time.
Memory depends on the chunk and not on the text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import text_table
from stockroom.llm.tokenizing import (
    WORD_WITH_SPACE,
    WordCache,
    kept_words,
    broadcast_tokenizer,
    load_tokenizer,
)
from stockroom.llm.words import one_by_one


def splice_point(text: str, left: np.ndarray, right: np.ndarray, low: int, high: int) -> int | None:
    """Last stable boundary between ``low`` and ``high`` where both chunks begin a token."""
    common = np.intersect1d(left, right, assume_unique=False)
    for at in common[(common > low) & (common < high)][::-1].tolist():
        if text[at] in " \n" and not text[at - 1].isspace():
            return at
    return None


def count_in_chunks(
    text: str, token_starts: Callable[[str], np.ndarray], chunk: int, overlap: int
) -> int:
    """Tokens of ``text``, which is encoded ``chunk`` characters at a time.

    ``token_starts`` gives the first character's place of every token of a text.
    """
    total = done = 0
    end = min(chunk, len(text))
    tokens = token_starts(text[:end])
    while end < len(text):
        width, further = overlap, min(len(text), end + chunk)
        while True:
            begin = max(done, end - width)
            following = token_starts(text[begin:further]) + begin
            at = splice_point(text, tokens, following, max(done, begin), end)
            if at is not None or begin == done:
                break
            width *= 2
        if at is not None:
            total += int(((tokens >= done) & (tokens < at)).sum())
            done = at
        tokens, end = following, further
    return total + int((tokens >= done).sum())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """UTF-8 bytes and tokens of every text, exactly as the tokenizer counts them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has 0 of both. Special tokens are neither added nor is their
    text treated other than the tokenizer does by default. Texts longer than
    ``chunk_chars`` are encoded in chunks. One row comes back per row, also for
    repeated ids; nothing is shuffled.
    """
    content = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(content.value)
        encode = lambda texts: [
            len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        starts = lambda text: np.array(
            [o[0] for o in tokenizer.encode(text, add_special_tokens=False).offsets], dtype=np.int64
        )
        words = kept_words("counts", content.value, lambda: WordCache(encode))
        for batch in batches:
            sizes, counts = [], []
            for text in one_by_one(batch.column(1)):
                text = text or ""
                sizes.append(len(text.encode()))
                if len(text) > chunk_chars:
                    counts.append(count_in_chunks(text, starts, chunk_chars, overlap_chars))
                else:
                    counts.append(sum(words.look_up(WORD_WITH_SPACE.findall(text))))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None, limit: int = 1024
) -> DataFrame:
    """Size of every document and whether it exceeds a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(text_table(spark, location, "documents"), f"{folder}/byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
