"""Pack tokenised documents into training sequences of one length.

Attention makes a sequence's cost grow faster than its length: a piece of n
tokens costs ``linear_cost * n + quadratic_cost * n * n``. Documents are cut
only where they are longer than a sequence. Within a pool of some thousand
sequences, pieces go in descending length to the sequence that costs least so
far and still has room, which evens out the cost of the sequences. When none
has room, the piece is cut to fill the roomiest one, so that a pool of any size
pads less than one sequence in total.

Each task reads its part of the documents, and packs one pool after another:
nothing is shuffled, a lost task is simply run again, and memory depends on the
pool's size only.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import text_table
from stockroom.llm.tokenizing import (
    WordCache,
    broadcast_tokenizer,
    drops_white_space,
    ignores_case,
    kept_words,
    load_tokenizer,
    special_strings,
)
from stockroom.llm.words import one_by_one

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


def assign_pieces(
    lengths: np.ndarray, max_tokens: int, linear_cost: float, quadratic_cost: float
) -> list[tuple[int, int, int, int, int]]:
    """Place texts of these token counts in as few sequences as can hold them.

    Returns (text, start, length, sequence, offset) of each piece; sequences
    count from 0. The number of sequences is the total divided by
    ``max_tokens``, rounded up; every piece lies in exactly one.
    """
    room = np.full(-(-int(lengths.sum()) // max_tokens), max_tokens, dtype=np.int64)
    cost = np.zeros(len(room))
    queue = [
        (-min(max_tokens, int(n) - start), text, start)
        for text, n in enumerate(lengths)
        for start in range(0, int(n), max_tokens)
    ]
    heapq.heapify(queue)
    placed = []
    while queue:
        size, text, start = heapq.heappop(queue)
        size = -size
        if size == max_tokens:  # these come first and take an empty sequence each
            to = len(placed)
        else:
            to = int(np.where(room >= size, cost, np.inf).argmin())
        if room[to] < size:
            to = int(room.argmax())
            fits = int(room[to])
            heapq.heappush(queue, (fits - size, text, start + fits))
            size = fits
        placed.append((text, start, size, to, int(max_tokens - room[to])))
        room[to] -= size
        cost[to] += linear_cost * size + quadratic_cost * size * size
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 1,
    linear_cost: float = 1.0,
    quadratic_cost: float = 1 / 24576,
    pool_tokens: int = 2048 * 1024,
) -> DataFrame:
    """Token sequences holding every token of every document exactly once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each
    document's ids are those of the tokenizer followed by ``end_id``, so a null
    or empty text is the end id alone. Rows repeated under one id are packed
    once per row. A document of any length is allowed.

    Returns one row per piece: where it starts in its document, its length, the
    document's length, its sequence, its place there, and its ids as
    little-endian unsigned 32-bit numbers (``token_ids``). Without documents
    there are no rows. The default ``quadratic_cost`` is that of a model 4096
    wide.
    """
    content = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(content.value)
        as_bytes = lambda e: array("I", e.ids).tobytes()
        encode = lambda texts: [
            as_bytes(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        words = kept_words(
            "ids", content.value, lambda: WordCache(encode, ignores_case(tokenizer), special_strings(tokenizer))
        )
        by_word = drops_white_space(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        pool: list[tuple[int, bytes]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(ids) // 4 for _, ids in pool])
            rows = []
            for k, start, n, to, offset in assign_pieces(
                lengths, max_tokens, linear_cost, quadratic_cost
            ):
                doc, ids = pool[k]
                piece = ids[4 * start : 4 * (start + n)]
                rows.append((doc, start, n, int(lengths[k]), sequence + to, offset, piece))
            sequence += -(-int(lengths.sum()) // max_tokens)
            names = [x.split()[0] for x in PIECES.split(", ")]
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = zip(*rows, strict=True)
            return pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
            )

        for batch in batches:
            for doc, text in zip(*map(one_by_one, batch.columns), strict=True):
                if by_word:
                    parts = (text or "").replace("\n", " ").split(" ")
                    ids = b"".join(words.look_up(parts)) + end
                else:
                    ids = encode([text or ""])[0] + end
                pool.append((doc, ids))
                size += len(ids) // 4
                if size >= pool_tokens:
                    yield packed()
                    pool, size = [], 0
        if pool:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(text_table(spark, location, "documents"), f"{folder}/word_bpe_49k.json")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")
