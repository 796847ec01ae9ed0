"""Remove passages that an earlier document already holds.

Two things are hashed: every run of consecutive sentences, and every window of
as many words as make up a passage, wherever in a sentence it begins. One that
occurs in several documents belongs to the one with the smallest id; in all
others its words are covered. Covered words that stand together are removed when
they make up a passage, not just a few words that documents share by chance.

There is a window for almost every word, but few of them repeat. Each one has an
anchor, the shorter window inside it with the least hash. Equal windows have equal
anchors, and neighbours mostly share theirs, so anchors are counted first, and only
windows whose anchor occurs in two documents are hashed and compared.

Runs are counted before they are shuffled, so that a passage in a third of all
documents is a single row per task, and only repeated runs are joined back;
adaptive execution splits the join where one of them is very frequent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import stored, text_table
from stockroom.llm.words import one_by_one

#: Between sentences: behind an end mark with white space after it, and behind a line.
BREAK = re.compile(r"[.!?](?=\s)|\n")

#: Where a sentence of more than ``LONG`` words is cut, so that it can repeat by itself.
CLAUSE = re.compile(r"[,;:](?=\s)")
LONG = 24

#: Whether a byte, as the last one of a word, ends a sentence or a clause.
ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
ENDS_CLAUSE = np.isin(np.arange(256), list(b",;:"))

#: Multiplier of the hashes of word sequences, and its inverse among 64-bit numbers.
FACTOR = 0xD1B54A32D192ED03
INVERSE = pow(FACTOR, -1, 2**64)


#: A random number for each byte.
BYTES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


@cache
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2, ..., in 64 bits."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def split_behind(mark: re.Pattern, text: str) -> list[str]:
    """Parts of ``text`` that end with a match of ``mark``, and what is left."""
    ends = [m.end() for m in mark.finditer(text)]
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)], strict=True) if a < b]


def split_sentences(text: str) -> tuple[list[str], np.ndarray]:
    """Sentences of ``text``, which joined give it again, and their numbers of words.

    Each clause of a long sentence counts as a sentence.
    """
    parts, sizes = [], []
    for part in split_behind(BREAK, text):
        size = len(part.split())
        clauses = split_behind(CLAUSE, part) if size > LONG else [part]
        parts += clauses
        sizes += [size] if len(clauses) == 1 else [len(c.split()) for c in clauses]
    return parts, np.array(sizes, dtype=np.int64)


class Words:
    """Hashes of word sequences of a text; case and white space make no difference."""

    def __init__(self, text: str):
        lines = [line for line in map(str.split, text.lower().split("\n")) if line]
        data = np.frombuffer(" ".join(map(" ".join, lines)).encode(), dtype=np.uint8)
        room = 1 << len(data).bit_length()
        blanks = np.flatnonzero(data == 32)
        self.size = len(blanks) + (len(data) > 0)
        self.sums = np.zeros(len(data) + 2, dtype=np.uint64)
        np.cumsum(BYTES[data] * powers(FACTOR, room)[: len(data)], out=self.sums[1:-1])
        self.sums[-1] = self.sums[-2]
        #: Where each word begins, and one behind the blank that would follow the last.
        self.places = np.concatenate([[0], blanks + 1, [len(data) + 1]])
        self.back = powers(INVERSE, room)[self.places[:-1]]
        self.last_bytes = data[self.places[1 : self.size + 1] - 2]
        self.line_ends = np.cumsum([len(line) for line in lines], dtype=np.int64)

    def sentence_sizes(self) -> np.ndarray:
        """Numbers of words of the sentences that ``split_sentences`` gives, but for blank ones."""
        stops = ENDS_SENTENCE[self.last_bytes]
        stops[self.line_ends - 1] = True
        sizes = np.diff(np.flatnonzero(stops) + 1, prepend=0)
        if len(sizes) and sizes.max() > LONG:
            stops |= ENDS_CLAUSE[self.last_bytes] & np.repeat(sizes > LONG, sizes)
            sizes = np.diff(np.flatnonzero(stops) + 1, prepend=0)
        return sizes

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start up to its end."""
        out = (self.sums[self.places[ends] - 1] - self.sums[self.places[starts]]) * self.back[starts]
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return out ^ (out >> np.uint64(29))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all windows of ``size`` words."""
        starts = np.arange(max(0, self.size - size + 1))
        return starts, starts + size

    def anchors(self, size: int) -> np.ndarray:
        """The anchor of each window of ``size`` words."""
        if self.size < size:
            return np.zeros(0, dtype=np.uint64)
        short = max(1, size // 2)
        out, have = self.hashed(*self.windows(short)), 1
        while have < size - short + 1:
            step = min(have, size - short + 1 - have)
            out = np.minimum(out[step:], out[:-step])
            have += step
        return out


def sentence_runs(sizes: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each run of ``run`` sentences."""
    ends = np.cumsum(sizes)
    return (ends - sizes)[: max(0, len(sizes) - run + 1)], ends[run - 1 :]


def stretches(covered: np.ndarray) -> list[list[int]]:
    """Start and end of each stretch of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).reshape(-1, 2).tolist()


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the ``known`` ones, which ascend."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def covered_words(words: Words, sizes: np.ndarray, elsewhere: np.ndarray, run: int, min_words: int) -> np.ndarray:
    """Which words stand in a run or window that is ``elsewhere``, or in a run that is earlier in the text."""
    elsewhere = np.sort(elsewhere)
    runs, windows = sentence_runs(sizes, run), words.windows(min_words)
    hashes = words.hashed(*runs)
    again = np.ones(len(hashes), dtype=bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    again |= among(hashes, elsewhere)
    if not len(elsewhere) and not again.any():
        return np.zeros(words.size, dtype=bool)
    change = np.zeros(words.size + 1, dtype=np.int64)
    found = among(words.hashed(*windows), elsewhere)
    for (starts, ends), these in ((runs, again), (windows, found)):
        np.add.at(change, starts[these], 1)
        np.add.at(change, ends[these], -1)
    return np.cumsum(change)[:-1] > 0


def cut_words(part: str, gone: list[bool]) -> str:
    """``part`` without some of its words and the white space before them."""
    out, at = [], 0
    for word, cut in zip(re.finditer(r"\S+", part), gone, strict=True):
        if not cut:
            out.append(part[at : word.end()])
        at = word.end()
    return "".join(out) + part[at:]


def without_covered(text: str, elsewhere: np.ndarray, run: int, min_words: int) -> tuple[str, int]:
    """``text`` without covered passages, and the number of sentences that lost words.

    A passage that reaches only a few words into a sentence ends before it.
    """
    words = Words(text)
    sizes = words.sentence_sizes()
    covered = covered_words(words, sizes, elsewhere.view(np.uint64), run, min_words)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    gone = np.zeros(words.size, dtype=bool)
    for start, end in stretches(covered):
        if end - start >= min_words:
            after = int(bounds[np.searchsorted(bounds, start)])
            before = int(bounds[np.searchsorted(bounds, end, "right") - 1])
            start = after if after - start < min_words // 4 else start
            end = before if end - before < min_words // 4 else end
            gone[start:end] = True
    if not gone.any():
        return text, 0
    parts, sizes = split_sentences(text)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
    whole = lost == sizes  # blank parts go with what stands around them
    for start, end in stretches(whole):
        whole[start:end] = sizes[start:end].any()
    left = [
        cut_words(part, gone[a:b].tolist()) if n else part
        for part, a, b, n, out in zip(parts, bounds, bounds[1:], lost.tolist(), whole.tolist(), strict=False)
        if not out
    ]
    return "".join(left), int((lost > 0).sum())


@dataclass
class Marks:
    """Numbers told by their last bits: has all that were put in, and a few others."""

    bits: np.ndarray

    def has(self, numbers: np.ndarray) -> np.ndarray:
        places = numbers & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def repeated_anchors(docs: DataFrame, min_words: int) -> Marks:
    """Anchors that two or more documents have.

    There are eight bits or more for each anchor, up to 128 MB in all; beyond that,
    more windows are compared in vain.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(Words(text or "").anchors(min_words)) for text in one_by_one(batch.column(0))]
            if found:
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    repeated = stored(counts.filter("count > 1").select("anchor"), "repeated-anchors")
    size = 1 << min(30, max(15, (8 * repeated.count()).bit_length()))
    place = F.col("anchor").bitwiseAND(F.lit(size - 1)) + 1
    blocks = repeated.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros((size >> 15, 4096), dtype=np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return Marks(bits.ravel())


def remove_repeated_spans(docs: DataFrame, run: int = 2, min_words: int = 25) -> DataFrame:
    """``docs`` without the passages that documents of smaller ids also have.

    ``docs`` has ``doc_id``, ``text`` and any other columns; all rows and
    columns are kept, and ``n_removed`` (in place of a column of that name) is
    the number of sentences that lost words, clauses of long sentences counted
    each. A passage has at least ``min_words`` words: that many in a row that
    repeat, or repeated runs of ``run`` sentences that stand together. Inside a
    document only such runs count, and stay where they are first.

    Null and empty texts stay as they are. Texts that share an id
    count as one document: nothing is removed between them. Documents without
    id come after all others. Hashes have 64 bits, so among n different runs
    about n * n / 2**65 pairs are mistaken for each other.
    """
    names = [c for c in docs.columns if c != "n_removed"]
    key = F.xxhash64("doc_id", "text").alias("key")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id")

    anchors = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, min_words))

    def compared(text: str) -> np.ndarray:
        words = Words(text)
        starts, ends = words.windows(min_words)
        likely = anchors.value.has(words.anchors(min_words))
        runs = sentence_runs(words.sentence_sizes(), run)
        found = [words.hashed(*runs), words.hashed(starts[likely], ends[likely])]
        return np.unique(np.concatenate(found)).view(np.int64)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compared(text or "") for text in one_by_one(batch.column(2))]
            counts = np.array([len(x) for x in found], dtype=np.int64)
            if counts.sum():
                rows = pa.array(np.repeat(np.arange(len(found)), counts))
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate(found))],
                    ["key", "id", "run"],
                )

    runs = docs.select(key, order, F.col("text").cast("string")).mapInArrow(hashed, "key long, id long, run long")
    repeated = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = stored(repeated.filter("first < last").select("run", "first"), "repeated-runs")
    covered = runs.join(repeated, "run").filter("id > first").groupBy("key").agg(F.collect_set("run").alias("runs"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, runs in zip(one_by_one(batch.column(1)), batch.column(2), strict=True):
                elsewhere = runs.values.to_numpy() if runs.is_valid else np.zeros(0, dtype=np.int64)
                left, n = without_covered(text, elsewhere, run, min_words) if text else (text, 0)
                texts.append(left)
                removed.append(n)
            yield pa.record_batch(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int32())],
                ["row", "text", "n_removed"],
            )

    row = F.struct(F.lit(True), *(F.col(f"`{c}`") for c in names if c != "text")).alias("row")
    rows = docs.select(key, row, F.col("text").cast("string")).join(covered, "key", "left").drop("key")
    schema = rows.select("row", "text", F.lit(0).alias("n_removed")).schema
    own = lambda c: F.col("text") if c == "text" else F.col(f"row.`{c}`")
    return rows.mapInArrow(cleaned, schema).select(*map(own, names), "n_removed")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """All documents, each passage left only in the first one that has it."""
    return remove_repeated_spans(text_table(spark, location, "documents"))
