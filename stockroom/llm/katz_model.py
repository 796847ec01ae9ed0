"""Katz backoff language model over runs of words, fitted and applied to documents.

The probability of a word w after the words h is

- (c(h w) - discount) / c(h) if the training texts have h w,
- a(h) * p(w | h without its first word) otherwise, which follows the same rule.
  After no words at all it is the discounted share of w, or what the discounts
  leave over if w is unknown.

a(h) makes the probabilities after h add up to 1. Discounts are Good-Turing's for
counts up to 5 and one half above, so that something is always left over.

Documents are gathered in chunks of some million tokens, and the model's tables
are partitioned by the hash of what they are keyed by. A chunk names each word
and run of words once, with its count, to the table part that keeps it, and the
part answers with the count over all chunks. Hence a word in every text is one
number per chunk, no part or chunk outgrows a task, and texts never move.
Three exchanges are needed: for the counts, for the weights a(h), and for the
answers. One exchange of weights serves all lengths, as a word that is known after h
is also known after less of it: no sum for a(h) awaits another weight. Every one is written out, so a lost executor costs its own tasks only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.arrays import packed, packed_sorted, unpacked, unpacked_sorted
from stockroom.llm.tables import stored, text_table
from stockroom.llm.words import one_by_one

#: Stand for the end of a text and for the place before its first word; no word has blanks.
END, BEFORE = b" ", b"  "
GOOD_TURING_UP_TO = 5

CHUNK = "chunk long, tokens long, ids binary, train binary, lengths binary, places binary, keys binary"


@dataclass
class Level:
    """Counts of one n-gram length over all training texts."""

    total: int
    distinct: int
    with_count: list[int]  # how many n-grams occur 0, 1, 2, ... times

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Counts less their discounts."""
        out = np.maximum(counts - 0.5, 0.0)
        for r in range(1, GOOD_TURING_UP_TO + 1):
            if self.with_count[r]:
                expected = (r + 1) * self.with_count[r + 1] / self.with_count[r]
                if 0 < expected < r:
                    out[counts == r] = expected
        return out

    def left_over(self) -> float:
        """Share of the total that the discounts take away; 1 without any count."""
        few = np.arange(1, GOOD_TURING_UP_TO + 1)
        number = np.array(self.with_count[1 : GOOD_TURING_UP_TO + 1])
        taken = (number * (few - self.discounted(few))).sum() + 0.5 * (self.distinct - number.sum())
        return taken / self.total if self.total else 1.0


def joined_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of n-grams from the keys of what comes before their last words, and of these."""
    out = (first ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    out = ((out ^ (out >> np.uint64(32))) + second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return out ^ (out >> np.uint64(29))


def gather_chunks(docs: DataFrame, chunk_tokens: int) -> DataFrame:
    """Documents as places in their chunk's list of distinct words."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        number = TaskContext.get().partitionId() << 32

        def chunk() -> pa.RecordBatch:
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
            row = [number, sum(lengths), packed(np.array(ids)), packed(np.array(train)), packed(np.array(lengths))]
            row += [packed(np.concatenate(places)), packed(keys)]
            types = [pa.int64()] * 2 + [pa.binary()] * 5
            names = [x.split()[0] for x in CHUNK.split(", ")]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        def start():
            fresh = defaultdict(count().__next__)
            return fresh, fresh[END], fresh[BEFORE], [], [], [], []

        vocabulary, end, _, ids, train, lengths, places = start()
        size = 0
        for batch in batches:
            for doc, learn, text in zip(*map(one_by_one, batch.columns), strict=True):
                words = (text or b"").lower().split()
                words = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
                places += [words, np.array([end], dtype=np.int32)]
                ids.append(doc)
                train.append(learn)
                lengths.append(len(words) + 1)
                size += len(words) + 1
                if size >= chunk_tokens:
                    yield chunk()
                    number += 1
                    vocabulary, end, _, ids, train, lengths, places = start()
                    size = 0
        if ids:
            yield chunk()

    return docs.mapInArrow(gathered, CHUNK)


@dataclass
class Grams:
    """The distinct n-grams of one length in a chunk.

    One of them stands for the place before the first word of a text, and never ends at a token.
    """

    keys: np.ndarray
    at: np.ndarray  # the one that ends at each token
    start: int  # the one before the first word
    context: np.ndarray | None = None  # place of each one without its last word in the shorter ones
    lower: np.ndarray | None = None  # the same without its first word

    def __post_init__(self):
        self.order = np.argsort(self.keys)


class Chunk:
    """A chunk's tokens and their distinct n-grams of up to ``order`` words."""

    def __init__(self, row: dict, order: int):
        self.ids = unpacked(row["ids"], np.int64)
        self.lengths = unpacked(row["lengths"], np.int64)
        self.tokens = unpacked(row["places"], np.int32).astype(np.int64)
        self.learnt = np.repeat(unpacked(row["train"], bool), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # BEFORE is the second word of each chunk.
        self.grams = {1: Grams(unpacked(row["keys"], np.uint64), self.tokens, 1)}
        for level in range(2, order + 1):
            self.grams[level] = self.longer(self.grams[level - 1])

    def before(self, level: int) -> np.ndarray:
        """The n-gram of the length below ``level`` that stands before each token."""
        shorter = self.grams[level - 1]
        out = np.concatenate([[0], shorter.at[:-1]])
        out[self.starts] = shorter.start
        return out

    def longer(self, shorter: Grams) -> Grams:
        """N-grams of one word more."""
        words = self.grams[1]
        codes = self.before(len(self.grams) + 1) * len(words.keys) + self.tokens
        codes, at = np.unique(codes, return_inverse=True)
        start = len(codes)
        codes = np.append(codes, shorter.start * len(words.keys) + words.start)
        context, last = codes // len(words.keys), codes % len(words.keys)
        lower = np.full(len(codes), shorter.start)
        lower[at] = shorter.at
        return Grams(joined_keys(shorter.keys[context], words.keys[last]), at, start, context, lower)


def by_part(keys: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """(part, from, to) of ascending keys; ``parts`` is a power of 2."""
    if parts == 1:
        return [(0, 0, len(keys))]
    part = (keys >> np.uint64(65 - parts.bit_length())).astype(np.int64)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    return [(int(part[a]), a, b) for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False)]


def count_ngrams(chunks: DataFrame, order: int, parts: int) -> DataFrame:
    """Answers to all chunks: the training count of each n-gram they have.

    ``counts`` holds twice the count, plus 1 for the one chunk that is to add
    the n-gram to its context's sums. ``figures`` has, on one row per table
    part, the sum, the number of n-grams and how many of them occur 1, 2, ...
    times.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r.as_py() for batch in batches for r in batch.to_struct_array()):
            own = Chunk(row, order)
            rows = []
            for level, grams in own.grams.items():
                counts = np.bincount(grams.at[own.learnt], minlength=len(grams.keys))[grams.order]
                keys = grams.keys[grams.order]
                rows += [
                    (level, part, row["chunk"], packed_sorted(keys[a:b]), packed(counts[a:b]))
                    for part, a, b in by_part(keys, parts)
                ]
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.record_batch(columns, ["level", "part", "chunk", "keys", "counts"])

    def summed(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        keys = [unpacked_sorted(r["keys"]) for r in rows]
        _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        counts = np.concatenate([unpacked(r["counts"], np.int64) for r in rows])
        total = np.bincount(which, counts).astype(np.int64)
        answer = 2 * total[which]
        answer[first] += 1
        ends = np.cumsum([len(k) for k in keys])[:-1]
        known = total[total > 0]
        times = np.bincount(np.minimum(known, GOOD_TURING_UP_TO + 2), minlength=GOOD_TURING_UP_TO + 3)
        figures = [int(known.sum()), len(known), *times[: GOOD_TURING_UP_TO + 2].tolist()]
        return pa.table(
            {
                "level": pa.array([r["level"] for r in rows], pa.int64()),
                "part": pa.array([r["part"] for r in rows], pa.int64()),
                "chunk": pa.array([r["chunk"] for r in rows], pa.int64()),
                "counts": pa.array([packed(a) for a in np.split(answer, ends)], pa.binary()),
                "figures": pa.array([figures] + [None] * (len(rows) - 1), pa.list_(pa.int64())),
            }
        )

    schema = "level long, part long, chunk long, keys binary, counts binary"
    asked = chunks.mapInArrow(named, schema).groupBy("level", "part")
    schema = "level long, part long, chunk long, counts binary, figures array<long>"
    return asked.applyInArrow(summed, schema)


def model_levels(answers: DataFrame, order: int) -> dict[int, Level]:
    """Sums of the figures of all table parts."""
    figures = answers.filter("figures is not null").select("level", F.posexplode("figures").alias("at", "n"))
    sums = {(r.level, r.at): r.n for r in figures.groupBy("level", "at").agg(F.sum("n").alias("n")).collect()}
    own = lambda level: [int(sums.get((level, i), 0)) for i in range(GOOD_TURING_UP_TO + 4)]
    return {level: Level(own(level)[0], own(level)[1], own(level)[2:]) for level in range(1, order + 1)}


PARTIAL = (
    "chunk long, level long, part long, keys binary, asked long, "
    "seen binary, lower binary, docs binary, waiting binary"
)


def score_known_parts(chunks: DataFrame, answers: DataFrame, levels: dict[int, Level], parts: int) -> DataFrame:
    """What each chunk can work out once it has the counts.

    Rows with a ``part`` carry the probabilities of known n-grams (``seen``), and
    of the same without their first words (``lower``), summed by context to the
    table of weights; the first ``asked`` contexts await an answer. The row
    without a part keeps the documents' figures, and the contexts that their
    scores wait for, by level.
    """

    def scored(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        own = Chunk(row, len(levels))
        replies = sorted(replies.to_pylist(), key=lambda r: (r["level"], r["part"]))
        counts, adds, given = {}, {}, {}
        for level, grams in own.grams.items():
            answer = np.zeros(len(grams.keys), np.int64)
            answer[grams.order] = np.concatenate(
                [unpacked(r["counts"], np.int64) for r in replies if r["level"] == level]
            )
            counts[level], adds[level] = answer // 2, (answer % 2 == 1) & (answer > 1)
        words = levels[1]
        given[1] = np.where(counts[1] > 0, words.discounted(counts[1]) / max(1, words.total), words.left_over())
        total = lambda values: np.add.reduceat(values, own.starts)
        base = np.log10((counts[1] + 1) / (words.total + words.distinct + 1))[own.tokens]

        rows, waits, waiting, answers_before = [], {}, {}, 0
        contexts = {}
        for level in range(2, len(levels) + 1):
            contexts[level] = counts[level - 1].copy()
            contexts[level][own.grams[level - 1].start] = counts[1][0]  # as many texts begin as end
            given[level] = levels[level].discounted(counts[level]) / np.maximum(
                1, contexts[level][own.grams[level].context]
            )
        score, left = np.zeros(len(own.tokens)), np.ones(len(own.tokens), dtype=bool)
        for level in range(len(levels), 1, -1):
            at = own.grams[level].at
            found = left & (counts[level] > 0)[at]
            score[found] = np.log10(given[level][at[found]])
            left &= ~found
            waits[level] = left.copy()
        score[left] = np.log10(given[1][own.tokens[left]])

        for level in range(2, len(levels) + 1):
            grams, shorter, these = own.grams[level], own.grams[level - 1], adds[level]
            size = len(shorter.keys)
            seen = np.bincount(grams.context[these], given[level][these], size)
            lower = np.bincount(grams.context[these], given[level - 1][grams.lower[these]], size)
            awaited = own.before(level)[waits[level]]
            asked = np.zeros(size, dtype=bool)
            asked[awaited] = True
            asked &= contexts[level] > 0  # nothing is known after other contexts: their weight is 1
            order = shorter.order[(asked | (seen > 0))[shorter.order]]
            for part, a, b in by_part(shorter.keys[order], parts) if len(order) else []:
                these = order[a:b]
                these = np.concatenate([these[asked[these]], these[~asked[these]]])
                sums = [packed(x[these]) for x in (shorter.keys, seen, lower)]
                rows.append((row["chunk"], level, part, sums[0], int(asked[these].sum()), *sums[1:], None, None))
            places = np.full(size, -1)
            asked_in_order = shorter.order[asked[shorter.order]]
            places[asked_in_order] = answers_before + np.arange(len(asked_in_order))
            answers_before += len(asked_in_order)
            waiting[level] = places[awaited]

        figures = [own.lengths, total((counts[1] > 0)[own.tokens].astype(np.int64)), total(base), total(score)]
        figures += [total(waits[level].astype(np.int64)) for level in waiting]
        figures = packed(np.stack([np.asarray(f, dtype=np.float64) for f in figures]).ravel())
        awaited = packed(np.concatenate([np.zeros(0, np.int64), *waiting.values()]))
        rows.append((row["chunk"], None, None, packed(own.ids), 0, None, None, figures, awaited))
        types = [pa.int64()] * 3 + [pa.binary(), pa.int64()] + [pa.binary()] * 4
        names = [x.split()[0] for x in PARTIAL.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(scored, PARTIAL)


def backoff_weights(partial: DataFrame) -> DataFrame:
    """Logarithm of the weight of every context that a chunk asked for."""

    def weighed(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        keys = [unpacked(r["keys"], np.uint64) for r in rows]
        which = np.unique(np.concatenate(keys), return_inverse=True)[1]
        total = lambda name: np.bincount(which, np.concatenate([unpacked(r[name], np.float64) for r in rows]))
        weight = np.log10((1 - total("seen")) / (1 - total("lower")))[which]
        begins = np.cumsum([0] + [len(k) for k in keys])
        answers = [packed(weight[a : a + r["asked"]]) for a, r in zip(begins.tolist(), rows, strict=False)]
        return pa.table(
            {
                "chunk": pa.array([r["chunk"] for r in rows], pa.int64()),
                "level": pa.array([r["level"] for r in rows], pa.int64()),
                "part": pa.array([r["part"] for r in rows], pa.int64()),
                "weights": pa.array(answers, pa.binary()),
            }
        )

    sums = partial.filter("part is not null").select("chunk", "level", "part", "keys", "asked", "seen", "lower")
    return sums.groupBy("level", "part").applyInArrow(weighed, "chunk long, level long, part long, weights binary")


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def finish_scores(partial: DataFrame, weights: DataFrame) -> DataFrame:
    """Scores of all documents, with the weights their chunks were waiting for."""

    def finished(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        replies = sorted(replies.to_pylist(), key=lambda r: (r["level"], r["part"]))
        # The last place stands for contexts that were never seen.
        weight = np.concatenate([unpacked(r["weights"], np.float64) for r in replies] + [np.zeros(1)])
        ids = unpacked(row["keys"], np.int64)
        lengths, known, base, score, *waits = unpacked(row["docs"], np.float64).reshape(-1, len(ids))
        owner = np.concatenate([np.zeros(0, np.int64), *(np.repeat(np.arange(len(ids)), n.astype(np.int64)) for n in waits)])
        score = score + np.bincount(owner, weight[unpacked(row["waiting"], np.int64)], len(ids))
        columns = [ids, lengths.astype(np.int64), known.astype(np.int64), base, score]
        return pa.table([pa.array(c) for c in columns], [x.split()[0] for x in SCORES.split(", ")])

    states = partial.filter("part is null").select("chunk", "keys", "docs", "waiting")
    return states.groupBy("chunk").cogroup(weights.groupBy("chunk")).applyInArrow(finished, SCORES)


def katz_scores(
    docs: DataFrame, train, order: int = 2, chunk_tokens: int = 2_000_000, part_tokens: int = 1_000_000
) -> DataFrame:
    """Log10 probability of every text under a model of those where ``train`` holds.

    A word's probability depends on up to ``order`` - 1 words before it. Each word
    of ``order`` adds several times the size of the texts to the shuffled data.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    what stands between white space, A-Z as a-z; each text ends with one more
    token. A null or empty text is that token alone. One row comes back per row,
    repeated or not; rows without id are left out.

    Returns ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens`` (the number of these in all), ``base_score`` (single words
    with one added to each count) and ``score`` (the model's). Nothing to train
    on makes every word the same unknown one, whose probability is 1. Words
    are told apart by 64-bit hashes.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), train.alias("train"), F.col("text").cast("binary")
    )
    chunks = stored(gather_chunks(rows, chunk_tokens), "chunks")
    tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    parts = 1 << max(0, -(-tokens // part_tokens) - 1).bit_length()
    answers = stored(count_ngrams(chunks, order, parts), "ngram-counts")
    levels = model_levels(answers, order)
    partial = stored(score_known_parts(chunks, answers.drop("figures"), levels, parts), "partial-scores")
    scores = finish_scores(partial, backoff_weights(partial))
    return scores.withColumn("train_tokens", F.lit(levels[1].total).cast("long"))


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Scores of all documents; a seventh of them is kept out of the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = katz_scores(text_table(spark, location, "documents"), ~held_out)
    figures = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", held_out.alias("held_out"), *figures)
