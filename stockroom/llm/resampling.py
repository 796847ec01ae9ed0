"""Draw documents so that their words are spread like those of a target collection.

A document's weight adds up, over its words, how much more common a word is in
the target than in the documents. Words are counted in a fixed number of buckets,
so the gains are one short array, which every task gets. A random part that
depends on the id alone is added to the weight; the highest sums are then a draw
in proportion to the weights, without putting any document back.

Which documents are drawn is settled by the k-th highest sum. It is found without
sorting: each pass counts the rows before, at and after some random pivots, and
only the rows between the two nearest ones are looked at again. Only what is drawn
gets sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.ordering import numbered
from stockroom.llm.tables import stored, text_table
from stockroom.llm.words import one_by_one, words_of


def feature_buckets(text: bytes | None, longest_run: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest_run`` words of a text, repeats included."""
    words = words_of(text)
    runs = [words] + [[b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] for n in range(2, longest_run + 1)]
    return np.concatenate([np.fromiter(map(crc32, run), np.int64, len(run)) for run in runs]) % buckets


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """Number of features in each bucket over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in one_by_one(batch.column(0)):
                total += np.bincount(feature_buckets(text, longest_run, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    buckets = len(source)
    ratio = (target + 1.0) * (source.sum() + buckets) / ((source + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in one_by_one(batch.column(1)):
                features = feature_buckets(text, longest_run, len(gains))
                # n words have n - 1 pairs, n - 2 triples and so on
                n_words = len(features) if longest_run == 1 else len(words_of(text))
                rows.append((n_words, len(features), int(gains[features].sum())))
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(scored, "doc_id long, n_words long, n_features long, weight long")


def random_part(seed: int) -> Column:
    """Thousandths of a standard Gumbel number that depends on ``doc_id`` and the seed alone."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    number = F.conv(F.substring(key, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0))).cast("long")


def kth_row(rows: DataFrame, k: int, pivots: int = 24) -> Row | None:
    """The k-th of ``rows``, highest ``score`` first, then smallest ``doc_id``.

    Each pass draws ``pivots`` rows at random and counts the rows before and at
    each, which leaves about a share of 1 / ``pivots``. The last pass has no more
    rows than pivots, so the answer is one of them. None if there are fewer than k.
    """

    def before(pivot: Row) -> Column:
        same = F.col("score") == pivot.score
        return (F.col("score") > pivot.score) | (same & (F.col("doc_id") < pivot.doc_id))

    at = lambda pivot: (F.col("score") == pivot.score) & (F.col("doc_id") == pivot.doc_id)
    left, seed = rows.select("score", "doc_id"), 0
    while True:
        drawn = left.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(pivots).distinct().collect()
        if k < 1 or not drawn:
            return None
        counts = [F.count_if(test(pivot)) for pivot in drawn for test in (before, at)]
        counts = left.agg(*[c.alias(str(i)) for i, c in enumerate(counts)]).first()
        first, last, passed = None, None, 0
        for pivot, ahead, equal in sorted(zip(drawn, counts[::2], counts[1::2], strict=True), key=lambda x: x[1]):
            if ahead < k <= ahead + equal:
                return pivot
            if ahead + equal < k:
                first, passed = pivot, ahead + equal
            elif last is None:
                last = pivot
        if first is not None:
            left = left.filter(~before(first) & ~at(first))
        if last is not None:
            left = left.filter(before(last))
        if first is None and last is None:
            return None
        k, seed = k - passed, seed + 1


def resample(
    docs: DataFrame,
    targets: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``targets``.

    ``docs`` has ``doc_id`` and ``text``, ``targets`` has ``text``; other columns are
    ignored. A null text has no words. A document without id has no random part
    and is never drawn. Rows that share an id are drawn each by itself.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, null
    if not drawn) of every document.
    """
    source, target = (bucket_counts(texts, longest_run, buckets) for texts in (docs, targets))
    rows = weighted(docs, bucket_gains(source, target), longest_run)
    rows = stored(rows.withColumn("score", F.col("weight") + random_part(seed)), "document-weights")

    eligible = rows.filter((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    size = eligible.count() * percent // 100
    last = kth_row(eligible, size)
    if last is None:
        drawn = F.lit(False)
    else:
        ahead = (F.col("score") > last.score) | ((F.col("score") == last.score) & (F.col("doc_id") <= last.doc_id))
        drawn = F.coalesce((F.col("n_words") >= min_words) & ahead, F.lit(False))
    names = ["doc_id", "n_features", "weight", "score"]
    place = F.col("position") + 1
    winners = numbered(rows.filter(drawn).select(*names), F.desc("score"), "doc_id").select(
        *names, F.when(place <= size, place).alias("rank")  # copies of the last row may be too many
    )
    return winners.union(rows.filter(~drawn).select(*names, F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, location: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like those of the benchmark."""
    return resample(text_table(spark, location, "documents"), text_table(spark, location, "benchmark"))
