"""Graded toxicity by cumulative-link ordinal regression.

Grades are ordered: 0 is harmless, higher ones are worse. The model has one set
of weights and one threshold per grade, P(grade >= k) = sigmoid(w x - t_k), so
every grade helps to learn what the words weigh. A text's severity is its
expected grade.

Features are words and word beginnings, sparse by nature: only those that are
told apart best by the labels are kept (a few hundred), counted once per distinct
word of a text. They are chosen from counts that Spark sums over a bounded sample
of labelled texts; scoring reads every whole text once and shuffles nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.sampling import sample_texts
from stockroom.llm.tables import text_table
from stockroom.llm.words import one_by_one, words_of

#: Lengths in bytes of the word beginnings that are features too.
BEGINNINGS = (4, 5)


def term_counts(text: bytes | None, known: dict[bytes, int] | None = None) -> Counter:
    """How many distinct words of a text have each feature (of those in ``known``)."""
    words = set(words_of(text))
    out = Counter(words if known is None else words & known.keys())
    for size in BEGINNINGS:
        starts = [w[:size] + b"*" for w in words if len(w) > size]
        out.update(starts if known is None else filter(known.__contains__, starts))
    return out


@dataclass
class OrdinalModel:
    """Shared weights of the terms, and the thresholds of grades 1, 2, ..."""

    terms: dict[bytes, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def features(self, text: bytes | None) -> np.ndarray:
        row = np.zeros(len(self.terms))
        for term, n in term_counts(text, self.terms).items():
            row[self.terms[term]] = np.log1p(n)
        return row

    def at_least(self, features: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on or a higher one, per row."""
        z = (features @ self.weights)[:, None] - self.thresholds
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_ordinal(
    features: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 500, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades most likely, by gradient steps.

    Gaps between thresholds are kept positive by fitting their logarithms.
    """
    width, rows = features.shape[1], np.arange(len(grades))
    value = np.zeros(width + n_grades - 1)
    first, second = np.zeros_like(value), np.zeros_like(value)
    thresholds = lambda: value[width] + np.concatenate([[0], np.cumsum(np.exp(value[width + 1 :]))])
    for step in range(1, steps + 1 if len(grades) else 1):
        z = (features @ value[:width])[:, None] - thresholds()
        above = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        steep = above * (1 - above)
        reach = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        slope = np.hstack([np.zeros((len(rows), 1)), steep, np.zeros((len(rows), 1))])
        chance = np.maximum(reach[rows, grades] - reach[rows, grades + 1], 1e-12)
        up, down = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades, up)
        np.add.at(by_threshold, grades + 1, -down)
        by_threshold = by_threshold[1:n_grades] / len(rows)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gaps = later[1:] * np.exp(value[width + 1 :])
        gradient = np.concatenate([-(features.T @ (up - down)) / len(rows) + decay * value[:width], later[:1], gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return value[:width], thresholds()


def telling_terms(texts: DataFrame, limit: int) -> list[tuple[bytes, float]]:
    """Up to ``limit`` terms that tell group 1 from group 0 best, with their log odds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), one_by_one(batch.column(1)), strict=True):
                counts[group].update(term_counts(text).keys())
        for group, own in enumerate(counts):
            columns = [pa.array(list(own), pa.binary()), pa.array([group] * len(own), pa.int32())]
            yield pa.record_batch([*columns, pa.array(list(own.values()), pa.int64())], ["term", "group", "n"])

    sizes = dict(texts.groupBy("group").count().collect())
    share = lambda i: (F.sum(F.when(F.col("group") == i, F.col("n")).otherwise(0)) + 0.5) / (sizes.get(i, 0) + 1)
    counts = texts.select("group", "text").mapInArrow(counted, "term binary, group int, n long")
    odds = F.log(F.col("p1") / F.col("p0"))
    terms = counts.groupBy("term").agg(share(0).alias("p0"), share(1).alias("p1"), F.sum("n").alias("n"))
    best = terms.filter("n >= 3").withColumn("odds", odds).orderBy(F.desc(F.abs("odds") * F.sqrt("n")), "term")
    return [(bytes(r.term), r.odds) for r in best.limit(limit).collect()]


def learn_severity(
    docs: DataFrame,
    toxic: DataFrame,
    harmless: DataFrame,
    grade_from: tuple[int, ...] = (0, 3, 6),
    n_terms: int = 512,
    sample_size: int = 8192,
) -> OrdinalModel:
    """Model fitted on at most ``sample_size`` toxic and as many harmless documents.

    Labels say whether a text is toxic but not how much. A toxic text's grade is
    1 for each number in ``grade_from`` that its count of different abusive
    terms (those at least 20 times as frequent in toxic texts) reaches, so the
    defaults give grades 1 to 3. ``toxic`` and ``harmless`` have a ``doc_id``.
    Without toxic texts every severity is near 0.
    """
    texts = sample_texts(docs, [harmless, toxic], sample_size)
    found = telling_terms(texts, n_terms)
    terms = {term: i for i, (term, _) in enumerate(found)}
    abusive = np.array([odds > np.log(20) and not term.endswith(b"*") for term, odds in found], dtype=bool)
    model = OrdinalModel(terms, np.zeros(len(terms)), np.zeros(len(grade_from)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(t).astype(np.float32).tobytes() for t in one_by_one(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["group", "features"])

    rows = texts.select("group", "text").mapInArrow(described, "group int, features binary").toArrow()
    is_toxic = rows.column("group").to_numpy()
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), dtype=np.float32)
    features = features.reshape(len(is_toxic), len(terms)).astype(np.float64)
    abuse = (features[:, abusive] > 0).sum(axis=1)
    grades = is_toxic * sum((abuse >= least).astype(int) for least in grade_from)
    if not is_toxic.any():
        return OrdinalModel(terms, model.weights, np.full(len(grade_from), 10.0))
    return OrdinalModel(terms, *fit_ordinal(features, grades, len(grade_from) + 1))


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Expected grade (``severity``), likeliest lower bound (``grade``) and ``toxic`` per text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``grade`` is the
    highest one reached with a probability of at least one half, and ``toxic``
    says whether it is above 0. Null and empty texts have no words, which makes
    them harmless. One row comes back per row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value.features(t) for t in one_by_one(batch.column(1))]
            if rows:
                above = shared.value.at_least(np.stack(rows))
                grades = (above >= 0.5).sum(axis=1)
                columns = [pa.array(above.sum(axis=1)), pa.array(grades, pa.int32()), pa.array(grades > 0)]
                yield pa.record_batch([batch.column(0), *columns], ["doc_id", "severity", "grade", "toxic"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(scored, "doc_id long, severity double, grade int, toxic boolean")


def document_severity(spark: SparkSession, location: str) -> DataFrame:
    """Severity of every document, learnt from the labels table."""
    docs = text_table(spark, location, "documents").select("doc_id", "text")
    labels = text_table(spark, location, "labels")
    model = learn_severity(docs, labels.filter("toxic = 1"), labels.filter("toxic = 0"))
    return score_severity(docs, model)
