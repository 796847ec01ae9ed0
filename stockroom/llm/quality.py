"""Quality scores learned from trusted good texts and unlabelled ones.

Bad texts are rarely labelled, so the classifier never sees any. It learns from
texts known to be good, from unlabelled texts, and from the share of good ones
among these (the class prior). The risk on bad texts is the risk on unlabelled
ones less what their good part contributes; whenever that estimate turns
negative, which is a sign of overfitting, the step is taken the other way.

The features describe a text's form, not its words: how kinds of characters
follow each other and how often words and lines repeat. The model is a few
hundred numbers, fitted on a bounded sample where the query is planned. Scoring
reads every whole text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.sampling import sample_texts
from stockroom.llm.tables import text_table
from stockroom.llm.words import one_by_one

#: Kinds of characters; those that are in none of these sets are the last kind.
KINDS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n\r\t",
    bytes(range(128, 256)),
    b".",
    b",",
    b"!",
    b"?",
    b"'\"`",
    b"|",
    b"()[]{}<>",
    b"-/_:;",
    b"*#$%&@^~+=\\",
]
N_KINDS = len(KINDS) + 1
KIND_OF = np.full(256, len(KINDS), dtype=np.int16)
for number, characters in enumerate(KINDS):
    KIND_OF[list(characters)] = number


def form_features(text: bytes) -> np.ndarray:
    """Numbers that describe a UTF-8 text's form, whatever its length."""
    kinds = KIND_OF[np.frombuffer(text, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2)
    single = np.bincount(kinds, minlength=N_KINDS)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    more = [
        not words,
        np.log1p(len(words)) / 10,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        min(4.0, len(text) / n / 10),
        len(set(lines)) / len(lines),
        min(4.0, n / len(lines) / 20),
    ]
    shares = np.concatenate([single, pairs]) / max(1, len(text))
    return np.concatenate([np.sqrt(shares), more]).astype(np.float32)


@dataclass
class PositiveUnlabelledModel:
    """A logistic model on centred and scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of being good, for each row of features."""
        z = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03, decay: float = 1e-3
) -> PositiveUnlabelledModel:
    """Minimise the non-negative risk by full-batch gradient steps.

    Without rows of either kind nothing can be learnt, and every score is
    ``prior``.
    """
    rows = np.concatenate([positive, unlabelled]).astype(np.float64)
    prior = float(np.clip(prior, 0.01, 0.99))
    bias = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        width = rows.shape[1]
        return PositiveUnlabelledModel(np.zeros(width), np.ones(width), np.zeros(width), bias)
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 0.01
    good, any_ = (positive - mean) / scale, (unlabelled - mean) / scale
    value = np.append(np.zeros(rows.shape[1]), bias)
    first, second = np.zeros_like(value), np.zeros_like(value)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1):
        z_good, z_any = good @ value[:-1] + value[-1], any_ @ value[:-1] + value[-1]
        of_good = lambda slope: np.append(slope @ good, slope.sum()) / len(good)
        slope_any = sigmoid(z_any)
        bad_risk = np.logaddexp(0, z_any).mean() - prior * np.logaddexp(0, z_good).mean()
        bad_slope = np.append(slope_any @ any_, slope_any.sum()) / len(any_) - prior * of_good(sigmoid(z_good))
        gradient = prior * of_good(sigmoid(z_good) - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        gradient[:-1] += decay * value[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return PositiveUnlabelledModel(mean, scale, value[:-1], float(value[-1]))


def learn_quality(
    docs: DataFrame, positives: DataFrame, unlabelled: DataFrame, prior: float, sample_size: int = 8192
) -> PositiveUnlabelledModel:
    """Model fitted on at most ``sample_size`` trusted and as many unlabelled documents.

    ``positives`` and ``unlabelled`` have the ``doc_id`` of documents in
    ``docs``; documents may be in both.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [form_features(t).tobytes() for t in one_by_one(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["group", "features"])

    texts = sample_texts(docs, [positives, unlabelled], sample_size)
    rows = texts.select("group", "text").mapInArrow(described, "group int, features binary").toArrow()
    width = len(form_features(b""))
    group = rows.column("group").to_numpy()
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), dtype=np.float32).reshape(-1, width)
    return fit_positive_unlabelled(features[group == 0], features[group == 1], prior)


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good.

    ``docs`` has ``text`` and any other columns, which are kept; one named
    ``score`` is replaced. A null text is scored like an empty one.
    """
    names = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [form_features(t or b"") for t in one_by_one(batch.column(1))]
            if features:
                scores = pa.array(model.score(np.stack(features)), pa.float64())
                yield pa.record_batch([batch.column(0), batch.column(1), scores], ["row", "text", "score"])

    others = [F.col(f"`{c}`") for c in names if c != "text"]
    rows = docs.select(F.struct(F.lit(True), *others).alias("row"), F.col("text").cast("binary").alias("text"))
    out = rows.mapInArrow(scored, rows.withColumn("score", F.lit(0.0)).schema)
    own = lambda c: F.col("text").cast("string") if c == "text" else F.col(f"row.`{c}`")
    return out.select(*map(own, names), "score")


def held_out_fold():
    """Whether a document belongs to the quarter that no label is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_labels(spark: SparkSession, location: str, docs: DataFrame | None = None) -> PositiveUnlabelledModel:
    """Model learnt from the labels table outside the held-out quarter.

    The class prior is the share of good ones among those labels.
    """
    labels = text_table(spark, location, "labels").filter(~held_out_fold() & F.col("quality").isNotNull())
    prior = labels.agg(F.avg("quality")).first()[0]
    docs = text_table(spark, location, "documents") if docs is None else docs
    unlabelled = docs.filter(~held_out_fold())
    return learn_quality(docs, labels.filter("quality = 1"), unlabelled, 0.5 if prior is None else prior)


def document_quality(spark: SparkSession, location: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = text_table(spark, location, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_from_labels(spark, location))
    return scored.select(
        "doc_id",
        held_out_fold().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
