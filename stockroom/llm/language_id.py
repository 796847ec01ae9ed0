"""Language of a text by a recurrent network over its bytes.

Two gated recurrent layers read each word, one from either end, and together they
label every byte with a probability for each language. The mean over all bytes of
all words is the document's probability. Both layers start anew at every word, so
equal words get equal labels: a task runs the network once per distinct word and
looks up the rest, which makes whole texts affordable.

The network is small. It is trained by backpropagation through time, where the
query is planned, on the words of a bounded sample of documents per language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockroom.llm.tables import stored, text_table
from stockroom.llm.words import one_by_one

#: Keeps letters and non-ASCII characters, A-Z as a-z; all else becomes a blank.
TO_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

#: Longer runs of letters, as in scripts without blanks, are read in pieces of so many bytes.
PIECE = 24

UNDETERMINED = "und"


def letter_runs(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text without digits, none longer than ``PIECE`` bytes."""
    words = (text or b"").translate(TO_LETTERS).split()
    if words and max(map(len, words)) > PIECE:
        words = [word[i : i + PIECE] for word in words for i in range(0, len(word), PIECE)]
    return words


def has_letter(words: Iterable[bytes]) -> bool:
    """Whether any word holds a letter of any script."""
    return any(not word.isascii() and any(map(str.isalpha, word.decode(errors="ignore"))) or word.isascii() for word in words)


def squashed(x: np.ndarray) -> np.ndarray:
    """Numbers drawn in between -1 and 1, like the hyperbolic tangent but several times faster."""
    return x / (1 + np.abs(x))


def squash_slope(y: np.ndarray) -> np.ndarray:
    """Slope of ``squashed`` where it gives ``y``."""
    return (1 - np.abs(y)) ** 2


def layer_forward(table: np.ndarray, u: np.ndarray, order: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer after each byte; what its training needs goes to ``kept``.

    ``order`` (step, word) has the bytes as they are read. A byte adds its column of
    ``table`` to the update gate, the reset gate and the new content, and the state
    adds its product with ``u``. States are (step, unit, word).
    """
    width, (steps, rows) = u.shape[1], order.shape
    state = np.zeros((width, rows), u.dtype)
    states = np.empty((steps, width, rows), u.dtype)
    for t in range(steps):
        seen, own = table.take(order[t], axis=1), u @ state
        gates = 0.5 + 0.5 * squashed(seen[: 2 * width] + own[: 2 * width])
        update, reset = gates[:width], gates[width:]
        content = squashed(seen[2 * width :] + reset * own[2 * width :])
        if kept is not None:
            kept.append((state, update, reset, content, own[2 * width :]))
        state = states[t] = content + update * (state - content)
    return states


def layer_backward(slopes: np.ndarray, kept: list[tuple], u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by what the bytes add and by ``u``, from those by the layer's states."""
    steps, width, rows = slopes.shape
    to_seen = np.empty((steps, 3 * width, rows), slopes.dtype)
    to_u, later = np.zeros_like(u), np.zeros_like(slopes[0])
    for t in reversed(range(steps)):
        before, update, reset, content, own = kept[t]
        slope = slopes[t] + later
        to_content = slope * (1 - update) * squash_slope(content)
        to_update = slope * (before - content) * 0.5 * squash_slope(2 * update - 1)
        to_reset = to_content * own * 0.5 * squash_slope(2 * reset - 1)
        to_seen[t] = np.concatenate([to_update, to_reset, to_content])
        to_own = np.concatenate([to_update, to_reset, to_content * reset])
        to_u += to_own @ before.T
        later = slope * update + u.T @ to_own
    return to_seen, to_u


@dataclass
class ByteNetwork:
    """Labels the bytes of words with probabilities of ``languages``."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def untrained(cls, languages: list[str], width: int, seed: int = 1) -> ByteNetwork:
        random = np.random.default_rng(seed)
        normal = lambda rows, columns, size: random.normal(0, size, (rows, columns)).astype(np.float32)
        weights = {}
        for way in ("forth", "back"):
            weights[f"{way}_byte"] = normal(3 * width, 256, 0.3)
            weights[f"{way}_state"] = normal(3 * width, width, width**-0.5)
        weights["out"] = normal(len(languages), 2 * width, 0.1)
        weights["out_bias"] = np.zeros((len(languages), 1), np.float32)
        return cls(languages, weights)

    def run(self, words: np.ndarray, kept: dict[str, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (byte, language, word) and states for words of one length, given as a row of bytes each."""
        w, order, kept = self.weights, np.ascontiguousarray(words.T), kept or {}
        forth = layer_forward(w["forth_byte"], w["forth_state"], order, kept.get("forth"))
        back = layer_forward(w["back_byte"], w["back_state"], order[::-1], kept.get("back"))
        states = np.concatenate([forth, back[::-1]], axis=1)
        logits = w["out"] @ states + w["out_bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), states

    def slopes(self, words: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes, and its slope by every weight, by going back through time."""
        kept: dict[str, list] = {"forth": [], "back": []}
        probability, states = self.run(words, kept)
        rows, steps = words.shape
        loss = -np.log(probability[:, labels, np.arange(rows)] + 1e-9).mean()
        error = probability.copy()
        error[:, labels, np.arange(rows)] -= 1
        error /= steps * rows
        found = {"out": np.tensordot(error, states, ((0, 2), (0, 2))), "out_bias": error.sum(axis=(0, 2))[:, None]}
        to_states = self.weights["out"].T @ error
        width = to_states.shape[1] // 2
        for way, part, order in (
            ("forth", to_states[:, :width], words.T),
            ("back", to_states[::-1, width:], words.T[::-1]),
        ):
            to_seen, found[f"{way}_state"] = layer_backward(part, kept[way], self.weights[f"{way}_state"])
            # Add up the columns of each byte: sorted, they lie together.
            flat = order.ravel()
            by_byte = np.argsort(flat, kind="stable")
            used, starts = np.unique(flat[by_byte], return_index=True)
            found[f"{way}_byte"] = np.zeros_like(self.weights[f"{way}_byte"])
            columns = to_seen.transpose(1, 0, 2).reshape(3 * width, -1)[:, by_byte]
            found[f"{way}_byte"][:, used] = np.add.reduceat(columns, starts, axis=1)
        return float(loss), found

    def word_sums(self, words: list[bytes], batch: int = 256) -> np.ndarray:
        """Probability of each language added up over a word's bytes, for each word."""
        sums = np.zeros((len(words), len(self.languages)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            rows = np.frombuffer(b"".join([words[i] for i in same]), np.uint8).reshape(len(same), length)
            for start in range(0, len(same), batch):
                sums[same[start : start + batch]] = self.run(rows[start : start + batch])[0].sum(axis=0).T
        return sums


def train(
    languages: list[str], words: list[bytes], labels: np.ndarray, counts: np.ndarray, width: int, steps: int, rate: float
) -> ByteNetwork:
    """Network fitted to words, their languages and how often each was seen.

    Words are drawn in proportion to their share of their language's bytes, in
    batches of one length, so rare languages count as much as common ones.
    """
    network = ByteNetwork.untrained(languages, width)
    if len(languages) < 2:
        return network
    random = np.random.default_rng(2)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    share = counts * lengths / np.bincount(labels, counts * lengths)[labels]
    groups = []
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join([words[i] for i in same]), np.uint8).reshape(len(same), length)
        groups.append((share[same].sum(), rows, labels[same], share[same] / share[same].sum()))
    chance = np.array([g[0] for g in groups]) / sum(g[0] for g in groups)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, steps + 1):
        _, rows, own, odds = groups[random.choice(len(groups), p=chance)]
        drawn = random.choice(len(rows), 256, p=odds)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in network.slopes(rows[drawn], own[drawn])[1].items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.001 * (slope**2 - second[name])
            change = (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            network.weights[name] -= (pace * change).astype(np.float32)
    return network


def learn_languages(
    docs: DataFrame, sample_size: int = 1000, max_words: int = 100_000, width: int = 16, steps: int = 1200, rate: float = 0.01
) -> ByteNetwork:
    """Network for the languages that ``lang`` names in ``docs``.

    It learns from whole texts of at most ``sample_size`` documents per language,
    picked by the hash of their ids, and from the ``max_words`` most frequent pairs
    of a word and a language among them. Rows without ``lang`` or text teach nothing.
    """
    known = docs.filter("lang is not null and text is not null")
    picked = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", "lang"), F.lit(64)).alias("share"))
    # First within 64 shares of each language, so that no task ranks all documents of a common one.
    for keys in (["lang", "share"], ["lang"]):
        place = F.row_number().over(W.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        picked = picked.withColumn("place", place).filter(F.col("place") <= sample_size).drop("place")
    picked = picked.select("doc_id", "lang").distinct()
    texts = known.select("doc_id", "lang", F.col("text").cast("binary")).join(F.broadcast(picked), ["doc_id", "lang"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for lang, text in zip(*map(one_by_one, batch.columns), strict=True):
                found.update((lang, word) for word in letter_runs(text))
        langs, words = zip(*found, strict=True) if found else ((), ())
        columns = [pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(found.values(), pa.int64())]
        yield pa.record_batch(columns, ["lang", "word", "n"])

    pairs = texts.select("lang", "text").mapInArrow(counted, "lang string, word binary, n long")
    pairs = pairs.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.orderBy(F.desc("n"), "lang", "word").limit(max_words), "language-words").toArrow().to_pydict()
    # The order of the rows decides what is drawn.
    rows = sorted(zip(pairs["lang"], pairs["word"], pairs["n"], strict=True))
    languages = sorted({lang for lang, _, _ in rows})
    labels = np.array([languages.index(lang) for lang, _, _ in rows], dtype=np.int64)
    counts = np.array([n for _, _, n in rows], dtype=np.float64)
    return train(languages, [word for _, word, _ in rows], labels, counts, width, steps, rate)


def identify(docs: DataFrame, network: ByteNetwork, max_cached: int = 400_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text that is
    null or without letters is ``und``, with score 0, and so is every text if the
    network knows no language. Equal texts get equal results. A task
    forgets its words when it has more than ``max_cached``.
    """
    schema = "lang_pred string, score double"

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[bytes, int] = {}
        sums = np.zeros((0, len(network.languages)))
        for batch in batches:
            if len(place) > max_cached:
                place, sums = {}, sums[:0]
            texts = []  # each as its words' places, as the network reads all new words at once
            for text in one_by_one(batch.column(1)):
                words = letter_runs(text) if network.languages else []
                places = [place.setdefault(word, len(place)) for word in words] if has_letter(words) else []
                texts.append(np.array(places, np.int32))
            sums = np.concatenate([sums, network.word_sums(list(islice(place, len(sums), None)))])
            out = []
            for places in texts:
                total = sums[places].sum(axis=0)
                best = int(total.argmax()) if len(places) else None
                out.append((UNDETERMINED, 0.0) if best is None else (network.languages[best], total[best] / total.sum()))
            if out:
                langs, scores = zip(*out, strict=True)
                columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(labelled, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def held_out_fold():
    """Whether a document belongs to the fifth that no language is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learnt from the languages that four fifths of them state."""
    docs = text_table(spark, location, "documents")
    found = identify(docs, learn_languages(docs.filter(~held_out_fold())))
    return found.select("doc_id", held_out_fold().alias("held_out"), "lang_pred", "score")
