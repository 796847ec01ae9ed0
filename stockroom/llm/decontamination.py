"""Find benchmark passages in documents and cut them out.

A window is ``window`` consecutive words of a benchmark item; a shorter item is
one window. Each task turns its documents into shards: runs of words that the
benchmark also uses and that are long enough to hold a window, everything else
being unable to match. An index over each shard then finds every window in it,
and the words covered by occurrences are merged into spans per document.

Documents are read once and never shuffled. The benchmark's windows reach the
tasks as arrays whose size is checked: a benchmark of more than ``slice_words``
words is searched slice by slice, each slice adding to the spans found so far.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.phrase_index import PhraseIndex
from stockroom.llm.tables import text_table
from stockroom.llm.words import WORD, one_by_one, words_of

@dataclass
class Windows:
    """The distinct windows of a slice of the benchmark, by length."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    by_length: dict[int, np.ndarray] = field(default_factory=dict)
    items: dict[int, list[list[int]]] = field(default_factory=dict)


def windows_of(items: list[tuple[int | None, bytes | None]], window: int) -> Windows:
    """Windows of these (id, text) items, each with the ids that have it."""
    out = Windows()
    owners: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = [out.vocabulary.setdefault(w, len(out.vocabulary) + 1) for w in words_of(text)]
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners[size][tuple(words[i : i + size])] |= {item} - {None}
    for size, found in owners.items():
        out.by_length[size] = np.array(list(found), dtype=np.int64)
        out.items[size] = [sorted(x) for x in found.values()]
    return out


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search_shard(
    segments: list[tuple[int, int, np.ndarray]], windows: Windows
) -> dict[int, tuple[list[tuple[int, int]], set[int]]]:
    """Spans of words and items found per document in (document, start, words) segments."""
    gap = np.zeros(1, dtype=np.int64)
    text = np.concatenate([x for _, _, words in segments for x in (words, gap)])
    begins = np.cumsum([0] + [len(words) + 1 for _, _, words in segments])
    index = PhraseIndex(text, len(windows.vocabulary))
    found: dict[int, tuple[list, set]] = defaultdict(lambda: ([], set()))
    for size, phrases in windows.by_length.items():
        which, at = index.locate(phrases)
        where = np.searchsorted(begins, at, side="right") - 1
        for phrase, segment, place in zip(which.tolist(), where.tolist(), (at - begins[where]).tolist(), strict=True):
            doc, start, _ = segments[segment]
            found[doc][0].append((start + place, start + place + size))
            found[doc][1].update(windows.items[size][phrase])
    return found


def runs_of_known_words(words: np.ndarray, least: int) -> list[tuple[int, np.ndarray]]:
    """Start and symbols of every run of at least ``least`` positive symbols."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], words > 0, [0]]).astype(np.int8)))
    return [(a, words[a:b]) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least]


def search_texts(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_words: int, slice_words: int, cut: bool = False
) -> DataFrame:
    """Columns ``row`` (all of ``docs`` but the text), ``text`` in UTF-8 and ``found``.

    With ``cut``, the text has lost the words found.
    """
    # Characters bound the number of words from above.
    size = F.length(F.coalesce("text", F.lit(""))) + 1
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    slices = -(-total // slice_words) or 1
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    nothing = F.struct(
        F.lit(-1).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<long>").alias("items"),
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    row = F.struct(F.lit(True), *others).alias("row")
    out = docs.select(row, F.col("text").cast("binary").alias("text"), nothing.alias("found"))
    for i in range(slices):
        own = [(r.item_id, r.text and bytes(r.text)) for r in items.filter(part == i).collect()]
        windows = docs.sparkSession.sparkContext.broadcast(windows_of(own, window))
        out = out.mapInArrow(passage_finder(windows, shard_words, cut and i == slices - 1), out.schema)
    return out


def columns_of(names: list[str]) -> list:
    """The columns that ``search_texts`` was given."""
    return [F.col("text").cast("string") if c == "text" else F.col(f"row.`{c}`") for c in names]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 500_000,
    slice_words: int = 2_000_000,
) -> DataFrame:
    """``docs`` with the words of each text that lie in benchmark windows.

    ``docs`` has ``text`` and any other columns, which are kept; ``benchmark``
    has ``item_id`` and ``text``. Adds ``found`` (in place of a column of that
    name): the text's number of words, the merged spans of hit words (from
    ``start`` up to ``end``, counted from 0) and the sorted ids of the items
    met. Null and empty texts have no words, on either side, and match nothing;
    so does an empty benchmark. An item without id hits words but isn't listed.
    Rows are treated one by one, repeated or not.
    """
    out = search_texts(docs, benchmark, window, shard_words, slice_words)
    return out.select(*columns_of([c for c in docs.columns if c != "found"]), "found")


def passage_finder(windows, shard_words: int, cut: bool):
    """Function of ``mapInArrow`` that adds what one slice of the benchmark finds, or cuts it all out."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Windows = windows.value
        known, least = own.vocabulary.get, min(own.by_length, default=0)
        for batch in batches:
            found = batch.column(2).to_pylist()
            segments, held = [], 0

            def search():
                for doc, (spans, items) in (search_shard(segments, own) if segments else {}).items():
                    before = found[doc]
                    earlier = [(s["start"], s["end"]) for s in before["spans"]]
                    before["spans"] = [{"start": a, "end": b} for a, b in merge(earlier + spans)]
                    before["items"] = sorted(items.union(before["items"]))

            for doc, text in enumerate(one_by_one(batch.column(1))):
                words = words_of(text)
                found[doc]["n_words"] = len(words)
                if not least or not words:
                    continue
                symbols = np.fromiter((known(w, 0) for w in words), np.int64, len(words))
                for start, run in runs_of_known_words(symbols, least):
                    segments.append((doc, start, run))
                    held += len(run)
                if held >= shard_words:
                    search()
                    segments, held = [], 0
            search()
            text = batch.column(1)
            if cut:
                left = [cut_words(t, f["spans"]) for t, f in zip(one_by_one(text), found, strict=True)]
                text = pa.array(left, text.type)
            column = pa.array(found, batch.schema.field(2).type)
            yield pa.record_batch([batch.column(0), text, column], schema=batch.schema)

    return add


def cut_words(text: bytes | None, spans: list[dict]) -> bytes | None:
    """``text`` without the words of these spans and what stands between them."""
    if not text or not spans:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for span in spans:
        out.append(text[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*out, text[at:]])


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 500_000,
    slice_words: int = 2_000_000,
) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``.

    All rows and columns are kept, texts without a hit as they are. See
    ``find_passages`` for odd rows.
    """
    found = search_texts(docs, benchmark, window, shard_words, slice_words, cut=True)
    return found.select(*columns_of(docs.columns))


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = text_table(spark, location, "documents").select("doc_id", "text")
    found = find_passages(docs, text_table(spark, location, "benchmark"))
    hits = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    names = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
