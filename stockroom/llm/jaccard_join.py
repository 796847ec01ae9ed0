"""Near-duplicate documents: all pairs whose word n-grams overlap enough.

1. Every text becomes a set of hashed n-grams and its MinHash values. Texts with
   the same set are copies and are handled as one from here on.
2. Texts that agree in a whole band of MinHash values are candidates. Their
   values are compared a few at a time; a pair is dropped as soon as the
   probability, given the matches so far, that its similarity reaches the
   threshold falls below a tolerance.
3. Candidates that hang together form a cluster. Within clusters the similarity
   of the pairs is computed exactly from the n-gram sets.

Pairs exist only inside a task: what leaves it are sums and one link per text.
Large buckets and clusters are cut into blocks that meet two at a time, so no
task holds more than two blocks and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.tables import stored, text_table
from stockroom.llm.words import one_by_one, words_of

BANDS, BAND_ROWS = 32, 4
VALUES = BANDS * BAND_ROWS
STEP = 16  # values compared at a time
SALTS = 32  # tasks that share a frequent key
_random = np.random.default_rng(20240607)
SHIFTS = _random.integers(0, 2**32, VALUES, dtype=np.uint32)
FACTORS = _random.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A shorter text is one run. A text without words has the single hash 0.
    """
    import xxhash

    words = words_of(text)
    if not words:
        return np.zeros(1, dtype=np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = mixed(out ^ own[i : i + len(out)])
    return np.unique(out)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a set of n-gram hashes."""
    short = (grams >> np.uint64(16)).astype(np.uint32)
    out = np.full(VALUES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(short), 1024):
        out = np.minimum(out, ((short[at : at + 1024, None] ^ SHIFTS) * FACTORS).min(axis=0))
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in values.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        out = mixed(out ^ (row << np.uint64(7)))
    return out.view(np.int64)


def fewest_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """(values compared, matches needed so that reaching ``threshold`` stays possible).

    With every similarity equally likely beforehand, m matches of n make it
    Beta(m + 1, n - m + 1) distributed.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= threshold].sum() >= tolerance * density.sum():
                out.append((n, m))
                break
    return out


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place connected with each of ``n`` places by the pairs (a, b)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def pairs_within(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs inside groups of these sizes that lie one after another."""
    begins = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum())
    ends = np.repeat(begins + sizes, sizes)
    later = ends - place - 1
    a = np.repeat(place, later)
    return a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)


def sketch_texts(docs: DataFrame, size: int) -> DataFrame:
    """``row`` (a key of id and text), ``doc_id``, ``text_set`` and MinHash data of each row."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bands, signatures = [], [], []
            for text in one_by_one(batch.column(2)):
                grams = shingles(text, size)
                values = min_hashes(grams)
                order = np.arange(1, len(grams) + 1, dtype=np.uint64)
                sets.append(np.bitwise_xor.reduce(mixed(grams ^ mixed(order))))
                bands.append(band_keys(values))
                signatures.append(values.astype(np.uint8).tobytes())
            if sets:
                offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
                columns = [
                    pa.array(np.array(sets, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands))),
                    pa.array(signatures, pa.binary()),
                ]
                names = ["row", "doc_id", "text_set", "bands", "signature"]
                yield pa.record_batch([batch.column(0), batch.column(1), *columns], names)

    rows = docs.select(row_key(), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "row long, doc_id long, text_set long, bands array<long>, signature binary"
    return rows.mapInArrow(sketched, schema)


def row_key():
    """Tells rows apart by id and text; rows repeated in full share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row")


def blocks_to_meet(n_blocks):
    """Every pair of blocks that a member of one of ``n_blocks`` blocks takes part in."""
    own = F.pmod(F.xxhash64("text_set"), n_blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), n_blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), own.alias("own")),
    )


def likely_links(sketches: DataFrame, threshold: float, tolerance: float, block: int = 512) -> DataFrame:
    """Edges between texts that stay likely to reach the threshold: one per text and bucket."""
    needed = fewest_matches(threshold, tolerance)

    def pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                members = batch.column(0)
                sizes = pa.compute.list_value_length(members).to_numpy()
                sets = members.flatten().field("text_set").to_numpy()
                signatures = members.flatten().field("signature").to_pylist()
                values = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(-1, VALUES)
                a, b = pairs_within(sizes)
                matches = np.zeros(len(a), dtype=np.int32)
                for n, least in needed:
                    part = values[:, n - STEP : n]
                    matches += (part[a] == part[b]).sum(axis=1, dtype=np.int32)
                    keep = matches >= least
                    a, b, matches = a[keep], b[keep], matches[keep]
                label = local_components(len(sets), a, b)
                linked = label != np.arange(len(sets))
                yield pa.record_batch([pa.array(sets[linked]), pa.array(sets[label[linked]])], ["a", "b"])

    banded = sketches.select("text_set", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "shared-bands")
    met = banded.join(shared, "band").join(sketches.select("text_set", "signature"), "text_set")
    met = met.withColumn("meet", F.explode(blocks_to_meet(F.ceil(F.col("n") / block))))
    buckets = met.groupBy("band", "meet.i", "meet.j").agg(
        F.collect_list(F.struct("text_set", "signature")).alias("members")
    )
    return buckets.filter(F.size("members") > 1).select("members").mapInArrow(pruned, "a long, b long")


def exact_links(members: DataFrame, docs: DataFrame, size: int, threshold: float, block: int) -> DataFrame:
    """``a``, ``b`` and ``n``: an edge to a text's group, and its number of linked copies.

    ``members`` has the ``cluster``, ``text_set``, ``row`` and number of
    ``copies`` of every text in a cluster. ``block`` is the number of n-grams
    that a block holds.
    """

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(t, size) for t in one_by_one(batch.column(3))]
            counts = pa.array([len(g) for g in grams], pa.int64())
            data = pa.array([g.tobytes() for g in grams], pa.binary())
            names = ["cluster", "text_set", "copies", "size", "grams"]
            yield pa.record_batch([*batch.columns[:3], counts, data], names)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, members in zip(*map(one_by_one, batch.columns), strict=True):
                sets, copies, sizes, own = (
                    np.array([m[k] for m in members], dtype=np.int64) for k in ("text_set", "copies", "size", "own")
                )
                grams = np.frombuffer(b"".join(m["grams"] for m in members), dtype=np.uint64)
                a, b = similar_pairs(grams, sizes, own if i != j else None, threshold)
                linked = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
                label = local_components(len(sets), a, b)
                some = linked > 0
                columns = [sets[some], sets[label[some]], linked[some].astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["a", "b", "n"])

    text = docs.select(row_key(), F.col("text").cast("binary").alias("text"))
    found = text.join(members, "row").select("cluster", "text_set", "copies", "text")
    schema = "cluster long, text_set long, copies long, size long, grams binary"
    found = found.mapInArrow(with_grams, schema).dropDuplicates(["cluster", "text_set"])
    found = stored(found, "clustered-texts")
    blocks = found.groupBy("cluster").agg(F.ceil(F.sum("size") / block).alias("n_blocks"))
    # A large cluster's texts meet its number of blocks in several tasks.
    blocks = blocks.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = found.withColumn("salt", F.pmod("text_set", F.lit(SALTS)).cast("int"))
    found = found.join(blocks, ["cluster", "salt"]).withColumn("meet", F.explode(blocks_to_meet(F.col("n_blocks"))))
    member = F.struct("text_set", "copies", "size", "grams", "meet.own")
    tasks = found.groupBy("cluster", "meet.i", "meet.j").agg(F.collect_list(member).alias("members"))
    tasks = tasks.filter(F.size("members") > 1).select("i", "j", "members")
    return tasks.mapInArrow(verified, "a long, b long, n long")


def similar_pairs(
    grams: np.ndarray, sizes: np.ndarray, side: np.ndarray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Places a < b of all sets whose Jaccard similarity reaches ``threshold``.

    ``grams`` holds the sets one after another. With ``side``, only pairs of
    different sides count.
    """
    which = np.unique(grams, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.bincount(which) > 1
    column = np.cumsum(shared) - 1
    keep = shared[which]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    columns, rows = column[which[keep]], owner[keep]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    width = max(1, 8_000_000 // len(sizes))
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(columns, [start, start + width])
        part = np.zeros((len(sizes), width), dtype=np.float32)
        part[rows[low:high], columns[low:high] - start] = 1
        common += part @ part.T
    together = sizes[:, None] + sizes - common
    alike = np.triu(common >= threshold * together - 1e-6, 1)
    if side is not None:
        alike &= side[:, None] != side
    return np.nonzero(alike)


def jaccard_join(
    docs: DataFrame,
    size: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-5,
    block_grams: int = 60_000,
) -> DataFrame:
    """Class and number of similar documents of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word runs reaches ``threshold``; a class is what links hold
    together. ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of letters and digits in lower case. A text of fewer words is
    a single run; texts without any word, null and empty ones included, are
    copies of each other. Repeated rows are documents of their own.

    Returns one row per row of ``docs``: its key ``row``, ``doc_id``,
    ``class_id`` (the smallest id of its class, null if none has one),
    ``n_links``, and ``is_first`` for one row per class, the one of the smallest
    id (rows repeated in full share it).
    """
    sketches = stored(sketch_texts(docs, size), "sketches")
    texts = sketches.groupBy("text_set").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
        F.first("bands").alias("bands"),
        F.first("signature").alias("signature"),
    )
    texts = stored(texts, "distinct-texts")
    clusters = connected_components(likely_links(texts, threshold, tolerance))
    members = clusters.select(F.col("node").alias("text_set"), F.col("component").alias("cluster")).join(
        texts.select("text_set", "copies", F.col("first.row").alias("row")), "text_set"
    )
    links = stored(exact_links(members, docs, size, threshold, block_grams), "links")
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "text_set")
    sums = links.groupBy(F.col("a").alias("text_set")).agg(F.sum("n").alias("others"))
    described = (
        texts.select("text_set", "copies", "first")
        .join(classes, "text_set", "left")
        .join(sums, "text_set", "left")
        .select(
            "text_set",
            F.coalesce("component", "text_set").alias("class"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            "first",
        )
    )
    described = stored(described, "described-texts")
    firsts = described.groupBy("class").agg(F.min("first").alias("first"))
    described = described.drop("first").join(firsts, "class").select("text_set", "n_links", "first")
    return (
        sketches.select("row", "doc_id", "text_set")
        .join(stored(described, "classes"), "text_set")
        .select(
            "row",
            "doc_id",
            F.col("first.doc_id").alias("class_id"),
            "n_links",
            (F.col("row") == F.col("first.row")).alias("is_first"),
        )
    )


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: of each class, the document of the smallest id stays."""
    firsts = jaccard_join(docs, **options).filter("is_first").select("row").distinct()
    rows = docs.select(row_key(), F.struct("*").alias("doc"))
    return rows.join(firsts, "row").dropDuplicates(["row"]).select("doc.*")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return jaccard_join(text_table(spark, location, "documents")).drop("row")
