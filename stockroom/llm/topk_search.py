"""Exact top-k search by inner product, pruned while the products add up.

Candidates lie in blocks stored by component (one row of the block's matrix per
dimension). For each query the products are accumulated over a group of
dimensions at a time. What the dimensions still to come can add or take away is
at most the product of the two remaining lengths (Cauchy-Schwarz), so a
candidate whose best possible score is below the k-th best certain one is
dropped, and only the survivors' columns are read further.

Queries are a stated part of the rows. Their blocks visit every group of
candidate blocks by an ordinary join on the group's number; each task keeps k
results per query and block, and a final ranking merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockroom.llm.tables import text_table

BLOCK = "part int, ids binary, matrix binary"

#: Groups of candidate blocks at most. Every query is copied to each group, so that
#: a hundredth of the rows as queries makes no more data than the candidates are.
MOST_GROUPS = 100


def search_block(
    query: np.ndarray, own_id: int, ids: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates of one block, best first.

    ``columns`` has a row per dimension and a column per candidate;
    ``rest[i]`` holds the candidates' lengths over the dimensions from
    ``i * step`` on.
    """
    alive = np.flatnonzero(ids != own_id)
    score = np.zeros(len(alive))
    for i, start in enumerate(range(0, len(query), step)):
        part = columns[start : start + step]
        score += query[start : start + step] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if len(alive) <= k:
            continue
        later = np.sqrt((query[start + step :] ** 2).sum()) * rest[i + 1][alive]
        later += 1e-9 * (later + np.abs(score))  # rounding of the lengths
        certain = np.partition(score - later, len(alive) - k)[len(alive) - k]
        keep = score + later >= certain
        alive, score = alive[keep], score[keep]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[best]], score[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, step: int = 16, block_rows: int = 4096) -> DataFrame:
    """The k other rows with the highest inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding`` (numbers); other columns are
    ignored. Rows with a null id, a null vector, or null or non-finite
    components take no part. Components missing in a shorter vector count as 0.
    Equal scores are ranked by id. A query never finds rows of its own id;
    where several query rows share an id, the one with the smallest vector is
    searched. Scores are exact for whole-number components as long as they stay
    below 2**53. Fewer than k candidates give fewer rows, none give none.
    """
    spark = vectors.sparkSession
    groups = min(MOST_GROUPS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & values.isNotNull() & ~odd)
    pairs = lambda df: df.select(F.col("vec_id").cast("long"), values.alias("embedding"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                own = batch.slice(at, block_rows)
                lists = own.column(1)
                sizes = pa.compute.list_value_length(lists).to_numpy()
                matrix = np.zeros((len(sizes), max(1, sizes.max())))
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
                ids = own.column(0).to_numpy().astype("<i8")
                made += 1
                yield pa.record_batch(
                    [
                        pa.array([(task * 7919 + made) % groups], pa.int32()),
                        pa.array([ids.tobytes()], pa.binary()),
                        pa.array([np.ascontiguousarray(matrix.T).tobytes()], pa.binary()),
                    ],
                    ["part", "ids", "matrix"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_matrix, c_ids, c_matrix in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                q_ids, c_ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(c_ids, "<i8")
                queries = np.frombuffer(q_matrix).reshape(-1, len(q_ids))
                columns = np.frombuffer(c_matrix).reshape(-1, len(c_ids))
                dims = min(len(queries), len(columns))
                queries, columns = queries[:dims].T, columns[:dims]
                squares = np.add.reduceat(columns**2, np.arange(0, dims, step), axis=0)
                rest = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
                rest = np.vstack([rest, np.zeros(len(c_ids))])
                found = [
                    (q, *search_block(v, q, c_ids, columns, rest, k, step))
                    for q, v in zip(q_ids.tolist(), queries, strict=True)
                ]
                yield pa.record_batch(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype("i8")),
                        pa.array(np.concatenate([i for _, i, _ in found])),
                        pa.array(np.concatenate([s for _, _, s in found]).astype("i8")),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    asked = pairs(rows.filter(is_query)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = asked.mapInArrow(blocks, BLOCK).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
        F.col("ids").alias("q_ids"),
        F.col("matrix").alias("q_matrix"),
    )
    # Spark takes the copied queries for as small as one copy and would broadcast them.
    met = asked.hint("merge").join(pairs(rows).mapInArrow(blocks, BLOCK), "part").drop("part")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, location: str, every: int = 100, k: int = 10) -> DataFrame:
    """The 10 nearest rows of each hundredth embedding, by components in 1024ths."""
    vectors = text_table(spark, location, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.filter(finite).withColumn("embedding", whole)
    return top_k(vectors, F.col("vec_id") % every == 0, k)
