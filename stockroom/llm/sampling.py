"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import stored


def sample_texts(docs: DataFrame, groups: list[DataFrame], size: int) -> DataFrame:
    """Up to ``size`` documents of each group of ids, with the group's number.

    Ids are picked by their hash, so a run picks the same ones again. Only the
    picked ids, at most ``size`` per group, are sent to the tasks that read
    ``docs``. Returns ``group``, ``doc_id`` and ``text`` (UTF-8, never null).
    """
    pick = lambda ids, i: (
        ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).withColumn("group", F.lit(i))
    )
    chosen = reduce(DataFrame.union, [pick(ids, i) for i, ids in enumerate(groups)])
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    texts = docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id")
    return stored(texts.select("group", "doc_id", "text"), "sampled-texts")
