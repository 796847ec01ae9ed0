"""Turn raw documents into packed training sequences.

``run`` applies the stages below to the documents table of a folder. Each stage
gets what the one before it kept, writes its result as Parquet to the shared
work folder, and the next one reads that. Every stage but the last returns rows
with the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.decontamination import remove_passages
from stockroom.llm.jaccard_join import one_of_each_class
from stockroom.llm.packing import pack_documents
from stockroom.llm.quality import learn_from_labels, score_quality
from stockroom.llm.repeated_spans import remove_repeated_spans
from stockroom.llm.tables import stored, text_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.7."""
    scored = score_quality(docs, learn_from_labels(spark, sf_dir, docs))
    return scored.filter("score >= 0.7").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    return one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing left go."""
    left = remove_repeated_spans(docs)
    return left.filter("n_removed = 0 or trim(text) <> ''").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have."""
    return remove_passages(docs, text_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents table in ``sf_dir``."""
    docs = text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
