"""Turns a table of raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written and
read again as the next stage's documents.  All stages but the last return the
columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.lines import remove_boilerplate
from edumart.llm.near_duplicates import keep_one_of_each
from edumart.llm.packing import decompose, in_buckets
from edumart.llm.quality import reject_poor
from edumart.llm.secrets import labelled_samples, mask_secrets, train
from edumart.llm.texts import free_name, stored


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with n_chars as their texts now have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the perplexity band of their language."""
    return reject_poor(docs)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand on many sites; one of which nothing is left goes."""
    count = free_name(docs, "removed")
    done = remove_boilerplate(docs, count_column=count).where((F.col(count) == 0) | F.col("text").rlike(r"\S"))
    return _measured(done).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return _measured(mask_secrets(docs, train(labelled_samples(docs)))).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths, up to 2048 tokens, stored with one folder for each length."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return in_buckets(decompose(docs, tokenizer_file, remembered=200_000))  # workers also serve the other stages


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near-duplicates", distinct_documents),
    ("secret scan", safe_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *before, (_, last) = STAGES
    for name, stage in before:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return last(spark, docs, folder)  # already stored, in its buckets
