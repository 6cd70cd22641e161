"""Preparation of a training corpus: five stages from raw documents to padded batches.

Every stage takes the documents that the one before kept and is written before the next begins, so
a lost executor costs at most one stage. All but the last return documents with their own columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.exact_duplicates import without_exact_duplicates
from fleetlens.llm.mixing import mixed_sources
from fleetlens.llm.near_duplicates import without_near_duplicates
from fleetlens.llm.packing import pack
from fleetlens.llm.toxicity import learning_rows, train, without_toxic
from fleetlens.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier does not find toxic; it learns from the labelled documents in ``folder``."""
    labels = learning_rows(spark.read.parquet(f"{folder}/labels.parquet"))
    return without_toxic(docs, train(spark.read.parquet(f"{folder}/documents.parquet"), labels))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: runs of five words, a similarity of 0.8 or more."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_sources(docs)


def batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The padded batch and place of every document."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}-{uuid.uuid4().hex}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
