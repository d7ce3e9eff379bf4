"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, data_dir) that applies one operation of
:mod:`vintage.llm` to the documents that the stage before has kept. Its result is written as
Parquet in the shared folder and read back for the next one, so a lost executor costs at most one
stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import bpe, decontaminate, exact_dedup, jobs, quality, simhash
from vintage.session import ship_package
from vintage.sources.tables import shared_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text scores as good."""
    ship_package(spark)
    model = jobs.train_quality(spark, docs, data_dir)
    return docs.filter(quality.quality_score(F.col("text"), model) >= jobs.GOOD_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_package(spark)
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    ship_package(spark)
    return bpe.encode(docs, jobs.byte_ranks())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``: doc_id, n_tokens and token_ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = posixpath.join(shared_dir(spark), "vintage", "corpus", uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
