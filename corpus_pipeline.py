"""A document corpus made ready for training: filtered, deduplicated, masked and packed.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with all
their columns; the last returns packed pieces. ``run`` applies them to the ``documents`` table and writes each result
to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, jaccard, packing, pii, toxicity
from fleetlens.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train(spark, docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.without_toxic(spark, docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; all without words are kept.

    Rows are told apart by a number, so repeated ids do no harm. The numbered rows are stored before they are
    used: another scan of ``docs`` may cut its files into other partitions and would number them anew.
    """
    placed = stored(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard.similarity_components(spark, placed.select(F.col("_row").alias("doc_id"), "text"))
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return placed.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return pii.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
