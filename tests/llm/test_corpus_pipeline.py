"""Stages of the corpus pipeline on small rows made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import jaccard


def test_rows_keep_their_numbers_when_files_are_cut_anew(spark, tmp_path, monkeypatch):
    words = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(12)]
    rows = [(k, text) for k, text in enumerate(words)] + [(100 + k, words[k]) for k in range(0, 12, 3)]
    path = f"{tmp_path}/documents"
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(path)

    def equal_texts(spark, docs):
        """Groups of equal texts; afterwards, scans cut files into other partitions, as when executors come or go."""
        lowest = docs.groupBy("text").agg(F.min("doc_id").alias("component_id"))
        groups = spark.createDataFrame(docs.join(lowest, "text").select("doc_id", "component_id").collect(), "doc_id long, component_id long")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        return groups

    monkeypatch.setattr(jaccard, "similarity_components", equal_texts)
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(r.text for r in kept) == sorted(words)
