"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept and is written before the next reads it, so a run can go
on from the last finished stage and a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petaspark.llm.jaccard_join import without_near_copies
from petaspark.llm.mixing import mix_documents
from petaspark.llm.packing import pack_documents
from petaspark.llm.quality import keep_good_documents
from petaspark.llm.secret_scan import redact_secrets
from petaspark.session import ensure_checkpoint_dir, work_dir
from petaspark.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the text rules and their language's perplexity band."""
    ensure_checkpoint_dir(spark)
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ensure_checkpoint_dir(spark)
    return without_near_copies(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources' documents in their target proportions, some of them twice."""
    ensure_checkpoint_dir(spark)
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    ensure_checkpoint_dir(spark)
    return pack_documents(docs)


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates), ("secrets", secrets),
          ("source_mix", source_mix), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
