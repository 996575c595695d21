"""Training-data jobs: each takes a session and the folder of the input tables, and returns a DataFrame."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from petaspark.llm.decontamination import contamination_report
from petaspark.llm.jaccard_join import similar_groups
from petaspark.llm.license_scan import scan_licenses
from petaspark.llm.mixing import mix_report
from petaspark.llm.neighbours import nearest_neighbours
from petaspark.llm.packing import pack_documents
from petaspark.llm.quality import quality_report
from petaspark.llm.secret_scan import secret_report
from petaspark.llm.token_counts import count_tokens, read_vocabulary
from petaspark.llm.url_filter import RULES, judge_urls
from petaspark.session import ensure_checkpoint_dir
from petaspark.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    ensure_checkpoint_dir(spark)
    return quality_report(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent."""
    return similar_groups(read_table(spark, data_dir, "documents"), width=4, threshold=Fraction(85, 100))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with the sources' target weights takes of every document."""
    ensure_checkpoint_dir(spark)
    return mix_report(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the site rules allow."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    ensure_checkpoint_dir(spark)
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and their places in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    ensure_checkpoint_dir(spark)
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items."""
    ensure_checkpoint_dir(spark)
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
