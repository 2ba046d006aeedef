"""Readers for the corpus tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: doc_id, quality (0 or 1) and toxic (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: item_id and text."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: page_id, url and html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: vec_id and embedding."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
