"""Schemas and reader for the corpus tables, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table with its stored schema, which may have wider types and more columns than ``SCHEMAS`` lists."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
