"""Read tables from a corpus directory, where each is stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table with all columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
