"""Scratch storage shared by all executors, for intermediate results reused across steps."""

import functools
import tempfile
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stationqc.sources.folders import HadoopDirectory

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return HadoopDirectory(spark, _shared_scratch_root(spark)).create_temporary(
        f"stationqc-{purpose}"
    )


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory for a trial run."""
    return output_dir or create_scratch_dir(spark, "output")


def materialize(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and return one that reads from that copy.

    Unlike a cache, the copy survives executor loss, and later steps benefit from column pruning.
    It also truncates lineage in iterative jobs, which call `release_materialized` on each copy
    they no longer need.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, "step")
    df.write.mode("append").options(**parquet_options).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Others are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            parent, _, name = path.rpartition("/")
            HadoopDirectory(df.sparkSession, parent).discard(name)


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


@functools.cache
def _local_scratch_root() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='stationqc-')).as_posix()}"
