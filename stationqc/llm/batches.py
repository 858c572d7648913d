"""Helpers for running NumPy and Arrow code over a DataFrame in batches of a few MB of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationqc.llm.arrays import bytes_and_offsets
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.scratch import materialize, create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_PACKAGE = __name__.partition(".")[0]
_SHIPPED: WeakSet[SparkContext] = WeakSet()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null text with empty strings."""
    return docs.where(docs[id_col].isNotNull()).select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield the output columns one batch at a time."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `func`, which returns the output columns, to each group. Group size must be bounded."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group):
        (batch,) = group.combine_chunks().to_batches()
        return pa.table(list(func(batch)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def split_batches(
    batches: Batches, max_bytes: int, max_rows: int = 2**16, by: str = "text"
) -> Batches:
    """Split batches so column `by` holds at most `max_bytes`, or a single oversized value."""
    for batch in batches:
        _, offsets = bytes_and_offsets(batch[by])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(min(max(rows_within_limit, 1), max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def aggregate_for_skew_join(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Aggregate by `key` so the result can be joined back on a potentially skewed key.

    Spark splits a skewed join only if it shuffles both sides. The key is therefore also produced
    by an aggregate, so Spark does not treat the result as already partitioned by it.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.max(key).alias(key), agg_expr).drop("_group")


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so a multi-step job would
    need enough disk space for the shuffle files of all its steps at once.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    sc = spark.sparkContext
    if sc in _SHIPPED:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for filename, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(filename, source)
    scratch_dir = create_scratch_dir(spark, "code")
    filename = f"{scratch_dir.rpartition('/')[2]}.zip"
    HadoopDirectory(spark, scratch_dir).add_bytes(filename, zip_buffer.getvalue())
    sc.addPyFile(f"{scratch_dir}/{filename}")
    _SHIPPED.add(sc)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
