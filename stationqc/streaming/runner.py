"""Shared streaming utilities: file sources, query execution and state table layout.

Each job processes the data that has arrived since its last run and then stops, so it is triggered
by a schedule or by file arrival. Its checkpoint and tables live in a single store directory.

Logger records can arrive days or months late, so no job sets a watermark. Per-record state is kept
in Parquet tables partitioned by calendar period or by key, and a micro-batch rewrites only the
affected partitions. All updates are idempotent, so a failed batch can be retried safely.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stationqc.session import get_shuffle_partitions
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.journal import CommitLog
from stationqc.sources.logger_files import (
    DOWNLOAD_PARTITION_COLUMNS,
    add_file_metadata,
    text_scan_schema,
)
from stationqc.sources.scratch import materialize, release_materialized
from stationqc.sources.versioned import VersionedTable

PERIODS = ("day", "week", "month", "year")
DEFAULT_PERIOD = "month"
# Micro-batch size limit per shuffle partition. A batch always reads at least one file, however large.
BATCH_BYTES_PER_PARTITION = 32 * 2**20


class StreamStore:
    """Storage directory for one streaming job's checkpoint and tables.

    The layout is fixed when the store is first opened: date-partitioned tables get one partition
    per `period`, and hash-partitioned tables get one bucket per shuffle partition of the session.
    Smaller partitions reduce write amplification.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        if period not in PERIODS:
            raise ValueError(f"the period must be one of {PERIODS}")
        self.spark = spark
        self.path = path
        self.checkpoint_dir = f"{path}/checkpoint"
        commit_log = CommitLog(spark, f"{path}/_layout")
        if commit_log.latest() is None:
            commit_log.add(
                {"partitions": get_shuffle_partitions(spark), "period": period}
            )
        layout = commit_log.latest()
        if "period" not in layout:
            raise ValueError(
                f"{path} is not divided by calendar period; backfill a new store"
            )
        self.partitions = layout["partitions"]
        self.period = layout["period"]

    def table_by_date(self, name: str, schema: str, date: Column) -> VersionedTable:
        """Return a table partitioned by the start date of each calendar period."""
        period_start = date if self.period == "day" else F.trunc(date, self.period)
        return VersionedTable(self.spark, f"{self.path}/{name}", schema, period_start)

    def table_by_key(self, name: str, schema: str, key: str) -> VersionedTable:
        """Return a table hash-partitioned on the `key` column."""
        bucket = F.pmod(F.xxhash64(key), F.lit(self.partitions))
        return VersionedTable(self.spark, f"{self.path}/{name}", schema, bucket)

    def process(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Call `batch_fn` on each available micro-batch, materialized to allow repeated reads."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            materialized_df = materialize(batch_df)
            try:
                batch_fn(materialized_df)
            finally:
                release_materialized(materialized_df)

        process_available(stream_df, self.checkpoint_dir, process_batch, output_mode)


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: str
) -> DataFrame:
    """Stream rows from the Parquet files in `landing_dir` and its subdirectories."""
    return _file_stream_reader(spark, landing_dir, schema).parquet(
        landing_dir, recursiveFileLookup=True
    )


def read_logger_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stream of lines in the logger files that land in `downloaded_at=...` subfolders."""
    reader = _file_stream_reader(
        spark, landing_dir, text_scan_schema(DOWNLOAD_PARTITION_COLUMNS)
    )
    return add_file_metadata(reader.text(landing_dir))


def process_available(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run a streaming query from its checkpoint until all currently available data is processed."""
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(batch_fn)
        .start()
    )
    query.awaitTermination()


def _file_stream_reader(
    spark: SparkSession, landing_dir: str, schema: str
) -> DataStreamReader:
    HadoopDirectory(spark, landing_dir).create()
    batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)
