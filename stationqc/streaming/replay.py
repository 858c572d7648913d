"""Backfill streaming jobs by replaying stored tables in batches."""

import os
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.functions.clock import to_epoch_minutes
from stationqc.operators.downloads import newest_download_times
from stationqc.operators.joins import join_lookup
from stationqc.schemas import DOWNLOAD_KEY
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.products import write_table
from stationqc.sources.scratch import materialize, release_materialized


def replay_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    landing_dir: str,
    arrivals: int,
) -> Iterator[int]:
    """Replay each table into `<landing_dir>/<name>` in `arrivals` batches, yielding after each one.

    Rows are hash-partitioned, so batches are similar in size and not in time order; a download is
    never split across batches. Each batch is published at most once, by a single rename, so a
    replay can be restarted safely.
    """
    landing = HadoopDirectory(spark, landing_dir)
    for name, df in tables.items():
        HadoopDirectory(spark, f"{landing_dir}/{name}").create()
        if not landing.holds(f"waiting/{name}"):
            hash_columns = DOWNLOAD_KEY if "downloaded_at" in df.columns else df.columns
            bucketed_df = df.withColumn(
                "arrival", F.pmod(F.xxhash64(*hash_columns), F.lit(arrivals))
            )
            write_table(bucketed_df, f"{landing_dir}/waiting", name, ["arrival"])
    for batch_index in range(arrivals):
        for name in tables:
            if landing.holds(f"waiting/{name}/arrival={batch_index}"):
                landing.move(
                    f"waiting/{name}/arrival={batch_index}",
                    f"{name}/replay-{batch_index}",
                )
        yield batch_index


def replay_files(
    downloads_df: DataFrame, target_dir: str, arrivals: int
) -> Iterator[int]:
    """Replay whole downloads into a flat directory in time order, yielding after each batch.

    Each file is written to a temporary path and renamed over any existing file of the same name.
    Tasks write through Arrow, so the directory must be on a shared file system that Arrow supports.
    """
    HadoopDirectory(downloads_df.sparkSession, target_dir).create()
    target_uri = target_dir if ":" in target_dir else os.path.abspath(target_dir)

    def write_files(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(target_uri)
        for record_batch in record_batches:
            for name, content in zip(
                record_batch["file_name"].to_pylist(), record_batch["content"]
            ):
                if "/" in name or not name[:1].isalpha():
                    raise ValueError(f"{name!r} is no name for a logger file")
                temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{path}/{name}")
            yield record_batch.select(["file_name"])

    download_minute = to_epoch_minutes(F.col("downloaded_at"))
    quantiles = [(batch_index + 1) / arrivals for batch_index in range(arrivals)]
    cutoffs = downloads_df.agg(F.percentile_approx(download_minute, quantiles)).first()[
        0
    ] or [0]
    after_previous_cutoff = F.lit(True)
    for batch_index, cutoff in enumerate(cutoffs):
        latest_df = materialize(
            newest_download_times(
                downloads_df.filter(after_previous_cutoff & (download_minute <= cutoff))
            )
        )
        files_df = join_lookup(
            downloads_df, latest_df, DOWNLOAD_KEY, "left_semi", DOWNLOAD_KEY
        )
        files_df.mapInArrow(write_files, "file_name STRING").write.save(
            format="noop", mode="append"
        )
        release_materialized(latest_df)
        after_previous_cutoff = download_minute > cutoff
        yield batch_index
