"""Incremental sync of a flat directory where each download overwrites the file of the same name.

Spark's file stream source never reprocesses a path, so this job does its own change detection. It
compares content digests, because a changed file can have the same size and modification time, and
most downloads change only the modification time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc import schemas
from stationqc.operators.joins import join_lookup
from stationqc.operators.parsing import parse_lines, split_into_lines
from stationqc.sources.logger_files import read_whole_files
from stationqc.sources.scratch import materialize, release_materialized
from stationqc.streaming.runner import StreamStore

_RECORDS_SCHEMA = f"file_name STRING, line_no BIGINT, {schemas.LOGGER_FIELDS}"
_DIGESTS_SCHEMA = "file_name STRING, digest STRING"


def sync_flat_folder(store: StreamStore, source_dir: str) -> DataFrame:
    """Sync the stored records with the directory's `.dat` files and return them.

    Only new, modified, emptied or deleted files are processed, and only their buckets are rewritten.
    """
    records_table = store.table_by_key("records", _RECORDS_SCHEMA, "file_name")
    digests_table = store.table_by_key("digests", _DIGESTS_SCHEMA, "file_name")
    files_df = read_whole_files(store.spark, source_dir).withColumn(
        "digest", F.sha2("content", 256)
    )
    all_digests_df = files_df.drop("content").unionByName(digests_table.read())
    unmatched_df = (
        all_digests_df.groupBy("file_name", "digest")
        .count()
        .filter(F.col("count") == 1)
    )
    changed_df = materialize(unmatched_df.select("file_name").distinct())

    def join_changed_files(df: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, changed_df, ["file_name"], how, df.columns[1:2])

    if affected_partitions := records_table.partitions_of(changed_df):
        incoming_df = materialize(join_changed_files(files_df, "left_semi"))
        # Invalidate the digests until the final write, so an interrupted run reprocesses these files.
        digests_table.upsert(changed_df.withColumn("digest", F.lit("")), ["file_name"])
        updates_by_table = {
            records_table: parse_lines(split_into_lines(incoming_df)),
            digests_table: incoming_df,
        }
        for table, updates_df in updates_by_table.items():
            unchanged_df = join_changed_files(
                table.read(affected_partitions), "left_anti"
            )
            table.replace(
                unchanged_df.unionByName(updates_df.select(table.columns)),
                affected_partitions,
            )
        release_materialized(incoming_df)
    release_materialized(changed_df)
    return records_table.read()
