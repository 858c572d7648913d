"""Validation and maintenance of the line archive, which stores every line of every download."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import REPORT_DATE
from stationqc.functions.numbers import total
from stationqc.operators import downloads
from stationqc.operators.joins import join_lookup
from stationqc.schemas import DOWNLOAD_KEY
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.logger_files import read_logger_lines
from stationqc.sources.products import write_table
from stationqc.sources.scratch import materialize, resolve_output_root
from stationqc.sources.tables import read_table


def archive_downloads(
    spark: SparkSession, data_dir: str, landing_dir: str
) -> DataFrame:
    """Append new downloads in `landing_dir` to the line archive and return their line counts.

    Downloads that are already archived are skipped, so the job is idempotent.
    """
    lines_df = read_logger_lines(spark, landing_dir)
    if HadoopDirectory(spark, data_dir).holds("logger_lines.parquet"):
        archived_keys_df = (
            read_table(spark, data_dir, "logger_lines").select(*DOWNLOAD_KEY).distinct()
        )
        lines_df = join_lookup(
            lines_df,
            materialize(archived_keys_df),
            DOWNLOAD_KEY,
            "left_anti",
            ["line_no"],
        )
    new_lines_df = materialize(lines_df)
    new_lines_df.write.mode("append").parquet(f"{data_dir}/logger_lines.parquet")
    return new_lines_df.groupBy(*DOWNLOAD_KEY).agg(F.count("*").alias("line_count"))


def line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every line and return the invalid ones with their rejection reason.

    A single pass writes two tables: `checked_lines/table=quarantine`, partitioned by reason, and
    `checked_lines/table=accepted`. Every input line goes to exactly one of them.
    """
    validated_df = downloads.validate_lines(read_table(spark, data_dir, "logger_lines"))
    target_table = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    routed_df = validated_df.withColumn("table", target_table).fillna(
        "none", ["reason"]
    )
    root = resolve_output_root(spark, output_dir)
    written_df = write_table(routed_df, root, "checked_lines", ["table", "reason"])
    return written_df.filter(F.col("table") == "quarantine").drop("table")


def station_file_check(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Check that each station delivered its own records in a file fetched on the report date."""
    return downloads.check_deliveries(
        read_table(spark, data_dir, "logger_lines"),
        read_table(spark, data_dir, "stations"),
        fresh_from=datetime.combine(report_date, time.min),
    )


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each download added and removed, to detect truncated logger files."""
    return downloads.compare_downloads(read_table(spark, data_dir, "logger_lines"))


def download_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each file's deduplicated lines, provided their counts reconcile with the archive."""
    lines_df = read_table(spark, data_dir, "logger_lines")

    def verify_line_count(history_df: DataFrame) -> None:
        total_copies = history_df.agg(total("copies")).first()[0]
        line_count = lines_df.count()
        if total_copies != line_count:
            raise RuntimeError(
                f"the line history accounts for {total_copies} of {line_count} lines"
            )

    root = resolve_output_root(spark, output_dir)
    return write_table(
        downloads.compact_downloads(lines_df),
        root,
        "line_history",
        verify=verify_line_count,
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station hours with conflicting records, which the table builds deduplicate silently."""
    return downloads.find_key_conflicts(read_table(spark, data_dir, "logger_lines"))
