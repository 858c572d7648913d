"""Published outputs: CSV products partitioned by year, CSV reports by date, and Parquet tables.

Products are stored in `<root>/<product>/data_year=<year>/` and reports in
`<root>/<report>/report_date=<date>/`. Audit tables use the product layout under `<root>/audit/`.
Each partition or full table is written to a staging location and swapped in once complete, so a
failed write preserves the previous version and never exposes partial output.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc import schemas
from stationqc.sources.folders import HadoopDirectory

HOURLY = "hourly_raw"
HEADERLESS = "hourly_raw_no_header"
RAIN = "rain_raw"
MISSING_LOG = "hourly_raw_neg999_log"
NOT_COLLECTED_LOG = "hourly_raw_neg888_log"
FILTERED = "hourly_filtered"
FILTERED_WITH_SENTINELS = "hourly_filtered_neg999888"

PRODUCT_SCHEMAS = {
    HOURLY: schemas.HOURLY_RAW,
    HEADERLESS: schemas.HOURLY_EXPORT,
    RAIN: schemas.RAIN_RAW,
    MISSING_LOG: schemas.SENTINEL_LOG,
    NOT_COLLECTED_LOG: schemas.SENTINEL_LOG,
    FILTERED: schemas.HOURLY_FILTERED,
    FILTERED_WITH_SENTINELS: schemas.HOURLY_FILTERED,
}

SPLIT_CHECK = "split_check"
RECORD_COUNTS = "record_counts"
ERROR_LOG = "error_log"
FLAG_COUNTS = "flag_counts"

AUDIT_SCHEMAS = {
    SPLIT_CHECK: schemas.SPLIT_CHECK,
    RECORD_COUNTS: schemas.AUDIT_COUNTS,
    ERROR_LOG: schemas.ERROR_LOG,
    FLAG_COUNTS: schemas.AUDIT_COUNTS,
}

# The format that downstream CSV consumers expect. The Z is a literal, not a time zone.
CSV_OPTIONS = {"nullValue": "NA", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}


def product_path(root: str, product: str, year: int) -> str:
    """Return the path of a product's year partition."""
    return f"{root}/{product}/data_year={year}"


def is_published(spark: SparkSession, root: str, product: str, year: int) -> bool:
    """Return whether the product's year partition has been written."""
    return (
        HadoopDirectory(spark, product_path(root, product, year)).last_name("part-*")
        is not None
    )


def read_product(spark: SparkSession, root: str, product: str, year: int) -> DataFrame:
    """Read a product's year partition with its declared schema, failing on a header mismatch."""
    reader = spark.read.schema(PRODUCT_SCHEMAS[product]).options(**CSV_OPTIONS)
    return reader.csv(
        product_path(root, product, year),
        header=product != HEADERLESS,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_product(rows: DataFrame, root: str, product: str, year: int) -> str:
    """Overwrite a product's year partition and return its path."""
    product_df = rows.select(schemas.column_names(PRODUCT_SCHEMAS[product]))
    _replace_csv(
        product_df, f"{root}/{product}", "data_year", year, header=product != HEADERLESS
    )
    return product_path(root, product, year)


def write_headerless(hourly_df: DataFrame, root: str, year: int) -> str:
    """Overwrite one year of the headerless 26-field export, which excludes `bat` and `pan`."""
    return write_product(hourly_df, root, HEADERLESS, year)


def write_report(rows: DataFrame, root: str, report: str, report_date: date) -> str:
    """Overwrite a report's date partition and return its path."""
    _replace_csv(rows, f"{root}/{report}", "report_date", report_date, header=True)
    return f"{root}/{report}/report_date={report_date}"


def write_audit(rows: DataFrame, root: str, table: str, year: int) -> DataFrame:
    """Overwrite an audit table's year partition and return it, read back from storage."""
    audit_df = rows.withColumn("data_year", F.lit(year))
    replace_partitions(
        audit_df, f"{root}/audit/{table}", "data_year", [year], "parquet"
    )
    return read_audit(rows.sparkSession, root, table, year)


def read_audit(spark: SparkSession, root: str, table: str, year: int) -> DataFrame:
    """Read an audit table's year partition."""
    path = product_path(f"{root}/audit", table, year)
    return spark.read.schema(AUDIT_SCHEMAS[table]).parquet(path)


def write_table(
    rows: DataFrame,
    root: str,
    table: str,
    partition_by: Sequence[str] = (),
    verify: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite an entire Parquet table and return it, read back from storage.

    The rows are written to a staging directory and passed to `verify`, which may raise to abort
    the write. Only then are they swapped in. The previous table is kept in `<root>/_superseded/`.
    """
    spark = rows.sparkSession

    def read_back(path: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(path).select(rows.columns)

    root_dir = HadoopDirectory(spark, root)
    staging_dir = HadoopDirectory(spark, f"{root}/_drafts")
    staged_name = staging_dir.create_unique("table")
    try:
        rows.write.mode("append").partitionBy(*partition_by).parquet(
            f"{staging_dir.path}/{staged_name}"
        )
        if verify:
            verify(read_back(f"{staging_dir.path}/{staged_name}"))
        if root_dir.holds(table):
            HadoopDirectory(spark, f"{root}/_superseded").create()
            root_dir.move(table, f"_superseded/{table}-{uuid.uuid4().hex}")
        root_dir.move(f"_drafts/{staged_name}", table)
    finally:
        staging_dir.discard(staged_name)
    return read_back(f"{root}/{table}")


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_column: str,
    values: Sequence,
    file_format: str,
    **options,
) -> None:
    """Overwrite the partitions for the given values, leaving the others unchanged.

    A partition with no new rows is emptied. Dynamic partition overwrite alone would keep its data.
    """
    partition_dirs = [
        HadoopDirectory(rows.sparkSession, f"{path}/{partition_column}={value}")
        for value in values
    ]
    previous_files = [
        partition_dir.last_name("part-*") for partition_dir in partition_dirs
    ]
    rows.write.save(
        path,
        file_format,
        "overwrite",
        partition_column,
        partitionOverwriteMode="dynamic",
        **options,
    )
    for partition_dir, previous_file in zip(partition_dirs, previous_files):
        if partition_dir.last_name("part-*") == previous_file:
            rows.drop(partition_column).limit(0).write.save(
                partition_dir.path, file_format, "overwrite", **options
            )


def _replace_csv(
    rows: DataFrame, path: str, partition_column: str, value: int | date, header: bool
) -> None:
    # The leading columns of every product and report are its station and time columns.
    sorted_df = rows.withColumn(partition_column, F.lit(value)).sortWithinPartitions(
        partition_column, *rows.columns[:4]
    )
    replace_partitions(
        sorted_df, path, partition_column, [value], "csv", header=header, **CSV_OPTIONS
    )
