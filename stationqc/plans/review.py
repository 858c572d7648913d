"""Jobs that support manual data review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationqc.config import NONSTANDARD_BAROMETER_STATIONS
from stationqc.operators import review, screening
from stationqc.sources.parallel import run_concurrently
from stationqc.sources.products import write_table
from stationqc.sources.scratch import (
    materialize,
    resolve_output_root,
    release_materialized,
)
from stationqc.sources.tables import read_ranges, read_table

_SCREENING_INPUTS = ("hourly_filtered", "review_notes", "stations")


def station_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variable: str = "bar",
    exclude: Sequence[int] = NONSTANDARD_BAROMETER_STATIONS,
) -> DataFrame:
    """Write one measure's time series, sorted by station and timestamp for plotting."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    series = review.station_series(filtered, variable, exclude)
    # A global sort keeps a station's rows contiguous but lets a long series span several files.
    sorted_series = series.orderBy("sta", "dt")
    return write_table(
        sorted_series, resolve_output_root(spark, output_dir), f"series_{variable}"
    )


def plot_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to weekly points, preserving extremes, for multi-year plots."""
    return review.compute_weekly_envelopes(
        read_table(spark, data_dir, "hourly_filtered")
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample out-of-range readings deterministically per station and measure, to review limits."""
    hourly = read_table(spark, data_dir, "hourly_raw")
    return review.sample_out_of_range_cells(
        hourly, read_ranges(spark, data_dir), size, seed
    )


def apply_review_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the filtered table with reviewer-flagged readings nulled, and return those readings."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    flags = materialize(
        review.expand_notes_to_hours(
            filtered, read_table(spark, data_dir, "review_notes")
        )
    )
    cleaned = review.nullify_flagged_readings(filtered, flags)
    write_table(
        cleaned, resolve_output_root(spark, output_dir), "hourly_reviewed", ["year"]
    )
    return review.get_flagged_readings(filtered, flags)


def screened_hourly_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the filtered table, nulling readings rejected by review notes or plausibility checks.

    The checks are those of `consistency_checks`, `peer_check`, `spike_check` and `stuck_sensors`.
    The `rejected` column lists each row's rejections, and the `screening_log` table stores the
    removed values.
    """
    root = resolve_output_root(spark, output_dir)
    tables = (read_table(spark, data_dir, name) for name in _SCREENING_INPUTS)
    flagged = materialize(screening.with_rejection_flags(*tables))
    screened, _ = run_concurrently(
        spark,
        lambda: write_table(
            screening.build_screened_table(flagged), root, "hourly_screened", ["year"]
        ),
        lambda: write_table(
            screening.get_rejected_readings(flagged), root, "screening_log", ["year"]
        ),
    )
    release_materialized(flagged)
    return screened
