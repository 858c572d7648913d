"""Single-pass data profiling with bounded-size sketches that can be merged in any order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import VALID_RANGES, Ranges
from stationqc.functions.numbers import total
from stationqc.operators.logs import find_out_of_range_cells
from stationqc.operators.peers import with_site
from stationqc.operators.quantiles import value_counts
from stationqc.operators.reshape import to_long
from stationqc.operators.selection import filter_not_null
from stationqc.schemas import MEASURES

STATION_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
GUST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Gusts are binned to the nearest 0.1 m/s, so the valid range has at most 701 bins.
GUST_BINS_PER_UNIT = 10


def estimate_station_quantiles(
    filtered_df: DataFrame,
    quantiles: Mapping[str, float] = STATION_QUANTILES,
    measures: Sequence[str] = MEASURES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles per station and measure, with relative rank error at most 1/`accuracy`."""
    summaries = filtered_df.groupBy("sta").agg(
        *(
            F.struct(
                F.count(name).alias("readings"),
                F.percentile_approx(name, list(quantiles.values()), accuracy).alias(
                    "estimates"
                ),
            ).alias(name)
            for name in measures
        )
    )
    estimates = [
        F.get("value.estimates", i).alias(name) for i, name in enumerate(quantiles)
    ]
    return (
        to_long(summaries, ["sta"], measures)
        .select("sta", "variable", "value.readings", *estimates)
        .filter(F.col("readings") > 0)
    )


def estimate_distinct_lines(lines: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count lines and estimate distinct lines per file, plus a total row with a null `file_name`.

    The default HyperLogLog size has a standard error below 1%.
    """
    # The sketch ignores empty strings, so hash the lines first to include blank ones.
    per_file = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg(F.xxhash64("line"), log2_registers).alias("sketch"),
    )
    overall = per_file.agg(
        total("line_count").alias("line_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "line_count")
    return per_file.unionByName(overall, allowMissingColumns=True).select(
        "file_name", "line_count", estimate.alias("distinct_lines")
    )


def monthly_gust_histograms(filtered_df: DataFrame) -> DataFrame:
    """Return the maximum gust and a histogram (gust bin to hour count) per station and month."""
    gust_bin = F.rint(F.col("maxw") * GUST_BINS_PER_UNIT).cast("bigint")
    return (
        filter_not_null(filtered_df, "date", "maxw")
        .groupBy(
            "sta",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            gust_bin.alias("bin"),
        )
        .agg(F.count("*").alias("hours"), F.max("maxw").alias("max_gust"))
        .groupBy("sta", "year", "month")
        .agg(
            F.max("max_gust").alias("max_gust"),
            F.map_from_entries(F.collect_list(F.struct("bin", "hours"))).alias(
                "histogram"
            ),
        )
    )


def yearly_gust_percentiles(
    histograms: DataFrame,
    stations: DataFrame,
    quantiles: Mapping[str, float] = GUST_QUANTILES,
) -> DataFrame:
    """Merge monthly histograms into gust percentiles per site and year.

    Rows with a null `site_id` cover all sites. Ranks are exact, and values are off by at most
    half a bin.
    """
    bins = (
        with_site(histograms, stations, spread_by=["year", "month"])
        .select(
            "site_id", "year", "max_gust", F.explode("histogram").alias("bin", "hours")
        )
        .groupingSets(
            [["site_id", "year", "bin"], ["year", "bin"]], "site_id", "year", "bin"
        )
        .agg(F.sum("hours").alias("hours"), F.max("max_gust").alias("max_gust"))
    )
    window = Window.partitionBy("site_id", "year")
    cumulative_share = F.sum("hours").over(window.orderBy("bin")) / F.sum("hours").over(
        window
    )
    speed = F.col("bin") / GUST_BINS_PER_UNIT
    return (
        bins.withColumn("share", cumulative_share)
        .groupBy("site_id", "year")
        .agg(
            F.sum("hours").alias("readings"),
            F.max("max_gust").alias("max_gust"),
            *(
                F.least(
                    F.min(F.when(F.col("share") >= p, speed)), F.max("max_gust")
                ).alias(name)
                for name, p in quantiles.items()
            ),
        )
    )


def find_frequent_fault_values(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES, min_share: float = 0.05
) -> DataFrame:
    """Find the values that make up at least `min_share` of a measure's out-of-range cells.

    These cells are rare and are partially aggregated before the shuffle, so exact counts are as
    cheap as a heavy-hitter sketch. The broadcast totals have one row per measure.
    """
    counts = value_counts(
        find_out_of_range_cells(hourly_df, ranges, ids=[]), ["variable"]
    )
    measure_totals = counts.groupBy("variable").agg(
        F.sum("weight").alias("faulty_cells")
    )
    return (
        counts.join(F.broadcast(measure_totals), "variable")
        .filter(F.col("weight") / F.col("faulty_cells") >= min_share)
        .select(
            "variable",
            "value",
            "faulty_cells",
            F.col("weight").alias("estimated_count"),
        )
    )
