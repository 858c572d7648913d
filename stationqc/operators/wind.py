"""Wind distributions and storm detection on the quality-controlled hourly table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import WINDY_THRESHOLD_MPH
from stationqc.functions.clock import to_epoch_hours
from stationqc.functions.wind import direction_sector, is_windy, to_mph
from stationqc.operators.peers import with_site
from stationqc.operators.selection import filter_not_null
from stationqc.operators.series import explode_range, find_runs


def wind_components(
    df: DataFrame, speed_col: str = "vms", direction_col: str = "dir"
) -> DataFrame:
    """Add `ue` and `un`, the east and north components of a vector pointing into the wind."""
    angle = F.radians(direction_col)
    return df.withColumns(
        {"ue": F.col(speed_col) * F.sin(angle), "un": F.col(speed_col) * F.cos(angle)}
    )


def wind_frequency(
    filtered_df: DataFrame, sector_deg: int = 10, speed_step: int = 1
) -> DataFrame:
    """Count hours per station, direction sector and speed bin (labelled by upper bound in m/s)."""
    speed_bin = F.greatest(F.ceil(F.col("vms") / speed_step), F.lit(1)) * speed_step
    return (
        filter_not_null(filtered_df, "dir", "vms")
        .groupBy(
            "sta",
            direction_sector(F.col("dir"), sector_deg).alias("sector"),
            speed_bin.cast("int").alias("speed_bin"),
        )
        .agg(F.count("*").alias("hours"))
    )


def compute_wind_rose(filtered_df: DataFrame, sector_deg: int = 10) -> DataFrame:
    """Aggregate hours and speeds per station and direction sector, with calm hours in sector 0.

    `prevailing` flags the non-calm sector with the most hours. Ties go to the lowest sector.
    """
    sector = F.when(F.col("vms") == 0, 0).otherwise(
        direction_sector(F.col("dir"), sector_deg)
    )
    sector_stats = (
        filter_not_null(filtered_df, "dir", "vms")
        .groupBy("sta", sector.alias("sector"))
        .agg(
            F.count("*").alias("hours"),
            F.avg("vms").alias("mean_speed"),
            F.max("vms").alias("max_speed"),
        )
    )
    station_window = Window.partitionBy("sta")
    is_calm = F.col("sector") == 0
    rank = F.row_number().over(
        station_window.orderBy(is_calm, F.desc("hours"), "sector")
    )
    return sector_stats.select(
        "sta",
        "sector",
        "hours",
        (F.col("hours") / F.sum("hours").over(station_window)).alias("share"),
        "mean_speed",
        "max_speed",
        ((rank == 1) & ~is_calm).alias("prevailing"),
    )


def windy_hours(
    filtered_df: DataFrame, threshold_mph: float = WINDY_THRESHOLD_MPH
) -> DataFrame:
    """Select station, hour and gust from timestamped rows whose gust reaches the threshold."""
    windy_df = filter_not_null(filtered_df, "dt").filter(
        is_windy(F.col("maxw"), threshold_mph)
    )
    return windy_df.select("sta", "dt", "maxw")


def detect_wind_storms(
    filtered_df: DataFrame,
    stations: DataFrame,
    threshold_mph: float = WINDY_THRESHOLD_MPH,
    max_step_hours: int = 3,
) -> DataFrame:
    """Sessionize the windy hours of each site's stations into storms, with extent and peak gust.

    A storm continues while each windy hour is at most `max_step_hours` after the previous one.
    Ties for the peak gust go to the earliest hour, then the lowest station ID.
    """
    windy_df = with_site(windy_hours(filtered_df, threshold_mph), stations).withColumn(
        "hour_no", to_epoch_hours(F.col("dt"))
    )
    site_hours = windy_df.select("site_id", "hour_no").distinct()
    storms = find_runs(
        site_hours, ["site_id"], F.col("hour_no"), max_step_hours
    ).select("site_id", "run_start", "run_end")
    # Explode storms into hours to turn the range join into an equi-join with few rows per key.
    storm_hours = explode_range(storms, F.col("run_start"), F.col("run_end"), "hour_no")
    peak = F.min(F.struct(-F.col("maxw"), "dt", "sta"))
    return (
        windy_df.join(storm_hours, ["site_id", "hour_no"])
        .groupBy("site_id", "run_start")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count("*").alias("station_hours"),
            F.count_distinct("sta").alias("station_count"),
            to_mph(F.max("maxw")).alias("peak_mph"),
            peak["sta"].alias("peak_sta"),
            peak["dt"].alias("peak_dt"),
        )
        .drop("run_start")
    )
