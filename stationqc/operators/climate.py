"""Long-term climate summaries of the quality-checked hourly table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import MIN_COMPLETE_DAY_HOURS, WINDY_THRESHOLD_MPH
from stationqc.functions.numbers import total
from stationqc.functions.wind import is_windy
from stationqc.operators.daily import daily_precip, aggregate_station_days
from stationqc.operators.reshape import unpivot_non_null
from stationqc.operators.selection import top_n_per_group, filter_not_null
from stationqc.operators.series import (
    explode_range,
    find_runs,
    assign_overlapping_blocks,
)

DIURNAL_MEASURES = ("airt", "rh", "ms", "sol")


def climate_summary(
    filtered: DataFrame, threshold_mph: float = WINDY_THRESHOLD_MPH
) -> DataFrame:
    """Aggregate temperature, precipitation and windy days per station, by month and by year.

    Yearly rows have a null month. Temperatures are unweighted means over complete days only.
    """
    is_complete = F.count("airt") >= MIN_COMPLETE_DAY_HOURS
    daily = aggregate_station_days(
        filtered,
        day_mean=F.when(is_complete, F.avg("airt")),
        day_low=F.when(is_complete, F.min("airt")),
        day_high=F.when(is_complete, F.max("airt")),
        rain=F.sum("ppt"),
        windy=is_windy(F.max("maxw"), threshold_mph),
    ).withColumns({"year": F.year("date"), "month": F.month("date")})
    grouping_sets = [["sta", "year", "month"], ["sta", "year"]]
    return daily.groupingSets(grouping_sets, "sta", "year", "month").agg(
        F.count("*").alias("days"),
        F.count("day_mean").alias("complete_days"),
        F.avg("day_mean").alias("mean_temp"),
        F.avg("day_low").alias("mean_low"),
        F.avg("day_high").alias("mean_high"),
        total("rain").alias("precip_mm"),
        F.count_if("windy").alias("windy_days"),
    )


def diurnal_cycle(
    filtered: DataFrame, measures: Sequence[str] = DIURNAL_MEASURES
) -> DataFrame:
    """Compute the mean and sample stddev per station, measure, month and hour, across all years."""
    with_month = filter_not_null(filtered, "dt").withColumn(
        "month", F.month(F.col("dt").cast("date"))
    )
    return (
        unpivot_non_null(with_month, ["sta", "month", "hour"], measures)
        .groupBy("sta", "variable", "month", "hour")
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("sd_value"),
        )
    )


def rank_extreme_days(filtered: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each station's hottest, coldest, windiest and wettest days, earliest first on ties."""
    precip = F.round(F.sum("ppt"), 6)
    metrics = {
        "hottest": F.max("maxair"),
        "coldest": F.min("minair"),
        "windiest": F.max("maxw"),
        "wettest": F.when(precip > 0, precip),
    }
    unpivoted = unpivot_non_null(
        aggregate_station_days(filtered, **metrics), ["sta", "date"], list(metrics)
    )
    value = F.col("value")
    sort_key = F.when(F.col("variable") == "coldest", value).otherwise(-value)
    ranked = top_n_per_group(
        unpivoted, ["sta", "variable"], [sort_key, "date"], top_n, "place"
    )
    return ranked.select(
        "sta", F.col("variable").alias("kind"), "place", "date", "value"
    )


def rolling_precip(filtered: DataFrame) -> DataFrame:
    """Compute daily, previous-seven-day, month-to-date and year-to-date precipitation totals.

    Returns a row for every date from a station's first to its last, including dates with no records.
    """
    daily = daily_precip(filtered)
    date_ranges = daily.groupBy("sta").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    date_spine = explode_range(
        date_ranges, F.unix_date("first"), F.unix_date("last"), "day_no"
    ).select("sta", "day_no", F.date_from_unix_date("day_no").alias("date"))
    # Blocks are calendar years, so only the trailing-week window crosses a block boundary.
    by_year = assign_overlapping_blocks(
        date_spine.join(daily, ["sta", "date"], "left"), "date", 7, block=F.year
    )
    year_window = Window.partitionBy("sta", "_block").orderBy("day_no")
    month_window = Window.partitionBy(
        "sta", "_block", F.trunc("date", "month")
    ).orderBy("day_no")
    prev_week_window = year_window.rangeBetween(-7, -1)
    precip = F.col("precip_total_mm")
    totals = {
        "day_mm": F.round(precip, 6),
        "previous_week_mm": F.round(F.sum(precip).over(prev_week_window), 6),
        "previous_week_readings": F.sum("no_hrly_records").over(prev_week_window),
        "month_mm": F.round(F.sum(precip).over(month_window), 6),
        "year_mm": F.round(F.sum(F.when(F.col("_own"), precip)).over(year_window), 6),
    }
    with_totals = by_year.withColumns(totals).filter("_own")
    return with_totals.select("sta", "date", *totals).fillna(0, list(totals))


def dry_spells(filtered: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of confirmed dry days and flag whether rain or missing data ended each run."""
    is_wet = F.count_if(F.col("ppt") > 0) > 0
    daily = aggregate_station_days(
        filtered,
        is_wet=is_wet,
        is_dry=~is_wet & (F.count("ppt") >= MIN_COMPLETE_DAY_HOURS),
    ).withColumn("day_no", F.unix_date("date"))
    next_day_window = (
        Window.partitionBy("sta", "_block").orderBy("day_no").rangeBetween(1, 1)
    )
    dry_days = (
        assign_overlapping_blocks(daily, "day_no", ahead=1)
        .withColumn("ended_by_rain", F.count_if("is_wet").over(next_day_window) > 0)
        .filter(F.col("_own") & F.col("is_dry"))
    )
    spells = find_runs(
        dry_days, ["sta"], F.col("day_no"), merge={"ended_by_rain": F.bool_or}
    )
    return spells.filter(F.col("run_rows") >= min_days).select(
        "sta",
        F.date_from_unix_date("run_start").alias("start_date"),
        F.date_from_unix_date("run_end").alias("end_date"),
        F.col("run_rows").alias("days"),
        "ended_by_rain",
    )
