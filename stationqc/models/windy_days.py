"""Features and evaluation for forecasting windy days from a station's preceding days.

Storms tend to be preceded by wind that rises toward midnight and by low or falling pressure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import WINDY_THRESHOLD_MPH
from stationqc.functions.numbers import clamp
from stationqc.functions.wind import is_windy
from stationqc.operators.daily import aggregate_station_days
from stationqc.operators.selection import filter_not_null
from stationqc.operators.series import assign_overlapping_blocks

FEATURES = (
    "peak_gust",
    "mean_gust",
    "evening_gust",
    "last_gust",
    "usual_gust",
    "pressure_anomaly",
    "pressure_change",
)

_HISTORY_DAYS = 14


def build_windy_day_examples(
    filtered: DataFrame, threshold_mph: float = WINDY_THRESHOLD_MPH
) -> DataFrame:
    """Build one example per station day, with the `windy` label and the `FEATURES` columns.

    Both the day and the previous day must have gust readings. Features use earlier dates only.
    """
    gust, hour = F.col("maxw"), F.col("hour")
    evening_gust = F.avg(F.when(hour.between(20, 23), gust))
    last_gust = F.max_by(gust, F.when(gust.isNotNull() & (hour <= 23), hour))
    daily = aggregate_station_days(
        filtered,
        windy=is_windy(F.max(gust), threshold_mph),
        peak_gust=F.log1p(F.max(gust)),
        mean_gust=F.log1p(F.avg(gust)),
        evening_gust=F.log1p(F.coalesce(evening_gust, F.avg(gust))),
        last_gust=F.log1p(F.coalesce(last_gust, F.avg(gust))),
        pressure=F.avg("bar"),
    ).withColumn("day_no", F.unix_date("date"))

    window = Window.partitionBy("sta", "_block").orderBy("day_no")
    history_window = window.rangeBetween(-_HISTORY_DAYS, 0)
    prev_day_window = window.rangeBetween(-1, -1)
    next_day_window = window.rangeBetween(1, 1)
    features = assign_overlapping_blocks(
        filter_not_null(daily, "windy"), "day_no", _HISTORY_DAYS, 1
    ).withColumns(
        {
            "usual_gust": F.avg("peak_gust").over(history_window),
            "pressure_anomaly": _relative_pressure_anomaly(
                F.avg("pressure").over(history_window)
            ),
            "pressure_change": _relative_pressure_anomaly(
                F.max("pressure").over(prev_day_window)
            ),
            "date": F.date_add("date", 1),
            "windy": F.max("windy").over(next_day_window),
        }
    )
    examples = filter_not_null(features.filter("_own"), "windy")
    return examples.select("sta", "date", "windy", *FEATURES).fillna(
        0.0, list(FEATURES)
    )


def evaluate_forecasts(training: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return one row with the Brier scores of `probability` and of the training base rate."""
    label = F.col("windy").cast("double")
    base_rate = F.lit(training.agg(F.avg(label)).first()[0]).cast("double")
    return forecasts.agg(
        F.count("*").alias("days"),
        F.count_if("windy").alias("windy_days"),
        F.avg((F.col("probability") - label) ** 2).alias("model_error"),
        F.avg((base_rate - label) ** 2).alias("constant_error"),
    )


def _relative_pressure_anomaly(baseline: Column) -> Column:
    """Return the pressure's deviation from `baseline`, in parts per thousand.

    The ratio is independent of the barometer's unit, and is clamped to limit sensor faults.
    """
    return clamp(1000 * (F.try_divide("pressure", baseline) - 1), -15, 15)
