"""Estimate each solar sensor's gain relative to the other stations at its site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.operators.calibration import get_divisor, with_divisors
from stationqc.operators.peers import with_peer_median


def fit_solar_gain(
    readings: DataFrame,
    calibrations: DataFrame,
    min_baseline: float = 50.0,
    min_hours: int = 24,
) -> DataFrame:
    """Fit the solar gain relative to the peer median for each station and year.

    `readings` is the output of `get_site_readings` for sol. The gain is the least-squares slope
    without an intercept, over the hours whose peer median is at least `min_baseline`.
    `proposed_divisor` is the calibration divisor that would restore a gain of 1.
    """
    baseline = F.col("peer_median")
    # Sum the small deviations instead of raw readings to keep the RMSE of a good fit accurate.
    deviation = F.col("sol") - baseline
    gain_error = F.sum(deviation * baseline) / F.sum(baseline * baseline)
    squared_error = F.sum(deviation * deviation) - gain_error * F.sum(
        deviation * baseline
    )
    fits = (
        with_peer_median(readings, "sol")
        .filter(F.round(baseline, 6) >= min_baseline)
        .groupBy("sta", F.year(F.col("dt").cast("date")).alias("year"))
        .agg(
            F.count("*").alias("hours"),
            (1 + gain_error).alias("gain"),
            F.sqrt(F.greatest(squared_error, F.lit(0.0)) / F.count("*")).alias("rmse"),
        )
        .filter(F.col("hours") >= min_hours)
    )
    proposed_divisor = (F.col("gain") * get_divisor("solar")).alias("proposed_divisor")
    return with_divisors(fits, calibrations, spread_by=["year"]).select(
        *fits.columns, proposed_divisor
    )
