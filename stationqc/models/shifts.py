"""Detect level shifts in a station's temperature relative to its site by binary segmentation."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.operators.peers import with_peer_median

_SHIFTS_SCHEMA = (
    "site_id BIGINT, sta BIGINT, shift_date DATE, shift_c DOUBLE, days_before BIGINT, "
    "days_after BIGINT, step_c DOUBLE"
)


def compute_daily_differences(readings: DataFrame, min_readings: int = 12) -> DataFrame:
    """Average each station's `difference` from the peer median by day.

    `readings` is the output of `get_site_readings` for airt.
    """
    hourly = with_peer_median(readings, "airt").withColumn(
        "difference", F.col("airt") - F.col("peer_median")
    )
    return (
        hourly.groupBy("site_id", "sta", F.col("dt").cast("date").alias("date"))
        .agg(F.avg("difference").alias("difference"), F.count("*").alias("readings"))
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )


def detect_level_shifts(
    differences: DataFrame,
    min_shift: float = 1.0,
    min_days: int = 4,
    smoothing_days: int = 1,
) -> DataFrame:
    """Find change points where a station's mean daily difference shifts by at least `min_shift`.

    A segment is split at the point that maximises the mean shift weighted by sqrt(ab / (a + b)),
    where a and b are the days on each side. Both sides are then split recursively. `shift_c` is the
    shift within the segment that was split, and `step_c` is the shift between the adjacent final
    segments. A rolling median over `smoothing_days` first removes spikes shorter than half of that.

    Each task holds one value per day for a single station: a few kilobytes per year, and under half
    a million rows even if the station spanned the entire calendar range.
    """

    def find_best_split(segment: np.ndarray) -> tuple[int, float]:
        n_before = np.arange(min_days, len(segment) - min_days + 1)
        n_after = len(segment) - n_before
        cumsum = np.cumsum(segment)
        shifts = (cumsum[-1] - cumsum[n_before - 1]) / n_after - cumsum[
            n_before - 1
        ] / n_before
        best_idx = np.round(
            np.abs(shifts) * np.sqrt(n_before * n_after / len(segment)), 9
        ).argmax()
        return n_before[best_idx], shifts[best_idx]

    def find_change_points(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        series = (
            pdf["difference"]
            .rolling(smoothing_days, 1, center=True)
            .median()
            .to_numpy()
        )
        splits, pending = {}, [(0, len(series))]
        while pending:
            start, end = pending.pop()
            if end - start >= 2 * min_days:
                n_before, shift = find_best_split(series[start:end])
                if round(abs(shift), 9) >= min_shift:
                    splits[start + n_before] = (shift, n_before, end - start - n_before)
                    pending += [(start, start + n_before), (start + n_before, end)]
        change_points = sorted(splits)
        steps = np.diff([segment.mean() for segment in np.split(series, change_points)])
        return pd.DataFrame(
            (*key, pdf["date"].iloc[idx], *splits[idx], step)
            for idx, step in zip(change_points, steps)
        )

    return differences.groupBy("site_id", "sta").applyInPandas(
        find_change_points, _SHIFTS_SCHEMA
    )
