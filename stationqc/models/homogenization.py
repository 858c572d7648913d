"""Detect and correct level shifts in temperature series caused by probe changes.

Each pass compares every station with its peers, using the corrections made so far, and detects
level shifts. A shift at one station induces weaker spurious shifts at its peers, so only the
strongest shifts at a site around a given date are accepted. The next pass shows whether the
suppressed shifts were real. Passes repeat on the sites that changed until no shifts remain.

Constant station offsets are removed first. Otherwise, a peer that starts or stops reporting would
move the peer median and be detected as a shift.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationqc.models.offsets import fit_offsets
from stationqc.models.shifts import compute_daily_differences, detect_level_shifts
from stationqc.operators.joins import join_lookup
from stationqc.operators.series import explode_range
from stationqc.sources.scratch import materialize, release_materialized

# A shift within this many days of a stronger one, and below this fraction of it, may be spurious.
_ECHO_DAYS = 3
_ECHO_SHARE = 0.75
# Rolling median window that prevents one- or two-day faults from being detected as shifts.
_SMOOTHING_DAYS = 5
# A site that produces the same shifts in this many passes is cycling rather than converging.
_CYCLE_PASSES = 3


def detect_breakpoints(readings: DataFrame, min_shift: float = 1.0) -> DataFrame:
    """Detect probe changes in the output of `get_site_readings` for airt.

    Returns `sta`, `break_date`, `step_c` and `found_in_pass`, where `step_c` is how much higher the
    station reads from that date on. Iterates until a pass finds no shifts, and raises
    `RuntimeError` if a site's corrections oscillate instead of converging.
    """
    anomalies = materialize(_daily_anomalies(readings))
    days = materialize(_subtract_station_offsets(anomalies))
    breaks_by_pass = []
    for pass_number in itertools.count(1):
        differences = compute_daily_differences(days, min_readings=1)
        shifts = detect_level_shifts(
            differences, min_shift, smoothing_days=_SMOOTHING_DAYS
        )
        new_breaks = _suppress_non_maxima(shifts).withColumnRenamed(
            "shift_date", "break_date"
        )
        breaks_by_pass.append(
            materialize(new_breaks.withColumn("found_in_pass", F.lit(pass_number)))
        )
        all_breaks = reduce(DataFrame.unionByName, breaks_by_pass)
        if breaks_by_pass[-1].isEmpty():
            break
        if pass_number >= _CYCLE_PASSES:
            _raise_on_cycle(all_breaks)
        previous_days = days
        days = materialize(_corrected_sites(days, breaks_by_pass[-1]))
        release_materialized(previous_days)
    release_materialized(anomalies, days)
    return all_breaks.groupBy("sta", "break_date").agg(
        F.sum("step_c").alias("step_c"), F.min("found_in_pass").alias("found_in_pass")
    )


def with_adjustment(df: DataFrame, breaks: DataFrame) -> DataFrame:
    """Add `adjustment_c`, the sum of the station's shifts after each row's date.

    Adding it to a reading aligns that reading with the level of the current probe.
    """
    dated = df.withColumn("day_no", F.unix_date(F.col("dt").cast("date")))
    first_days = dated.groupBy("sta").agg(F.min("day_no").alias("first_day"))
    # Window partitions stay small: a station has at most one breakpoint per four days of history.
    latest_first_window = Window.partitionBy("sta").orderBy(F.desc("break_day"))
    periods = (
        breaks.withColumn("break_day", F.unix_date("break_date"))
        .join(first_days, "sta")
        .select(
            "sta",
            F.coalesce(
                F.lead("break_day").over(latest_first_window), "first_day"
            ).alias("from_day"),
            (F.col("break_day") - 1).alias("to_day"),
            F.sum("step_c").over(latest_first_window).alias("adjustment_c"),
        )
        .filter(F.col("from_day") <= F.col("to_day"))
    )
    daily_adjustments = explode_range(
        periods, F.col("from_day"), F.col("to_day"), "day_no"
    )
    adjusted = dated.join(daily_adjustments, ["sta", "day_no"], "left")
    return adjusted.select(*df.columns, "adjustment_c").fillna(0.0, ["adjustment_c"])


def _daily_anomalies(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Aggregate to station-days, with `airt` as the mean anomaly from the site's hourly mean.

    The site mean cancels when stations are compared, and subtracting it removes the diurnal cycle,
    which would otherwise bias days with missing hours. Each pass then processes 24x fewer rows.
    """
    anomaly = F.col("airt") - F.avg("airt").over(Window.partitionBy("site_id", "dt"))
    return (
        readings.withColumn("excess", anomaly)
        .groupBy("site_id", "sta", F.col("dt").cast("date").alias("dt"))
        .agg(F.avg("excess").alias("airt"), F.count("*").alias("hours"))
        .filter(F.col("hours") >= min_hours)
        .drop("hours")
    )


def _subtract_station_offsets(days: DataFrame) -> DataFrame:
    offsets = materialize(fit_offsets(days).select("sta", "offset_c"))
    with_offset = join_lookup(days, offsets, ["sta"], "inner", ["dt"])
    return with_offset.withColumn("airt", F.col("airt") - F.col("offset_c")).drop(
        "offset_c"
    )


def _suppress_non_maxima(shifts: DataFrame) -> DataFrame:
    magnitude = F.abs("step_c")
    day_offsets = F.sequence(F.lit(-_ECHO_DAYS), F.lit(_ECHO_DAYS))
    site_day_window = Window.partitionBy(
        "site_id", F.date_add("shift_date", "distance")
    )
    return (
        shifts.withColumn("distance", F.explode(day_offsets))
        .withColumn("strongest_nearby", F.max(magnitude).over(site_day_window))
        .filter(
            (F.col("distance") == 0)
            & (magnitude >= _ECHO_SHARE * F.col("strongest_nearby"))
        )
        .select(shifts.columns)
    )


def _raise_on_cycle(breaks: DataFrame) -> None:
    """Raise if a site produces the same pattern of shifts in at least `_CYCLE_PASSES` passes.

    A site has finitely many patterns, so one that never converges must eventually repeat.
    """
    pattern_hash = F.bit_xor(F.xxhash64("sta", "break_date", F.signum("step_c"))).alias(
        "pattern"
    )
    patterns = breaks.groupBy("site_id", "found_in_pass").agg(pattern_hash)
    pattern_counts = patterns.groupBy("site_id", "pattern").count()
    if cycling_site := pattern_counts.filter(F.col("count") >= _CYCLE_PASSES).first():
        raise RuntimeError(
            f"the breaks of site {cycling_site.site_id} keep coming back"
        )


def _corrected_sites(days: DataFrame, breaks: DataFrame) -> DataFrame:
    """Return daily rows for sites with breakpoints, removing shifts but preserving station means."""
    affected_sites = breaks.select("site_id").distinct()
    shifts = breaks.select("sta", F.col("break_date").alias("dt"), "step_c")
    # With one row per day, the date range bounds partition size, as in `detect_level_shifts`.
    station_window = Window.partitionBy("sta")
    cumulative_shift = F.coalesce(
        F.sum("step_c").over(station_window.orderBy("dt")), F.lit(0.0)
    )
    return (
        join_lookup(days, affected_sites, ["site_id"], "left_semi", ["sta", "dt"])
        .join(shifts, ["sta", "dt"], "left")
        .withColumn("drift", cumulative_shift)
        .withColumn(
            "airt", F.col("airt") - F.col("drift") + F.avg("drift").over(station_window)
        )
        .select(days.columns)
    )
