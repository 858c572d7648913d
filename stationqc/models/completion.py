"""Impute a gap-free hourly series of the main measures for models that cannot handle nulls.

A missing reading is estimated as the sum of three components:

1. the station's normal for that month and hour of day, computed from its own history;
2. the mean anomaly of the site's other stations in that hour, multiplied by the station's fitted
   response coefficient;
3. the residuals of the first two components at the previous and next observations, decaying
   exponentially with time.

As a result, short gaps are interpolated smoothly, long gaps track the peer stations, and long gaps
without peers revert to the normal diurnal cycle. Observed readings are never modified.
Wind direction is imputed from its east and north components to avoid the wraparound at north.

The readings are shuffled three times: by time to find the gaps, by site to attach normals and peer
anomalies, and by time again to interpolate. Derived values compress much worse than raw readings,
so they are only populated for hours in or adjacent to a gap.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import NETWORK_START, REPORT_TIME, VALID_RANGES, Ranges
from stationqc.functions.clock import from_epoch_hours, timestamp_ntz_literal
from stationqc.functions.numbers import clamp
from stationqc.functions.wind import vector_direction
from stationqc.models.normals import CELL_KEYS, compute_station_normals
from stationqc.operators.joins import join_lookup
from stationqc.operators.peers import with_site
from stationqc.operators.selection import filter_not_null
from stationqc.operators.sensors import to_hourly_series, hourly_block_window
from stationqc.operators.series import (
    forward_fill,
    explode_range,
    assign_overlapping_blocks,
)
from stationqc.schemas import MEASURES
from stationqc.sources.scratch import materialize, release_materialized

# For each imputed measure, the number of hours over which a residual decays to 1/e.
DECAY_HOURS = {
    "airt": 12.0,
    "maxair": 12.0,
    "minair": 12.0,
    "rh": 12.0,
    "ms": 12.0,
    "vms": 12.0,
    "maxw": 12.0,
    "east": 12.0,
    "north": 12.0,
    "cm1": 12.0,
    "cm10": 48.0,
    "vp": 200.0,
    "ppt": 0.5,
    "sm10": 1000.0,
    "sm30": 1000.0,
    "sol": 3.0,
    "bar": 200.0,
}
MAIN_MEASURES = tuple(name for name in MEASURES if name in DECAY_HOURS or name == "dir")

_CYCLIC_MEASURES = ("airt", "maxair", "minair", "rh", "sol", "cm1", "cm10")
# Weather variability outweighs the diurnal cycle here, so month/hour normals would be mostly noise.
_ACYCLIC_MEASURES = ("vp", "ms", "vms", "maxw", "east", "north", "sm10", "sm30", "bar")
# For these measures, an anomaly beyond three standard deviations is more often a fault than weather.
_FAULT_PRONE_MEASURES = ("airt", "maxair", "minair", "bar")
# Soil moisture is highly localised and changes little within a day, so peers would only add noise.
_LOCAL_MEASURES = ("sm10", "sm30")
# Imputed values must preserve this ascending order within each hour.
_ORDERED_MEASURES = (("minair", "airt", "maxair"), ("vms", "ms", "maxw"))
# The bit assigned to each measure in bitmask columns.
_MEASURE_BITS = {name: 1 << position for position, name in enumerate(DECAY_HOURS)}
# Partition keys that co-locate all rows of each station's month/hour cell and of each site-hour.
_SITE_CELL_KEYS = ["site_id", "_lone_station", *CELL_KEYS]


def impute_series(
    filtered: DataFrame,
    stations: DataFrame,
    ranges: Ranges = VALID_RANGES,
    since: datetime = NETWORK_START,
    until: datetime = REPORT_TIME,
) -> DataFrame:
    """Return every hour from each station's first to its last, with missing main measures imputed.

    `<measure>_source` is `observed`, `neighbours` (peers reported in that hour), `history` (no peer
    reported) or `borrowed` (the station never had the sensor, so site or network normals are used).
    A value stays null only if there are no readings anywhere to fit on.

    Rows outside [`since`, `until`) are caused by clock errors. They pass through unchanged, are
    excluded from fitting and do not extend the hourly grid.
    """
    is_in_range = (F.col("dt") >= timestamp_ntz_literal(since)) & (
        F.col("dt") < timestamp_ntz_literal(until)
    )
    grid = materialize(_build_hourly_grid(filtered.filter(is_in_range), stations))
    # Use 0 as the precipitation normal; otherwise every gap would be imputed with light rain.
    normals = compute_station_normals(
        _with_wind_components(grid), _CYCLIC_MEASURES, _ACYCLIC_MEASURES
    ).withColumns({"ppt_normal": F.lit(0.0), "ppt_spread": F.lit(1.0)})
    enriched = materialize(
        _with_site_totals(_with_normals(grid, normals)), compression="zstd"
    )
    release_materialized(grid)
    estimated = _with_nearest_residuals(_with_baselines(enriched)).withColumns(
        {f"{name}_estimate": _estimate(name) for name in DECAY_HOURS}
        | {f"{name}_source": _source(name) for name in DECAY_HOURS}
    )
    direction = vector_direction(F.col("east_estimate"), F.col("north_estimate"))
    estimated = estimated.withColumns(
        {"dir_estimate": F.round(direction, 3), "dir_source": F.col("east_source")}
    )
    source_columns = {
        f"{name}_source": F.when(F.isnotnull(name), "observed")
        for name in MAIN_MEASURES
    }
    imputed = _fill_missing_readings(estimated, ranges).withColumn(
        "dt", from_epoch_hours(F.col("hour_no"))
    )
    output_columns = ["sta", "dt", *MAIN_MEASURES, *source_columns]
    return imputed.select(output_columns).union(
        filtered.filter(~is_in_range).withColumns(source_columns).select(output_columns)
    )


def _fill_missing_readings(estimated: DataFrame, ranges: Ranges) -> DataFrame:
    """Fill null readings with estimates, clamped to `ranges` and respecting `_ORDERED_MEASURES`."""
    estimates = {name: F.col(f"{name}_estimate") for name in MAIN_MEASURES}
    estimates |= {
        name: clamp(estimates[name], *ranges[name])
        for name in estimates.keys() & ranges
    }
    df = estimated.withColumns(
        {f"{name}_estimate": value for name, value in estimates.items()}
    )
    estimates = {name: F.col(f"{name}_estimate") for name in MAIN_MEASURES}
    bound_estimates = {}
    for low, middle, high in _ORDERED_MEASURES:
        estimates[middle] = F.least(
            F.greatest(estimates[middle], F.col(low)), F.col(high)
        )
        bound_estimates[low] = F.least(estimates.pop(low), F.col(middle))
        bound_estimates[high] = F.greatest(estimates.pop(high), F.col(middle))
    for fill_values in (estimates, bound_estimates):
        df = df.withColumns(
            {name: F.coalesce(name, value) for name, value in fill_values.items()}
        )
    return df


def _build_hourly_grid(filtered: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a dense hourly grid for each station.

    `near_gap` is a bitmask of the measures that are missing in that hour or an adjacent one.
    """
    hour_no = F.col("hour_no")
    observed = to_hourly_series(filter_not_null(filtered, "sta"), MAIN_MEASURES).drop(
        "dt"
    )
    spans = observed.groupBy("sta").agg(
        F.min(hour_no).alias("first"), F.max(hour_no).alias("last")
    )
    all_hours = explode_range(spans, F.col("first"), F.col("last"), "hour_no").select(
        "sta", "hour_no"
    )
    missing_hours = all_hours.join(observed, ["sta", "hour_no"], "left_anti")
    grid = _with_wind_components(
        observed.unionByName(missing_hours, allowMissingColumns=True)
    )
    null_mask = _bits(F.isnull)
    flagged = assign_overlapping_blocks(grid, "hour_no", back=1, ahead=1).withColumn(
        "near_gap", F.bit_or(null_mask).over(hourly_block_window().rangeBetween(-1, 1))
    )
    return with_site(
        flagged.filter("_own"), stations, "left", spread_by=["hour_no"]
    ).select(
        "sta",
        "site_id",
        "hour_no",
        F.month(from_epoch_hours(hour_no).cast("date")).alias("month"),
        F.pmod(hour_no, F.lit(24)).alias("hour"),
        "near_gap",
        *MAIN_MEASURES,
    )


def _with_wind_components(df: DataFrame) -> DataFrame:
    bearing = F.radians("dir")
    return df.withColumns({"east": F.sin(bearing), "north": F.cos(bearing)})


def _bits(predicate: Callable[[str], Column]) -> Column:
    """Build a bitmask of the measures for which `predicate` is true."""
    return sum(predicate(name).cast("int") * bit for name, bit in _MEASURE_BITS.items())


def _has_bit(mask_column: str, name: str) -> Column:
    return F.col(mask_column).bitwiseAND(_MEASURE_BITS[name]) != 0


def _with_normals(grid: DataFrame, normals: DataFrame) -> DataFrame:
    """Add normals and spreads to each hour, leaving the result partitioned by `_SITE_CELL_KEYS`.

    Uses a union and a window because a join would partition by station, and the normals would then
    be shuffled with every hourly row when repartitioning by site.
    """
    keys = ["site_id", "sta", *CELL_KEYS]
    packed_normals = normals.select(
        *keys, F.struct(*normals.drop(*keys).columns).alias("_normals")
    )
    fallback_key = F.when(F.col("site_id").isNull(), F.col("sta"))
    combined = grid.unionByName(packed_normals, allowMissingColumns=True)
    partitioned = combined.withColumn("_lone_station", fallback_key).repartition(
        *_SITE_CELL_KEYS
    )
    cell_normals = F.first("_normals", True).over(
        Window.partitionBy(*_SITE_CELL_KEYS, "sta")
    )
    hourly = filter_not_null(
        partitioned.withColumn("_normals", cell_normals), "hour_no"
    )
    return _with_wind_components(
        hourly.select(*grid.columns, "_lone_station", "_normals.*")
    )


def _standardised_anomaly(name: str) -> Column:
    """Return the anomaly as a z-score, so peers are comparable regardless of sensor units."""
    anomaly = F.try_divide(F.col(name) - F.col(f"{name}_normal"), f"{name}_spread")
    return (
        F.when(F.abs(anomaly) <= 3, anomaly)
        if name in _FAULT_PRONE_MEASURES
        else anomaly
    )


def _with_site_totals(df: DataFrame) -> DataFrame:
    """Add the sum (`<measure>_total`) and count (`<measure>_count`) of anomalies per site and hour.

    These repeat across a site's stations, so they take far less space than a per-station `_signal`.
    """
    site_hour_window = Window.partitionBy(*_SITE_CELL_KEYS, "hour_no")
    totals = {}
    for name in (name for name in DECAY_HOURS if name not in _LOCAL_MEASURES):
        totals[f"{name}_total"] = F.sum(_standardised_anomaly(name)).over(
            site_hour_window
        )
        totals[f"{name}_count"] = F.count(_standardised_anomaly(name)).over(
            site_hour_window
        )
    return df.withColumns(totals).drop(*_SITE_CELL_KEYS)


def _signal(name: str) -> Column:
    """Return the mean anomaly of the site's other stations in the same hour."""
    if name in _LOCAL_MEASURES:
        return F.lit(None).cast("double")
    anomaly = _standardised_anomaly(name)
    return F.try_divide(
        F.col(f"{name}_total") - F.coalesce(anomaly, F.lit(0.0)),
        F.col(f"{name}_count") - anomaly.isNotNull().cast("int"),
    )


def _response(name: str) -> Column:
    """Return an aggregate for the regression slope of the station's anomaly on the peer signal.

    The result is null if the station has no readings for the measure.
    """
    anomaly = _standardised_anomaly(name)
    signal = F.col(f"{name}_signal")
    signal_sum_squares = F.sum(F.when(anomaly.isNotNull(), signal * signal))
    slope = F.coalesce(
        F.try_divide(F.sum(anomaly * signal), signal_sum_squares), F.lit(1.0)
    )
    return F.when(F.count(name) > 0, clamp(slope, 0, 2)).alias(f"{name}_response")


def _with_baselines(df: DataFrame) -> DataFrame:
    """Add `<measure>_baseline` (normal plus scaled peer anomaly) for hours in or adjacent to a gap.

    The `borrowed` and `with_peers` bitmasks record which inputs each baseline uses.
    """
    df = df.withColumns({f"{name}_signal": _signal(name) for name in DECAY_HOURS})
    responses = materialize(df.groupBy("sta").agg(*map(_response, DECAY_HOURS)))
    columns = {
        "borrowed": _bits(lambda name: F.isnull(f"{name}_response")),
        "with_peers": _bits(lambda name: F.isnotnull(f"{name}_signal")),
    }
    for name in DECAY_HOURS:
        response = F.col(f"{name}_response")
        signal = F.col(f"{name}_signal")
        anomaly = F.coalesce(response, F.lit(1.0)) * F.coalesce(signal, F.lit(0.0))
        baseline = F.col(f"{name}_normal") + anomaly * F.col(f"{name}_spread")
        columns[f"{name}_baseline"] = F.when(_has_bit("near_gap", name), baseline)
    joined = join_lookup(df, responses, ["sta"], "inner", ["hour_no"])
    return joined.withColumns(columns).select(
        "sta", "hour_no", "dir", *DECAY_HOURS, *columns
    )


def _source(name: str) -> Column:
    return (
        F.when(F.col(name).isNotNull(), "observed")
        .when(_has_bit("borrowed", name), "borrowed")
        .when(_has_bit("with_peers", name), "neighbours")
        .otherwise("history")
    )


def _with_nearest_residuals(df: DataFrame) -> DataFrame:
    """Add the hour and residual of the observations before and after each gap, at any distance."""
    hour_no = F.col("hour_no")
    fill_columns, next_aliases = {}, {}
    for name in DECAY_HOURS:
        residual = F.col(name) - F.col(f"{name}_baseline")
        observation = {
            "hour": F.when(residual.isNotNull(), hour_no),
            "residual": residual,
        }
        for field, value in observation.items():
            fill_columns[f"{name}_{field}_before"] = value
            next_aliases[f"{name}_{field}_before"] = f"{name}_{field}_after"
    return forward_fill(df, ["sta"], hour_no, fill_columns, next_as=next_aliases)


def _estimate(name: str) -> Column:
    """Return the baseline plus the expected AR(1) residual given the two nearest observations."""

    def get_decay_and_residual(side: str) -> tuple[Column, Column]:
        distance = F.abs(F.col(f"{name}_hour_{side}") - F.col("hour_no"))
        decay = F.exp(-distance / DECAY_HOURS[name])
        return F.coalesce(decay, F.lit(0.0)), F.coalesce(
            f"{name}_residual_{side}", F.lit(0.0)
        )

    (p, prev_residual), (q, next_residual) = map(
        get_decay_and_residual, ("before", "after")
    )
    interpolated = F.try_divide(
        prev_residual * p * (1 - q * q) + next_residual * q * (1 - p * p),
        1 - p * p * q * q,
    )
    return F.when(
        F.col(name).isNull(), F.round(F.col(f"{name}_baseline") + interpolated, 3)
    )
