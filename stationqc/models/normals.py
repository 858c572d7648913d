"""Per-station climate normals by month and hour of day, and the spread around them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationqc.functions.numbers import total
from stationqc.operators.selection import filter_not_null
from stationqc.sources.scratch import materialize

CELL_KEYS = ["month", "hour"]

# Prior weight, in readings, for shrinking each monthly normal towards that hour's all-year mean.
_PRIOR_READINGS = 5


def compute_station_normals(
    hourly: DataFrame, cyclic: Sequence[str], acyclic: Sequence[str]
) -> DataFrame:
    """Compute `<measure>_normal` and `<measure>_spread` per `sta`, `month` and `hour` in the input.

    Normals of `cyclic` measures vary by month and hour; `acyclic` measures use the station mean.
    The spread is the station's root mean square deviation from its normals. A station that never
    had the sensor falls back to the site median, then to the network median.
    """
    station_normals = materialize(_compute_per_station_normals(hourly, cyclic, acyclic))
    stat_columns = [
        name
        for name in station_normals.columns
        if name not in ("site_id", "sta", *CELL_KEYS)
    ]

    def build_median_aggs(scope: str) -> list[Column]:
        return [
            F.percentile_approx(name, 0.5, 100).alias(f"{name}_{scope}")
            for name in stat_columns
        ]

    site_medians = (
        filter_not_null(station_normals, "site_id")
        .groupBy("site_id", *CELL_KEYS)
        .agg(*build_median_aggs("site"))
    )
    # At most 12 months x 24 hours of network rows, small enough to window over and broadcast.
    hour_window = Window.partitionBy("hour")
    annual_means = {
        f"{name}_year": F.avg(f"{name}_network").over(hour_window)
        for name in stat_columns
    }
    network_medians = (
        station_normals.groupBy(CELL_KEYS)
        .agg(*build_median_aggs("network"))
        .withColumns(annual_means)
    )
    coalesced_stats = [
        F.coalesce(name, f"{name}_site", f"{name}_network", f"{name}_year").alias(name)
        for name in stat_columns
    ]
    return (
        station_normals.join(site_medians, ["site_id", *CELL_KEYS], "left")
        .join(F.broadcast(network_medians), CELL_KEYS)
        .select("site_id", "sta", *CELL_KEYS, *coalesced_stats)
    )


def _compute_per_station_normals(
    hourly: DataFrame, cyclic: Sequence[str], acyclic: Sequence[str]
) -> DataFrame:
    measures = [*cyclic, *acyclic]
    cell_totals = hourly.groupBy("site_id", "sta", *CELL_KEYS).agg(
        *(F.count(name).alias(f"{name}_count") for name in measures),
        *(total(name).alias(f"{name}_sum") for name in measures),
        *(
            total(F.col(name) * F.col(name)).alias(f"{name}_squares")
            for name in measures
        ),
    )
    station_window = Window.partitionBy("sta")
    station_hour_window = Window.partitionBy("sta", "hour")

    def pooled_mean(name: str, cell_sum: Column, window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum(cell_sum).over(window), F.sum(f"{name}_count").over(window)
        )

    normals, spreads = {}, {}
    for name in measures:
        count = F.col(f"{name}_count")
        value_sum = F.col(f"{name}_sum")
        normal = pooled_mean(name, value_sum, station_window)
        if name in cyclic:
            prior = F.coalesce(
                pooled_mean(name, value_sum, station_hour_window), normal
            )
            normal = (value_sum + _PRIOR_READINGS * prior) / (count + _PRIOR_READINGS)
        normals[f"{name}_normal"] = normal

        normal_col = F.col(f"{name}_normal")
        squared_deviations = (
            F.col(f"{name}_squares")
            - 2 * normal_col * value_sum
            + count * normal_col * normal_col
        )
        spreads[f"{name}_spread"] = F.sqrt(
            F.abs(pooled_mean(name, squared_deviations, station_window))
        )
    cell_stats = cell_totals.withColumns(normals).withColumns(spreads)
    return cell_stats.select("site_id", "sta", *CELL_KEYS, *normals, *spreads)
