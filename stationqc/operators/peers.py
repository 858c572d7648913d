"""Compare each station with its peers: the other stations at the same site in the same hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.functions.numbers import exceeds_limit
from stationqc.operators.joins import join_lookup
from stationqc.operators.selection import filter_not_null

MIN_PEERS = 2


def with_site(
    df: DataFrame,
    stations: DataFrame,
    how: str = "inner",
    spread_by: Sequence[str] = ("dt",),
) -> DataFrame:
    """Add `site_id`. Stations that are unlisted or have no site are dropped unless `how` is left."""
    sites = filter_not_null(stations, "site_id").select("sta", "site_id")
    return join_lookup(df, sites, ["sta"], how, spread_by)


def get_site_readings(
    filtered: DataFrame, stations: DataFrame, variable: str
) -> DataFrame:
    """Return the timestamped, non-null readings of one measure for stations that have a site."""
    readings = filter_not_null(filtered, "dt", variable).select("sta", "dt", variable)
    return with_site(readings, stations)


def with_peer_median(
    readings: DataFrame, variable: str, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Keep readings with at least `min_peers` peers, adding `peers` and the exact `peer_median`.

    Each site-hour partition is sorted once. Excluding a reading shifts the median position by at
    most one rank, so the leave-one-out median needs no self-join and a large site costs only a sort.
    """
    rank_window = Window.partitionBy("site_id", "dt").orderBy(variable)
    site_hour_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_rank = F.col("_rank")
    peer_count = F.col("peers")

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(current_rank == rank, F.col(variable))).over(
            site_hour_window
        )

    def peer_value_at_rank(rank: Column) -> Column:
        return F.when(rank < current_rank, value_at_rank(rank)).otherwise(
            value_at_rank(rank + 1)
        )

    median = (
        peer_value_at_rank(F.floor((peer_count + 1) / 2))
        + peer_value_at_rank(F.floor(peer_count / 2) + 1)
    ) / 2
    return (
        readings.withColumns(
            {
                "_rank": F.row_number().over(rank_window),
                "peers": F.count("*").over(site_hour_window) - 1,
            }
        )
        .filter(peer_count >= min_peers)
        .withColumn("peer_median", median)
        .drop("_rank")
    )


def find_peer_outliers(
    filtered: DataFrame,
    stations: DataFrame,
    variable: str = "airt",
    max_deviation: float = 5.0,
) -> DataFrame:
    """Return the readings that differ from their peer median by more than `max_deviation`."""
    with_median = with_peer_median(
        get_site_readings(filtered, stations, variable), variable
    )
    deviation = F.col(variable) - F.col("peer_median")
    return with_median.filter(exceeds_limit(deviation, max_deviation)).select(
        "sta",
        "dt",
        "site_id",
        variable,
        "peers",
        "peer_median",
        F.round(deviation, 6).alias("deviation"),
    )
