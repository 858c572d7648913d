"""Pairwise linear regressions between a site's stations, used to impute missing temperatures.

Each station pair needs six sums over its shared hours. A self-join of the readings would produce
one row per pair per hour. Instead, the readings are partitioned into station tiles and time blocks,
and each task computes the sums for a pair of tiles with a few matrix products.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.functions.clock import to_epoch_hours
from stationqc.operators.joins import join_lookup
from stationqc.operators.peers import get_site_readings, with_site
from stationqc.operators.selection import top_n_per_group, filter_not_null
from stationqc.operators.series import block_of
from stationqc.sources.scratch import materialize

_SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")
_PAIR_SUMS_SCHEMA = "sta BIGINT, peer_sta BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in _SUM_COLUMNS
)


def fit_peer_regressions(
    filtered: DataFrame,
    stations: DataFrame,
    min_hours: int = 100,
    min_correlation: float = 0.7,
    tile_stations: int = 256,
) -> DataFrame:
    """Regress each station's airt on that of each sufficiently correlated peer by least squares."""
    sums = _compute_pair_sums(
        _select_airt_readings(filtered), stations, tile_stations
    ).where(F.col("n") >= min_hours)
    n, x, y, xx, yy, xy = (F.col(name) for name in _SUM_COLUMNS)
    ss_x = xx - x * x / n
    ss_y = yy - y * y / n
    ss_xy = xy - x * y / n
    # Rounding error gives a constant series a centred sum of squares of about 1e-16 of the raw one.
    both_vary = (ss_x > 1e-13 * xx) & (ss_y > 1e-13 * yy)
    correlation = F.when(both_vary, F.least(ss_xy / F.sqrt(ss_x * ss_y), F.lit(1.0)))

    def build_fit(
        target: str, peer: str, target_sum: Column, peer_sum: Column, peer_ss: Column
    ) -> Column:
        slope = ss_xy / peer_ss
        return F.struct(
            F.col(target).alias("sta"),
            F.col(peer).alias("peer_sta"),
            n.cast("bigint").alias("shared_hours"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            ((target_sum - slope * peer_sum) / n).alias("intercept"),
        )

    pair_fits = F.array(
        build_fit("sta", "peer_sta", y, x, ss_x),
        build_fit("peer_sta", "sta", x, y, ss_y),
    )
    return sums.where(F.round(correlation, 9) >= min_correlation).select(
        F.inline(pair_fits)
    )


def estimate_from_peers(
    filtered: DataFrame,
    stations: DataFrame,
    regressions: DataFrame,
    first_choices: int = 8,
) -> DataFrame:
    """Estimate each null airt that has a timestamp from the best-correlated peer with a reading.

    Nearly every gap is filled by one of the station's top `first_choices` peers. Only the remaining
    gaps are joined against all peers, and only for hours in which the site has a reading.
    """
    peer_readings = _select_airt_readings(filtered).toDF("peer_sta", "dt", "peer_airt")
    gaps = (
        filter_not_null(filtered, "dt")
        .where(F.col("airt").isNull())
        .select("sta", "dt")
    )
    ranked_peers = regressions.withColumn(
        "demerit", F.struct(-F.round("correlation", 9), "peer_sta")
    )
    estimate = F.col("intercept") + F.col("slope") * F.col("peer_airt")
    peer_estimate = F.struct(
        "peer_sta", "shared_hours", "correlation", estimate.alias("estimate")
    )

    def select_best_estimates(
        target_gaps: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        return (
            join_lookup(target_gaps, candidates, ["sta"], "inner", ["dt"])
            .join(peer_readings, ["peer_sta", "dt"])
            .groupBy("sta", "dt")
            .agg(F.min_by(peer_estimate, "demerit").alias("best"))
            .select("sta", "dt", "best.*")
        )

    top_peers = top_n_per_group(
        ranked_peers, ["sta"], ["demerit"], first_choices, "choice"
    )
    filled = materialize(select_best_estimates(gaps, top_peers))
    site_hours = (
        get_site_readings(filtered, stations, "airt").select("site_id", "dt").distinct()
    )
    unfilled = with_site(gaps.join(filled, ["sta", "dt"], "left_anti"), stations)
    fallback_gaps = unfilled.join(site_hours, ["site_id", "dt"], "left_semi").select(
        "sta", "dt"
    )
    return filled.unionByName(select_best_estimates(fallback_gaps, ranked_peers))


def _select_airt_readings(filtered: DataFrame) -> DataFrame:
    return filter_not_null(filtered, "dt", "airt").select("sta", "dt", "airt")


def _compute_pair_sums(
    readings: DataFrame, stations: DataFrame, tile_stations: int
) -> DataFrame:
    """Compute the regression sums once per pair with shared hours (x: peer, y: station)."""
    site_stations = filter_not_null(stations, "site_id").select("sta", "site_id")
    tile_counts = site_stations.groupBy("site_id").agg(
        F.ceil(F.count("*") / tile_stations).alias("tiles")
    )
    tiles = site_stations.join(tile_counts, "site_id").withColumn(
        "tile", F.pmod(F.xxhash64("sta"), "tiles")
    )
    replicated_readings = (
        join_lookup(readings, tiles, ["sta"], "inner", ["dt"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("hour_no", to_epoch_hours(F.col("dt")))
        .select(
            "site_id",
            block_of(F.col("hour_no")).alias("block"),
            F.least("tile", "other").alias("first_tile"),
            F.greatest("tile", "other").alias("second_tile"),
            "tile",
            "sta",
            "hour_no",
            "airt",
        )
    )

    def to_matrices(pdf: pd.DataFrame, hours: np.ndarray) -> tuple[np.ndarray, ...]:
        station_ids, station_idx = np.unique(pdf["sta"], return_inverse=True)
        mask, values = np.zeros((2, len(station_ids), len(hours)))
        indices = station_idx, np.searchsorted(hours, pdf["hour_no"])
        mask[indices], values[indices] = 1.0, pdf["airt"]
        return station_ids, mask, values

    def compute_tile_sums(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        first_tile, second_tile = key[2:]
        hours = np.unique(pdf["hour_no"])
        station_ids, has_y, y = to_matrices(pdf[pdf["tile"] == first_tile], hours)
        peer_ids, has_x, x = to_matrices(pdf[pdf["tile"] == second_tile], hours)
        products = {
            "n": has_y @ has_x.T,
            "x": has_y @ x.T,
            "y": y @ has_x.T,
            "xx": has_y @ (x * x).T,
            "yy": (y * y) @ has_x.T,
            "xy": y @ x.T,
        }
        shared_hours = products["n"]
        i, j = np.nonzero(
            np.triu(shared_hours, 1) if first_tile == second_tile else shared_hours
        )
        sums = {name: product[i, j] for name, product in products.items()}
        return pd.DataFrame({"sta": station_ids[i], "peer_sta": peer_ids[j], **sums})

    return (
        replicated_readings.groupBy("site_id", "block", "first_tile", "second_tile")
        .applyInPandas(compute_tile_sums, _PAIR_SUMS_SCHEMA)
        .groupBy("sta", "peer_sta")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
