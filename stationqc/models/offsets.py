"""Least-squares estimates of each station's constant temperature offset from its site.

A reading is modelled as a site-hour effect plus a station offset. Unlike a difference of simple
means, this is not biased when stations cover different periods.

Eliminating the site-hour effects leaves a linear system in the offsets. The system depends on an
hour only through its `roster`, the set of stations that reported in that hour, so the readings are
first aggregated into a bipartite graph with one edge per roster and station. Small sites are solved
directly in a single task. Larger sites use a distributed conjugate gradient solver.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.operators.joins import join_lookup
from stationqc.sources.scratch import materialize, release_materialized

_OFFSETS_SCHEMA = (
    "sta BIGINT, site_id BIGINT, group_sta BIGINT, hours BIGINT, offset_c DOUBLE"
)

# Convergence threshold, in degrees, for every station's mean residual per hour.
_TOLERANCE = 1e-12


def fit_offsets(readings: DataFrame, max_task_cells: int = 4_000_000) -> DataFrame:
    """Fit an offset for every station that shares at least one hour with another station.

    `readings` is the output of `get_site_readings` for airt. Stations linked by shared hours form a
    connected component, labelled by its lowest station ID, and the offsets in a component sum to 0.
    `max_task_cells` limits the size of the matrices built inside a task.
    """
    edges = materialize(_build_bipartite_edges(readings))
    num_stations = F.count_distinct("sta")
    num_rosters = F.count_distinct("roster")
    large_sites = (
        edges.groupBy("site_id")
        .agg((num_stations * F.greatest(num_stations, num_rosters)).alias("cells"))
        .where(F.col("cells") > max_task_cells)
    )
    if large_sites.isEmpty():
        return _solve_local(edges)
    small_site_edges = join_lookup(
        edges, large_sites, ["site_id"], "left_anti", ["roster"]
    )
    large_site_edges = join_lookup(
        edges, large_sites, ["site_id"], "left_semi", ["roster"]
    )
    return _solve_local(small_site_edges).unionByName(
        _solve_distributed(materialize(large_site_edges))
    )


def _build_bipartite_edges(readings: DataFrame) -> DataFrame:
    """Count `hours` and sum deviations from the site-hour mean (`excess`) by roster and station."""
    site_hour_window = Window.partitionBy("site_id", "dt")
    # Identify each roster by a 128-bit hash to avoid collecting its stations into a list.
    roster_hash = [
        F.bit_xor(F.xxhash64(F.lit(half), "sta")).over(site_hour_window).alias(half)
        for half in ("upper", "lower")
    ]
    return (
        readings.select(
            "site_id",
            "sta",
            F.struct(*roster_hash).alias("roster"),
            F.count("*").over(site_hour_window).alias("reporting"),
            (F.col("airt") - F.avg("airt").over(site_hour_window)).alias("excess"),
        )
        .where(F.col("reporting") > 1)
        .groupBy("site_id", "roster", "sta")
        .agg(F.count("*").alias("hours"), F.sum("excess").alias("excess"))
    )


def _solve_local(edges: DataFrame) -> DataFrame:
    def solve_site(site_pdf: pd.DataFrame) -> pd.DataFrame:
        stations, station_idx = np.unique(site_pdf["sta"], return_inverse=True)
        roster_idx = site_pdf.groupby(["upper", "lower"]).ngroup().to_numpy()
        hours = np.bincount(station_idx, site_pdf["hours"])
        incidence = np.zeros((roster_idx.max() + 1, len(stations)))
        incidence[roster_idx, station_idx] = np.sqrt(
            site_pdf["hours"] / np.bincount(roster_idx)[roster_idx]
        )
        adjacency = incidence.T @ incidence

        labels = np.arange(len(stations))
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = (
                np.where(adjacency > 0, labels, len(stations)).min(axis=1),
                labels,
            )

        # Adding each component's sum of offsets to its equations selects the zero-sum solution.
        system_matrix = np.diag(hours) - adjacency + (labels[:, None] == labels)
        return pd.DataFrame(
            {
                "sta": stations,
                "site_id": site_pdf["site_id"].iloc[0],
                "group_sta": stations[labels],
                "hours": hours.astype(np.int64),
                "offset_c": np.linalg.solve(
                    system_matrix, np.bincount(station_idx, site_pdf["excess"])
                ),
            }
        )

    flattened = edges.select("site_id", "roster.*", "sta", "hours", "excess")
    return flattened.groupBy("site_id").applyInPandas(solve_site, _OFFSETS_SCHEMA)


def _solve_distributed(edges: DataFrame) -> DataFrame:
    solution = materialize(
        _solve_conjugate_gradient(edges).join(_label_connected_components(edges), "sta")
    )
    component_means = solution.groupBy("group_sta").agg(F.avg("offset").alias("centre"))
    centred_offset = (F.col("offset") - F.col("centre")).alias("offset_c")
    with_means = join_lookup(solution, component_means, ["group_sta"], "inner", ["sta"])
    return with_means.select("sta", "site_id", "group_sta", "hours", centred_offset)


def _solve_conjugate_gradient(edges: DataFrame) -> DataFrame:
    """Solve for `offset`, using each station's hour count as a diagonal preconditioner."""
    hours = F.col("hours")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    state = checkpoint = materialize(
        edges.groupBy("site_id", "sta")
        .agg(F.sum("hours").alias("hours"), F.sum("excess").alias("residual"))
        .withColumns({"offset": F.lit(0.0), "direction": F.lit(0.0)})
    )
    prev_norm = float("inf")
    # Exact arithmetic needs at most one iteration per station; allow extra for rounding error.
    for _ in range(2 * state.count() + 20):
        norm, max_error = state.agg(
            F.sum(residual**2 / hours), F.max(F.abs(residual) / hours)
        ).first()
        if max_error <= _TOLERANCE:
            return state
        state = state.withColumn(
            "direction", residual / hours + direction * (norm / prev_norm)
        )
        messages = _aggregate_messages(
            edges, state, F.avg("direction"), F.sum(hours * F.col("of_roster"))
        )
        state = materialize(
            state.join(messages, "sta")
            .withColumn("image", hours * direction - F.col("of_station"))
            .drop("of_station")
        )
        release_materialized(checkpoint)
        checkpoint = state
        alpha = norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "offset": F.col("offset") + direction * alpha,
                "residual": residual - matvec * alpha,
            }
        )
        prev_norm = norm
    raise RuntimeError("the station offsets did not converge")


def _label_connected_components(edges: DataFrame) -> DataFrame:
    """Label each station with the lowest station ID in its component, using label propagation."""
    labels = materialize(
        edges.select("sta", F.col("sta").alias("group_sta")).distinct()
    )
    while True:
        min_labels = _aggregate_messages(
            edges, labels, F.min("group_sta"), F.min("of_roster")
        )
        new_labels = materialize(
            min_labels.withColumnRenamed("of_station", "group_sta")
        )
        has_converged = new_labels.subtract(labels).isEmpty()
        release_materialized(labels)
        if has_converged:
            return new_labels
        labels = new_labels


def _aggregate_messages(
    edges: DataFrame, station_values: DataFrame, roster_agg: Column, station_agg: Column
) -> DataFrame:
    """Aggregate station values by roster, then aggregate the roster results by station."""
    roster_values = (
        join_lookup(
            edges.select("roster", "sta"), station_values, ["sta"], "inner", ["roster"]
        )
        .groupBy("roster")
        .agg(roster_agg.alias("of_roster"))
    )
    return (
        edges.join(roster_values, "roster")
        .groupBy("sta")
        .agg(station_agg.alias("of_station"))
    )
