"""Weather types from k-means on daily station temperature, humidity, wind and solar radiation."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import MIN_COMPLETE_DAY_HOURS
from stationqc.functions.literals import create_literal_df
from stationqc.operators.daily import aggregate_station_days
from stationqc.operators.selection import filter_not_null

TYPE_MEASURES = ("airt", "rh", "ms", "sol")
FEATURES = tuple(f"mean_{name}" for name in TYPE_MEASURES)

_ATTEMPTS = 20


def build_day_profiles(filtered: DataFrame) -> DataFrame:
    """Compute daily means for station-days that have all four measures in most of their hours."""
    means = {feature: F.avg(name) for feature, name in zip(FEATURES, TYPE_MEASURES)}
    days = aggregate_station_days(
        filter_not_null(filtered, *TYPE_MEASURES), hours=F.count("*"), **means
    )
    return days.filter(F.col("hours") >= MIN_COMPLETE_DAY_HOURS).drop("hours")


@dataclass(frozen=True)
class DayTypes:
    """A fitted k-means model: per-feature mean and standard deviation, and standardised centres."""

    scaling: dict[str, tuple[float, float]]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_clusters: int = 6, seed: int = 0
    ) -> "DayTypes":
        """Cluster the output of `build_day_profiles`.

        The model has fewer than `num_clusters` clusters only if there are fewer distinct profiles.
        """
        moments = profiles.agg(
            *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
        )
        scaling = {name: tuple(stats) for name, stats in zip(FEATURES, moments.first())}
        scaled = profiles.select(
            F.array(*_standardise_features(scaling)).alias("point")
        )
        distinct_points = scaled.distinct().take(num_clusters + 1)
        if len(distinct_points) <= num_clusters:
            return cls(scaling, sorted(row.point for row in distinct_points))
        points = scaled.select(array_to_vector("point").alias("features"))
        # A poor initialisation can leave a cluster empty, so retry with a different seed.
        for attempt in range(_ATTEMPTS):
            model = KMeans(
                k=num_clusters, seed=seed + attempt, maxIter=100, tol=0.01
            ).fit(points)
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                return cls(
                    scaling,
                    sorted(centre.tolist() for centre in model.clusterCenters()),
                )
        raise RuntimeError(
            f"none of {_ATTEMPTS} starts gave {num_clusters} types that all occur"
        )

    def day_type(self) -> Column:
        """Return the index of the nearest cluster centre. Clusters are ordered from cold to warm."""
        point = _standardise_features(self.scaling)
        squared_distances = [
            sum((x - c) * (x - c) for x, c in zip(point, centre))
            for centre in self.centres
        ]
        distance_array = F.array(*squared_distances).cast("array<double>")
        return (F.array_position(distance_array, F.array_min(distance_array)) - 1).cast(
            "int"
        )

    def scaling_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters, one row per feature."""
        rows = [(name, *moments) for name, moments in self.scaling.items()]
        return create_literal_df(
            spark, rows, "feature STRING, mean DOUBLE, deviation DOUBLE"
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return the standardised cluster centres, one row per day type."""
        schema = ", ".join(["day_type INT", *(f"{name} DOUBLE" for name in FEATURES)])
        rows = [(cluster_id, *centre) for cluster_id, centre in enumerate(self.centres)]
        return create_literal_df(spark, rows, schema)


def _standardise_features(scaling: dict[str, tuple[float, float]]) -> list[Column]:
    """Return each feature as a z-score, or 0 if it is constant up to rounding error."""
    return [
        (F.col(name) - mean) / stddev if stddev and stddev > 1e-9 else F.lit(0.0)
        for name, (mean, stddev) in scaling.items()
    ]
