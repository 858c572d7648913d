"""Apply all checks that reject individual readings to the filtered table.

Every check evaluates the original values, so none depends on what another has rejected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.functions.clock import from_epoch_hours, to_epoch_hours
from stationqc.functions.logic import any_of
from stationqc.operators import sensors
from stationqc.operators.peers import find_peer_outliers
from stationqc.operators.reshape import measure_position
from stationqc.operators.review import expand_notes_to_hours, with_flag_bitmasks
from stationqc.operators.series import explode_range
from stationqc.schemas import HOUR_IDS, MEASURES

# Rejection reasons in alphabetical order, each mapped to the measures it can apply to.
MEASURES_BY_REASON = {
    "note": MEASURES,
    "order": {name for pair in sensors.ORDERED_PAIRS for name in pair},
    "peer": ("airt",),
    "spike": tuple(sensors.SPIKE_LIMITS),
    "stuck": sensors.STUCK_CHECK_MEASURES,
}


def with_rejection_flags(
    filtered_df: DataFrame, notes_df: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add one bitmask column per rejection reason, with a bit set for each rejected measure."""
    run_bounds = to_epoch_hours(F.col("start_dt")), to_epoch_hours(F.col("end_dt"))
    stuck_hours_df = explode_range(
        sensors.find_stuck_runs(filtered_df), *run_bounds, "hour_no"
    )
    flag_dfs = {
        "note": expand_notes_to_hours(filtered_df, notes_df),
        "peer": find_peer_outliers(filtered_df, stations).withColumn(
            "variable", F.lit("airt")
        ),
        "spike": sensors.detect_spikes(filtered_df),
        "stuck": stuck_hours_df.withColumn("dt", from_epoch_hours(F.col("hour_no"))),
    }
    order_violation_masks = (
        F.when(
            F.col(low) > F.col(high), _measure_bitmask(low) | _measure_bitmask(high)
        ).otherwise(0)
        for low, high in sensors.ORDERED_PAIRS
    )
    order_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), order_violation_masks)
    return with_flag_bitmasks(filtered_df, flag_dfs).withColumn("order", order_mask)


def build_screened_table(flagged_df: DataFrame) -> DataFrame:
    """Replace rejected readings with null and list them in `rejected` as measure:reason pairs."""
    rejection_conditions = {
        (name, reason): F.col(name).isNotNull()
        & (F.col(reason).bitwiseAND(_measure_bitmask(name)) != 0)
        for name in MEASURES
        for reason, measures in MEASURES_BY_REASON.items()
        if name in measures
    }

    def nullify_if_rejected(name: str) -> Column:
        conditions = (
            condition
            for (measure, _), condition in rejection_conditions.items()
            if measure == name
        )
        return F.when(~any_of(conditions), F.col(name)).alias(name)

    labels = (
        F.when(condition, ":".join(pair))
        for pair, condition in rejection_conditions.items()
    )
    rejected = F.concat_ws(",", *labels).alias("rejected")
    return flagged_df.select(*HOUR_IDS, *map(nullify_if_rejected, MEASURES), rejected)


def get_rejected_readings(flagged_df: DataFrame) -> DataFrame:
    """Return one row per rejected reading, with `HOUR_IDS`, `variable`, `value` and `reasons`."""
    bit_position = measure_position()
    reasons = (
        F.when(F.bit_get(reason, bit_position) == 1, reason)
        for reason in MEASURES_BY_REASON
    )
    return (
        flagged_df.filter(F.greatest(*MEASURES_BY_REASON) > 0)
        .unpivot([*HOUR_IDS, *MEASURES_BY_REASON], list(MEASURES), "variable", "value")
        .select(
            *HOUR_IDS, "variable", "value", F.concat_ws(",", *reasons).alias("reasons")
        )
        .filter(F.col("value").isNotNull() & (F.col("reasons") != ""))
    )


def _measure_bitmask(measure: str) -> int:
    return 2 << MEASURES.index(measure)
