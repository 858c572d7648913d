"""Audit counts and data profiles that show how each cleaning step affects the records.

The count functions run in a single pass. They accept parsed records, either with duplicates or as
returned by `deduplicate_with_counts`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import VALID_RANGES, Ranges
from stationqc.functions.clock import is_on_the_hour
from stationqc.functions.literals import create_literal_df
from stationqc.functions.numbers import total
from stationqc.functions.readings import is_sentinel
from stationqc.operators.joins import join_null_safe
from stationqc.operators.logs import attach_ranges
from stationqc.operators.parsing import (
    is_blank,
    prefilter_by_year,
    name_columns,
    parse_lines,
    source_order,
)
from stationqc.operators.quantiles import describe_counts, value_counts
from stationqc.operators.records import (
    LEADING_FIELDS,
    dedup_first_by_key,
    drop_invalid_keys,
    has_valid_key,
    is_rain_record,
    with_full_record_flag,
)
from stationqc.operators.reshape import to_long
from stationqc.operators.selection import filter_year, top_n_per_group, preview
from stationqc.schemas import (
    AUDIT_COUNTS,
    FIELD_LABELS,
    FIELDS,
    LINE_KEY,
    MEASURES,
    RECORD_KEY,
)
from stationqc.sources.scratch import materialize

_COUNT_COLUMNS = ("lines", "records", "rain_records", "hourly_records")


def count_duplicates(records: DataFrame) -> DataFrame:
    """Return one row with the counts before and after deduplication, and their difference."""
    rows_before = total("lines")
    rows_after = F.count("*")
    return _count_by_record(records).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("duplicates_removed"),
    )


def count_record_types(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct `records`, `rain_records` and `hourly_records`, grouped by `keys`."""
    count_columns = ("records", "rain_records", "hourly_records")
    group_counts = _count_by_leading_fields(records)
    return group_counts.groupBy(*keys).agg(
        *(total(name).alias(name) for name in count_columns)
    )


def reconcile_split(records: DataFrame) -> DataFrame:
    """Return one row showing whether the rain and hourly counts sum to the distinct total."""
    counts = count_record_types(records, []).toDF(
        "total_rows", "rain_rows", "hourly_rows"
    )
    lost_rows = F.col("total_rows") - F.col("rain_rows") - F.col("hourly_rows")
    return counts.withColumns(
        {
            "lost_rows": lost_rows,
            "rows_equal": F.when(lost_rows == 0, "Yes").otherwise("No"),
        }
    )


def count_clock_values(records: DataFrame) -> DataFrame:
    """Count valid hourly record keys by `time`, before and after the on-the-hour filter."""
    hourly_keys = (
        drop_invalid_keys(records)
        .groupBy(*LEADING_FIELDS)
        .agg(F.bool_or(is_rain_record()).alias("has_rain"))
        .filter(~F.col("has_rain"))
        .select(*RECORD_KEY)
        .distinct()
    )
    return hourly_keys.groupBy("time").agg(
        F.count("*").alias("rows_before"),
        F.count_if(is_on_the_hour(F.col("time"))).alias("rows_after"),
    )


def count_records_by_stage(records: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count the records remaining after each of the seven cleaning stages, one row per stage."""
    stages = _stage_count_exprs(years)
    counts = _count_by_key(records).agg(
        *(total(expr).alias(name) for name, expr in stages.items())
    )
    step = F.array_position(F.lit(list(stages)), F.col("stage")).cast("int")
    stage_counts = counts.unpivot([], list(stages), "stage", "row_count")
    return stage_counts.select(step.alias("step"), "stage", "row_count")


def audit_records(records: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute all of the counts above in one pass, as rows of `section`, `item` and `row_count`.

    The `stage`, `duplicates` and `split` sections always include all of their items. The `year`,
    `station`, `station_hourly` and `time` sections have an item per observed value (NA for null).
    """
    stages = _stage_count_exprs(years)
    in_years = F.col("year").isin(*years)
    rain_count = F.when(in_years, F.col("rain_records"))
    fixed_counts = {
        **{("stage", name): expr for name, expr in stages.items()},
        ("duplicates", "duplicates_removed"): stages["read"] - stages["deduplicated"],
        ("split", "total_rows"): stages["in_year"],
        ("split", "rain_rows"): rain_count,
        ("split", "hourly_rows"): stages["hourly"],
        ("split", "lost_rows"): stages["in_year"] - rain_count - stages["hourly"],
    }
    counts_by_value = {
        ("year", "year"): stages["deduplicated"],
        ("station", "sta"): stages["in_year"],
        ("station_hourly", "sta"): stages["hourly"],
        ("time", "time"): stages["one_per_key"],
    }
    metrics = [
        (section, F.lit(item), expr) for (section, item), expr in fixed_counts.items()
    ]
    metrics += [
        (section, F.coalesce(F.col(field).cast("string"), F.lit("NA")), expr)
        for (section, field), expr in counts_by_value.items()
    ]
    return _sum_audit_counts(_count_by_key(records), metrics, list(fixed_counts))


def audit_flags(error_log: DataFrame) -> DataFrame:
    """Count the error log's cells by flag type to build the audit's `flags` section."""
    flag_counts = {
        "out_of_range": F.col("out_of_range_flag"),
        "missing": F.col("missing_flag") - F.col("out_of_range_flag"),
        "not_collected": F.col("not_collected_flag"),
    }
    metrics = [("flags", F.lit(flag), expr) for flag, expr in flag_counts.items()]
    return _sum_audit_counts(
        error_log, metrics, [("flags", flag) for flag in flag_counts]
    )


def preview_records(lines: DataFrame, years: Sequence[int], n: int = 6) -> DataFrame:
    """Return the first `n` lines of each `kind`, in source order.

    `all` covers every record. `rain` and `hourly` cover the distinct records in `years`.
    """
    ordered = lines.withColumn("_ord", source_order())
    parsed = name_columns(parse_lines(prefilter_by_year(ordered, years)))
    records = materialize(with_full_record_flag(filter_year(parsed, years)))
    # The first n records of a kind fall in its first n groups of equal leading fields. Finding
    # those groups shuffles only a few columns, and only their records need a full-row comparison.
    group_key = [*LEADING_FIELDS, "_full"]
    first_per_group = dedup_first_by_key(
        records.select(*group_key, "_ord"), LEADING_FIELDS, order=("_full", "_ord")
    )
    first_groups = top_n_per_group(
        first_per_group, ["_full"], ["_ord"], n, "_rank"
    ).select(group_key)
    candidates = join_null_safe(
        records, F.broadcast(first_groups), group_key, "left_semi"
    )

    overall_preview = preview(ordered.filter(~is_blank()), ["_ord"], n)
    combined = (
        dedup_first_by_key(candidates, FIELDS)
        .select(
            *ordered.columns,
            F.when(F.col("_full"), "hourly").otherwise("rain").alias("kind"),
        )
        .unionByName(overall_preview.withColumn("kind", F.lit("all")))
    )
    first_lines = top_n_per_group(combined, ["kind"], ["_ord"], n, "position")
    return first_lines.select("kind", "position", *LINE_KEY, "line")


def profile_columns(
    hourly: DataFrame, ranges: Ranges = VALID_RANGES, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute counts, min, max, mean and exact quartiles of each measure, `raw` and `filtered`."""
    # Zero-weight placeholders ensure every measure appears in the output, even for empty input.
    placeholders = create_literal_df(
        hourly.sparkSession,
        [(name, None, 0) for name in columns],
        "variable STRING, value DOUBLE, weight BIGINT",
    )
    counts = value_counts(to_long(hourly, [], columns), ["variable"]).unionByName(
        placeholders
    )
    # Quality checks depend only on the value itself, so they can be applied after aggregation.
    value = F.col("value")
    in_range = F.col("oor_min").isNull() | value.between(
        F.col("oor_min"), F.col("oor_max")
    )
    stage_counts = (
        attach_ranges(counts, ranges)
        .withColumns(
            {"raw": value, "filtered": F.when(in_range & ~is_sentinel(value), value)}
        )
        .unpivot(["variable", "weight"], ["raw", "filtered"], "stage", "value")
    )
    return _profile_value_counts(stage_counts, ["stage", "variable"])


def profile_records(records: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the `profile_columns` statistics for each `field`, X1 to X28, at four stages.

    `all` covers every record, including duplicates. `year` covers the distinct records in `years`,
    and `rain` and `hourly` split those by record type. `rain` includes only its five fields.
    """
    in_years = F.col("year").isin(*years)
    is_full = F.col("_full")
    leading_fields_window = Window.partitionBy(*LEADING_FIELDS, "_apart")
    weights = {
        "all": F.col("lines"),
        "year": in_years,
        "rain": in_years & ~is_full,
        "hourly": in_years & F.bool_and(is_full).over(leading_fields_window),
    }
    # Only records in `years` must be co-located by leading fields; salt the rest to avoid skew.
    salt = F.when(in_years, 0).otherwise(F.hash(*FIELDS))
    weighted = with_full_record_flag(_count_by_record(records)).withColumn(
        "_apart", salt
    )
    weighted = weighted.select(
        *(
            F.col(name).cast("double").alias(label)
            for name, label in FIELD_LABELS.items()
        ),
        *(weight.cast("bigint").alias(stage) for stage, weight in weights.items()),
    )
    counts = materialize(
        weighted.unpivot(list(weights), list(FIELD_LABELS.values()), "field", "value")
        .groupBy("field", "value")
        .agg(*(F.sum(stage).alias(stage) for stage in weights))
    )
    placeholders = create_literal_df(
        records.sparkSession,
        [(label, None, *[0] * len(weights)) for label in FIELD_LABELS.values()],
        counts.schema.toDDL(),
    )
    rain_fields = [FIELD_LABELS[name] for name in LEADING_FIELDS]
    stage_counts = (
        counts.unionByName(placeholders)
        .unpivot(["field", "value"], list(weights), "stage", "weight")
        .filter(
            (F.col("weight") > 0) | (F.col("value").isNull() & (F.col("weight") == 0))
        )
        .filter((F.col("stage") != "rain") | F.col("field").isin(*rain_fields))
    )
    return _profile_value_counts(stage_counts, ["stage", "field"])


def compute_station_stats(
    filtered: DataFrame, variable: str = "bar", keys: Sequence[str] = ("sta", "year")
) -> DataFrame:
    """Compute a measure's min, max, exact median and mean per group; null if it has no values."""
    summary = describe_counts(
        value_counts(filtered, keys, variable), keys, {"median_value": 0.5}
    )
    statistics = ("min", "max", "median", "mean")
    return summary.select(
        *keys,
        *(F.col(f"{name}_value").alias(f"{variable}_{name}") for name in statistics),
    )


def _profile_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    summary = describe_counts(
        counts, keys, {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    )
    stat_columns = ("min_value", "q1", "median_value", "mean_value", "q3", "max_value")
    return summary.select(*keys, "null_count", "value_count", *stat_columns)


def _sum_audit_counts(
    df: DataFrame,
    metrics: list[tuple[str, Column, Column]],
    required_items: list[tuple[str, str]],
) -> DataFrame:
    """Sum the metrics by section and item. A null count does not create an item."""
    metric_structs = [
        F.struct(F.lit(section), item, expr).cast(f"struct<{AUDIT_COUNTS}>")
        for section, item, expr in metrics
    ]
    zeros = create_literal_df(
        df.sparkSession, [(*item, 0) for item in required_items], AUDIT_COUNTS
    )
    counts = df.select(F.inline(F.array(*metric_structs))).dropna().union(zeros)
    return counts.groupBy("section", "item").agg(F.sum("row_count").alias("row_count"))


def _stage_count_exprs(years: Sequence[int]) -> dict[str, Column]:
    """Map each stage to a `_count_by_key` row's contribution to its count, or null if dropped."""
    hourly_count = F.col("hourly_records")
    in_years = F.col("year").isin(*years)
    is_valid_hourly = in_years & has_valid_key() & (hourly_count > 0)
    return {
        "read": F.col("lines"),
        "deduplicated": F.col("records"),
        "in_year": F.when(in_years, F.col("records")),
        "hourly": F.when(in_years, hourly_count),
        "valid_key": F.when(is_valid_hourly, hourly_count),
        "one_per_key": F.when(is_valid_hourly, 1),
        "on_the_hour": F.when(is_valid_hourly & is_on_the_hour(F.col("time")), 1),
    }


def _count_by_key(records: DataFrame) -> DataFrame:
    grouped = _count_by_leading_fields(records).groupBy(*RECORD_KEY)
    return grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _count_by_record(records: DataFrame) -> DataFrame:
    if "lines" in records.columns:
        return records
    return records.groupBy(*FIELDS).agg(F.count("*").alias("lines"))


def _count_by_leading_fields(records: DataFrame) -> DataFrame:
    """Count lines and distinct records, grouped by the leading fields.

    A group has at most one distinct rain record. If it has one, none of its records are hourly.
    """
    rain_count = F.count_if(is_rain_record())
    return (
        _count_by_record(records)
        .groupBy(*LEADING_FIELDS)
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("records"),
            rain_count.alias("rain_records"),
            F.when(rain_count == 0, F.count("*")).otherwise(0).alias("hourly_records"),
        )
    )
