"""Window operations on long time series that avoid partition skew.

A window partitioned by station alone puts the station's entire history in one task. These helpers
split each series into time blocks, apply the window within each block, and then combine the
blocks using one or two summary rows each. Results do not depend on the block size.

A `position` is a numeric sort key for a series, such as an hour or a day number.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.session import get_shuffle_partitions

BLOCK_SIZE = 1024

Aggregate = Callable[[str], Column]


def block_of(position: Column, size: int = BLOCK_SIZE) -> Column:
    """Return the index of the block that contains `position`."""
    return F.floor(position / size)


def assign_overlapping_blocks(
    df: DataFrame,
    position: str,
    back: int = 0,
    ahead: int = 0,
    block: Callable[[Column], Column] = block_of,
) -> DataFrame:
    """Assign rows to blocks that overlap enough to evaluate a bounded window.

    A row's `_block` contains all rows up to `back` positions before it and `ahead` positions
    after it. Rows near a boundary are replicated into the adjacent block with `_own` set to false;
    filter on `_own` after applying the window.
    """
    position_col = F.col(position)
    block_ids = F.sequence(block(position_col - ahead), block(position_col + back))
    replicated_df = df.withColumn("_block", F.explode(block_ids))
    return replicated_df.withColumn("_own", F.col("_block") == block(position_col))


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row over `start` to `end` inclusive, distributing long ranges across tasks."""
    blocked_df = df.withColumn(
        "_block", F.explode(F.sequence(block_of(start), block_of(end)))
    )
    block_start = F.col("_block") * BLOCK_SIZE
    positions = F.sequence(
        F.greatest(start, block_start), F.least(end, block_start + (BLOCK_SIZE - 1))
    )
    # An explicit partition count stops AQE from coalescing the blocks, which are tiny until exploded.
    repartitioned_df = blocked_df.repartition(
        get_shuffle_partitions(df.sparkSession), *blocked_df.columns
    )
    return repartitioned_df.withColumn(output_col, F.explode(positions)).drop("_block")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, block: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key by `order_col`. `block` must be non-decreasing in that order."""
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block)
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        blocked_df.groupBy(block_keys)
        .count()
        .select(*block_keys, (cumulative_count - F.col("count")).alias("_offset"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy(block_keys).orderBy(order_col)
    )
    return (
        blocked_df.join(offsets, block_keys)
        .withColumn(output_col, row_number)
        .drop("_block", "_offset")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    values: Mapping[str, Column],
    include_own: bool = True,
    block_size: int = BLOCK_SIZE,
    next_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a column for each entry in `values` with its last non-null value up to the current row.

    Positions must be unique within a key. If `include_own` is false, the current row is excluded.
    `next_as` maps names in `values` to extra columns that get the first non-null value after the
    row. Both directions share a single shuffle and sort.
    """
    next_as = next_as or {}
    block_keys = [*keys, "_block"]
    output_cols = [*values, *next_as.values()]
    blocked_df = df.withColumns(
        {"_position": position, "_block": block_of(position, block_size), **values}
    )
    non_null_positions = {
        name: F.when(F.isnotnull(name), F.col("_position")) for name in values
    }
    block_summaries = blocked_df.groupBy(block_keys).agg(
        *(F.max_by(name, pos).alias(name) for name, pos in non_null_positions.items()),
        *(
            F.min_by(name, non_null_positions[name]).alias(next_col)
            for name, next_col in next_as.items()
        ),
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = block_summaries.select(
        *block_keys,
        *(
            F.last(name, True).over(preceding_blocks).alias(f"_inherited_{name}")
            for name in values
        ),
        *(
            _next_non_null(next_col).over(block_window).alias(f"_inherited_{next_col}")
            for next_col in next_as.values()
        ),
    )
    row_window = Window.partitionBy(block_keys).orderBy("_position")
    preceding_rows = row_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    passthrough_cols = [name for name in df.columns if name not in output_cols]
    filled_df = blocked_df.select(
        *passthrough_cols,
        "_block",
        *(F.last(name, True).over(preceding_rows).alias(name) for name in values),
        *(
            _next_non_null(name).over(row_window).alias(next_col)
            for name, next_col in next_as.items()
        ),
    )
    # Join after the window to keep the carry-over columns out of its sort.
    return filled_df.join(carryover_df, block_keys).select(
        *passthrough_cols,
        *(F.coalesce(name, f"_inherited_{name}").alias(name) for name in output_cols),
    )


def _next_non_null(col_name: str) -> Column:
    # Use `lead` because `first` over the following rows would rescan the frame for every row.
    return F.expr(f"lead(`{col_name}`) IGNORE NULLS")


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    max_step: int = 1,
    merge: Mapping[str, Aggregate] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group each key's rows into maximal runs with steps of at most `max_step` (gaps and islands).

    Positions must be unique within a key. Returns one row per run with `run_start`, `run_end`,
    `run_rows` and `previous_end`, the end of the key's previous run. `merge` maps extra columns to
    an aggregate that can be reapplied to its partial results, such as `F.sum` or `F.max`.
    """
    merge = merge or {}
    single_row_runs = df.select(
        *keys,
        *merge,
        block_of(position, block_size).alias("_block"),
        position.cast("bigint").alias("run_start"),
        position.cast("bigint").alias("run_end"),
        F.lit(None).cast("bigint").alias("previous_end"),
        F.lit(1).alias("run_rows"),
    )
    partial_runs = _merge_adjacent_runs(single_row_runs, keys, max_step, merge)

    # Only a block's first and last runs can cross a boundary. Set their `_block` to null to merge them.
    window = Window.partitionBy(*keys, "_block").orderBy("run_start")
    is_interior = (
        F.col("previous_end").isNotNull() & F.lead("run_start").over(window).isNotNull()
    )
    regrouped_runs = partial_runs.withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return _merge_adjacent_runs(regrouped_runs, keys, max_step, merge).drop("_block")


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], max_step: int, merge: Mapping[str, Aggregate]
) -> DataFrame:
    window = Window.partitionBy(*keys, "_block").orderBy("run_start")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_end = F.coalesce("previous_end", F.lag("run_end").over(window))
    starts_new_run = F.col("run_start") - F.col("previous_end") > max_step
    return (
        runs.withColumn("previous_end", previous_end)
        .withColumn("_run", F.count_if(starts_new_run).over(cumulative_window))
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min_by("previous_end", "run_start").alias("previous_end"),
            F.sum("run_rows").alias("run_rows"),
            *(aggregate(name).alias(name) for name, aggregate in merge.items()),
        )
        .drop("_run")
    )
