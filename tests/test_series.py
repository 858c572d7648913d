"""Tests that block-partitioned helpers match in-memory results regardless of block boundaries."""

from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationqc.operators import joins, series
from stationqc.operators.quantiles import describe_counts, value_counts
from tests.builders import make_df, collect_sorted

FAST_SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, database=None)

position_lists = st.lists(
    st.sets(st.integers(-30, 30), min_size=1).map(sorted), min_size=15
)
block_sizes = st.sampled_from([1, 4, 9])


def make_points_df(spark, positions_by_key):
    rows = [
        (key, pos)
        for key, positions in enumerate(positions_by_key)
        for pos in positions
    ]
    return make_df(spark, "key INT, at BIGINT", rows)


@FAST_SETTINGS
@given(
    positions_by_key=position_lists,
    block_size=block_sizes,
    max_step=st.sampled_from([1, 3, 12]),
)
def test_find_runs(spark, positions_by_key, block_size, max_step):
    expected = []
    for key, positions in enumerate(positions_by_key):
        previous_end = None
        for run in np.split(
            positions, np.flatnonzero(np.diff(positions) > max_step) + 1
        ):
            expected.append((key, run[0], run[-1], previous_end, len(run), run.sum()))
            previous_end = run[-1]
    df = make_points_df(spark, positions_by_key)
    runs_df = series.find_runs(
        df, ["key"], F.col("at"), max_step, {"at": F.sum}, block_size
    )
    assert collect_sorted(runs_df) == expected


@FAST_SETTINGS
@given(
    positions_by_key=position_lists,
    block_size=block_sizes,
    include_current=st.booleans(),
)
def test_forward_fill(spark, positions_by_key, block_size, include_current):
    expected = [
        (
            key,
            pos,
            max(
                (p for p in positions if p % 3 == 0 and p < pos + include_current),
                default=None,
            ),
        )
        for key, positions in enumerate(positions_by_key)
        for pos in positions
    ]
    pos_col = F.col("at")
    fill_exprs = {"latest": F.when(pos_col % 3 == 0, pos_col)}
    df = make_points_df(spark, positions_by_key)
    filled_df = series.forward_fill(
        df, ["key"], pos_col, fill_exprs, include_current, block_size
    )
    assert collect_sorted(filled_df) == expected


@FAST_SETTINGS
@given(positions_by_key=position_lists, block_size=block_sizes)
def test_forward_and_backward_fill(spark, positions_by_key, block_size):
    expected = [
        (
            key,
            pos,
            max((p for p in positions if p % 3 == 0 and p <= pos), default=None),
            min((p for p in positions if p % 3 == 0 and p > pos), default=None),
        )
        for key, positions in enumerate(positions_by_key)
        for pos in positions
    ]
    pos_col = F.col("at")
    fill_exprs = {"latest": F.when(pos_col % 3 == 0, pos_col)}
    df = make_points_df(spark, positions_by_key)
    filled_df = series.forward_fill(
        df,
        ["key"],
        pos_col,
        fill_exprs,
        block_size=block_size,
        next_as={"latest": "next"},
    )
    assert collect_sorted(filled_df) == expected


@FAST_SETTINGS
@given(positions_by_key=position_lists, block_size=block_sizes)
def test_row_numbers_and_overlapping_blocks(spark, positions_by_key, block_size):
    df = make_points_df(spark, positions_by_key)
    block_fn = partial(series.block_of, size=block_size)
    numbered_df = series.with_row_number(
        df, ["key"], "at", block_fn(F.col("at")), "number"
    )
    range_window = Window.partitionBy("key", "_block").orderBy("at").rangeBetween(-5, 2)
    counts_df = series.assign_overlapping_blocks(
        numbered_df, "at", 5, 2, block_fn
    ).withColumn("near", F.count("*").over(range_window))
    assert collect_sorted(counts_df.filter("_own"), "key", "at", "number", "near") == [
        (key, pos, row_number, sum(pos - 5 <= other <= pos + 2 for other in positions))
        for key, positions in enumerate(positions_by_key)
        for row_number, pos in enumerate(positions, start=1)
    ]


def test_explode_range_emits_one_row_per_position(spark):
    ranges_df = make_df(
        spark, "key INT, first INT, last INT", [(1, -1500, 2100), (2, 7, 7)]
    )
    exploded_df = series.explode_range(ranges_df, F.col("first"), F.col("last"), "at")
    assert collect_sorted(exploded_df, "key", "at") == [
        (1, pos) for pos in range(-1500, 2101)
    ] + [(2, 7)]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = [
        [1.0, 2.0, 3.0, 4.0],
        [7.5],
        [-0.0, 0.0, -1e-300, 1e300, -5.0],
        (850 + rng.normal(size=999) * 1e-6).tolist(),
        rng.integers(-3, 3, 500).astype(float).tolist(),
        rng.standard_cauchy(2000).tolist(),
    ]
    rows = [
        (key, value)
        for key, values in enumerate([*groups, []])
        for value in [*values, None]
    ]
    counts_df = value_counts(make_df(spark, "key INT, value DOUBLE", rows), ["key"])
    quantiles = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    *summaries, all_null_summary = (
        describe_counts(counts_df, ["key"], quantiles).orderBy("key").collect()
    )
    for summary, values in zip(summaries, groups, strict=True):
        assert (summary.null_count, summary.value_count) == (1, len(values))
        expected = np.quantile(values, list(quantiles.values()))
        assert [summary[name] for name in quantiles] == pytest.approx(
            expected, rel=1e-12
        )
    assert (
        all_null_summary.null_count,
        all_null_summary.value_count,
        all_null_summary.p50,
    ) == (1, 0, None)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_salted_join_when_lookup_exceeds_broadcast_threshold(
    spark, monkeypatch, how
):
    df = make_df(
        spark, "key INT, at INT", [(pos % 3 or None, pos) for pos in range(200)]
    )
    lookup_df = make_df(
        spark, "key INT, label STRING", [(1, "hot"), (2, "cold"), (5, "unused")]
    )
    monkeypatch.setattr(
        joins, "BROADCAST_BYTES", joins.estimate_size_bytes(lookup_df) - 1
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 66)
    salted_df = joins.join_lookup(df, lookup_df, ["key"], how, ["at"])
    assert salted_df.inputFiles() and collect_sorted(salted_df) == collect_sorted(
        df.join(lookup_df, "key", how)
    )
