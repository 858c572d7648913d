"""Exact substring deduplication across a corpus, using suffix sorting (Lee et al., 2022).

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* is a minimizer: a substring
chosen from the window's content alone, so equal windows have equal anchors. The suffix array is
partitioned across Spark tasks by anchor. Adjacent windows usually share an anchor and are shuffled
together as one *segment* of text.

1. Count the anchors. An anchor that occurs once has no duplicates, so its segment is not shuffled.
2. Extract the segments of all other anchors, and deduplicate them while keeping a count.
3. Repartition the windows of skewed anchors by longer anchors until every group is small.
4. Sort the suffixes in each block of segments, and emit the windows with no equal neighbour.

These windows occur exactly once, so results are never joined back on a skewed key.
Hashes only determine partitioning. Window equality is always checked on the bytes.
"""

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.llm import arrays
from stationqc.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    split_batches,
    stored,
)
from stationqc.llm.suffixes import SuffixSorter
from stationqc.sources.scratch import release_materialized

RESULT = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start: long, length: long>>, kept binary"
)

_RUNS = "anchor long, occurrences long, doc_id long, start int, count int"
_SEGMENTS = "anchor long, text binary, copies long, doc_id long, start int"
_WINDOWS = "doc_id long, start int, count int"
_TEXT_BYTES = 2 * 2**20
_CACHED_BYTES = 2**15


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, which may occur several times per run."""

    anchor: np.ndarray
    occurrences: np.ndarray
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    max_segments: int = 4096,
    block_bytes: int = 2**20,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Returns one row per document: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` and
    the `kept` bytes. Substrings are matched on the original UTF-8 input and never cross documents.
    All occurrences are removed, including overlapping ones and those within one document. Texts
    that are null, empty or shorter than `min_bytes` are unchanged; longer duplicate rows match each
    other. Rows with a null id are dropped, other columns are ignored, and empty input produces
    empty output.

    `whole_characters` expands spans to character boundaries so that `kept` is valid UTF-8.
    `max_segments` (per anchor) and `block_bytes` limit memory use and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_id_and_text(docs, id_col, text_col)
    slack = min_bytes * 2 // 3

    unique_anchor_df = stored(
        _merge_windows_by_document(_find_unique_anchor_windows(texts, min_bytes, slack))
    )
    candidates = _join_windows(
        texts.filter(F.octet_length("text") >= min_bytes), unique_anchor_df
    )
    extract_spans = functools.partial(_extract_candidate_spans, min_bytes, slack)
    segments, scratch_tables = _uncrowded(
        map_batches(candidates, extract_spans, _SEGMENTS), min_bytes, max_segments
    )

    sorted_segments = segments.repartition("anchor").sortWithinPartitions("anchor")
    find_unique = functools.partial(_find_unique_windows, min_bytes, block_bytes)
    unique_anchor_windows = unique_anchor_df.select(
        "doc_id", F.inline(F.arrays_zip("starts", "ends"))
    ).select(
        "doc_id",
        F.col("starts").alias("start"),
        (F.col("ends") - F.col("starts")).alias("count"),
    )
    unique_windows = stored(
        _merge_windows_by_document(
            unique_anchor_windows.union(
                map_batches(sorted_segments, find_unique, _WINDOWS)
            )
        )
    )
    release_materialized(unique_anchor_df, *scratch_tables)

    remove_spans = functools.partial(
        _remove_duplicate_spans, min_bytes, whole_characters
    )
    return map_batches(_join_windows(texts, unique_windows), remove_spans, RESULT)


def _join_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    # Force a sort-merge join. Spark decides whether to broadcast from the size on disk, but the
    # windows grow with the corpus and are about 20 times larger in memory.
    return texts.join(windows.hint("merge"), "doc_id", "left")


def _find_unique_anchor_windows(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs only once in the corpus."""

    def find_runs(batches: Batches):
        for batch in split_batches(batches, _TEXT_BYTES):
            runs = _find_anchor_runs(
                *arrays.bytes_and_offsets(batch["text"]), length, slack
            )
            yield runs._replace(row=batch["doc_id"].to_numpy()[runs.row])

    location_aggs = (F.max(name).alias(name) for name in ("doc_id", "start", "count"))
    by_anchor = map_batches(texts, find_runs, _RUNS).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        F.sum("occurrences").alias("occurrences"), *location_aggs
    )
    return anchor_counts.filter(F.col("occurrences") == 1)


def _merge_windows_by_document(windows: DataFrame) -> DataFrame:
    """Collect each document's disjoint window runs as `starts` and `ends`, merging adjacent ones."""
    by_document = windows.repartition("doc_id").groupBy("doc_id")
    boundaries = by_document.agg(
        F.collect_list("start").alias("starts"),
        F.collect_list(F.col("start") + F.col("count")).alias("ends"),
    )
    return boundaries.select(
        "doc_id",
        F.sort_array(F.array_except("starts", "ends")).alias("starts"),
        F.sort_array(F.array_except("ends", "starts")).alias("ends"),
    )


def _uncrowded(
    segments: DataFrame, length: int, max_segments: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Deduplicate segments and split skewed anchors. Return the segments and their scratch tables.

    In the worst case an anchor grows to the full window length, so all its windows are identical.
    """
    slack = length * 2 // 3
    balanced_dfs = []
    scratch_tables = []
    while True:
        location_aggs = (F.max(name).alias(name) for name in ("doc_id", "start"))
        grouped = segments.groupBy("anchor", "text")
        deduplicated = stored(
            grouped.agg(F.sum("copies").alias("copies"), *location_aggs)
        )
        segment_counts = deduplicated.groupBy("anchor").count()
        skewed_anchors = stored(
            segment_counts.filter(F.col("count") > max_segments).select("anchor")
        )
        scratch_tables += [deduplicated, skewed_anchors]
        if not slack or skewed_anchors.isEmpty():
            return (
                functools.reduce(DataFrame.unionByName, [*balanced_dfs, deduplicated]),
                scratch_tables,
            )
        balanced_dfs.append(deduplicated.join(skewed_anchors, "anchor", "left_anti"))
        slack //= 4
        skewed_segments = deduplicated.join(
            skewed_anchors, "anchor", "left_semi"
        ).repartition("text")
        segments = map_batches(
            skewed_segments,
            functools.partial(_split_by_anchor, length, slack),
            _SEGMENTS,
        )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, slack: int
) -> _AnchorRuns:
    """Group each text's windows into runs by anchor. Anchors are `length - slack` bytes long."""
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    anchor_offsets = _find_anchor_offsets(data, length, slack)
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start[:-1])
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), window_ends[rows])
    starts, ends, rows = (column[starts < ends] for column in (starts, ends, rows))
    anchors = arrays.hash_spans(
        data, starts + anchor_offsets[starts], np.full(len(starts), length - slack)
    )

    # Periodic text repeats the same anchor, so merge those runs, up to one window length.
    starts, ends = starts - offsets[rows], ends - offsets[rows]
    is_group_start = (
        arrays.run_start_mask(anchors)
        | arrays.run_start_mask(rows)
        | arrays.run_start_mask(starts // length)
    )
    group_offsets = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    first = group_offsets[:-1]
    last = group_offsets[1:] - 1
    count = ends[last] - starts[first]
    return _AnchorRuns(
        anchors[first].view(np.int64),
        np.diff(group_offsets),
        rows[first],
        starts[first],
        count,
    )


def _find_anchor_offsets(data: np.ndarray, length: int, slack: int) -> np.ndarray:
    """Return the anchor's offset within each window, which is the position of the minimum hash."""
    words = arrays.sliding_uint64(data, padding=slack)
    positions = np.arange(_CACHED_BYTES + slack, dtype=np.uint32)
    anchor_offsets = np.empty(len(data), np.uint32)
    for start in range(0, len(data), _CACHED_BYTES):
        count = min(_CACHED_BYTES, len(data) - start)
        keys = arrays.keep_low_bytes(
            words[start : start + count + slack], length - slack
        )
        keys *= arrays.GOLDEN_RATIO_64
        # Store the position in the low 32 bits so that the leftmost hash is chosen on ties.
        keys.view(np.uint32)[::2] = positions[: len(keys)]
        covered = 1
        while covered <= slack:
            step = min(covered, slack + 1 - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        anchor_offsets[start : start + count] = (
            keys.view(np.uint32)[::2] - positions[:count]
        )
    return anchor_offsets


def _complement_windows(
    batch: pa.RecordBatch, text_lengths: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return the row, start and end of each window run not covered by `starts` and `ends`."""
    run_counts = batch["starts"].value_lengths().fill_null(0).to_numpy()
    run_offsets = arrays.lengths_to_offsets(run_counts)
    window_counts = text_lengths - length + 1
    rows = np.repeat(np.arange(len(batch)), run_counts + 1)
    starts = np.insert(
        batch["ends"].flatten().to_numpy().astype(np.int64), run_offsets[:-1], 0
    )
    ends = np.insert(
        batch["starts"].flatten().to_numpy().astype(np.int64),
        run_offsets[1:],
        window_counts,
    )
    ends = np.minimum(ends, window_counts[rows])
    return [column[starts < ends] for column in (rows, starts, ends)]


def _extract_candidate_spans(length: int, slack: int, batches: Batches):
    for batch in split_batches(batches, _TEXT_BYTES):
        data, offsets = arrays.bytes_and_offsets(batch["text"])
        rows, starts, ends = _complement_windows(batch, np.diff(offsets), length)
        regions = {
            "text": _extract_substrings(
                data, offsets[rows] + starts, ends - starts + length - 1
            ),
            "copies": np.ones(len(rows), np.int64),
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
        }
        yield from _split_by_anchor(length, slack, [pa.record_batch(regions)])


def _split_by_anchor(length: int, slack: int, batches: Batches):
    # Segments overlap more as slack decreases, so shrink the input batches to limit output size.
    for batch in split_batches(batches, _TEXT_BYTES * (slack + 1) // length):
        data, offsets = arrays.bytes_and_offsets(batch["text"])
        runs = _find_anchor_runs(data, offsets, length, slack)
        yield (
            runs.anchor,
            _extract_substrings(
                data, offsets[runs.row] + runs.start, runs.count + length - 1
            ),
            batch["copies"].take(runs.row),
            batch["doc_id"].take(runs.row),
            batch["start"].to_numpy()[runs.row] + runs.start,
        )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    content = data.tobytes()
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([content[start:end] for start, end in spans], pa.binary())


def _rebatch_by_anchor(batches: Batches, block_bytes: int) -> Batches:
    """Rebatch segments sorted by anchor so that no anchor is split across blocks."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches(batches, block_bytes):
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if (
            last_anchor_start
            or pending
            and pending[-1]["anchor"][-1].as_py() != anchors[-1]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_unique_windows(length: int, block_bytes: int, batches: Batches):
    for block in _rebatch_by_anchor(batches, block_bytes):
        data, offsets = arrays.bytes_and_offsets(block["text"])
        suffixes = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        is_unique = np.zeros(len(data), bool)
        for bucket in SuffixSorter(data, length).sorted_buckets(suffixes):
            is_unique[
                bucket.positions[bucket.leads & np.append(bucket.leads[1:], True)]
            ] = True
        is_unique &= np.repeat(block["copies"].to_numpy() == 1, np.diff(offsets))
        starts, counts, span_offsets = arrays.find_flagged_spans(is_unique, offsets)
        rows = arrays.offsets_to_parent_indices(span_offsets)
        starts_in_doc = starts - offsets[rows] + block["start"].to_numpy()[rows]
        yield block["doc_id"].take(rows), starts_in_doc, counts


def _remove_duplicate_spans(length: int, whole_characters: bool, batches: Batches):
    for batch in split_batches(batches, _TEXT_BYTES):
        data, offsets = arrays.bytes_and_offsets(batch["text"])
        rows, starts, ends = _complement_windows(batch, np.diff(offsets), length)
        is_removed = np.zeros(len(data), bool)
        for start, end in zip(
            offsets[rows] + starts, offsets[rows] + ends + length - 1
        ):
            is_removed[
                slice(
                    *(
                        _expand_to_utf8_boundaries(data, start, end)
                        if whole_characters
                        else (start, end)
                    )
                )
            ] = True
        starts, lengths, span_offsets = arrays.find_flagged_spans(is_removed, offsets)
        starts_in_doc = starts - offsets[arrays.offsets_to_parent_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts_in_doc, lengths], ["start", "length"]
        )
        cumulative_removed = arrays.lengths_to_offsets(lengths)[span_offsets]
        yield (
            batch["doc_id"],
            np.diff(offsets),
            np.diff(cumulative_removed),
            arrays.list_array(spans, span_offsets),
            arrays.binary_array(data[~is_removed], offsets - cumulative_removed),
        )


def _expand_to_utf8_boundaries(data: np.ndarray, start: int, end: int) -> Iterator[int]:
    """Yield `start` and `end`, each moved outwards until it is not on a UTF-8 continuation byte."""
    for boundary, step in ((start, -1), (end, 1)):
        positions = itertools.count(boundary, step)
        yield next(
            pos
            for pos in positions
            if not 0 < pos < len(data) or data[pos] & 0xC0 != 0x80
        )
