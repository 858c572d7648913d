"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The sample consists of the positions whose remainder is in the difference cover, and is ranked
first. For any two suffixes, some common shift of less than one period puts both on sample
positions, so suffixes that share a one-period prefix can be compared by their sample ranks.
Suffixes are then sorted one bucket at a time, which limits working memory to the sample and a
single bucket.

Suffixes are ordered only by their first `depth` bytes, which is sufficient for finding repeats.
"""

import itertools
from collections.abc import Iterator

import numpy as np

from stationqc.llm import arrays

# A minimal difference cover modulo 64: every remainder is the difference of two of its members.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_IN_COVER = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_SHIFTED_IN_COVER = _IN_COVER[
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD
]
_STEPS_TO_SAMPLE = (_SHIFTED_IN_COVER[:, None] & _SHIFTED_IN_COVER[None, :]).argmax(
    axis=2
)
_SPLITTER_SPACING = 61


class SuffixOrdering:
    """Partially sorted suffix positions. `leads` marks the start of each group of equal keys."""

    def __init__(self, positions: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys)
        self.positions = positions[order]
        self.leads = arrays.run_start_mask(keys[order])
        self.tied = np.arange(len(positions))
        self.keep_tied()

    def keep_tied(self, unresolved_mask: np.ndarray | bool = True) -> None:
        """Filter `tied`, the indices still to be sorted, to unresolved groups of two or more."""
        is_group_start = self.leads[self.tied]
        self.tied = self.tied[
            ~(is_group_start & np.append(is_group_start[1:], True)) & unresolved_mask
        ]

    def split(self, keys: np.ndarray) -> None:
        """Sort each tied group by `keys` (one per tied index), which is also reordered in place."""
        is_group_start = self.leads[self.tied]
        changes_within_group = arrays.run_start_mask(keys) & ~is_group_start
        if not changes_within_group.any():
            return
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[changes_within_group]] = True
        indices_to_sort = np.flatnonzero(needs_sort[group_ids])
        order = indices_to_sort[
            np.lexsort((keys[indices_to_sort], group_ids[indices_to_sort]))
        ]
        self.positions[self.tied[indices_to_sort]] = self.positions[self.tied[order]]
        keys[indices_to_sort] = keys[order]
        self.leads[self.tied[arrays.run_start_mask(keys)]] = True


class SuffixSorter:
    """Sorts selected suffixes of a text by their first `depth` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        self._words = arrays.sliding_uint64(text, padding=depth + 2 * COVER_PERIOD)
        # Prefix length covered by a rank. It must fit within `depth` after any shift to the sample.
        self._rank_depth = (
            max(0, depth - COVER_PERIOD + 1) // COVER_PERIOD * COVER_PERIOD
        )
        self._ranks = self._rank_sample(len(text)) if self._rank_depth else None

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[SuffixOrdering]:
        """Yield the sorted suffixes one bucket at a time. Each needs at least `depth` bytes."""
        prefixes = self._bytes(suffixes, 0, self._depth)
        spacing = min(_SPLITTER_SPACING, bucket_size)
        splitters = np.unique(np.sort(prefixes[::spacing])[:: bucket_size // spacing])[
            1:
        ]
        for lower, upper in itertools.pairwise([0, *splitters.tolist(), 2**64]):
            bucket_indices = np.flatnonzero(
                (prefixes >= np.uint64(lower)) & (prefixes <= np.uint64(upper - 1))
            )
            if not len(bucket_indices):
                continue
            bucket = SuffixOrdering(suffixes[bucket_indices], prefixes[bucket_indices])
            if self._rank_depth:
                self._split_by_bytes(bucket, COVER_PERIOD)
                self._split_by_ranks(bucket)
            else:
                self._split_by_bytes(bucket, self._depth)
            yield bucket

    def _bytes(self, positions: np.ndarray, offset: int, end: int) -> np.ndarray:
        """Return up to eight bytes of each suffix from `offset` as order-preserving integers."""
        return arrays.keep_low_bytes(
            self._words[offset:][positions], end - offset
        ).byteswap()

    def _split_by_bytes(self, ordering: SuffixOrdering, end: int) -> None:
        for offset in range(8, end, 8):
            ordering.split(self._bytes(ordering.positions[ordering.tied], offset, end))
            ordering.keep_tied()

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sample suffixes by one period of bytes, then refine by prefix doubling."""
        sample = np.add.outer(
            np.arange(0, size, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        ordering = SuffixOrdering(sample, self._bytes(sample, 0, COVER_PERIOD))
        self._split_by_bytes(ordering, COVER_PERIOD)
        ranks = np.zeros(
            len(sample) + self._rank_depth // COVER_PERIOD * len(DIFFERENCE_COVER),
            np.int32,
        )
        active_indices = np.arange(len(sample))
        depth = COVER_PERIOD
        while True:
            group_starts = np.maximum.accumulate(
                active_indices * ordering.leads[active_indices]
            )
            ranks[_sample_index(ordering.positions[active_indices])] = group_starts
            step = min(depth, self._rank_depth - depth)
            active_indices = ordering.tied
            if not step or not len(active_indices):
                return ranks
            ordering.split(
                ranks[_sample_index(ordering.positions[active_indices] + step)]
            )
            ordering.keep_tied()
            depth += step

    def _split_by_ranks(self, ordering: SuffixOrdering) -> None:
        """Three-way quicksort all tied groups at once. Suffixes equal to a pivot are resolved."""
        while len(ordering.tied):
            positions = ordering.positions[ordering.tied]
            group_offsets = np.append(
                np.flatnonzero(ordering.leads[ordering.tied]), len(positions)
            )
            pivots = np.repeat(
                positions[(group_offsets[:-1] + group_offsets[1:]) // 2],
                np.diff(group_offsets),
            )
            non_pivots = np.flatnonzero(positions != pivots)
            signs = np.zeros(len(positions), np.int8)
            signs[non_pivots] = self._compare(positions[non_pivots], pivots[non_pivots])
            ordering.split(signs)
            ordering.keep_tied(signs != 0)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes known to share a one-period prefix, returning -1, 0 or 1."""
        steps = _STEPS_TO_SAMPLE[left % COVER_PERIOD, right % COVER_PERIOD]
        ranks = self._ranks
        signs = np.sign(
            ranks[_sample_index(left + steps)] - ranks[_sample_index(right + steps)]
        )
        for offset in range(self._rank_depth, self._depth, 8):
            ties = np.flatnonzero(signs == 0)
            left_keys, right_keys = (
                self._bytes(side[ties], offset, self._depth) for side in (left, right)
            )
            signs[ties] = (left_keys > right_keys).view(np.int8) - (
                left_keys < right_keys
            ).view(np.int8)
        return signs


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // COVER_PERIOD
    return (
        periods * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions - periods * COVER_PERIOD]
    )
