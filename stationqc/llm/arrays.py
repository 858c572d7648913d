"""Helpers for ragged arrays: strings or lists stored as a flat array plus segment offsets."""

import numpy as np
import pyarrow as pa
import xxhash

# Odd 64-bit multipliers with well-distributed bits: the golden ratio and a SplitMix64 constant.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_SPAN_BYTES = 512


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view and zero-based offsets for a string or binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data_buffer = values.buffers()
    offset_dtype = np.dtype(np.int64 if is_large_type else np.int32)
    offsets = np.frombuffer(
        offset_buffer,
        offset_dtype,
        len(values) + 1,
        values.offset * offset_dtype.itemsize,
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


def keep_low_bytes(words: np.ndarray, num_bytes: int | np.ndarray) -> np.ndarray:
    """Zero all but the low `num_bytes` bytes of each 64-bit word from `sliding_uint64`."""
    return words & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(32)) * GOLDEN_RATIO_64
    values = (values ^ values >> np.uint64(29)) * _MIX_MULTIPLIER
    return values ^ values >> np.uint64(32)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, deterministic across processes."""
    words = sliding_uint64(data)
    hashes = mix64(
        keep_low_bytes(words[starts], lengths)
        + lengths.astype(np.uint64) * _MIX_MULTIPLIER
    )
    active_spans = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
    bytes_hashed = 8
    while len(active_spans):
        remaining = lengths[active_spans] - bytes_hashed
        next_words = keep_low_bytes(
            words[starts[active_spans] + bytes_hashed], remaining
        )
        hashes[active_spans] = mix64(hashes[active_spans] + next_words)
        active_spans = active_spans[remaining > 8]
        bytes_hashed = bytes_hashed + 8
    for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes: 0x20, or 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def find_flagged_spans(
    flags: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find flagged runs within each segment. Return their starts, lengths and per-segment offsets.

    `split_mask` has one entry per element after the first; runs are split before marked elements.
    """
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    if split_mask is not None:
        continues_run[1:-1] &= ~split_mask
    continues_run[offsets] = False
    starts = np.flatnonzero(flags & ~continues_run[:-1])
    last_indices = np.flatnonzero(flags & ~continues_run[1:])
    return starts, last_indices + 1 - starts, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
