"""Static range asymmetric numeral system (rANS) coding of token ids.

Based on Duda (2013), with interleaved states as in Giesen (2014). A block's symbols are assigned
round-robin to coder states that share one stream of 32-bit words, so each step is vectorized over
all states. An encoded block contains the final states, as 64-bit integers, followed by the words.
"""

import functools
import zlib

import numpy as np

SYMBOLS_PER_STATE = 512

_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_SPARE_BITS = 4


class FrequencyTable:
    """Symbol frequencies that sum to a power of two, shared by any number of blocks."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self._symbols = symbols.astype("<u4")
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._bits = np.uint64(int(self._frequencies.sum()).bit_length() - 1)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts indexed by token id, giving every observed id a nonzero frequency."""
        symbols = np.flatnonzero(counts)
        total = 1 << len(symbols).bit_length() + _SPARE_BITS
        scaled_cdf = np.cumsum(counts[symbols]) * (total - len(symbols)) // counts.sum()
        return cls(symbols, np.diff(scaled_cdf, prepend=0) + 1)

    @classmethod
    def from_bytes(cls, content: bytes) -> "FrequencyTable":
        """Deserialize a table written by `to_bytes`."""
        deltas, frequencies = np.frombuffer(zlib.decompress(content), "<u4").reshape(
            2, -1
        )
        return cls(np.cumsum(deltas), frequencies)

    def to_bytes(self) -> bytes:
        """Serialize the delta-encoded symbols and then the frequencies, compressed with zlib."""
        deltas = np.diff(self._symbols.astype(np.int64), prepend=0)
        return zlib.compress(np.array([deltas, self._frequencies], "<u4").tobytes())

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as one block. Decoding needs only this table and the token count."""
        entries = self._entry_of_id[ids]
        n_states = _state_count(len(ids))
        states = np.full(n_states, _STATE_LOWER_BOUND)
        renorm_shift = np.uint64(63) - self._bits
        words = []
        for start in reversed(range(0, len(ids), n_states)):
            entry = entries[start : start + n_states]
            state = states[: len(entry)]
            frequency = self._frequencies[entry]
            renorm_indices = np.flatnonzero(state >> renorm_shift >= frequency)
            words.append(state[renorm_indices].astype("<u4"))
            state[renorm_indices] >>= _WORD_BITS
            quotient = state // frequency
            state += (
                (quotient << self._bits) - quotient * frequency + self._starts[entry]
            )
        return b"".join([states.astype("<u8"), *reversed(words)])

    def decode(self, block: bytes, length: int) -> np.ndarray:
        """Decode `length` token ids from a block. Raise ValueError if the block is corrupt."""
        n_states = _state_count(length)
        states = np.frombuffer(block, "<u8", n_states).copy()
        words = np.frombuffer(block, "<u4", offset=states.nbytes)
        slot_mask = (np.uint64(1) << self._bits) - np.uint64(1)
        entries = np.empty(length, np.intp)
        words_read = 0
        for start in range(0, length, n_states):
            entry = entries[start : start + n_states]
            state = states[: len(entry)]
            slot = state & slot_mask
            entry[:] = self._entry_of_slot[slot.view(np.int64)]
            state[:] = (
                self._frequencies[entry] * (state >> self._bits)
                + slot
                - self._starts[entry]
            )
            renorm_indices = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if words_read + len(renorm_indices) > len(words):
                raise ValueError("the token block ends too early")
            state[renorm_indices] = (
                state[renorm_indices] << _WORD_BITS
                | words[words_read : words_read + len(renorm_indices)]
            )
            words_read += len(renorm_indices)
        if words_read < len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "the token block does not lead back to the coder's initial state"
            )
        return self._symbols[entries]

    @functools.cached_property
    def _entry_of_id(self) -> np.ndarray:
        entries = np.full(int(self._symbols[-1]) + 1, len(self._symbols))
        entries[self._symbols] = np.arange(len(self._symbols))
        return entries

    @functools.cached_property
    def _entry_of_slot(self) -> np.ndarray:
        entries = np.arange(
            len(self._symbols), dtype=np.min_scalar_type(len(self._symbols))
        )
        return np.repeat(entries, self._frequencies.view(np.int64))


def _state_count(length: int) -> int:
    return max(1, -(-length // SYMBOLS_PER_STATE))
