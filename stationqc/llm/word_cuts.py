"""Split texts into words at boundaries where the tokenizer is guaranteed to split as well.

The token ids of these words are independent of context. Each split rule is valid only for its exact
tokenizer config. A rule need not find every boundary: missing one only produces a longer word.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from stationqc.llm import arrays

# Maps (texts, added token strings) to (flattened words, per-text word offsets).
SplitRule = Callable[[pa.Array, list[str]], tuple[pa.Array, np.ndarray]]

# Words of Latin-1 letters that neither supported config normalizes or splits further.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zß-öø-ÿ]+$"
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_MARKER_PATTERN = re.compile(r"[<\[][!-~]+")

# Tokenizer configs as serialized in a tokenizer file.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_LOSSLESS_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {**_BYTE_LEVEL_CONFIG, "use_regex": True},
}
_LOWERCASE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL_CONFIG, "use_regex": False},
        ],
    },
}


def get_split_rule(config: dict) -> SplitRule | None:
    """Return the split rule for a tokenizer config, or None if texts must be encoded whole."""
    has_only_markers = all(
        _MARKER_PATTERN.fullmatch(token["content"])
        and not any(map(token.get, ADDED_TOKEN_OPTIONS))
        for token in config["added_tokens"]
    )
    if has_only_markers and not config["model"].get("dropout"):
        for required, rule in (
            (_LOWERCASE_CONFIG, _split_words_lowercase),
            (_LOSSLESS_CONFIG, _split_words_lossless),
        ):
            if all(config[key] == value for key, value in required.items()):
                return rule
    return None


def _split_words_lowercase(
    texts: pa.Array, added: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Drop ASCII whitespace, and split ASCII text around digits and at the ends of letter runs.

    An apostrophe stays attached to the following character. ASCII letters are lowercased, except
    in added tokens.
    """
    original, offsets = arrays.bytes_and_offsets(texts)
    data = arrays.lower_ascii(original)
    is_letter = _is_ascii_lowercase(data)
    is_digit = data - np.uint8(ord("0")) < 10
    is_ascii = data < 0x80
    split_mask = (is_letter[:-1] != is_letter[1:]) | is_digit[:-1] | is_digit[1:]
    split_mask &= is_ascii[:-1] & is_ascii[1:] & (data[:-1] != ord("'"))
    for start, end in _find_occurrences(original, added):
        data[start:end] = original[start:end]
        split_mask[start : end - 1] = False
    is_non_space = ~arrays.is_ascii_whitespace(data)
    _, lengths, word_offsets = arrays.find_flagged_spans(
        is_non_space, offsets, split_mask
    )
    return (
        arrays.binary_array(data[is_non_space], arrays.lengths_to_offsets(lengths)),
        word_offsets,
    )


def _split_words_lossless(
    texts: pa.Array, added: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split before ASCII whitespace runs, and between an ASCII letter and an ASCII non-letter."""
    data, offsets = arrays.bytes_and_offsets(texts)
    is_letter = _is_ascii_lowercase(arrays.lower_ascii(data))
    is_space = arrays.is_ascii_whitespace(data)
    ends_non_space_char = (data < 0x80) & ~is_space
    # Two-byte UTF-8 characters from U+00C0 onwards are never whitespace.
    ends_non_space_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    split_mask = ends_non_space_char[:-1] & is_space[1:] | is_letter[:-1] & ~is_letter[
        1:
    ] & (data[1:] < 0x80)
    for start, end in _find_occurrences(data, added):
        split_mask[start : end - 1] = False
    starts, _, word_offsets = arrays.find_flagged_spans(
        np.ones(len(data), bool), offsets, split_mask
    )
    return arrays.binary_array(data, np.append(starts, len(data))), word_offsets


def _is_ascii_lowercase(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("a")) < 26


def _find_occurrences(
    data: np.ndarray, substrings: list[str]
) -> Iterator[tuple[int, int]]:
    content = data.tobytes()
    for substring in map(str.encode, substrings):
        start = -1
        while (start := content.find(substring, start + 1)) >= 0:
            yield start, start + len(substring)
