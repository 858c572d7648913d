"""Brute-force reference implementations of the operators, over dicts of texts keyed by ID."""

import itertools
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

Texts = dict[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, n: int = 5) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + n]) for start in starts)


def find_similar_pairs(
    texts: Texts, n: int = 5, threshold: str = "0.8"
) -> dict[tuple[int, int], int]:
    """Return the shared shingle count of each ID pair with Jaccard similarity >= `threshold`."""
    shingles = {doc_id: shingle_set(text, n) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    pairs = {}
    for left, right in itertools.combinations(sorted(shingles), 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            min_size
            and min_size * min_similarity.denominator
            >= max_size * min_similarity.numerator
        ):
            overlap = len(shingles[left] & shingles[right])
            if Fraction(overlap, min_size + max_size - overlap) >= min_similarity:
                pairs[left, right] = overlap
    return pairs


def connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def jaccard_components(texts: Texts, n: int = 5, threshold: str = "0.8") -> list[tuple]:
    roots = connected_components(texts, find_similar_pairs(texts, n, threshold))
    return sorted(
        (doc_id, len(shingle_set(text, n)), roots[doc_id])
        for doc_id, text in texts.items()
    )


def remove_repeated_spans(texts: Texts, min_length: int) -> list[tuple]:
    """Return (ID, byte count, removed byte count, removed spans, retained bytes) for each text."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def iter_windows(data):
        return (
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        )

    window_counts = Counter(
        window for data in encoded.values() for window in iter_windows(data)
    )
    rows = []
    for doc_id, data in sorted(encoded.items()):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(iter_windows(data)):
            if window_counts[window] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append((doc_id, len(data), sum(removal_mask), spans, retained_bytes))
    return rows


def exact_copies(texts: Texts) -> list[tuple]:
    """Return (ID, canonical ID, duplicate group size, whether it is retained) for each text."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )
