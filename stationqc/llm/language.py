"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram vector binds its letters: each letter
vector is rotated by its distance from the end, and the results are multiplied element-wise. A
text's profile bundles (sums) its n-gram vectors, and a language's prototype bundles the profiles of
its training texts. A text is assigned the language whose prototype has the highest cosine
similarity to its profile.
"""

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.llm import arrays
from stationqc.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    split_batches,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_TEXT_BYTES = 2**20
_TEXTS_AT_ONCE = 512
_GRAMS_AT_ONCE = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model: languages in alphabetical order, their prototypes and the n-gram length."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    n: int


def fit_language_profiles(
    docs: DataFrame,
    *,
    dimensions: int = 2048,
    n: int = 3,
    max_languages: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Fit one prototype per language by summing the profiles of its labelled texts.

    Partial sums are integers, so the result does not depend on partitioning. Rows with a null text
    or language are ignored, and duplicate rows are each counted. `max_languages` bounds the model
    size; exceeding it raises a ValueError.
    """

    def sum_profiles(batches: Batches):
        totals: dict[str, np.ndarray] = {}
        for batch in split_batches(batches, _TEXT_BYTES, _TEXTS_AT_ONCE):
            encoded = batch["lang"].dictionary_encode()
            profiles = compute_profiles(
                batch["text"], dimensions, n, encoded.indices.to_numpy()
            )
            for language, profile in zip(encoded.dictionary.to_pylist(), profiles):
                totals[language] = totals.get(language, 0) + profile.astype(np.int64)
        for language, total in totals.items():
            yield pa.repeat(language, dimensions), np.arange(dimensions), total

    labelled = docs.select(docs[text_col].cast("string"), docs[lang_col].cast("string"))
    labelled = labelled.toDF("text", "lang").filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} different values")
    partial_sums = map_batches(
        labelled.dropna(), sum_profiles, "lang string, dimension long, total long"
    )
    sums = (
        partial_sums.groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sums = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = sums["total"].to_numpy().reshape(-1, dimensions)
    nonzero_rows = np.flatnonzero(prototypes.any(axis=1))
    languages = sums["lang"].take(nonzero_rows * dimensions).to_pylist()
    return LanguageProfiles(tuple(languages), prototypes[nonzero_rows], n)


def identify_languages(
    docs: DataFrame,
    model: LanguageProfiles,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (cosine similarity, clipped at 0) for each row.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Duplicate rows are preserved.
    Rows with a null id are dropped, extra columns are ignored, and empty input gives empty output.
    """
    unit_prototypes = model.prototypes / np.linalg.norm(
        model.prototypes, axis=1, keepdims=True
    )
    labels = pa.array([UNDETERMINED, *model.languages])
    n = model.n

    def predict(batches: Batches):
        for batch in split_batches(batches, _TEXT_BYTES, _TEXTS_AT_ONCE):
            profiles = compute_profiles(batch["text"], unit_prototypes.shape[1], n)
            norms = np.linalg.norm(profiles, axis=1, keepdims=True)
            similarities = np.full((len(batch), len(labels)), -np.inf)
            np.divide(
                profiles @ unit_prototypes.T,
                norms,
                out=similarities[:, 1:],
                where=norms > 0,
            )
            similarities = similarities.round(12)
            scores = similarities.max(axis=1).clip(0, 1)
            yield batch["doc_id"], labels.take(similarities.argmax(axis=1)), scores

    texts = select_id_and_text(docs, id_col, text_col)
    return map_batches(texts, predict, "doc_id long, lang_pred string, score double")


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a +1/-1 vector per letter, hashed from its code point so no lookup table is needed."""
    hash_inputs = np.add.outer(code_points << 32, np.arange(dimensions)).astype(
        np.uint64
    )
    return (arrays.mix64(hash_inputs) >> np.uint64(63)).astype(np.int8) * 2 - 1


def compute_profiles(
    texts: pa.Array, dimensions: int, n: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return one profile per text, or one per group if `group_ids` assigns texts to groups."""
    group_ids = (
        np.arange(len(texts)) if group_ids is None else group_ids.astype(np.int64)
    )
    profiles = np.zeros((group_ids.max() + 1, dimensions))
    symbols, offsets = _to_normalized_code_points(texts, n)
    is_present = np.bincount(symbols) > 0
    alphabet = np.flatnonzero(is_present)
    letter_ids = (np.cumsum(is_present) - 1)[symbols]
    if len(alphabet) ** n >= 2**63:
        raise ValueError(
            f"{n}-grams are too long for an alphabet of {len(alphabet)} letters"
        )
    vectors = letter_vectors(alphabet, dimensions)
    rotated = [np.roll(vectors, n - 1 - position, axis=1) for position in range(n)]

    ngrams = np.zeros(len(letter_ids), np.int64)
    for position in range(n):
        ngrams *= len(alphabet)
        ngrams[: len(ngrams) - position] += letter_ids[position:]
    within_text = np.ones(len(ngrams), bool)
    within_text[np.subtract.outer(offsets[1:], np.arange(1, n))] = False
    row_ids = np.repeat(group_ids, np.diff(offsets) - n + 1)

    for ngram_chunk, counts in _count_ngrams(
        ngrams[within_text], row_ids, len(profiles)
    ):
        ngram_letters = np.unravel_index(ngram_chunk, (len(alphabet),) * n)
        ngram_vectors = functools.reduce(
            np.multiply, (table[ids] for table, ids in zip(rotated, ngram_letters))
        )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        exact_dtype = np.float32 if len(ngrams) < 2**24 else np.float64
        profiles[nonzero_rows] += counts[nonzero_rows].astype(
            exact_dtype
        ) @ ngram_vectors.astype(exact_dtype)
    return profiles


def _count_ngrams(
    ngrams: np.ndarray, row_ids: np.ndarray, row_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams in bounded chunks, along with their counts per row."""
    encoded = pa.array(ngrams).dictionary_encode()
    distinct_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    for start in range(0, len(distinct_ngrams), _GRAMS_AT_ONCE):
        chunk = distinct_ngrams[start : start + _GRAMS_AT_ONCE]
        in_chunk = indices < start + len(chunk)
        flat_indices = row_ids[in_chunk] * len(chunk) + (indices[in_chunk] - start)
        yield chunk, np.bincount(
            flat_indices, minlength=row_count * len(chunk)
        ).reshape(row_count, -1)
        row_ids = row_ids[~in_chunk]
        indices = indices[~in_chunk]


def _to_normalized_code_points(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, collapsing non-letter runs to one space.

    Each text is padded with `n - 1` leading spaces and one trailing space, so even a single letter
    produces n-grams.
    """
    padded = pc.binary_join_element_wise(" " * (n - 1), pc.utf8_lower(texts), " ", "")
    content = arrays.bytes_and_offsets(padded)[0].tobytes().decode()
    symbols = _build_symbol_lookup()[np.frombuffer(content.encode("utf-32-le"), "<i4")]
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask[np.add.outer(offsets[:-1], np.arange(n - 1))] = True
    return symbols[keep_mask], arrays.lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


@functools.cache
def _build_symbol_lookup() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, _SPACE)
