"""Compute word n-gram (shingle) sets and count the shingles unique to each document."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stationqc.llm import arrays
from stationqc.llm.batches import Batches, map_batches, map_groups, split_batches

PROFILES_SCHEMA = "doc_id long, size long, shared long, fingerprint binary"

_MAX_BATCH_BYTES = 8 * 2**20
_FRAGMENT_CELLS_SCHEMA = (
    "fragment int, batch binary, roster binary, residues binary, holders binary"
)
_FRAGMENT_RESULTS_SCHEMA = "batch binary, roster binary, holders binary"
_DOC_METADATA_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("size", "<i8"), ("fingerprint", "V16")]
)
_DOC_INDEX_DTYPE = np.dtype("<u2")
_MULTIPLE_DOCS = np.iinfo(_DOC_INDEX_DTYPE).max


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `n`-word shingles, with offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `n` words yields a single shingle of all its words, and a text with no words yields none.
    """
    data, offsets = arrays.bytes_and_offsets(texts)
    starts, lengths, word_offsets = arrays.find_flagged_spans(
        ~arrays.is_ascii_whitespace(data), offsets
    )
    word_hashes = np.pad(
        arrays.hash_spans(arrays.lower_ascii(data), starts, lengths), (0, n)
    )
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(word_counts < n, word_counts > 0, word_counts - n + 1)
    offsets = arrays.lengths_to_offsets(shingle_counts)

    hashes = np.empty(offsets[-1], np.uint64)
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for width in range(1, n + 1):
        ngram_hashes = (
            arrays.mix64(ngram_hashes)
            + word_hashes[width - 1 : width - 1 + len(ngram_hashes)]
        )
        is_complete = np.minimum(word_counts, n) == width
        selected = ngram_hashes[
            arrays.concat_ranges(
                word_offsets[:-1][is_complete], shingle_counts[is_complete]
            )
        ]
        hashes[
            arrays.concat_ranges(offsets[:-1][is_complete], shingle_counts[is_complete])
        ] = selected

    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = arrays.run_start_mask(hashes)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return hashes[distinct_mask], arrays.lengths_to_offsets(distinct_mask)[offsets]


def shingle_lists(texts: DataFrame, n: int) -> DataFrame:
    """Return `doc_id` and an array of `shingles` for each text."""

    def compute_shingles(batches: Batches):
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            hashes, offsets = shingle_sets(batch["text"], n)
            yield batch["doc_id"], arrays.list_array(hashes.view(np.int64), offsets)

    return map_batches(texts, compute_shingles, "doc_id long, shingles array<long>")


def shingle_profiles(texts: DataFrame, n: int, num_fragments: int) -> DataFrame:
    """Return each text's shingle set `size`, `fingerprint` and upper bound on `shared` shingles.

    The hash space is range-partitioned into `num_fragments` fragments. Each batch of documents
    deduplicates its shingles and shuffles them to their fragments at six bytes each: the low 32
    bits of the hash and the document's index in the batch. Each fragment returns the document
    indices of the shingles it received only once, and these are counted per batch. Hash
    collisions can only increase `shared`.
    """

    def partition_shingles(batches: Batches):
        for batch in split_batches(batches, _MAX_BATCH_BYTES, max_rows=_MULTIPLE_DOCS):
            hashes, offsets = shingle_sets(batch["text"], n)
            doc_metadata = _serialize_doc_metadata(
                batch["doc_id"].to_numpy(), hashes, offsets
            )
            batch_id = xxhash.xxh3_128_digest(doc_metadata)
            # Send all of a task's metadata to one fragment, so a retry with different batch
            # boundaries replaces it all at once.
            yield [TaskContext.get().partitionId() % num_fragments], [batch_id], [
                doc_metadata
            ], [b""], [b""]

            order = np.argsort(hashes)
            hashes = hashes[order]
            doc_indices = arrays.offsets_to_parent_indices(offsets).astype(
                _DOC_INDEX_DTYPE
            )[order]
            is_first = arrays.run_start_mask(hashes)
            doc_indices[:-1][~is_first[1:]] = _MULTIPLE_DOCS
            hashes = hashes[is_first]
            doc_indices = doc_indices[is_first]
            fragment_ids = (
                (hashes >> np.uint64(32)) * np.uint64(num_fragments)
            ) >> np.uint64(32)
            fragment_offsets = np.append(
                np.flatnonzero(arrays.run_start_mask(fragment_ids)), len(fragment_ids)
            )
            yield (
                fragment_ids[fragment_offsets[:-1]].astype(np.int32),
                pa.repeat(batch_id, len(fragment_offsets) - 1),
                pa.repeat(b"", len(fragment_offsets) - 1),
                arrays.binary_array(hashes.astype("<u4"), fragment_offsets),
                arrays.binary_array(doc_indices, fragment_offsets),
            )

    cells_df = map_batches(
        texts, partition_shingles, _FRAGMENT_CELLS_SCHEMA
    ).repartitionById(num_fragments, "fragment")
    results_df = map_groups(
        cells_df, ["fragment"], _find_unique_shingle_docs, _FRAGMENT_RESULTS_SCHEMA
    )
    return map_groups(results_df, ["batch"], _merge_fragment_results, PROFILES_SCHEMA)


def _serialize_doc_metadata(
    doc_ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> bytes:
    doc_metadata = np.empty(len(doc_ids), _DOC_METADATA_DTYPE)
    doc_metadata["doc_id"], doc_metadata["size"] = doc_ids, np.diff(offsets)
    hash_sets = (
        hashes[start:end] for start, end in itertools.pairwise(offsets.tolist())
    )
    doc_metadata["fingerprint"] = [
        xxhash.xxh3_128_digest(hash_set) for hash_set in hash_sets
    ]
    return doc_metadata.tobytes()


def _find_unique_shingle_docs(cells: pa.RecordBatch) -> tuple:
    truncated_hashes = arrays.bytes_and_offsets(cells["residues"])[0].view("<u4")
    data, offsets = arrays.bytes_and_offsets(cells["holders"])
    doc_indices = data.view(_DOC_INDEX_DTYPE)
    pairs = np.empty((len(truncated_hashes), 2), "<u4")
    pairs[:, 0], pairs[:, 1] = (
        np.arange(len(truncated_hashes), dtype="<u4"),
        truncated_hashes,
    )
    pairs.view("<u8").ravel().sort()
    duplicate_indices = np.flatnonzero(pairs[1:, 1] == pairs[:-1, 1])
    is_unique = doc_indices != _MULTIPLE_DOCS
    is_unique[pairs[duplicate_indices, 0]] = is_unique[
        pairs[duplicate_indices + 1, 0]
    ] = False
    unique_offsets = arrays.lengths_to_offsets(is_unique)[
        offsets // _DOC_INDEX_DTYPE.itemsize
    ]
    return (
        cells["batch"],
        cells["roster"],
        arrays.binary_array(doc_indices[is_unique], unique_offsets),
    )


def _merge_fragment_results(replies: pa.RecordBatch) -> tuple:
    doc_metadata = arrays.bytes_and_offsets(replies["roster"])[0].view(
        _DOC_METADATA_DTYPE
    )
    doc_indices = arrays.bytes_and_offsets(replies["holders"])[0].view(_DOC_INDEX_DTYPE)
    shared_counts = doc_metadata["size"] - np.bincount(
        doc_indices, minlength=len(doc_metadata)
    )
    fingerprints = arrays.binary_array(
        doc_metadata["fingerprint"], np.arange(len(doc_metadata) + 1)
    )
    return (
        doc_metadata["doc_id"].copy(),
        doc_metadata["size"].copy(),
        shared_counts,
        fingerprints,
    )
