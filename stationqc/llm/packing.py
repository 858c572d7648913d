"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece with more than `capacity / (k + 1)` and at most `capacity / k` tokens is in size class k,
and a sequence of that class holds exactly k pieces. Each partition therefore needs only one open
sequence per class and no shared state, so packing runs in a single pass without a shuffle.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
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
)
from stationqc.llm.tokens import (
    MAX_BATCH_BYTES,
    END_ID,
    TOKEN_ID_DTYPE,
    Encoder,
    BroadcastTokenizer,
)

SEQUENCES_SCHEMA = (
    "sequence_id long, size_class int, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
MIXED_CLASS = 0

_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 4096,
    classes: int = 48,
    max_padding: float = 0.03,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack every token into exactly one sequence.

    Returns one row per sequence: a unique `sequence_id`, its `size_class`, `n_tokens`, the unpadded
    `ids` as little-endian unsigned 32-bit integers, and its `pieces` in order.

    Documents are split by `compute_piece_lengths`; `max_padding=1` splits only those that exceed
    the capacity. Null or empty text produces one piece containing only `end_id`. Duplicate rows are
    packed separately. Rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1 or classes < 1:
        raise ValueError("capacity and classes must be positive")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def generate_pieces(batches: Batches, encoder: Encoder) -> Iterator[Piece]:
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], end_id)
            spans = itertools.pairwise(offsets.tolist())
            for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), spans):
                pos = start
                for length in compute_piece_lengths(
                    end - start, capacity, classes, max_padding
                ):
                    piece_ids = ids[pos : pos + length].tobytes()
                    yield Piece(doc_id, pos - start, length, end - start, piece_ids)
                    pos += length

    def pack_partitions(batches: Batches):
        for partition_id, partition_batches in itertools.groupby(
            batches, lambda batch: batch["worker"][0].as_py()
        ):
            bins = pack_harmonic_bins(
                generate_pieces(partition_batches, tokenizer.load()), capacity, classes
            )
            next_id = partition_id << 32
            while bin_batch := list(itertools.islice(bins, _SEQUENCES_PER_BATCH)):
                yield _bins_to_columns(next_id, bin_batch)
                next_id += len(bin_batch)

    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "worker", F.spark_partition_id()
    )
    return map_batches(texts, pack_partitions, SEQUENCES_SCHEMA)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with `ids` sliced to that piece's tokens."""
    exploded = sequences.select("sequence_id", "ids", F.inline("pieces"))
    start_byte = F.col("offset") * TOKEN_ID_DTYPE.itemsize + 1
    n_bytes = F.col("length") * TOKEN_ID_DTYPE.itemsize
    return exploded.withColumn(
        "ids", F.substring("ids", start_byte.cast("int"), n_bytes.cast("int"))
    )


def compute_piece_lengths(
    length: int, capacity: int, classes: int, max_padding: float
) -> Iterator[int]:
    """Yield the lengths of the pieces that a document is split into.

    If a length would leave more than `max_padding` of its slot empty, split off a piece that
    exactly fills a slot of the next class. The remainder is much shorter, so few splits are needed.
    """
    while length:
        size_class = capacity // length
        fits_slot = (
            size_class >= classes
            or size_class
            and length >= (1 - max_padding) * (capacity // size_class)
        )
        piece_length = length if fits_slot else capacity // (size_class + 1)
        yield piece_length
        length -= piece_length


def pack_harmonic_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each bin's size class and pieces as soon as the bin is full.

    The last class holds all the smallest pieces and is packed with next-fit. Bins still open at the
    end are repacked into `MIXED_CLASS` bins with first-fit decreasing.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    last_class_tokens = 0
    for piece in pieces:
        size_class = min(capacity // piece.length, classes)
        if size_class == classes:
            if last_class_tokens + piece.length > capacity:
                yield classes, open_bins.pop(classes)
                last_class_tokens = 0
            last_class_tokens += piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < classes:
            yield size_class, open_bins.pop(size_class)

    mixed_bins: list[list[Piece]] = []
    free_capacity: list[int] = []
    for piece in sorted(
        itertools.chain(*open_bins.values()), key=lambda piece: -piece.length
    ):
        bin_index = next(
            (i for i, free in enumerate(free_capacity) if free >= piece.length),
            len(free_capacity),
        )
        if bin_index == len(free_capacity):
            mixed_bins.append([])
            free_capacity.append(capacity)
        mixed_bins[bin_index].append(piece)
        free_capacity[bin_index] -= piece.length
    yield from ((MIXED_CLASS, bin_pieces) for bin_pieces in mixed_bins)


def _bins_to_columns(first_id: int, bins: list[tuple[int, list[Piece]]]) -> tuple:
    size_classes, pieces_per_bin = zip(*bins)
    *fields, ids = zip(*itertools.chain(*pieces_per_bin))
    doc_ids, starts, lengths, doc_tokens = np.array(fields, np.int64)
    piece_offsets = arrays.lengths_to_offsets(
        [len(bin_pieces) for bin_pieces in pieces_per_bin]
    )
    token_offsets = arrays.lengths_to_offsets(lengths)
    sequence_offsets = token_offsets[piece_offsets]
    offsets = (
        token_offsets[:-1]
        - sequence_offsets[arrays.offsets_to_parent_indices(piece_offsets)]
    )
    pieces = pa.StructArray.from_arrays(
        [doc_ids, starts, lengths, doc_tokens, offsets], [*Piece._fields[:-1], "offset"]
    )
    return (
        first_id + np.arange(len(bins)),
        size_classes,
        np.diff(sequence_offsets),
        arrays.binary_array(
            np.frombuffer(b"".join(ids), TOKEN_ID_DTYPE), sequence_offsets
        ),
        arrays.list_array(pieces, piece_offsets),
    )
