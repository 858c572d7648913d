import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationqc.llm import queries
from stationqc.llm.packing import (
    MIXED_CLASS,
    Piece,
    compute_piece_lengths,
    pack_harmonic_bins,
    pack_documents,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, decode_token_ids, generate_text


@pytest.mark.parametrize(
    "length, max_padding, pieces",
    [
        (100, 0.1, [100]),
        (45, 0.1, [45]),
        (44, 0.1, [33, 11]),
        (260, 0.1, [100, 100, 50, 10]),
        (260, 1.0, [100, 100, 60]),
    ],
)
def test_splits_documents_only_to_fit_capacity_or_reduce_padding(
    length, max_padding, pieces
):
    assert list(compute_piece_lengths(length, 100, 10, max_padding)) == pieces


def test_size_class_k_sequence_holds_k_pieces():
    lengths = [6, 4, 7, 5, 3, 4, 3, 3, 2, 4, 2, 5, 4]
    bins = pack_harmonic_bins(
        (Piece(0, 0, length, length, b"") for length in lengths), 12, 4
    )
    assert [
        (size_class, [piece.length for piece in pieces]) for size_class, pieces in bins
    ] == [
        (1, [7]),
        (2, [6, 5]),
        (3, [4, 4, 4]),
        (4, [3, 3, 3, 2]),
        (MIXED_CLASS, [5, 4, 2]),
    ]


def test_packs_each_token_once_for_edge_case_long_and_duplicate_rows(
    spark, word_file, library_ids
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, rng.randrange(90)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (20, texts[20])]
    sequences = pack_documents(
        documents(spark, rows), word_file, capacity=128, classes=8
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)

    packed_tokens = Counter()
    for row in sequences:
        ids, pos = decode_token_ids(row.ids), 0
        for doc_id, start, length, _, offset in row.pieces:
            assert offset == pos
            packed_tokens.update(
                (doc_id, *entry) for entry in enumerate(ids[pos : pos + length], start)
            )
            pos += length
        assert pos == row.n_tokens == len(ids) <= 128
        assert row.size_class in (MIXED_CLASS, 8, len(row.pieces))
    expected = (
        (id_, *entry)
        for id_, text in rows
        for entry in enumerate([*library_ids(text), 2])
    )
    assert packed_tokens == Counter(expected)


def test_handles_empty_input(spark, word_file):
    assert pack_documents(documents(spark, []), word_file).count() == 0


def test_sample_data_is_fully_packed_with_low_padding(
    spark, data_dir, sample_texts, library_ids
):
    ids_by_doc = {
        id_: np.array([*library_ids(text), 2], "<u4")
        for id_, text in sample_texts.items()
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = Counter()
    for row in sorted(queries.packed_pieces(spark, data_dir).collect()):
        token_ids = ids_by_doc[row.doc_id]
        assert (row.start, row.doc_tokens) == (doc_offsets[row.doc_id], len(token_ids))
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length]
        )
        doc_offsets[row.doc_id] += row.length
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {id_: len(token_ids) for id_, token_ids in ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.98 * 4096 * len(sequence_lengths)
