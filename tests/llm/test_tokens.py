"""Check that both encoders produce the same token IDs as the `tokenizers` library."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stationqc.llm import bpe, queries
from stationqc.llm.tokens import Encoder
from tests.builders import make_df, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, decode_token_ids, generate_text

FRAGMENTS = [
    *"aAzZsdt'.,!<|>059 \n\téÉßİΣ×\u0301\u0338\u00a0\u2028\x85\x1c\r",
    "'re",
    "  ",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module", params=["word_file", "byte_file"])
def encoders(request):
    tokenizer_json = Path(request.getfixturevalue(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json, cache_bytes=2000), bpe.RankArrayEncoder(
        tokenizer_json
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_encoding_and_decoding_match_reference_tokenizer(encoders, texts):
    tokenizer = encoders[0].tokenizer
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    decoded = encoders[1].decode(ids, offsets).to_pylist()
    assert decoded == tokenizer.decode_batch(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 60_000)))
def test_invalid_utf8_decoding_matches_reference_tokenizer(encoders, ids):
    decoded = encoders[0].decode(np.array(ids, "<u4"), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [
        encoders[0].tokenizer.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("options", [{}, {"unk_token": "??"}])
def test_handles_out_of_vocabulary_characters(options):
    tokenizer = Tokenizer(
        models.BPE({"a": 0, "b": 1, "ab": 2, "??": 3}, [("a", "b")], **options)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["xab", "x", "ba", "abab ab"]
    ids, offsets = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(database=None)
@given(st.text("ab", max_size=40))
def test_scan_and_heap_merges_are_equivalent(word):
    merges = [
        ("a", "a"),
        ("a", "b"),
        ("aa", "ab"),
        ("b", "aa"),
        ("aa", "aa"),
        ("ab", "ab"),
    ]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    assert bpe.merge_by_scan(list(word), ranks) == bpe.merge_by_heap(list(word), ranks)


def test_merges_leftmost_pair_first_on_rank_tie():
    assert bpe.merge_by_scan(list("aaa"), {("a", "a"): 0}) == ["aa", "a"]


def test_handles_edge_case_long_and_duplicate_rows(spark, word_file, library_ids):
    rng = random.Random(0)
    long_word = generate_text(rng, 50_000).replace(" ", "")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_word, generate_text(rng, 300_000)]),
        (3, "a"),
    ]
    encoded = collect_sorted(bpe.encode_documents(documents(spark, rows), word_file))
    expected = sorted((id_, library_ids(text)) for id_, text in rows)
    assert [(id_, decode_token_ids(ids)) for id_, _, ids in encoded] == expected
    assert [count for _, count, _ in encoded] == [len(ids) for _, ids in expected]


def test_byte_level_round_trip_is_lossless(spark, byte_file):
    encoded_df = bpe.encode_documents(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), byte_file
    )
    decoded = collect_sorted(
        bpe.decode_documents(encoded_df, byte_file), "doc_id", "text"
    )
    assert decoded == [(id_, text or "") for id_, text in enumerate(EDGE_CASE_TEXTS)]


def test_null_and_unknown_ids_decode_to_empty_string(spark, word_file):
    rows = [(1, None), (2, np.array([0, 10**9, 1], "<u4").tobytes())]
    decoded_df = bpe.decode_documents(
        make_df(spark, "doc_id BIGINT, ids BINARY", rows), word_file
    )
    assert collect_sorted(decoded_df, "doc_id", "text") == [(1, ""), (2, '! "')]


def test_handles_empty_input(spark, word_file):
    assert bpe.encode_documents(documents(spark, []), word_file).count() == 0


def test_sample_data_round_trip_matches_reference_tokenizer(
    spark, data_dir, sample_texts, library_ids, word_file
):
    tokenizer = Encoder(Path(word_file).read_text(encoding="utf-8")).tokenizer
    expected = []
    for id_, text in sorted(sample_texts.items()):
        ids = library_ids(text)
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected.append(
            (
                id_,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(queries.token_round_trip(spark, data_dir)) == expected
