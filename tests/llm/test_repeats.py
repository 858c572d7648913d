import hashlib
import itertools
import random

import numpy as np
import pytest

from stationqc.llm import queries, repeats
from stationqc.llm.repeats import remove_duplicate_substrings
from stationqc.llm.suffixes import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def collect_result_rows(result_df):
    rows = result_df.collect()
    return sorted(
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept)) for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@pytest.mark.parametrize("depth", [1, 9, 126, 127, 191, 400, 513])
def test_sorts_suffixes_with_long_common_prefixes_across_buckets(depth):
    rng = np.random.default_rng(depth)
    variants = np.tile(rng.choice([0, 255], 701), (9, 1))
    variants[np.arange(9), rng.integers(0, 701, 9)] = 7
    text = np.concatenate([*variants, np.zeros(600), np.tile([1, 2, 3], 250)]).astype(
        np.uint8
    )
    suffixes = np.arange(len(text) - depth + 1)
    buckets = list(SuffixSorter(text, depth).sorted_buckets(suffixes, bucket_size=500))

    prefixes = [
        text[pos : pos + depth].tobytes()
        for bucket in buckets
        for pos in bucket.positions
    ]
    assert len(buckets) > 1 and prefixes == sorted(
        text[pos : pos + depth].tobytes() for pos in suffixes
    )
    is_group_start = np.concatenate([bucket.leads for bucket in buckets]).tolist()
    assert is_group_start == [
        previous != current
        for previous, current in itertools.pairwise([None, *prefixes])
    ]


def test_removes_duplicate_substrings(spark):
    texts = {1: "xxABCDEyy", 2: "BCDE-ABC", 3: "D+zzzzz+", 4: "wwww", 5: None}
    assert collect_result_rows(
        remove_duplicate_substrings(documents(spark, texts), 4)
    ) == [
        (1, 9, 4, [(3, 4)], b"xxAyy"),
        (2, 8, 4, [(0, 4)], b"-ABC"),
        (3, 8, 5, [(2, 5)], b"D++"),
        (4, 4, 0, [], b"wwww"),
        (5, 0, 0, [], b""),
    ]


@pytest.mark.parametrize("length", [30, 400])
def test_edge_case_periodic_and_long_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    passage = generate_text(rng, 400)
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:71_000],
        "é" * 900,
        "ab" * 201,
        "q" * 400,
        "r" * 401,
    ]
    texts += [
        generate_text(rng, 30) * 9,
        passage[:399] + "1",
        passage[:399] + "2",
        passage[1500:1900] * 2,
    ]
    for _ in range(40):
        start = rng.randrange(400, 1200)
        excerpt = passage[start : start + rng.randrange(380, 440)]
        texts.append(
            generate_text(rng, rng.randrange(99))
            + excerpt
            + generate_text(rng, rng.randrange(99))
        )
    texts = dict(enumerate(texts))
    result_df = remove_duplicate_substrings(
        documents(spark, texts), length, block_bytes=3000
    )
    assert collect_result_rows(result_df) == brute_force.remove_repeated_spans(
        texts, length
    )


def test_passage_in_every_document_does_not_skew_anchors(spark, monkeypatch):
    rng = random.Random(7)
    passage = generate_text(rng, 95)
    texts = {
        id_: f"{generate_text(rng, 70)} {passage} {generate_text(rng, 70)}"
        for id_ in range(300)
    }
    max_group_sizes = []
    original_fn = repeats._uncrowded

    def group_size_spy(*args):
        segments_df, tables = original_fn(*args)
        max_group_sizes.append(
            max(row[1] for row in segments_df.groupBy("anchor").count().collect())
        )
        return segments_df, tables

    monkeypatch.setattr(repeats, "_uncrowded", group_size_spy)
    result_df = remove_duplicate_substrings(documents(spark, texts), max_segments=10)
    assert collect_result_rows(result_df) == brute_force.remove_repeated_spans(
        texts, 400
    )
    assert max_group_sizes[0] <= 10


def test_removes_text_of_duplicate_rows_and_respects_character_boundaries(spark):
    rows = [(1, "long enough"), (1, "long enough"), (2, "xä12345éy"), (3, "zĤ12345èw")]
    actual = collect_result_rows(
        remove_duplicate_substrings(documents(spark, rows), 6, whole_characters=True)
    )
    assert [row[-1] for row in actual] == [b"", b"", b"xy", b"zw"]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_sample_data_matches_brute_force(spark, data_dir, sample_texts):
    expected = [
        (*row, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *row, spans, kept_bytes in brute_force.remove_repeated_spans(
            sample_texts, 400
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
