"""Tests for the rANS coder and the token store. Two tests deliberately corrupt blocks."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm import queries
from stationqc.llm.rans import FrequencyTable
from stationqc.llm.token_files import MANIFEST_FILE, read_token_files, write_token_files
from tests.builders import collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, decode_token_ids, generate_text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 70_000), st.integers(1, 900)), min_size=1, max_size=9
    )
)
def test_block_round_trip_is_lossless(runs):
    ids = np.repeat(*np.array(runs).T)
    table = FrequencyTable.from_counts(np.bincount(ids))
    deserialized = FrequencyTable.from_bytes(table.to_bytes())
    assert deserialized.decode(table.encode(ids), len(ids)).tolist() == ids.tolist()


def test_blocks_share_frequency_table_and_compress_near_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 400_000) % 5000
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    blocks = [(table.encode(part), part) for part in np.split(ids, [1, 150_001])]
    assert all(
        (table.decode(block, len(part)) == part).all()
        for block, part in reversed(blocks)
    )
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert sum(len(block) for block, _ in blocks) < 1.02 * entropy_bytes
    with pytest.raises(ValueError, match="token block"):
        table.decode(blocks[1][0][:-4], 150_000)


def expected_token_rows(rows, library_ids):
    ordered = sorted((id_, [*library_ids(text), 2]) for id_, text in rows)
    starts = itertools.accumulate((len(ids) for _, ids in ordered), initial=0)
    return [(id_, start, len(ids), ids) for (id_, ids), start in zip(ordered, starts)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, word_file):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        *(generate_text(rng, 40) for _ in range(200)),
    ]
    rows = [
        *zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts),
        (7, "twice"),
        (7, "twice"),
    ]
    path = tmp_path_factory.mktemp("tokens")
    docs_df = documents(spark, rows)
    write_token_files(
        docs_df, str(path), word_file, block_tokens=300, blocks_per_table=3
    )
    return path, rows


def test_edge_case_long_and_duplicate_rows_round_trip_in_order(
    spark, store, library_ids
):
    path, rows = store
    actual = [
        (*row, decode_token_ids(ids))
        for *row, ids in collect_sorted(read_token_files(spark, str(path)))
    ]
    assert actual == expected_token_rows(rows, library_ids)
    blocks = pq.read_table(path / "blocks").to_pydict()
    assert np.frombuffer(b"".join(blocks["doc_ids"]), "<i8").tolist() == [
        r[0] for r in actual
    ]
    assert len(set(blocks["frequencies"])) < len(blocks["frequencies"]) / 2


@pytest.mark.parametrize(
    "damage, complaint", [("flip", "wrong checksum"), ("drop", "manifest")]
)
def test_detects_corrupt_or_missing_blocks(spark, store, tmp_path, damage, complaint):
    blocks = pq.read_table(store[0] / "blocks")
    first, *others = blocks.to_pylist()
    first["stream"] = bytes([first["stream"][0] ^ 1]) + first["stream"][1:]
    corrupted = pa.Table.from_pylist(
        [first, *others] if damage == "flip" else others, blocks.schema
    )
    (tmp_path / "blocks").mkdir()
    pq.write_table(corrupted, tmp_path / "blocks" / "part-0.parquet")
    (tmp_path / MANIFEST_FILE).write_text((store[0] / MANIFEST_FILE).read_text())
    with pytest.raises(Exception, match=complaint):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_store(spark, tmp_path, word_file):
    write_token_files(documents(spark, []), str(tmp_path), word_file)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_data_matches_reference_checksums(
    spark, data_dir, sample_texts, library_ids
):
    expected = expected_token_rows(sample_texts.items(), library_ids)
    checksum_rows = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected]
    assert collect_sorted(queries.stored_tokens(spark, data_dir)) == checksum_rows
