"""A compressed store of token ids in document order that supports parallel decoding.

    <path>/blocks/part-*.parquet   one row per block of whole documents, sorted by document id
    <path>/manifest.json           written last; the token count of each part

Each block row contains the rANS-encoded token ids, the ids and lengths of its documents, a
checkpoint (its part and token offset within that part) and a CRC-32 of these fields. Consecutive
blocks share a static frequency table. Every row includes the full table, which Parquet's
dictionary encoding stores only once.
"""

import itertools
import json
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.llm import arrays
from stationqc.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    split_batches,
)
from stationqc.llm.rans import FrequencyTable
from stationqc.llm.tokens import MAX_BATCH_BYTES, END_ID, Encoder, BroadcastTokenizer
from stationqc.session import get_shuffle_partitions
from stationqc.sources.folders import HadoopDirectory

FORMAT_VERSION = "rans-blocks-1"
MANIFEST_FILE = "manifest.json"
BLOCKS_SCHEMA = (
    "part int, tokens_before long, n_tokens long, doc_ids binary, doc_lengths binary, "
    "frequencies binary, stream binary, crc32 long"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Keep row groups small: each row is about 1 MB, and readers load a whole row group into memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#stream": "false",
}


class _TokenBlock(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int = END_ID,
    block_tokens: int = 2**20,
    blocks_per_table: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize all documents, append `end_id` to each, and write them in document id order.

    A null or empty text produces only `end_id`. Documents are never split, so a block can exceed
    `block_tokens`. Duplicate rows are preserved, and empty input produces an empty store. Rows
    with a null id are dropped, and other columns are ignored. `path` must not already contain a
    store.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)

    def encode(batches: Batches):
        for part, part_batches in itertools.groupby(
            batches, lambda batch: batch["part"][0].as_py()
        ):
            blocks = _tokenise_into_blocks(
                part_batches, tokenizer.load(), end_id, block_tokens
            )
            yield from _encode_blocks(part, blocks, blocks_per_table)

    sorted_df = (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    map_batches(sorted_df, encode, BLOCKS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")
    # Safe to collect: at most one row per shuffle partition.
    totals = dict(
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    part_tokens = [totals.get(part, 0) for part in range(max(totals, default=-1) + 1)]
    manifest = {"format": FORMAT_VERSION, "end_id": end_id, "part_tokens": part_tokens}
    HadoopDirectory(spark, path).add_text(MANIFEST_FILE, json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store into `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A missing or corrupt block fails the read.
    """
    manifest = json.loads(HadoopDirectory(spark, path).read_text(MANIFEST_FILE))
    if manifest["format"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} has the format {manifest['format']}, not {FORMAT_VERSION}"
        )
    part_starts = arrays.lengths_to_offsets(manifest["part_tokens"])
    blocks_df = _read_blocks(spark, path)
    actual_tokens = blocks_df.agg(F.sum("n_tokens")).first()[0] or 0
    if actual_tokens != part_starts[-1]:
        raise ValueError(
            f"{path} holds {actual_tokens} tokens, but its manifest lists {part_starts[-1]}"
        )

    def decode(batches: Batches):
        cached_frequencies = table = None
        for batch in split_batches(batches, MAX_BATCH_BYTES, by="stream"):
            for *fields, crc32 in zip(*batch.to_pydict().values()):
                (
                    part,
                    tokens_before,
                    n_tokens,
                    doc_ids,
                    doc_lengths,
                    frequencies,
                    stream,
                ) = fields
                if _checksum(*fields) != crc32:
                    raise ValueError(
                        f"wrong checksum in part {part} after {tokens_before} tokens"
                    )
                if frequencies != cached_frequencies:
                    cached_frequencies = frequencies
                    table = FrequencyTable.from_bytes(frequencies)
                lengths = np.frombuffer(doc_lengths, "<i8")
                offsets = arrays.lengths_to_offsets(lengths)
                ids = arrays.binary_array(table.decode(stream, n_tokens), offsets)
                starts = part_starts[part] + tokens_before + offsets[:-1]
                yield np.frombuffer(doc_ids, "<i8"), starts, lengths, ids

    return map_batches(blocks_df, decode, DOCUMENTS_SCHEMA)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _tokenise_into_blocks(
    batches: Batches, encoder: Encoder, end_id: int, block_tokens: int
) -> Iterator[_TokenBlock]:
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"], end_id)
        ids = ids.astype(np.min_scalar_type(ids.max()))
        doc_ids = batch["doc_id"].to_numpy().astype("<i8")
        lengths = np.diff(offsets).astype("<i8")
        num_blocks = max(1, round(len(ids) / block_tokens))
        block_starts = np.flatnonzero(
            arrays.run_start_mask(offsets[:-1] * num_blocks // len(ids))
        )
        for start, end in itertools.pairwise([*block_starts, len(batch)]):
            yield _TokenBlock(
                doc_ids[start:end],
                lengths[start:end],
                ids[offsets[start] : offsets[end]],
            )


def _encode_blocks(
    part: int, blocks: Iterator[_TokenBlock], blocks_per_table: int
) -> Iterator[list]:
    tokens_before = 0
    while block_group := list(itertools.islice(blocks, blocks_per_table)):
        alphabet_size = int(max(block.ids.max() for block in block_group)) + 1
        counts = sum(
            np.bincount(block.ids, minlength=alphabet_size) for block in block_group
        )
        table = FrequencyTable.from_counts(counts)
        frequencies = table.to_bytes()
        for doc_ids, lengths, ids in block_group:
            payloads = (
                doc_ids.tobytes(),
                lengths.tobytes(),
                frequencies,
                table.encode(ids),
            )
            fields = (part, tokens_before, len(ids), *payloads)
            yield [[value] for value in (*fields, _checksum(*fields))]
            tokens_before += len(ids)
        block_group.clear()


def _checksum(part: int, tokens_before: int, n_tokens: int, *payloads: bytes) -> int:
    crc32 = zlib.crc32(struct.pack("<3q", part, tokens_before, n_tokens))
    for payload in payloads:
        crc32 = zlib.crc32(payload, crc32)
    return crc32
