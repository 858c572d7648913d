"""Decode formatted conversations from their tokens to audit what a model would be trained on."""

import hashlib
import itertools

import numpy as np
from pyspark.sql import DataFrame

from stationqc.llm.batches import Batches, map_batches, split_batches
from stationqc.llm.chat import ChatTemplate
from stationqc.llm.tokens import BroadcastTokenizer

AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)

_PARSED_PARTS_SCHEMA = (
    "conv_id long, section long, part int, "
    "n_turns long, loss_chars long, formatted_chars long, turns binary, learned binary"
)
_ROW_BATCH_SIZE = 256


def audit_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Summarize each conversation from `format_conversations` using only its token ids and mask.

    `turns_sha256` hashes the role, a newline, the text and a newline for every turn, treating a
    null role as empty. `loss_chars` and `loss_sha256` cover the unescaped text selected by the loss
    mask. Single-row conversations are hashed before the shuffle. Multi-row conversations are hashed
    incrementally after it, one row at a time.
    """
    tokenizer = BroadcastTokenizer(formatted.sparkSession, tokenizer_path)

    def decode_parts(batches: Batches):
        template = tokenizer.load(ChatTemplate)
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                *keys, ids, masks = batch.slice(start, _ROW_BATCH_SIZE).columns
                is_single_row = keys[1].is_null().to_pylist()
                parts = zip(
                    template.decode(ids), template.decode(ids, masks), is_single_row
                )
                yield *keys, *zip(*(_parse_part(template, *part) for part in parts))

    def aggregate_parts(batches: Batches):
        chunks = split_batches(batches, 2**22, by="turns")
        rows = itertools.chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in chunks
        )
        audits = (
            _merge_parts(*group)
            for group in itertools.groupby(rows, lambda row: row[0])
        )
        while audit_batch := list(itertools.islice(audits, _ROW_BATCH_SIZE)):
            yield list(zip(*audit_batch))

    tokens = formatted.select("conv_id", "section", "part", "token_ids", "loss_mask")
    parts = map_batches(tokens, decode_parts, _PARSED_PARTS_SCHEMA).repartition(
        "conv_id"
    )
    return map_batches(
        parts.sortWithinPartitions("conv_id", "section", "part"),
        aggregate_parts,
        AUDIT_SCHEMA,
    )


def _parse_part(
    template: ChatTemplate, text: str, masked_text: str, is_single_row: bool
) -> tuple:
    turns = template.parse(text)
    loss_text = template.unescape(masked_text)
    transcript = "".join(f"{role or ''}\n{turn_text}\n" for role, turn_text in turns)
    payloads = [transcript.encode(), loss_text.encode()]
    if is_single_row:
        payloads = [hashlib.sha256(payload).digest() for payload in payloads]
    return len(turns), len(loss_text), len(text), *payloads


def _merge_parts(conv_id: int, parts) -> tuple:
    totals = np.zeros(3, np.int64)
    hashers = (hashlib.sha256(), hashlib.sha256())
    for _, section, _, *counts, turns_bytes, loss_bytes in parts:
        totals += counts
        if section is not None:
            hashers[0].update(turns_bytes)
            hashers[1].update(loss_bytes)
            turns_bytes, loss_bytes = (hasher.digest() for hasher in hashers)
    n_turns, loss_chars, formatted_chars = totals.tolist()
    return (
        conv_id,
        n_turns,
        turns_bytes.hex(),
        loss_chars,
        loss_bytes.hex(),
        formatted_chars,
    )
