"""Byte-pair encoding (BPE) and decoding using a contiguous array of merge ranks.

A word is represented by its subword boundaries and a parallel array of adjacent-pair merge ranks.
Each merge scans for the minimum rank, deletes one boundary and updates the two affected ranks.
A linear scan is fastest for words of typical length. The normalizer, pre-tokenizer and decoder
from the tokenizer file are used unchanged, so Unicode handling matches it exactly.
"""

import heapq
import itertools
import json
import re
import sys
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationqc.llm import arrays
from stationqc.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    split_batches,
)
from stationqc.llm.tokens import (
    MAX_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    TOKEN_REWRITE_OPTIONS,
    Encoder,
    BroadcastTokenizer,
)
from stationqc.llm.word_cuts import ADDED_TOKEN_OPTIONS

Ranks = dict[tuple[str, str], int]

SHORT_WORD_LENGTH = 256

_NO_MERGE = sys.maxsize
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", *TOKEN_REWRITE_OPTIONS)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, returning `doc_id`, `n_tokens` and `ids` (little-endian uint32).

    Token ids match the `tokenizers` library without special tokens, truncation or padding.
    Null or empty text yields no tokens, and duplicate rows are each encoded. `round_trip` adds a
    `decoded` column matching the `decode_documents` output, without a second Python UDF pass.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Batches):
        encoder = tokenizer.load(RankArrayEncoder)
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            decoded = [encoder.decode(ids, offsets)] if round_trip else []
            yield batch["doc_id"], np.diff(offsets), arrays.binary_array(
                ids, offsets
            ), *decoded

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return map_batches(
        select_id_and_text(docs, id_col, text_col), encode_partition, schema
    )


def decode_documents(
    encoded_df: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode token ids, including special tokens, returning `doc_id`, `ids` and `text`.

    Null `ids` are treated as empty. Out-of-vocabulary ids are skipped, as in `tokenizers`.
    """
    tokenizer = BroadcastTokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_partition(batches: Batches):
        encoder = tokenizer.load(RankArrayEncoder)
        for batch in split_batches(batches, MAX_BATCH_BYTES, by="ids"):
            data, offsets = arrays.bytes_and_offsets(batch["ids"])
            texts = encoder.decode(
                data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
            yield batch["doc_id"], batch["ids"], texts

    token_ids_df = encoded_df.select(
        encoded_df[id_col].cast("long").alias("doc_id"),
        F.coalesce(encoded_df[ids_col], F.lit(b"")).alias("ids"),
    )
    return map_batches(
        token_ids_df.dropna(), decode_partition, "doc_id long, ids binary, text string"
    )


class RankArrayEncoder(Encoder):
    """Encoder that applies a BPE tokenizer's merge rules in Python."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in ADDED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"unsupported tokenizer: {model['type']} with {unsupported}"
            )
        self._vocabulary = {
            sys.intern(token): token_id for token, token_id in model["vocab"].items()
        }
        self._whole_words = model.get("ignore_merges", False)
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {
            tuple(map(sys.intern, pair)): rank for rank, pair in enumerate(merges)
        }
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_strings(
        self, strings: list[str], tokenizer: Tokenizer
    ) -> Iterable[list[int]]:
        """Yield each string's token ids, matching added tokens and BPE-encoding the rest."""
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        for string in strings:
            ids = []
            for i, segment in enumerate(self._added_pattern.split(string)):
                if i % 2:
                    ids.append(self.added_ids[segment])
                    continue
                text = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                for word, _ in (
                    [(text, 0)]
                    if pre_tokenizer is None
                    else pre_tokenizer.pre_tokenize_str(text)
                ):
                    ids += self._encode_word(word) if word else []
            yield ids

    def _encode_word(self, word: str) -> list[int]:
        vocabulary = self._vocabulary
        if self._whole_words and word in vocabulary:
            return [vocabulary[word]]
        parts = [
            part for part in (*word[:-1], word[-1] + self._suffix) if part in vocabulary
        ]
        merge = merge_by_scan if len(parts) <= SHORT_WORD_LENGTH else merge_by_heap
        return [vocabulary[part] for part in merge(parts, self._ranks)]


def merge_by_scan(parts: list[str], ranks: Ranks) -> list[str]:
    """Repeatedly merge the lowest-rank adjacent pair, leftmost on ties, until no merge applies."""
    word = "".join(parts)
    bounds = [0, *itertools.accumulate(map(len, parts))]
    pair_ranks = [ranks.get(pair, _NO_MERGE) for pair in itertools.pairwise(parts)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        i = pair_ranks.index(min_rank)
        del bounds[i + 1], pair_ranks[i]
        merged = word[bounds[i] : bounds[i + 1]]
        if i:
            pair_ranks[i - 1] = ranks.get(
                (word[bounds[i - 1] : bounds[i]], merged), _NO_MERGE
            )
        if i < len(pair_ranks):
            pair_ranks[i] = ranks.get(
                (merged, word[bounds[i + 1] : bounds[i + 2]]), _NO_MERGE
            )
    return [word[start:end] for start, end in itertools.pairwise(bounds)]


def merge_by_heap(parts: list[str], ranks: Ranks) -> list[str]:
    """Apply the same merges as `merge_by_scan` with a heap, avoiding O(n^2) time on long words."""
    parts = ["", *parts, ""]
    prev_index = list(range(-1, len(parts) - 1))
    next_index = list(range(1, len(parts) + 1))
    pairs = enumerate(itertools.pairwise(parts))
    heap = sorted((ranks[pair], i) for i, pair in pairs if pair in ranks)
    while heap:
        rank, i = heapq.heappop(heap)
        right = next_index[i]
        if ranks.get((parts[i], parts[right])) != rank:
            continue
        parts[i], parts[right] = parts[i] + parts[right], ""
        next_index[i] = next_index[right]
        prev_index[next_index[i]] = i
        for left in (prev_index[i], i):
            if (pair := (parts[left], parts[next_index[left]])) in ranks:
                heapq.heappush(heap, (ranks[pair], left))
    return [part for part in parts if part]
