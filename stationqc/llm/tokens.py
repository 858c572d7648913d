"""Batch tokenization using tokenizer files from the `tokenizers` library.

Most words in a corpus are repeats. When a tokenizer's settings make a word's token ids independent
of its context, each worker encodes the word once and caches the result.
"""

import functools
import hashlib
import itertools
import json
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders, pre_tokenizers

from stationqc.llm import arrays, word_cuts

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes of text per encode call, large enough to amortize the cost of scanning the word cache.
MAX_BATCH_BYTES = 6 * 2**20
# BPE model options that can make a word's concatenated tokens longer than the word itself.
TOKEN_REWRITE_OPTIONS = ("unk_token", "continuing_subword_prefix", "byte_fallback")

_TOKENIZER_BATCH_SIZE = 4096
_WORDS_PER_STRING = 32
# Byte-level vocabularies map printable bytes to themselves and the rest sequentially from U+0100.
_BYTE_ALPHABET = frozenset(pre_tokenizers.ByteLevel.alphabet())
_UNPRINTABLE_BYTES = [byte for byte in range(256) if chr(byte) not in _BYTE_ALPHABET]
_UNICODE_TO_BYTE = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Produces the same ids as `tokenizers` with special tokens, truncation and padding off."""

    def __init__(self, tokenizer_json: str, cache_bytes: int = 64 * 2**20):
        config = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._cut = word_cuts.get_split_rule(config)
        model_config = config["model"]
        self._suffix = model_config.get("end_of_word_suffix") or ""
        self._respells = model_config.get("type") != "BPE" or any(
            map(model_config.get, TOKEN_REWRITE_OPTIONS)
        )
        self._plain_tokenizer = Tokenizer(self.tokenizer.model)
        self._plain_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.CharDelimiterSplit("\n"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Append `end_id` to each text if set."""
        if self._cut:
            words, word_offsets = self._cut(texts, list(self.added_ids))
            id_lists = self._look_up(words)
            offsets = id_lists.offsets.to_numpy()[word_offsets]
        else:
            id_lists = self._encode_all(texts, self.tokenizer)
            offsets = id_lists.offsets.to_numpy()
        ids = id_lists.values.to_numpy()
        offsets = offsets.astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text. Without a decoder, tokens are joined with spaces."""
        decoder = self.tokenizer.decoder
        is_byte_level = isinstance(decoder, decoders.ByteLevel)
        id_to_token = self._token_bytes if is_byte_level else self.spellings
        tokens = id_to_token.take(np.minimum(ids, len(id_to_token) - 1))
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if is_byte_level:
            data, token_offsets = arrays.bytes_and_offsets(tokens)
            raw_texts = arrays.binary_array(data, token_offsets[offsets]).to_pylist()
            return pa.array(
                [raw_text.decode(errors="replace") for raw_text in raw_texts],
                pa.string(),
            )
        token_lists = arrays.list_array(tokens, offsets)
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [decoder.decode(token_list) for token_list in token_lists.to_pylist()],
            pa.string(),
        )

    @functools.cached_property
    def spellings(self) -> pa.Array:
        """Token strings indexed by id, with a trailing null for out-of-range ids."""
        id_to_token = {id_: token for token, id_ in self.tokenizer.get_vocab().items()}
        return pa.array(
            [id_to_token.get(id_) for id_ in range(max(id_to_token) + 2)], pa.string()
        )

    @functools.cached_property
    def spelled_lengths(self) -> np.ndarray:
        """Token lengths in characters, indexed by id. Byte-level tokens have one per byte."""
        return pc.utf8_length(self.spellings).fill_null(0).to_numpy()

    @functools.cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(
            [token and _token_to_bytes(token) for token in self.spellings.to_pylist()],
            pa.binary(),
        )

    def encode_strings(
        self, strings: list[str], tokenizer: Tokenizer
    ) -> Iterable[list[int]]:
        """Return the token ids of each string, bypassing the word cache."""
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _encode_all(self, strings: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
        chunks = (
            strings.slice(start, _TOKENIZER_BATCH_SIZE)
            for start in range(0, len(strings), _TOKENIZER_BATCH_SIZE)
        )
        encoded = (
            self.encode_strings(chunk.to_pylist(), tokenizer) for chunk in chunks
        )
        return pa.array(
            list(itertools.chain.from_iterable(encoded)), pa.list_(pa.uint32())
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words in joined chunks, then split the ids per word using token lengths."""
        if len(words) and not self._respells:
            chunk_offsets = np.append(
                np.arange(0, len(words), _WORDS_PER_STRING), len(words)
            )
            joined = pc.binary_join(arrays.list_array(words, chunk_offsets), "\n")
            ids = self._encode_all(joined, self._plain_tokenizer).values
            token_offsets = arrays.lengths_to_offsets(
                self.spelled_lengths[ids.to_numpy()]
            )
            word_offsets = arrays.lengths_to_offsets(
                pc.binary_length(words).to_numpy() + len(self._suffix)
            )
            # The total token length is shorter if a byte is missing from the vocabulary.
            if token_offsets[-1] == word_offsets[-1]:
                return arrays.list_array(
                    ids, np.searchsorted(token_offsets, word_offsets)
                )
        return self._encode_all(words, self._plain_tokenizer)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > self._cache_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = dict_array.dictionary.take(misses).cast(pa.string())
        is_plain = np.asarray(
            pc.match_substring_regex(uncached_words, word_cuts.PLAIN_WORD_PATTERN)
        )
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        plain_ids = self._encode_plain(uncached_words.filter(is_plain))
        other_ids = self._encode_all(uncached_words.filter(~is_plain), self.tokenizer)
        self._words = pa.concat_arrays(
            [self._words, dict_array.dictionary.take(misses)]
        )
        self._word_ids = pa.concat_arrays([self._word_ids, plain_ids, other_ids])

        cached_ids = self._word_ids.take(cache_indices)
        offsets = cached_ids.offsets.to_numpy()
        codes = dict_array.indices.to_numpy()
        lengths = np.diff(offsets)[codes]
        ids = cached_ids.values.to_numpy()[
            arrays.concat_ranges(offsets[codes], lengths)
        ]
        return arrays.list_array(ids, arrays.lengths_to_offsets(lengths))


class BroadcastTokenizer:
    """A tokenizer file read once on the driver and broadcast, so executors need no local copy."""

    _built: dict[tuple, object] = {}

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._digest = hashlib.sha256(tokenizer_json.encode()).digest()
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def load(self, factory: Callable[[str], object] = Encoder):
        """Return `factory(tokenizer_json)`. Each worker caches the latest result across tasks."""
        key = (self._digest, factory)
        if key not in self._built:
            # Spark allocates one core per task, so stop the library from starting a thread per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._built.clear()
            self._built[key] = factory(self._definition.value)
        return self._built[key]


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes. Added tokens may be outside the byte alphabet."""
    if _BYTE_ALPHABET.issuperset(token):
        return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
    return token.encode()
