"""Synthetic test texts and helpers for building DataFrames that exercise edge cases."""

import random
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's HE'LL 'sabc !'s x''t 12,5% a1b2 e\u0301 =\u0338 5\ufe0f\u20e3",
    "İstanbul ΣΊΣΥΦΟΣ Straße ǅ ﬁn Å \u212b ÿ×÷ß 한국어 \u1112\u1161\u11ab",
    "no\u00a0break\u2003wide\u0085next\x1cunit\x00nul\ufeff",
    "a<|endoftext|>B <|ENDOFTEXT|> x<|startoftext|><|endoftext|>'s <|endof text|>",
    "日本語のテキスト。 🙂🙃 \U0010ffff",
]

# Intermediate column names used internally by the operators.
CONFLICTING_COLUMN_NAMES = (
    "anchor best_id chosen_id content count digest fragment group ids kept list part positive "
    "root salt score section set_id shingle size start starts vector worker"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate space-separated random words from a synthetic vocabulary."""
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "etaoinshrd"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Mapping | Iterable[tuple], parts: int = 3
) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with a null-ID row and conflicting columns."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    null_id_rows = [(None, text) for _, text in rows[-1:]]
    df = make_df(spark, "doc_id BIGINT, text STRING", rows + null_id_rows)
    return add_conflicting_columns(df.repartition(parts))


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()
