"""Exact deduplication that avoids data skew regardless of duplicate group size.

Duplicates are aggregated in three stages: per batch, per salted digest, and across salts. A text
therefore reaches the second stage once per batch, spread over all salts, and the third at most once
per salt. The digest is only a shuffle key; every stage compares the content itself.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.llm import arrays
from stationqc.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    split_batches,
    stored,
)
from stationqc.session import get_shuffle_partitions
from stationqc.sources.scratch import release_materialized

ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"

_LOCAL_GROUPS_SCHEMA = (
    "content binary, best_id long, best_chars long, size long, members array<long>"
)
_MAX_BATCH_BYTES = 16 * 2**20


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace and pick a canonical row for each.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, and the `digest` of its
    text with whitespace removed. The longest original text in code points is kept, with ties broken
    by smallest id. Null, empty and blank texts form one group. Duplicate rows are each counted, and
    only one is marked `kept`.
    Rows with a null id are dropped, extra columns are ignored, and empty input gives empty output.

    `salts` defaults to the number of shuffle partitions and does not affect the result.
    """
    local_groups = map_batches(
        select_id_and_text(docs, id_col, text_col),
        _preaggregate_duplicates,
        _LOCAL_GROUPS_SCHEMA,
    )
    # Salt by partition id so that a retried task assigns the same salts even if its batches differ.
    salt = F.spark_partition_id() % (salts or get_shuffle_partitions(docs.sparkSession))
    local_groups = local_groups.withColumns(
        {"digest": digest(F.col("content")), "salt": salt}
    )
    salted_groups = stored(
        _choose_canonical(local_groups, "digest", "salt", "content").select(
            "digest",
            "salt",
            F.when(F.col("won"), F.col("content")).alias("content"),
            F.col("winner_id").alias("best_id"),
            "best_chars",
            F.col("total").alias("size"),
            F.col("won").alias("won_salt"),
            "members",
        )
    )
    best_per_salt = salted_groups.filter("won_salt").drop("won_salt", "members")
    join_keys = ["salt", "best_id"]
    canonical = _choose_canonical(best_per_salt, "digest", "content").select(
        *join_keys, "winner_id", "total", "won"
    )
    groups = salted_groups.select(*join_keys, "digest", "won_salt", "members").join(
        canonical, join_keys
    )
    result = stored(
        groups.select("*", F.posexplode("members").alias("place", "doc_id")).select(
            "doc_id",
            F.col("winner_id").alias("keep_id"),
            F.col("total").alias("group_size"),
            (F.col("won") & F.col("won_salt") & (F.col("place") == 0)).alias("kept"),
            "digest",
        )
    )
    release_materialized(salted_groups)
    return result


def _choose_canonical(groups: DataFrame, *keys: str) -> DataFrame:
    """Add each key's canonical id (`winner_id`), `total` size and canonical row flag (`won`)."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("best_chars"), "best_id")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.withColumns(
        {
            "winner_id": F.first("best_id").over(full_window),
            "total": F.sum("size").over(full_window),
            "won": F.row_number().over(rank_window) == 1,
        }
    )


def _preaggregate_duplicates(batches: Batches):
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        stripped = pa.array(
            [text.translate(None, ASCII_WHITESPACE) for text in texts], pa.binary()
        )
        encoded = stripped.dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        char_counts = pc.utf8_length(batch["text"]).to_numpy().astype(np.int64)
        order = np.lexsort((doc_ids, -char_counts, group_ids))
        offsets = arrays.lengths_to_offsets(np.bincount(group_ids))
        best_rows = order[offsets[:-1]]
        members = arrays.list_array(doc_ids[order], offsets)
        yield encoded.dictionary, doc_ids[best_rows], char_counts[best_rows], np.diff(
            offsets
        ), members
