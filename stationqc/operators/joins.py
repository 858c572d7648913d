"""Skew-tolerant joins between a large DataFrame and a lookup table.

`how` must be a join type that never emits unmatched lookup rows: inner, left, left_semi or
left_anti.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
SALTS = 32
# Keys with more than HOT_KEY_ROWS rows are salted, up to a limit of MAX_HOT_KEYS keys.
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join to a lookup table that grows with the station network, such as one row per station.

    Estimating the lookup's size triggers an action, so `materialize` it if it is expensive to
    compute. A small lookup is broadcast. Otherwise rows are counted per join key, and only the hot
    keys are salted.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(keys), how)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = (
        key_counts.filter(F.col("_rows") > HOT_KEY_ROWS)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        materialize(hot_keys.select(*keys, F.lit(SALTS).alias("_salts")))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.hash(*spread_by), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salted = df.join(hot_keys, list(keys), "left").withColumn("_salt", row_salt)
    replicated_lookup = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.explode(all_salts)
    )
    return (
        salted.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's size in bytes after decompression and decoding."""
    row_size = F.lit(8 * len(df.columns) + 8)
    for field in df.schema:
        type_name = field.dataType.typeName()
        column = df[field.name]
        if type_name in ("string", "binary", "array", "map", "struct"):
            content = column if type_name in ("string", "binary") else F.to_json(column)
            row_size += F.coalesce(F.octet_length(content), F.lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join that distributes each key's rows across `SALTS` salt buckets.

    The salt is a hash of the `spread_by` columns, so it is deterministic across task retries.
    Adaptive query execution splits any partitions that are still too large.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
