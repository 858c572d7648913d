"""Size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Return up to `size` rows with the smallest id hashes, independent of partitioning.

    Rows are prefiltered by a hash threshold. Otherwise every task would send its local top `size`
    rows to the single task that applies the global limit.
    """
    normalized_hash = F.xxhash64(id_col, F.lit(seed)) / 2.0**64 + 0.5
    oversample_fraction = (1.2 * size + 1000) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= oversample_fraction)
        .orderBy(normalized_hash)
        .limit(size)
    )
