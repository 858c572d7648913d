"""Small DataFrames whose rows are embedded in the query plan as literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of up to a few dozen rows, avoiding `createDataFrame`'s Python worker."""
    row_structs = F.array(*(F.struct(*(F.lit(value) for value in row)) for row in rows))
    typed_rows = row_structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))
