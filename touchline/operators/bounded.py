"""Size-guarded broadcast helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.scratch import materialize

MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Per-row overhead of a broadcast hash table, on top of the row's size as a string.
_ROW_OVERHEAD_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Affects only the plan, not results."""
    return broadcast_size(df)[1] <= MAX_BROADCAST_BYTES


def broadcast_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count of ``df`` and its estimated broadcast size in bytes."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    row_count, size_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count, size_bytes or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits the size limit.

    Broadcasting avoids shuffling the large side of a join. Above the limit, the join falls back to
    a plain shuffle join, whose skewed partitions adaptive query execution (AQE) can split.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate ``keys`` and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(keys.distinct())


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows in ``df`` that match ``keys``, without shuffling ``df``.

    If the key hashes fit in a broadcast, a semi join drops nearly all unmatched rows in one scan.
    Otherwise ``df`` is returned unchanged and filtering is left to the caller's join.
    """
    key_hash = F.xxhash64(*keys.columns)
    hashes = materialize(keys.select(key_hash.alias("_wanted")).distinct())
    if hashes.count() * _ROW_OVERHEAD_BYTES > MAX_BROADCAST_BYTES:
        return df
    return materialize(
        df.join(F.broadcast(hashes), key_hash == F.col("_wanted"), "left_semi")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, via Arrow to keep Python workers out of its plan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
