"""Helpers for running vectorized code in Spark tasks, on text blocks or batches of small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.arrays import columns_to_numpy, to_record_batch, run_offsets
from touchline.llm.words import text_blocks


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    func: Callable[..., Sequence], fields: str, text: Column, *cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns a struct of ``fields`` for each text.

    ``func`` receives a block of texts and the matching rows of ``cols`` as Arrow arrays, and
    returns one column per field. Invalid UTF-8 is first converted to replacement characters.
    """
    schema = arrow_schema(fields)

    @F.arrow_udf(StructType.fromDDL(fields))
    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[rows] for column in columns] for rows in text_blocks(columns[0])
        )
        results = [
            to_record_batch(func(*block), schema).to_struct_array() for block in blocks
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    return apply_in_blocks(F.make_valid_utf8(text.cast("string")), *cols)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns instead of record batches."""
    schema = arrow_schema(ddl)

    def apply_with_schema(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(apply_with_schema, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Call ``func`` with batches of complete, sorted groups and their group offsets.

    Unlike ``applyInArrow``, this avoids one call per group. The keys must be non-null integers,
    and the caller must bound the group size.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*columns_to_numpy(combined, *keys))[:-1]
            if len(offsets) > 1:
                yield from func(combined.slice(0, offsets[-1]), offsets)
            pending = [combined.slice(offsets[-1])]
        for last_group in pending:
            yield from func(last_group, np.array([0, len(last_group)]))

    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_batches(grouped, apply_to_groups, ddl)
