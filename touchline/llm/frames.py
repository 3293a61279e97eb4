"""Shared DataFrame helpers for corpus operators: columns, keys, deduplication and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.bounded import broadcast_if_small

_SAMPLE_RESOLUTION = 1 << 48


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and append its fields, replacing any columns with the same names."""
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, *df.select(fields).columns), fields)


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash, wide enough that collisions are negligible for trillions of values."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return F.xxhash64(F.struct(*columns_except(df)).cast("string"))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies and orders documents. It is never null, so is safe to join on."""
    return F.struct(
        column(id_col).isNull().alias("unnamed"),
        column(id_col).cast("bigint").alias("id"),
        F.xxhash64(column(text_col)).alias("text_hash"),
    )


def deduplicate_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deduplicate documents by id and text. Only rows with a duplicate id are shuffled."""
    temp_col = unique_column_name(docs, "repeated")
    join_key = F.struct(column(id_col).cast("bigint").alias("id"))
    duplicate_ids = (
        docs.groupBy(join_key.alias(temp_col))
        .count()
        .where("count > 1")
        .select(temp_col)
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    window = Window.partitionBy(document_key(id_col, text_col)).orderBy(row_hash(docs))
    deduplicated_df = (
        docs.join(duplicate_ids, join_key == F.col(temp_col), "left_semi")
        .withColumn(temp_col, F.row_number().over(window))
        .where(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    return docs.join(duplicate_ids, join_key == F.col(temp_col), "left_anti").union(
        deduplicated_df
    )


def bounded_sample(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes of ``key``, ordered by hash."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_RESOLUTION))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < fraction * _SAMPLE_RESOLUTION)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )
