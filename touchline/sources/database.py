"""Parallel, range-partitioned reads of source tables from a relational database."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.schemas import TableSpec
from touchline.sources.dataset import SchemaError

_FETCH_ROWS = 20_000


class Database(Protocol):
    """A database that contains the source tables under their declared names."""

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table's declared columns."""

    def count(self, spark: SparkSession, spec: TableSpec) -> int:
        """Return the table's row count, computed by the database."""


@dataclass(frozen=True)
class SqliteFile:
    """A SQLite file on a mount shared by all executors. Each task reads one ``rowid`` range."""

    path: str
    slices: int = 8

    def __post_init__(self) -> None:
        if self.slices < 1:
            raise ValueError(f"at least one slice is needed, not {self.slices}")

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        min_rowid = self._ask(spec, "min(rowid)") or 0
        max_rowid = self._ask(spec, "max(rowid)") or 0
        stride = (max_rowid - min_rowid) // self.slices + 1
        uri = self._uri()
        schema = to_arrow_schema(StructType.fromDDL(spec.ddl))
        query = f"SELECT {', '.join(spec.columns)} FROM {spec.name} WHERE rowid BETWEEN ? AND ?"

        def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            starts = (
                min_rowid + n * stride
                for batch in batches
                for n in batch["id"].to_pylist()
            )
            with closing(sqlite3.connect(uri, uri=True)) as connection:
                for start in starts:
                    cursor = connection.execute(
                        query, (start, min(start + stride - 1, max_rowid))
                    )
                    while rows := cursor.fetchmany(_FETCH_ROWS):
                        yield pa.record_batch(
                            list(zip(*rows, strict=True)), schema=schema
                        )

        # Spark estimates the output size from the input slice IDs. With spark.range that estimate
        # is tiny, so a join would broadcast the table. Use an RDD, which has no size statistics.
        slice_ids = spark.sparkContext.parallelize(
            [(n,) for n in range(self.slices)], self.slices
        )
        return spark.createDataFrame(slice_ids, "id bigint").mapInArrow(
            read_slices, spec.ddl
        )

    def count(self, spark: SparkSession, spec: TableSpec) -> int:
        return self._ask(spec, "count(*)")

    def _uri(self) -> str:
        file = Path(self.path)
        if not file.is_file():
            raise FileNotFoundError(f"no database file at {self.path}")
        return f"{file.resolve().as_uri()}?mode=ro"

    def _ask(self, spec: TableSpec, aggregate: str) -> int | None:
        with closing(sqlite3.connect(self._uri(), uri=True)) as connection:
            table_info = connection.execute(
                "SELECT name FROM pragma_table_info(?)", [spec.name]
            )
            actual_columns = {name for (name,) in table_info}
            if not actual_columns:
                raise SchemaError(f"{self.path} has no table {spec.name}")
            if missing := sorted(set(spec.columns) - actual_columns):
                raise SchemaError(
                    f"table {spec.name} lacks the column(s) {', '.join(missing)}"
                )
            return connection.execute(
                f"SELECT {aggregate} FROM {spec.name}"
            ).fetchone()[0]


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source. Each task reads one range of the table's key, using its index.

    The default partition boundaries (``borders``) split hexadecimal IDs into sixteen even ranges.
    Other ID formats are still read in full, but the partitions may be skewed.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    borders: Sequence[str] = tuple("123456789abcdef")

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        df = spark.read.jdbc(
            self.url,
            spec.name,
            predicates=self._slices(spec),
            properties=dict(self.properties),
        )
        return df.select(
            *(F.col(n).cast(dtype).alias(n) for n, dtype in spec.types.items())
        )

    def count(self, spark: SparkSession, spec: TableSpec) -> int:
        query = f"(SELECT count(*) AS row_count FROM {spec.name}) counted"
        return int(
            spark.read.jdbc(self.url, query, properties=dict(self.properties)).first()[
                0
            ]
        )

    def _slices(self, spec: TableSpec) -> list[str]:
        key = spec.key[0]
        bounds = ["'" + bound.replace("'", "''") + "'" for bound in self.borders]
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} >= {bounds[-1]}",
        ]
