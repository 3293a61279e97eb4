"""Typed reads of the input tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.inputs import Inputs
from touchline.schemas import TableSpec


class SchemaError(ValueError):
    """Raised when a source is missing a declared table or column."""


def scan_table(
    spark: SparkSession, spec: TableSpec, path: str, strict: bool = True
) -> DataFrame:
    """Read Parquet files with a declared schema.

    Spark reads missing columns as null. With ``strict``, a file footer is checked first and
    missing columns raise :class:`SchemaError` instead.
    """
    if strict:
        missing = sorted(set(spec.columns) - set(spark.read.parquet(path).columns))
        if missing:
            raise SchemaError(
                f"{path} lacks the column(s) {', '.join(missing)} of {spec.name}"
            )
    return spark.read.schema(spec.ddl).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """A directory containing each input table as a file or directory named ``<table>.parquet``.

    Tables are loaded lazily, and their columns are validated on first access.
    """

    spark: SparkSession
    folder: str
    strict: bool = True
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def table(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            self._opened[spec.name] = scan_table(
                self.spark, spec, self.path(spec), self.strict
            )
        return self._opened[spec.name]

    @property
    def sessions(self) -> DataFrame:
        return self.table(schemas.SESSIONS)

    @property
    def conversions(self) -> DataFrame:
        return self.table(schemas.CONVERSIONS)

    @property
    def costs(self) -> DataFrame:
        return self.table(schemas.COSTS)

    @property
    def credits(self) -> DataFrame:
        return self.table(schemas.STORED_CREDITS)

    @property
    def responses(self) -> DataFrame:
        return self.table(schemas.RESPONSES)

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.sessions, self.conversions, self.costs)

    @property
    def arrivals(self) -> Inputs:
        """Incoming inserts and updates for each input table."""
        return Inputs(*map(self.table, schemas.ARRIVAL_SPECS_BY_TABLE.values()))
