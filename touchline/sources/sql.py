"""Ad-hoc SQL over the attribution tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import INPUT_TABLES
from touchline.sources import files
from touchline.sources.dataset import Dataset
from touchline.sources.warehouse import Warehouse

# Match trailing semicolons, even before comments. Capture quoted text and comments to keep them.
_COMMENT = r"--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/"
_QUOTED = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_FINAL_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?=(?:[\s;]|{_COMMENT})*\Z)", re.DOTALL
)


def get_dataset_tables(dataset: Dataset) -> dict[str, DataFrame]:
    """Return the dataset's existing input tables, keyed by name."""
    specs = (
        spec for spec in INPUT_TABLES if files.exists(dataset.spark, dataset.path(spec))
    )
    return {spec.name: dataset.table(spec) for spec in specs}


def get_warehouse_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the warehouse's existing source, credit and report tables, keyed by name."""
    sources = (warehouse.sessions, warehouse.conversions, warehouse.costs)
    tables = (*sources, warehouse.credits, warehouse.report)
    return {table.spec.name: table.read() for table in tables if table.exists()}


def run_select(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SELECT over ``tables``, binding ``parameters`` to its ``:name`` markers.

    The tables are registered as temporary views. The statement is wrapped in parentheses so that
    Spark's parser accepts queries but rejects commands.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    query = _FINAL_SEMICOLON.sub(r"\1", statement)
    return spark.sql(f"({query}\n)", args=dict(parameters or {}))
