"""CSV output for the report: the current export and a history of published snapshots.

Each ``.csv`` path is a directory of part files, each with a header row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import Instant, to_datetime
from touchline.functions.kpis import with_kpis
from touchline.schemas import REPORT
from touchline.scratch import materialize
from touchline.sources import files

# The exported columns, in the order that downstream consumers expect.
CSV_COLUMNS = {
    "CPO": "double",
    "ROAS": "double",
    "channel_name": "string",
    "cost": "double",
    "date": "string",
    "credit": "double",
    "credit_revenue": "double",
}

# Timestamp format used in snapshot names.
SNAPSHOT_TIME_FORMAT = "%Y%m%d_%H%M%S"

# Doubled quotes, a fixed line separator and no trimming let any label round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_report_csv(report: DataFrame, folder: str) -> str:
    """Write the report and its KPIs to ``folder``, overwriting the previous export.

    The report is materialized first, so a failed computation leaves the previous export intact.
    Returns the output path.
    """
    path = f"{folder}/{REPORT.name}.csv"
    _build_csv_writer(materialize(_to_csv_rows(report))).mode("overwrite").csv(path)
    return path


def publish_report(
    report: DataFrame, location: str, run_time: Instant, name: str = REPORT.name
) -> str:
    """Write a snapshot named after ``run_time`` to a directory or object store; return its path.

    Snapshots are immutable. A retry is a no-op if it finds a complete snapshot with identical
    data; anything else at that path raises an error.
    """
    path = (
        f"{location}/{name}_{to_datetime(run_time).strftime(SNAPSHOT_TIME_FORMAT)}.csv"
    )
    if not _is_already_published(report, path):
        _build_csv_writer(_to_csv_rows(report)).mode("errorifexists").csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export or a snapshot back as a report with ``cpo`` and ``roas``."""
    return _from_csv_rows(_read(spark, [path]))


def read_snapshots(
    spark: SparkSession, location: str, name: str = REPORT.name
) -> DataFrame:
    """Read all snapshots in ``location``, tagging each row with its ``snapshot`` name."""
    pattern = re.compile(rf"{re.escape(name)}_\d{{8}}_\d{{6}}\.csv")
    matches = [
        entry for entry in files.list_names(spark, location) if pattern.fullmatch(entry)
    ]
    df = _read(spark, [f"{location}/{entry}" for entry in matches])
    snapshot = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return _from_csv_rows(df.withColumn("snapshot", snapshot), "snapshot")


def read_history(spark: SparkSession, location: str, report_id: int = 0) -> DataFrame:
    """Read the snapshots as one report's history, parsing ``published_at`` from their names."""
    timestamp = F.concat(
        F.regexp_extract("snapshot", r"(\d{8}_\d{6})\.csv$", 1), F.lit("Z")
    )
    return read_snapshots(spark, location).select(
        F.lit(report_id).cast("bigint").alias("report_id"),
        F.to_timestamp(timestamp, "yyyyMMdd_HHmmssX").alias("published_at"),
        *REPORT.columns,
    )


def _is_already_published(report: DataFrame, path: str) -> bool:
    if not files.exists(report.sparkSession, f"{path}/_SUCCESS"):
        return False
    expected = report.select(*REPORT.columns)
    actual = read_report_csv(report.sparkSession, path).select(*REPORT.columns)
    return expected.exceptAll(actual).union(actual.exceptAll(expected)).isEmpty()


def _to_csv_rows(report: DataFrame) -> DataFrame:
    df = with_kpis(report).withColumnsRenamed({"cpo": "CPO", "roas": "ROAS"})
    return (
        df.select(*CSV_COLUMNS)
        .hint("rebalance")
        .sortWithinPartitions("date", "channel_name")
    )


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_CSV_OPTIONS)


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in CSV_COLUMNS.items())
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(paths)


def _from_csv_rows(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Restore the report's columns. Keys are never null, so blank keys become empty strings."""
    kpis = [F.col("CPO").alias("cpo"), F.col("ROAS").alias("roas")]
    return df.select(*leading_columns, *REPORT.columns, *kpis).fillna(
        "", list(REPORT.key)
    )
