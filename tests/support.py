"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.inputs import Inputs
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.skew import SMALL_GROUP_SETTING
from touchline.queries import with_shared_definitions
from touchline.schemas import CONVERSIONS, COSTS, INPUT_TABLES, SESSIONS, TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_response_body(
    *scores: tuple, status: int = 200, errors: Sequence[tuple] = ()
) -> str:
    """Build a JSON response from (conv_id, session_id, credit) scores and (conv_id, message) errors."""
    value = [
        dict(zip(("conversion_id", "session_id", "credit"), score)) for score in scores
    ]
    failures = [dict(zip(("conversion_id", "message"), error)) for error in errors]
    return json.dumps(
        {"statusCode": status, "value": value, "partialFailureErrors": failures}
    )


def write_table(path: Path, spec: TableSpec, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in spec.types.items()}
    )
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet. Any table missing from ``tables`` is written empty."""
    for spec in INPUT_TABLES:
        write_table(folder / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(folder)


def make_hot_key_inputs(spark: SparkSession, num_orders: int) -> Inputs:
    """Build inputs for one user alternating a session and an order (revenue 2) ``num_orders`` times."""
    timestamp_expr = (
        "cast(timestamp_ntz'2023-09-01' + make_dt_interval(0, 0, 0, id) AS string)"
    )
    date_time_exprs = (f"left({timestamp_expr}, 10)", f"right({timestamp_expr}, 8)")
    session_exprs = ("'Paid'", "1", "0", "0")
    sessions = spark.range(0, 2 * num_orders, 2).selectExpr(
        "'s' || id", "'bot'", *date_time_exprs, *session_exprs
    )
    orders = spark.range(1, 2 * num_orders, 2).selectExpr(
        "'c' || id", "'bot'", *date_time_exprs, "2D"
    )
    return Inputs(
        sessions.toDF(*SESSIONS.columns),
        orders.toDF(*CONVERSIONS.columns),
        create_local_dataframe(spark, [], COSTS.ddl),
    )


def make_uniform_inputs(
    spark: SparkSession, num_users: int, sessions_per_user: int
) -> Inputs:
    """Build unskewed inputs: each user has sessions on one day and an order (revenue 2) the next."""
    session_exprs = ("'2023-09-01'", "'10:00:00'", "'Paid'", "1", "0", "0")
    sessions = spark.range(num_users * sessions_per_user).selectExpr(
        "sha2('s' || id, 256)", f"'u' || id % {num_users}", *session_exprs
    )
    date_time_exprs = ("'2023-09-02'", "'09:00:00'")
    orders = spark.range(num_users).selectExpr(
        "'c' || id", "'u' || id", *date_time_exprs, "2D"
    )
    return Inputs(
        sessions.toDF(*SESSIONS.columns),
        orders.toDF(*CONVERSIONS.columns),
        create_local_dataframe(spark, [], COSTS.ddl),
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_strip_timezone, row)) for row in zip(*columns, strict=True)]


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement with the shared SQL definitions available and return its rows."""
    return run_sql(folder, with_shared_definitions(statement))[1]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats within a relative tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected"
    float_indices = {
        i
        for row in actual_rows + expected_rows
        for i, v in enumerate(row)
        if isinstance(v, float)
    }

    def sort_key(row: Sequence) -> str:
        return repr(
            [value for index, value in enumerate(row) if index not in float_indices]
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
        return left == right

    for row, expected_row in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=True,
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def list_part_files(folder: str) -> set[str]:
    """Return the relative paths of part files under ``folder``. Each write uses new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def corrupt_part_files(folder: str) -> None:
    """Overwrite the part files under ``folder`` with invalid bytes so any job that reads one fails."""
    part_files = list(Path(folder).rglob("part-*"))
    assert part_files
    for part_file in part_files:
        part_file.write_bytes(b"not Parquet at all")


def count_rows_read(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Count the rows ``job`` reads from files, using an event log written to ``log_dir``."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, log_dir, job)
    )


def count_rows_shuffled(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Count the shuffle records written by ``job``."""
    task_metrics = collect_task_metrics(spark, log_dir, job)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    """Run ``job`` and return its per-task metrics, using an event log written to ``log_dir``."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, resetting them to their defaults on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def low_hot_key_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the hot key threshold so a few dozen rows exercise the skew-handling code paths."""
    return settings(spark, {SMALL_GROUP_SETTING: "12"})


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def inject_crash(
    target: object, name: str, predicate: Callable[..., bool] = lambda *args: True
) -> AbstractContextManager:
    """Patch a function to raise :class:`SimulatedCrash` when its arguments satisfy ``predicate``."""
    original = getattr(target, name)

    def wrapper(*args):
        if predicate(*args):
            raise SimulatedCrash
        return original(*args)

    return mock.patch.object(target, name, wrapper)


def _strip_timezone(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
