"""Tests that tables enforce constraints, preserve unaffected partitions and survive failed writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows, list_part_files
from touchline.functions.clock import report_partition
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.constraints import ConstraintError
from touchline.schemas import TableSpec
from touchline.sources.cursor import CursorState

NOTES = TableSpec(
    "notes", {"id": "string", "date": "string", "n": "int"}, ("id",), ("n",)
)
INITIAL_ROWS = [("a", "2023-09-01", 1), ("b", "2023-09-02", None), ("c", "../x", 3)]


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_dataframe(spark, rows, NOTES.ddl)


@pytest.fixture
def table(warehouse, notes):
    table = warehouse.table(NOTES, report_partition("date"))
    table.append(notes(*INITIAL_ROWS))
    return table


def test_missing_or_new_table_is_empty(warehouse):
    assert warehouse.credits.read().count() == 0
    warehouse.create_tables()
    assert warehouse.report.read().count() == 0


def test_repeated_create_and_empty_append_are_noops(table, notes):
    files_before = list_part_files(table.path)
    table.create()
    assert table.append(notes()) == 0
    assert list_part_files(table.path) == files_before
    assert table.days() == {"2023-09-01", "2023-09-02", "undated"}


@pytest.mark.parametrize(
    "bad", [("a", "2023-09-05", 0), ("d", "2023-09-05", 0), ("e", None, 0)]
)
def test_constraint_violation_rejects_entire_append(table, notes, bad):
    with pytest.raises(ConstraintError):
        table.append(notes(("d", "2023-09-03", 4), bad))
    assert_rows(table.read(), INITIAL_ROWS)


def test_append_ignores_task_files_from_crashed_run(table, notes):
    stale_task_path = f"{table.path}/_temporary/0/task_0_0000_m_000000/day=2023-09-03"
    notes(("d", "2023-09-03", 4)).write.parquet(stale_task_path)
    new_rows = [("d", "2023-09-03", 4), ("e", "2023-09-01", 5)]
    table.append(notes(*new_rows))
    assert_rows(table.read(), [*INITIAL_ROWS, *new_rows])


def test_failed_replace_preserves_existing_rows(table, notes):
    with pytest.raises(ConstraintError):
        table.replace(notes(("d", "2023-09-01", 1), ("d", "2023-09-02", 2)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("n", F.raise_error("lost input").cast("int"))
        )
    assert_rows(table.read(), INITIAL_ROWS)


def test_replace_clears_target_partitions_without_new_rows(table, notes):
    table.replace(notes(("d", "2023-09-01", 4)), days=["2023-09-01", "undated"])
    assert_rows(table.read(), [("d", "2023-09-01", 4), INITIAL_ROWS[1]])
    table.replace(notes())
    assert table.read().count() == 0


def test_replace_rejects_rows_outside_target_partitions(table, notes):
    with pytest.raises(ValueError, match="outside"):
        table.replace(notes(("d", "2023-09-02", 4)), days=["2023-09-01"])


def test_upsert_moves_and_deletes_rows_without_rewriting_other_partitions(table, notes):
    files_before = list_part_files(f"{table.path}/day=2023-09-02")
    table.upsert(
        notes(("a", "2023-09-03", 9)), ["id"], also_remove=notes(INITIAL_ROWS[2])
    )
    assert_rows(table.read(), [("a", "2023-09-03", 9), INITIAL_ROWS[1]])
    assert list_part_files(f"{table.path}/day=2023-09-02") == files_before


def test_read_by_day_scans_only_requested_partitions(table):
    (file,) = table.read_by_day(["2023-09-02", "2030-01-01"]).inputFiles()
    assert "day=2023-09-02" in file


def test_cursor_returns_last_position_in_whole_seconds(warehouse):
    cursor = warehouse.cursor("job")
    assert cursor.read() == CursorState()
    cursor.move(500)
    cursor.move("1970-01-01 00:01:00.900", {"2023-09-01": 3})
    assert cursor.read() == CursorState(60, {"2023-09-01": 3})
