"""Tests that the credit table enforces its key, rewrites few files and keeps summaries consistent."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_part_files,
    collect_rows,
    inject_crash,
)
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.constraints import ConstraintError
from touchline.operators.scoring import project_attribution
from touchline.schemas import STORED_CREDITS
from touchline.sources.credits import CreditTable

SEED_ROWS = [
    (f"c{order}", f"s{step}", 0.25) for order in range(50) for step in range(4)
]


@pytest.fixture
def credits(spark):
    return lambda *rows: create_local_dataframe(spark, rows, STORED_CREDITS.ddl)


@pytest.fixture
def table(warehouse, credits, splitting):
    warehouse.credits.append(credits(*SEED_ROWS))
    assert len(warehouse.credits.parts()) == 4
    return warehouse.credits


def assert_table_contents(table, expected_rows):
    assert_rows(project_attribution(table.read()), expected_rows)
    assert (table.totals().agg(F.sum("credit")).first()[0] or 0) == sum(
        row[2] for row in expected_rows
    )


def test_append_does_not_rewrite_existing_files(table, credits):
    files_before = list_part_files(table.path)
    new_rows = [("c1", "s9", 0.0), ("new", "s0", 1.0)]
    table.append(credits(*new_rows))
    assert files_before < list_part_files(table.path)
    assert_table_contents(table, SEED_ROWS + new_rows)


def test_upsert_rewrites_only_affected_bucket(table, credits):
    files_before = list_part_files(table.path)
    rescored_df = credits(("c0", "s9", 0.5))
    assert len(table.read_orders(rescored_df).inputFiles()) == 1
    table.upsert(rescored_df, rescored_df)
    assert len(files_before - list_part_files(table.path)) == 1
    assert_table_contents(table, [("c0", "s9", 0.5), *SEED_ROWS[4:]])


def test_constraint_violation_leaves_table_unchanged(table, credits):
    files_before = list_part_files(table.path)
    with pytest.raises(ConstraintError, match="already stored"):
        table.append(credits(("new", "s0", 1.0), SEED_ROWS[7]))
    for invalid_rows in (
        [("c0", "s0", 1.0), ("c0", "s0", 0.0)],
        [("c0", "s0", None)],
        [(None, "s0", 1.0)],
    ):
        with pytest.raises(ConstraintError):
            table.replace(credits(*invalid_rows))
    assert list_part_files(table.path) == files_before


def test_long_journey_is_written_by_multiple_tasks(table, credits):
    rows = [("bot", f"s{step}", 0.5) for step in range(600)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("touchline.session._MIN_ROWS_PER_TASK", 10)
        table.replace(credits(*rows))
    assert_table_contents(table, rows)
    assert (
        max(
            n
            for _, n in collect_rows(table.read().groupBy(F.input_file_name()).count())
        )
        < 300
    )


def test_summaries_recover_from_crash_after_credits_are_written(table, credits):
    crash_after_write = inject_crash(
        CreditTable, "_summarise", lambda _, parts: "1-0of0" in parts
    )
    with crash_after_write, pytest.raises(SimulatedCrash):
        table.upsert(credits(), credits(*SEED_ROWS[:8]))
    assert_table_contents(table, SEED_ROWS[8:])
    table.replace(credits())
    assert_table_contents(table, [])


def test_legacy_day_partitioned_layout_raises_instead_of_reading_empty(
    warehouse, credits
):
    credits(*SEED_ROWS).write.parquet(f"{warehouse.credits.path}/day=undated")
    with pytest.raises(ValueError, match="by day"):
        warehouse.credits.read()
