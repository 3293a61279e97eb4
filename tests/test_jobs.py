"""Test the warehouse state that batch jobs produce across repeated runs and crash recovery."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests import small_shop
from tests.support import (
    SimulatedCrash,
    make_response_body,
    assert_rows,
    list_part_files,
    collect_rows,
    inject_crash,
    parse_utc,
)
from touchline.functions.clock import to_seconds
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.scoring import project_attribution
from touchline.plans import coded, incremental
from touchline.plans.credit_loads import upsert_responses
from touchline.plans.reports import merge_report, store_report
from touchline.schemas import RESPONSES, SESSIONS
from touchline.sources.cursor import Cursor
from touchline.sources.export import read_snapshots
from touchline.sources.warehouse import Warehouse

LARGE_INPUT_SIZE = 100_000


def stored_credits(warehouse):
    return project_attribution(warehouse.credits.read())


@pytest.fixture(scope="module")
def crowded(spark, shop, tmp_path_factory):
    """The small shop inputs plus many non-converting sessions, a sixth of them from one bot."""
    date_and_time = ("'2023-08-30'", "'10:00:00'")
    user_id_expr = "if(id % 6 = 0, 'bot', md5('u' || id))"
    extra_sessions = spark.range(LARGE_INPUT_SIZE).selectExpr(
        "md5('s' || id)", user_id_expr, *date_and_time, "'Paid'", *"000"
    )
    folder = str(tmp_path_factory.mktemp("crowded") / "sessions")
    shop.sessions.union(extra_sessions).write.parquet(folder)
    return replace(shop.inputs, sessions=spark.read.parquet(folder))


def test_merge_report_rewrites_only_affected_partitions(warehouse, shop):
    store_report(warehouse, shop.inputs, credits=shop.credits.where("conv_id <> 'c4'"))
    unaffected_partition = f"{warehouse.report.path}/day=2023-09-01"
    files_before = list_part_files(unaffected_partition)
    new_credits = shop.credits.where("conv_id = 'c4'")
    affected_dates = merge_report(warehouse, shop.inputs, new_credits, shop.credits)
    assert_rows(affected_dates, [("2023-09-02",)])
    assert_rows(warehouse.report.read(), small_shop.STORED_REPORT)
    assert list_part_files(unaffected_partition) == files_before


def test_incremental_runs_match_full_run(warehouse, shop):
    cursor = warehouse.cursor(incremental.CURSOR)
    incremental.incremental_run(warehouse, shop.inputs, max_ranges=1)
    assert cursor.read().position == to_seconds("2023-09-02 00:00:00")
    assert_rows(stored_credits(warehouse), small_shop.CREDITS[:2])

    with inject_crash(Cursor, "move"), pytest.raises(SimulatedCrash):
        incremental.incremental_run(warehouse, shop.inputs)
    incremental.incremental_run(warehouse, shop.inputs)
    assert cursor.read().position == to_seconds("2023-09-02 12:00:00")
    assert_rows(stored_credits(warehouse), small_shop.CREDITS)
    assert_rows(warehouse.report.read(), small_shop.STORED_REPORT)

    files_before = list_part_files(warehouse.root)
    assert not incremental.incremental_run(warehouse, shop.inputs)
    assert list_part_files(warehouse.root) == files_before


def test_incremental_run_detects_order_at_cursor_and_session_without_time(
    spark, warehouse, shop
):
    orders = shop.conversions.where("conv_time = '08:00:00'")
    incremental.incremental_run(
        warehouse, replace(shop.inputs, conversions=orders.limit(1))
    )
    missing_time_df = create_local_dataframe(
        spark, [("s8", "u4", "2023-08-01", "", "Paid", 0, 0, 0)], SESSIONS.ddl
    )
    updated_inputs = replace(
        shop.inputs, sessions=shop.sessions.union(missing_time_df), conversions=orders
    )
    assert incremental.incremental_run(warehouse, updated_inputs).session_days == {
        "2023-08-01"
    }
    assert_rows(stored_credits(warehouse), small_shop.CREDITS[-2:])
    assert warehouse.report.read().count() == 5


def test_incremental_run_overwrites_credits_upserted_from_responses(
    spark, warehouse, shop
):
    response = (
        1,
        1,
        parse_utc("2023-10-10"),
        make_response_body(("c1", "s1", 0.5), ("c1", "s3", 0.5)),
    )
    upsert_responses(
        warehouse, create_local_dataframe(spark, [response], RESPONSES.ddl)
    )
    incremental.incremental_run(warehouse, shop.inputs)
    assert_rows(stored_credits(warehouse), small_shop.CREDITS)
    assert_rows(warehouse.report.read(), small_shop.STORED_REPORT)


def test_daily_run_recovers_from_crash_after_publishing(warehouse, shop):
    with inject_crash(Cursor, "move"), pytest.raises(SimulatedCrash):
        coded.daily_run(warehouse, shop.inputs, run_time="2023-09-03")
    report = coded.daily_run(warehouse, shop.inputs, run_time="2023-09-03")
    published = read_snapshots(warehouse.spark, warehouse.folder("published"))
    assert_rows(report, collect_rows(published.drop("snapshot")))
    assert warehouse.cursor(coded.CURSOR).read().position == to_seconds(
        "2023-09-01 20:30:00"
    )


def test_catch_up_matches_sequential_daily_runs(spark, warehouse, odd, tmp_path):
    hours = 24 * 14
    daily_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    for day in (1, 2, 3):
        coded.daily_run(
            daily_warehouse, odd.inputs, hours=hours, run_time=f"2023-11-0{day}"
        )
    assert len(list(Path(daily_warehouse.folder("published")).iterdir())) == 3

    assert coded.catch_up(warehouse, odd.inputs, hours=hours, max_runs=1) == 1
    with inject_crash(Cursor, "move"), pytest.raises(SimulatedCrash):
        coded.catch_up(warehouse, odd.inputs, hours=hours)
    assert coded.catch_up(warehouse, odd.inputs, hours=hours) == 2
    assert_rows(warehouse.report.read(), collect_rows(daily_warehouse.report.read()))
    assert_rows(
        stored_credits(warehouse), collect_rows(stored_credits(daily_warehouse))
    )
    assert (
        warehouse.cursor(coded.CURSOR).read()
        == daily_warehouse.cursor(coded.CURSOR).read()
    )

    files_before = list_part_files(warehouse.root)
    assert coded.catch_up(warehouse, odd.inputs, hours=hours) == 0
    assert list_part_files(warehouse.root) == files_before


def test_coded_run_does_not_advance_cursor_when_report_write_fails(warehouse, shop):
    with inject_crash(coded, "insert_unreported"), pytest.raises(SimulatedCrash):
        coded.daily_run(warehouse, shop.inputs)
    assert warehouse.cursor(coded.CURSOR).read().position is None
