"""Tests that streaming jobs match batch results despite crashes, replays and duplicate rows."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import odd_shop, small_shop
from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_part_files,
    corrupt_part_files,
    sql_rows,
    parse_utc,
    write_table,
)
from touchline import schemas
from touchline.operators.scoring import project_attribution
from touchline.sources.warehouse import Warehouse
from touchline.streaming import attribution, journeys, responses, spend, traffic
from touchline.streaming.runner import Landing, drain, append_new_records

EDGE_CASE_TABLES = odd_shop.tables()


@pytest.fixture
def ordeal(warehouse, tmp_path, monkeypatch):
    """Return a runner that feeds a job two overlapping batches and crashes it before the first commit."""

    def drain_with_crash(warehouse, job, stream, process_batch):
        def process_and_crash(batch, batch_id):
            process_batch(batch, batch_id)
            raise SimulatedCrash

        drain(warehouse, job, stream, process_and_crash)

    def write_landing_files(specs, name, make_slice):
        for spec in specs:
            rows = EDGE_CASE_TABLES[spec.name]
            write_table(
                tmp_path / spec.name / f"{name}.parquet",
                spec,
                rows[make_slice(len(rows) // 2)],
            )

    def run(module, job, *specs):
        landing_zones = [Landing(str(tmp_path / spec.name)) for spec in specs]
        write_landing_files(specs, "first", lambda midpoint: slice(midpoint, None))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(module, "drain", drain_with_crash)
            job(warehouse, *landing_zones)
        write_landing_files(specs, "second", lambda midpoint: slice(midpoint + 5))
        result = job(warehouse, *landing_zones)
        files_before = list_part_files(warehouse.root)
        job(warehouse, *landing_zones)
        assert list_part_files(warehouse.root) == files_before
        return result

    return run


def test_streaming_attribution_matches_batch_report(ordeal, warehouse, odd, odd_folder):
    def run_job(warehouse, landing_zone):
        attribution.attribute_arriving_orders(
            warehouse, landing_zone, odd.sessions, odd.costs
        )

    ordeal(attribution, run_job, schemas.CONVERSIONS)
    assert_rows(warehouse.report.read(), sql_rows(odd_folder, "FROM model_report"))


def test_spend_is_reported_before_any_order_arrives(warehouse, shop, tmp_path):
    (tmp_path / "orders").mkdir()
    landing_zone = Landing(str(tmp_path / "orders"))
    attribution.attribute_arriving_orders(
        warehouse, landing_zone, shop.sessions, shop.costs
    )
    assert_rows(
        warehouse.report.read(), [(*row[:3], 0.0, 0.0) for row in small_shop.REPORT]
    )


def test_response_stream_keeps_latest_scores(ordeal, warehouse, odd_folder):
    ordeal(responses, responses.load_arriving_responses, schemas.RESPONSES)
    stored_credits = warehouse.credits.read().select(
        "conv_id", "session_id", "credit", "response_id"
    )
    assert_rows(stored_credits, sql_rows(odd_folder, "FROM latest_scores"))


def test_each_journey_row_is_written_once(ordeal, odd_folder):
    df = ordeal(
        journeys, journeys.join_arriving_journeys, schemas.SESSIONS, schemas.CONVERSIONS
    )
    assert_rows(
        df, sql_rows(odd_folder, f"SELECT {', '.join(df.columns)} FROM journeys")
    )


@pytest.mark.parametrize("compact_every", [1, 16])
def test_orders_close_open_journeys(ordeal, warehouse, odd_folder, compact_every):
    run_job = partial(journeys.track_open_journeys, compact_every=compact_every)
    table = ordeal(journeys, run_job, schemas.SESSIONS, schemas.CONVERSIONS)
    expected_sql = """SELECT user_id, count(*), count(*) FILTER (closer_engagement = 1),
                         first(channel_name ORDER BY ts, session_id),
                         last(channel_name ORDER BY ts, session_id), max(ts)
                  FROM visits ANTI JOIN journeys USING (session_id)
                  WHERE ts IS NOT NULL GROUP BY ALL"""
    assert_rows(table.read(), sql_rows(odd_folder, expected_sql))
    if compact_every == 1:
        compacted_events = (
            warehouse.log(journeys.OPEN_EVENTS).read().where("batch = 1").dropna()
        )
        assert (
            compacted_events.count()
            == table.read().agg(F.sum("open_sessions")).first()[0]
        )


def test_cost_correction_replaces_previous_cost(ordeal, odd, odd_folder):
    def run_job(warehouse, landing_zone):
        return spend.track_channel_spend(warehouse, landing_zone, odd.inputs)

    table = ordeal(spend, run_job, schemas.COST_ARRIVALS)
    expected_sql = """SELECT channel_name, event_date, coalesce(sum(cost), 0), count(cost)
                  FROM session_sources LEFT JOIN (
                      SELECT session_id,
                             last(cost ORDER BY arrived_at NULLS FIRST, arrival_id) AS cost
                      FROM (FROM cost_arrivals UNION ALL BY NAME FROM session_costs) GROUP BY ALL
                  ) USING (session_id) GROUP BY ALL"""
    assert_rows(table.read(), sql_rows(odd_folder, expected_sql))


def test_each_arrival_is_counted_or_quarantined_once(ordeal, warehouse):
    table = ordeal(traffic, traffic.count_arriving_traffic, schemas.SESSION_ARRIVALS)
    windows, rejected_ids = {}, []
    for row in set(EDGE_CASE_TABLES[schemas.SESSION_ARRIVALS.name]):
        date, time, channel, *flags = row[4:]
        if None in row or date not in odd_shop.DATES or time not in odd_shop.TIMES:
            rejected_ids.append(row[:1])
            continue
        window_start = parse_utc(date).replace(hour=12 * (time >= "12"), tzinfo=None)
        windows.setdefault((window_start, channel), []).append(
            [1, *(flag == 1 for flag in flags)]
        )
    assert_rows(
        table.read(), [(*key, *map(sum, zip(*rows))) for key, rows in windows.items()]
    )
    quarantined_df = warehouse.quarantine(schemas.SESSION_ARRIVALS).read()
    assert_rows(quarantined_df.select("arrival_id"), rejected_ids)


def test_deduplication_reads_only_partitions_in_batch(warehouse, shop):
    history = warehouse.daily_log(schemas.SESSIONS)
    sessions = shop.sessions.withColumn("day", F.col("event_date"))
    append_new_records(history, sessions.where("session_id <> 's4'"), 0)
    corrupt_part_files(f"{history.path}/day=2023-09-01")
    new_records = append_new_records(history, sessions.where("day = '2023-09-02'"), 1)
    assert_rows(new_records.select("session_id"), [("s4",)])


def test_arriving_orders_replace_seeded_credits_and_previous_versions(
    warehouse, shop, tmp_path
):
    warehouse.credits.append(shop.credits)
    misdated_orders = [
        ("c1", "u1", "2023-09-03", "12:00:00", 100.0),
        ("c3", "u2", "2023-09-04", "08:00:00", 1.0),
    ]
    for batch_index, orders in enumerate((misdated_orders, small_shop.CONVERSIONS)):
        write_table(
            tmp_path / "orders" / f"{batch_index}.parquet", schemas.CONVERSIONS, orders
        )
        landing_zone = Landing(str(tmp_path / "orders"))
        attribution.attribute_arriving_orders(
            warehouse, landing_zone, shop.sessions, shop.costs
        )
    single_run_warehouse = Warehouse(warehouse.spark, warehouse.folder("at once"))
    attribution.attribute_arriving_orders(
        single_run_warehouse, landing_zone, shop.sessions, shop.costs
    )
    for result in (warehouse, single_run_warehouse):
        assert_rows(project_attribution(result.credits.read()), small_shop.CREDITS)
        assert_rows(result.report.read(), small_shop.STORED_REPORT)


def test_cost_correction_applies_to_late_arriving_session(warehouse, shop, tmp_path):
    correction = (1, parse_utc("2023-09-03"), "s4", 7.0)
    write_table(tmp_path / "costs/0.parquet", schemas.COST_ARRIVALS, [correction])
    for sessions in (shop.sessions.where("session_id <> 's4'"), shop.sessions):
        inputs = replace(shop.inputs, sessions=sessions)
        table = spend.track_channel_spend(
            warehouse, Landing(str(tmp_path / "costs")), inputs
        )
    assert_rows(
        table.read().where("channel_name = 'Direct'"),
        [("Direct", "2023-09-02", 7.0, 1)],
    )
