import json
import random
from collections import defaultdict
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, low_hot_key_threshold, sql_rows
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.journeys import build_journeys
from touchline.plans.remote import OVERSIZE_JOURNEYS, write_daily_requests
from touchline.queries import service
from touchline.service.requests import RequestLimits, chunk_journeys, encode_requests


def lengths(spark, session_counts):
    rows = [(f"c{i}", session_count) for i, session_count in enumerate(session_counts)]
    return create_local_dataframe(spark, rows, "conv_id string, sessions bigint")


@pytest.mark.parametrize(
    "limits",
    [
        RequestLimits(),
        RequestLimits(1, 500),
        RequestLimits(7, 33),
        RequestLimits(500, 4),
    ],
)
def test_chunks_respect_both_limits_and_are_half_full(spark, limits):
    rng = random.Random(1)
    session_counts = [
        *range(1, 510),
        *(int(rng.paretovariate(0.8)) for _ in range(3_000)),
    ]
    chunks = defaultdict(list)
    for _, sessions, oversize, chunk_id in collect_rows(
        chunk_journeys(lengths(spark, session_counts), limits)
    ):
        assert oversize == (sessions > limits.max_sessions)
        chunks[chunk_id].append(sessions)
    assert sorted(sum(chunks.values(), [])) == sorted(session_counts)

    regular_chunks = [
        c for c in chunks.values() if len(c) > 1 or c[0] <= limits.max_sessions
    ]
    assert max(map(len, regular_chunks)) <= limits.max_journeys
    assert max(map(sum, regular_chunks)) <= limits.max_sessions
    total_utilization = sum(
        len(c) / limits.max_journeys + sum(c) / limits.max_sessions
        for c in regular_chunks
    )
    assert len(regular_chunks) <= 2 * total_utilization + 4


def test_chunks_do_not_depend_on_partitioning(spark):
    journeys = lengths(spark, [1 + i % 40 for i in range(900)])
    expected = collect_rows(chunk_journeys(journeys))
    with low_hot_key_threshold(spark):
        assert_rows(chunk_journeys(journeys.repartition(5)), expected)


def test_chunk_query_assigns_each_journey_to_one_chunk(spark, odd_folder, splitting):
    chunked = service.chunk_journeys(spark, odd_folder, RequestLimits(4, 60))
    expected = sql_rows(
        odd_folder, "SELECT DISTINCT conv_id, steps, steps > 60 FROM journeys"
    )
    assert_rows(chunked.drop("chunk_id"), expected)
    chunks = collect_rows(
        chunked.groupBy("chunk_id").agg(F.count("*"), F.sum("sessions"))
    )
    assert all(
        count == 1 or (count <= 4 and sessions <= 60) for _, count, sessions in chunks
    )


def test_daily_requests_round_trip_journeys(warehouse, odd, odd_folder, splitting):
    limits = RequestLimits(max_journeys=3, max_sessions=60)
    journeys = build_journeys(odd.sessions, odd.conversions)
    requests = collect_rows(write_daily_requests(warehouse, journeys, limits))

    journey_rows = sql_rows(
        odd_folder,
        """SELECT conv_date, (dense_rank() OVER (PARTITION BY conv_date ORDER BY conv_id) - 1) // 3,
                  {conversion_id: conv_id, session_id: session_id, "timestamp": ts::VARCHAR,
                   channel_label: channel_name, holder_engagement: holder_engagement,
                   closer_engagement: closer_engagement, "conversion": (place = steps)::INTEGER,
                   impression_interaction: impression_interaction}
           FROM journeys WHERE steps <= 60 ORDER BY conv_date, conv_id, place""",
    )
    expected = []
    for key, group in groupby(journey_rows, lambda row: row[:2]):
        touchpoints = [row[2] for row in group]
        body = {"customer_journeys": touchpoints, "redistribution_parameter": {}}
        expected.append(
            (
                *key,
                sum(row["conversion"] for row in touchpoints),
                len(touchpoints),
                body,
            )
        )
    assert [(*row[:4], json.loads(row[4])) for row in sorted(requests)] == expected

    part_files = Path(warehouse.folder("requests")).rglob("part-*")
    lines = [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(row[4] for row in requests)
    oversize_journeys = sql_rows(
        odd_folder, "SELECT DISTINCT conv_id, steps FROM journeys WHERE steps > 60"
    )
    assert oversize_journeys
    assert_rows(warehouse.table(OVERSIZE_JOURNEYS).read(), oversize_journeys)


def test_coded_requests_omit_impressions_and_include_redistribution_parameter(shop):
    journeys = build_journeys(shop.sessions, shop.conversions, semantics="coded")
    requests = encode_requests(journeys, ["conv_id"], {"Direct": {"share": 1}}, "coded")
    body = json.loads(requests.first().body)
    assert body["redistribution_parameter"] == {"Direct": {"share": 1}}
    assert "impression_interaction" not in body["customer_journeys"][0]
