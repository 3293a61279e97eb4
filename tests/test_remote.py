"""Test remote scoring, using a fake service, URL and access key."""

import io
import json
import urllib.error
import urllib.request
import uuid
from dataclasses import replace

import pytest
from tests.support import assert_rows, get_physical_plan, collect_rows
from touchline.operators.scoring import project_attribution, score_journeys
from touchline.plans import coded
from touchline.plans.remote import (
    RemoteScorer,
)
from touchline.semantics import Semantics
from touchline.service.client import ScoringService, http_transport, score_remote
from touchline.service.requests import RequestLimits
from touchline.sources.warehouse import Warehouse

ACCESS_KEY = "made-up-key"
LAST_TOUCH = [
    ("c1", "s1", 0.0),
    ("c1", "s2", 1.0),
    ("c2", "s1", 0.0),
    ("c2", "s2", 0.0),
    ("c2", "s3", 1.0),
    ("c4", "s6", 0.0),
    ("c4", "s7", 1.0),
]


@pytest.fixture
def calls(tmp_path):
    """A directory where the fake service writes one marker file per conversion in each request."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    return calls_dir


def asked(calls_dir):
    return sorted(file.name.split("-")[0] for file in calls_dir.iterdir())


def make_last_touch_service(
    calls_dir, statuses=None, limits=RequestLimits(max_journeys=1)
):
    """Create a fake service that assigns all credit to the converting session.

    ``statuses`` maps conversion IDs to status codes. A status of None raises ConnectionError.
    """

    def transport(body, conversion_type, access_key):
        assert (conversion_type, access_key) == ("orders", ACCESS_KEY)
        rows = json.loads(body)["customer_journeys"]
        for conv_id in {row["conversion_id"] for row in rows}:
            (calls_dir / f"{conv_id}-{uuid.uuid4().hex}").touch()
        status = (statuses or {}).get(conv_id, 200)
        if status is None:
            raise ConnectionError(f"no route for {access_key}")
        errors = [{"conversion_id": conv_id, "message": "odd"}] if status == 206 else []
        scored_rows = [row | {"credit": row["conversion"]} for row in rows]
        return json.dumps(
            {"statusCode": status, "value": scored_rows, "partialFailureErrors": errors}
        )

    return ScoringService(
        transport,
        ACCESS_KEY,
        "orders",
        limits,
        concurrency=2,
        attempts=2,
        backoff_seconds=0,
    )


def make_fixed_response_service(calls_dir, body):
    return replace(
        make_last_touch_service(calls_dir, limits=RequestLimits()),
        transport=lambda *_: body,
    )


def test_score_remote_pairs_requests_with_responses_without_shuffle(spark, calls):
    columns = ("string(id) AS request_key", "'?' AS body", "array(id) AS asked")
    responses = score_remote(
        spark.range(0, 9, 1, 4).selectExpr(*columns),
        make_fixed_response_service(calls, "!"),
    )
    assert "Exchange" not in get_physical_plan(responses)
    assert responses.rdd.getNumPartitions() == 2
    assert_rows(
        responses.drop("received_at"), [(str(n), [n], "!", None) for n in range(9)]
    )


def test_catch_up_with_service_matches_sequential_daily_runs(
    spark, warehouse, odd, calls
):
    hours = 24 * 20
    daily_warehouse = Warehouse(spark, warehouse.folder("stepwise"))
    service = make_last_touch_service(calls, limits=RequestLimits(10, 20))
    scorer = RemoteScorer(daily_warehouse, service, Semantics.CODED, send_oversize=True)
    for day in ("2023-11-01", "2023-11-02"):
        expected = coded.daily_run(
            daily_warehouse, odd.inputs, hours=hours, scorer=scorer, run_time=day
        )
    requested_ids = asked(calls)
    report = coded.catch_up_with_service(warehouse, odd.inputs, service, hours=hours)
    assert_rows(report, collect_rows(expected))
    assert_rows(warehouse.credits.read(), collect_rows(daily_warehouse.credits.read()))
    assert asked(calls) == sorted(requested_ids * 2)


def test_access_key_is_required_and_omitted_from_repr(calls):
    assert ACCESS_KEY not in repr(make_last_touch_service(calls))
    with pytest.raises(ValueError, match="access key"):
        ScoringService(http_transport("https://scoring.invalid"), " ", "orders")


def test_http_transport_posts_json_with_api_key_header(monkeypatch):
    def echo_request(request, timeout):
        captured = [
            request.method,
            request.full_url,
            dict(request.header_items()),
            timeout,
        ]
        return io.BytesIO(json.dumps([*captured, request.data.decode()]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", echo_request)
    assert json.loads(
        http_transport("https://scoring.invalid/v1", 5)('"é"', "a b", ACCESS_KEY)
    ) == [
        "POST",
        "https://scoring.invalid/v1?conv_type_id=a+b",
        {"Content-type": "application/json", "X-api-key": ACCESS_KEY},
        5,
        '"é"',
    ]


def test_http_transport_returns_client_error_body_and_raises_retryable_errors(
    monkeypatch,
):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            "", int(request.data), "refused", {}, io.BytesIO(b"why")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    post = http_transport("https://scoring.invalid")
    assert post("400", "orders", ACCESS_KEY) == "why"
    for status in ("429", "503"):
        with pytest.raises(urllib.error.HTTPError):
            post(status, "orders", ACCESS_KEY)
