import json

import pytest

from tests import small_shop
from tests.support import make_response_body, assert_rows, parse_utc, write_tables
from touchline.cli import ACCESS_KEY_VARIABLE, main
from touchline.schemas import REDISTRIBUTION_RULES
from touchline.sources.export import read_report_csv, read_snapshots


def test_steps_run_individually_on_staged_tables(spark, warehouse, shop):
    main(["stage", "--data", shop.folder, "--warehouse", warehouse.root], spark)
    for step in ("score", "report", "export", "publish"):
        main([step, "--warehouse", warehouse.root], spark)
    exported_df = read_report_csv(
        spark, warehouse.folder("export/channel_reporting.csv")
    )
    assert_rows(exported_df, small_shop.REPORT)
    assert read_snapshots(spark, warehouse.folder("published")).count() == len(
        small_shop.REPORT
    )


def test_weights_and_rules_are_passed_to_scorer(spark, warehouse, shop, tmp_path):
    path_args = ["--data", shop.folder, "--warehouse", warehouse.root]
    scoring_args = [
        "--weights",
        "1",
        "0",
        "0",
        "--rules",
        shop.path(REDISTRIBUTION_RULES),
    ]
    main(
        [
            "run",
            *path_args,
            *scoring_args,
            "--start",
            "2023-09-02",
            "--end",
            "2023-09-03",
        ],
        spark,
    )
    statement = "SELECT conv_id, session_id, credit FROM credits WHERE credit > :least"
    output_path = str(tmp_path / "result")
    main(
        ["sql", statement, *path_args, "--param", "least=0", "--output", output_path],
        spark,
    )
    expected = [("c2", "s1", 1.0), ("c4", "s6", 0.5), ("c4", "s7", 0.5)]
    assert_rows(spark.read.parquet(output_path), expected)


def test_load_responses_supports_custom_credit_field(spark, warehouse, tmp_path):
    body = make_response_body(("c1", "s1", 1.0)).replace("credit", "share")
    folder = write_tables(
        tmp_path, {"scoring_responses": [(1, 1, parse_utc("2023-10-10"), body)]}
    )
    path_args = ["--data", folder, "--warehouse", warehouse.root]
    main(["load-responses", *path_args, "--credit-field", "share"], spark)
    assert_rows(warehouse.credits.read().select("credit"), [(1.0,)])


def test_catch_up_sends_redistribution_parameter_to_service(
    spark, warehouse, shop, monkeypatch
):
    def echo_fraction(body, *_):
        request = json.loads(body)
        credit_field = {"credit": request["redistribution_parameter"]["Direct"]}
        scores = [row | credit_field for row in request["customer_journeys"]]
        return json.dumps({"statusCode": 200, "value": scores})

    # Stub the scoring service and use a dummy access key.
    monkeypatch.setattr("touchline.cli.http_transport", lambda url: echo_fraction)
    monkeypatch.setenv(ACCESS_KEY_VARIABLE, "made-up-key")
    path_args = ["--data", shop.folder, "--warehouse", warehouse.root]
    service_args = [
        "--service-url",
        "https://scoring.invalid",
        "--conversion-type",
        "orders",
    ]
    main(
        [
            "catch-up-coded",
            *path_args,
            *service_args,
            "--redistribution",
            '{"Direct": 0.25}',
        ],
        spark,
    )
    assert_rows(warehouse.report.read().select("credit").distinct(), [(0.25,)])


def test_named_query_prints_results(spark, shop, capsys):
    main(["query", "channel_report", "--data", shop.folder], spark)
    assert "Paid" in capsys.readouterr().out


def test_non_json_parameter_is_treated_as_string(spark, shop, capsys):
    statement = (
        "SELECT max(session_id) FROM session_sources WHERE channel_name = :channel"
    )
    main(["sql", statement, "--data", shop.folder, "--param", "channel=Paid"], spark)
    assert "s5" in capsys.readouterr().out


def test_invalid_usage_fails_fast_with_descriptive_error(
    spark, warehouse, shop, monkeypatch
):
    path_args = ["--data", shop.folder, "--warehouse", warehouse.root]
    with pytest.raises(SystemExit, match="--data is required"):
        main(["run", "--warehouse", warehouse.root], spark)
    with pytest.raises(SystemExit, match="has no table channel_reporting"):
        main(["publish", "--warehouse", warehouse.root], spark)
    with pytest.raises(SystemExit, match="--end is required"):
        main(["run", *path_args, "--start", "2023-09-02"], spark)
    with pytest.raises(SystemExit, match="unknown query"):
        main(["query", "nothing", "--data", shop.folder], spark)
    monkeypatch.delenv(ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="access key"):
        main(["run", *path_args, "--service-url", "https://scoring.invalid"], spark)
