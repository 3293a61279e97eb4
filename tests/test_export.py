import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests import odd_shop, small_shop
from tests.support import assert_rows, list_part_files, collect_rows, parse_utc
from touchline.operators.bounded import create_local_dataframe
from touchline.queries.reports import report_revisions
from touchline.schemas import REPORT
from touchline.sources.export import (
    export_report_csv,
    publish_report,
    read_report_csv,
    read_snapshots,
)

# Synthetic labels that CSV writers and readers commonly mishandle.
CONTROL_CHARACTERS = [
    "a\rb",
    "a\r\nb",
    "\n",
    "\t",
    "a\0b",
    "\x1a",
    "\x85",
    "\u2028",
    "\ufeff",
]
LABELS = [
    *odd_shop.EDGE_CASE_CHANNELS,
    *CONTROL_CHARACTERS,
    '"',
    '""',
    '\\"',
    "#",
    "x" * 9_000,
]


@pytest.fixture
def report(spark):
    return create_local_dataframe(spark, small_shop.STORED_REPORT, REPORT.ddl)


def test_export_round_trips_edge_case_labels_and_numbers(spark, tmp_path):
    rows = [(label, label, 1e-7 / 3, 0.0, -1e21 / 7) for label in LABELS]
    path = export_report_csv(
        create_local_dataframe(spark, rows, REPORT.ddl), str(tmp_path)
    )
    expected = [(*row, None, row[4] / row[2]) for row in rows]
    assert sorted(collect_rows(read_report_csv(spark, path))) == sorted(expected)

    (part_file,) = Path(path).glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert ",".join(header) == "CPO,ROAS,channel_name,cost,date,credit,credit_revenue"
    assert sorted(record[2] for record in records) == sorted(LABELS)
    assert {record[0] for record in records} == {""}


def test_export_overwrites_only_previous_export(spark, report, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    export_report_csv(report, str(tmp_path))
    path = export_report_csv(report.where("channel_name = 'Paid'"), str(tmp_path))
    assert_rows(read_report_csv(spark, path), small_shop.REPORT[:1])
    assert unrelated_file.exists()


def test_snapshots_accumulate_and_are_immutable(spark, report, tmp_path):
    location = (tmp_path / "bucket").as_uri()
    assert read_snapshots(spark, location).count() == 0
    publish_report(report.limit(1), location, "2023-09-02 06:00:00")
    files_before = list_part_files(tmp_path)
    publish_report(report, location, "2023-09-03 07:08:09")
    with pytest.raises(AnalysisException, match="already exists"):
        publish_report(report, location, "2023-09-02 06:00:00")
    assert files_before < list_part_files(tmp_path)
    assert_rows(
        read_snapshots(spark, location).groupBy("snapshot").count(),
        [
            ("channel_reporting_20230902_060000.csv", 1),
            ("channel_reporting_20230903_070809.csv", 4),
        ],
    )


def test_detects_revisions_between_snapshots(spark, report, tmp_path):
    publish_report(
        report.where("channel_name <> 'Direct'"), str(tmp_path), "2023-10-01 02:30:00"
    )
    publish_report(report.replace(9.0, 7.0), str(tmp_path), "2023-10-02")
    revisions_df = report_revisions(spark, str(tmp_path))
    previous_at = parse_utc("2023-10-01 02:30:00").replace(tzinfo=None)
    expected = [
        ("Direct", previous_at, "added", 0.0),
        ("Paid", previous_at, "revised", -2.0),
    ]
    assert_rows(
        revisions_df.select("channel_name", "previous_at", "change", "cost_change"),
        expected,
    )


def test_publish_failure_propagates_to_caller(report, tmp_path):
    (tmp_path / "taken").write_text("a file, where a folder is needed")
    with pytest.raises(Py4JJavaError):
        publish_report(report, str(tmp_path / "taken"), "2023-09-02")
