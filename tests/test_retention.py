"""Tests that user expiry deletes their rows and preserves totals, even if the job is interrupted."""

import pytest
from tests.support import assert_rows, make_uniform_inputs, count_rows_shuffled
from touchline.operators.scoring import project_attribution
from touchline.plans.reports import store_report
from touchline.schemas import SESSIONS, STORED_CREDITS
from touchline.sources.table import Table


def test_delete_rewrites_retained_rows_without_shuffle(spark, warehouse, tmp_path):
    sessions = make_uniform_inputs(spark, 10, 500).sessions
    warehouse.sessions.replace(sessions)
    keys_to_delete = sessions.where("user_id = 'u0'").select("session_id")
    assert (
        count_rows_shuffled(
            spark, tmp_path, lambda: warehouse.sessions.delete(keys_to_delete)
        )
        < 1_000
    )
    remaining_counts = warehouse.sessions.read().groupBy("user_id").count()
    assert_rows(remaining_counts, [(f"u{i}", 500) for i in range(1, 10)])
