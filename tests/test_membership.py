"""Test that key filters match join semantics without broadcasting large key sets."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, parse_utc
from touchline.operators import bounded, membership
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.membership import KeyFilter
from touchline.schemas import SESSIONS

ROWS = [(f"k{i % 400}", i) for i in range(600)] + [(None, 0), ("", 0)]
KEYS = {f"k{i}" for i in range(0, 500, 7)} | {""}


def assert_exact_split(spark):
    df = create_local_dataframe(spark, ROWS, "id string, n int")
    keys_df = create_local_dataframe(
        spark, [(key,) for key in [*KEYS, *KEYS, None]], "id string"
    )
    key_filter = KeyFilter.of(keys_df, df.where("n < 100"), df.where("n >= 100"))
    assert_rows(
        key_filter.marked(df, "found"), [(*row, row[0] in KEYS) for row in ROWS]
    )
    assert_rows(key_filter.inside(df), [row for row in ROWS if row[0] in KEYS])
    assert_rows(key_filter.outside(df), [row for row in ROWS if row[0] not in KEYS])


@pytest.mark.parametrize("limit", [0, 200, 100_000, bounded.MAX_BROADCAST_BYTES])
def test_key_filter_is_exact_for_any_broadcast_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", limit)
    assert_exact_split(spark)


def test_key_filter_is_exact_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 100_000)
    monkeypatch.setattr(membership, "_hash", lambda columns: F.xxhash64(*columns) % 50)
    assert_exact_split(spark)
