"""Tests that hot keys are detected and split without changing results."""

import random
from collections import Counter
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan, collect_rows, settings
from touchline.analytics.audits import check_credit_links
from touchline.operators import bounded, components
from touchline.operators.bounded import (
    distinct_keys,
    prefilter_by_keys,
    create_local_dataframe,
)
from touchline.operators.ordered import (
    OrderedGroups,
    checksum,
    count,
    minimum,
    nearest,
    with_row_number,
    total,
)
from touchline.operators.skew import find_hot_keys, salted_join
from touchline.schemas import STORED_CREDITS

DDL = "key string, ts bigint, id bigint, value bigint"


def make_skewed_rows():
    """Build rows where one hot key has half the data, a single timestamp and long runs of nulls."""
    rng = random.Random(3)
    hot_rows = [
        ("hot", 5, n, rng.randrange(1, 99) if n % 97 == 50 else None)
        for n in range(400)
    ]
    cold_rows = [
        (
            f"k{rng.randrange(80)}",
            rng.choice([None, 1, 2]),
            n,
            rng.choice([None, 3, -8]),
        )
        for n in range(400, 800)
    ]
    return hot_rows + cold_rows


@pytest.fixture
def groups(spark, splitting):
    df = create_local_dataframe(spark, make_skewed_rows(), DDL)
    return OrderedGroups.of(df, ["key"], ["ts", "id"], find_hot_keys(df, ["key"]))


def test_hot_group_splits_into_balanced_blocks_despite_tied_timestamps(groups):
    block_sizes = Counter(collect_rows(groups.blocked.select("key", "_block")))
    assert {key for key, _ in block_sizes} == {"hot"}
    assert sum(block_sizes.values()) == 400
    assert max(block_sizes.values()) <= 50


def test_window_aggregates_match_sequential_scan(groups):
    value = F.col("value")
    aggregates = {"sum": total, "min": minimum, "near": nearest, "xor": checksum}
    result = (
        groups.before(
            **{f"{name}_before": agg(value) for name, agg in aggregates.items()}
        )
        .after(**{f"{name}_after": agg(value) for name, agg in aggregates.items()})
        .overall(known=count(value.isNotNull()))
    )

    def summarize(rows):
        values = [row[3] for row in rows if row[3] is not None]
        return (
            sum(values),
            min(values, default=None),
            [None, *values][-1],
            reduce(xor, values, 0),
        )

    expected = []
    rows = sorted(make_skewed_rows(), key=lambda row: (row[1] or 0, row[2]))
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        index = group.index(row)
        non_null_count = sum(other[3] is not None for other in group)
        expected.append(
            (
                *row,
                *summarize(group[:index]),
                *summarize(group[:index:-1]),
                non_null_count,
            )
        )
    assert_rows(result.rows, expected)


def test_subgroup_running_counts_span_block_boundaries(groups):
    numbered = (
        groups.with_columns(odd=F.col("id") % 2)
        .within("odd")
        .before(n=count(F.lit(True)))
    )
    hot_df = numbered.rows.where("key = 'hot'").select("id", "n")
    assert_rows(hot_df, [(i, i // 2) for i in range(400)])


def test_sampling_detects_hot_key_among_many_keys(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000)
    df = spark.range(1_500_000).select(key.alias("key"))
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_rows(df.where(hot_keys.holds_row()).distinct()) == [(-1,)]
    assert sum(hot_keys.pieces.values()) >= 8


def test_small_inputs_have_no_hot_keys(spark):
    assert not find_hot_keys(
        create_local_dataframe(spark, make_skewed_rows(), DDL), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, splitting, how):
    facts = create_local_dataframe(spark, make_skewed_rows(), DDL)
    lookup = create_local_dataframe(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), ("x", 4)], "key string, n int"
    )
    hot_keys = find_hot_keys(facts, ["key"])
    assert hot_keys
    salted = salted_join(facts, lookup, hot_keys, salt_by="id", how=how)
    assert_rows(salted, collect_rows(facts.join(lookup, "key", how)))


def test_credit_link_audit_reports_all_violations_for_hot_session(
    spark, shop, splitting
):
    orphan_credits = [(f"x{i}", "s6", 0.5) for i in range(100)]
    credits = shop.credits.union(
        create_local_dataframe(spark, orphan_credits, STORED_CREDITS.ddl)
    )
    expected = [
        ("c4", "s6", 0.5, "no_cost_row"),
        *((*row, "unknown_conversion") for row in orphan_credits),
    ]
    assert_rows(check_credit_links(credits, shop.inputs), expected)


def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch):
    def get_join_plan():
        keys = distinct_keys(
            spark.range(2_000_000).select((F.col("id") % 100).alias("id"))
        )
        return get_physical_plan(spark.range(10**9).join(keys, "id", "left_semi"))

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 1_000)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_keys_over_broadcast_limit_allow_aqe_skew_join(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 40_000, numPartitions=8).select(key, F.md5(F.hex("id")))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    with settings(spark, low_threshold_conf):
        joined = df.join(
            distinct_keys(df.select("key").where("key < 9")), "key", "left_semi"
        )
        assert len(joined.collect()) == 20_004
        assert "skew=true" in get_physical_plan(joined)


def test_prefilter_keeps_all_matches_with_or_without_broadcast(spark, monkeypatch):
    df, keys = spark.range(100), spark.range(98, 200)
    assert_rows(prefilter_by_keys(df, keys), [(98,), (99,)])
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 1_000)
    assert prefilter_by_keys(df, keys) is df


def test_row_numbers_are_consecutive_across_partitions(spark, splitting):
    numbered = with_row_number(spark.range(0, 3_000, 3, 5), "id")
    assert_rows(numbered, [(3 * i, i) for i in range(1_000)])


def test_connected_components_resolves_chain_star_and_pairs_over_multiple_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(
        components, "partitions_for", lambda _, row_count: -(-row_count // 150)
    )
    chain = [(n, n + 1) for n in range(400)]
    star = [(-1, n) for n in range(1_000, 1_200)]
    subgraphs = [
        [*chain, (3, 2)],
        star,
        [(5_000, 5_000)],
        *([(n, -n)] for n in range(2_000, 2_020)),
    ]
    edges = create_local_dataframe(
        spark, [edge for subgraph in subgraphs for edge in subgraph], "a long, b long"
    )
    actual = (
        components.connected_components(edges)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    expected = [
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    ]
    assert sorted(sorted(nodes) for _, nodes in collect_rows(actual)) == sorted(
        expected
    )
