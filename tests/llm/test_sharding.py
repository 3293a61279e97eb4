"""Tests that shards are contiguous, balanced and deterministic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import collect_rows, settings
from touchline.llm.sharding import assign_shards, shard_documents, write_shards


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_shard_boundaries_match_cumulative_sum(spark):
    sizes = random.Random(4).choices(range(1, 200), k=500)
    df = corpus.create_df(spark, enumerate(sizes), "n bigint, size bigint")
    expected, offset, row_counts = [], 0, Counter()
    for index, size in enumerate(sizes):
        shard = (2 * offset + size) * 7 // (2 * sum(sizes))
        expected.append((index, size, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1
    sharded_df = assign_shards(df, 7, F.col("size"), F.col("n"), F.col("n"))
    assert sorted(collect_rows(sharded_df)) == expected


def test_keeps_small_groups_together_and_splits_oversized_group(spark, tmp_path):
    rng = random.Random(5)
    texts = ["é" * rng.randint(1, 150) for _ in range(400)] + ["x" * 2_500, None, ""]
    rows = corpus.assign_random_ids(texts) + [(None, "hot " * 25)] * 400
    sharded_df = shard_documents(corpus.create_df(spark, rows), 8)
    actual = collect_rows(sharded_df)
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert set(
        collect_rows(shard_documents(corpus.create_df(spark, rows[::-1]), 8))
    ) == set(actual)

    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, text, shard, slot in actual:
        shard_sizes[shard] += len((text or "").encode()) + 1
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= 2_501 for shard in range(8)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 25
    ]

    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    assert set(collect_rows(stored_df)) == set(actual)


def test_handles_fewer_rows_than_shards_and_conflicting_columns(spark):
    sharded_df = shard_documents(
        corpus.with_conflicting_columns(corpus.create_df(spark, [(1, "a")])), 4
    )
    assert collect_rows(sharded_df.select("shard", "slot")) == [(2, 0)]
    corpus.assert_extra_columns_preserved(sharded_df, ["shard"])
