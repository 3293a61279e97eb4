"""Contiguous shards balanced by byte size, computed from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import collection_literal, integer_divide
from touchline.llm.frames import column, columns_except, row_hash
from touchline.llm.prefix_sums import RankedRows
from touchline.scratch import materialize


def stored_bytes(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one for a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def shard_documents(
    docs: DataFrame, num_shards: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Run :func:`assign_shards` by text hash, which mixes sources and keeps duplicates adjacent."""
    text = column(text_col)
    return assign_shards(
        docs, num_shards, stored_bytes(text), F.xxhash64(text), column(id_col)
    )


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it, both zero-based, to every row.

    Rows are sorted by ``group_key`` and ``sort_key``, and their cumulative size is split into
    equal ranges. A group is assigned to the shard containing its midpoint. A group larger than the
    largest row would cause skew, so its rows are assigned by their own midpoints. Each shard's size
    thus differs from the mean by at most the largest row's size, and shards may be empty if there
    are few rows. ``size`` must be a positive integer. Duplicate rows each get their own slot, and
    other ties are broken by row hash.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(
        F.struct(*columns_except(df, "shard", "slot")).alias("row"),
        size.cast("bigint").alias("size"),
        F.struct(group_key.alias("value")).alias("group"),
        sort_key.alias("within"),
        row_hash(df).alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    # Sorting by source partition lets range partitioning split a large run of identical rows.
    order_by = ["group", F.asc_nulls_last("within"), "tie", "origin"]
    ranking = RankedRows.of(keyed, order_by, F.col("size"))
    boundaries = collection_literal(
        _shard_boundaries(ranking, num_shards),
        "array<struct<shard: int, first: bigint>>",
    )
    rank = F.col("rank")
    shard_start = F.element_at(
        F.filter(boundaries, lambda boundary: boundary["first"] <= rank), -1
    )
    return ranking.ranked.withColumn("cut", shard_start).select(
        "row.*", "cut.shard", (rank - F.col("cut.first")).alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to ``folder/shard=<n>``, which must be new, in files of consecutive slots.

    Shards are contiguous, so no shuffle is needed and tasks can write a large shard in parallel.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _shard_boundaries(ranking: RankedRows, num_shards: int) -> list[dict]:
    """Return the rank of the ``first`` row of each non-empty ``shard``."""
    df = materialize(ranking.summed.select("group", "size", "rank", "offset"))
    groups = materialize(
        df.groupBy("group")
        .agg(
            F.min("offset").alias("start"),
            F.sum("size").alias("length"),
            F.count("*").alias("n"),
        )
        .where((F.col("n") > 1) & (F.col("length") <= ranking.largest))
    )
    twice_midpoint = 2 * F.coalesce("start", "offset") + F.coalesce("length", "size")
    shard = integer_divide(
        twice_midpoint.cast("decimal(20, 0)") * num_shards, 2 * max(ranking.total, 1)
    )
    by_shard = df.join(groups, "group", "left").groupBy(shard.alias("shard"))
    return [
        row.asDict()
        for row in sorted(by_shard.agg(F.min("rank").alias("first")).collect())
    ]
