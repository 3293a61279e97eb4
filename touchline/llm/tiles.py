"""Pairwise comparison of the members of each bucket, in tasks of bounded size.

A large bucket is split into blocks, and each pair of blocks is compared in one tile. Candidate
pairs are generated as batches of index arrays inside a task and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    columns_to_numpy,
    split_by_weight,
    segment_sums,
    expand_segments,
)
from touchline.llm.tasks import map_groups
from touchline.operators.bounded import broadcast_if_small

TILE_KEY = ("bucket", "low", "high")

_PAIRS_PER_BATCH = 1 << 15

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member to its tiles, adding the columns ``low``, ``high`` and ``block``.

    ``members`` has integer columns ``bucket`` and ``node`` and a boolean ``settled``. Settled
    members need not be compared with each other, so a mostly settled bucket takes linear work.
    """
    block_counts = (
        members.groupBy("bucket")
        .agg(
            F.count_if(~F.col("settled")).alias("open"),
            F.count_if("settled").alias("closed"),
        )
        .where("open > 0 AND open + closed > 1")
        .select(
            "bucket",
            F.ceil(F.col("open") / block_rows).alias("open_blocks"),
            F.ceil(F.col("closed") / block_rows).alias("closed_blocks"),
        )
    )
    settled = F.col("settled")
    node_hash = F.xxhash64("node")
    open_blocks = F.col("open_blocks")
    closed_blocks = F.col("closed_blocks")
    block = F.when(settled, open_blocks + F.pmod(node_hash, closed_blocks))
    num_partners = F.when(settled, open_blocks).otherwise(open_blocks + closed_blocks)
    return (
        members.join(broadcast_if_small(block_counts), "bucket")
        .withColumn("block", block.otherwise(F.pmod(node_hash, open_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            *members.columns,
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            "block",
        )
    )


def compare_in_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch, Pairs], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Call ``compare`` with batches of complete tiles and the row indices of candidate pairs."""

    def compare_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterable[Sequence]:
        return compare(batch, _candidate_pairs(batch, offsets))

    return map_groups(tiles, TILE_KEY, ["block"], compare_batch, ddl)


def _candidate_pairs(batch: pa.RecordBatch, offsets: np.ndarray) -> Pairs:
    low, high, block = columns_to_numpy(batch, "low", "high", "block")
    tile_idx, _ = expand_segments(np.diff(offsets))
    in_low_block = block == low
    high_block_start = offsets[:-1] + segment_sums(in_low_block, offsets)
    first_partner = np.where(
        low == high, np.arange(len(tile_idx)) + 1, high_block_start[tile_idx]
    )
    pair_counts = np.where(in_low_block, offsets[tile_idx + 1] - first_partner, 0)
    for rows in split_by_weight(pair_counts, _PAIRS_PER_BATCH):
        row_idx, pos = expand_segments(pair_counts[rows])
        row_idx += rows.start
        yield row_idx, first_partner[row_idx] + pos
