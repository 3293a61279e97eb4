"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets collapse into one node, and nodes whose signatures match in a
band share a bucket. Each pair of nodes in a bucket is either merged into one component or ruled
out, in two passes that avoid materializing all of the bucket's pairs:

1. Each node is verified against its two most frequent bucket leaders (a leader is the bucket's
   smallest node id). This connects most of a near-duplicate cluster of any size in linear time.
2. Buckets that still span several components are compared in tiles, using two-bit sketches of the
   signatures. Nodes are grouped by their smallest leader (``home``), and each group is split into
   blocks. A node with a candidate match in a block probes it once and is verified against all of
   its nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.hashing import splitmix64
from touchline.llm import arrays
from touchline.llm.components import with_component, with_smallest_id
from touchline.llm.frames import (
    column,
    deduplicate_documents,
    document_key,
    unique_column_name,
)
from touchline.llm.superminhash import ShingleSets, compute_signatures
from touchline.llm.tasks import map_groups, map_texts
from touchline.llm.tiles import Pairs, compare_in_tiles, assign_tiles
from touchline.llm.words import text_blocks
from touchline.operators.bounded import broadcast_if_small
from touchline.operators.components import UnionFind, connected_components
from touchline.scratch import materialize

_MAX_LEADER_ATTEMPTS = 2
_SKETCH_SIGMAS = 5
_SKETCHES_PER_ROW = 4
_ALL_BLOCKS = -1

# When sizing blocks, a shingle set counts as one row, plus one row per this many shingles.
_SHINGLES_PER_ROW = 2_000


@dataclass(frozen=True)
class MinHash:
    """Settings for linking texts with a Jaccard similarity of at least ``percent`` %.

    Similarity is computed over shingles of ``shingle_words`` words. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A pair with similarity ``s`` shares no bucket with
    probability ``(1 - s ** band_rows) ** bands``: by default two in a million at the threshold,
    and far less above it. ``block_rows`` only controls task size.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    block_rows: int = 256

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("settings must be positive, and percent at most 100")

    @property
    def slots(self) -> int:
        return self.bands * self.band_rows

    @property
    def sketch_radius(self) -> float:
        """Maximum Hamming distance, in two-bit slots, allowed for a pair at the threshold."""
        mismatch_prob = 0.75 * (1 - self.percent / 100)
        stddev = math.sqrt(self.slots * mismatch_prob * (1 - mismatch_prob))
        return self.slots * mismatch_prob + _SKETCH_SIGMAS * stddev


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or have no words match nothing. Rows with the same id and text count as one
    document. ``component_id`` is null only if every id in the component is null.
    """
    groups = _assign_groups(
        deduplicate_documents(docs, id_col, text_col), method, id_col, text_col
    )
    return groups.select(
        F.col("key.id").alias(id_col),
        "n_shingles",
        F.col("keeper.id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unchanged row for each document that :func:`near_duplicate_groups` keeps."""
    docs = deduplicate_documents(docs, id_col, text_col)
    key_col = unique_column_name(docs, "dropped")
    duplicates = _assign_groups(docs, method, id_col, text_col).where("key <> keeper")
    duplicate_keys = broadcast_if_small(duplicates.select(F.col("key").alias(key_col)))
    return docs.join(
        duplicate_keys, document_key(id_col, text_col) == F.col(key_col), "left_anti"
    )


def _assign_groups(
    docs: DataFrame, method: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and canonical document key (``keeper``)."""
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), column(text_col).alias("text")
    )
    schema = (
        "digest binary, n_shingles bigint, buckets array<bigint>, sketch array<bigint>"
    )
    signature = map_texts(partial(_compute_signatures, method), schema, F.col("text"))
    signatures = materialize(texts.select("key", F.inline(F.array(signature))))
    signature_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    )
    nodes = materialize(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("first_id"), *signature_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, method)
    canonical_keys = with_smallest_id(
        nodes.select("node", "digest", "first_id"), components
    )
    return signatures.join(canonical_keys, "digest", "left").select(
        "key", "n_shingles", F.coalesce("component_id", "key").alias("keeper")
    )


def _find_components(nodes: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    stats = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    leaders = broadcast_if_small(stats.where("size > 1").drop("size"))
    members = materialize(banded.join(leaders, "bucket"))
    min_leaders = members.groupBy("node").agg(F.min("leader").alias("home"))
    candidates = materialize(
        nodes.drop("digest", "buckets")
        .join(min_leaders, "node")
        .withColumn("weight", 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_ROW))
    )
    candidate_keys = broadcast_if_small(
        candidates.select(F.col("first_id").alias("key"), "node")
    )
    node_texts = materialize(texts.join(candidate_keys, "key").drop("key"))

    singletons = candidates.selectExpr("node", "node AS home", "0 AS block")
    probes = _leader_visits(members).join(candidates.select("node", "weight"), "node")
    first_pass = connected_components(
        _verify_candidates(probes, singletons, node_texts, method)
    )

    node_blocks = materialize(
        _assign_blocks(with_component(candidates.drop("first_id"), first_pass), method)
    )
    edges = _verify_candidates(
        _remaining_probes(members, node_blocks, method), node_blocks, node_texts, method
    )
    return connected_components(first_pass.where("node <> component").union(edges))


def _leader_visits(members: DataFrame) -> DataFrame:
    """Build probes from each node to its most frequent bucket leaders.

    A leader seen in only one bucket is skipped, as that is usually a chance collision.
    """
    by_frequency = Window.partitionBy("node").orderBy(F.desc("count"), "leader")
    return (
        members.where("node <> leader")
        .repartition("node")
        .groupBy("node", "leader")
        .count()
        .where("count > 1")
        .withColumn("rank", F.row_number().over(by_frequency))
        .where(F.col("rank") <= _MAX_LEADER_ATTEMPTS)
        .selectExpr("node", "leader AS home", "0 AS block")
    )


def _assign_blocks(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Add each node's ``block``, group block count (``blocks``) and component size (``family``)."""
    blocks = nodes.groupBy("home").agg(
        F.ceil(F.sum("weight") / method.block_rows).alias("blocks")
    )
    component_sizes = nodes.groupBy("component").agg(F.count("*").alias("family"))
    return (
        nodes.join(broadcast_if_small(blocks.where("blocks > 1")), "home", "left")
        .join(
            broadcast_if_small(component_sizes.where("family > 1")), "component", "left"
        )
        .fillna({"blocks": 1, "family": 1})
        .withColumn("block", _node_bucket(F.col("blocks")))
    )


def _remaining_probes(
    members: DataFrame, node_blocks: DataFrame, method: MinHash
) -> DataFrame:
    """Build a probe for each block in which a node may match a member of a larger component."""
    assignments = node_blocks.withColumnRenamed("block", "home_block")
    rows = materialize(members.select("node", "bucket").join(assignments, "node"))
    mixed_buckets = (
        rows.groupBy("bucket")
        .agg(
            F.max(F.struct("family", "component"))["component"].alias("largest"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .where("mixed")
    )
    unresolved = rows.join(broadcast_if_small(mixed_buckets), "bucket").select(
        *rows.columns, (F.col("component") == F.col("largest")).alias("settled")
    )
    tiles = assign_tiles(unresolved, _SKETCHES_PER_ROW * method.block_rows)
    schema = "node bigint, weight bigint, home bigint, blocks bigint, block bigint"
    probes = compare_in_tiles(tiles, partial(_candidate_probes, method), schema)
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    targets = F.when(F.array_contains("named", _ALL_BLOCKS), all_blocks).otherwise(
        F.col("named")
    )
    return (
        probes.groupBy("node", "weight", "home", "blocks")
        .agg(F.collect_set("block").alias("named"))
        .select("node", "weight", "home", F.explode(targets).alias("block"))
    )


def _verify_candidates(
    visits: DataFrame, node_blocks: DataFrame, node_texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges connecting each probe in ``visits`` to all its matches in the target block.

    Blocks with many probes are salted (``shift``) to spread them over tasks of bounded weight.
    """
    block_keys = ["home", "block"]
    visits = materialize(visits)
    num_salts = F.ceil(F.sum("weight") / method.block_rows).alias("shifts")
    salt_counts = broadcast_if_small(visits.groupBy(*block_keys).agg(num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    targets = node_blocks.join(salt_counts, block_keys).select(
        "node", *block_keys, all_salts.alias("shift"), F.lit(False).alias("visiting")
    )
    salt = _node_bucket(F.col("shifts"))
    probes = visits.join(salt_counts, block_keys).select(
        "node", *block_keys, salt, F.lit(True)
    )
    rows = targets.union(probes).join(node_texts, "node")
    verify = partial(_verified_links, method)
    return map_groups(
        rows, [*block_keys, "shift"], ["visiting"], verify, "node bigint, root bigint"
    )


def _node_bucket(count: Column) -> Column:
    return F.pmod(F.xxhash64("node"), count)


def _compute_signatures(method: MinHash, texts: pa.Array) -> tuple:
    sets = ShingleSets.of(texts, method.shingle_words)
    signatures = compute_signatures(sets, method.slots)
    slot_hashes = splitmix64(signatures + np.arange(method.slots, dtype=np.uint64))
    buckets = slot_hashes.reshape(len(signatures), method.bands, method.band_rows).sum(
        axis=2
    )
    low_bytes = np.pad(signatures.astype(np.uint8), ((0, 0), (0, -method.slots % 64)))
    sketches = np.hstack([np.packbits(low_bytes & bit, axis=1) for bit in (1, 2)])
    return (
        [hashlib.sha256(shingles).digest()[:16] for shingles in sets.each()],
        sets.sizes,
        arrays.rows_as_lists(buckets.view(np.int64)),
        arrays.rows_as_lists(sketches.view(np.int64)),
    )


def _candidate_probes(
    method: MinHash, batch: pa.RecordBatch, pairs: Pairs
) -> Iterator[list]:
    """Yield probes for cross-component pairs that pass the size and sketch filters.

    A node that may match in most blocks of a ``home`` group emits a single ``_ALL_BLOCKS`` row.
    """
    node, weight, group, blocks = arrays.columns_to_numpy(
        batch, "node", "weight", "home", "blocks"
    )
    component, component_size, size = arrays.columns_to_numpy(
        batch, "component", "family", "n_shingles"
    )
    bit_planes = (
        arrays.lists_as_rows(batch["sketch"]).view(np.uint64).reshape(len(node), 2, -1)
    )
    rank = np.argsort(np.lexsort((component, component_size)))
    block_keys = np.stack((group, blocks, batch["home_block"]))
    unique_blocks, block_index = np.unique(block_keys, axis=1, return_inverse=True)
    probe_keys = []
    for left, right in pairs:
        smaller = np.minimum(size[left], size[right])
        larger = np.maximum(size[left], size[right])
        cross_component = component[left] != component[right]
        eligible = cross_component & (100 * smaller >= method.percent * larger)
        left, right = left[eligible], right[eligible]
        diff = bit_planes[left] ^ bit_planes[right]
        similar = (
            np.bitwise_count(diff[:, 0] | diff[:, 1]).sum(axis=1)
            <= method.sketch_radius
        )
        left, right = left[similar], right[similar]
        probe, target = np.where(rank[left] < rank[right], (left, right), (right, left))
        probe_keys.append(np.unique(probe * len(node) + block_index[target]))
    probe, target_block = np.divmod(np.unique(np.concatenate(probe_keys)), len(node))
    group, blocks, block = unique_blocks[:, target_block]
    run_lengths = np.diff(arrays.run_offsets(probe, group))
    run_index, run_position = arrays.expand_segments(run_lengths)
    probe_all = 2 * run_lengths[run_index] > np.minimum(blocks, method.block_rows)
    columns = (
        node[probe],
        weight[probe],
        group,
        blocks,
        np.where(probe_all, _ALL_BLOCKS, block),
    )
    yield [values[~probe_all | (run_position == 0)] for values in columns]


def _verified_links(
    method: MinHash, batch: pa.RecordBatch, borders: np.ndarray
) -> Iterator[tuple]:
    node, is_probe = arrays.columns_to_numpy(batch, "node", "visiting")
    blocks = (batch["text"][rows] for rows in text_blocks(batch["text"]))
    sets = [
        s
        for block in blocks
        for s in ShingleSets.of(block, method.shingle_words).each()
    ]
    sizes = np.array([len(s) for s in sets])
    union_find = UnionFind(len(node))
    for start, end in pairwise(borders.tolist()):
        probe_start = end - int(is_probe[start:end].sum())
        targets, target_sizes = (
            np.concatenate(sets[start:probe_start]),
            sizes[start:probe_start],
        )
        target_starts = arrays.lengths_to_offsets(target_sizes)[:-1]
        probe_sets = sets[probe_start:end]
        masks = (
            s.take(s.searchsorted(targets), mode="clip") == targets for s in probe_sets
        )
        overlap = np.array(
            [np.add.reduceat(mask, target_starts, dtype=np.int64) for mask in masks]
        )
        union_sizes = sizes[probe_start:end, None] + target_sizes - overlap
        probe, target = np.nonzero(100 * overlap >= method.percent * union_sizes)
        union_find.union(probe_start + probe, start + target)
    non_root = node != node[union_find.roots]
    yield node[non_root], node[union_find.roots[non_root]]
