"""Connected components using per-partition union-find and iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.hashing import splitmix64
from touchline.scratch import materialize
from touchline.session import partitions_for


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``edges`` (two non-null bigint columns).

    A component's ID is one of its nodes. Edges are partitioned evenly regardless of endpoint, so
    high-degree nodes cause no skew. Each task runs union-find on its partition. Conflicting roots
    for the same node become the next iteration's edges. Roots are chosen by a hash reseeded every
    iteration, so even a long chain loses a third of its edges per iteration.
    """
    edges = materialize(edges.toDF("a", "b"))
    label_history: list[DataFrame] = []
    while edge_count := edges.count():
        partitioned_edges = edges.repartition(
            partitions_for(edges.sparkSession, edge_count)
        )
        find_roots = partial(_local_roots, seed=len(label_history))
        roots = materialize(
            partitioned_edges.mapInArrow(find_roots, "node bigint, root bigint")
        )
        label_history.append(
            roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        conflicts = roots.join(label_history[-1], "node").where("root <> component")
        edges = materialize(
            conflicts.selectExpr("root AS a", "component AS b").distinct()
        )

    labels = label_history.pop() if label_history else edges.toDF("node", "component")
    for previous_labels in reversed(label_history):
        joined_df = previous_labels.join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return labels


def _local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack((batch["a"], batch["b"])) for batch in batches]
    if not endpoints:
        return
    nodes = np.concatenate(endpoints, axis=1).ravel()
    _, first_indices, ranks = np.unique(
        splitmix64(nodes, seed), return_index=True, return_inverse=True
    )
    union_find = UnionFind(len(first_indices))
    union_find.union(*ranks.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes[first_indices], "root": nodes[first_indices[union_find.roots]]}
    )
