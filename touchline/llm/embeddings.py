"""Find near-duplicate embeddings using learned binary codes and multi-index Hamming search.

Identical vectors are deduplicated into one node. Only codes are shuffled to the hash tables, where
each tile selects the rows with a neighbour within the Hamming radius. Only these candidates are
joined to their vectors and verified by exact cosine similarity. A pair is counted in the first
table where it collides. Each tile emits a link count and a union-find root per node, so large
clusters of near-duplicates are never materialized as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import arrays
from touchline.llm.binary_codes import Codebook, learn_codebook
from touchline.llm.components import with_smallest_id
from touchline.llm.frames import bounded_sample, column, fingerprint
from touchline.llm.tasks import map_batches
from touchline.llm.tiles import Pairs, compare_in_tiles, assign_tiles
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.components import UnionFind, connected_components
from touchline.scratch import materialize

_LINKS_DDL = "node bigint, root bigint, links bigint"
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class HammingIndex:
    """Settings for linking vectors whose cosine similarity is at least ``cosine``.

    ``recall`` is the approximate recall for pairs exactly at the threshold; it is higher for more
    similar pairs. Rotations are learned from a hash-based sample of at most ``sample_rows``
    distinct vectors, but every vector is indexed. ``block_rows`` only affects task size.
    """

    cosine: float = 0.95
    recall: float = 0.999
    sample_rows: int = 4_000
    block_rows: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1):
            raise ValueError("cosine must lie in (0, 1] and recall in (0, 1)")
        if min(self.sample_rows, self.block_rows) < 1:
            raise ValueError("numbers of rows must be positive")


def near_duplicate_vectors(
    vectors: DataFrame,
    index: HammingIndex = HammingIndex(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links`` to other rows, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Rows with that id are marked ``kept``. Vectors that are null, empty or zero, or contain a null
    or non-finite element, have no links. Vectors of different lengths are never linked to each
    other. Duplicate rows count as separate vectors.
    """
    vector = column(vector_col)
    hashed_df = vectors.select(
        column(id_col).cast("bigint").alias("id"),
        F.when(_is_finite_nonzero(vector), fingerprint(vector)).alias("digest"),
        vector.alias("vector"),
    )
    nodes = materialize(
        hashed_df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector"),
        )
        .toDF("digest", "first_id", "copies", "vector")
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = materialize(_find_links(nodes, index))
    components = connected_components(
        links.where("node <> root").select("node", "root").distinct()
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = with_smallest_id(nodes.drop("vector"), components).join(
        link_counts, "node", "left"
    )
    component_id = F.coalesce("component_id", "id")
    return hashed_df.join(node_stats, "digest", "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is nonzero and has no null or non-finite elements.

    Spark sorts NaN above infinity, so checking the min and max catches any non-finite element.
    """
    max_abs = F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector)))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _find_links(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return partial counts of each node's links to other nodes' rows, each with a local root."""
    lengths = nodes.groupBy(F.size("vector").alias("length")).count().where("count > 1")
    n_nodes, dim = lengths.agg(F.sum("count"), F.max("length")).first()
    if not n_nodes:
        return create_local_dataframe(nodes.sparkSession, [], _LINKS_DDL)
    # Any longer vector has a unique length, so it cannot match and would only widen the index.
    nodes = nodes.where(F.size("vector") <= dim)
    sample = (
        bounded_sample(nodes, index.sample_rows, F.col("digest"))
        .select("vector")
        .toArrow()
    )
    unit_vectors = _to_unit_vectors(sample["vector"].combine_chunks(), dim)
    book = learn_codebook(unit_vectors, n_nodes, index.cosine, index.recall)

    ddl = "node bigint, length int, code array<bigint>, keys array<bigint>"
    encoded_df = materialize(
        map_batches(nodes.select("node", "vector"), partial(_encode, book), ddl)
    )
    entries = encoded_df.select("*", F.posexplode("keys").alias("table", "key"))
    bucket_id = F.shiftleft(F.col("table").cast("bigint"), book.key_bits) + F.col("key")
    bucketed_df = entries.select(
        "node",
        "length",
        "code",
        bucket_id.alias("bucket"),
        F.lit(False).alias("settled"),
    )
    tiles = assign_tiles(bucketed_df, index.block_rows).drop("settled")
    tile_ddl = tiles.schema.toNullable().toDDL()
    candidates = compare_in_tiles(
        tiles, partial(_select_candidate_rows, book), tile_ddl
    )
    with_vectors = candidates.join(nodes.select("node", "copies", "vector"), "node")
    return compare_in_tiles(
        with_vectors, partial(_rerank, book, index.cosine), _LINKS_DDL
    )


def _to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two so squares cannot overflow."""
    lengths, values = arrays.from_list_array(vectors)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(book: Codebook, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        codes = book.encode(_to_unit_vectors(batch["vector"], len(book.centre)))
        list_arrays = map(
            arrays.rows_as_lists, (codes.view(np.int64), book.keys(codes))
        )
        yield batch["node"], batch["vector"].value_lengths(), *list_arrays


def _filter_candidate_pairs(
    book: Codebook, batch: pa.RecordBatch, pairs: Pairs
) -> Pairs:
    """Yield equal-length pairs within the Hamming radius that collide in no earlier table."""
    bucket, length = arrays.columns_to_numpy(batch, "bucket", "length")
    codes = arrays.lists_as_rows(batch["code"]).view(np.uint64)
    keys = book.keys(codes)
    table = bucket >> book.key_bits
    for left, right in pairs:
        in_radius = book.within_radius(
            codes.take(left, axis=0), codes.take(right, axis=0)
        )
        left, right = left[in_radius], right[in_radius]
        first_collision = (keys[left] == keys[right]).argmax(axis=1)
        is_candidate = (first_collision == table[left]) & (
            length[left] == length[right]
        )
        yield left[is_candidate], right[is_candidate]


def _select_candidate_rows(
    book: Codebook, batch: pa.RecordBatch, pairs: Pairs
) -> Iterator[list]:
    is_candidate = np.zeros(len(batch), bool)
    for left, right in _filter_candidate_pairs(book, batch, pairs):
        is_candidate[left] = is_candidate[right] = True
    yield batch.filter(is_candidate).columns


def _rerank(
    book: Codebook, least: float, batch: pa.RecordBatch, pairs: Pairs
) -> Iterator[tuple]:
    node, copies = arrays.columns_to_numpy(batch, "node", "copies")
    vectors = _to_scaled_matrix(batch["vector"], len(book.centre))
    norms = np.linalg.norm(vectors, axis=1)
    n_links = np.zeros(len(node), np.int64)
    union_find = UnionFind(len(node))
    for candidates in map(np.stack, _filter_candidate_pairs(book, batch, pairs)):
        n_chunks = candidates.shape[1] * vectors.shape[1] // _MAX_BATCH_ELEMENTS + 1
        for left, right in np.array_split(candidates, n_chunks, axis=1):
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = dot_products / (norms[left] * norms[right]) >= least
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            union_find.union(left, right)
    yield node[n_links > 0], node[union_find.roots[n_links > 0]], n_links[n_links > 0]
