"""Remove near-duplicate lines using an exact set-similarity join.

Each line's words are ordered by their rarity in the corpus, and lines with identical word sets are
deduplicated into one node. :mod:`touchline.llm.prefix_join` generates candidate pairs, which are
then verified against the original words. No Python runs on the executors.

One earlier match is enough to remove a line. To avoid generating all pairs among thousands of
variants of a line, lines in large groups are first checked against one likely candidate. The
remaining lines are searched exhaustively, but only their closest candidate is verified. Their
other candidates are enumerated only if that check fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import with_pushdown_barrier
from touchline.llm.frames import (
    column,
    deduplicate_documents,
    document_key,
    unique_column_name,
)
from touchline.llm.prefix_join import (
    closest_partners,
    likely_partners,
    possible_partners,
)
from touchline.llm.word_sets import PARITIES, lines_of, word_sets, words_of
from touchline.operators.bounded import broadcast_if_small
from touchline.scratch import materialize

_RESULT_COLUMNS = ("n_lines", "n_removed")
_SHUFFLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Settings for matching lines whose word sets have at least ``percent`` % Jaccard similarity.

    Word frequencies are counted in ``rarity_cells`` hash buckets, each using one byte of task
    memory. Collisions overestimate frequencies, which slows the join but never loses a match.
    Each join task processes about ``block_entries`` prefix words at a time.
    """

    percent: int = 75
    rarity_cells: int = 1 << 20
    block_entries: int = 250_000

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("settings must be positive, and percent at most 100")


def remove_similar_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each line that matches an earlier one, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds. Words are split on ASCII whitespace and compared in lower case.
    Lines are ordered by document, then line number. Matching uses the original input, so a line is
    removed even if its earlier match is also removed. Blank lines are kept. A null text stays null
    and has no lines. Rows with the same id and text are deduplicated.
    """
    docs = deduplicate_documents(docs.drop(*_RESULT_COLUMNS), id_col, text_col)
    key = document_key(id_col, text_col)
    text = column(text_col).cast("string")
    texts = docs.select(key.alias("key"), text.alias("text"))
    with _eager_shuffle_cleanup(docs.sparkSession):
        nodes = _flag_unmatched_nodes(
            materialize(_distinct_line_nodes(texts, similarity)), texts, similarity
        )

    temp_col = unique_column_name(docs, "kept")
    line_numbers = F.collect_list("place.number").alias("numbers")
    retained_df = (
        nodes.where("open")
        .groupBy("place.key")
        .agg(line_numbers)
        .select(F.struct("*").alias(temp_col))
    )
    lines_struct = F.struct(
        F.split(text, "\n").alias("lines"), F.col(temp_col)["numbers"].alias("numbers")
    )
    return (
        docs.join(
            broadcast_if_small(retained_df), key == F.col(temp_col)["key"], "left"
        )
        .withColumn(temp_col, with_pushdown_barrier(lines_struct))
        .withColumns(
            _build_result_columns(
                F.col(temp_col)["lines"], F.col(temp_col)["numbers"], text_col
            )
        )
        .drop(temp_col)
    )


def _build_result_columns(
    lines: Column, line_numbers: Column, text_col: str
) -> dict[str, Column]:
    """Build the output text and line counts, keeping blank lines and those in ``line_numbers``."""
    whitespace = F.lit(" \t\v\f\r")
    blank_indices = F.transform(
        lines, lambda line, i: F.when(F.ltrim(line, whitespace) == "", i)
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce(line_numbers, F.array()), F.array_compact(blank_indices))
    )
    return {
        text_col: F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n"),
        "n_lines": _size_or_zero(lines),
        "n_removed": _size_or_zero(lines) - _size_or_zero(retained_indices),
    }


def _size_or_zero(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files once a step is materialized, so they do not accumulate.

    Also lets joins reuse a partitioning on a subset of their join keys, and limits the Arrow batch
    size for upstream Python steps, since document rows are large and batches are held off-heap.
    The original settings are restored on exit.
    """
    original_conf = {name: spark.conf.get(name) for name in _SHUFFLE_SETTINGS}
    for name, value in _SHUFFLE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _distinct_line_nodes(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one summary row per word set, with ``node`` ids ordered by earliest ``place``."""
    # An order-preserving numeric leading sort key avoids nearly all nested struct comparisons.
    sort_key = F.expr(f"if(place.key.unnamed, {(1 << 63) - 1}, place.key.id)")
    return (
        word_sets(texts, similarity.percent, similarity.rarity_cells)
        .groupBy("high", "low")
        .agg(F.min(F.struct("place", "size", "prefix", *PARITIES)).alias("line"))
        .select("line.*")
        .where("size > 0")
        .repartitionByRange(sort_key, "place")
        .sortWithinPartitions(sort_key, "place")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _flag_unmatched_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Add an ``open`` column that is true for nodes that match no earlier node."""
    percent = similarity.percent
    block_entries = similarity.block_entries

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        if pairs.isEmpty():
            return pairs.select("later")
        return materialize(_verified(pairs, nodes, texts, percent))

    def flag_nodes(node_ids: DataFrame, is_open: bool) -> DataFrame:
        joined_df = nodes.join(
            broadcast_if_small(node_ids), F.expr("node = later"), "left"
        )
        return joined_df.withColumn("open", F.col("later").isNotNull() == is_open).drop(
            "later"
        )

    matched_ids = verify_pairs(
        materialize(likely_partners(nodes.withColumn("open", F.lit(True)), percent))
    )
    closest_pairs = materialize(
        closest_partners(flag_nodes(matched_ids, False), percent, block_entries)
    )
    matched_ids = matched_ids.union(verify_pairs(closest_pairs))
    unresolved_ids = closest_pairs.where("others").select("later").subtract(matched_ids)
    remaining_pairs = materialize(
        possible_partners(flag_nodes(unresolved_ids, True), percent, block_entries)
    )
    return flag_nodes(matched_ids.union(verify_pairs(remaining_pairs)), False)


def _verified(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct ``later`` nodes of the pairs that meet the Jaccard threshold.

    Similarity is computed exactly, on lines re-read from ``texts``.
    """
    candidate_ids = pairs.select(
        F.explode(F.array("later", "earlier")).alias("node")
    ).distinct()
    grouped = nodes.join(broadcast_if_small(candidate_ids), "node").groupBy("place.key")
    line_refs = grouped.agg(
        F.collect_list(F.struct("node", "place.number")).alias("wanted")
    )

    def fetch_line(line_ref: Column) -> Column:
        return F.struct(line_ref["node"], F.col("lines")[line_ref["number"]])

    lines = materialize(
        texts.join(broadcast_if_small(line_refs), "key")
        .select("wanted", with_pushdown_barrier(lines_of(F.col("text"))).alias("lines"))
        .select(F.inline(F.transform("wanted", fetch_line)))
    )
    total_size = _size_or_zero(F.col("a")) + _size_or_zero(F.col("b"))
    return (
        pairs.join(lines.toDF("later", "a"), "later")
        .join(lines.toDF("earlier", "b"), "earlier")
        .select("later", _word_set("a"), _word_set("b"))
        .where(
            (100 + percent) * _size_or_zero(F.array_intersect("a", "b"))
            >= percent * total_size
        )
        .select("later")
        .distinct()
    )


def _word_set(line_col: str) -> Column:
    return with_pushdown_barrier(
        F.array_except(words_of(F.col(line_col)), F.array(F.lit("")))
    ).alias(line_col)
