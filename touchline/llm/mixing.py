"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's target determines the expected number of copies of each of its documents. Fractional
parts are rounded pairwise: probability mass moves randomly between two documents until one has an
integer count, and the other advances to the next round. Each step preserves both expectations and
the pair's total size, so a source meets its target except for the rounding of the one document
left at the root of the reduction tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import integer_divide
from touchline.functions.hashing import splitmix64
from touchline.llm.arrays import columns_to_numpy, expand_segments
from touchline.llm.frames import (
    column,
    columns_except,
    document_key,
    unique_column_name,
)
from touchline.llm.prefix_sums import RankedRows
from touchline.llm.tasks import map_groups, map_texts
from touchline.llm.words import Texts
from touchline.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Settings for sampling ``budget`` times the corpus word count.

    Each document appears at most ``max_copies`` times. The result is deterministic for a given
    ``seed`` and ``fan_in``, regardless of input partitioning. Each node of the reduction tree
    processes about ``fan_in`` documents.

    The copy count left at a tree's root is rounded to the nearest integer, which keeps the source
    closest to its target. With ``draw_last`` it is rounded randomly. A source may then be off by a
    whole document but is unbiased, which suits corpora with very many small sources.
    """

    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 1024
    draw_last: bool = False

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "budget, max_copies and fan_in must be at least 0, 1 and 2"
            )


def cyclic_source_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.select(column(source_col).cast("string").alias("source")).distinct()
    ranked = RankedRows.of(sources, [F.asc_nulls_last("source")], F.lit(1)).ranked
    idx = (F.col("rank") % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit([float(value) for value in pattern])[idx].alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    mixture: Mixture = Mixture(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts, split on ASCII whitespace. ``weights`` has a ``weight`` per ``source``.
    Null is treated as a regular source, and sources without a positive weight are not sampled.
    The budget is allocated by weight. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources. By default a source misses its
    target by at most half a document. Rows without words get zero copies. Rows with the same id,
    text and source are rounded as one document, and each gets that document's copy count.
    """
    plan = _plan_copies(
        docs,
        weights,
        mixture,
        _sampling_key(id_col, text_col, source_col),
        column(text_col),
    )
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        F.col("unit.document.id").alias(id_col),
        F.col("unit.origin.source").alias(source_col),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    mixture: Mixture = Mixture(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from :func:`plan_mixture`."""
    key = _sampling_key(id_col, text_col, source_col)
    plan_col = unique_column_name(docs, "planned")
    plan = _plan_copies(docs, weights, mixture, key, column(text_col))
    sampled = plan.where("copies > 0").select(
        F.struct("unit", "copies").alias(plan_col)
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.col(plan_col)["copies"]))
    joined = docs.join(sampled, key == F.col(plan_col)["unit"])
    return joined.select(*columns_except(docs), copy_index.alias(plan_col)).drop(
        plan_col
    )


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.cast("string").alias("source")).alias("origin")


def _sampling_key(id_col: str, text_col: str, source_col: str) -> Column:
    return F.struct(
        _source_key(column(source_col)),
        document_key(id_col, text_col).alias("document"),
    )


def _plan_copies(
    docs: DataFrame, weights: DataFrame, mixture: Mixture, key: Column, text: Column
) -> DataFrame:
    size = map_texts(
        lambda texts: [Texts.of(texts).words().counts], "size bigint", text
    )["size"]
    units = materialize(
        docs.select(key.alias("unit"), size.alias("size"))
        .groupBy("unit", "size")
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {"origin": F.col("unit.origin"), "words": F.col("size") * F.col("rows")}
        )
    )
    sources = _with_targets(units, weights, mixture)
    rate = F.least(
        F.col("target") / F.col("source_size"), F.lit(float(mixture.max_copies))
    )
    expected_copies = F.when(F.col("size") > 0, rate).otherwise(0.0)
    unit_hash = F.xxhash64(F.lit(mixture.seed), "unit")
    num_leaves = F.ceil(F.col("units") / mixture.fan_in)
    pending = units.join(sources, "origin").select(
        F.struct("unit", "rows", "size", "source_size", "target").alias("facts"),
        "tree",
        F.pmod(unit_hash, num_leaves).alias("branch"),
        num_leaves.alias("branches"),
        unit_hash.alias("draw"),
        "words",
        F.floor(expected_copies).alias("copies"),
        ((expected_copies - F.floor(expected_copies)) * F.col("words")).alias("mass"),
    )
    max_width = sources.agg(F.max(num_leaves)).first()[0] or 1
    return _reduce_sampling_trees(pending, max_width, mixture).select(
        "facts.*", "copies"
    )


def _with_targets(units: DataFrame, weights: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source with its ``target`` word count, computed by water-filling.

    The words allocated per unit of weight increase until no further source reaches its cap.
    """
    grouped = weights.where("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key(F.col("source"))
    )
    sources = materialize(
        units.groupBy("origin")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("units"))
        .join(
            grouped.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn("tree", F.monotonically_increasing_id())
    )
    weight = F.col("weight")
    cap = F.col("source_size") * mixture.max_copies
    scale = 0.0
    while True:
        is_capped = scale * weight > cap
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (mixture.budget * total - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(scale * weight, cap.cast("double"))
            )
        scale = next_scale


def _reduce_sampling_trees(
    pending: DataFrame, max_width: int, mixture: Mixture
) -> DataFrame:
    """Reduce every source's tree one level at a time. Resolved rows have a null ``mass``."""
    schema = pending.schema.toNullable().toDDL()
    fan_in = mixture.fan_in
    resolved = []
    while True:
        sampler = partial(_run_pivotal_sampling, len(resolved), mixture.draw_last)
        level_rows = materialize(
            map_groups(pending, ["tree", "branch"], ["draw"], sampler, schema)
        )
        resolved.append(level_rows.where("mass IS NULL"))
        if max_width == 1:
            return reduce(DataFrame.union, resolved)
        max_width = -(-max_width // fan_in)
        parent_cols = {
            "branch": integer_divide(F.col("branch"), fan_in),
            "branches": F.ceil(F.col("branches") / fan_in),
        }
        pending = level_rows.where("mass IS NOT NULL").withColumns(parent_cols)


def _run_pivotal_sampling(
    level: int, draw_last: bool, batch: pa.RecordBatch, borders: np.ndarray
) -> Iterator[list]:
    """Round rows pairwise, leaving one unresolved row per tree node and none at a root.

    ``mass`` is the probability of an extra copy multiplied by the word count.
    """
    draw, words, branches = columns_to_numpy(batch, "draw", "words", "branches")
    copies, mass = (
        values.copy() for values in columns_to_numpy(batch, "copies", "mass")
    )
    active = np.arange(len(draw))
    counts = np.diff(borders)
    while counts.max() > 1:
        draw = splitmix64(draw, level)
        right_positions = np.flatnonzero(expand_segments(counts)[1] % 2)
        left = active[right_positions - 1]
        right = active[right_positions]
        total = mass[left] + mass[right]
        upper = np.minimum(words[left], total)
        lower = np.maximum(total - words[right], 0)
        left_receives = draw[left] / 2.0**64 * (upper - lower) < mass[left] - lower
        receiver, donor = np.where(left_receives, (left, right), (right, left))
        rounded_up = (total >= words[receiver]) & (words[receiver] > 0)
        copies[receiver] += rounded_up
        unresolved = np.where(total >= words[receiver], donor, receiver)
        mass[unresolved] = total - rounded_up * words[receiver]
        active[right_positions - 1] = unresolved
        active = np.delete(active, right_positions)
        counts = (counts + 1) // 2

    roots = active[branches[active] == 1]
    threshold = splitmix64(draw[roots], level + 1) / 2.0**64 if draw_last else 0.5
    copies[roots] += mass[roots] > threshold * words[roots]
    is_resolved = np.ones(len(draw), bool)
    is_resolved[active[branches[active] > 1]] = False
    updated_cols = {"copies": copies, "mass": pa.array(mass, mask=is_resolved)}
    yield [updated_cols.get(name, batch[name]) for name in batch.schema.names]
