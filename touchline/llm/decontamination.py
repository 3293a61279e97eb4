"""Detect and remove test-set contamination in training documents.

Test items are indexed in a suffix automaton, which is broadcast. Documents are matched against it
within their existing partitions, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.expressions import with_pushdown_barrier
from touchline.functions.hashing import splitmix64
from touchline.llm.arrays import below, to_list_array
from touchline.llm.automaton import SuffixAutomaton
from touchline.llm.frames import column, unique_column_name, with_struct_fields
from touchline.llm.tasks import map_texts
from touchline.llm.words import ALPHANUMERIC, Texts, Words
from touchline.scratch import materialize

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_FINDINGS_DDL = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "spans array<struct<first_word: int, end_word: int, start: int, end: int>>"
)
_CELLS_PER_WORD = 16


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds at which overlap with a test item counts as contamination.

    A window is any ``window_words`` consecutive words of an item, or fewer if they already cover
    the fraction ``item_coverage`` of it. Each automaton indexes about ``automaton_bytes`` of item
    text and needs on the order of a hundred times that in memory. Larger item sets are matched in
    multiple passes, with the same result.
    """

    window_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.automaton_bytes) < 1
            or not 0 < self.item_coverage <= 1
        ):
            raise ValueError("limits must be positive, and item_coverage at most 1")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each row with its overlap with ``items``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A word is a hit if it lies inside any matched window. Adds the columns ``n_words``, ``n_hit``,
    ``longest_match`` (the longest matched run of an item that ends with a window), ``item_ids``
    (distinct, sorted as strings) and ``spans`` (runs of hits as word and character offsets, end
    exclusive). Rows are evaluated independently. An item without words matches nothing, and one
    with a null id produces hits but is omitted from ``item_ids``.
    """
    findings_col = unique_column_name(docs, "findings")
    annotated_df = _with_findings(docs, items, limits, text_col, findings_col)
    return with_struct_fields(annotated_df, F.col(findings_col)).drop(findings_col)


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    *,
    max_hit_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from each text.

    A row is dropped if more than ``max_hit_share`` of its words are hits. Rows without hits,
    including null texts, are unchanged. Only the original text is matched: words that become
    adjacent when a span is removed are not checked again.
    """
    findings_col = unique_column_name(docs, "findings")
    findings = F.col(findings_col)
    return (
        _with_findings(docs, items, limits, text_col, findings_col)
        .where(findings["n_hit"] <= max_hit_share * findings["n_words"])
        .withColumn(text_col, _remove_spans(column(text_col), findings["spans"]))
        .drop(findings_col)
    )


def _with_findings(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapLimits,
    text_col: str,
    output_col: str,
) -> DataFrame:
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    row_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    n_shards = math.ceil(
        (items.agg(F.sum(row_bytes)).first()[0] or 1) / limits.automaton_bytes
    )
    docs = docs.withColumn(
        output_col, F.lit(None).cast(StructType.fromDDL(_FINDINGS_DDL))
    )
    for i in range(n_shards):
        shard_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == i
        ).distinct()
        index = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(shard_df.toArrow(), limits)
        )
        findings = _match_items(index, column(text_col), F.col(output_col))
        docs = (materialize(docs) if i else docs).withColumn(
            output_col, with_pushdown_barrier(findings)
        )
    return docs


def _match_items(index: Broadcast, text: Column, prior_findings: Column) -> Column:
    def match_batch(texts: pa.Array, prior: pa.StructArray) -> tuple:
        words = Texts.of(texts).lower().words(ALPHANUMERIC)
        findings: dict[int, _Finding] = defaultdict(_Finding)
        prior_hits = (
            prior.flatten()[prior.type.get_field_index("n_hit")].fill_null(0).to_numpy()
        )
        for row in np.flatnonzero(prior_hits).tolist():
            findings[row] = _Finding.restored(prior[row].as_py())
        index.value.search(words, findings)
        return _findings_to_columns(words, findings)

    return map_texts(match_batch, _FINDINGS_DDL, text, prior_findings)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    segments = F.zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


@dataclass
class _Finding:
    """Matches for one text: word ranges, item ids and the longest match length."""

    ranges: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest: int = 0

    @classmethod
    def restored(cls, record: dict) -> _Finding:
        ranges = [(span["first_word"], span["end_word"]) for span in record["spans"]]
        return cls(ranges, set(record["item_ids"]), record["longest_match"])

    def merged_ranges(self) -> list[list[int]]:
        merged: list[list[int]] = []
        for start, end in sorted(self.ranges):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged


class _ItemIndex:
    """Suffix automaton over test items, with hash-based prefilters that skip most clean text.

    A match cannot span a bigram that occurs in no item. Texts are split into short runs at those
    bigrams, and a run is only scanned if it is long enough for a window of one of its words.
    """

    def __init__(self, items: pa.Table, limits: OverlapLimits) -> None:
        words = Texts.of(items["text"].combine_chunks()).lower().words(ALPHANUMERIC)
        coverage_widths = np.ceil(limits.item_coverage * words.counts).astype(np.int64)
        widths = np.minimum(coverage_widths, limits.window_words)
        item_tokens = [
            words.spelled(*words.borders[item : item + 2]) for item in range(len(items))
        ]
        self._ids = items["item_id"].to_pylist()
        self._automaton = SuffixAutomaton(item_tokens, widths.tolist())

        self._cells = _CELLS_PER_WORD * len(words.starts) + 1
        word_buckets, bigram_buckets = self._cells_of(words)
        self._known_pair = np.zeros(self._cells, bool)
        self._known_pair[bigram_buckets] = True
        self._least_width = np.full(self._cells, limits.window_words, np.int32)
        np.minimum.at(self._least_width, word_buckets, np.repeat(widths, words.counts))

    def search(self, words: Words, findings: dict[int, _Finding]) -> None:
        """Record every matched window in ``findings``, keyed by the text's row index."""
        for row, start, end in self._promising_runs(words):
            matches = self._automaton.matches(words.spelled(start, end))
            for end_word, (state, length) in enumerate(
                matches, start - int(words.borders[row]) + 1
            ):
                for width, items in self._automaton.windows(state, length):
                    finding = findings[row]
                    finding.ranges.append((end_word - width, end_word))
                    finding.item_ids.update(self._ids[item] for item in items)
                    finding.longest = max(finding.longest, length)

    def _cells_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes()
        return below(hashes, self._cells), below(
            splitmix64(hashes[:-1]) + hashes[1:], self._cells
        )

    def _promising_runs(self, words: Words) -> Iterator[tuple[int, int, int]]:
        word_buckets, bigram_buckets = self._cells_of(words)
        is_boundary = np.ones(len(word_buckets) + 1, bool)
        is_boundary[1:-1] = ~self._known_pair[bigram_buckets]
        is_boundary[words.borders] = True
        offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(offsets)
        candidates = np.flatnonzero(
            self._least_width[word_buckets] <= np.repeat(lengths, lengths)
        )
        runs = np.unique(np.searchsorted(offsets, candidates, "right") - 1)
        starts, ends = offsets[runs], offsets[runs + 1]
        return zip(
            words.owners(starts).tolist(), starts.tolist(), ends.tolist(), strict=True
        )


def _findings_to_columns(words: Words, findings: dict[int, _Finding]) -> tuple:
    n_rows = len(words.texts)
    longest = np.zeros(n_rows, np.int64)
    item_ids = [[]] * n_rows
    ranges = []
    for row, finding in sorted(findings.items()):
        longest[row], item_ids[row] = finding.longest, sorted(finding.item_ids - {None})
        ranges += [(row, *merged) for merged in finding.merged_ranges()]
    row, start, end = np.array(ranges, np.int64).reshape(-1, 3).T
    row_offsets = words.borders[row]
    byte_offsets = np.stack(
        (words.starts[row_offsets + start], words.ends[row_offsets + end - 1])
    )
    spans = pa.StructArray.from_arrays(
        [start, end, *words.texts.code_points(byte_offsets)], _SPAN_FIELDS
    )
    n_hit = np.bincount(row, end - start, n_rows).astype(np.int64)
    return (
        words.counts,
        n_hit,
        longest,
        item_ids,
        to_list_array(np.bincount(row, None, n_rows), spans),
    )
