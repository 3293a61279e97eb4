"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Labels are per document, so training first fits a per-line model in which each line inherits its
document's label. Lines of bad documents that it classifies as good, such as a plain prose header,
are relabelled. The linear-chain CRF is then fitted to those lines and their neighbours.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import arrays
from touchline.llm.crf import PackedSequences, Crf, DenseFeatures, fit_crf
from touchline.llm.frames import bounded_sample, column, with_struct_fields
from touchline.llm.tasks import map_texts
from touchline.llm.words import Texts, byte_set
from touchline.scratch import materialize

BAD, GOOD = 0, 1

_PROSE_MARKS = ".,;:'\"()-?"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PROSE_MARKS)))
_CHARACTER_CLASSES = [
    byte_set(chars)
    for chars in (string.ascii_uppercase, string.digits, _PROSE_MARKS, _SYMBOLS)
]
_LETTERS = byte_set(string.ascii_letters, beyond_ascii=True)
_SENTENCE_ENDS = byte_set(".?")


@dataclass(frozen=True)
class LineFeatures:
    """Non-blank lines: their count per text, non-whitespace byte lengths and feature vectors."""

    counts: np.ndarray
    lengths: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        """Extract language-independent line features: length, character classes and repetition."""
        block = Texts.of(texts)
        words = block.words()
        newlines = np.flatnonzero(block.codes() == ord("\n"))
        offsets = np.unique(np.append(0, np.searchsorted(words.starts, newlines)))
        word_counts = np.diff(offsets)
        line_idx, _ = arrays.expand_segments(word_counts)
        byte_offsets = np.append(words.starts[offsets[:-1]], len(block.data))
        word_lengths = words.ends - words.starts
        lengths = arrays.segment_sums(word_lengths, offsets)

        def byte_fraction(char_class: bytes) -> np.ndarray:
            positions = np.flatnonzero(block.codes(char_class))
            return np.diff(positions.searchsorted(byte_offsets)) / lengths

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return arrays.segment_sums(mask, offsets) / word_counts

        hashes = words.hashes()
        line_word_keys = np.sort(line_idx.view(np.uint64) << 32 | hashes >> 32)
        ends_sentence = block.codes(_SENTENCE_ENDS)[words.ends - 1]
        fractions = [
            *map(byte_fraction, _CHARACTER_CLASSES),
            word_fraction(block.codes(_LETTERS)[words.starts] == 0),
            word_fraction(~arrays.is_run_start(line_idx, hashes)),
        ]
        features = [
            *fractions,
            *np.sqrt(fractions),
            word_fraction(~arrays.is_run_start(line_word_keys)),
            word_fraction(word_lengths <= 3),
            word_fraction(ends_sentence),
            ends_sentence[offsets[1:] - 1],
            np.log(word_counts) / 4,
            np.log(lengths / word_counts) / 2,
            np.ones(len(lengths)),
        ]
        counts = np.bincount(words.owners(offsets[:-1]), minlength=len(block))
        return cls(counts, lengths, np.column_stack(features))

    def with_neighbours(self) -> DenseFeatures:
        """Append the features of the previous and next lines, zero-padded at text boundaries."""
        text_idx, pos = arrays.expand_segments(self.counts)
        prev_line = np.roll(self.measures, 1, axis=0) * (pos > 0)[:, None]
        next_line = (
            np.roll(self.measures, -1, axis=0)
            * (pos + 1 < self.counts[text_idx])[:, None]
        )
        return DenseFeatures(np.hstack((self.measures, prev_line, next_line)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5_000,
    max_lines: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Crf:
    """Fit the model to a hash-based sample of at most ``max_documents`` and ``max_lines``.

    ``labels`` maps each id to 1 (good) or 0 (bad). Other values, null ids, ids with conflicting
    labels and blank texts are ignored. An id with several texts is deduplicated to one of them.
    With no training examples, every line is good with probability 0.5.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    raw_labels = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    )
    valid_labels = (
        raw_labels.where(F.col("label").isin(BAD, GOOD))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, max_documents, F.col("id"))
    )
    fields = "lengths array<bigint>, measures array<double>"
    examples = materialize(
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "id",
            "label",
            F.inline(F.array(map_texts(_extract_features, fields, F.col("text")))),
        )
        .where(F.size("lengths").between(1, max_lines))
    )
    sizes = examples.select(F.xxhash64("id"), F.size("lengths")).collect()
    id_hashes, line_counts = np.array(sorted(sizes), np.int64).reshape(-1, 2).T
    hash_cutoff = int(
        id_hashes[line_counts.cumsum() <= max_lines].max(initial=-(2**63))
    )
    sample = examples.where(F.xxhash64("id") <= hash_cutoff).toArrow().sort_by("id")
    counts, lengths = arrays.from_list_array(sample["lengths"].combine_chunks())
    width = LineFeatures.of(pa.array([""])).measures.shape[1]
    features = arrays.from_list_array(sample["measures"].combine_chunks())[1].reshape(
        -1, width
    )
    return _fit_model(
        LineFeatures(counts, lengths, features), sample["label"].to_numpy().astype(int)
    )


def score_quality(docs: DataFrame, model: Crf, *, text_col: str = "text") -> DataFrame:
    """Add ``line_scores``, the probability that each line is good, and the document's ``score``.

    The document score is the length-weighted mean of its line scores. Blank lines are skipped,
    and a null or blank text scores 0. Each row is scored independently.
    """

    def score_block(texts: pa.Array) -> tuple:
        lines = LineFeatures.of(texts)
        p_good = model.marginals(
            lines.with_neighbours(), PackedSequences(lines.counts)
        )[:, GOOD].clip(0, 1)
        text_idx, _ = arrays.expand_segments(lines.counts)
        total_length = np.maximum(np.bincount(text_idx, lines.lengths, len(texts)), 1)
        score = np.bincount(text_idx, p_good * lines.lengths, len(texts)) / total_length
        return score, arrays.to_list_array(lines.counts, p_good)

    fields = "score double, line_scores array<double>"
    return with_struct_fields(docs, map_texts(score_block, fields, column(text_col)))


def _extract_features(texts: pa.Array) -> tuple:
    lines = LineFeatures.of(texts)
    values_per_text = lines.counts * lines.measures.shape[1]
    lengths = arrays.to_list_array(lines.counts, lines.lengths)
    return lengths, arrays.to_list_array(values_per_text, lines.measures.ravel())


def _fit_model(lines: LineFeatures, document_labels: np.ndarray) -> Crf:
    text_idx, _ = arrays.expand_segments(lines.counts)
    inherited = document_labels[text_idx]
    singletons = PackedSequences(np.ones(len(text_idx), int))
    features = DenseFeatures(lines.measures)
    pred_good = (
        fit_crf(features, inherited, singletons, 2).marginals(features, singletons)[
            :, GOOD
        ]
        > 0.5
    )
    has_bad_line = np.bincount(text_idx, ~pred_good, len(lines.counts)) > 0
    labels = np.where(pred_good & has_bad_line[text_idx], GOOD, inherited)
    return fit_crf(lines.with_neighbours(), labels, PackedSequences(lines.counts), 2)
