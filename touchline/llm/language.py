"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and each cell stores one bit per language, so the bitwise AND of an n-gram's cells tests
membership for all languages at once. A text is assigned the language that matches the largest
fraction of its n-grams, after correcting for that filter's false positive rate.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import with_pushdown_barrier
from touchline.functions.hashing import splitmix64
from touchline.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    segment_sums,
    expand_segments,
)
from touchline.llm.frames import column, unique_column_name, with_struct_fields
from touchline.llm.tasks import map_batches, map_texts
from touchline.llm.words import Texts
from touchline.scratch import materialize

UNDETERMINED = "und"

_GRAM_BYTES = (3, 5)
_PROBES = 2
_CELLS_PER_GRAM = 16
_COUNT_BATCH_BYTES = 4 << 20
_LETTERS_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    The filter for ``languages[i]`` is stored in bit ``i % 8`` of the cells in ``planes[i // 8]``.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        ngrams, row_indices = _extract_ngrams(texts)
        cells = _cells(ngrams, self.planes.shape[1])
        hits = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce(plane[cells])
            histograms = np.bincount(
                256 * row_indices + masks, minlength=256 * len(texts)
            )
            hits.append(histograms.reshape(-1, 256) @ _BITS_OF_BYTE)
        totals = np.maximum(np.bincount(row_indices, minlength=len(texts)), 1)
        hit_rates = np.hstack(hits)[:, : len(self.languages)] / totals[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def train_language_filters(
    docs: DataFrame,
    *,
    min_rate: float = 2e-6,
    min_ratio: float = 0.2,
    max_bytes: int = 64 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Build Bloom filters from the n-gram counts of all rows with a non-null language and text.

    An n-gram is characteristic of a language if its relative frequency there is at least
    ``min_rate``, and at least ``min_ratio`` times its highest in any language. ``min_rate`` bounds
    the entries per filter regardless of corpus size; ``min_ratio`` excludes noise from quotations
    and mislabelled rows. The filters take at most ``max_bytes`` in total.
    """
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        F.make_valid_utf8(column(text_col).cast("string")).alias("text"),
    ).dropna()
    counts = map_batches(
        labelled_df, _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = materialize(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    ngrams_df = materialize(
        counts.join(totals, "lang")
        .where(rate >= min_rate)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .where(rate >= min_ratio * F.col("highest"))
        .select("lang", "gram")
    )
    n_langs, max_ngrams = (
        ngrams_df.groupBy("lang").count().agg(F.count("*"), F.max("count")).first()
    )
    n_planes = math.ceil(n_langs / 8)
    max_cells = max(
        1, min(2 * _CELLS_PER_GRAM * (max_ngrams or 1), max_bytes // max(n_planes, 1))
    )
    return _build_bit_sliced_filters(
        ngrams_df, n_planes, 1 << max_cells.bit_length() - 1
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams matching that language.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if no language was
    learned. Ties resolve to the language that sorts first. Rows are classified independently.
    """
    return with_struct_fields(docs, _predict_language(docs, filters, text_col))


def keep_identified(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    min_score: float = 0.1,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a learned language.

    If no language was learned, texts cannot be scored, so all rows containing a letter are kept.
    """
    if not filters.languages:
        return docs.where(column(text_col).rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "decision")
    prediction = F.col(temp_col)
    scored_df = docs.withColumn(
        temp_col, with_pushdown_barrier(_predict_language(docs, filters, text_col))
    )
    is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    return scored_df.where(is_identified).drop(temp_col)


def _predict_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str
) -> Column:
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict_batch(texts: pa.Array) -> tuple:
        if not broadcast_filters.value.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = broadcast_filters.value.shares(texts)
        labels = pa.array(broadcast_filters.value.languages).take(scores.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return pc.if_else(has_letter, labels, UNDETERMINED), pc.if_else(
            has_letter, scores.max(axis=1), 0
        )

    return map_texts(predict_batch, "lang_pred string, score double", column(text_col))


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of ``texts`` and the row index of each n-gram.

    Texts are first normalised to lowercase letters and single spaces.
    """
    padded = Texts.of(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " "))
    codes = padded.codes(_LETTERS_OR_SPACE)
    keep_mask = codes != 32
    keep_mask[1:] |= codes[:-1] != 32
    keep_mask[padded.borders[:-1]] = True
    lengths = segment_sums(keep_mask, padded.borders)
    windows = np.ndarray(
        lengths.sum(), "<i8", codes[keep_mask].tobytes() + bytes(8), strides=(1,)
    )
    row_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    ngrams, ngram_rows = [], []
    for size in _GRAM_BYTES:
        row, offset_from_end = expand_segments(np.minimum(lengths, size - 1))
        in_bounds = np.ones(len(row_indices), bool)
        in_bounds[lengths_to_offsets(lengths)[row + 1] - offset_from_end - 1] = False
        ngrams.append((windows & (256**size - 1))[in_bounds])
        ngram_rows.append(row_indices[in_bounds])
    return np.concatenate(ngrams), np.concatenate(ngram_rows)


def _cells(ngrams: np.ndarray, n_cells: int) -> np.ndarray:
    """Hash n-grams to cell indices, one row per probe. ``n_cells`` must be a power of two."""
    hashes = splitmix64(ngrams).view(np.int64)
    return (hashes >> np.arange(0, 64, 64 // _PROBES)[:, None]) & (n_cells - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in split_by_weight(
                pc.binary_length(texts).to_numpy(), _COUNT_BATCH_BYTES
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts[rows])[0], return_counts=True
                )
                yield pa.repeat(language, len(ngrams)), ngrams, counts


def _build_bit_sliced_filters(
    ngrams_df: DataFrame, n_planes: int, n_cells: int
) -> LanguageFilters:
    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(n_cells, bool)
        bits[_cells(group["gram"].to_numpy(), n_cells)] = True
        return pa.table(
            {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = (
        ngrams_df.groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    )
    planes = np.zeros((n_planes, n_cells), np.uint8)
    fp_rates = []
    for index, (_, packed) in enumerate(sorted(filters)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_cells)
        planes[index // 8] |= bits << index % 8
        fp_rates.append(bits.mean() ** _PROBES)
    return LanguageFilters(
        tuple(sorted(row.lang for row in filters)), planes, np.array(fp_rates)
    )
