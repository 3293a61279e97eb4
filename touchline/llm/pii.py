"""Detect and mask PII using a conditional random field (CRF) over word shapes.

Fixed patterns match the standard formats. The model, trained on a small labelled dataset, adds
what they miss: obfuscated email addresses, national phone numbers, secrets, or any other kind of
PII in the training data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import run_offsets, expand_segments
from touchline.llm.crf import PackedSequences, Crf, fit_crf
from touchline.llm.frames import bounded_sample, column, with_struct_fields
from touchline.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    is_card_number,
    is_email_address,
    is_ip_address,
    is_phone_number,
    pattern_spans,
)
from touchline.llm.shapes import Tokens
from touchline.llm.tasks import map_texts

# Checks that word shapes cannot express. Predicted spans of these kinds are dropped if they fail.
_VALIDATORS = {
    "email": is_email_address,
    "ip": lambda text: is_ip_address(text) or "::" in text or text.count(":") == 7,
    "card": partial(is_card_number, least_digits=13),
    "phone": is_phone_number,
    "secret": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])\S{8,}").fullmatch,
}


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger in which label 0 is non-PII text and label ``i + 1`` is ``kinds[i]``."""

    kinds: tuple[str, ...]
    crf: Crf

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Decode all lines in one batch and yield (text index, span) per run of a PII label."""
        tokens = Tokens.of(texts)
        labels = self.crf.viterbi(
            tokens.features(), PackedSequences(tokens.line_lengths)
        )
        offsets = run_offsets(labels, expand_segments(tokens.line_lengths)[0])
        is_pii = labels[offsets[:-1]] > 0
        first = offsets[:-1][is_pii]
        last = offsets[1:][is_pii] - 1
        words = tokens.words
        starts, ends = words.texts.code_points(
            np.stack((words.starts[first], words.ends[last]))
        )
        runs = np.column_stack((words.owners(first), labels[first], starts, ends))
        for row, label, start, end in runs.tolist():
            yield row, Span(self.kinds[label - 1], start, end)

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's (kind, start, end, by_pattern) spans, sorted by kind and start."""
        predictions: dict[int, list[Span]] = {}
        for row, span in self.tag(texts):
            predictions.setdefault(row, []).append(span)
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
        spans_by_row: list[list[tuple]] = [[]] * len(texts)
        for row in {*candidate_rows, *predictions}:
            spans = _merge_spans(texts[row].as_py(), predictions.get(row, []))
            spans_by_row[row] = sorted(
                spans, key=lambda span: (self.kinds.index(span[0]), span[1])
            )
        return spans_by_row


def train_pii_tagger(
    labelled: DataFrame, *, max_rows: int = 5_000, max_characters: int = 2_000
) -> PiiTagger:
    """Train a tagger on ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Uses a hash-based sample of up to ``max_rows`` examples no longer than ``max_characters``.
    Rows with null text are skipped, and null spans are treated as empty. A tagger trained on no
    examples tags nothing.
    """
    eligible = labelled.select("text", "spans").where(
        F.length("text") <= max_characters
    )
    sample = bounded_sample(eligible, max_rows, F.struct("text", "spans")).toArrow()
    labelled_spans = [
        (row, Span(*(span[name] for name in Span._fields)))
        for row, spans in enumerate(sample["spans"].to_pylist())
        for span in spans or ()
        if span and None not in span.values()
    ]
    kinds = (
        *PATTERN_KINDS,
        *sorted({span.kind for _, span in labelled_spans} - set(PATTERN_KINDS)),
    )
    tokens = Tokens.of(sample["text"].combine_chunks())
    offsets = tokens.words.borders
    starts = tokens.words.texts.code_points(tokens.words.starts)
    labels = np.zeros(len(starts), int)
    for row, (kind, start, end) in labelled_spans:
        row_slice = slice(offsets[row], offsets[row + 1])
        labels[row_slice][(starts[row_slice] >= start) & (starts[row_slice] < end)] = (
            kinds.index(kind) + 1
        )
    sequences = PackedSequences(tokens.line_lengths)
    return PiiTagger(
        kinds,
        fit_crf(tokens.features(), labels, sequences, len(kinds) + 1, penalty=0.2),
    )


def find_pii(
    docs: DataFrame, tagger: PiiTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add ``pii``, an array of spans with ``kind``, ``start``, ``end`` and ``by_pattern``.

    Spans are sorted by kind and start. Offsets are in characters, and ends are exclusive. All
    pattern matches are kept, and model predictions are added only where they overlap no match.
    Null texts have no spans. Each row is processed independently.
    """
    schema = (
        "pii array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    detections = map_texts(
        lambda texts: [tagger.spans(texts)], schema, column(text_col)
    )
    return with_struct_fields(docs, detections)


def mask_pii(text: Column, pii: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<email>``. Spans may overlap."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        placeholder = F.when(
            span["start"] >= acc["end"], F.format_string("<%s>", span["kind"])
        )
        masked = F.concat_ws("", acc["text"], gap, placeholder)
        return F.struct(
            masked.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_suffix(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    spans = F.array_sort(pii, lambda left, right: left["start"] - right["start"])
    return F.aggregate(
        spans, F.expr("named_struct('text', '', 'end', 0)"), mask_span, append_suffix
    )


def _merge_spans(text: str, predictions: list[Span]) -> Iterator[tuple]:
    covered = np.zeros(len(text), bool)
    for kind, start, end in pattern_spans(text):
        covered[start:end] = True
        yield kind, start, end, True
    for kind, start, end in predictions:
        if not covered[start:end].any() and _VALIDATORS.get(kind, bool)(
            text[start:end]
        ):
            yield kind, start, end, False
