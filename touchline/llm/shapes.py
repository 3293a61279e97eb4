"""Tokenization and word shape features for the PII tagger."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import expand_segments
from touchline.llm.crf import IndicatorFeatures
from touchline.llm.words import ALPHANUMERIC, NOT_WHITESPACE, Texts, Words

# Words that precede or appear in PII, or that precede a number that is not PII.
CUE_WORDS = (
    "at dot com org net tel phone call fax mobile card token key secret password bearer "
    "version isbn order commit"
).split()

_CONTEXT_RADIUS = 3
_LOWER, _UPPER, _DIGIT = 1, 2, 4
_CHARACTER_FLAGS = bytes(
    (
        _UPPER
        if chr(byte) in string.ascii_uppercase
        else _DIGIT if 48 <= byte < 58 else _LOWER
    )
    for byte in range(256)
)
_LENGTH_CLASS = np.searchsorted([1, 2, 3, 4, 6, 9, 12, 19, 31], np.arange(33)).astype(
    np.int32
)
_LENGTH_CLASSES = int(_LENGTH_CLASS[-1]) + 1

# Shape ids: 0 is line padding and punctuation uses its ASCII code. Words and cue words follow.
_WORD_SHAPE_OFFSET = 128
_CUE_SHAPE_OFFSET = _WORD_SHAPE_OFFSET + 8 * _LENGTH_CLASSES
_NUM_SHAPES = 2 * (_CUE_SHAPE_OFFSET + len(CUE_WORDS))

_CUES = np.sort([int.from_bytes(word.encode(), "little") for word in CUE_WORDS]).astype(
    np.uint64
)
_CUE_SLOTS = next(
    n for n in range(len(_CUES), 1 << 16) if len(set(_CUES % n)) == len(_CUES)
)
_CUE_OF_SLOT = np.zeros(_CUE_SLOTS, np.int32)
_CUE_OF_SLOT[_CUES % _CUE_SLOTS] = np.arange(len(_CUES))


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric runs and single punctuation marks, with the token count of each line.

    A shape encodes either a word's character classes (lowercase, uppercase, digits) and length,
    or a specific punctuation mark or cue word. It also flags tokens with no preceding whitespace.
    """

    words: Words
    line_lengths: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        block = Texts.of(texts)
        codes = block.codes()
        non_space, in_word = (
            block.codes(t).view(bool) for t in (NOT_WHITESPACE, ALPHANUMERIC)
        )
        continues_word = in_word & np.roll(in_word, 1)
        starts = np.flatnonzero(non_space & ~continues_word)
        ends = np.flatnonzero(non_space & ~np.roll(continues_word, -1)) + 1
        words = Words(
            block.lower(), starts, ends, np.searchsorted(starts, block.borders)
        )

        char_flags = np.bitwise_or.reduceat(
            block.codes(_CHARACTER_FLAGS) * in_word, starts
        )
        length_class = _LENGTH_CLASS.take(ends - starts, mode="clip")
        word_shapes = _WORD_SHAPE_OFFSET + length_class + _LENGTH_CLASSES * char_flags
        shapes = np.where(in_word[starts], word_shapes, codes[starts])
        prefixes = words.leading_bytes(starts, ends - starts)
        cue_idx = _CUE_OF_SLOT[(prefixes % _CUE_SLOTS).view(np.int64)]
        shapes = np.where(
            _CUES[cue_idx] == prefixes, _CUE_SHAPE_OFFSET + cue_idx, shapes
        )
        line_ends = np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))
        return cls(
            words, np.diff(line_ends, prepend=0), 2 * shapes + non_space[starts - 1]
        )

    def features(self) -> IndicatorFeatures:
        """Encode the shapes of each token and the three tokens on either side within its line."""
        line_idx, _ = expand_segments(self.line_lengths)
        positions = np.arange(len(line_idx)) + _CONTEXT_RADIUS * line_idx
        padded = np.zeros(
            len(line_idx) + _CONTEXT_RADIUS * (len(self.line_lengths) + 1), np.int64
        )
        padded[_CONTEXT_RADIUS:][positions] = self.shapes
        feature_ids = np.empty((2 * _CONTEXT_RADIUS + 1, len(line_idx)), np.int64)
        for shift, template in enumerate(feature_ids):
            np.add(padded[shift:][positions], shift * _NUM_SHAPES, out=template)
        return IndicatorFeatures(feature_ids, len(feature_ids) * _NUM_SHAPES)
