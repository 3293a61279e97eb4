"""Sets of word shingles and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.functions.hashing import splitmix64
from touchline.llm.arrays import (
    below,
    lengths_to_offsets,
    is_run_start,
    segment_sums,
    expand_segments,
)
from touchline.llm.words import Texts

_RANK_BITS = 16
_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a block."""

    elements: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingles of ``width`` words. A shorter, non-blank text yields a single shingle."""
        words = Texts.of(texts).lower().words()
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_idx, pos = expand_segments(counts)
        shingles = words.run_hashes(words.borders[text_idx] + pos, widths[text_idx])
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct = is_run_start(text_idx, shingles)
        return cls(
            shingles[distinct], lengths_to_offsets(segment_sums(distinct, offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.borders)

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return np.split(self.elements, self.borders[1:-1])


def compute_signatures(sets: ShingleSets, length: int) -> np.ndarray:
    """Compute a signature of ``length`` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element has its own permutation of the slots. Its candidate value for the slot at rank
    ``j`` is ``j`` plus a random fraction, and each slot keeps the minimum. No element has a low
    rank in many slots, which gives lower variance than independent hashes. Once all slots of a set
    are filled, higher ranks cannot lower any minimum, so that set terminates early.

    The permutation is defined by a random start and stride modulo a prime. Any two ranks are then
    distributed as in a uniform random permutation, which is all that the mean and variance depend
    on, and no permutation has to be stored.
    """
    num_slots = _next_prime(length)
    signatures = np.full((len(sets.sizes), num_slots), _EMPTY)
    elements, (set_idx, _) = sets.elements, expand_segments(sets.sizes)
    start, stride = below(elements, num_slots), below(elements << 32, num_slots - 1) + 1
    next_rank = 0
    while len(elements):
        ranks = np.arange(next_rank, min(next_rank + next_rank // 2 + 1, num_slots))[
            :, None
        ]
        ranks_u64 = ranks.astype(np.uint64)
        candidates = (
            ranks_u64 << (64 - _RANK_BITS)
            | splitmix64(elements + ranks_u64) >> _RANK_BITS
        )
        targets = set_idx * num_slots + (start + ranks * stride) % num_slots
        np.minimum.at(signatures.reshape(-1), targets.ravel(), candidates.ravel())
        next_rank += len(ranks)
        active = (signatures == _EMPTY).any(axis=1)[set_idx]
        elements, set_idx, start, stride = (
            column[active] for column in (elements, set_idx, start, stride)
        )
    return signatures[:, :length]


def _next_prime(lower_bound: int) -> int:
    candidates = itertools.count(max(lower_bound, 2))
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
