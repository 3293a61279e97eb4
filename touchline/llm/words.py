"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.functions.hashing import splitmix64
from touchline.llm.arrays import lengths_to_offsets, split_by_weight, expand_segments

WHITESPACE = r"\x20\x09-\x0D"

_BLOCK_BYTES = 1 << 20
_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0xD1342543DE82EF95


def byte_set(characters: str, beyond_ascii: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps ``characters`` to 1 and other ASCII to 0."""
    return bytes(
        chr(byte) in characters if byte < 128 else beyond_ascii for byte in range(256)
    )


NOT_WHITESPACE = bytes(1 - flag for flag in byte_set(string.whitespace))
ALPHANUMERIC = byte_set(string.ascii_letters + string.digits, beyond_ascii=True)


def text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Split a column into blocks of whole texts, sized to fit the CPU cache."""
    return split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, _BLOCK_BYTES
    )


@dataclass(frozen=True)
class Texts:
    """A UTF-8 buffer of texts, each followed by a newline, with their byte offsets."""

    data: bytes
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        lengths = pc.binary_length(encoded).to_numpy()
        return cls(
            b"\n".join([*encoded.to_pylist(), b""]), lengths_to_offsets(lengths + 1)
        )

    def __len__(self) -> int:
        return len(self.borders) - 1

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.borders)

    def codes(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, translated through ``table`` if given."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, char_class: bytes = NOT_WHITESPACE) -> Words:
        """Tokenize into maximal runs of the bytes in ``char_class``."""
        edges = np.flatnonzero(
            np.diff(self.codes(char_class).view(bool), prepend=False)
        )
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Words(self, starts, ends, np.searchsorted(starts, self.borders))

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within their own texts."""
        continuations = np.flatnonzero(self.codes() >> 6 == 2)
        text_starts = self.borders[
            np.searchsorted(self.borders, positions, "right") - 1
        ]
        skipped = continuations.searchsorted(positions) - continuations.searchsorted(
            text_starts
        )
        return positions - text_starts - skipped


@dataclass(frozen=True)
class Words:
    """The byte ranges of words. Text ``i`` contains the words ``borders[i]:borders[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.borders)

    def owners(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.borders, word_idx, "right") - 1

    def spelled(self, first: int, end: int) -> list[bytes]:
        """Return the bytes of each word in the index range ``[first, end)``."""
        ranges = zip(
            self.starts[first:end].tolist(), self.ends[first:end].tolist(), strict=True
        )
        return [self.texts.data[start:stop] for start, stop in ranges]

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each of ``starts`` into a little-endian uint64."""
        data = self.texts.data
        windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
        salt = splitmix64(np.array([seed])) | 1

        def hash_chunk(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                self.leading_bytes(starts, remaining) + remaining.view(np.uint64) * salt
            )

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = expand_segments((lengths[long_words] - 1) // 8)
        word = long_words[long_word_idx]
        offset = 8 * (chunk_idx + 1)
        np.add.at(
            hashes, word, hash_chunk(self.starts[word] + offset, lengths[word] - offset)
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every n-gram of ``width`` words within a single text."""
        text_idx, pos = expand_segments(np.maximum(self.counts - width + 1, 0))
        return self.borders[text_idx] + pos

    def run_hashes(
        self, first: np.ndarray, width: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit polynomial rolling hash of ``width`` words from each of ``first``."""
        count = len(self.starts)
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self.hashes(seed) * np.full(count, _HASH_BASE, np.uint64).cumprod(),
            out=sums[1:],
        )
        inverses = np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
        return splitmix64((sums[first + width] - sums[first]) * inverses[first])
