"""Deduplicate passages across a corpus, using a count-min sketch as a prefilter.

Documents are shuffled into blocks once, and each block is read in three passes:

1. Sketch the block's window counts. The sketch is sharded by hash, so it scales with the corpus
   and is never collected or broadcast. Each shard merges the entries it receives and returns one
   bit per entry, indicating whether it is estimated to be a duplicate.
2. Send 128-bit fingerprints of only those candidates for exact grouping. The sketch never
   underestimates, so no duplicate is missed. Each shard returns all occurrences after the first.
3. Remove those occurrences from the block's texts.

A block sends each window at most twice, so a very common passage cannot create a hot shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.hashing import splitmix64
from touchline.llm import arrays
from touchline.llm.frames import column, columns_except, deduplicate_documents
from touchline.llm.words import Texts, Words

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<first_word: int, end_word: int>>"
_RESULT_COLUMNS = ("n_words", "n_removed", "removed")
_MESSAGE_SCHEMA = "block bigint, shard bigint, entries bigint, payload binary"
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("doc", "i8"), ("word", "u4")]
)
_ROW_BYTES = 64


@dataclass(frozen=True)
class SketchConfig:
    """Count-min sketch dimensions, which affect performance but not the result.

    The sketch has ``depth`` rows with ``cells_per_window`` counters per window. A task processes
    ``block_bytes`` of text at a time and needs about 30 times that in memory. There is one shard
    per ``blocks_per_shard`` blocks. Every block writes to every shard, so beyond a few hundred
    gigabytes ``block_bytes`` should grow with the square root of the corpus size.
    """

    depth: int = 3
    cells_per_window: int = 6
    block_bytes: int = 4 << 20
    blocks_per_shard: int = 4

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("the sizes of a sketch must be positive")


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    sketch: SketchConfig = SketchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that has an earlier occurrence.

    An earlier occurrence starts in an earlier document or at an earlier word of the same one.
    Windows are matched against the original input. Words are split on ASCII whitespace and compared
    without normalization. Adds ``n_words``, ``n_removed`` and the ``removed`` word ranges (end
    exclusive). Null texts stay null, and rows with the same id and text count as one document.
    """
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    docs = deduplicate_documents(docs.drop(*_RESULT_COLUMNS), id_col, text_col)
    text = column(text_col).cast("string")
    n_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / sketch.block_bytes)
    job = _PassageDedupJob(
        window_words, sketch, math.ceil(n_blocks / sketch.blocks_per_shard)
    )

    # Range-partition on the hash that breaks ties between rows with the same id, so the result
    # does not depend on the number of blocks.
    row_hash = F.shiftrightunsigned(F.xxhash64(column(id_col), text), 1)
    rows = docs.select(
        F.shiftright(F.shiftright(row_hash, 32) * n_blocks, 31).alias("block"),
        F.coalesce(column(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("doc"),
        row_hash.alias("draw"),
        F.struct(*columns_except(docs, text_col)).alias("others"),
        text.alias("text"),
    ).repartition("block")

    def map_shards(
        messages: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return messages.groupBy("shard").applyInArrow(
            lambda received: func(received), _MESSAGE_SCHEMA
        )

    def map_blocks(
        responses: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = (
            rows.toDF(*rows.columns)
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda block, received: func(block, received), schema
        )

    sketches = rows.groupBy("block").applyInArrow(
        lambda block: job.sketch_block(block), _MESSAGE_SCHEMA
    )
    candidates = map_blocks(
        map_shards(sketches, job.estimate), job.send_suspects, _MESSAGE_SCHEMA
    )
    output_schema = StructType(
        [*rows.select("others", "text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    cleaned = map_blocks(map_shards(candidates, job.find_later), job.cut, output_schema)
    return cleaned.select(
        *(
            (F.col("text") if name == text_col else F.col("others")[name]).alias(name)
            for name in docs.columns
        ),
        *_RESULT_COLUMNS,
    )


def estimate_repeated_keys(keys: np.ndarray, sketch: SketchConfig) -> np.ndarray:
    """Return a mask of the ``keys`` whose count-min estimate is at least two.

    Counters saturate at two, and only one row of the sketch is held in memory at a time.
    """
    width = sketch.cells_per_window * len(keys)
    repeated = np.ones(len(keys), bool)
    for row in range(sketch.depth):
        cells = arrays.below(splitmix64(keys, row), width).astype(np.uint32)
        sorted_cells = np.sort(cells)
        saturated = np.zeros(width, bool)
        saturated[sorted_cells[~arrays.is_run_start(sorted_cells)]] = True
        repeated &= saturated[cells]
    return repeated


@dataclass(frozen=True)
class _PassageDedupJob:
    """The per-block and per-shard stages of passage deduplication, in execution order."""

    width: int
    sketch: SketchConfig
    shards: int

    def sketch_block(self, rows: pa.Table) -> pa.Table:
        """Build a block's sparse sketch: the 32-bit keys from which shards derive the cells."""
        words = _tokenize(_sort_by_document(rows))
        keys = np.sort(
            self._keys(words.run_hashes(words.window_starts(self.width), self.width))
        )
        keys = keys[_first_two_mask(keys)]
        shards = (keys >> 32).view(np.int64)
        return _encode_messages(_get_block_id(rows), shards, keys.astype(np.uint32))

    def estimate(self, sketches: pa.Table) -> pa.Table:
        blocks, keys = _decode_messages(sketches, np.uint32)
        repeated = estimate_repeated_keys(keys, self.sketch)
        return _encode_messages(
            blocks, sketches["shard"][0].as_py(), repeated, np.packbits
        )

    def send_suspects(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Send the block's first occurrence of each candidate window to its shard.

        Later occurrences in the block are known duplicates and go to a pass-through shard.
        """
        rows = _sort_by_document(rows)
        words = _tokenize(rows)
        starts = words.window_starts(self.width)
        hashes = words.run_hashes(starts, self.width)
        is_candidate = self._suspects(hashes, estimates)
        windows = np.empty(is_candidate.sum(), _OCCURRENCE_DTYPE)
        windows["word"], windows["high"] = starts[is_candidate], hashes[is_candidate]
        windows["low"] = words.run_hashes(starts[is_candidate], self.width, seed=1)
        windows["doc"] = rows["doc"].to_numpy()[words.owners(starts[is_candidate])]
        windows = windows[np.lexsort((windows["low"], windows["high"]))]
        is_first = arrays.is_run_start(windows["high"], windows["low"])
        block = _get_block_id(rows)
        messages = _encode_messages(
            block,
            arrays.below(windows["high"][is_first], self.shards),
            windows[is_first],
        )
        return pa.concat_tables(
            [messages, _encode_messages(block, -1 - block, windows["word"][~is_first])]
        )

    def find_later(self, candidates: pa.Table) -> pa.Table:
        """Return the starting word index of every occurrence of a window except the earliest.

        Messages with a negative shard id pass through unchanged.
        """
        shard = candidates["shard"][0].as_py()
        if shard < 0:
            return candidates
        blocks, windows = _decode_messages(candidates, _OCCURRENCE_DTYPE)
        order = np.lexsort((windows["doc"], windows["low"], windows["high"]))
        duplicates = np.sort(
            order[~arrays.is_run_start(windows["high"][order], windows["low"][order])]
        )
        return _encode_messages(blocks[duplicates], shard, windows["word"][duplicates])

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        rows = _sort_by_document(rows)
        words = _tokenize(rows)
        starts = np.sort(_decode_messages(duplicates, np.uint32)[1]).astype(np.int64)
        is_range_start = arrays.is_run_start(words.owners(starts))
        is_range_start[1:] |= np.diff(starts) > self.width
        first = starts[is_range_start]
        end = starts[np.roll(is_range_start, -1)] + self.width
        text_idx = words.owners(first)
        bounds = [
            (bound - words.borders[text_idx]).astype(np.int32) for bound in (first, end)
        ]
        ranges = pa.StructArray.from_arrays(bounds, ["first_word", "end_word"])
        cleaned = _remove_byte_ranges(
            words.texts, text_idx, words.starts[first], words.ends[end - 1]
        )
        columns = {
            "others": rows["others"],
            "text": pc.if_else(rows["text"].is_valid(), cleaned, rows["text"]),
            "n_words": words.counts,
            "n_removed": np.bincount(text_idx, end - first, len(rows)).astype(np.int64),
            "removed": arrays.to_list_array(
                np.bincount(text_idx, None, len(rows)), ranges
            ),
        }
        return pa.table(columns)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each window's shard id into the high 32 bits and its sketch key into the low 32."""
        return (
            arrays.below(hashes, self.shards).view(np.uint64) << 32
            | hashes & 0xFFFFFFFF
        )

    def _suspects(self, hashes: np.ndarray, estimates: pa.Table) -> np.ndarray:
        """Map the shards' estimate bits back to windows by reproducing the sketch's sort order."""
        bits = [
            np.unpackbits(
                np.frombuffer(response["payload"], np.uint8), count=response["entries"]
            )
            for response in estimates.sort_by("shard").to_pylist()
        ]
        keys = self._keys(hashes)
        order = np.argsort(keys)
        is_candidate = np.zeros(len(keys), bool)
        if bits:
            is_candidate[order] = np.concatenate(bits)[
                np.cumsum(_first_two_mask(keys[order])) - 1
            ]
        return is_candidate


def _sort_by_document(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc", "ascending"), ("draw", "ascending")])


def _tokenize(rows: pa.Table) -> Words:
    return Texts.of(rows["text"].combine_chunks()).words()


def _get_block_id(rows: pa.Table) -> int:
    return rows["block"][0].as_py()


def _first_two_mask(sorted_keys: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sorted_keys), bool)
    mask[2:] = sorted_keys[2:] != sorted_keys[:-2]
    return mask


def _encode_messages(
    block: np.ndarray | int,
    shard: np.ndarray | int,
    values: np.ndarray,
    encode: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> pa.Table:
    """Encode each run of values with the same block and shard as one message row."""
    blocks, shards = (np.broadcast_to(ids, len(values)) for ids in (block, shard))
    offsets = arrays.run_offsets(blocks, shards)
    payloads = [encode(run).tobytes() for run in np.split(values, offsets)[1:-1]]
    columns = {
        "block": blocks[offsets[:-1]],
        "shard": shards[offsets[:-1]],
        "entries": np.diff(offsets),
        "payload": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def _decode_messages(
    messages: pa.Table, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into parallel arrays of block ids and values, sorted by block."""
    messages = messages.sort_by("block")
    blocks, entries = arrays.columns_to_numpy(messages, "block", "entries")
    values = np.frombuffer(b"".join(messages["payload"].to_pylist()), dtype)
    return np.repeat(blocks, entries), values


def _remove_byte_ranges(
    texts: Texts, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges from the texts. Ranges must be sorted and disjoint."""
    bounds = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(texts.data)])
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    keep_mask[texts.borders[1:] - 1] = False
    lengths = (
        np.diff(texts.borders) - 1 - np.bincount(text_idx, ends - starts, len(texts))
    )
    offsets = arrays.lengths_to_offsets(lengths).astype(np.int32)
    buffers = (pa.py_buffer(part) for part in (offsets, texts.codes()[keep_mask]))
    return pa.StringArray.from_buffers(len(texts), *buffers)
