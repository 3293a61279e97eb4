"""Exact membership filtering against large key sets, without shuffling the filtered table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import bounded
from touchline.operators.constraints import any_null
from touchline.scratch import materialize

# Broadcast keys directly only up to this fraction of the broadcast limit, since every use of a
# broadcast sends it through the driver again.
_PLAIN_SHARE = 1 / 64

# These settings give the Bloom filter a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# Size of one Bloom filter word in a broadcast hash table.
_WORD_BYTES = 32


@dataclass(frozen=True)
class KeyFilter:
    """Filters rows by membership in the distinct ``keys``, with equi-join semantics.

    Small key sets are broadcast directly. Larger ones use a broadcast Bloom filter (two bytes per
    key) plus ``strangers``, the hashes of its false positives in the input tables. False positives
    are identified once by comparing the actual keys, so the result is exact.
    """

    keys: DataFrame
    bloom: _BloomFilter | None = None
    strangers: DataFrame | None = None

    @classmethod
    def of(cls, keys: DataFrame, table: DataFrame, *others: DataFrame) -> KeyFilter:
        """Build a filter that is exact for keys occurring in ``keys``, ``table`` or ``others``."""
        columns = keys.columns
        cast_columns = (
            F.col(name).cast(table.schema[name].dataType) for name in columns
        )
        keys = materialize(
            keys.select(*cast_columns).where(~any_null(columns)).distinct()
        )
        key_count, size_bytes = bounded.broadcast_size(keys)
        if size_bytes <= _PLAIN_SHARE * bounded.MAX_BROADCAST_BYTES:
            return cls(F.broadcast(keys))

        words = (
            min(key_count // _KEYS_PER_WORD, bounded.MAX_BROADCAST_BYTES // _WORD_BYTES)
            + 1
        )
        bloom = _BloomFilter.of(keys, words)
        table_keys = reduce(
            DataFrame.union, (df.select(*columns) for df in (table, *others))
        )
        candidates = bloom.marked(table_keys, "_passes").where("_passes")
        false_positives = bounded.distinct_keys(
            candidates.unionByName(keys.withColumn("_passes", F.lit(False)))
            .groupBy(*columns)
            .agg(F.every("_passes").alias("_only_passes"))
            .where("_only_passes")
            .select(_hash(columns).alias("_stranger"))
        )
        # Fall back to a regular join if a false positive's hash collides with a real key's.
        if not keys.join(
            false_positives, _hash(columns) == F.col("_stranger"), "left_semi"
        ).isEmpty():
            return cls(keys)
        return cls(keys, bloom, false_positives)

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row matches a key."""
        columns = self.keys.columns
        if self.bloom is None:
            joined_df = df.join(
                self.keys.withColumn(name, F.lit(True)), columns, "left"
            )
            return joined_df.select(*df.columns, F.col(name).isNotNull().alias(name))
        return (
            self.bloom.marked(df, name)
            .join(self.strangers, _hash(columns) == F.col("_stranger"), "left")
            .select(
                *df.columns, (F.col(name) & F.col("_stranger").isNull()).alias(name)
            )
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        if self.bloom is None:
            return df.join(self.keys, self.keys.columns, "left_semi").select(
                *df.columns
            )
        return self.marked(df, "_matches").where("_matches").drop("_matches")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        if self.bloom is None:
            return df.join(self.keys, self.keys.columns, "left_anti").select(
                *df.columns
            )
        return self.marked(df, "_matches").where("NOT _matches").drop("_matches")


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter. Each key maps to one 64-bit word, so a lookup is a single join."""

    columns: Sequence[str]
    words: int
    filled: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, words: int) -> _BloomFilter:
        word_index, mask = _bloom_word_and_mask(keys.columns, words)
        words_df = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(
            keys.columns, words, materialize(words_df.sortWithinPartitions("_word"))
        )

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.columns, self.words)
        might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask) & ~any_null(
            self.columns
        )
        joined_df = df.join(
            F.broadcast(self.filled), word_index == F.col("_word"), "left"
        )
        return joined_df.select(*df.columns, might_contain.alias(name))


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns)


def _bloom_word_and_mask(columns: Sequence[str], words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high 32 hash bits) and bit mask (from the low 32)."""
    key_hash = _hash(columns)
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    return F.shiftrightunsigned(key_hash, 32) % words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
