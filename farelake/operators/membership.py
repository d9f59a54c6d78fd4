"""Bloom filters that identify, at scan time, rows that cannot match a table too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from farelake.sources.tables import create_literal_df

# A filter is capped at 16 MB. Exceeding its key capacity only raises the false positive rate.
_KEYS_PER_WORD = 3
_MOST_WORDS = 2**21
_BITS_PER_KEY = 4


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    word_index = (shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words).cast(
        "int"
    )
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    return word_index, mask


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with false positives but no false negatives."""

    bits: Column
    words: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column) -> "BloomFilter":
        """Build a filter from each row's ``key_hash``. ``df`` is read twice, so it should be materialized."""
        num_words = min(df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        word_index, mask = _bloom_word_and_mask(key_hash, num_words)
        nonzero_words = (
            df.groupBy(word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(num_words, np.int64)
        bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(
            create_literal_df(
                df.sparkSession, [(bits,)], "bits array<bigint>"
            ).scalar(),
            num_words,
        )

    def might_hold(self, key_hash: Column) -> Column:
        """Return a predicate that is true for every hash in the filter and false for most others."""
        word_index, mask = _bloom_word_and_mask(key_hash, self.words)
        return bitwise_not(get(self.bits, word_index)).bitwiseAND(mask) == 0


def build_bloom_filter_condition(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a predicate that is true for all rows of ``df`` with a key in ``lookup_df`` and false for most others.

    ``lookup_df`` is read twice, so it should be materialized.
    """
    # Cast so that both sides hash a key identically, even if their column types differ.
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in keys]
    )
    return BloomFilter.of(lookup_df, key_hash).might_hold(key_hash)
