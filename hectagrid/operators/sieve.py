"""Prefilter joins with a table-backed Bloom filter to avoid shuffling wide rows with no match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from hectagrid.operators.joins import unique_column_name

# The filter has at most 2**19 rows of two longs, regardless of the number of keys.
ADDRESS_BITS = 19


class Sifted(NamedTuple):
    """Bloom filter result: ``possible`` matches that need an exact join, and rows ``ruled_out``."""

    possible: DataFrame
    ruled_out: DataFrame


def sift(
    rows: DataFrame, key: Column, keys: DataFrame, address_bits: int = ADDRESS_BITS
) -> Sifted:
    """Split rows by whether ``key`` may occur in ``keys``, without modifying or shuffling them.

    Each key sets three bits in one of ``2**address_bits`` words, which are broadcast. There are no
    false negatives, even for null keys. The false positive rate is 1% at five keys per word and
    50% at 33, so an undersized filter affects performance but never correctness.
    """

    def get_word_index(key_hash: Column) -> Column:
        return shiftrightunsigned(key_hash, 64 - address_bits)

    build_hash = xxhash64(keys[0])
    bloom_filter = keys.groupBy(get_word_index(build_hash).alias("word")).agg(
        bit_or(_bloom_mask(build_hash)).alias("bits")
    )
    hash_col, word_col, bits_col = (
        unique_column_name(rows, name) for name in ("_hash", "_word", "_bits")
    )
    probed = rows.withColumn(hash_col, xxhash64(key)).join(
        broadcast(bloom_filter.toDF(word_col, bits_col)),
        get_word_index(col(hash_col)) == col(word_col),
        "left",
    )
    unset_bits = _bloom_mask(col(hash_col)).bitwiseAND(
        bitwise_not(zeroifnull(col(bits_col)))
    )
    return Sifted(
        *(
            probed.filter(condition).drop(hash_col, word_col, bits_col)
            for condition in (unset_bits == 0, unset_bits != 0)
        )
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join with a Bloom prefilter, shuffling only the rows that may match."""
    candidates = _prefilter_by_keys(rows, other, keys).possible
    return candidates.join(other.select(*keys), list(keys), "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join with a Bloom prefilter, shuffling only possible matches. Scans ``rows`` twice."""
    candidates, unmatched = _prefilter_by_keys(rows, other, keys)
    return unmatched.unionByName(
        candidates.join(other.select(*keys), list(keys), "left_anti")
    )


def _prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> Sifted:
    # Align the join key types, because equal numbers of different widths hash differently.
    cast_keys = [
        col(field.name).try_cast(field.dataType) for field in rows.select(*keys).schema
    ]
    return sift(rows, struct(*keys), other.select(struct(*cast_keys).alias("key")))


def _bloom_mask(key_hash: Column) -> Column:
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    a, b, c = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return a.bitwiseOR(b).bitwiseOR(c)
