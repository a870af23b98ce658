"""A Bloom filter in native Spark expressions, for prefiltering rows without shuffling their texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2**SLOT_BITS rows of two longs regardless of the key count, so it is safe to broadcast.
SLOT_BITS = 20


def _block_index(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - SLOT_BITS)


def _bit_mask(key: Column) -> Column:
    bit_positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)


def flag_bloom_matches(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Set ``suspect`` on every row whose 64-bit hash ``key`` occurs in ``members``, plus a few false positives.

    Uses a blocked Bloom filter. Rows with equal keys get the same flag. The false positive rate rises beyond
    roughly ten million members, which slows the caller down but never causes false negatives.
    """
    key_col = F.col(key)
    blocks = members.groupBy(_block_index(key_col).alias("sieve_slot")).agg(
        F.bit_or(_bit_mask(key_col)).alias("sieve_bits")
    )
    joined = rows.join(
        F.broadcast(blocks), _block_index(key_col) == F.col("sieve_slot"), "left"
    )
    might_contain = (
        F.col("sieve_bits")
        .bitwiseAND(_bit_mask(key_col))
        .eqNullSafe(_bit_mask(key_col))
    )
    return joined.withColumn("suspect", might_contain).drop("sieve_slot", "sieve_bits")
