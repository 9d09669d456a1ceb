"""Bloom filters that identify, without a shuffle, rows whose `transaction_id` is definitely not in a set of ids.

A filter is stored as a table of 64-bit words. Its size is bounded regardless of the number of ids, so it can
always be broadcast. It has no false negatives, but its false positive rate grows as it fills up, so downstream
steps must still compare the actual ids.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only non-zero words are stored. With ten million ids, the false positive rate is about 1%.
SIEVE_WORDS = 2**21

# Offsets of the four 6-bit hash fields that select the bits to set. The low-order bits select the word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def hash_ids(rows: DataFrame) -> DataFrame:
    """Return the 64-bit hash of each row's id as `fingerprint`. Null ids are hashed too."""
    return rows.select(_id_hash().alias("fingerprint"))


def build_bloom_filter(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter from the output of `hash_ids`."""
    hashed = F.col("fingerprint")
    return hashes.groupBy(_word_index(hashed).alias("sieve_word")).agg(
        F.bit_or(_bit_mask(hashed)).alias("sieve_bits")
    )


def build_duplicate_bloom_filter(rows: DataFrame) -> DataFrame:
    """Build a Bloom filter of the duplicate ids. Only their hashes are shuffled to find them."""
    return build_bloom_filter(
        hash_ids(rows).groupBy("fingerprint").count().filter(F.col("count") > 1)
    )


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (definite non-matches, possible matches). If broadcasts are disabled, all rows are possible matches."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows.limit(0), rows
    word_index = _word_index(_id_hash())
    mask = _bit_mask(_id_hash())
    might_contain = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    filter_df = F.broadcast(bloom_filter)
    return rows.join(filter_df, might_contain, "left_anti"), rows.join(
        filter_df, might_contain, "left_semi"
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep only the rows whose `transaction_id` may be in `ids`, to reduce the shuffle in a later join."""
    return split_by_bloom_filter(rows, build_bloom_filter(hash_ids(ids)))[1]


def _id_hash() -> Column:
    return F.xxhash64("transaction_id")


def _word_index(fingerprint: Column) -> Column:
    return F.pmod(fingerprint, F.lit(SIEVE_WORDS))


def _bit_mask(fingerprint: Column) -> Column:
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(fingerprint, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )
