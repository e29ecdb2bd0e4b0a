"""Rows whose key occurs a given number of times, without shuffling the others.

Most rows may belong to keys with other counts: devices with a long history, or a lab device that sends a large share of
all rows. Counts per key come from a partial aggregate. A blocked Bloom filter of the wanted keys then drops other
rows where they are read, and an exact join removes what slips through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter's 64-bit words: a power of two, and the most rows that its broadcast can have.
FILTER_WORDS = 1 << 20

# Keys with more rows than this are named in the filter, so that none of them can slip through.
HEAVY_ROWS = 1_000_000

# At most this many of the heaviest keys of a stream's batch are removed on the map side.
HOT_KEY_LIMIT = 10_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))


def _word(key: str) -> Column:
    return F.expr(f"xxhash64({key}) & {FILTER_WORDS - 1}L")


def _bits(key: str) -> Column:
    """Three bits of a word, from parts of the hash that don't choose the word."""
    return F.expr(" | ".join(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), {at}) & 63L))" for at in (40, 46, 52)))


def keep_keys_with_count(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Rows of ``df`` whose key occurs exactly ``rows`` times; the result is partitioned by the key.

    Of the rows of other keys, only those that the filter lets through are shuffled. Rows with a null key are dropped.
    """
    # A null key never matches a join; filtering it here gives all uses of ``counts`` the same
    # plan, so that Spark computes the count exchange once and reuses it.
    df = df.where(F.col(key).isNotNull())
    counts = key_counts(df, key)
    words = counts.groupBy(_word(key).alias("__word")).agg(
        F.bit_or(F.when(F.col("__rows") == rows, _bits(key))).alias("__bits"), F.collect_set(F.when(F.col("__rows") > HEAVY_ROWS, F.col(key))).alias("__heavy")
    ).where(F.col("__bits").isNotNull())
    light = (F.size("__heavy") == 0) | ~F.array_contains("__heavy", F.col(key))
    possible = df.withColumn("__word", _word(key)).join(F.broadcast(words), "__word").where((F.col("__bits").bitwiseAND(_bits(key)) == _bits(key)) & light)
    # Counts have one row a key. Spark would move a semi join below the filter; an inner one stays above it.
    return possible.select(*df.columns).join(counts.where(F.col("__rows") == rows).select(key), key).select(*df.columns)
