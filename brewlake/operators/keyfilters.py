"""Bloom filters over the keys of each partition, to find the partitions that may hold given keys.

A filter is cut into blocks by a hash of the key. Block ``b`` of a partition is an array of 64-bit
words; a key sets ``HASHES`` bits of its block. Looking keys up is an equi-join on the block, so
every task holds a share of the keys and the same share of all filters. Filters take about ``KEY_BITS`` bits a
key, a fraction of the keys themselves, and name a partition without the key about once in a million.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits stored for each key, and how many of them a key sets.
KEY_BITS, HASHES = 40, 8
#: Blocks that each partition's filter is cut into, and the words a block has at least.
BLOCKS, LEAST_WORDS = 64, 8

_HALF = (1 << 31) - 1


def _hashed(keys: DataFrame, key: str, *others: str) -> DataFrame:
    """``_block``, and two pairs of hashes from which the bits of a key follow. Keys that are NULL are in no filter."""
    pairs = [F.xxhash64(F.col(key), F.lit(salt)) for salt in range(2)]
    return keys.where(F.col(key).isNotNull()).select(
        *others, F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(BLOCKS)).cast("int").alias("_block"),
        *[c for i, h in enumerate(pairs)
          for c in (h.bitwiseAND(F.lit(_HALF)).alias(f"_first{i}"), F.shiftrightunsigned(h, 32).alias(f"_step{i}"))])


def _bit(number: int, words: Column) -> Column:
    """The ``number``-th bit of a key. Half of the bits follow from each pair, so keys seldom share them all."""
    pair, turn = number % 2, number // 2
    return F.pmod(F.col(f"_first{pair}") + F.lit(turn) * F.col(f"_step{pair}"), words * 64)


_HASHES = ("_first0", "_step0", "_first1", "_step1")


def key_filters(rows: DataFrame, key: str, parts: list[str]) -> DataFrame:
    """One filter for each combination of ``parts`` in ``rows``: ``parts``, ``block``, ``words``.

    Every block of a partition has the same number of words, set by how many keys the partition has.
    """
    hashed = _hashed(rows, key, *parts)
    sizes = rows.groupBy(*parts).agg(
        F.ceil(F.count(key) * F.lit(KEY_BITS) / F.lit(64 * BLOCKS) + F.lit(LEAST_WORDS)).cast("bigint").alias("_words"))
    same = lambda a, b: reduce(Column.__and__, [a[p].eqNullSafe(b[p]) for p in parts])
    sized = hashed.join(sizes, same(hashed, sizes)).select(*[hashed[p] for p in parts], "_block", *_HASHES, "_words")
    bit = F.explode(F.array(*[_bit(i, F.col("_words")) for i in range(HASHES)]))
    one = F.lit(1).cast("bigint")
    bits = sized.select(*parts, "_block", bit.alias("_bit")).select(
        *parts, "_block", F.expr("_bit div 64").alias("_word"), F.expr("shiftleft(1L, cast(_bit % 64 as int))").alias("_bits"))
    # Words without a key are zero; every partition has all its blocks, so one without a filter stands out.
    empty = sizes.select(*parts, "_words", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("_block")).select(
        *parts, "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_words") - one)).alias("_word"),
        F.lit(0).cast("bigint").alias("_bits"))
    words = bits.unionByName(empty).groupBy(*parts, "_block", "_word").agg(F.bit_or("_bits").alias("_bits"))
    ordered = F.sort_array(F.collect_list(F.struct("_word", "_bits")))
    return words.groupBy(*parts, F.col("_block").alias("block")).agg(ordered.getField("_bits").alias("words"))


def may_hold(filters: DataFrame, keys: DataFrame, key: str, parts: list[str]) -> DataFrame:
    """The combinations of ``parts`` whose filter may hold one of ``keys``; none that holds one is left out."""
    wanted = _hashed(keys, key).distinct()

    def is_set(number: int) -> Column:
        at = _bit(number, F.size("words").cast("bigint"))
        word = F.get("words", F.floor(at / 64).cast("int"))
        return F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1

    found = wanted.join(filters, (F.col("_block") == F.col("block")) & reduce(Column.__and__, map(is_set, range(HASHES))))
    return found.select(*parts).distinct()
