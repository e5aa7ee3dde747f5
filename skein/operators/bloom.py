"""Bloom filters built and probed as distributed DataFrame jobs.

A filter of ``m`` bits and ``k`` hashes is cut into blocks of about ``BLOCK_BITS``
bits; one hash (``xxhash64``) chooses a value's block and ``k`` others its bits there.
The saved table has one row ``(block, words)`` for each block with a member. Building is
an aggregation (``bit_or`` per 64-bit word), so any number of members can be added in
parallel. Probing is a join on the block number at every size; Spark broadcasts the
filter or shuffles it by its measured size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_NAME = "xxhash64"

# Wide enough that members spread evenly over blocks, which keeps the false-positive rate.
BLOCK_BITS = 4096
WORD_BITS = 64


def bloom_size(expected: int, fpp: float) -> tuple[int, int]:
    """``(m, k)`` for ``expected`` members at false-positive rate ``fpp``.

    ``m = floor(-n ln p / (ln 2)^2)`` and ``k = round(m ln 2 / n)``, computed in
    double precision, both at least 1.
    """
    if not 0.0 < fpp < 1.0:
        raise ValueError(f"false-positive rate must be between 0 and 1, got {fpp}")
    n = max(int(expected), 1)
    m = max(1, int(math.floor(-n * math.log(fpp) / (math.log(2) ** 2))))
    k = max(1, int(math.floor(m * math.log(2) / n + 0.5)))
    return m, k


def _blocks(m: int) -> tuple[int, int]:
    """``(blocks, bits in each)`` of a filter of ``m`` bits."""
    blocks = max(1, round(m / BLOCK_BITS))
    return blocks, m // blocks


def _places(col: str, m: int, k: int) -> tuple[Column, list[Column]]:
    """The block of ``col`` and its ``k`` bit positions there."""
    blocks, width = _blocks(m)
    c = F.col(col)
    return F.pmod(F.xxhash64(c, F.lit(k)), F.lit(blocks)), [
        F.pmod(F.xxhash64(c, F.lit(i)), F.lit(width)).cast("int") for i in range(k)
    ]


def _word(position: Column) -> Column:
    return F.shiftright(position, 6)


@dataclass
class BloomFilter:
    m: int
    k: int
    expected: int
    fpp: float
    blocks: DataFrame
    hash_name: str = HASH_NAME

    def save(self, path: str) -> None:
        """Save the blocks as Parquet under ``path/blocks`` and the sizing under ``path/meta``."""
        self.blocks.write.parquet(f"{path}/blocks")
        spark = self.blocks.sparkSession
        spark.createDataFrame(
            [(self.m, self.k, self.expected, self.fpp, self.hash_name)],
            "m bigint, k int, expected bigint, fpp double, hash string",
        ).coalesce(1).write.json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BloomFilter":
        meta = spark.read.schema(
            "m bigint, k int, expected bigint, fpp double, hash string"
        ).json(f"{path}/meta").first()
        blocks = spark.read.schema("block bigint, words array<bigint>").parquet(f"{path}/blocks")
        return BloomFilter(meta["m"], meta["k"], meta["expected"], meta["fpp"], blocks, meta["hash"])


def bloom_build(df: DataFrame, col: str, expected: int, fpp: float = 0.01) -> BloomFilter:
    """Fill a filter sized for ``expected`` members with every non-NULL value of ``col``."""
    m, k = bloom_size(expected, fpp)
    block, positions = _places(col, m, k)
    bits = df.where(F.col(col).isNotNull()).select(block.alias("block"), F.explode(F.array(*positions)).alias("_p"))
    words = bits.groupBy("block", _word(F.col("_p")).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, _p % 64)")).alias("_bits")
    )
    last = (_blocks(m)[1] - 1) // WORD_BITS
    filled = words.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(last)),
        lambda w: F.coalesce(F.try_element_at("_words", w), F.lit(0).cast("bigint")),
    )
    return BloomFilter(m, k, int(expected), float(fpp), filled.select("block", dense.alias("words")))


def might_contain(df: DataFrame, col: str, bloom: BloomFilter) -> DataFrame:
    """Rows of ``df`` whose ``col`` may be in the filter; NULL values are never kept.

    Members are always kept (no false negatives), with their repeats.
    """
    block, positions = _places(col, bloom.m, bloom.k)
    blocks = bloom.blocks.select(F.col("block").alias("_block"), F.col("words").alias("_words"))
    tests = [F.getbit(F.get("_words", _word(p)), p % WORD_BITS) == 1 for p in positions]
    present = df.where(F.col(col).isNotNull()).withColumn("_block", block)
    return present.join(blocks, "_block").where(reduce(and_, tests)).drop("_block", "_words")
