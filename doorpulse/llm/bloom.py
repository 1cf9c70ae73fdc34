"""A blocked Bloom filter stored as a DataFrame, built and probed in pure Spark SQL (Putze, Sanders and Singler, 2007).

A key's hash selects one block of eight 64-bit words (a cache line) and one bit in each word. A probe is therefore a
single lookup in a broadcast hash table, and the probe side is not shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits

BLOCK_WORDS = 8

# Size of one block, including its row header and hash table slot.
_BLOCK_BYTES = 112


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_hash), F.lit(n_blocks))


def _bit_mask(key_hash: Column, word_idx: int) -> Column:
    bit_idx = F.shiftrightunsigned(key_hash, 6 * word_idx).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. ``blocks`` has one row per block with at least one bit set."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_col: str, n_keys: int, bits_per_key: int = 16
    ) -> "BlockedBloomFilter":
        """Build a filter capped at the broadcast limit. Beyond the cap, extra keys raise the false positive rate.

        At 16 bits per key, the false positive rate is about 0.1%.
        """
        target_blocks = n_keys * bits_per_key // (64 * BLOCK_WORDS)
        n_blocks = max(
            min(target_blocks, Limits.of(keys_df).broadcast_bytes // _BLOCK_BYTES), 1
        )
        key_hash = F.col("hashed")
        word_aggs = [
            F.bit_or(_bit_mask(key_hash, i)).alias(f"word_{i}")
            for i in range(BLOCK_WORDS)
        ]
        hashes_df = keys_df.select(F.xxhash64(key_col).alias("hashed"))
        return cls(
            hashes_df.groupBy(_block_index(key_hash, n_blocks).alias("block")).agg(
                *word_aggs
            ),
            n_blocks,
        )

    def possible(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose key might be in the filter, including false positives."""
        probes_df = df.select(
            F.struct("*").alias("probe"), F.xxhash64(key_col).alias("hashed")
        )
        join_condition = _block_index(F.col("hashed"), self.n_blocks) == F.col("block")
        for i in range(BLOCK_WORDS):
            join_condition &= (
                F.col(f"word_{i}").bitwiseAND(_bit_mask(F.col("hashed"), i)) != 0
            )
        return probes_df.join(
            F.broadcast(self.blocks), join_condition, "left_semi"
        ).select("probe.*")
