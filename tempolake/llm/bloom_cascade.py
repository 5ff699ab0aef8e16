"""Exact set membership tests for corpus keys, using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives among the corpus keys,
the third stores the second's false positives among the member keys, and so on until none remain. A lookup
is a column expression, and is exact for every key in the corpus or the member set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bool_or,
    col,
    decode,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substr,
    transform,
    when,
    xxhash64,
)

from tempolake.sources.scratch import IntermediateTables

# Number of bits in each bitmap produced by Spark's `bitmap_construct_agg`.
_BITMAP_BITS = 1 << 15


@dataclass(frozen=True)
class _BloomLevel:
    seed: int
    size: int
    probes: int
    bits: bytes = b""

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> _BloomLevel:
        """Build a Bloom filter from `keys_df`, sized for `num_keys` keys at the given false positive rate."""
        num_probes = max(1, round(-math.log2(error_rate)))
        return cls(
            seed, 8 * math.ceil(num_keys * num_probes / math.log(2) / 8), num_probes
        )._holding(keys_df)

    def _holding(self, keys_df: DataFrame) -> _BloomLevel:
        """Return a copy populated from `keys_df`. Executors set the bits; the driver collects only the bitmaps."""
        bit_positions = transform(
            self._numbers(), lambda probe: self._place(col("key"), probe)
        )
        bitmaps_df = (
            keys_df.select(explode(bit_positions).alias("place"))
            .groupBy(expr(f"place DIV {_BITMAP_BITS}"))
            .agg(bitmap_construct_agg(col("place") % _BITMAP_BITS))
        )
        bitmaps = dict(bitmaps_df.collect())
        empty_bitmap = bytes(_BITMAP_BITS // 8)
        bits = b"".join(
            bitmaps.get(bucket, empty_bitmap)
            for bucket in range(self.size // _BITMAP_BITS + 1)
        )
        return replace(self, bits=bits[: self.size // 8])

    def _numbers(self) -> Column:
        return sequence(lit(1), lit(self.probes))

    def _place(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), probe, key), self.size)

    def admits(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            bit_position = self._place(key, probe)
            byte = substr(
                lit(self.bits), (shiftright(bit_position, 3) + 1).cast("int"), lit(1)
            )
            return (
                getbit(
                    F.ascii(decode(byte, "ISO-8859-1")), (bit_position % 8).cast("int")
                )
                == 1
            )

        return forall(self._numbers(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership: a key is a member if it matches an odd number of levels before the first miss."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.admits(key), is_member).otherwise(depth % 2 == 1)
        return is_member


def build_cascade(
    members_df: DataFrame, corpus_df: DataFrame, error_rate: float = 1 / 16
) -> BloomCascade:
    """Build a cascade from the `key` columns of a member set and a corpus. Keys may repeat but must not be null.

    The first level is sized to produce about as many false positives as there are member keys. The cascade
    therefore uses roughly 1.44 * log2(corpus keys / member keys) + 7 bits per member key, and only
    keys that pass the first level are shuffled.
    """
    num_keys = members_df.count()
    if not num_keys:
        return BloomCascade(())
    levels = [
        _BloomLevel.of(
            members_df,
            num_keys,
            min(error_rate, num_keys / max(corpus_df.count(), 1)),
            seed=0,
        )
    ]
    matched_df = corpus_df.filter(levels[0].admits(col("key"))).select(
        "key", lit(False).alias("listed")
    )
    candidates_df = (
        matched_df.union(members_df.select("key", lit(True)))
        .groupBy("key")
        .agg(bool_or("listed").alias("listed"))
    )
    with IntermediateTables(members_df.sparkSession, "cascade") as temp_tables:
        while True:
            is_false_positive = col("listed") == (len(levels) % 2 == 0)
            candidates_df, num_keys = temp_tables.store_and_count(
                candidates_df, is_false_positive
            )
            if not num_keys:
                return BloomCascade(tuple(levels))
            levels.append(
                _BloomLevel.of(
                    candidates_df.filter(is_false_positive),
                    num_keys,
                    error_rate,
                    seed=len(levels),
                )
            )
            candidates_df = candidates_df.filter(levels[-1].admits(col("key")))
