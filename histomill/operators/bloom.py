"""A sharded Bloom filter: set membership in bounded memory, with no false negatives.

The filter is a table of shards, built with a partial aggregation and probed with a broadcast
join, both in generated code. Each key sets a few bits within one word of one shard
(Putze et al. 2007).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.sql import named_columns
from histomill.workspace import materialise

# These settings give a false positive rate of about 0.5%.
BITS_PER_KEY, BITS_SET_PER_KEY = 16, 5
WORDS_PER_SHARD = 16

# A shard takes under 200 bytes in a hash table, so a filter never exceeds 100 MB. Beyond about 33
# million keys, the false positive rate increases.
MAX_SHARDS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the `keys` columns. Only non-empty shards are stored."""

    shards: DataFrame
    keys: Sequence[str]
    n_shards: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], n_keys: float) -> "BloomFilter":
        """Build a filter from the keys in `rows`, sized for about `n_keys` keys."""
        required_shards = math.ceil(n_keys * BITS_PER_KEY / (64 * WORDS_PER_SHARD))
        n_shards = min(max(required_shards, 1), MAX_SHARDS)
        shard, word, bitmask = _place(keys, n_shards)
        word_exprs = ", ".join(
            f"bit_or(if(word = {n}, bits, 0L))" for n in range(WORDS_PER_SHARD)
        )
        hashed_keys = rows.select(*named_columns(_shard=shard, word=word, bits=bitmask))
        shards = hashed_keys.groupBy("_shard").agg(
            *named_columns(_words=f"array({word_exprs})")
        )
        return cls(materialise(shards), keys, n_shards)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches, without a shuffle."""
        shard, word, bitmask = _place(self.keys, self.n_shards)
        probed = rows.select("*", *named_columns(_shard=shard, _bits=bitmask)).join(
            F.broadcast(self.shards), "_shard", "left"
        )
        may_match = F.expr(f"(_words[{word}] & _bits) <=> _bits")
        return (
            probed.where(may_match)[rows.columns],
            probed.where(~may_match)[rows.columns],
        )


def _place(keys: Sequence[str], n_shards: int) -> tuple[str, str, str]:
    """Build SQL for a key's shard index, word index and bitmask, all derived from one hash.

    Keys are hashed as strings, so that equal numbers of different types map to the same bits.
    """
    digest = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    positions = [
        f"int(shiftright({digest}, {6 * n}) & 63)" for n in range(BITS_SET_PER_KEY)
    ]
    high_bits = f"shiftrightunsigned({digest}, {6 * BITS_SET_PER_KEY})"
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in positions)
    return (
        f"{high_bits} DIV {WORDS_PER_SHARD} % {n_shards}",
        f"{high_bits} % {WORDS_PER_SHARD}",
        f"({bitmask})",
    )
