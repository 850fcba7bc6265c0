"""Exact set membership using a Bloom filter cascade, built and probed with column expressions only.

The first filter holds the member keys. The second holds the first's false positives from the universe
of keys that can be queried, the third the members that match the second, and so on until no false
positives remain (Larisch et al., "CRLite", 2017). The first filter to reject a key determines the
result. The cascade takes a few bytes per member and grows only logarithmically with the universe size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.llm.columns import nested_literal
from cinderwatch.operators.rows import union_by_name
from cinderwatch.workspace import ScratchSpace

# Size limit for a cascade, which is shipped with every task. Enough for about ten million member keys.
MAX_CASCADE_BYTES = 32 << 20

_WORD_BITS = 64
_DEEP_ERROR_RATE = 1 / 16


def _bit_index(key: Column, level: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), probe, key), F.lit(n_words * _WORD_BITS))


def _probe_indices(n_probes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(n_probes))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose hashes are seeded by `level`, so false positives are independent across a cascade."""

    level: int
    probes: int
    words: list[int]

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, error_rate: float, level: int, max_bytes: int
    ) -> BloomFilter:
        """Build a filter for `n_keys` values of `key`. Only the bit array is collected, after a size check."""
        n_probes = math.ceil(-math.log2(error_rate))
        n_words = math.ceil(n_keys * n_probes / math.log(2) / _WORD_BITS)
        if n_words * _WORD_BITS // 8 > max_bytes:
            raise ValueError(
                f"{n_keys} keys need a larger cascade than allowed; split the list or raise max_bytes."
            )
        key_probes = keys.select(
            "key", F.explode(_probe_indices(n_probes)).alias("probe")
        )
        bit = _bit_index(F.col("key"), level, F.col("probe"), n_words)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit % _WORD_BITS).cast("int")
        )
        words_by_index = dict(
            key_probes.groupBy(F.floor(bit / _WORD_BITS)).agg(F.bit_or(mask)).collect()
        )
        return cls(
            level, n_probes, [words_by_index.get(index, 0) for index in range(n_words)]
        )

    def may_contain(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.level, probe, len(self.words))
            word = F.get(
                nested_literal(self.words, "array<bigint>"),
                (bit / _WORD_BITS).cast("int"),
            )
            return F.bit_get(word, (bit % _WORD_BITS).cast("int")) == 1

        return F.forall(_probe_indices(self.probes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters in which even levels hold members and odd levels hold non-members."""

    filters: tuple[BloomFilter, ...] = ()

    @property
    def size_in_bytes(self) -> int:
        return (
            sum(len(bloom_filter.words) for bloom_filter in self.filters)
            * _WORD_BITS
            // 8
        )

    def contains(self, key: Column) -> Column:
        """Check whether `key` is a member. The result is exact only for members and keys in the universe."""
        is_member = F.lit(len(self.filters) % 2 == 1)
        for bloom_filter in reversed(self.filters):
            is_member = F.when(
                ~bloom_filter.may_contain(key), bloom_filter.level % 2 == 1
            ).otherwise(is_member)
        return is_member

    def _extended(
        self, keys: DataFrame, n_keys: int, error_rate: float, max_bytes: int
    ) -> BloomCascade:
        next_filter = BloomFilter.build(
            keys, n_keys, error_rate, len(self.filters), max_bytes - self.size_in_bytes
        )
        return BloomCascade((*self.filters, next_filter))


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade that distinguishes `members` from the rest of `universe` by the non-null column `key`.

    `universe_size` is an estimate used only to size the first filter. The universe is scanned once, and
    only keys that match that filter are shuffled, deduplicated within each task.
    """
    if not (n_keys := members.count()):
        return BloomCascade()
    cascade = BloomCascade()._extended(
        members, n_keys, n_keys / max(universe_size, 2 * n_keys), max_bytes
    )
    candidates = universe.where(cascade.filters[0].may_contain(F.col("key")))
    tagged = union_by_name(
        *(
            df.select("key", F.lit(df is members).alias("listed"))
            for df in (members, candidates)
        )
    )
    with ScratchSpace(members.sparkSession) as scratch:
        pending = scratch.save(
            tagged.groupBy("key").agg(F.bool_or("listed").alias("listed"))
        )
        while n_keys := (
            false_positives := pending.where(
                F.col("listed") == (len(cascade.filters) % 2 == 0)
            )
        ).count():
            cascade = cascade._extended(
                false_positives, n_keys, _DEEP_ERROR_RATE, max_bytes
            )
            pending = scratch.save(
                pending.where(cascade.filters[-1].may_contain(F.col("key")))
            )
    return cascade
