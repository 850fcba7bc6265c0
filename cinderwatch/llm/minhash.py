"""Word shingling and MinHash LSH keys using tensored banding.

Standard banding computes separate minhashes for each hash table. Tensoring gives each text two small
collections of half keys and uses each (left, right) pair as one table's key, so 2m half keys cover m²
tables (Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor
Search", 2019). At a similarity of 0.85, 169 tables need 78 minhashes instead of 1,014.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cinderwatch.llm.batches import (
    make_batch_udf,
    chain_hash,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    struct_array,
)
from cinderwatch.llm.words import NON_WHITESPACE, split_words, word_hashes

SHINGLE_WORDS = 5

_DIGEST_BYTES = 16


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after lower-casing A-Z.

    A text with fewer than `shingle_size` words yields a single shingle, or none if it has no words.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts), NON_WHITESPACE)
    padded_hashes = np.append(
        word_hashes(vocabulary)[words.ids], np.zeros(shingle_size, np.uint64)
    )
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = chain_hash(
            shingles, padded_hashes[starts + offset] * (starts + offset < ends)
        )
    rows = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    )
    return [np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in rows]


def _to_list_array(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sizes).astype(np.int32), values.ravel()
    )


def shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Apply `compute_shingle_sets` to `text` and return the hashes as an array column."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        return _to_list_array(
            np.concatenate(shingle_sets).view(np.int64), [*map(len, shingle_sets)]
        )

    return make_batch_udf(lambda: hash_batch, "array<bigint>")(text)


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with two collections of `halves` half keys, each key combining `minhashes_per_half` minhashes."""

    halves: int
    minhashes_per_half: int = 3
    seed: int = 0

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-5, minhashes_per_half: int = 3
    ) -> TensoredBanding:
        """Return the smallest banding with a false negative rate of at most `miss_rate` at the given similarity."""
        mismatch_prob = 1 - similarity**minhashes_per_half
        return cls(
            math.ceil(math.log(miss_rate / 2, mismatch_prob)) if mismatch_prob else 1,
            minhashes_per_half,
        )

    def collision_rate(self, similarity: float) -> float:
        """Return the probability that two sets share a key, which requires both a left and a right half to match."""
        return (1 - (1 - similarity**self.minhashes_per_half) ** self.halves) ** 2

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return keys with shape (collection, set, half). Each is salted with its index to keep tables separate."""
        shape = (self.minhashes_per_half, 2 * self.halves)
        # Shingle hashes are already well mixed, so an odd multiplier is enough for an independent permutation.
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        ) | np.uint32(1)
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = lengths_to_offsets([*map(len, shingle_sets)])
        keys = np.arange(2 * self.halves, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in multipliers:
            keys = chain_hash(
                keys,
                np.stack(
                    [
                        reduce_rows(np.minimum, shingles * multiplier, offsets)
                        for multiplier in row
                    ]
                ),
            )
        return keys.reshape(2, self.halves, -1).swapaxes(1, 2)

    def signature(self, text: Column, shingle_size: int) -> Column:
        """Return a struct with `n_shingles`, a `digest` of the shingle set, and the `left` and `right` half keys."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(texts, shingle_size)
            left, right = self.half_keys(shingle_sets)
            return struct_array(
                n_shingles=np.array([*map(len, shingle_sets)]),
                digest=pa.array(
                    [
                        hashlib.sha256(row).digest()[:_DIGEST_BYTES]
                        for row in shingle_sets
                    ]
                ),
                left=_to_list_array(
                    left.astype(np.int64), [self.halves] * len(shingle_sets)
                ),
                # A right half only distinguishes texts that share a left half, so 32 bits are enough.
                right=_to_list_array(
                    right.astype(np.int32), [self.halves] * len(shingle_sets)
                ),
            )

        return_schema = (
            "n_shingles bigint, digest binary, left array<bigint>, right array<int>"
        )
        return make_batch_udf(lambda: compute_signatures, return_schema)(text)
