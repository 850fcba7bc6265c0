"""Byte-level BPE encoding and decoding, using a segment tree to find the next merge.

Each leaf of a piece's tree holds the rank of the pair that starts at its byte, and the root holds the
leftmost minimum rank. A merge unlinks one token and updates three leaves, so a piece of n bytes takes
O(n log n) steps. Merges are vectorised across pieces of similar length, with one tree per array row.

Encoding and decoding each take a single pass with no shuffle.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.llm.batches import (
    BatchFunction,
    make_batch_udf,
    binary_array,
    get_bytes_and_offsets,
    concat_row_parts,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from cinderwatch.llm.columns import named_struct, with_struct_fields
from cinderwatch.llm.tokenizing import (
    ID_TYPE,
    SPLIT_PATTERN,
    as_strings,
    with_chunk_cache,
)

# Sentinel for a missing token; sorts after every valid pair rank.
_NO_RANK = 2**30
_LEAVES_PER_BATCH = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. A token's index in `tokens` is both its id and its merge rank."""

    tokens: tuple[bytes, ...]

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with one base64 token and its rank per line. Unused ranks decode to empty bytes."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            tuple(tokens.get(rank, b"") for rank in range(max(tokens, default=-1) + 1))
        )


class _MinSegmentTrees:
    """One segment tree per row of `ranks`, whose width is a power of two. Node i has children 2i and 2i + 1."""

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        self._heights = np.arange(self._width.bit_length())
        # Nodes store rank * width + position, so ties on rank resolve to the leftmost position.
        levels = [ranks * self._width + np.arange(self._width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self._nodes = np.hstack([levels[0], *levels])

    def least(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's minimum rank and its leftmost position."""
        return np.divmod(self._nodes[rows, 1], self._width)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as a running minimum over the leaf and path siblings."""
        rows = rows[:, None]
        path = (self._width + positions)[:, None] >> self._heights
        leaf_and_siblings = np.column_stack(
            [ranks * self._width + positions, self._nodes[rows, path[:, :-1] ^ 1]]
        )
        self._nodes[rows, path] = np.minimum.accumulate(leaf_and_siblings, axis=1)


class Encoder:
    """Encodes a batch of texts as token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._ids = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self._byte_ids = np.array([self._ids[bytes([value])] for value in range(256)])
        pairs = [
            (self._ids[token[:split_at]] << 31 | self._ids[token[split_at:]], rank)
            for token, rank in self._ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in self._ids and token[split_at:] in self._ids
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (_NO_RANK << 31 | _NO_RANK, _NO_RANK)]
        ).T.copy()

    def __call__(self, texts: pa.Array) -> pa.Array:
        matches = [*map(self._split, as_strings(texts))]
        pieces = [*map(str.encode, chain.from_iterable(matches))]
        return concat_row_parts(
            self._encode_pieces(pieces), lengths_to_offsets([*map(len, matches)])
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pa.array(pieces, pa.large_binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Store each token id at the offset of its first byte. Pieces already in the vocabulary need no merging.
        tokens = np.full(len(data), _NO_RANK)
        tokens[starts] = [self._ids.get(piece, _NO_RANK) for piece in pieces]
        needs_merge = tokens[starts] == _NO_RANK
        widths = 2 ** np.frexp(lengths)[1]
        for width in np.unique(widths[needs_merge]):
            bucket = np.flatnonzero(needs_merge & (widths == width))
            for batch in np.array_split(
                bucket,
                min(len(bucket) * int(width) // _LEAVES_PER_BATCH + 1, len(bucket)),
            ):
                positions = concat_ranges(starts[batch], lengths[batch])
                mask = np.arange(width) < lengths[batch, None]
                padded_tokens = np.full(mask.shape, _NO_RANK)
                padded_tokens[mask] = self._byte_ids[data[positions]]
                self._merge(padded_tokens)
                tokens[positions] = padded_tokens[mask]
        return binary_array(
            tokens[tokens != _NO_RANK].astype(ID_TYPE),
            lengths_to_offsets(tokens != _NO_RANK)[offsets],
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 31 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge(self, tokens: np.ndarray) -> None:
        """Apply BPE merges to each row in place. The last column is padding and acts as the sentinel at both ends."""
        rows, positions = np.arange(len(tokens)), np.arange(
            tokens.shape[1], dtype=np.int32
        )
        prev_links, next_links = (
            np.tile(np.roll(positions, shift), (len(rows), 1)) for shift in (1, -1)
        )
        trees = _MinSegmentTrees(self._rank(tokens, np.roll(tokens, -1, axis=1)))
        while len(rows := rows[trees.least(rows)[0] != _NO_RANK]):
            merged_ids, left = trees.least(rows)
            right = next_links[rows, left]
            prev_pos = prev_links[rows, left]
            next_pos = next_links[rows, right]
            tokens[rows, left], tokens[rows, right] = merged_ids, _NO_RANK
            next_links[rows, left], prev_links[rows, next_pos] = next_pos, left
            trees.update(rows, right, np.int64(_NO_RANK))
            trees.update(rows, left, self._rank(merged_ids, tokens[rows, next_pos]))
            trees.update(rows, prev_pos, self._rank(tokens[rows, prev_pos], merged_ids))


def _build_decoder(vocabulary: Vocabulary) -> BatchFunction:
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def decode_ids(encoded: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(encoded)
        return concat_row_parts(
            tokens.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        )

    return decode_ids


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, packed as little-endian unsigned 32-bit integers.

    Each match of `SPLIT_PATTERN` is merged separately, and ties on rank go to the leftmost pair.
    There are no special tokens. Null and empty texts produce no ids, and rows are encoded independently.
    """
    encode_udf = make_batch_udf(lambda: with_chunk_cache(Encoder(vocabulary)), "binary")
    return with_struct_fields(docs, named_struct(ids=encode_udf(F.col("text"))))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the bytes for `ids`, empty for null. Out-of-vocabulary ids raise an error.

    The result is binary because a slice of a text's ids may end inside a multi-byte character.
    """
    decode_udf = make_batch_udf(lambda: _build_decoder(vocabulary), "binary")
    return with_struct_fields(encoded, named_struct(decoded=decode_udf(F.col("ids"))))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode` then `decode`, using one Python worker per task instead of two."""

    def build_batch_function() -> BatchFunction:
        encode_texts = with_chunk_cache(Encoder(vocabulary))
        decode_ids = _build_decoder(vocabulary)
        return lambda texts: struct_array(
            ids=(ids := encode_texts(texts)), decoded=decode_ids(ids)
        )

    return with_struct_fields(
        docs,
        make_batch_udf(build_batch_function, "ids binary, decoded binary")(
            F.col("text")
        ),
    )
