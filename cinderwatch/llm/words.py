"""Word splitting and subword hashing for batches of texts. Each distinct word is processed once."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cinderwatch.llm.batches import (
    binary_array,
    chain_hash,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
)

# Lookup tables of the bytes that count as part of a word. All non-ASCII bytes are included.
LETTERS = np.array(
    [code > 127 or chr(code) in string.ascii_letters for code in range(256)]
)
LETTERS_AND_DIGITS = LETTERS | np.array(
    [chr(code) in string.digits for code in range(256)]
)
NON_WHITESPACE = np.array([chr(code) not in string.whitespace for code in range(256)])


@dataclass(frozen=True)
class Bags:
    """A ragged array of ids, such as the words of each text or the subwords of each word."""

    ids: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> Bags:
        return self.spans(rows, 0, self.offsets[rows + 1] - self.offsets[rows])

    def spans(
        self, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> Bags:
        return Bags(
            self.ids[concat_ranges(self.offsets[rows] + starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def expand(self, lookup: Bags) -> Bags:
        """Replace each id with the corresponding row of `lookup`."""
        expanded = lookup.take(self.ids)
        return Bags(expanded.ids, expanded.offsets[self.offsets])

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the vectors in `table` for each row's ids. Both `table` and the result have one vector per column."""
        return np.stack(
            [
                reduce_rows(np.add, dimension.take(self.ids), self.offsets)
                for dimension in table
            ]
        )

    def add_to(self, table: np.ndarray, updates: np.ndarray) -> None:
        """Scatter-add each row's column of `updates` into `table` at that row's ids (the transpose of `sums`)."""
        sizes = self.sizes
        for dimension, update in zip(table, updates.astype(table.dtype)):
            np.add.at(dimension, self.ids, np.repeat(update, sizes))


def split_words(texts: pa.Array, is_word_byte: np.ndarray) -> tuple[Bags, list[bytes]]:
    """Split texts into words. Return each text's word ids in order, and the vocabulary they index."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = is_word_byte[data]
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    words = binary_array(
        data[in_word], np.flatnonzero(np.append(is_start[in_word], True))
    ).dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Bags(words.indices.to_numpy().astype(np.intp), text_offsets), vocabulary


def lower_case(words: Sequence[bytes]) -> list[str]:
    return [word.decode(errors="replace").lower() for word in words]


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_subwords(words: Sequence[str], max_n: int, n_buckets: int) -> Bags:
    """Return the hash buckets of all character n-grams of length 1 to `max_n` in each `<word>`."""
    joined = "".join([f"<{word}>" for word in words])
    code_points = np.frombuffer((joined + " " * max_n).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    offsets = lengths_to_offsets(lengths)
    ngram_counts = np.minimum(
        np.repeat(offsets[1:], lengths) - np.arange(len(joined)), max_n
    )

    state = np.zeros(len(joined), np.uint64)
    ids = np.empty((len(joined), max_n), np.int32)
    for shift in range(max_n):
        state = chain_hash(state, code_points[shift : shift + len(joined)])
        ids[:, shift] = (state >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return Bags(
        ids[np.arange(max_n) < ngram_counts[:, None]].astype(np.intp),
        lengths_to_offsets(ngram_counts)[offsets],
    )
