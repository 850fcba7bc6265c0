"""Corpus-scale tokenization with byte-level tokenizers.

Token ids are packed into binary values as little-endian uint32. Decode with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from cinderwatch.llm.batches import (
    BatchFunction,
    make_batch_udf,
    binary_array,
    chain_hash,
    get_bytes_and_offsets,
    concat_row_parts,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level BPE applies before merging. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of cache slots, and bytes per slot for a chunk and its token ids (40 MB in total).
_CACHED_CHUNKS = 500_000
_CHUNK_WIDTH, _IDS_WIDTH = 32, 48

_CHUNKS_PER_INPUT = 64

# Tokenizing a batch takes about thirty times its size in memory.
_TOKENIZED_BYTES = 512 << 10

_SPACE, _PUNCTUATION, _ALPHANUMERIC = (
    np.array([chr(code) in characters for code in range(256)])
    for characters in (
        string.whitespace,
        string.punctuation,
        string.ascii_letters + string.digits,
    )
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and byte positions that start a `SPLIT_PATTERN` match regardless of wider context.

    A match always starts at whitespace after non-whitespace, and at punctuation after a letter or digit.
    """
    indices = np.flatnonzero((_SPACE | _PUNCTUATION)[data[3:]]) + 3
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    lead = data[indices - 3]
    may_follow_space = (
        (data[indices - 1] <= 0x20)
        | (data[indices - 2] == 0xC2)
        | ((lead >= 0xE1) & (lead <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[indices] = np.where(
        _SPACE[data[indices]], ~may_follow_space, _ALPHANUMERIC[data[indices - 1]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _pad_rows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack binary values into `width`-byte rows ending in a length byte. Also return a mask of the values that fit."""
    data, offsets = get_bytes_and_offsets(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows, lengths < width


def _unpad_rows(rows: np.ndarray) -> pa.Array:
    return binary_array(
        rows[np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]],
        lengths_to_offsets(rows[:, -1]),
    )


def with_chunk_cache(encode: BatchFunction) -> BatchFunction:
    """Add a fixed-size cache to an encoder that splits by `SPLIT_PATTERN`, without changing its output.

    Texts are split into roughly word-sized chunks, and only cache misses are passed to `encode`.
    The cache is direct-mapped by chunk hash: a collision evicts the old entry, and a hit requires an exact match.
    """
    cache = np.zeros((_CACHED_CHUNKS, _CHUNK_WIDTH + _IDS_WIDTH), np.uint8)

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = binary_array(data, boundaries).dictionary_encode()
        keys, key_fits = _pad_rows(chunks.dictionary, _CHUNK_WIDTH)
        slots = (
            reduce(chain_hash, keys.view(np.uint64).T, np.uint64(0)) % len(cache)
        ).astype(np.intp)
        entries = cache.take(slots, axis=0)
        is_miss = (entries[:, :_CHUNK_WIDTH] != keys).any(axis=1)

        encoded = encode(chunks.dictionary.filter(is_miss))
        values, value_fits = _pad_rows(encoded, _IDS_WIDTH)
        cacheable = key_fits[is_miss] & value_fits
        cache[slots[is_miss][cacheable]] = np.hstack([keys[is_miss], values])[cacheable]

        ids = pa.concat_arrays([encoded, _unpad_rows(entries[~is_miss, _CHUNK_WIDTH:])])
        positions = (
            np.where(is_miss, is_miss.cumsum(), len(encoded) + (~is_miss).cumsum()) - 1
        )
        return concat_row_parts(
            ids.take(positions[chunks.indices.to_numpy()]),
            np.searchsorted(boundaries, offsets),
        )

    return encode_texts


def _with_joined_chunks(
    encode: BatchFunction, token_lengths: np.ndarray
) -> BatchFunction:
    """Concatenate chunks to amortize the per-input overhead of `encode`, which costs as much as encoding a word.

    Chunks are only joined at guaranteed match boundaries. Token byte lengths map the ids back to their chunks.
    """

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(chunks)
        is_split = ~np.isin(offsets, _find_chunk_boundaries(data, offsets[:1]))
        is_split[::_CHUNKS_PER_INPUT] = is_split[-1] = True
        ids = get_bytes_and_offsets(encode(binary_array(data, offsets[is_split])))[
            0
        ].view(ID_TYPE)
        starts = lengths_to_offsets(token_lengths[ids])
        # Invalid UTF-8 expands into replacement characters and shifts the offsets, so fall back to unjoined chunks.
        return (
            binary_array(ids, np.searchsorted(starts, offsets))
            if starts[-1] == len(data)
            else encode(chunks)
        )

    return encode_chunks


def _token_byte_lengths(settings: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer is not plain byte-level BPE on `SPLIT_PATTERN`."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings.get("normalizer")
        and all(token["special"] for token in settings.get("added_tokens", []))
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
    )
    if not is_plain_bpe:
        return None
    return np.bincount([*model["vocab"].values()], [*map(len, model["vocab"])]).astype(
        np.int32
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode string or binary values to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


@dataclass(frozen=True)
class Tokenizer:
    """Wraps a Hugging Face `tokenizers` definition file. `version` changes whenever the file does."""

    definition: str
    version: str

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        """Read the file on the driver. Its contents are serialized with the tasks, so executors need no copy."""
        content = Path(path).read_bytes()
        return cls(
            content.decode(),
            f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}",
        )

    def ids(self, text: Column) -> Column:
        """Return the token ids of the full text. Null text yields no ids.

        Special tokens are not added, and any that appear in the input are encoded as ordinary text.
        """
        if (token_lengths := _token_byte_lengths(json.loads(self.definition))) is None:
            return make_batch_udf(self._encoder, "binary")(text)
        return make_batch_udf(
            lambda: self._chunk_encoder(token_lengths), "binary", _TOKENIZED_BYTES
        )(text)

    def _chunk_encoder(self, token_lengths: np.ndarray) -> BatchFunction:
        return with_chunk_cache(_with_joined_chunks(self._encoder(), token_lengths))

    def _encoder(self) -> BatchFunction:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: pa.Array) -> pa.Array:
            rows = [
                row.ids
                for row in tokenizer.encode_batch_fast(
                    as_strings(texts), add_special_tokens=False
                )
            ]
            return binary_array(
                np.fromiter(chain.from_iterable(rows), ID_TYPE),
                lengths_to_offsets([*map(len, rows)]),
            )

        return encode
