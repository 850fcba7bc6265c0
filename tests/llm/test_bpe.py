import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cinderwatch.llm import bpe, queries, tokenizing
from cinderwatch.llm.tokenizing import (
    SPLIT_PATTERN,
    resolve_tokenizer_path,
    with_chunk_cache,
)
from tests.awkward_tables import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

WHITE_SPACE = [
    character for character in map(chr, range(sys.maxunicode)) if character.isspace()
]
FRAGMENTS = [
    *WHITE_SPACE,
    *" " * 20,
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "é",
    "à",
    "7",
    "½",
    ".",
    "!?",
    "あ",
    "😀",
    "\x00",
]


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return bpe.Vocabulary.load(resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


@settings(deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), min_size=1
    )
)
def test_chunking_and_caching_preserve_token_ids(encoder, expected_ids, texts):
    cached_encoder = with_chunk_cache(encoder)
    for encode in (encoder, cached_encoder, cached_encoder):
        assert encode(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


def test_cache_eviction_preserves_token_ids(encoder, expected_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_CHUNKS", 2)
    cached_encoder = with_chunk_cache(encoder)
    for text in ("one two three four", "four three five", "five one"):
        assert cached_encoder(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_equal_pairs_merge_leftmost_first_at_every_tree_size(encoder, expected_ids):
    texts = [
        unit * count
        for unit in ("a", "ab", "=", "日")
        for count in (*range(1, 35), 1023, 1024)
    ]
    assert encoder(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


def test_exact_vocabulary_match_skips_merges():
    vocabulary = bpe.Vocabulary((*(bytes([value]) for value in range(256)), b"abc"))
    encoded = bpe.Encoder(vocabulary)(pa.array(["abc", "abcd"])).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [256],
        [*b"abcd"],
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary((b"a", b"b"))


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    expected = [
        (doc_id, expected_ids(text), (text or "").encode(), "theirs")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(decoded_df.select("doc_id", "ids", "decoded", "`a.b`"), expected)


def test_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    assert collect_rows(
        bpe.decode(create_df(spark, "ids binary", [(None,)]), vocabulary)
    ) == [(None, b"")]


def test_sample_digests_match_reference_encoder(spark, medium_data):
    reference_encoder = build_reference_encoder(
        bpe.Vocabulary.load(resolve_tokenizer_path(queries.RANK_FILE))
    )
    expected = [
        (
            doc_id,
            len(ids := reference_encoder(text)) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )
        for doc_id, text, *_ in collect_rows(queries.documents(spark, medium_data))
    ]
    assert_same_rows(queries.encoding_digests(spark, medium_data), expected)
