import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from cinderwatch.llm import tokenizing
from cinderwatch.llm.tokenizing import ID_TYPE, Tokenizer, with_chunk_cache
from tests.awkward_tables import create_df
from tests.llm.test_bpe import FRAGMENTS


def tokenize_texts(spark, tokenizer, texts, data_type="string"):
    tokenized_df = create_df(
        spark, f"text {data_type}", [(text,) for text in texts]
    ).select("text", tokenizer.ids(F.col("text")))
    return {
        text: np.frombuffer(ids, ID_TYPE).tolist()
        for text, ids in tokenized_df.collect()
    }


def test_token_ids_match_unchunked_encoding(spark, tokenizer, library_ids):
    rng = Random(1)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=rng.randrange(80)))
        for _ in range(3000)
    ]
    texts += [None, "", "x" * 50_000]
    assert tokenize_texts(spark, tokenizer, texts) == {
        text: library_ids(text) for text in texts
    }


def test_invalid_utf8_is_tokenized_as_replacement_characters(
    spark, tokenizer, library_ids
):
    # Synthetic inputs that mix malformed and valid UTF-8.
    texts = [
        b"one \xff two",
        b"three four",
        b"cut \xf0\x9f\x98 off",
        b"five \xc3",
        b"\xa9 six",
    ]
    expected = {text: library_ids(text.decode(errors="replace")) for text in texts}
    assert tokenize_texts(spark, tokenizer, texts, "binary") == expected


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
        lambda config: config.update(
            normalizer={"type": "Strip", "strip_left": True, "strip_right": True}
        ),
    ],
)
def test_skips_chunking_for_incompatible_tokenizers(spark, tokenizer, change):
    change(config := json.loads(tokenizer.definition))
    other_tokenizer = Tokenizer(json.dumps(config), "other")
    texts = ["Smoke, then fire.\nAll clear. ", " One more"]
    reference_tokenizer = tokenizers.Tokenizer.from_str(other_tokenizer.definition)
    expected = {
        text: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    }
    assert tokenize_texts(spark, other_tokenizer, texts) == expected


@pytest.mark.parametrize("slots", [1, 7, 100_000])
def test_cache_collisions_do_not_affect_results(monkeypatch, slots):
    def repeat_bytes(chunks):
        return pa.array(
            [
                np.frombuffer(chunk, np.uint8).repeat(2).tobytes()
                for chunk in chunks.tolist()
            ],
            pa.binary(),
        )

    monkeypatch.setattr(tokenizing, "_CACHED_CHUNKS", slots)
    cached_encoder = with_chunk_cache(repeat_bytes)
    rng = Random(1)
    texts = [
        b"a" * length + suffix
        for length in range(40)
        for suffix in (b"", b"\x00", b"b")
    ]
    for size in (0, 1, *[60] * 10):
        batch = pa.array(rng.choices(texts, k=size), pa.binary())
        assert cached_encoder(batch) == repeat_bytes(batch)


def test_cached_chunks_are_not_reencoded():
    cache_misses = []
    cached_encoder = with_chunk_cache(
        lambda chunks: cache_misses.extend(chunks.tolist()) or chunks
    )
    for text in ("fire and smoke and smoke", "fire and heat"):
        cached_encoder(pa.array([text]))
    assert cache_misses == [b"fire", b" and", b" smoke", b" heat"]
