from collections import defaultdict
from random import Random

import pytest
import tokenizers
from pyspark.errors import PySparkException

from cinderwatch.llm import queries
from cinderwatch.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    compute_update_deltas,
)
from cinderwatch.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def compute_expected_counts(rows, version, encode):
    counts_by_key = defaultdict(list)
    for _, text, lang, source, *_ in rows:
        counts_by_key[source, lang, version].append(
            (1, len((text or "").encode()), len(encode(text)))
        )
    return [(*key, *map(sum, zip(*counts))) for key, counts in counts_by_key.items()]


def test_totals_reflect_inserts_deletes_and_updates(
    spark, tokenizer, library_ids, tmp_path
):
    rng = Random(1)
    rollup = TokenRollup(str(tmp_path))
    initial_rows = [(n, prose(rng, 30), "en", rng.choice("ab")) for n in range(10)] + [
        (10, "soon gone", "fr", "closed")
    ]
    updated_rows = [
        (n, text + " more", "de", source) for n, text, _, source in initial_rows[:3]
    ]

    def get_counts(rows):
        return count_tokens(documents(spark, rows), tokenizer)

    assert rollup.commit(0, inserted(get_counts(initial_rows)))
    assert rollup.commit(
        7,
        inserted(get_counts(EDGE_CASE_ROWS)),
        deleted(get_counts(initial_rows[8:])),
        compute_update_deltas(get_counts(initial_rows[:3]), get_counts(updated_rows)),
    )
    assert_same_rows(
        rollup.totals(spark),
        compute_expected_counts(
            updated_rows + initial_rows[3:8] + EDGE_CASE_ROWS,
            tokenizer.version,
            library_ids,
        ),
    )


def test_commits_are_idempotent_and_rejected_batches_have_no_effect(
    spark, tokenizer, tmp_path
):
    rollup = TokenRollup(str(tmp_path))
    counts_df = count_tokens(documents(spark, ["one two"]), tokenizer)
    assert rollup.totals(spark).isEmpty()
    assert [
        rollup.commit(batch_id, inserted(counts_df)) for batch_id in (1, 1, 3, 1)
    ] == [True, False, True, False]
    with pytest.raises(ValueError, match="too late"):
        rollup.commit(2, inserted(counts_df))
    with pytest.raises(PySparkException, match="More was deleted"):
        rollup.commit(4, *[deleted(counts_df)] * 3)
    assert collect_rows(TokenRollup(str(tmp_path)).totals(spark)) == [
        ("a", "en", tokenizer.version, 2, 14, 4)
    ]


def test_totals_are_grouped_by_tokenizer_version(
    spark, tokenizer, library_ids, tmp_path
):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [(1, "It's  a Fire-alarm,\n isn't it?", "en", "a")]
    other_tokenizer = Tokenizer.load(path)
    rollup = TokenRollup(str(tmp_path))
    rollup.commit(
        0,
        *(
            inserted(count_tokens(documents(spark, rows), tok))
            for tok in (tokenizer, other_tokenizer)
        )
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    other_expected = compute_expected_counts(
        rows,
        other_tokenizer.version,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )
    assert_same_rows(
        rollup.totals(spark),
        compute_expected_counts(rows, tokenizer.version, library_ids) + other_expected,
    )


def test_empty_batch_commits_without_changing_totals(spark, tokenizer, tmp_path):
    rollup = TokenRollup(str(tmp_path))
    assert rollup.commit(0, inserted(count_tokens(documents(spark, []), tokenizer)))
    assert rollup.batches(spark) == [0] and rollup.totals(spark).isEmpty()


def test_sample_totals_match_reference_tokenizer(
    spark, small_data, tokenizer, library_ids
):
    expected = compute_expected_counts(
        collect_rows(queries.documents(spark, small_data)),
        tokenizer.version,
        library_ids,
    )
    assert_same_rows(queries.token_totals(spark, small_data), expected)
