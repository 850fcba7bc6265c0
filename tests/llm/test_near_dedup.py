from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cinderwatch.llm import queries
from cinderwatch.llm.minhash import TensoredBanding, compute_shingle_sets
from cinderwatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cinderwatch.llm.set_groups import SetGrouper
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    prose,
    split_words,
)


def deduplicate_brute_force(rows, threshold_pct):
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_words(lower_ascii(text))
        shingle_sets.append(
            {
                " ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in groups[a]
        ):
            for member in (merged_group := groups[a] | groups[b]):
                groups[member] = merged_group
    for (doc_id, *_), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id, len(group)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.mark.parametrize("shared", [30, 50, 70])
def test_lsh_collision_rate_matches_theoretical_rate(shared):
    banding = TensoredBanding(halves=5)
    num_unique = (100 - shared) // 2
    texts = [
        numbered_words(f"{pair}-", start, start + shared + num_unique)
        for pair in range(1500)
        for start in (0, num_unique)
    ]
    keys = banding.half_keys(compute_shingle_sets(pa.array(texts), 1))
    collided = (keys[:, ::2] == keys[:, 1::2]).any(axis=2).all(axis=0)
    assert collided.mean() == pytest.approx(
        banding.collision_rate(shared / 100), abs=0.04
    )


def test_default_banding_has_negligible_false_negative_rate():
    for threshold in np.linspace(0.5, 1, 11):
        assert (
            TensoredBanding.for_similarity(threshold).collision_rate(threshold)
            >= 1 - 1e-5
        )


def test_sample_near_duplicates_match_brute_force(spark, medium_data):
    rows = collect_rows(queries.documents(spark, medium_data))
    assert_same_rows(
        queries.near_duplicates(spark, medium_data), deduplicate_brute_force(rows, 85)
    )


def test_groups_edge_cases_chains_and_sparse_clusters_with_small_blocks(
    spark, as_if_large
):
    rng = Random(1)
    original = prose(rng, 120)
    boilerplate = prose(rng, 70)
    docs_df = documents(
        spark,
        [
            *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)),
            *(f"{boilerplate} {prose(rng, rng.randint(4, 40))}" for _ in range(60)),
            *(numbered_words("chain", 5 * step, 5 * step + 60) for step in range(20)),
            *(numbered_words("at", 0, num_shingles + 4) for num_shingles in (80, 100)),
            *(
                numbered_words("below", 0, num_shingles + 4)
                for num_shingles in (79, 100)
            ),
            *["Hot  copy"] * 150,
            LONG_TEXT + " and more",
            *EDGE_CASE_ROWS,
        ],
    )
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(block_shingles=1500)
    )
    assert_same_rows(groups_df, deduplicate_brute_force(collect_rows(docs_df), 80))


def test_many_near_duplicates_and_shared_boilerplate_skip_all_pairs_comparison(
    spark, monkeypatch
):
    rng = Random(2)
    original = prose(rng, 150)
    boilerplate = prose(rng, 70)
    near_duplicates = [apply_random_edits(rng, original, 1) for _ in range(400)]
    boilerplate_texts = [f"{boilerplate} {prose(rng, 25)}" for _ in range(400)]
    docs_df = documents(
        spark,
        [
            *near_duplicates,
            *boilerplate_texts,
            *EDGE_CASE_ROWS,
            *[(7, "twice", None, None)] * 2,
        ],
    )
    monkeypatch.delattr(SetGrouper, "_meet_all")
    deduplicated_df = drop_near_duplicates(
        docs_df, SimilarityConfig(block_shingles=3000)
    )
    assert deduplicated_df.columns == docs_df.columns
    expected = [0, *range(400, 800), *range(900, 907), None, -(2**63), 7]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )
