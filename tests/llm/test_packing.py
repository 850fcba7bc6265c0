import bisect
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from cinderwatch.llm import queries
from cinderwatch.llm.packing import assemble_sequences, split_into_pieces, pack
from tests.awkward_tables import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else capacity
            )
            - length,
        )
    return len(free_space)


def get_validated_sequence_lengths(packed_df, capacity):
    """Return the piece lengths per sequence, asserting that pieces are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    assert [*sequences] == [*range(len(sequences))]
    return sorted(sequences.values())


def expected_pieces(rows, library_ids, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def create_lengths_df(spark, lengths):
    return create_df(
        spark,
        "length bigint, id int, size int, offset int",
        [(length, 1, None, 1) for length in lengths],
    )


def test_packs_with_best_fit_decreasing(spark):
    packed_df = pack(create_lengths_df(spark, [60, 70, 80, 100, 15, 19, 38]), 100)
    assert get_validated_sequence_lengths(packed_df, 100) == [
        [60, 38],
        [70, 15],
        [80, 19],
        [100],
    ]


def test_skewed_lengths_pack_within_one_percent_of_sequential_best_fit(spark):
    rng = Random(1)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(6000)] + [
        1
    ] * 3000
    sequences = get_validated_sequence_lengths(
        pack(create_lengths_df(spark, lengths)), 2048
    )
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert len(sequences) <= 1.01 * sequential_best_fit(lengths, 2048)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, library_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        *((size, " a" * size, "en", "a") for size in (62, 63, 64, 127)),
    ]
    packed_df = pack(split_into_pieces(documents(spark, rows), tokenizer, 64), 64)
    get_validated_sequence_lengths(packed_df, 64)
    ids_by_sequence = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    unpacked_pieces = [
        (
            *metadata,
            length,
            ids_by_sequence[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for *metadata, length, _, sequence_id, offset in collect_rows(packed_df)
    ]
    assert_same_rows(unpacked_pieces, expected_pieces(rows, library_ids, 64))


def test_empty_pieces_are_retained_with_null_sequence_and_offset(spark):
    packed_df = pack(create_lengths_df(spark, [5, None, 0, 0]), 100).select(
        "length", "sequence_id", "offset"
    )
    assert_same_rows(
        packed_df, [(5, 0, 0), (None, None, None), (0, None, None), (0, None, None)]
    )


@pytest.mark.parametrize("length", [-1, 101])
def test_out_of_range_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="0 to 100"):
        pack(create_lengths_df(spark, [5, length]), 100)


def test_sample_packing_plan_matches_reference(spark, small_data, library_ids):
    plan_df = queries.packed_pieces(spark, small_data)
    pieces = [
        *expected_pieces(
            collect_rows(queries.documents(spark, small_data)), library_ids, 2048
        )
    ]
    assert_same_rows(
        plan_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces],
    )
    assert (
        len(get_validated_sequence_lengths(plan_df, 2048))
        <= sequential_best_fit([piece[3] for piece in pieces], 2048) + 1
    )
