"""Best-fit packing of documents into training sequences, in bulk-synchronous iterations.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Each iteration processes all pending pieces and gaps (free space in a sequence) at once:

1. Pieces and gaps are range-partitioned and sorted together by descending size. Rows of equal size
   can span many partitions.
2. A prefix sum counts the free gaps, starting each partition from the total of the preceding ones.
   As in bracket matching, a gap increments the count and a piece decrements it, giving each row a rank.
3. Each piece is matched to the preceding gap of the same rank. This is the smallest gap that fits it
   and is not taken by a larger piece, so two pieces are never assigned the same slot.
4. Gaps shrink by the size of their assigned pieces, and unmatched pieces carry over to the next iteration.

An iteration opens only as many sequences as the pending pieces provably need. The number of iterations,
typically five to ten, depends on the size distribution rather than the number of pieces.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.llm.columns import let, named_struct
from cinderwatch.llm.tokenizing import ID_TYPE, Tokenizer
from cinderwatch.operators.rows import union_by_name
from cinderwatch.workspace import ScratchSpace, save

SEQUENCE_TOKENS = 2048

# Values of the state's `role` column. At equal size, a gap sorts before the pieces that fit it exactly.
_GAP, _WAITING, _PLACED = range(3)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and return `doc_id`, `piece`, `start`, `length` and `ids`.

    A document that fits in a sequence yields one piece. A longer one is split into pieces of `capacity`
    tokens, of which only the first may be shorter. A null or empty text yields the single token `end_id`.
    Each row is split independently, even with a null or duplicate `doc_id`; other columns are ignored.
    """

    def split_ids(ids: Column) -> Column:
        last_index = (F.octet_length(ids) / ID_TYPE.itemsize).cast("long") - 1

        def build_piece(piece_index: Column) -> Column:
            end = last_index % capacity + 1 + piece_index.cast("long") * capacity
            start = F.greatest(end - capacity, F.lit(0))
            piece_ids = F.substring(
                ids, start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
            )
            return named_struct(
                piece=piece_index, start=start, length=end - start, ids=piece_ids
            )

        return F.transform(
            F.sequence(F.lit(0), F.floor(last_index / capacity).cast("int")),
            build_piece,
        )

    ids = F.concat(
        tokenizer.ids(F.col("text")), F.lit(np.array(end_id, ID_TYPE).tobytes())
    )
    return docs.select("doc_id", F.inline(let(ids, split_ids)))


def _has_role(role: int) -> Column:
    return F.col("role") == role


def _range_sort(state: DataFrame) -> DataFrame:
    """Range-partition and sort the state, adding an increasing `position`. `id` is a piece id or a gap's sequence id."""
    sort_keys = [_has_role(_PLACED), F.desc("size"), "role", "id"]
    return (
        state.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )


def _collect_runs(state: DataFrame) -> pd.DataFrame:
    """Collect the runs of equal-size pieces or gaps in sort order: at most two per size plus one per partition."""
    runs = state.where(~_has_role(_PLACED)).groupBy("range", "size", "role")
    run_counts = runs.agg(F.count("*").alias("count"), F.min("position").alias("first"))
    return run_counts.toArrow().to_pandas().sort_values("first")


def _min_sequences_needed(runs: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on new sequences: pieces at or above each size must fit by both volume and count."""
    sizes = np.arange(capacity + 1)
    counts = np.zeros((2, capacity + 1), np.int64)
    np.add.at(counts, (runs["role"], runs["size"]), runs["count"])
    cum_counts, cum_volumes = (
        np.cumsum(hist[:, ::-1], axis=1)[:, ::-1] for hist in (counts, counts * sizes)
    )
    volume_bounds = -((cum_volumes[_GAP] - cum_volumes[_WAITING]) // capacity)
    count_bounds = [
        -(
            (cum_counts[_GAP, size::size].sum() - cum_counts[_WAITING, size])
            // (capacity // size)
        )
        for size in np.flatnonzero(counts[_WAITING])
    ]
    return int(max(0, volume_bounds.max(), *count_bounds))


def _rank_pieces_and_gaps(
    state: DataFrame, runs: pd.DataFrame, new_ids: range, capacity: int
) -> DataFrame:
    """Assign a `rank` to each piece and gap. A gap gets one rank per copy of the largest piece it can hold."""
    spark = state.sparkSession
    is_gap = runs["role"] == _GAP
    min_size, max_size = map(int, runs["size"][~is_gap].agg(["min", "max"]))
    step = np.where(is_gap, np.maximum(runs["size"] // max_size, 1), -1)
    slot_delta = step * runs["count"]
    runs = runs.assign(
        step=step,
        free=len(new_ids) * (capacity // max_size) + slot_delta.cumsum() - slot_delta,
    )

    # The run count is bounded by the capacity and the partition count. Drop gaps too small for any piece.
    run_offsets = spark.createDataFrame(
        pa.Table.from_pandas(runs[runs["size"] >= min_size], preserve_index=False)
    )
    prefix_sums = state.join(
        F.broadcast(run_offsets), ["range", "size", "role"]
    ).withColumn(
        "free", F.col("free") + (F.col("position") - F.col("first")) * F.col("step")
    )
    defaults = {
        "role": _GAP,
        "size": capacity,
        "position": -1,
        "step": capacity // max_size,
    }
    new_gaps = spark.range(new_ids.start, new_ids.stop).withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
    )
    new_gaps = new_gaps.withColumn(
        "free", (F.col("id") - new_ids.start) * F.col("step")
    )
    slots = F.when(_has_role(_GAP), F.sequence(F.lit(1), "step")).otherwise(
        F.array(F.lit(0))
    )
    return (
        union_by_name(prefix_sums, new_gaps)
        .withColumn("slot", F.explode(slots))
        .select(
            "id",
            "role",
            "size",
            "position",
            "slot",
            (F.col("free") + F.col("slot")).alias("rank"),
        )
    )


def _match_pieces_to_gaps(ranked: DataFrame) -> DataFrame:
    """Assign a `sequence_id` to each gap and each matched piece. A rank has at most two rows per size."""
    gap_id = F.when(_has_role(_GAP), F.col("id"))
    sequence_id = F.coalesce(
        gap_id, F.lag(gap_id).over(Window.partitionBy("rank").orderBy("position"))
    )
    return ranked.withColumn("sequence_id", sequence_id).where(F.col("slot") <= 1)


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces and shrink their gaps. Each unmatched piece gets its own window partition."""
    running_window = Window.partitionBy("group").orderBy("position")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    free_space = F.sum(F.when(_has_role(_GAP), F.col("size")).otherwise(-F.col("size")))
    is_placed = _has_role(_WAITING) & F.col("sequence_id").isNotNull()
    return matched.withColumn(
        "group", F.coalesce("sequence_id", -1 - F.col("id"))
    ).select(
        "id",
        F.when(is_placed, _PLACED).otherwise(F.col("role")).alias("role"),
        F.when(_has_role(_GAP), free_space.over(full_window))
        .otherwise(F.col("size"))
        .alias("size"),
        F.when(is_placed, F.col("sequence_id")).alias("sequence_id"),
        F.when(
            is_placed, capacity - free_space.over(running_window) - F.col("size")
        ).alias("offset"),
    )


def _compute_placements(pending: DataFrame, capacity: int) -> DataFrame:
    with ScratchSpace(pending.sparkSession) as scratch:
        states, new_ids = [scratch.save(_range_sort(pending))], range(0)
        while ((runs := _collect_runs(states[-1]))["role"] == _WAITING).any():
            new_ids = range(
                new_ids.stop, new_ids.stop + _min_sequences_needed(runs, capacity)
            )
            matched = _match_pieces_to_gaps(
                _rank_pieces_and_gaps(states[-1], runs, new_ids, capacity)
            )
            states.append(scratch.save(_range_sort(_update_gaps(matched, capacity))))
        return save(
            union_by_name(*states)
            .where(_has_role(_PLACED))
            .select("id", "sequence_id", "offset")
        )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows into sequences by `length`, adding `sequence_id` and `offset` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. The iterations use only the
    lengths; other columns are written and shuffled once. Equal-length and duplicate rows are each
    placed separately, in input order. Rows with a null or zero length take no space and are returned
    with a null `sequence_id` and `offset`. A length that is negative or above `capacity` raises an error.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    indexed = save(rows.withColumn("id", F.monotonically_increasing_id()))
    length = F.col("piece.length").cast("long")
    null_long = F.lit(None).cast("long")
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"Lengths must be 0 to {capacity}.")
    )
    piece_sizes = indexed.where(length != 0).select("id", size.alias("size"))
    pending = piece_sizes.withColumns(
        {"role": F.lit(_WAITING), "sequence_id": null_long, "offset": null_long}
    )
    return indexed.join(_compute_placements(pending, capacity), "id", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus the `doc_ids` and `offsets` needed for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids,
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
