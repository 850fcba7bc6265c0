"""Near-duplicate detection: generate candidates with MinHash LSH, then verify them on full shingle sets.

Texts with identical shingle sets are first collapsed into one node, so exact duplicates add no further
work. The corpus is scanned twice, once for the signatures and once for the candidates' shingle sets.
Buckets are reduced with aggregations and salted lookup joins, and `set_groups` verifies them in
bounded tiles, so no bucket or group has to fit in a single task and none is truncated.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.llm.columns import named_struct, with_struct_fields
from cinderwatch.llm.minhash import SHINGLE_WORDS, TensoredBanding, shingle_hashes
from cinderwatch.llm.set_groups import BLOCK_SHINGLES, SetGrouper
from cinderwatch.operators.rows import broadcast_if_small
from cinderwatch.operators.skew import join_lookup
from cinderwatch.workspace import ScratchSpace, save

_TOP_CANDIDATE_CELLS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets (`shingle_words` words per shingle)
    is at least `threshold`. The default `banding` has a false negative rate of 1 in 100,000 at the
    threshold, and far lower above it. `block_shingles` bounds the work per task and never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    banding: TensoredBanding | None = None
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def _row() -> Column:
    """Build a join key that identifies a document even if its id is null or shared with a different text."""
    return named_struct(doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")).alias(
        "row"
    )


def _nodes(signatures: DataFrame) -> DataFrame:
    """Assign a `node` id and a representative row to each distinct non-empty shingle set."""
    representative = F.first(F.struct("row", "n_shingles", "left", "right")).alias(
        "example"
    )
    return (
        signatures.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            representative,
            F.min("row.doc_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
        .select(
            "digest",
            "example.*",
            "least_id",
            "copies",
            F.monotonically_increasing_id().alias("node"),
        )
    )


def _find_key_collisions(node_keys: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the rows whose `key` is shared by multiple nodes, with the bucket's minimum node id as `cell`."""
    buckets = node_keys.groupBy("key").agg(
        F.min("node").alias("cell"), F.count("*").alias("nodes")
    )
    return join_lookup(
        node_keys, scratch.save(buckets.where(F.col("nodes") > 1).drop("nodes")), "key"
    )


def _build_candidate_cells(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge buckets with the same minimum node id into one candidate cell.

    Near duplicates are then compared once rather than once per hash table. Only left half-keys shared by
    multiple nodes are combined with the right half-keys, so most texts never expand to all m² keys.
    """
    left_collisions = _find_key_collisions(
        nodes.select("node", F.explode("left").alias("key")), scratch
    )
    shared_left_keys = left_collisions.groupBy("node").agg(
        F.collect_list("key").alias("left")
    )
    node_keys = (
        scratch.save(
            shared_left_keys.join(nodes.select("node", "n_shingles", "right"), "node")
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select("node", "n_shingles", F.xxhash64("left", "right").alias("key"))
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.col("cell") != F.col("node"), F.desc("count"), "cell"
    )
    is_top_cell = F.row_number().over(rank_window) <= _TOP_CANDIDATE_CELLS
    members = (
        _find_key_collisions(node_keys, scratch)
        .groupBy("cell", "node", "n_shingles")
        .count()
    )
    return scratch.save(
        members.select("cell", "node", "n_shingles", is_top_cell.alias("promising"))
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `row` with `n_shingles`, plus its `group`, `group_size` and `least_id` (null for singletons)."""
    texts = docs.select(_row(), "text")
    shingle_words = similarity.shingle_words
    banding = similarity.banding or TensoredBanding.for_similarity(similarity.threshold)
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.save(
            with_struct_fields(
                texts, banding.signature(F.col("text"), shingle_words)
            ).drop("text")
        )
        nodes = scratch.save(_nodes(signatures))
        members = _build_candidate_cells(nodes, scratch)

        candidate_keys = scratch.save(
            nodes.select("node", "row").join(members, "node", "semi")
        )
        candidates = (
            texts.join(broadcast_if_small(candidate_keys), "row")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        shingle_sets = scratch.save(
            candidates.select(
                "node", shingle_hashes(F.col("text"), shingle_words).alias("shingles")
            )
        )
        threshold = Fraction(similarity.threshold).limit_denominator(10**6)
        components = SetGrouper(
            shingle_sets, threshold, scratch, similarity.block_shingles
        ).components(members)

        duplicate_nodes = scratch.save(
            nodes.join(components, "node", "left")
            .where(F.col("component").isNotNull() | (F.col("copies") > 1))
            .select(
                "digest",
                "least_id",
                "copies",
                F.coalesce("component", "node").alias("group"),
            )
        )
        group_aggs = F.min("least_id").alias("least_id"), F.sum("copies").alias(
            "group_size"
        )
        groups = scratch.save(duplicate_nodes.groupBy("group").agg(*group_aggs))
        group_lookup = join_lookup(
            duplicate_nodes.select("digest", "group"), groups, "group"
        )
        return save(
            join_lookup(
                signatures.select("row", "n_shingles", "digest"),
                group_lookup,
                "digest",
                "left",
            ).drop("digest")
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id`, `kept` and `group_size`.

    `component_id` is the minimum `doc_id` in the document's connected component, and `kept` is true when
    it equals the row's own id. The full text is split into words on ASCII whitespace, with A-Z lowercased.
    A text shorter than a shingle counts as one shingle; a null text or one without words matches nothing.

    Rows with a duplicate id are each evaluated on their own text, and identical rows get identical
    results. `component_id` is null only if every id in the group is null. Other columns are ignored.
    `docs` is scanned twice and must return the same rows both times.
    """
    doc_id = F.col("row.doc_id")
    component_id = F.coalesce("least_id", doc_id)
    return _assign_groups(docs, similarity).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to exactly one `kept` row per `find_near_duplicate_groups` group, preserving all columns."""
    duplicates = _assign_groups(docs, similarity).where(F.col("group").isNotNull())
    representatives = duplicates.where(
        F.col("row.doc_id").eqNullSafe(F.col("least_id"))
    )
    representatives = save(
        representatives.groupBy("group").agg(F.min("row").alias("row")).select("row")
    )
    keyed_docs = docs.select(_row(), F.struct("*").alias("columns"))
    singletons = keyed_docs.join(
        broadcast_if_small(duplicates.select("row")), "row", "anti"
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(representatives), "row", "semi"
    ).dropDuplicates(["row"])
    return singletons.unionByName(deduplicated).select("columns.*")
