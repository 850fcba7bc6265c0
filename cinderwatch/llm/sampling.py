"""Size-limited stratified sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.llm.columns import nested_literal

MAX_LABELS = 4096
_SAMPLING_HASH_RANGE = 2**52


def balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows, split roughly evenly across non-null `label` values.

    A label with fewer rows than its quota is included in full. Rows are sampled and ordered by a hash
    of their values, so the sample does not depend on how the input is partitioned.
    """
    label = F.col("label").cast("string")
    counts = dict(
        labelled.where(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")
    fractions = nested_literal(
        {name: max_rows / len(counts) / count for name, count in counts.items()},
        "map<string,double>",
    )
    sample_key = (
        F.pmod(F.xxhash64(*labelled.columns), F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        / F.try_element_at(fractions, label)
    )
    return (
        labelled.where(sample_key < 1)
        .distinct()
        .orderBy(sample_key, *labelled.columns)
        .limit(max_rows)
    )
