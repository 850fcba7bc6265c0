import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinderwatch.llm.batches import TRANSFER_BYTES_SETTING, make_batch_udf


def test_limits_batch_size_without_splitting_values(spark):
    def describe_batch(texts):
        return pa.array([[len(text), len(texts)] for text in texts.to_pylist()])

    texts_df = spark.range(100, numPartitions=1).select(
        F.repeat(F.lit("a"), 300).alias("text")
    )
    result = texts_df.select(
        make_batch_udf(lambda: describe_batch, "array<bigint>", 900)("text")
    ).collect()
    assert sorted(row[0] for row in result) == [[300, 1], *[[300, 3]] * 99]


@pytest.mark.parametrize("own, expected", [(None, "2097152"), ("8388608", "8388608")])
def test_sets_default_transfer_limit_unless_already_configured(spark, own, expected):
    spark.conf.unset(TRANSFER_BYTES_SETTING)
    if own:
        spark.conf.set(TRANSFER_BYTES_SETTING, own)
    make_batch_udf(lambda: pa.array, "string")
    assert spark.conf.get(TRANSFER_BYTES_SETTING) == expected
    spark.conf.unset(TRANSFER_BYTES_SETTING)
