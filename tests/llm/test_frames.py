"""Tests for the DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import values
from tickloom.llm.frames import SMALL_BATCH_BYTES, use_small_arrow_batches


def test_small_arrow_batches_apply_only_inside_context_manager(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts = spark.range(40, numPartitions=1).select(
        F.repeat(F.lit("x"), F.col("id").cast("int") + 500_000)
    )
    with use_small_arrow_batches(spark):
        assert (
            max(values(texts.mapInArrow(get_batch_sizes, "bytes long"), "bytes"))
            < 1.5 * SMALL_BATCH_BYTES
        )
    assert (
        max(values(texts.mapInArrow(get_batch_sizes, "bytes long"), "bytes"))
        > 4 * SMALL_BATCH_BYTES
    )
