"""Test the batch size limits on text sent to Python workers."""

import pytest
from pyspark.sql.functions import col, lpad

from roadledger.llm.batches import BATCH_BYTES, make_batch_udf

TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS, TEXT_BYTES = 2_000, 10_000


@pytest.fixture(autouse=True)
def no_transfer_size(spark):
    spark.conf.unset(TRANSFER_SETTING)
    yield
    spark.conf.unset(TRANSFER_SETTING)


def measure_max_batch_bytes(spark, **udf_options):
    """Return the maximum bytes per function call (`given`) and per Arrow batch sent to the worker (`received`)."""

    def get_batch_sizes(texts):
        return {
            "given": [len(texts) * TEXT_BYTES] * len(texts),
            "received": [texts.buffers()[-1].size] * len(texts),
        }

    sizes_udf = make_batch_udf(
        get_batch_sizes, "given long, received long", **udf_options
    )
    text = lpad(col("id").cast("string"), TEXT_BYTES, "x")
    rows = (
        spark.range(TEXTS, numPartitions=1)
        .select(sizes_udf(text).alias("sizes"))
        .select("sizes.*")
        .collect()
    )
    assert len(rows) == TEXTS
    return max(row.given for row in rows), max(row.received for row in rows)


def test_large_partition_is_sent_to_worker_in_batches(spark):
    call_bytes, transfer_bytes = measure_max_batch_bytes(spark)
    assert call_bytes <= transfer_bytes <= BATCH_BYTES + TEXT_BYTES


def test_higher_weight_reduces_batch_size(spark):
    call_bytes, _ = measure_max_batch_bytes(spark, weight=4)
    assert call_bytes <= BATCH_BYTES // 4 + TEXT_BYTES


def test_preserves_configured_arrow_batch_size(spark):
    spark.conf.set(TRANSFER_SETTING, "32m")
    call_bytes, transfer_bytes = measure_max_batch_bytes(spark)
    assert call_bytes <= BATCH_BYTES + TEXT_BYTES
    assert transfer_bytes == TEXTS * TEXT_BYTES
