"""Test that texts reach Python in small Arrow batches and the caller's session config is preserved."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rinkbook.llm.batches import ensure_batch_size
from rinkbook.session import ARROW_BATCH_BYTES


@pytest.mark.parametrize("own_size, most_rows", [(None, 1100), ("1m", 300)])
def test_default_batch_size_applies_temporarily_only_when_unset(
    spark, own_size, most_rows
):
    @F.arrow_udf("long")
    def count_rows(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_BYTES)
    if own_size:
        session.conf.set(ARROW_BATCH_BYTES, own_size)
    text = F.lpad(F.col("id").cast("string"), 4096, "x")
    sizes = ensure_batch_size(
        session.range(3000, numPartitions=1).select(count_rows(text).alias("rows"))
    )
    assert most_rows / 2 < sizes.agg(F.max("rows")).first()[0] < most_rows
    assert session.conf.get(ARROW_BATCH_BYTES, None) == own_size
    assert bool(sizes.inputFiles()) != bool(own_size)
