"""Test that forward fill is equivalent to a window-based fill regardless of group size."""

import pytest
from pyspark.sql import functions as F

from rinkbook.operators.sequences import forward_fill
from tests.support import assert_same_rows, collect_rows, settings
from tests.traffic import traffic

ROW_COUNT = 60_000


def reference_forward_fill(rows: list[tuple], grouped: bool) -> list[tuple]:
    last_values, filled_rows = {}, []
    for position, key, *values in sorted(rows):
        group = key if grouped else None
        last_values[group] = [
            old if new is None else new
            for old, new in zip(last_values.get(group, values), values)
        ]
        filled_rows.append((position, key, *last_values[group]))
    return filled_rows


@pytest.mark.parametrize("keys", [["key"], []])
def test_distributes_skewed_group_across_tasks(spark, keys):
    # 90% of rows have a null key. One column has runs of nulls spanning several blocks, and both start with
    # nulls.
    row_id = F.col("id")
    key = F.when(row_id % 10 == 0, row_id % 70)
    sparse = F.when(row_id % 7001 == 2500, -row_id)
    dense = F.when(F.hash(row_id) % 5 == 1, F.hex(row_id))
    df = spark.range(ROW_COUNT).select(
        "id", key.alias("key"), sparse.alias("rare"), dense.alias("common")
    )

    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), traffic(spark) as metrics:
        filled_rows = collect_rows(forward_fill(df, ["rare", "common"], keys, ["id"]))
    assert sorted(filled_rows) == reference_forward_fill(collect_rows(df), bool(keys))
    assert max(metrics.task_rows) < ROW_COUNT / 3


def test_handles_small_groups_and_empty_input(spark):
    df = spark.range(9).selectExpr(
        "id", "id % 2 AS key", "if(id IN (2, 3, 6), id, NULL) AS x"
    )
    assert_same_rows(
        forward_fill(df, ["x"], ["key"], ["id"]),
        reference_forward_fill(collect_rows(df), grouped=True),
    )
    assert forward_fill(df.limit(0), ["x"], [], ["id"]).isEmpty()


def test_preserves_input_column_named_position(spark):
    df = spark.range(9).selectExpr(
        "10 * id AS position", "id > 1 AS key", "nullif(id % 3, 0) AS x"
    )
    filled_df = forward_fill(df, ["x"], ["key"], ["position"], max_rows_per_task=2)
    assert_same_rows(filled_df, reference_forward_fill(collect_rows(df), grouped=True))
