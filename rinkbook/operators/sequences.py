"""Skew-resistant window calculations that distribute each key across tasks.

A window partitioned by team or player sorts each key in a single task. Here, one distributed sort assigns
every row a ``position``, and windows run over blocks of consecutive positions. Values needed from other
blocks are replicated or aggregated, so the results are exact.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import isqrt
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkbook.operators.skew import HOT_KEY_ROWS, join_summary, semi_join, anti_join
from rinkbook.staging import materialize

MIN_BLOCK_SIZE = 1000


def block_size(rows: int) -> int:
    """Size blocks at about the square root of the row count, bounding rows per block and blocks per key."""
    return max(MIN_BLOCK_SIZE, isqrt(rows))


def forward_fill_small_groups(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Like :func:`forward_fill`, but with a plain window, for groups of bounded size such as one grid."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.last(name, ignorenulls=True).over(running_window) for name in columns}
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a global, zero-based ``position`` index in which each key occupies a contiguous range."""

    rows: DataFrame
    keys: Sequence[str]
    block_rows: int
    position: str = "position"

    def with_neighbours(
        self, reach: int, columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Self:
        """Add window columns that use at most ``reach`` preceding or following rows within the key.

        ``columns`` receives the ordered window. Rows near a block boundary are replicated to nearby blocks.
        """
        replicated = self.rows.withColumn(
            "_block", F.explode(F.sequence(self._block(-reach), self._block(reach)))
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy(self.position)
        deduplicated = replicated.withColumns(dict(columns(window))).filter(
            F.col("_block") == self._block()
        )
        return replace(self, rows=deduplicated.drop("_block"))

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add column ``name`` with the running sum of ``value`` per key, including the current row."""
        return self._with_running(name, value, F.sum, operator.add)

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add column ``name`` with the running maximum of ``value`` per key, including the current row."""
        return self._with_running(name, value, F.max, F.greatest)

    def with_filled(self, columns: Sequence[str]) -> Self:
        """Forward-fill nulls in ``columns`` within each key. Leading nulls are preserved.

        Each block is filled independently; remaining nulls take the last non-null value from earlier blocks.
        """
        block_keys = [*self.keys, "_block"]
        blocks = self.rows.withColumn("_block", self._block())
        position = F.col(self.position)
        last_values = (
            F.max_by(name, F.when(F.isnotnull(name), position)).alias(name)
            for name in columns
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_values = F.struct(
            *(
                F.last(name, ignorenulls=True).over(preceding_window).alias(name)
                for name in columns
            )
        )
        carryover = (
            blocks.groupBy(*block_keys)
            .agg(*last_values)
            .select(*block_keys, carry_values.alias("_carried"))
        )
        joined = join_summary(
            forward_fill_small_groups(blocks, columns, block_keys, [self.position]),
            carryover,
            block_keys,
        )
        filled = joined.withColumns(
            {name: F.coalesce(name, F.col("_carried")[name]) for name in columns}
        )
        return replace(self, rows=filled.drop("_block", "_carried"))

    def _block(self, offset: int = 0) -> Column:
        return F.floor((F.col(self.position) + offset) / self.block_rows)

    def _with_running(
        self, name: str, value: Column, agg_fn: Callable, combine_fn: Callable
    ) -> Self:
        block_keys = [*self.keys, "_block"]
        blocks = self.rows.withColumns({"_block": self._block(), name: value})
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = (
            blocks.groupBy(*block_keys)
            .agg(agg_fn(name).alias(name))
            .select(*block_keys, agg_fn(name).over(preceding_window).alias("_carried"))
            .filter(F.col("_carried").isNotNull())
        )
        running_window = (
            Window.partitionBy(*block_keys)
            .orderBy(self.position)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        joined = join_summary(
            blocks.withColumn(name, agg_fn(name).over(running_window)),
            carryover,
            block_keys,
            "left",
        )
        running_value = F.coalesce(
            combine_fn(F.col(name), F.col("_carried")), name, "_carried"
        )
        return replace(
            self, rows=joined.withColumn(name, running_value).drop("_block", "_carried")
        )


def add_global_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    name: str = "position",
) -> OrderedRows:
    """Add a global row index in column ``name``, ordered by ``keys`` and then ``order_by``.

    The sorted rows are materialized before counting, since a retried sort may choose different range
    partition boundaries. Only one count per partition is collected to the driver.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(rows.orderBy(*keys, *order_by).withColumns(id_cols))
    offsets, total_rows = {}, 0
    for partition_id, row_count, first_id in sorted(
        sorted_rows.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    ):
        offsets[partition_id] = total_rows - first_id
        total_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = F.col("_serial") + F.get(F.expr(f"array({offsets_sql})"), "_range")
    return OrderedRows(
        sorted_rows.withColumn(name, position).drop(*id_cols),
        keys,
        block_size(total_rows),
        name,
    )


def forward_fill(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    max_rows_per_task: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each group. Leading nulls are preserved.

    Groups are counted first. Those too large for one task use a distributed sort and are filled in blocks,
    so any group size is supported. With no ``keys``, the whole table is one group. Null keys form their own
    group. ``order_by`` should uniquely order the rows within a group.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = materialize(group_sizes.filter(F.col("_rows") > max_rows_per_task)).drop(
        "_rows"
    )
    if hot_keys.isEmpty():
        return forward_fill_small_groups(rows, columns, keys, order_by)
    ordered = add_global_row_index(
        semi_join(rows, hot_keys) if keys else rows, keys, order_by, name="_position"
    )
    filled = ordered.with_filled(columns).rows.drop("_position")
    if not keys:
        return filled
    return filled.unionByName(
        forward_fill_small_groups(anti_join(rows, hot_keys), columns, keys, order_by)
    )
