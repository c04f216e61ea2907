"""Utilities for handling data skew caused by hot keys or large input files."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkbook.staging import materialize

# A key with more rows than this is treated as hot. Real teams and players are well below this threshold.
HOT_KEY_ROWS = 10_000
# Maximum number of hot keys to list in an isin() filter.
NAMED_HOT_KEYS = 100
# Small groups are sent to Python in batches of about this many rows, since each call costs milliseconds.
ROWS_PER_BATCH = 20_000

Transform = Callable[[DataFrame], DataFrame]


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows`` to a summary with one row per key, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and
    a plain join would reuse the partitioning of the aggregation behind ``summary``. Null-safe equality
    changes the join keys, which forces a separate shuffle. The library uses this instead of a window over a
    whole group, which would send the group to one task.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return rows that have a null-safe match in ``wanted`` on all of its columns."""
    return join_summary(rows, wanted.distinct(), wanted.columns, "left_semi")


def anti_join(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return rows that have no null-safe match in ``excluded`` on all of its columns."""
    return join_summary(rows, excluded.distinct(), excluded.columns, "left_anti")


def split_by_key_size(
    rows: DataFrame, key: str, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply the cheaper ``ordinary`` transform to small keys and the skew-resistant ``hot`` one to hot keys.

    Both must produce the same result. Hot keys are detected by a count with map-side aggregation. If there
    are more than ``NAMED_HOT_KEYS``, ``hot`` is applied to all rows. The key must not be null.
    """
    hot_key_counts = rows.groupBy(key).count().filter(F.col("count") > HOT_KEY_ROWS)
    hot_keys = [row[key] for row in hot_key_counts.take(NAMED_HOT_KEYS + 1)]
    if not hot_keys:
        return ordinary(rows)
    if len(hot_keys) > NAMED_HOT_KEYS:
        return hot(rows)
    is_hot = F.col(key).isin(hot_keys)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def apply_in_batches(
    rows: DataFrame,
    keys: Sequence[str],
    total: int,
    arrow_fn: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``arrow_fn`` to batches of complete groups, which must be small. ``total`` is the row count."""
    num_batches = max(
        rows.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_BATCH
    )
    return rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(num_batches))).applyInArrow(
        arrow_fn, schema
    )


def apply_to_groups(
    rows: DataFrame,
    keys: Sequence[str],
    schema: StructType,
    arrow_fn: Callable[[pa.Table], pa.Table],
    distributed_fn: Transform,
    max_rows: int,
) -> DataFrame:
    """Apply ``arrow_fn`` within a task to groups of up to ``max_rows`` rows, and ``distributed_fn`` to others.

    Both functions receive multiple complete groups at a time and must return rows matching ``schema``.
    """
    group_sizes = rows.groupBy(*keys).count()
    total, max_group_size = group_sizes.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    if max_group_size <= max_rows:
        return apply_in_batches(rows, keys, total, arrow_fn, schema)
    hot_keys = materialize(group_sizes.filter(F.col("count") > max_rows).select(*keys))
    small_group_results = apply_in_batches(
        anti_join(rows, hot_keys), keys, total, arrow_fn, schema
    )
    return small_group_results.unionByName(
        distributed_fn(materialize(semi_join(rows, hot_keys)))
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if there are fewer partitions than the default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
