"""Generic DataFrame transformations with no hockey-specific logic."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rinkbook.functions.parsing import (
    empty_to_null,
    header_name,
    to_number,
    to_whole_number,
)
from rinkbook.schemas import DOUBLE, INT, TEXT

PARSERS = {TEXT: empty_to_null, INT: to_whole_number, DOUBLE: to_number}


def cell(index: int | Column) -> Column:
    """Return the element of the ``cells`` array at a zero-based index, or null if out of bounds."""
    return F.get("cells", index)


def grid_rows(df: DataFrame) -> DataFrame:
    """Explode each ``grid`` into rows with a zero-based ``row_idx`` and a ``cells`` array."""
    return df.select("*", F.posexplode("grid").alias("row_idx", "cells")).drop("grid")


def promote_header(
    df: DataFrame, header_row: int, columns: Mapping[str, str]
) -> DataFrame:
    """Convert the rows below each grid's header into rows with named string columns.

    ``columns`` maps each output column to its header, as normalized by :func:`header_name`. Duplicate
    headers resolve to the first occurrence, and a missing header yields null.
    """
    indices = F.array(
        *(
            F.array_position("_header", header).cast("int") - 1
            for header in columns.values()
        )
    )
    indexed_df = (
        df.withColumn("_header", F.transform(F.get("grid", header_row), header_name))
        .withColumn("_places", indices)
        .drop("_header")
    )
    return (
        grid_rows(indexed_df)
        .filter(F.col("row_idx") > header_row)
        .withColumns(
            {name: cell(F.col("_places")[i]) for i, name in enumerate(columns)}
        )
        .drop("_places", "cells")
    )


def coerce_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to the given types. Empty strings and unparseable numbers become null."""
    return df.withColumns(
        {
            name: PARSERS[dtype](F.col(name).cast("string"))
            for name, dtype in types.items()
        }
    )


def complete_cases(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, using filters that allow predicate pushdown."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.filter(
        reduce(
            and_, [is_complete(df.columns), *(~F.isnan(name) for name in float_columns)]
        )
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int = 6) -> DataFrame:
    """Preview the first ``limit`` rows in ascending order, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, order_by)).limit(limit)


def leaderboard(
    df: DataFrame,
    metric: str,
    tiebreakers: Sequence[str],
    qualifies: Column | None = None,
) -> DataFrame:
    """Return all qualifying rows, sorted by ``metric`` descending and then ``tiebreakers`` ascending."""
    qualified_df = df if qualifies is None else df.filter(qualifies)
    return qualified_df.orderBy(F.desc_nulls_last(metric), *tiebreakers)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_fill(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the two DataFrames, with both counts."""
    tagged_df = union_all(
        before.withColumn("_after", F.lit(False)),
        after.withColumn("_after", F.lit(True)),
    )
    return (
        tagged_df.groupBy(*before.columns)
        .agg(
            F.count_if(~F.col("_after")).alias("rows_before"),
            F.count_if("_after").alias("rows_after"),
        )
        .filter(F.col("rows_before") != F.col("rows_after"))
    )


def create_label_table(
    spark: SparkSession, column: str, labels: list[str]
) -> DataFrame:
    """Create a DataFrame with one row per label, so reports can include labels that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(labels)).alias(column)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for every column in a single scan."""
    # Adding 0.0 normalizes -0.0 to 0.0, so both zeros cast to the same string.
    values = (
        F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    )
    string_cols = [
        value.cast("string").alias(name) for name, value in zip(df.columns, values)
    ]
    frequencies = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    return (
        union_fill(
            frequencies, create_label_table(df.sparkSession, "column_name", df.columns)
        )
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.col("value").isNull(), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )
