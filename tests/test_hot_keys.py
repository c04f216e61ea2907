"""Test that skew handling distributes hot keys across tasks without changing results."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.operators import rest, sequences, skew
from rinkbook.operators.raw import game_table
from rinkbook.plans.registry import all_queries
from rinkbook.sources.partitioned import PartitionedTable, by_day
from tests.support import assert_same_rows, run_reference_sql, settings

# Make Spark plan a few megabytes of data the way it would plan terabytes.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def skewed_rows(spark, row_count: int) -> DataFrame:
    """Generate a DataFrame where key 0 has a third of the rows and every other key has only a few."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.floor(F.col("id") / 8))
    return spark.range(row_count, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_summary_splits_hot_key_across_partitions(spark, how):
    with settings(spark, LARGE_TABLE_SETTINGS):
        df = skewed_rows(spark, 300_000)
        joined_df = skew.join_summary(df, df.groupBy("key").count(), ["key"], how)
        partition_ids = (
            joined_df.withColumn("task", F.spark_partition_id()).toPandas().task
        )
    assert len(partition_ids) == 300_000
    assert partition_ids.value_counts(normalize=True).max() < 0.1


def test_append_writes_many_files_for_skewed_partition_and_one_for_small_partition(
    spark, tmp_path
):
    df = skewed_rows(spark, 300_000).where("key < 3")
    df = df.select(
        F.date_from_unix_date(F.col("key").cast("int")).alias("day"), "value"
    )
    table = PartitionedTable(spark, str(tmp_path), df.schema, by_day("day"))
    with settings(spark, LARGE_TABLE_SETTINGS):
        table.append(df)
    assert len(table.read({"1970-01-01"}).inputFiles()) > 4
    assert len(table.read({"1970-01-02"}).inputFiles()) == 1


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_blockwise_windows_match_single_window_per_key(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sequences, "block_size", lambda _: block_rows)
    sparse_value = F.when(F.col("value") % 20 == 0, F.col("value") % 1000)

    def build_window_columns(window):
        return {
            "next": F.lead("value").over(window),
            "recent": F.count(sparse_value).over(window.rowsBetween(-10, -1)),
        }

    with settings(spark, LARGE_TABLE_SETTINGS):
        df = skewed_rows(spark, 3000)
        ordered = sequences.add_global_row_index(df, ["key"], ["value"])
        indexed_df = ordered.rows
        key_window = Window.partitionBy("key").orderBy("value")
        assert [
            row.position for row in indexed_df.orderBy("key", "value").collect()
        ] == list(range(3000))
        assert_same_rows(
            ordered.with_neighbours(10, build_window_columns).rows,
            indexed_df.withColumns(build_window_columns(key_window)),
        )
        for add_running_aggregate, aggregate in [
            (ordered.with_running_sum, F.sum),
            (ordered.with_running_max, F.max),
        ]:
            expected_df = indexed_df.withColumn(
                "so_far", aggregate(sparse_value).over(key_window)
            )
            assert_same_rows(
                add_running_aggregate("so_far", sparse_value).rows, expected_df
            )


@pytest.mark.parametrize(
    "name", ["team_form", "streak_roi", "goalie_stints", "odds_sheet_checks"]
)
def test_window_queries_match_reference_across_block_boundaries(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(sequences, "block_size", lambda _: 3)
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_same_rows(
            all_queries()[name](spark, awkward_tables),
            run_reference_sql(name, awkward_tables).fetchall(),
        )


@pytest.mark.parametrize("named_keys", [0, 100], ids=["all teams", "the hot team"])
@pytest.mark.parametrize("name", ["rest_days", "scores_odds_table"])
def test_rest_days_match_reference_when_computed_per_day(
    spark, awkward_tables, monkeypatch, name, named_keys
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 150)
    monkeypatch.setattr(skew, "NAMED_HOT_KEYS", named_keys)
    monkeypatch.setattr(rest, "_gaps_by_day", Mock(wraps=rest._gaps_by_day))
    assert_same_rows(
        all_queries()[name](spark, awkward_tables),
        run_reference_sql(name, awkward_tables).fetchall(),
    )
    rest._gaps_by_day.assert_called_once()


def test_game_with_hundreds_of_teams_does_not_exhaust_memory(spark):
    team_count, date_count = 500, 8
    archive_df = spark.range(team_count * date_count).selectExpr(
        "id AS fetch_id",
        f"date_from_unix_date(int(id % {date_count})) AS game_date",
        "'game.html' AS boxscore_url",
        f"concat('T', id div {date_count}, repeat('_goalies', int(id % {date_count}) + 1)) AS xpath",
        "array(array('')) AS grid",
        "'' AS error",
    )
    assert game_table(archive_df).count() == team_count * date_count * (team_count - 1)
