"""Helpers for building small test tables and comparing results, ignoring row order and rounding errors."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkbook import filesystem, schemas
from rinkbook.plans.statements import build_standalone_sql
from rinkbook.sources.releases import READY_MARKER

day = date.fromisoformat


def arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_table(data_dir: Path, name: str, rows: Iterable[tuple | dict]) -> str:
    """Write the named input table to ``data_dir`` as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(schemas.TABLES[name], rows), data_dir / f"{name}.parquet"
    )
    return str(data_dir / f"{name}.parquet")


def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(
    name: str, data_dir: str, **overrides: pa.Table
) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB on the tables in ``data_dir``, with optional table overrides."""
    connection = duckdb.connect()
    for table in schemas.TABLES:
        if table in overrides:
            connection.register(table, overrides[table])
        elif Path(f"{data_dir}/{table}.parquet").exists():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
    return connection.sql(build_standalone_sql(name))


def reference_sql_to_pandas(name: str, data_dir: str) -> pd.DataFrame:
    result = run_reference_sql(name, data_dir)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr(
        [None if isinstance(value, float) else (value,) for value in row]
    )
    floats = [float(value) for value in row if isinstance(value, float)]
    return (
        non_float_key,
        repr([round(number, 6) + 0.0 for number in floats]),
        repr(floats),
    )


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_equal(*pair, tolerance) for pair in zip(row, expected_row)
        )
        assert (
            matches
        ), f"found {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def explain_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def normalize_errors(raw_df: DataFrame) -> DataFrame:
    """Replace every non-null error message in the raw tables with a fixed placeholder."""
    return raw_df.withColumn("error", F.when(F.col("error").isNotNull(), "failed"))


def read_quarantine(
    spark: SparkSession, output_dir: str | Path, name: str
) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/quarantine/{name}.parquet")


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_release(number: int, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the nth release is published, or just after if ``published``."""
    create_text = filesystem.create_text
    release_counter = count(1)

    def create_text_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        should_fail = path.endswith(READY_MARKER) and next(release_counter) == number
        if published or not should_fail:
            create_text(spark, path, text)
        if should_fail:
            raise Stopped("Stopped")

    with patch.object(filesystem, "create_text", create_text_or_fail):
        with pytest.raises((Stopped, StreamingQueryException), match="Stopped"):
            yield
