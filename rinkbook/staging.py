"""Materialize and cache intermediate results for reuse, in ways that tolerate executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rinkbook import filesystem

Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rinkbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that all executors can access for the lifetime of the application.

    It is created under ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    return filesystem.make_temporary_folder(spark, _get_checkpoint_dir(spark))


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in a :func:`scratch_folder` and read them back.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits. Suited to streaming micro-batches."""
    with filesystem.temporary_folder(
        rows.sparkSession, _get_checkpoint_dir(rows.sparkSession)
    ) as folder:
        yield _materialize(rows, folder)


@contextmanager
def relay() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` for checkpointing each step of an iterative computation.

    Each call deletes the previous checkpoint after writing the new one. The last is deleted when the block exits.
    """
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows))

        yield checkpoint


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
