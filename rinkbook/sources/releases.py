"""Publish outputs atomically as versioned releases.

Each run writes to a new numbered folder, such as ``release=00000001``, and commits it by writing a ready
marker. Readers use the latest committed release. Nothing is overwritten or deleted, so a run can safely fail
at any point and in-flight queries can finish on an older release. Each output supports one writer at a time.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rinkbook import filesystem

log = logging.getLogger(__name__)

RELEASE_PREFIX = "release="
READY_MARKER = "_READY"


def _is_ready(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/{READY_MARKER}")


def all_releases(spark: SparkSession, output: str) -> Iterator[str]:
    """Return all of an output's release folders, committed or not, newest first."""
    return (
        f"{output.rstrip('/')}/{name}"
        for name in filesystem.list_names(spark, output, RELEASE_PREFIX)
    )


def finished_releases(spark: SparkSession, output: str) -> Iterator[str]:
    """Return an output's committed release folders, newest first."""
    return (
        folder for folder in all_releases(spark, output) if _is_ready(spark, folder)
    )


def current_release(spark: SparkSession, output: str) -> str | None:
    """Return an output's latest committed release folder, or None if there is none."""
    return next(finished_releases(spark, output), None)


@contextmanager
def new_release(
    spark: SparkSession, output: str, resume: bool = False
) -> Iterator[str]:
    """Yield a folder to write to, and commit it as the current release if the block exits without an error.

    With ``resume``, reuse the uncommitted folder of an interrupted run, keeping its contents.
    """
    latest = next(all_releases(spark, output), None)
    if resume and latest and not _is_ready(spark, latest):
        folder = latest
    else:
        version = int(latest.rpartition(RELEASE_PREFIX)[2]) + 1 if latest else 1
        folder = f"{output.rstrip('/')}/{RELEASE_PREFIX}{version:08d}"
    yield folder
    filesystem.create_text(spark, f"{folder}/{READY_MARKER}")
    log.info("published %s", folder)
