"""Quarantine rejected records for later inspection without failing the job."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rinkbook.sources.catalog import read_path, table_path

log = logging.getLogger(__name__)


def quarantine_path(folder: str, name: str) -> str:
    """Return the path of the quarantine table that :func:`set_aside` writes for ``name``."""
    return table_path(f"{folder}/quarantine", name)


def set_aside(rejects: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rejects`` to ``folder/quarantine/NAME.parquet``, log their number and return that table."""
    path = quarantine_path(folder, name)
    observation = Observation()
    rejects.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    if count := observation.get["rows"]:
        log.warning("%s: %d set aside in %s", name.replace("_", " "), count, path)
    return read_path(rejects.sparkSession, path, rejects.schema)
