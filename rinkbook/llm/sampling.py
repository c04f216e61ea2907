"""Deterministic, bounded-size sampling for fitting models and tuning indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53


def uniform_hash(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE


def oversampling_fraction(size: int, population: int) -> float:
    """Return a sampling fraction that almost certainly includes a population's ``size`` lowest hashes."""
    return (2 * size + 20) / max(population, 1)


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows. Only about twice that many are shuffled."""
    row_hash = uniform_hash(*df.columns)
    return (
        df.filter(row_hash < oversampling_fraction(size, df.count()))
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )
