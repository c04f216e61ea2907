"""Cluster rows within Parquet files to enable data skipping in filtered scans."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter

# Parquet skips whole row groups and pages (128 MB and 20,000 rows by default); smaller ones prune more finely.
ROW_GROUP_BYTES = 16 << 20
ROW_GROUP_ROWS = 100_000
PAGE_ROWS = 1000
# Maximum Bloom filter size. Adaptive sizing shrinks each filter to fit the values in its row group.
BLOOM_FILTER_BYTES = 1 << 20


@dataclass(frozen=True)
class Clustering:
    """A file layout sorted by ``order``, so that min/max statistics can prune pages and row groups.

    ``derived`` columns are stored alongside the table's columns for sorting and filtering. ``scattered``
    columns are lookup columns that are not sorted, so they get a Bloom filter in each row group.
    """

    order: Sequence[str]
    derived: Mapping[str, Column] = field(default_factory=dict)
    scattered: Sequence[str] = ()

    def writer(self, df: DataFrame, within: str) -> DataFrameWriter:
        """Return a writer for output to be partitioned by the ``within`` column. Sorts without a shuffle."""
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": BLOOM_FILTER_BYTES,
        }
        for name in self.scattered:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.candidates.number#{name}"] = 10
        sorted_df = df.withColumns(dict(self.derived)).sortWithinPartitions(
            within, *self.order
        )
        return sorted_df.write.options(**options)
