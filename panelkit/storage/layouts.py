"""Parquet file layouts for partition pruning and data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelkit.storage.folders import Folder


@dataclass(frozen=True)
class Layout:
    """A layout partitioned by ``partition_by``, with files holding sorted ranges of the ``cluster_by`` columns.

    Filters on a partition column prune partitions. Filters on the first clustering column skip row groups using
    min/max statistics and a Bloom filter, and skip pages within a row group. End ``cluster_by`` with a unique column
    so that the rows of a skewed value are still spread across many write tasks.
    """

    partition_by: Sequence[str]
    cluster_by: Sequence[str]
    rows_per_group: int = 100_000
    rows_per_page: int = 1_000

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write the DataFrame to a new folder using this layout. Requires one shuffle."""
        sort_cols = [*self.partition_by, *self.cluster_by]
        cluster_key = self.cluster_by[0]
        options = {
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.page.row.count.limit": self.rows_per_page,
            # Parquet does not write Bloom filters for dictionary-encoded columns.
            f"parquet.enable.dictionary#{cluster_key}": False,
            f"parquet.bloom.filter.enabled#{cluster_key}": True,
            f"parquet.bloom.filter.expected.ndv#{cluster_key}": self.rows_per_group,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        clustered_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        clustered_df.write.options(**options).partitionBy(*self.partition_by).parquet(
            folder.path
        )
