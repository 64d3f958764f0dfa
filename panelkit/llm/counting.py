"""Count integer keys across a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.arrays import sum_by_key

# Above this limit a task merges its partial counts, and flushes them to the shuffle if over half the limit remains.
MAX_KEYS_IN_MEMORY = 1 << 21


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``extract_keys`` yields from the record batches of ``df``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for keys in (keys for batch in batches for keys in extract_keys(batch)):
            partial_counts.append(np.unique(keys.view(np.int64), return_counts=True))
            if (
                sum(len(unique_keys) for unique_keys, _ in partial_counts)
                > MAX_KEYS_IN_MEMORY
            ):
                partial_counts = [_merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > MAX_KEYS_IN_MEMORY // 2:
                    yield pa.record_batch(partial_counts.pop(), ["key", "count"])
        if partial_counts:
            yield pa.record_batch(_merge_counts(partial_counts), ["key", "count"])

    return (
        df.mapInArrow(count_partition, "key BIGINT, count BIGINT")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _merge_counts(partial_counts: list) -> list[np.ndarray]:
    return list(sum_by_key(*map(np.concatenate, zip(*partial_counts))))
