"""Deterministic sampling based on row keys and a seed, independent of row order and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelkit.functions.numbers import literal


def uniform_hash(key_cols: Sequence[str], seed: int) -> str:
    """Return SQL for a deterministic hash of the key, uniformly distributed in [0, 1) over distinct keys."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(key_cols)}), 11) / {2**53}D)"
    )


def sampling_threshold(sample_size: int, population: int) -> str:
    """Return SQL for an upper bound on the lowest ``sample_size`` of ``population`` hashes that admits few others.

    By the Chernoff bound, the probability that fewer than ``sample_size`` hashes pass is below ``exp(-50)``.
    """
    return literal(
        (sample_size + 10 * math.sqrt(sample_size) + 100) / max(population, 1)
    )


def sample_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    sample_size: int,
    seed: int,
    population: int | None = None,
) -> DataFrame:
    """Sample ``sample_size`` uniquely keyed rows uniformly without replacement, or all rows if there are fewer.

    Filtering on the threshold first keeps the final merge near ``sample_size`` rows for any number of partitions.
    Pass the row count as ``population`` to avoid an extra ``count()``.
    """
    hash_expr = uniform_hash(key_cols, seed)
    threshold = sampling_threshold(
        sample_size, df.count() if population is None else population
    )
    return (
        df.filter(f"{hash_expr} < {threshold}")
        .orderBy(expr(hash_expr), *key_cols)
        .limit(sample_size)
    )
