"""Fold assignment and stratified sampling of classifier training data."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    expr,
    lit,
    map_from_arrays,
    octet_length,
)

from panelkit.errors import UnusableDataError
from panelkit.functions.frames import create_local_dataframe
from panelkit.llm.text import sanitize_text
from panelkit.operators.sampling import uniform_hash, sampling_threshold
from panelkit.storage.scratch import materialize

NUM_FOLDS = 5
MAX_LABELS = 256


@dataclass(frozen=True)
class Sample:
    """Sampled texts with ``labels`` as indices into ``names``. ``totals`` holds label counts for the full input."""

    names: list
    totals: np.ndarray
    texts: pa.Array
    labels: np.ndarray


def assign_fold() -> Column:
    """Assign a fold by hashing ``doc_id``, or null for a null ID. Fold 0 is held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


def draw_stratified_sample(
    docs: DataFrame, labels_df: DataFrame, per_label: int, max_bytes: int, seed: int
) -> Sample:
    """Sample up to ``per_label`` whole documents for each label, with at most ``max_bytes`` of text in total.

    ``labels_df`` has ``doc_id`` and ``label``; rows with a null in either are ignored. If an ID has several texts, the
    first in sort order is used. The sample depends on the IDs and the seed, not on row order or partitioning.
    """
    labels_df = materialize(labels_df.select("doc_id", "label").dropna().distinct())
    totals = sorted(labels_df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(totals) > MAX_LABELS:
        raise UnusableDataError(f"There are more than {MAX_LABELS} different labels.")
    names = [name for name, _ in totals]
    if not names:
        return Sample([], np.zeros(0, int), pa.array([], pa.string()), np.zeros(0, int))

    cutoffs = map_from_arrays(
        lit(names), array(*(expr(sampling_threshold(per_label, n)) for _, n in totals))
    )
    hashed_labels = labels_df.withColumn(
        "ticket", expr(uniform_hash(["doc_id", "label"], seed))
    )
    sampled_labels = broadcast(
        hashed_labels.filter(col("ticket") < cutoffs[col("label")])
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    candidates = materialize(
        texts.groupBy("label", "ticket").agg(F.min(sanitize_text()).alias("text"))
    )

    row_counts = Counter()
    byte_counts = Counter()
    selected_keys = []
    for label, sample_key, n_bytes in sorted(
        candidates.select("label", "ticket", octet_length("text")).collect()
    ):
        if row_counts[label] < per_label and byte_counts[
            label
        ] + n_bytes <= max_bytes / len(names):
            row_counts[label] += 1
            byte_counts[label] += n_bytes
            selected_keys.append((sample_key,))
    selected_df = broadcast(
        create_local_dataframe(docs.sparkSession, selected_keys, "ticket DOUBLE")
    )
    table = (
        candidates.join(selected_df, "ticket", "left_semi").toArrow().sort_by("ticket")
    )
    labels = np.array([names.index(name) for name in table["label"].to_pylist()], int)
    return Sample(
        names,
        np.array([count for _, count in totals]),
        table["text"].combine_chunks(),
        labels,
    )
