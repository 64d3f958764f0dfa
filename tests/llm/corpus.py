"""Synthetic documents for testing the corpus operators."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

BLANK_TEXTS = [None, "", " \n\t "]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "😀 漢字 \u0301 İß\0",
    "a" * 200_000,
    "word and " * 40_000,
]


def random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def random_concatenations(fragments, count, most=14):
    """Generate ``count`` strings, each concatenating fewer than ``most`` randomly chosen fragments."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(most))) for _ in range(count)
    ]


def documents(spark, texts, **columns):
    """Create a DataFrame of the texts, with sequential IDs from 0 unless ``doc_id`` is given."""
    doc_ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **columns})
    )


def collect_sorted_by_doc_id(df):
    """Collect the rows and sort them by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def read_input_as_pandas(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def listed(spans):
    return ",".join(f"{span_type}:{start}:{end}" for span_type, start, end in spans)
