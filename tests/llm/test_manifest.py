"""Tests comparing manifests with pure-Python Merkle trees, and bitmap ranks with sort-based ranks."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from panelkit.errors import InvalidArgumentError
from panelkit.llm import manifest
from panelkit.llm.bitmap_rank import rank_ids
from panelkit.llm.manifest import (
    MerkleLayout,
    build_manifest,
    compute_root_from_proof,
    verify_copy,
)
from panelkit.operators import joins
from panelkit.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof, as (left siblings, right siblings) per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for position, proof in enumerate(proofs):
            node_index = position // leaves_per_node
            start = node_index - node_index % arity
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    """Return the expected manifest rows as tuples, in leaf order."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], plain_leaf(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    subtrees = [
        reference_merkle_tree([leaf for *_, leaf in group], arity) for group in groups
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (doc_id, lang, position, leaf, subroot, root, proofs[position] + upper_proof)
        for lang, group, (subroot, proofs), upper_proof in zip(
            langs, groups, subtrees, upper_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(group)
    ]


def entries(manifest_df):
    rows = manifest_df.orderBy("subtree", "position").collect()
    return [(*row[:-1], list(map(tuple, row.proof))) for row in rows]


@pytest.mark.parametrize(("arity", "tile_slots"), [(2, 8), (3, 64), (70, 64)])
def test_merkle_trees_match_reference_across_leaf_counts(
    spark, monkeypatch, arity, tile_slots
):
    monkeypatch.setattr(manifest, "TILE_SLOTS", tile_slots)
    leaf_counts = [*range(1, 19), 27, 28, 63, 64, 65, 71, 130]
    langs = [f"l{leaf_count}" for leaf_count in leaf_counts for _ in range(leaf_count)]
    ids = random.Random(1).sample(range(-9_000, 9_000), len(langs))
    rows = [(doc_id, "web", lang, 1, "text") for doc_id, lang in zip(ids, langs)]
    manifest_df = materialize(
        build_manifest(spark.createDataFrame(rows, SCHEMA), MerkleLayout(arity=arity))
    )
    assert entries(manifest_df) == reference_manifest(rows, arity)
    assert manifest_df.filter(compute_root_from_proof() != col("root")).isEmpty()


def test_ranks_match_sort_order_for_sparse_extreme_duplicate_and_null_ids(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    rng = random.Random(2)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-70, 4_200),
        *(rng.getrandbits(bits) for bits in range(64) for _ in range(5)),
    ]
    ids += [*[4_100] * 900, *[None] * 500]
    rows = [
        (rng.choice("aab"), id_value, row_index)
        for row_index, id_value in enumerate(ids)
    ]
    input_df = materialize(
        spark.createDataFrame(rows, "name STRING, id BIGINT, row INT")
    )
    ranked = rank_ids(input_df, "name", "id", ["row"])
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    )
    groups = [[row for row in sorted_rows if row[0] == name] for name in "ab"]
    assert list(map(tuple, ranked.rows.orderBy("name", "position").collect())) == [
        (*row, position, len(group))
        for group in groups
        for position, row in enumerate(group)
    ]
    assert ranked.widest == len(groups[0])


def test_handles_edge_case_rows(spark):
    langs = [None, "", "\0", "z", "é", "\uffff", "😀"]
    rows = [
        (doc_id, None, lang, None, text)
        for doc_id, (lang, text) in enumerate(zip(langs, EDGE_CASE_TEXTS))
    ]
    rows += [
        (None, "a", "z", 1, "b"),
        *[(None,) * 5] * 2,
        *[(3, "-", "z", -1, "1:")] * 2,
        (3, "", "z", 0, ""),
    ]
    conflicting_columns = (
        "leaf",
        "tree",
        "node",
        "label",
        "row",
        "position",
        "root",
        "proof",
    )
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, lit(1))
    )
    assert entries(build_manifest(docs)) == reference_manifest(rows)
    assert verify_copy(build_manifest(docs.limit(0)), docs).collect() == []
    with pytest.raises(InvalidArgumentError):
        build_manifest(docs, MerkleLayout(arity=1))


def test_single_row_root_equals_leaf_hash_with_custom_layout(spark):
    docs = spark.createDataFrame(
        [(7, 2024, "body")], "doc_id INT, shard INT, html STRING"
    )
    leaf = sha256_hex("4:body")
    assert entries(build_manifest(docs, MerkleLayout(["html"], "shard"))) == [
        (7, "2024", 0, leaf, leaf, leaf, [])
    ]


def test_only_modified_and_missing_rows_fail_verification(spark):
    rows = [(doc_id, "web", "ab"[doc_id % 2], 4, "text") for doc_id in range(9)]
    # Deliberately corrupt the copy: edit one text, move one row to another group, delete one row and insert one.
    edited = (1, "web", "b", 4, "test")
    moved = (2, "web", "b", 4, "text")
    corrupted_df = spark.createDataFrame(
        [rows[0], edited, moved, *rows[4:], (99, "web", "a", 4, "text")], SCHEMA
    )
    manifest_df = materialize(build_manifest(spark.createDataFrame(rows, SCHEMA)))
    results = verify_copy(manifest_df, corrupted_df).orderBy("doc_id").collect()
    assert [row.doc_id for row in results if not row.verified] == [1, 2, 3] and len(
        results
    ) == len(rows)
    assert [row.found_leaf for row in results[:4]] == [
        *map(plain_leaf, (rows[0], edited, moved)),
        None,
    ]
    assert (
        len({row.folded_root for row in results}) == 4
        and results[3].folded_root is None
    )
