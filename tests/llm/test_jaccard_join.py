"""Tests for the Chosen Path similarity join, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelkit.llm import chosen_path, components, families, jaccard_join, queries
from panelkit.llm.arrays import mix64
from panelkit.llm.components import component_roots
from panelkit.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
)
from panelkit.operators import joins
from panelkit.storage.scratch import materialize
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_text,
)
from tests.support import session_settings


def brute_force_similar_pairs(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def compute_components_and_degrees(num_nodes, edges):
    component_ids = np.arange(num_nodes)
    degrees = np.zeros(num_nodes, int)
    for pair in map(list, edges):
        component_ids[np.isin(component_ids, component_ids[pair])] = component_ids[
            pair
        ].min()
        degrees[pair] += 1
    return list(zip(component_ids, degrees))


def test_links_match_brute_force_for_dense_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    rng = random.Random(3)
    base = random_text(0, 150).split()
    chain_words = random_text(1, 700).split()
    variants = [
        " ".join(word if rng.random() > 0.012 else f"x{n}" for word in base) + f" y{n}"
        for n in range(70)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    shared_prefix_texts = [
        f"{random_text(2, 60)} {random_text(100 + n, 40)}" for n in range(150)
    ]
    at_threshold = [random_text(3, 44), random_text(3, 54)]
    below_threshold = [random_text(4, 43), random_text(4, 53)]
    texts = [*variants, *chain, *shared_prefix_texts, *at_threshold, *below_threshold]
    rng.shuffle(texts)
    expected = brute_force_similar_pairs(texts)

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        links = link_documents(
            documents(spark, texts), SimilarityConfig(small_bucket=8, recall=0.99999)
        )
        assert {
            (row.doc_a, row.doc_b): row.jaccard for row in links.pairs.collect()
        } == expected
    assert [
        row[1:3] for row in collect_sorted_by_doc_id(links.documents)
    ] == compute_components_and_degrees(len(texts), expected)
    assert 0.8 in expected.values()


def replace_random_words(words, num_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"x{seed}" if pos in positions else word for pos, word in enumerate(words)
    )


def test_tight_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def assert_no_batches(_, batches):
        assert not list(batches)
        yield from ()

    monkeypatch.setattr(jaccard_join, "_likely_partners", assert_no_batches)
    base = random_text(0, 200).split()
    links = link_documents(
        documents(spark, [replace_random_words(base, 1, seed) for seed in range(3_000)])
    )
    assert [row[1:3] for row in collect_sorted_by_doc_id(links.documents)] == [
        (0, 2_999)
    ] * 3_000


def test_cliques_preserve_links_to_near_duplicates_exact_duplicates_and_other_cliques(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    base = random_text(0, 150).split()
    other_base = random_text(1, 150).split()
    texts = [
        replace_random_words(words, num_edits, 1_000 * family + seed)
        for family, words in enumerate(
            [base, [*base[:-7], *other_base[:7]], other_base]
        )
        for seed, num_edits in enumerate([1] * 40 + [2, 3, 4] * 4)
    ]
    texts += texts[::7]
    expected = compute_components_and_degrees(
        len(texts), brute_force_similar_pairs(texts)
    )
    links = link_documents(
        documents(spark, texts), SimilarityConfig(small_bucket=8, recall=0.99999)
    )
    assert [row[1:3] for row in collect_sorted_by_doc_id(links.documents)] == expected


def test_large_loose_cluster_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 64)
    monkeypatch.setattr(families, "MIN_TILE_SETS", 100)
    monkeypatch.setattr(families, "ROWS_PER_SALT", 50)
    base = random_text(0, 200).split()
    variant = [*base[:90], *random_text(1, 12).split(), *base[100:]]
    texts = [
        replace_random_words(
            variant if seed % 5 == 0 else base, [1, 2, 3, 3, 3, 4, 6][seed % 7], seed
        )
        for seed in range(900)
    ]
    texts += texts[::50]
    expected = compute_components_and_degrees(
        len(texts), brute_force_similar_pairs(texts)
    )
    assert [
        row[1:3]
        for row in collect_sorted_by_doc_id(
            link_documents(documents(spark, texts)).documents
        )
    ] == expected
    assert (
        len({component_id for component_id, _ in expected}) > 50
        and len({degree for _, degree in expected}) > 50
    )


def test_documents_sharing_only_a_template_are_not_compared(spark):
    texts = [
        f"{random_text(0, 200)} {random_text(seed, 40)}" for seed in range(1, 600)
    ] + [random_text(0, 200)]
    shingle_counts = [len(text.split()) - 4 for text in texts]
    sets_df = documents(spark, texts, shingles=shingle_counts).selectExpr(
        "doc_id AS id", "0L AS family", "1L AS copies", "*"
    )
    members_df = materialize(families.near_centre(sets_df, 0.8, 5))
    pair_counts_df = (
        families._build_difference_tiles(members_df, 0.8)
        .groupBy("tile")
        .agg(expr("count_if(side < 1) * count_if(side > -1)"))
    )
    assert sum(num_pairs for _, num_pairs in pair_counts_df.collect()) == 599
    assert (
        families.family_links(members_df, 0.8).agg(F.sum("links")).first()[0] == 2 * 599
    )


def test_similarity_lower_bound_holds_for_any_centre():
    def similarity_bound(tokens, centre):
        return families.similarity_bound(
            len(centre),
            len(np.setdiff1d(centre, tokens)),
            len(np.setdiff1d(tokens, centre)),
        )

    rng = np.random.default_rng(4)
    for flip_prob in np.linspace(0, 0.5, 500):
        centre, left, right = (
            np.flatnonzero((np.arange(60) < 40) ^ (rng.random(60) < flip_prob))
            for _ in range(3)
        )
        similarity = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
        assert similarity >= min(
            similarity_bound(left, centre), similarity_bound(right, centre)
        )


def test_planned_runs_meet_target_recall_at_similarity_threshold():
    num_pairs, depth = 1500, 6
    tokens = np.random.default_rng(5).integers(0, 2**63, (num_pairs, 100), np.uint64)
    shingles = np.stack([tokens[:, :90], tokens[:, 10:]], axis=1).ravel()
    signatures = chosen_path.minhash_signatures(
        shingles, 90 * np.arange(2 * num_pairs + 1), seed=1
    )
    num_runs, max_hamming_distance = chosen_path.plan_runs(0.8, depth, recall=0.9)
    roots = np.tile(mix64(np.arange(num_runs, dtype=np.uint64)), 2 * num_pairs)
    set_ids, paths = chosen_path.split_buckets(
        signatures, np.arange(2 * num_pairs).repeat(num_runs), roots, depth, 0.8
    )
    left, right = (
        set(zip(set_ids[set_ids % 2 == side] // 2, paths[set_ids % 2 == side]))
        for side in (0, 1)
    )
    sketches = chosen_path.one_bit_sketches(signatures).view(np.uint64)
    passes_sketch_filter = (
        np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(1) <= max_hamming_distance
    )
    assert (
        0.9
        <= passes_sketch_filter[list({pair for pair, _ in left & right})].sum()
        / num_pairs
        < 0.99
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two  words",
        "two\nWORDS",
        "two words",
        "two words",
        "unnamed",
        "two words",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, 21, 21, None, None]
    return documents(
        spark, texts, doc_id=ids, id=texts, signature=ids, row_key=ids, first=ids
    )


def test_handles_edge_case_rows(odd_docs):
    singletons = [
        (doc_id, 0) for doc_id in range(len(BLANK_TEXTS), len(EDGE_CASE_TEXTS))
    ]
    rows = [
        row[1:3] for row in collect_sorted_by_doc_id(link_documents(odd_docs).documents)
    ]
    assert rows[:-2] == [*[(0, 2)] * 3, *singletons, *[(20, 4)] * 4] and set(
        rows[-2:]
    ) == {(None, 0), (20, 4)}
    assert link_documents(odd_docs.limit(0)).documents.collect() == []


def test_deduplication_keeps_exactly_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs.union(odd_docs))
    assert deduplicated_df.columns == odd_docs.columns
    assert [row.doc_id for row in collect_sorted_by_doc_id(deduplicated_df)] == [
        0,
        *range(len(BLANK_TEXTS), len(EDGE_CASE_TEXTS)),
        20,
        None,
    ]


def test_connected_components_of_long_path_and_skewed_star_graphs(spark, monkeypatch):
    for module in (components, joins):
        monkeypatch.setattr(module, "ROWS_PER_SALT", 20)
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (500, 500),
    ]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )


def test_query_matches_brute_force(spark, tiny_dir):
    texts = read_input_as_pandas(tiny_dir).sort_values("doc_id").text.tolist()
    rows = collect_sorted_by_doc_id(queries.near_duplicate_classes(spark, tiny_dir))
    assert [row[1:] for row in rows] == compute_components_and_degrees(
        len(texts), brute_force_similar_pairs(texts)
    )
