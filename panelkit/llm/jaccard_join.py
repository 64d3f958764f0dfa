"""Find near-duplicate documents with a chosen-path Jaccard similarity join on word shingle sets.

1. Deduplicate identical shingle sets to one representative, so exact duplicates add no further cost.
2. Recursively split the sets into buckets on sampled tokens, with enough independent runs to reach the target
   recall. Stop splitting a bucket once it is small or its sets are too similar to be separated.
3. In large buckets, group sets near a common centre into a family and link them from their differences to the centre.
4. Compare the 128-bit sketches of all remaining pairs in each final bucket, tiling large buckets.
5. Verify candidate pairs on their full sets. Each set belongs to one block and each block pair to one tile, so a link
   is counted once even if several runs find it. Tiles emit link counts and spanning trees rather than pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from panelkit.functions.frames import create_local_dataframe
from panelkit.llm import chosen_path
from panelkit.llm.arrays import (
    from_list_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    run_offsets,
    to_list_array,
    to_structs,
)
from panelkit.llm.components import component_roots
from panelkit.llm.families import TREE_SCHEMA, family_links, find_families, near_centre
from panelkit.llm.frames import (
    bloom_semi_join,
    require,
    temp_column_name,
    bloom_anti_join,
    partition_by_tile,
    with_struct_fields,
)
from panelkit.llm.text import from_bytes, apply_text_udf, to_bytes
from panelkit.operators.joins import look_up
from panelkit.storage.scratch import materialize, materialize_steps

# Paths depend only on a set's own tokens, so a task can expand this many levels before Spark counts bucket sizes.
LEVELS_PER_ROUND = 3
# Stop splitting a bucket once its mean similarity reaches this fraction of the threshold.
DENSE_SHARE = 0.8
# Approximate maximum number of sets and shingles on one side of a tile.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19
FAMILY_MEMBER_SCHEMA = "id BIGINT, row_key BIGINT, copies BIGINT, shingles BIGINT, family BIGINT, paths ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for the Jaccard similarity join.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.
    Text is lowercased and split on ASCII whitespace. Every reported link is verified exactly. A pair at the threshold
    is found with probability at least ``recall``, which increases with similarity. Buckets of up to ``small_bucket``
    sets, and any that remain after ``rounds`` rounds, are searched by brute force.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 250
    rounds: int = 4
    seed: int = 42


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The result of a similarity join. Each DataFrame is evaluated lazily.

    ``documents`` has one row per input row: ``doc_id``; ``representative``, the smallest id with the same shingle set;
    ``class_id``, the smallest id in its cluster (connected component); and ``n_links``, the number of other rows it is
    linked to, including exact duplicates.
    ``pairs`` has ``doc_a``, ``doc_b`` and ``jaccard`` for every link between two representatives, making it the only
    output that is quadratic in family size. ``survivors`` has the ``row_key`` of the first row in each cluster, and
    ``contested`` has the ``row_key`` of every row with at least one link.
    """

    documents: DataFrame
    pairs: DataFrame
    survivors: DataFrame
    contested: DataFrame


def link_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Self-join a corpus on Jaccard similarity and cluster the near-duplicates.

    Texts shorter than one shingle match only texts with the same words, so null, empty and blank texts form a single
    cluster. Repeated rows count as exact duplicates. A null ``doc_id`` sorts last.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns empty results.
    """
    require(
        0 < similarity.threshold <= 1 and 0 < similarity.recall < 1,
        "threshold and recall must be shares.",
    )
    require(
        min(similarity.shingle_words, similarity.rounds) >= 1,
        "shingle_words and rounds must be at least 1.",
    )
    runs, max_bits = chosen_path.plan_runs(
        similarity.threshold, similarity.rounds * LEVELS_PER_ROUND, similarity.recall
    )
    texts = docs.select("doc_id", _row_key().alias("row_key"), "text")
    fingerprints = materialize(
        with_struct_fields(texts, _fingerprint(similarity)).drop("text")
    )
    sets = materialize(
        fingerprints.groupBy("id").agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"),
            count("*").alias("copies"),
            *(
                first(name).alias(name)
                for name in ("shingles", "low", "high", "signature")
            ),
        )
    )

    members = materialize_steps(
        sets, [partial(_build_final_buckets, runs=runs, similarity=similarity)]
    )
    family_members, trees = _build_families(members, sets, texts, similarity)
    tiles = _build_tiles(
        _with_row_keys(
            materialize(
                _assign_candidate_blocks(members, sets, family_members, max_bits)
            ),
            sets,
        ),
        texts,
        similarity.shingle_words,
    )
    tree_edges = trees.union(
        tiles.mapInArrow(partial(_build_tile_trees, similarity.threshold), TREE_SCHEMA)
    )
    trees = materialize(
        tree_edges.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )
    tile_pairs, family_pairs = (
        tiles_df.mapInArrow(
            partial(_find_similar_pairs, similarity.threshold),
            "a BIGINT, b BIGINT, jaccard DOUBLE",
        )
        for tiles_df in (
            tiles,
            _build_tiles(
                _assign_family_blocks(family_members), texts, similarity.shingle_words
            ),
        )
    )

    clusters = materialize_steps(trees, [partial(_assign_duplicate_classes, sets)])
    documents = look_up(
        fingerprints.select("id", "doc_id", "row_key"), clusters, ["id"], ["row_key"]
    )
    return SimilarityJoinResult(
        documents.selectExpr(
            "doc_id",
            "leader.doc_id AS class_id",
            "n_links",
            "first.doc_id AS representative",
        ),
        _to_document_pairs(tile_pairs.union(family_pairs), sets),
        clusters.filter("first = leader").select("first.row_key"),
        documents.filter("n_links > 0").select("row_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Ties are broken by a hash of the row's columns. Clusters are computed by ``link_documents``.
    Most rows with no duplicates pass through without a shuffle.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    join_result = link_documents(docs, similarity)
    keyed_docs = docs.withColumn(key_col, _row_key())
    duplicate_keys = materialize(join_result.contested.toDF(key_col))
    window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct("*").dropFields("text")))
    )
    distinct_docs = (
        bloom_semi_join(keyed_docs, duplicate_keys, key_col)
        .withColumn(rank_col, row_number().over(window))
        .filter(f"{rank_col} = 1")
    )
    canonical_docs = distinct_docs.join(
        join_result.survivors.toDF(key_col), key_col, "left_semi"
    ).drop(rank_col)
    return (
        bloom_anti_join(keyed_docs, duplicate_keys, key_col)
        .unionByName(canonical_docs)
        .drop(key_col)
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _fingerprint(similarity: SimilarityConfig) -> Column:
    shingle_words = similarity.shingle_words
    seed = similarity.seed

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingles, offsets = chosen_path.shingle_sets(texts, shingle_words)
        signatures = chosen_path.minhash_signatures(shingles, offsets, seed)
        low, high = chosen_path.one_bit_sketches(signatures).T
        packed = from_bytes(
            signatures.view(np.uint8).ravel(),
            np.arange(len(offsets)) * signatures[0].nbytes,
        )
        ids = chosen_path.hash_sets(shingles, offsets)
        return to_structs(
            id=ids, shingles=np.diff(offsets), low=low, high=high, signature=packed
        )

    return apply_text_udf(
        compute_fingerprints,
        "id BIGINT, shingles BIGINT, low BIGINT, high BIGINT, signature BINARY",
    )


def _build_final_buckets(
    sets: DataFrame, runs: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``path``, ``id`` and bucket ``size`` for each member of a final bucket with at least two sets."""
    root_paths = mix64(
        np.arange(runs, dtype=np.uint64) + np.uint64(similarity.seed)
    ).view(np.int64)
    frontier = sets.select(
        "id", "signature", lit(root_paths.tolist()).cast("array<bigint>").alias("paths")
    )
    final_buckets = []
    for rounds_left in reversed(range(similarity.rounds)):
        members = materialize(
            frontier.mapInArrow(
                partial(_split_bucket_batches, similarity.threshold),
                "path BIGINT, id BIGINT",
            )
        )
        bucket_sizes = (
            members.groupBy("path").agg(count("*").alias("size")).filter("size > 1")
        )
        if not final_buckets:
            # Most sets have no near-duplicates, so prune first-round memberships with a Bloom filter before the join.
            members = bloom_semi_join(
                members, bucket_sizes := materialize(bucket_sizes), "path"
            )
        buckets = materialize(members.join(bucket_sizes, "path"))
        large_buckets = buckets.filter(col("size") > similarity.small_bucket)
        paths_to_split = (
            materialize(_find_paths_to_split(large_buckets, sets, similarity.threshold))
            if rounds_left and large_buckets.take(1)
            else None
        )
        if paths_to_split is None or paths_to_split.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, buckets)
        final_buckets.append(buckets.join(paths_to_split, "path", "left_anti"))
        paths_by_set = (
            large_buckets.join(paths_to_split, "path", "left_semi")
            .groupBy("id")
            .agg(collect_list("path").alias("paths"))
        )
        frontier = sets.select("id", "signature").join(paths_by_set, "id")


def _split_bucket_batches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = (
            to_bytes(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)
        )
        offsets, paths = from_list_array(batch["paths"])
        set_indices = segment_ids(offsets)
        paths = paths.view(np.uint64)
        set_indices, paths = chosen_path.split_buckets(
            signatures, set_indices, paths, LEVELS_PER_ROUND, threshold
        )
        yield pa.record_batch(
            {"path": paths.view(np.int64), "id": batch["id"].take(set_indices)}
        )


def _find_paths_to_split(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the paths of buckets with low enough mean similarity to split, estimated from sketch bit frequencies."""
    agreement_sql = " + ".join(
        f"pow(2 * sum(getbit(low, {bit})) / count(*) - 1, 2)" for bit in range(64)
    )
    mean_similarities = (
        members.join(sets.select("id", "low"), "id")
        .groupBy("path")
        .agg(expr(f"({agreement_sql}) / 64 AS similarity"))
    )
    return mean_similarities.filter(col("similarity") < DENSE_SHARE * threshold).select(
        "path"
    )


def _with_row_keys(selected_sets: DataFrame, sets: DataFrame) -> DataFrame:
    """Add copy counts, shingle counts and the ``row_key`` used to look up each set's text, then materialize."""
    return materialize(
        selected_sets.join(
            sets.select("id", "first.row_key", "copies", "shingles"), "id"
        )
    )


def _with_texts(keyed_sets: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        bloom_semi_join(texts, keyed_sets, "row_key")
        .dropDuplicates(["row_key"])
        .join(keyed_sets, "row_key")
    )


def _build_families(
    members: DataFrame, sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return the sets assigned to a ``family`` and the links within each family."""
    if members.filter(col("size") > BLOCK_SETS).isEmpty():
        return create_local_dataframe(
            sets.sparkSession, [], FAMILY_MEMBER_SCHEMA
        ), create_local_dataframe(sets.sparkSession, [], TREE_SCHEMA)
    steps = [
        lambda buckets: _with_texts(
            _with_row_keys(find_families(buckets, BLOCK_SETS), sets), texts
        ),
        partial(
            near_centre,
            threshold=similarity.threshold,
            shingle_words=similarity.shingle_words,
        ),
    ]
    family_members = materialize_steps(members, steps)
    return family_members, family_links(family_members, similarity.threshold)


def _assign_family_blocks(family_members: DataFrame) -> DataFrame:
    """Assign blocks for an all-pairs comparison within each family, for callers that need pairwise similarities."""
    n_blocks = expr(
        f"ceil(greatest(count(*) / {BLOCK_SETS}, sum(shingles) / {BLOCK_SHINGLES})) AS blocks"
    )
    partners_sql = "transform(sequence(0, blocks - 1), number -> xxhash64(family, number)) AS partners"
    with_block_counts = family_members.join(
        family_members.groupBy("family").agg(n_blocks), "family"
    )
    return with_block_counts.selectExpr(
        "id",
        "row_key",
        "copies",
        "xxhash64(family, pmod(id, blocks)) AS block",
        partners_sql,
    )


def _find_mixed_buckets(members: DataFrame, family_members: DataFrame) -> DataFrame:
    """Return each set's ``buckets``, excluding those whose members all belong to one family.

    Each bucket includes its largest family (``core``) and the number of sets ``inside`` and ``outside`` that family.
    """
    family_paths = family_members.select("family", explode("paths").alias("path"))
    family_counts = family_paths.groupBy("path", "family").agg(
        count("*").alias("inside")
    )
    largest_families = (
        family_counts.groupBy("path")
        .agg(expr("max((inside, family AS core)) AS largest"))
        .select("path", "largest.*")
    )
    return (
        members.join(largest_families, "path", "left")
        .fillna({"inside": 0})
        .filter("inside < size")
        .groupBy("id")
        .agg(
            expr(
                "collect_list((size, path, core, inside, size - inside AS outside)) AS buckets"
            )
        )
    )


def _assign_candidate_blocks(
    members: DataFrame, sets: DataFrame, family_members: DataFrame, max_bits: int
) -> DataFrame:
    """Return each set with candidates outside its family, with its ``block`` and the candidates' blocks (``partners``).

    Blocks are derived from each set's largest bucket, so similar sets tend to be co-located. Each family gets
    dedicated blocks. A bucket's largest family gets dedicated partitions, which are never compared with each other.
    """
    weight_sql = (
        f"greatest(1 / {BLOCK_SETS}, pow(2, ceil(log2(shingles))) / {BLOCK_SHINGLES})"
    )
    with_blocks = (
        _find_mixed_buckets(members, family_members)
        .join(sets.select("id", "shingles", "low", "high"), "id")
        .join(family_members.select("id", "family"), "id", "left")
        .withColumn("home", array_max("buckets"))
        .withColumn(
            "blocks",
            expr(
                f"ceil(IF(family = home.core, home.inside, home.outside) * {weight_sql})"
            ),
        )
        .withColumn(
            "block", expr("xxhash64(home.path, blocks, pmod(id, blocks), family)")
        )
        .selectExpr(
            "id",
            "block",
            "low",
            "high",
            "coalesce(family, 0) AS family",
            "inline(buckets)",
        )
        .selectExpr(
            "*",
            f"ceil(outside / {BLOCK_SETS}) AS parts",
            f"ceil(inside / {BLOCK_SETS}) AS core_parts",
        )
    )
    tile_rows = with_blocks.selectExpr(
        "*",
        "IF(family = core, parts + pmod(block, core_parts), pmod(block, parts)) AS own",
        "explode(sequence(0, parts + IF(family = core, 0, core_parts) - 1)) AS other",
    )
    candidates = partition_by_tile(
        tile_rows, ["path"], ["block", "id", "low", "high", "family"]
    ).mapInArrow(
        partial(_likely_partners, max_bits),
        "id BIGINT, block BIGINT, partners ARRAY<BIGINT>",
    )
    return candidates.groupBy("id", "block").agg(
        expr("array_distinct(flatten(collect_set(partners))) AS partners")
    )


def _likely_partners(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in chosen_path.rebatch_by_group(batches, "tile"):
        sides, blocks, lows, highs = (
            batch[name].to_numpy() for name in ("side", "block", "low", "high")
        )
        families = batch["family"].to_numpy()
        rows = []
        partners = []
        for tile in map(slice, offsets, offsets[1:]):
            low = lows[tile].view(np.uint64)
            high = highs[tile].view(np.uint64)
            candidate_mask = (
                np.bitwise_count(low[:, None] ^ low)
                + np.bitwise_count(high[:, None] ^ high)
                <= max_bits
            )
            candidate_mask &= chosen_path.tile_pair_mask(sides[tile])
            if (family := families[tile]).any():
                candidate_mask &= (family[:, None] != family) | (family == 0)
            if candidate_mask.any():
                block_starts = run_offsets(blocks[tile])[:-1]
                row_indices, block_indices = np.nonzero(
                    np.logical_or.reduceat(candidate_mask, block_starts, axis=1)
                )
                rows.append(tile.start + row_indices)
                partners.append(blocks[tile][block_starts[block_indices]])
        if rows:
            candidate_rows, counts = np.unique(np.concatenate(rows), return_counts=True)
            partner_lists = to_list_array(
                sizes_to_offsets(counts), np.concatenate(partners)
            )
            yield batch.select(["id", "block"]).take(candidate_rows).append_column(
                "partners", partner_lists
            )


def _build_tiles(
    block_assignments: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Build a tile of full shingle sets for each block pair. Shingles are recomputed only for the assigned sets."""

    def compute_shingles(text_batch: pa.Array) -> pa.Array:
        shingles, offsets = chosen_path.shingle_sets(text_batch, shingle_words)
        return from_bytes(shingles.view(np.uint8), 8 * offsets)

    shingled = _with_texts(block_assignments, texts).withColumn(
        "shingles", apply_text_udf(compute_shingles, "binary")
    )
    tile_rows = shingled.selectExpr(
        "id", "copies", "shingles", "block AS own", "explode(partners) AS other"
    )
    return partition_by_tile(tile_rows, [], ["id", "copies", "shingles"])


def _iter_tile_similarities(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and similarity matrix, with pairs that belong to other tiles masked to 0."""
    data, set_offsets = to_bytes(batch["shingles"])
    shingles = data.view(np.uint64)
    set_offsets = set_offsets // 8
    sides = batch["side"].to_numpy()
    for start, end in zip(offsets, offsets[1:]):
        sets = (
            shingles[set_offsets[start] : set_offsets[end]],
            set_offsets[start : end + 1] - set_offsets[start],
        )
        yield slice(start, end), chosen_path.jaccard_matrix(
            *sets
        ) * chosen_path.tile_pair_mask(sides[start:end])


def _build_tile_trees(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in chosen_path.rebatch_by_group(batches, "tile"):
        ids = batch["id"].to_numpy()
        copies = batch["copies"].to_numpy()
        roots = np.empty_like(ids)
        link_counts = np.empty_like(ids)
        for tile, similarities in _iter_tile_similarities(batch, offsets):
            adjacency = similarities >= threshold
            roots[tile], link_counts[tile] = (
                ids[tile][chosen_path.local_component_roots(adjacency)],
                adjacency @ copies[tile],
            )
        yield pa.record_batch({"id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )


def _find_similar_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in chosen_path.rebatch_by_group(batches, "tile"):
        ids = batch["id"].to_numpy()
        for tile, similarities in _iter_tile_similarities(batch, offsets):
            a, b = np.nonzero(np.triu(similarities >= threshold))
            yield pa.record_batch(
                {"a": ids[tile][a], "b": ids[tile][b], "jaccard": similarities[a, b]}
            )


def _to_document_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    doc_ids = sets.select("id", "first.doc_id")
    doc_pairs = pairs.join(doc_ids.toDF("a", "one"), "a").join(
        doc_ids.toDF("b", "two"), "b"
    )
    sorted_ids = array_sort(array("one", "two"))
    return doc_pairs.select(
        sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
    )


def _assign_duplicate_classes(sets: DataFrame, trees: DataFrame) -> DataFrame:
    """Return each set's ``first`` row, its cluster's canonical row (``leader``) and its per-row ``n_links``."""
    linked_sets = materialize(
        trees.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(sets.select("id", "first"), "id")
        .join(
            component_roots(trees.select("id", "root")).toDF("id", "root"), "id", "left"
        )
        .withColumn("root", coalesce("root", "id"))
    )
    with_leaders = look_up(
        linked_sets,
        linked_sets.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
        ["id"],
    )
    return sets.join(
        with_leaders.select("id", "links", "leader"), "id", "left"
    ).selectExpr(
        "id",
        "first",
        "coalesce(leader, first) AS leader",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
