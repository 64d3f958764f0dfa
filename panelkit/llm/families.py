"""Exact similarity join within a large group of near-duplicate sets, using their differences from a common centre.

Take any set of ``c`` tokens as the centre. Two sets missing ``m`` and ``n`` of its tokens share ``c - m - n`` tokens,
plus one for each difference they have in common. This has three consequences:

* With ``e`` and ``f`` extra tokens, their similarity is at least ``(c - m - n) / (c + e + f)``. So the ``tight`` sets,
  where ``(c - 2m) / (c + 2e)`` meets the threshold, form a clique. Their links are counted without comparing pairs.
* A token unique to one set can only lower its similarities. Sets are stratified by unique token count, and pairs of
  strata with too many for any link are pruned. This rules out pages that share only a template.
* The remaining pairs are verified by counting shared differences with an inverted index, in equally sized tiles.

The choice of centre affects only the amount of work, never which links are found.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    row_number,
    struct,
)

from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    segment_ids,
    to_list_array,
    to_structs,
)
from panelkit.llm.chosen_path import shingle_sets, rebatch_by_group
from panelkit.llm.frames import partition_by_tile, with_struct_fields
from panelkit.llm.text import batch_texts_by_bytes, sanitize_text
from panelkit.operators.joins import ROWS_PER_SALT
from panelkit.session import get_shuffle_partitions
from panelkit.storage.scratch import materialize

# A family's centre consists of the tokens found in a majority of a sample of this many sets.
CENTRE_SAMPLE_SIZE = 9
# Sets that differ from the centre by more than this fraction of its size fall back to the general search.
MAX_DIFFERENCE = 0.5
NUM_STRATA = 16
# A family id is derived from a bucket: the bucket's size, followed by this many bits of its path.
FAMILY_ID_BITS = 24
# Tile sides are sized to give every task a few tiles, within these limits on sets and difference tokens.
MIN_TILE_SETS = 256
MAX_TILE_SETS = 8_192
MAX_TILE_TOKENS = 1 << 19
TREE_SCHEMA = "id BIGINT, root BIGINT, links BIGINT"
ROUNDING_TOLERANCE = 1e-7


def find_families(members: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the ``family`` and all ``paths`` of each ``id`` in a bucket whose ``size`` exceeds ``max_bucket_size``.

    A set's ``home`` is its largest bucket. Home buckets whose sets share an oversized bucket take the id of the
    largest among them, which merges the buckets that different runs produced for the same group.
    """
    # Taking the max of a packed integer rather than a struct avoids a sort. Colliding buckets just share a centre.
    aggregations = {
        "home": f"max(shiftleft(size, {FAMILY_ID_BITS}) + shiftrightunsigned(path, {64 - FAMILY_ID_BITS}))",
        "paths": "collect_list(path)",
        "crowded": f"collect_list(path) FILTER (WHERE size > {max_bucket_size})",
    }
    sets = materialize(
        members.groupBy("id")
        .agg(*to_aliased_columns(aggregations))
        .filter("size(crowded) > 0")
    )
    homes_by_path = (
        sets.selectExpr("home", "explode(crowded) AS path")
        .groupBy("path")
        .agg(collect_set("home"))
    )
    candidates = homes_by_path.toDF("path", "homes").selectExpr(
        "array_max(homes) AS family", "homes"
    )
    family_ids = (
        candidates.selectExpr("family", "explode(homes) AS home")
        .groupBy("home")
        .agg(F.max("family").alias("family"))
    )
    return _join_on_family(sets, family_ids, "home").select("id", "family", "paths")


def near_centre(sets: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Filter materialized rows with ``id``, ``family`` and ``text`` to those near their family's centre.

    The text is replaced by ``centre_size``, the ``missing`` and ``extra`` tokens, and a ``tight`` flag.
    """

    def compute_differences(texts: pa.Array, centres: Iterator[np.ndarray]) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_words)
        pairs = list(zip(np.split(shingles, offsets[1:-1]), centres))
        missing = [
            np.setdiff1d(centre, tokens, assume_unique=True) for tokens, centre in pairs
        ]
        extra = [
            np.setdiff1d(tokens, centre, assume_unique=True) for tokens, centre in pairs
        ]
        size, num_missing, num_extra = np.array(
            [
                [len(centre) for _, centre in pairs],
                [*map(len, missing)],
                [*map(len, extra)],
            ]
        )
        return to_structs(
            centre_size=size,
            missing=to_list_array(
                sizes_to_offsets(num_missing), np.concatenate(missing).view(np.int64)
            ),
            extra=to_list_array(
                sizes_to_offsets(num_extra), np.concatenate(extra).view(np.int64)
            ),
            tight=similarity_bound(size, num_missing, num_extra) >= threshold,
        )

    @arrow_udf(
        "centre_size BIGINT, missing ARRAY<BIGINT>, extra ARRAY<BIGINT>, tight BOOLEAN"
    )
    def differences_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, centres in batches:
            centre_iter = (
                np.frombuffer(centre.as_py(), np.uint64) for centre in centres
            )
            yield from (
                compute_differences(chunk, centre_iter)
                for chunk in batch_texts_by_bytes(texts)
            )

    with_centres = _join_on_family(
        sets, materialize(_compute_centres(sets, shingle_words))
    )
    diffs = with_struct_fields(
        with_centres, differences_udf.asNondeterministic()(sanitize_text(), "centre")
    ).drop("text", "centre")
    return diffs.filter(
        f"size(missing) + size(extra) <= {MAX_DIFFERENCE} * centre_size"
    )


def similarity_bound(
    centre_size: np.ndarray, missing: np.ndarray, extra: np.ndarray
) -> np.ndarray:
    """Return a bound per set such that the similarity of any two sets is at least the smaller of their bounds."""
    return (centre_size - 2 * missing) / (centre_size + 2 * extra)


def family_links(members: DataFrame, threshold: float) -> DataFrame:
    """Find all links within families, given a materialized ``near_centre`` result with ``copies`` and ``shingles``.

    Rows follow ``TREE_SCHEMA``. A set's link count is the sum of ``links`` over its rows, and each ``root`` is in the
    set's connected component.
    """
    tight_sets = members.filter("tight")
    cliques = tight_sets.groupBy("family").agg(
        F.min("id").alias("root"), F.sum("copies").alias("rows")
    )
    clique_links = _join_on_family(tight_sets, cliques).selectExpr(
        "id", "root", "rows - copies AS links"
    )
    tile_links = _build_difference_tiles(members, threshold).mapInArrow(
        _build_tile_trees, TREE_SCHEMA
    )
    return clique_links.union(tile_links).filter("links > 0")


def _join_on_family(
    sets: DataFrame, lookup: DataFrame, name: str = "family"
) -> DataFrame:
    """Join each set to its family's row. The join key encodes the size, so large families are salted without a count."""
    max_salts = 4 * get_shuffle_partitions(sets.sparkSession)
    num_salts = f"least(1 + shiftright({name}, {FAMILY_ID_BITS}) DIV {ROWS_PER_SALT}, {max_salts})"
    replicated = with_columns(
        lookup, {"salt": f"explode(sequence(0, {num_salts} - 1))"}
    )
    return (
        with_columns(sets, {"salt": f"pmod(id, {num_salts})"})
        .join(replicated, [name, "salt"])
        .drop("salt")
    )


def _compute_centres(sets: DataFrame, shingle_words: int) -> DataFrame:
    def get_majority_tokens(texts: pa.ListScalar) -> bytes:
        tokens, counts = np.unique(
            shingle_sets(texts.values, shingle_words)[0], return_counts=True
        )
        return tokens[2 * counts > len(texts)].tobytes()

    @arrow_udf("binary")
    def centre_udf(text_lists: pa.Array) -> pa.Array:
        return pa.array(map(get_majority_tokens, text_lists), pa.binary())

    # Spark also applies the rank limit before the shuffle, so no task receives a whole family.
    ranked = sets.withColumn(
        "rank", row_number().over(Window.partitionBy("family").orderBy("id"))
    )
    sampled = ranked.filter(col("rank") <= CENTRE_SAMPLE_SIZE)
    texts_by_family = materialize(
        sampled.groupBy("family").agg(collect_list(sanitize_text()).alias("texts"))
    )
    return texts_by_family.select("family", centre_udf("texts").alias("centre"))


def _build_difference_profiles(members: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's ``tokens`` (the differences it may share with another set) and its link thresholds.

    Two sets are linked if they share at least as many tokens as the sum of their ``need`` values. This is impossible
    if either has more ``private`` tokens than the other's ``tolerance``.
    """
    by_token = members.selectExpr("family", "id", "explode(extra) AS token").groupBy(
        "family", "token"
    )
    unique_tokens = by_token.agg(
        F.min("id").alias("id"), count("*").alias("holders")
    ).filter("holders = 1")
    sets = members.join(
        unique_tokens.groupBy("id").agg(collect_list("token").alias("lone")),
        "id",
        "left",
    )
    profile = {
        "private": "size(lone)",
        "tokens": "concat(missing, array_except(extra, lone))",
        "need": f"{threshold / (1 + threshold)}D * shingles - centre_size / 2 + size(missing) - {ROUNDING_TOLERANCE}D",
        "tolerance": f"(shingles - size(lone)) / {threshold}D - shingles + {ROUNDING_TOLERANCE}D",
        "stratum": f"2 * ({NUM_STRATA} * size(lone) DIV centre_size) + INT(tight)",
    }
    return with_columns(sets, {"lone": "coalesce(lone, array())"}).select(
        "id", "family", "copies", "tight", *to_aliased_columns(profile)
    )


def _build_difference_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Replicate each set to the tiles that pair it with every block of the strata it could link to."""
    profiles = materialize(_build_difference_profiles(members, threshold))
    num_partitions = get_shuffle_partitions(members.sparkSession)
    target_size = f"count(*) / sqrt({4 * num_partitions})"
    block_size = f"greatest({MIN_TILE_SETS}, least({MAX_TILE_SETS}, {target_size}))"
    aggregations = {
        "private": "min(private)",
        "tolerance": "max(tolerance)",
        "blocks": f"ceil(greatest(count(*) / {block_size}, sum(size(tokens)) / {MAX_TILE_TOKENS}))",
    }
    strata = profiles.groupBy("family", "stratum", "tight").agg(
        *to_aliased_columns(aggregations)
    )
    with_offsets = with_columns(
        strata,
        {"start": "sum(blocks) OVER (PARTITION BY family ORDER BY stratum) - blocks"},
    )
    family_strata = with_offsets.groupBy("family").agg(
        collect_list(struct("*")).alias("strata")
    )

    can_link = "NOT (tight AND one.tight) AND one.private <= tolerance AND private <= one.tolerance"
    block_ids = "sequence(one.start, one.start + one.blocks - 1)"
    block_pairs = {
        "own": "transform(filter(strata, one -> one.stratum = stratum), one -> one.start + pmod(id, one.blocks))[0]",
        "other": f"explode(flatten(transform(filter(strata, one -> {can_link}), one -> {block_ids})))",
    }
    return partition_by_tile(
        with_columns(_join_on_family(profiles, family_strata), block_pairs),
        ["family"],
        ["id", "copies", "need", "tokens"],
        num_partitions,
    )


def _build_tile_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        for tile in map(batch.slice, offsets, np.diff(offsets)):
            sides = tile["side"].to_numpy()
            probe_side = tile.filter(sides <= 0)
            build_side = tile.filter(sides >= 0)
            if len(probe_side) and len(build_side):
                yield from _link_sides(probe_side, build_side, same=not sides[0])


def _link_sides(
    probe_side: pa.RecordBatch, build_side: pa.RecordBatch, same: bool
) -> Iterator[pa.RecordBatch]:
    """Link probe-side sets to build-side sets and merge their connected components. ``same`` marks a self-join."""
    offsets, tokens = from_list_array(build_side["tokens"])
    order = np.argsort(tokens)
    build_rows = segment_ids(offsets)[order]
    search = partial(np.searchsorted, tokens[order])
    offsets, tokens = from_list_array(probe_side["tokens"])
    postings = [
        build_rows[start:end]
        for start, end in zip(search(tokens).tolist(), search(tokens, "right").tolist())
    ]

    ids, copies, min_overlaps = (
        build_side[name].to_numpy() for name in ("id", "copies", "need")
    )
    components = np.arange(len(ids))
    build_links = np.zeros(len(ids), np.int64)
    first_match, probe_links = np.zeros((2, len(probe_side)), np.int64)
    for row, (min_overlap, weight) in enumerate(
        zip(probe_side["need"].to_numpy(), probe_side["copies"].to_numpy())
    ):
        token_matches = np.concatenate(
            [build_rows[:0], *postings[offsets[row] : offsets[row + 1]]]
        )
        is_linked = (
            np.bincount(token_matches, minlength=len(ids)) >= min_overlaps + min_overlap
        )
        if same:
            is_linked[row] = True
        if len(hits := np.flatnonzero(is_linked)):
            first_match[row], probe_links[row] = (
                hits[0],
                copies[hits].sum() - same * weight,
            )
            build_links[hits] += weight
            if (to_merge := components[hits]).min() < to_merge.max():
                components[
                    np.bincount(to_merge, minlength=len(ids))[components] > 0
                ] = to_merge.min()
    yield pa.record_batch(
        {
            "id": probe_side["id"],
            "root": ids[components[first_match]],
            "links": probe_links,
        }
    )
    if not same:
        yield pa.record_batch(
            {"id": ids, "root": ids[components], "links": build_links}
        )
