"""Build and verify Merkle manifests: a root hash for the whole dataset and an inclusion proof for each row.

Rows are hashed map-side, so no text is shuffled. Rank queries on id bitmaps assign each leaf a position in its
group's tree. The position maps to a tile (a bounded subtree) and a slot in it. Each tile is reduced several levels at
once, and the tile roots feed the next layer of tiles. Proofs propagate down through the same tiles, so the suffix
shared by a tile's rows is shuffled only once. No task holds more than one tile of a group, regardless of group size.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import array_of
from panelkit.llm.bitmap_rank import rank_ids
from panelkit.llm.frames import let, require
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_row_index
from panelkit.storage.scratch import materialize

# A tile spans as many tree levels as fit in this many slots, with a minimum of one level.
TILE_SLOTS = 64
PROOF_TYPE = "ARRAY<STRUCT<before: STRING, after: STRING>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Defines how rows map to a Merkle tree. All hashes are SHA-256, encoded and concatenated as lowercase hex.

    A leaf hashes the row's ``fields``, each encoded as ``-`` if null and otherwise as its UTF-8 byte length, ``:``
    and its text. Each value of the ``group`` column has its own tree, with leaves sorted by ``doc_id``. Each chunk of
    ``arity`` nodes, including a shorter final chunk, is hashed into a parent until one node remains. The groups'
    subroots form the top tree in the same way, sorted bytewise by group with null first.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 2

    def leaf(self) -> Column:
        """Return the expression that computes a row's leaf hash."""
        values = [col(name).cast("string") for name in self.fields]
        length_prefixed = [
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        ]
        return sha2(
            concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256
        )


def build_manifest(docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> DataFrame:
    """Return ``doc_id``, ``subtree``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    ``subtree`` is the row's group as a string, and ``position`` is its zero-based index in that group. The proof has
    one step per level from leaf to root, with the siblings ``before`` and ``after`` the path; either may be empty. A
    single leaf is its own subroot, and a single subroot is the root. Null and empty values hash differently, and null
    forms its own group. Null ids sort first. Rows with equal ids, including duplicates, get separate leaves ordered
    by hash. Other columns are ignored, and empty input yields empty output.
    """
    require(
        layout.arity >= 2 and len(layout.fields) > 0,
        "A layout needs a field and an arity of at least 2.",
    )
    # Encode groups as bytes with a marker prefix so the join key is never null and sorts independently of collation.
    group_bytes = col(layout.group).cast("string").cast("binary")
    tree_key = coalesce(concat(lit(b"\x01"), group_bytes), lit(b"\x00"))
    row_id = monotonically_increasing_id()
    leaves = materialize(
        docs.select(tree_key, "doc_id", layout.leaf(), row_id).toDF(
            "tree", "label", "node", "row"
        )
    )
    ranked = rank_ids(leaves, "tree", "label", ties=["node", "row"])
    return _with_proofs(
        ranked.rows, ranked.widest, layout.arity, partial(_build_top_tree, layout.arity)
    ).selectExpr(
        "label AS doc_id",
        "IF(tree = X'00', NULL, STRING(substring(tree, 2))) AS subtree",
        "position",
        "node AS leaf",
        "roots[0] AS subroot",
        "roots[1] AS root",
        "proof",
    )


def compute_root_from_proof(leaf_col: str = "leaf") -> Column:
    """Compute the root hash from a leaf hash and the ``proof`` column. The result is null if the leaf is null."""
    return expr(
        f"aggregate(proof, {leaf_col}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"
    )


def verify_copy(
    manifest: DataFrame, docs: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Verify a dataset copy against its stored manifest, adding ``found_leaf``, ``folded_root`` and ``verified``.

    ``found_leaf`` is the entry's own leaf if the copy contains that row. Otherwise it is the copy's smallest unmatched
    leaf with the same ``doc_id``, or null if the row is missing or has no id. An entry is verified if this leaf and
    the stored proof reproduce the root. Added rows do not fail any entry, but they do change the copy's root.
    """
    expected = manifest.selectExpr("doc_id", "leaf", "true AS recorded")
    combined = expected.union(docs.select("doc_id", layout.leaf(), lit(False)))
    leaf_status = combined.groupBy("doc_id", "leaf").agg(
        *to_aliased_columns(
            {"lost": "bool_and(recorded)", "known": "bool_or(recorded)"}
        )
    )
    unmatched = materialize(leaf_status.filter("lost OR NOT known"))
    replacements = (
        unmatched.filter("NOT known")
        .groupBy("doc_id")
        .agg(F.min("leaf").alias("stand_in"))
    )
    changed = look_up(
        unmatched.filter("lost"), replacements, ["doc_id"], ["leaf"]
    ).select("leaf", "lost", "stand_in")

    entries = manifest.select("leaf", struct("*").alias("entry"))
    joined = look_up(entries, materialize(changed), ["leaf"], ["entry.position"])
    updated_entry = col("entry").withField(
        "found_leaf", expr("IF(lost, stand_in, leaf)")
    )
    recomputed = (
        joined.select(updated_entry.alias("entry"))
        .select("entry.*")
        .withColumn("folded_root", compute_root_from_proof("found_leaf"))
    )
    return with_columns(recomputed, {"verified": "folded_root <=> root"})


def _with_proofs(
    nodes: DataFrame,
    max_width: int,
    arity: int,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``proof`` and ``roots`` to nodes with columns ``tree``, ``width``, ``position``, ``node`` and ``label``.

    ``add_root_proofs`` does the same for each tree's root. ``roots`` lists the roots along the proof path, bottom-up.
    """
    strides = _level_strides(arity)
    num_slots = strides[-1] * arity
    tiles = materialize(_build_tiles(nodes, strides, arity))
    tile_roots = tiles.selectExpr(
        "tree",
        "width",
        "position",
        "element_at(levels, -1)[0] AS node",
        "tree AS label",
    )
    tile_proofs = (
        add_root_proofs(tile_roots)
        if max_width <= num_slots
        else _with_proofs(
            tile_roots, math.ceil(max_width / num_slots), arity, add_root_proofs
        )
    )

    left_siblings = (
        f"array_join(slice(level, place - place % {arity} + 1, place % {arity}), '')"
    )
    right_siblings = (
        f"array_join(slice(level, place + 2, {arity - 1} - place % {arity}), '')"
    )
    steps = f"transform(levels, level -> transform(level, (node, place) -> ({left_siblings} AS before, {right_siblings} AS after)))"
    stride = f"{array_of(map(str, strides))}[height]"
    path = f"transform(slice(steps, 1, size(steps) - 1), (level, height) -> level[INT(slot DIV {stride})])"
    entry = f"(position * {num_slots} + slot AS position, levels[0][slot] AS node, label, concat({path}, proof) AS proof)"
    entries = let("steps", steps, f"transform(labels, (label, slot) -> {entry})")
    joined = tiles.join(
        tile_proofs.select("tree", "position", "proof", "roots"), ["tree", "position"]
    )
    return joined.selectExpr("tree", "roots", f"inline_outer({entries})")


def _level_strides(arity: int) -> list[int]:
    """Return the number of slots a node covers at each level below the tile root."""
    strides = [1]
    while strides[-1] * arity**2 <= TILE_SLOTS:
        strides.append(strides[-1] * arity)
    return strides


def _build_tiles(nodes: DataFrame, strides: Sequence[int], arity: int) -> DataFrame:
    """Group nodes into tiles with per-slot ``labels``, hash ``levels``, and parent-level ``position`` and ``width``."""
    num_slots = strides[-1] * arity
    slot_maps = nodes.groupBy(
        "tree", "width", expr(f"position DIV {num_slots} AS tile")
    ).agg(
        expr(
            f"map_from_entries(collect_list((INT(position % {num_slots}), (node, label)))) AS keyed"
        )
    )
    slot_arrays = with_columns(
        slot_maps,
        {"slots": "transform(sequence(0, size(keyed) - 1), slot -> keyed[slot])"},
    )
    child_hashes = f"array_join(slice(level, first, {arity}), '')"
    parent_level = f"transform(sequence(1, size(level), {arity}), first -> sha2({child_hashes}, 256))"
    active_strides = f"filter({array_of(map(str, strides))}, stride -> stride < width)"
    extended_levels = (
        f"array_append(levels, {let('level', 'element_at(levels, -1)', parent_level)})"
    )
    return slot_arrays.selectExpr(
        "tree",
        f"(width + {num_slots - 1}) DIV {num_slots} AS width",
        "tile AS position",
        "slots.label AS labels",
        f"aggregate({active_strides}, array(slots.node), (levels, stride) -> {extended_levels}) AS levels",
    )


def _build_top_tree(arity: int, subroots: DataFrame) -> DataFrame:
    """Return each group's proof in the top tree. Groups are indexed by range partition, since there may be many."""

    def add_empty_proof(root: DataFrame) -> DataFrame:
        return with_columns(
            root, {"proof": f"CAST(array() AS {PROOF_TYPE})", "roots": "array(node)"}
        )

    num_groups = subroots.count()
    indexed = with_row_index(subroots.select("node", "label"), ["label"], "position")
    proofs = _with_proofs(
        with_columns(indexed, {"tree": "X''", "width": f"{num_groups}L"}),
        num_groups,
        arity,
        add_empty_proof,
    )
    return proofs.selectExpr(
        "label AS tree",
        "0L AS position",
        "proof",
        "array_prepend(roots, node) AS roots",
    )
