"""A Merkle manifest: one digest for a dataset, and for each row a proof that it belongs there.

Each source has a tree over its rows, and one more tree joins the sources' roots. A tree is cut into
aligned *blocks* of ``BLOCK_LEVELS`` levels. A block keeps each level as one hex string, so a parent
is the hash of a fixed-width substring, and a node's siblings are the two substrings that flank it.
The blocks' roots are the nodes of the next *tier* of blocks, until one block is left per tree.
Proofs are then handed down tier by tier.

Text never moves. No task holds more than a block of any tree, and a row's proof is first spelled
out after the last shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from spanlab.execution import (
    materialize,
    repartition_if_needed,
    get_default_task_count,
    temporary_tables,
)
from spanlab.operators.joins import lookup_join
from spanlab.operators.ordering import index_within_groups

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY, MAX_ARITY = 16, 64
BLOCK_LEVELS = 2
DIGEST_CHARS = 64
# A task reads the blocks of about so many nodes at a time.
READ_NODES = 2**16

_EMPTY_PROOF_SQL = "cast(array() AS array<struct<left: string, right: string>>)"
_RESULT_COLUMNS = ("doc_id", "source", "position", "leaf", "subroot", "root", "proof")


def leaf_digest(columns: Sequence[Column | str] = LEAF_COLUMNS) -> Column:
    """The SHA-256 of a row: each value as ``-`` if null, else as UTF-8 size, ``:`` and text."""
    values = [(col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[Column | str] = LEAF_COLUMNS,
    carry: Mapping[str, Column] | None = None,
    arity: int = ARITY,
) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot``, ``root``, ``proof``.

    A source's leaves ascend by ``doc_id``; ``position`` counts them from 0. While several nodes
    remain, every ``arity`` consecutive ones, and the last fewer, become the hash of their hex
    digests. What remains is the source's ``subroot``, and the subroots in the byte order of their
    sources give the ``root`` likewise. ``proof`` holds the ``left`` and ``right`` siblings at each
    level on the way up. The expressions in ``carry`` are returned too, under their names.

    A null source is a source of its own and comes first, as does a null id. Rows with one id are
    ordered by leaf, and a repeated row is a leaf each time. Null and empty texts differ, and a text
    of any length is hashed whole. A lone leaf is its own root, with an empty proof. An empty table
    gives no rows. Other columns play no part, whatever their names.
    """
    carry = dict(carry or {})
    if not 2 <= arity <= MAX_ARITY:
        raise ValueError(f"arity must lie between 2 and {MAX_ARITY}, got {arity}")
    if taken := [name for name in carry if name.lower() in _RESULT_COLUMNS]:
        raise ValueError(f"the manifest has columns of its own named {taken}")
    leaves = repartition_if_needed(docs).select(
        # Sorts as the source does, but is never null and so can be joined on.
        expr("coalesce('=' || string(source), '') AS tree"),
        leaf_digest(columns).alias("node"),
        struct("doc_id", *(value.alias(name) for name, value in carry.items())).alias(
            "row"
        ),
    )
    with temporary_tables(docs.sparkSession) as keep:
        numbered = index_within_groups(
            leaves, ["tree"], ["row.doc_id", "node"], "position"
        )
        bottom, *upper = _build_tiers(numbered, arity, keep)
        above = _join_source_trees((upper or [bottom])[-1], arity, keep)
    for blocks in reversed(upper):
        above = _nodes_to_blocks(_propagate_proofs(blocks, above, arity))
    return _propagate_proofs(bottom, above, arity).select(
        "row.doc_id",
        expr("if(tree = '', NULL, substr(tree, 2)) AS source"),
        "position",
        col("node").alias("leaf"),
        "roots.*",
        "proof",
        *(col("row")[name].alias(name) for name in carry),
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    columns: Sequence[Column | str] = LEAF_COLUMNS,
) -> DataFrame:
    """Per row of a copy or an excerpt: ``doc_id``, and whether it is ``verified`` under ``root``.

    Only ``root`` has to be trusted, as a manifest row counts only if its proof leads there. Each
    row is judged by its own values, so repeated rows and null ids need no care.
    """
    proven = manifest.filter(compute_root_from_proof("leaf") == root).selectExpr(
        "leaf", "true AS verified"
    )
    leaves = materialize(
        repartition_if_needed(docs).select("doc_id", leaf_digest(columns).alias("leaf"))
    )
    found = lookup_join(leaves, materialize(proven.distinct()), "leaf", how="left")
    return found.selectExpr("doc_id", "verified IS NOT NULL AS verified")


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """The root that a leaf and its siblings lead to: the manifest's root if the leaf is genuine."""
    return aggregate(
        proof, leaf, lambda node, by: sha2(concat(by.left, node, by.right), 256)
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """The SHA-256 of all siblings, level by level and from left to right."""
    return sha2(
        array_join(transform(proof, lambda by: concat(by.left, by.right)), ""), 256
    )


def _build_tiers(
    nodes: DataFrame, arity: int, store: Callable[..., DataFrame]
) -> list[DataFrame]:
    """The stored blocks over nodes with ``tree``, ``position``, ``node`` and ``row``, by tier."""
    block_nodes = arity**BLOCK_LEVELS
    blocks = (
        nodes.selectExpr("*", f"position div {block_nodes} AS block")
        .groupBy("tree", "block")
        .agg(expr("sort_array(collect_list(struct(position, node, row))) AS members"))
        .selectExpr(
            "tree", "block", "members.row rows", "array_join(members.node, '') level_0"
        )
    )
    for level in range(BLOCK_LEVELS):
        blocks = blocks.selectExpr(
            "*", f"{_parent_level_sql(level, arity)} AS level_{level + 1}"
        )
    blocks = store(blocks, group_rows=READ_NODES // block_nodes)
    if blocks.filter("block > 0").isEmpty():
        return [blocks]
    roots = blocks.selectExpr(
        "tree", "block AS position", f"level_{BLOCK_LEVELS} node", "0 AS row"
    )
    return [blocks, *_build_tiers(roots, arity, store)]


def _join_source_trees(
    tops: DataFrame, arity: int, store: Callable[..., DataFrame]
) -> DataFrame:
    """From each source's topmost block to what lies above it, in the tree over all sources."""
    subroots = tops.selectExpr(
        "'' AS tree", f"level_{BLOCK_LEVELS} AS node", "tree AS row"
    )
    numbered = index_within_groups(subroots, ["tree"], ["row"], "position", unique=True)
    bottom, *upper = tiers = _build_tiers(numbered, arity, store)
    above = tiers[-1].selectExpr(
        "tree",
        "block",
        f"level_{BLOCK_LEVELS} AS roots",
        f"{_EMPTY_PROOF_SQL} AS proof",
    )
    for blocks in reversed(upper):
        above = _nodes_to_blocks(_propagate_proofs(blocks, above, arity))
    return _propagate_proofs(bottom, above, arity).selectExpr(
        "row AS tree",
        "0L AS block",
        "struct(node AS subroot, roots AS root) AS roots",
        "proof",
    )


def _propagate_proofs(blocks: DataFrame, above: DataFrame, arity: int) -> DataFrame:
    """One row per node of ``blocks``: its siblings within the block, then the block's ``proof``."""
    steps = [_proof_step_sql(level, arity) for level in range(BLOCK_LEVELS)]
    # Proofs are far larger than the tables that they are cut from, which misleads size estimates.
    dealt = blocks.repartition(
        get_default_task_count(blocks.sparkSession), "tree", "block"
    )
    return (
        dealt.join(above.hint("merge"), ["tree", "block"])
        .selectExpr("*", "posexplode(rows) AS (slot, row)")
        .selectExpr(
            "tree",
            f"block * {arity**BLOCK_LEVELS} + slot AS position",
            f"{_node_range_sql(0, 'slot', '1')} AS node",
            "row",
            "roots",
            f"concat({', '.join(steps)}, proof) AS proof",
        )
    )


def _nodes_to_blocks(nodes: DataFrame) -> DataFrame:
    """A node of one tier is the root of the block with that number in the tier below."""
    return nodes.selectExpr("tree", "position AS block", "roots", "proof")


def _node_range_sql(level: int, first: str, count: str) -> str:
    """SQL for a run of nodes. As bytes, a level is cut without counting the characters before."""
    cut = f"({first}) * {DIGEST_CHARS} + 1, ({count}) * {DIGEST_CHARS}"
    return f"string(substr(binary(level_{level}), {cut}))"


def _is_root_level_sql(level: int) -> str:
    """SQL for whether a level is its tree's root: were there more blocks, block 0 would be full."""
    return f"block = 0 AND octet_length(level_{level}) = {DIGEST_CHARS}"


def _parent_level_sql(level: int, arity: int) -> str:
    runs = f"sequence(0, int((octet_length(level_{level}) - 1) div {arity * DIGEST_CHARS}))"
    parent = f"sha2({_node_range_sql(level, f'run * {arity}', str(arity))}, 256)"
    parents = f"array_join(transform({runs}, run -> {parent}), '')"
    return f"if({_is_root_level_sql(level)}, level_{level}, {parents})"


def _proof_step_sql(level: int, arity: int) -> str:
    """SQL for the siblings, at one level, of the ancestor of the block's node number ``slot``."""
    own = f"int(slot div {arity**level})"
    left = _node_range_sql(level, f"{own} - {own} % {arity}", f"{own} % {arity}")
    right = _node_range_sql(level, f"{own} + 1", f"{arity - 1} - {own} % {arity}")
    step = f"array(named_struct('left', {left}, 'right', {right}))"
    return f"if({_is_root_level_sql(level)}, {_EMPTY_PROOF_SQL}, {step})"
