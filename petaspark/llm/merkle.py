"""Merkle manifests: one root digest vouches for all rows of a dataset, and a short proof for each row.

A parent's digest is the SHA-256 of its children's digests.  While it hashes them one after the
other, it keeps a copy of the hash state before each child's slot.  To see which root a changed row
would give, a fold resumes the state before the row's slot with the new digest and the siblings to
its right, level by level; nothing to the left is hashed again.

Rows are spread over the cluster in blocks of whole subtrees.  Blocks are reduced to their top
digests, those are put into blocks again, and so on; the ways up are then handed down the same
blocks.  So no task sees more than one block, however many rows a source has.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Children of a parent, and levels and nodes of a block.
FANOUT, LEVELS = 3, 6
BLOCK = FANOUT ** LEVELS
#: What a document's digest covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, position long, size long, digest string"
PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
#: ``monotonically_increasing_id`` counts the rows of each partition below this bit.
PARTITION_BIT = 33


class Slot(NamedTuple):
    """A node's place under its parent: the hash state before it, and the digests beside it."""

    state: Any
    left: str
    right: str


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value; ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def climb(nodes: list[str], whole: bool) -> tuple[list[list[Slot]], str]:
    """The slots of a block's nodes level by level, and the digest at its top.

    A ``whole`` tree ends where one node is left; a block of a larger tree has all its levels.
    """
    levels: list[list[Slot]] = []
    while len(nodes) > 1 or not whole and len(levels) < LEVELS:
        slots, parents = [], []
        for start in range(0, len(nodes), FANOUT):
            run, state = nodes[start:start + FANOUT], sha256()
            for k, digest in enumerate(run):
                slots.append(Slot(state.copy(), "".join(run[:k]), "".join(run[k + 1:])))
                state.update(digest.encode())
            parents.append(state.hexdigest())
        levels.append(slots)
        nodes = parents
    return levels, nodes[0]


def way_up(levels: list[list[Slot]], node: int) -> list[Slot]:
    return [slots[node // FANOUT ** level] for level, slots in enumerate(levels)]


def fold(digest: str, way: list[Slot]) -> str:
    """The digest at the end of the way if its first node had the given one."""
    for slot in way:
        state = slot.state.copy()
        state.update((digest + slot.right).encode())
        digest = state.hexdigest()
    return digest


def siblings(way: list[Slot]) -> str:
    return "".join(slot.left + slot.right for slot in way)


def with_positions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, from 0 in the given order within each ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted across the cluster; only the counts of each tree in each partition are summed along a tree.
    """
    rows = (rows.withColumn("copy", F.monotonically_increasing_id()).orderBy("tree", *order, "copy").drop("copy")
            .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", PARTITION_BIT)).checkpoint())
    parts = Window.partitionBy("tree").orderBy("part")
    starts = (rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", (F.sum("n").over(parts) - F.col("n") - F.col("first")).alias("shift"),
                      F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    return rows.join(starts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"position div {BLOCK}"))


def reduce_trees(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, and so on to one row for each tree."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, position, size = (block[name][0].as_py() for name in ("tree", "position", "size"))
        _, digest = climb(block["digest"].to_pylist(), size <= BLOCK)
        return pa.table({"tree": [tree], "position": [position // BLOCK], "size": [-(-size // BLOCK)], "digest": [digest]})

    tiers = [nodes]
    while True:
        tiers.append(in_blocks(tiers[-1].select("tree", "position", "size", "digest")).applyInArrow(top, NODE).checkpoint())
        if not tiers[-1].where("size > 1").limit(1).count():
            return tiers


def ways_down(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, position, path`` of the tier's nodes, from the ways ``tops(tree, position, path)`` of the last tier."""

    def hand_down(block: pa.Table, above: pa.Table) -> pa.Table:
        block, path = block.sort_by("position"), above["path"][0].as_py()
        levels, _ = climb(block["digest"].to_pylist(), block["size"][0].as_py() <= BLOCK)
        paths = [[{"left": s.left, "right": s.right} for s in way_up(levels, i)] + path for i in range(len(block))]
        return pa.table({"tree": block["tree"], "position": block["position"], "path": pa.array(paths, PATH)})

    for tier in reversed(tiers[:-1]):
        tops = (in_blocks(tier.select("tree", "position", "size", "digest")).cogroup(tops.groupBy("tree", "position"))
                .applyInArrow(hand_down, "tree string, position long, path array<struct<left:string,right:string>>"))
    return tops


def audit_documents(documents: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of ``documents`` and check each row as it was received against it.

    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the row's digest, that of its
    source's tree and of the dataset, the digest of the siblings on its way up, the root that the row
    gives with the text in column ``received``, and whether that is the dataset's.

    Sources stand in the order of their bytes, null first; within one, rows ascend by doc_id, null first,
    then by digest.  Repeated rows each have their leaf.  Null values differ from empty ones.  A source of one
    row has that row's digest, a dataset of one source that source's.  No rows give no rows.
    """
    whole = [F.col(name) for name in COLUMNS]
    seen = [F.col(received) if name == "text" else F.col(name) for name in COLUMNS]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = documents.select("doc_id", tree.alias("tree"), row_digest(whole).alias("digest"), row_digest(seen).alias("received"))
    leaves = with_positions(leaves, ["doc_id", "digest", "received"])
    tiers = reduce_trees(leaves)
    subroots = with_positions(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    upper = reduce_trees(subroots)
    root = upper[-1].select("digest").first()
    root = root and root.digest

    top = upper[-1].select("tree", "position", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    sources = ways_down(upper, top).join(subroots, ["tree", "position"])
    blocks = ways_down(tiers[1:], sources.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path"))

    def check(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels, _ = climb(block["digest"].to_pylist(), block["size"][0].as_py() <= BLOCK)
        upper_way = [Slot(sha256(s["left"].encode()), s["left"], s["right"]) for s in above["path"][0].as_py()]
        upper_siblings, proofs, folded = siblings(upper_way), [], []
        for i, digest in enumerate(block["received"].to_pylist()):
            way = way_up(levels, i)
            proofs.append(sha256((siblings(way) + upper_siblings).encode()).hexdigest())
            folded.append(fold(digest, way + upper_way))
        return pa.table({"doc_id": block["doc_id"], "tree": block["tree"], "leaf": block["digest"],
                         "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    checked = in_blocks(leaves).cogroup(blocks.groupBy("tree", "position")).applyInArrow(
        check, f"doc_id {id_type}, tree string, leaf string, proof_sha256 string, folded_root string")
    return (checked.join(subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot")), "tree")
            .select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.lit(root)).alias("verified")))
