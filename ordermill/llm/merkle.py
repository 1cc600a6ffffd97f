"""A hash tree over all documents, with a proof per document that it belongs to the tree.

Documents are the leaves, ordered by id within their language.  Two neighbours
become one node, again and again, up to one subroot per language; the subroots
form one more tree, whose top is the root.  Anyone who holds a document and the
nodes beside its way up can work out the root and see whether the document changed.

Leaves are handled in superblocks of neighbours, which no skewed language makes
larger.  A first pass reduces every superblock to one node.  These nodes are few;
their own proofs give each superblock the outer nodes beside its way up.  Then
leaves and outer nodes are cogrouped by superblock, and each group finishes its
part of the tree, joins the proofs and folds every leaf up to the root.  Texts
are hashed where they are read and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordermill.llm.common import broadcast_if_small, durable

# A superblock has two to this power leaves.
BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE_COLUMNS = "tree string, pos long, size long, digest string"
# Beside every level of the way up: the hashes before and after one's own.
PATH_COLUMNS = "before array<string>, after array<string>, top string"


def node_hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in order: ``-`` for NULL, else UTF-8 byte count, colon and value."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def in_order(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``pos`` from 0 within ``group`` by ``order``, and ``size``, the rows of the group.

    Rows are range-partitioned and numbered where they lie.  Only the counts per
    partition are summed up, so no group is ever sorted in one task.
    """
    keys = [group, *order]
    row = F.monotonically_increasing_id()
    # The upper bits of the row id are the partition, the lower ones count its rows.
    placed = durable(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", row)).withColumn(
        "part", F.shiftright("row", 33)
    )
    parts = W.partitionBy(group).orderBy("part")
    runs = placed.groupBy(group, "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = runs.select(
        group, "part", (F.sum("n").over(parts) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(W.partitionBy(group)).alias("size"),
    )
    return placed.join(broadcast_if_small(durable(starts)), [group, "part"]).withColumn(
        "pos", F.col("row") + F.col("shift")
    ).drop("row", "part", "shift")


def _levels(size: int) -> int:
    """Levels between ``size`` neighbours and their top node."""
    return max(size - 1, 0).bit_length()


def reduce_block(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block on every level, from its leaves to its one top node ``levels`` higher."""
    rows = [digests]
    for _ in range(levels):
        below = rows[-1]
        rows.append([node_hash(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return rows


def beside(rows: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """The neighbours before and after the way up from ``place``, an empty text where there is none."""
    before, after = [], []
    for row in rows[:-1]:
        before.append(row[place - 1] if place % 2 else "")
        after.append(row[place + 1] if place % 2 == 0 and place + 1 < len(row) else "")
        place //= 2
    return before, after


def fold(digest: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The hash at the top of the way up from ``digest``."""
    for left, right in zip(before, after):
        digest = node_hash(left, digest, right)
    return digest


def _block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per superblock of ``nodes``, as the leaves of the tree above."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        size = int(block["size"].iloc[0])
        up = min(levels, _levels(size))
        return pd.DataFrame({
            "tree": [block["tree"].iloc[0]], "pos": [block["pos"].iloc[0] >> levels], "size": [-(-size >> levels)],
            "digest": [reduce_block(list(block["digest"]), up)[-1][0]],
        })

    keyed = nodes.select("tree", "pos", "size", "digest", F.shiftright("pos", levels).alias("block"))
    return keyed.groupBy("tree", "block").applyInPandas(top, NODE_COLUMNS)


def node_paths(nodes: DataFrame, largest: int, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``tree``, ``pos`` and the way from every node to the top of its tree; ``largest`` is the size of the largest tree.

    Each call handles one layer of superblocks, so a tree of billions of nodes needs three.
    """
    if largest <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "pos", none.alias("before"), none.alias("after"), F.col("digest").alias("top"))
    tops = durable(_block_tops(nodes, levels))
    outer = node_paths(tops, -(-largest >> levels), levels)

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        rows = reduce_block(list(block["digest"]), min(levels, _levels(int(block["size"].iloc[0]))))
        ways = [beside(rows, place) for place in range(len(block))]
        return pd.DataFrame({
            "tree": block["tree"], "pos": block["pos"], "before": [[*b, *above["before"]] for b, _ in ways],
            "after": [[*a, *above["after"]] for _, a in ways], "top": above["top"],
        })

    blocks = nodes.withColumn("block", F.shiftright("pos", levels)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "pos")).applyInPandas(finish, f"tree string, pos long, {PATH_COLUMNS}")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


MANIFEST_SCHEMA = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _outer_nodes(leaves: DataFrame, levels: int) -> DataFrame:
    """Per superblock of ``leaves``: the nodes beside its way up to the root, its language's subroot and the root."""
    tops = durable(_block_tops(leaves, levels))
    within = durable(node_paths(tops, _largest(tops), levels))
    subroots = in_order(within.where("pos = 0").select(F.lit("").alias("all"), "tree", "top"), "all", ["tree"])
    trees = durable(subroots.select("tree", "pos", "size", F.col("top").alias("digest")))
    across = node_paths(trees.withColumn("tree", F.lit("")), _largest(trees), levels)
    ways = trees.select("tree", "pos").join(
        across.select("pos", F.col("before").alias("b"), F.col("after").alias("a"), F.col("top").alias("root")), "pos"
    ).drop("pos")
    return within.join(broadcast_if_small(durable(ways)), "tree").select(
        "tree", F.col("pos").alias("block"), F.concat("before", "b").alias("before"), F.concat("after", "a").alias("after"),
        F.col("top").alias("subroot"), "root",
    )


def manifest(docs: DataFrame, received: Sequence[Column] | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The place of every document in the hash tree, and whether its ``received`` state still belongs to it.

    ``leaf`` is the document's hash, ``subroot`` its language's and ``root`` that of
    the table; ``proof_sha256`` is the hash of all nodes beside its way up.
    ``received`` gives the fields as they arrived, in the order of ``FIELDS`` (default: unchanged).
    ``folded_root`` is the root worked out from them, and ``verified`` whether it equals ``root``.

    NULL fields count as such; documents without a language form a tree of their own,
    the first.  Documents that share an id, or have none, are ordered by hash, and repeated
    rows are leaves of their own.  Other columns are ignored.  An empty table gives no rows.
    """
    fields = [F.col(c) for c in FIELDS]
    # Stored before they are ordered, because range partitioning reads its input twice.
    hashed = durable(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        leaf_hash(fields).alias("digest"), leaf_hash(received or fields).alias("now"),
    ).withColumn("now", F.when(F.col("now") != F.col("digest"), F.col("now"))))
    leaves = durable(in_order(hashed, "tree", ["doc_id", "digest"]))
    outer = _outer_nodes(leaves, levels)

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), above.iloc[0]
        digests = list(block["digest"])
        rows = reduce_block(digests, min(levels, _levels(int(block["size"].iloc[0]))))
        higher = "".join(b + a for b, a in zip(above["before"], above["after"]))
        # An unchanged leaf leads to the block's own top, from where the way up is the same for all.
        roots: dict[str, str] = {}
        proofs, folded = [], []
        for place, (digest, now) in enumerate(zip(digests, block["now"])):
            before, after = beside(rows, place)
            proofs.append(node_hash(*(b + a for b, a in zip(before, after)), higher))
            top = fold(now or digest, before, after)
            if top not in roots:
                roots[top] = fold(top, above["before"], above["after"])
            folded.append(roots[top])
        root = above["root"]
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": digests, "subroot": above["subroot"], "root": root,
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
        })

    blocks = leaves.withColumn("block", F.shiftright("pos", levels)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, MANIFEST_SCHEMA)
