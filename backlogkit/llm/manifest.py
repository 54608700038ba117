"""A Merkle manifest of a dataset: prove that single documents belong to it, unchanged.

Every document is a leaf. The leaves of one language, in order of their ids, form a tree in which up to eight
neighbours share a parent; the roots of all languages form one more tree, whose root stands for the whole dataset.

Trees are cut into blocks of four generations. A block is one row: its digests lie in van Emde Boas order, in which
a subtree is split at half its height, again and again, so that a path from leaf to root touches few places at any
size of memory block. The roots of the blocks are the leaves of the blocks above, so each step up leaves a
4096th of the rows, and no tree is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogkit.operators.ordering import ordered_rank
from backlogkit.session import new_run_dir, stored

#: Children of a node as a power of two, and the generations of a block above its leaves.
FAN_OUT_BITS, GENERATIONS = 3, 4
BLOCK_BITS = FAN_OUT_BITS * GENERATIONS
#: Hexadecimal digits of a digest, and of all the children of a node.
DIGITS = 64
RUN = DIGITS << FAN_OUT_BITS


def nodes_in(levels: int) -> int:
    """Nodes of a whole tree of so many levels."""
    return ((1 << FAN_OUT_BITS * levels) - 1) // ((1 << FAN_OUT_BITS) - 1)


def address(depth: int, index: np.ndarray | int, levels: int = GENERATIONS + 1) -> np.ndarray | int:
    """Where the nodes ``index`` of the level ``depth`` (0: the root) lie in van Emde Boas order.

    The upper half of the levels comes first as a tree of its own, then the trees below it, from left to right.
    """
    start = index * 0
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        below = index >> FAN_OUT_BITS * depth
        start = start + nodes_in(upper) + below * nodes_in(levels)
        index = index - (below << FAN_OUT_BITS * depth)
    return start


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def document_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def laid_out(leaves: str) -> bytes:
    """The digests of a block in van Emde Boas order, worked out from its leaves, written one after another."""
    nodes = np.zeros((nodes_in(GENERATIONS + 1), DIGITS // 2), "u1")
    for depth in range(GENERATIONS, -1, -1):
        level = np.frombuffer(bytes.fromhex(leaves), "u1").reshape(-1, DIGITS // 2)
        nodes[address(depth, np.arange(len(level)))] = level
        leaves = "".join(digest(leaves[i:i + RUN]) for i in range(0, len(leaves), RUN))
    return nodes.tobytes()


def level_of(nodes: bytes, depth: int, leaves: int) -> str:
    """The digests of one level of a block with so many leaves, one after another."""
    count = -(-leaves >> FAN_OUT_BITS * (GENERATIONS - depth))
    return np.frombuffer(nodes, "u1").reshape(-1, DIGITS // 2)[address(depth, np.arange(count))].tobytes().hex()


def generations_to_root(leaves: int) -> int:
    """Steps from the leaves to the first level that holds one node."""
    return -(-(leaves - 1).bit_length() // FAN_OUT_BITS)


def paths_up(nodes: bytes, leaves: int, generations: int, above: str = "") -> list[str]:
    """For every leaf of a block its siblings on each level, up to so many generations and then along ``above``.

    Each level ends in a comma: a node without siblings still has a parent.
    """
    paths = [above]
    for depth in range(GENERATIONS - generations + 1, GENERATIONS + 1):
        level = level_of(nodes, depth, leaves)
        runs = [level[i:i + RUN] for i in range(0, len(level), RUN)]
        paths = [f"{run[:at]}{run[at + DIGITS:]},{path}" for run, path in zip(runs, paths)
                 for at in range(0, len(run), DIGITS)]
    return paths


def folded(leaf: str, position: int, path: str) -> str:
    """The root that a leaf in this position leads to along its siblings."""
    for siblings in path.split(",")[:-1]:
        own = (position % (1 << FAN_OUT_BITS)) * DIGITS
        leaf = digest(siblings[:own] + leaf + siblings[own:])
        position >>= FAN_OUT_BITS
    return leaf


def blocks_of(nodes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gather nodes (tree, position, digest) into blocks: (tree, block, size, root, nodes), and arrays of ``keep``.

    ``root`` is the digest above all generations of the block, ``top`` the first that stands alone on its level.
    """

    @F.pandas_udf("nodes binary, root string, top string")
    def laid(leaves: pd.Series) -> pd.DataFrame:
        rows = []
        for text in leaves:
            nodes, size = laid_out(text), len(text) // DIGITS
            rows.append((nodes, level_of(nodes, 0, size), level_of(nodes, GENERATIONS - generations_to_root(size), size)))
        return pd.DataFrame(rows, columns=["nodes", "root", "top"])

    block = F.shiftright("position", BLOCK_BITS).alias("block")
    gathered = nodes.groupBy("tree", block).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", *keep))).alias("leaves"))
    return gathered.select("tree", "block", F.size("leaves").alias("size"), *[F.col(f"leaves.{c}").alias(c) for c in keep],
                           laid(F.array_join("leaves.digest", "")).alias("laid")).select("*", "laid.*").drop("laid")


def climbed(blocks: DataFrame, folder: str) -> DataFrame:
    """The way up from every block: (tree, block, alone, tree_root, above), ``above`` being siblings as in :func:`paths_up`.

    A block is ``alone`` if it holds its whole tree. The roots of the others are put into blocks in turn.
    """
    last = blocks.groupBy("tree").agg((F.max("block") == 0).alias("alone"))
    known = blocks.select("tree", "block", "root", "top").join(last, "tree")
    whole = known.where("alone").select("tree", "block", "alone", F.col("top").alias("tree_root"), F.lit("").alias("above"))
    parts = known.where("not alone").select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))
    if parts.isEmpty():
        return whole
    upper = stored(blocks_of(parts), f"{folder}/blocks")
    return whole.unionByName(ways_up(upper, f"{folder}/above").select(
        "tree", F.col("position").alias("block"), F.lit(False).alias("alone"), "tree_root", F.col("path").alias("above")))


def ways_up(blocks: DataFrame, folder: str) -> DataFrame:
    """The way up from every leaf of ``blocks``: (tree, position, tree_root, path)."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                paths = paths_up(row.nodes, row.size_, generations_to_root(row.size_) if row.alone else GENERATIONS, row.above)
                yield pd.DataFrame({"tree": row.tree, "position": (row.block << BLOCK_BITS) + np.arange(row.size_),
                                    "tree_root": row.tree_root, "path": paths})

    rows = blocks.select("tree", "block", F.col("size").alias("size_"), "nodes").join(climbed(blocks, folder), ["tree", "block"])
    return rows.mapInPandas(each, "tree string, position long, tree_root string, path string")


def audited(docs: DataFrame, received: Column, folder: str | None = None) -> DataFrame:
    """Write the manifest of ``docs`` and hold the digest of each document as ``received`` elsewhere against it.

    ``docs`` has doc_id, source, lang, n_chars and text. The manifest is a table of leaves and tables of blocks in
    ``folder``, by default a new one in the shared work folder. Per document: its ``leaf``, the ``subroot`` of its
    language and the ``root``; ``proof_sha256``, the digest of all siblings from the leaf to the root; ``folded_root``,
    where the received digest leads along them, and whether that is the root (``verified``).

    Documents without a language form a tree of their own, the first. Null values have digests like others. Repeated
    rows are leaves side by side; rows with one id are ordered by digest. An empty table gives no rows. Other
    columns are ignored.
    """
    folder = folder or new_run_dir(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))  # '-' sorts first
    leaves = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), received.alias("received"),
        document_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("digest")), f"{folder}/leaves")
    placed = ordered_rank(leaves, [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("received")], "place", ["tree"],
                          "bigint").withColumn("position", F.col("place") - 1)
    blocks = stored(blocks_of(placed, ("doc_id", "received")), f"{folder}/blocks")
    ways = stored(climbed(blocks, f"{folder}/above"), f"{folder}/ways")
    trees = ordered_rank(ways.where("block = 0").select("tree", F.col("tree_root").alias("digest")), [F.col("tree")], "place",
                         rank_type="bigint")
    trees = trees.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("position"), "digest", F.col("tree").alias("name"))
    forest = stored(blocks_of(trees, ("name",)), f"{folder}/languages")
    names = forest.select("block", F.posexplode("name").alias("at", "name")) \
        .select(F.col("name").alias("tree"), (F.shiftleft("block", BLOCK_BITS) + F.col("at")).alias("position"))
    tops = names.join(ways_up(forest, f"{folder}/languages-above").drop("tree"), "position") \
        .select("tree", F.col("position").alias("tree_position"), F.col("tree_root").alias("top_root"), F.col("path").alias("top_path"))

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                count = len(row.received)
                paths = paths_up(row.nodes, count, generations_to_root(count) if row.alone else GENERATIONS, row.above)
                level = level_of(row.nodes, GENERATIONS, count)
                first = row.block << BLOCK_BITS
                ends = [folded(folded(leaf, first + i, path), row.tree_position, row.top_path)
                        for i, (leaf, path) in enumerate(zip(row.received, paths))]
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_id, "Int64") if None in row.doc_id else row.doc_id,
                    "leaf": [level[i:i + DIGITS] for i in range(0, len(level), DIGITS)],
                    "subroot": row.tree_root, "root": row.top_root,
                    "proof_sha256": [digest((path + row.top_path).replace(",", "")) for path in paths],
                    "folded_root": ends, "verified": [end == row.top_root for end in ends]})

    proofs = blocks.drop("size", "root", "top").join(ways.join(tops, "tree"), ["tree", "block"])
    return proofs.mapInPandas(prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                     "folded_root string, verified boolean")
