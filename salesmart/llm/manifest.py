"""A Merkle tree over the rows of a dataset, and what each altered row would change in it.

Rows are leaves of a tree per source, sources those of a tree above. A node is
the SHA-256 of up to 16 consecutive ones below it. Leaves are numbered and dealt
into aligned blocks of 4,096, so that a task holds three levels of a block at a
time; the roots of the blocks are the leaves of the next round, until one node is
left. On the way back every block learns the siblings above its root.

An altered row makes a new version of the tree that shares every node with the
stored one but the row's ancestors: those inside the block are copied first,
then the ones above it, by the siblings that the block was given.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import new_work_dir

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

NODES = "tree string, place long, size long, digest string"
#: ``path`` holds the siblings before and after a node, level by level, up to the root of everything.
PATHS = "tree string, place long, path array<string>, subroot string, root string"
PROOFS = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string,"
    " folded_root string, verified boolean, copied array<string>"
)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def numbered(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Adds ``place``, counted from 0 in each group by ``order``, and the group's ``size``.

    Groups of any size are spread over tasks: rows are sorted over all tasks and
    written, and only how many of a group lie in earlier tasks is summed up.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    sorted_rows.withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("_task", F.shiftright("_at", 33))
    counts = stored.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    of_group = Window.partitionBy(group)
    starts = counts.select(
        group,
        "_task",
        (F.sum("_n").over(of_group.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(of_group).alias("size"),
    )
    placed = stored.join(starts, [group, "_task"]).withColumn("place", F.col("_at") + F.col("_shift"))
    return placed.drop("_task", "_at", "_shift")


def block_levels(digests: list[str], size: int) -> list[list[str]]:
    """A block's nodes level by level, from those given up to its root; ``size`` is how many the whole tree has."""
    levels = [digests]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def siblings(levels: list[list[str]], place: int) -> Iterator[str]:
    """The nodes joined before and after a node and each of its ancestors, up to the root of its block."""
    for level in levels[:-1]:
        start = place - place % FANOUT
        yield "".join(level[start:place])
        yield "".join(level[place + 1:start + FANOUT])
        place //= FANOUT


def copy_path(digest: str, path: list[str]) -> list[str]:
    """The ancestors that a node with this digest would have, parent first."""
    copies = []
    for before, after in zip(path[::2], path[1::2]):
        digest = _hash(before + digest + after)
        copies.append(digest)
    return copies


def _block_root(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    tree, place, size = (table.column(c)[0].as_py() for c in ("tree", "place", "size"))
    root = block_levels(table.column("digest").to_pylist(), size)[-1][0]
    return pa.table({"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "digest": [root]})


def _block() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def raise_tree(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes given and, one round of blocks after the other, those above them; the last has one node a tree."""
    rounds = [nodes]
    while not rounds[-1].where("size > 1").isEmpty():
        path = f"{folder}/{len(rounds)}"
        rounds[-1].select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInArrow(
            _block_root, NODES
        ).write.parquet(path)
        rounds.append(nodes.sparkSession.read.parquet(path))
    return rounds


def _paths(below: pa.Table, above: pa.Table) -> pa.Table:
    """Paths of a block's nodes, from the path of its root."""
    below = below.sort_by("place")
    levels = block_levels(below.column("digest").to_pylist(), below.column("size")[0].as_py())
    rest, subroot, root = (above.column(c)[0].as_py() for c in ("path", "subroot", "root"))
    paths = [[*siblings(levels, k), *rest] for k in range(len(below))]
    n = len(below)
    columns = [below.column("tree"), below.column("place"), pa.array(paths, pa.list_(pa.string())), [subroot] * n, [root] * n]
    return pa.table(columns, names=["tree", "place", "path", "subroot", "root"])


def _proofs(below: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block's leaves, and the version of the tree that each received row makes."""
    below = below.sort_by("place")
    leaves = below.column("digest").to_pylist()
    levels = block_levels(leaves, below.column("size")[0].as_py())
    rest, subroot, root = (above.column(c)[0].as_py() for c in ("path", "subroot", "root"))
    rows = []
    for k, (doc_id, received) in enumerate(zip(below.column("doc_id").to_pylist(), below.column("received").to_pylist())):
        path = [*siblings(levels, k), *rest]
        copies = copy_path(received or leaves[k], path)
        folded = copies[-1] if copies else received or leaves[k]
        changed = received is not None and received != leaves[k]
        rows.append((doc_id, leaves[k], subroot, root, _hash("".join(path)), folded, folded == root, copies if changed else []))
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_(), pa.list_(pa.string())]
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "copied"]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _join_blocks(below: DataFrame, above: DataFrame, function, schema: str) -> DataFrame:
    return below.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInArrow(function, schema)


def verified_rows(rows: DataFrame) -> DataFrame:
    """One row per row of the dataset: its leaf, proof, the roots, and whether what was received still fits them.

    ``rows`` needs source, doc_id, ``leaf`` (the digest on record) and
    ``received`` (the digest of the row as it is now; null: unchanged); other
    columns are ignored. ``proof_sha256`` is the hash of all siblings from the
    leaf up. ``copied`` holds the nodes that the received row's version does not
    share with the recorded tree, parent first; it is empty for unchanged rows.
    Null sources form a tree of their own, before the others; null ids come
    first in theirs, and rows with one id are ordered by digest. An empty table
    gives no rows.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "manifest")
    # A null source becomes '' and sorts first; others keep their order behind a common letter.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col("doc_id").cast("long"), F.col("leaf").alias("digest"), "received")
    numbered(leaves, "tree", ["doc_id", "digest", "received"], f"{folder}/leaves").write.parquet(f"{folder}/placed")
    below = raise_tree(spark.read.parquet(f"{folder}/placed"), f"{folder}/below")

    sources = below[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    numbered(sources, "tree", ["source_tree"], f"{folder}/sources").write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    above = raise_tree(subroots, f"{folder}/above")
    none = F.array().cast("array<string>").alias("path")
    paths = above[-1].select("tree", "place", none, F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(above[:-1]):
        paths = _join_blocks(nodes.select("tree", "place", "size", "digest"), paths, _paths, PATHS)
    paths = paths.select("place", "path", "root").join(subroots, "place").select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root"
    )
    for nodes in reversed(below[1:-1]):
        paths = _join_blocks(nodes, paths, _paths, PATHS)
    return _join_blocks(below[0], paths, _proofs, PROOFS)
