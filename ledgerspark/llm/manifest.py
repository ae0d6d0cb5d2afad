"""A Merkle manifest of a dataset, and the version of it that each changed record makes.

The records of one tree (say, one language) are leaves in the order of their
ids. Eight consecutive nodes share a parent, whose digest is the SHA-256 of
theirs, up to one node for each tree; the trees' top nodes are the leaves of a
last tree, whose top is the root of the dataset. One digest thus vouches for
every record, and a record's siblings on the way up prove that it belongs.

The tree is persistent. A changed leaf doesn't alter it but makes a new
version, which copies the leaf's ancestors and shares every other node. Spark
deals the nodes out in aligned blocks of 512 neighbours, three levels high.
Within a block the versions are made in memory; above it each continues along
the siblings of its block, which were worked out once for all leaves below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import number_rows
from ledgerspark.session import materialize, ship_package

FANOUT = 8
BLOCK_HEIGHT = 3
BLOCK = FANOUT**BLOCK_HEIGHT

_PATH = "array<struct<before:string,after:string>>"
_ARROW_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(hashlib.sha256("".join(c.digest for c in children).encode()).hexdigest(), children)


def grow(leaves: list[str], height: int) -> Node:
    """The top node over ``leaves``, ``height`` levels up."""
    nodes = [Node(d) for d in leaves]
    for _ in range(height):
        nodes = [parent(tuple(nodes[k : k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
    return nodes[0]


def replace(node: Node, at: int, height: int, digest: str) -> Node:
    """A version of the tree under ``node`` whose leaf ``at`` has another digest.
    The leaf's ancestors are copied; all other nodes are those of ``node``."""
    if not height:
        return Node(digest)
    child, rest = divmod(at, FANOUT ** (height - 1))
    return parent((*node.children[:child], replace(node.children[child], rest, height - 1, digest), *node.children[child + 1 :]))


def siblings(node: Node, at: int, height: int) -> Iterator[dict[str, str]]:
    """On each level from the leaf up: the digests before and after the leaf's ancestor."""
    if height:
        child, rest = divmod(at, FANOUT ** (height - 1))
        yield from siblings(node.children[child], rest, height - 1)
        digests = [c.digest for c in node.children]
        yield {"before": "".join(digests[:child]), "after": "".join(digests[child + 1 :])}


def fold(digest: str, path: list[dict[str, str]]) -> str:
    """The top digest that a node and its siblings on the way up give."""
    for level in path:
        digest = hashlib.sha256(f"{level['before']}{digest}{level['after']}".encode()).hexdigest()
    return digest


def block_height(size: int) -> int:
    """Levels that a block of a tree with ``size`` nodes has: fewer than three only if the tree ends there."""
    height = 0
    while height < BLOCK_HEIGHT and FANOUT**height < size:
        height += 1
    return height


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of a record: each value with its length in bytes, so that no two records run together; ``-`` for a null."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of each block; ``tree, at, size, digest`` in and out."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        size = block["size"][0].as_py()
        digest = grow(block["digest"].to_pylist(), block_height(size)).digest
        return pa.table({"tree": block["tree"][:1], "at": [block["at"][0].as_py() // BLOCK], "size": [-(-size // BLOCK)], "digest": [digest]})

    return nodes.groupBy("tree", (F.col("at") / BLOCK).cast("bigint")).applyInArrow(top, "tree bigint, at bigint, size bigint, digest string")


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Each node's siblings up to the root, from those of its block (``tree, at, path`` in ``above``)
    and, for a node with a ``changed`` digest, the version that it makes."""

    def climb(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        height, rest = block_height(block["size"][0].as_py()), top["path"][0].as_py()
        base = grow(block["digest"].to_pylist(), height)
        paths = [[*siblings(base, k, height), *rest] for k in range(len(block))]
        roots = [None if new is None else fold(replace(base, k, height, new).digest, rest) for k, new in enumerate(block["changed"].to_pylist())]
        return block.append_column("path", pa.array(paths, _ARROW_PATH)).append_column("version_root", pa.array(roots, pa.string()))

    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in nodes.dtypes), f"path {_PATH}", "version_root string"])
    return nodes.groupBy("tree", (F.col("at") / BLOCK).cast("bigint")).cogroup(above.groupBy("tree", "at")).applyInArrow(climb, schema)


def build(records: DataFrame, fields: list[str], tree: str, id: str, altered: dict[str, str] | None = None) -> DataFrame:
    """The manifest: for each record ``id``, ``leaf``, ``subroot`` (the top of its tree), ``root``, ``proof`` (per level
    up to the root, the digests ``before`` and ``after``) and ``version_root``.

    ``altered`` names, for some ``fields``, the column with a later value. ``version_root`` is the root of the version
    that the later record makes: equal to ``root`` if and only if nothing has changed. Without ``altered`` it is null.

    There is one tree for each value of ``tree``, nulls among them; trees stand in bytewise order, the null's first.
    Records of one tree stand in the order of ``id``, nulls first; ties by digest, so repeated rows are leaves of their
    own, next to each other. Texts are digested whole, null and empty ones differently. An empty table has no manifest
    rows. Other columns are not looked at, whatever their names.
    """
    ship_package(records.sparkSession)
    later = record_digest([F.col((altered or {}).get(f, f)) for f in fields]) if altered else F.lit(None).cast("string")
    leaves = records.select(F.col(id).alias("id"), F.col(tree).alias("kind"), record_digest([F.col(f) for f in fields]).alias("digest"), later.alias("changed"))
    leaves = number_rows(leaves, ["kind"], ["id", "digest", "changed"])
    trees = number_rows(leaves.groupBy("kind").agg(F.count("*").alias("size")), [], ["kind"], into="tree")
    n_trees = trees.count()
    if not n_trees:
        return leaves.select(F.col("id").alias(id), F.col("digest").alias("leaf"), *(F.lit("").alias(c) for c in ("subroot", "root")), F.lit(None).cast(_PATH).alias("proof"), F.col("changed").alias("version_root"))
    trees = materialize(trees.withColumnRenamed("kind", "of"), "trees")
    leaves = leaves.join(trees, F.col("kind").eqNullSafe(F.col("of"))).drop("kind", "of")

    def climb(layer: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """The layers of blocks above ``layer``, and the single node in which each tree ends."""
        layers = []
        while True:
            layers.append(layer)
            layer = materialize(_tops(layer.select("tree", "at", "size", "digest")), "nodes")
            if layer.where("size > 1").isEmpty():
                return layers, layer

    def descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
        for layer in reversed(layers[1:]):
            above = _paths(layer.withColumn("changed", F.lit(None).cast("string")), above).select("tree", "at", "path")
        return _paths(layers[0], above)

    lower, subroots = climb(leaves)
    upper, top = climb(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(n_trees).cast("bigint").alias("size"), "digest", F.lit(None).cast("string").alias("changed")))
    root = top.first()["digest"]
    above = materialize(descend(upper, top.select("tree", "at", F.array().cast(_PATH).alias("path"))).select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path"), "paths")
    tops = subroots.select("tree", F.col("digest").alias("subroot"))
    return descend(lower, above).join(tops, "tree").select(
        F.col("id").alias(id), F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), F.col("path").alias("proof"), "version_root"
    )
