"""A Merkle manifest of a dataset, with proofs that regenerate what is not stored.

Every row is a leaf.  The leaves of a group, in key order, form a tree whose
nodes each hash a run of eight; the groups' roots, in group order, form one more
tree with the root of the dataset.

Only every third level is stored.  So the nodes between two stored levels fall
into aligned subtrees of at most 512 stored descendants.  To build the next
level, or to extract proofs, each subtree is rebuilt in memory from those
descendants, its results are emitted, and the interior nodes are dropped again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import running_sum, store

#: Consecutive nodes that one parent hashes.
ARITY = 8

#: Levels from one stored level to the next.
STEP = 3

#: Stored nodes below one subtree.
BLOCK = ARITY**STEP

#: The siblings on the way to the root: for each level, those before and those after the node.
Path = list[dict[str, str]]
PATH_SQL = "ARRAY<STRUCT<before: STRING, after: STRING>>"
PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def node_hash(*parts: str) -> str:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(columns: Sequence[Column]) -> Column:
    """The digest of one row: each value with its length in bytes before it, ``-`` for a null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def subtree(digests: list[str], width: int) -> list[list[str]]:
    """The levels of one aligned subtree, up to the next stored one.

    ``width`` is the number of nodes that the whole tree has at the lowest
    level: a level with a single node is the tree's last.
    """
    levels = [digests]
    while len(levels) <= STEP and width > 1:
        below = levels[-1]
        levels.append([node_hash(*below[i : i + ARITY]) for i in range(0, len(below), ARITY)])
        width = -(-width // ARITY)
    return levels


def sibling_path(levels: list[list[str]], place: int) -> Path:
    """The siblings of the lowest node at ``place``, for each level of its subtree."""
    path = []
    for level in levels[:-1]:
        first = place - place % ARITY
        path.append({"before": "".join(level[first:place]), "after": "".join(level[place + 1 : first + ARITY])})
        place //= ARITY
    return path


def folded(leaf: str, path: Path) -> str:
    """The root that a leaf leads to with the siblings of its path."""
    for level in path:
        leaf = node_hash(level["before"], leaf, level["after"])
    return leaf


@dataclass
class Manifest:
    """The stored levels of some trees, lowest first, as ``tree, place, digest``.

    The lowest level keeps the rows' other columns too.  The highest holds the
    root of each tree, and ``widths`` the number of ``leaves`` of each.
    """

    levels: list[DataFrame]
    widths: DataFrame

    def subtrees(self, level: int) -> DataFrame:
        """The nodes of a stored level, each with its ``block``, the subtree that it is in."""
        size = BLOCK**level
        width = F.floor((F.col("leaves") + (size - 1)) / size).cast("long")
        return self.levels[level].join(self.widths.select("tree", width.alias("width")), "tree").withColumn(
            "block", F.floor(F.col("place") / BLOCK).cast("long")
        )


def grow(leaves: DataFrame, name: str) -> Manifest:
    """Build and store the trees over stored ``tree, place, digest`` rows, placed from 0 in each tree."""
    widths = store(leaves.groupBy("tree").agg(F.count("*").alias("leaves")), f"{name}-widths")
    widest = widths.agg(F.max("leaves")).first()[0] or 0
    manifest = Manifest([leaves], widths)

    def top(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = subtree(nodes["digest"].to_pylist(), nodes["width"][0].as_py())
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "digest": levels[-1]})

    while BLOCK ** (len(manifest.levels) - 1) < widest:
        below = manifest.subtrees(len(manifest.levels) - 1).select("tree", "block", "place", "digest", "width")
        above = below.groupBy("tree", "block").applyInArrow(top, "tree STRING, place BIGINT, digest STRING")
        manifest.levels.append(store(above, f"{name}-{len(manifest.levels)}"))
    return manifest


def descend(
    manifest: Manifest, level: int, above: DataFrame, emit: Callable[[pa.Table, list[Path]], pa.Table], schema: str
) -> DataFrame:
    """Rebuild the subtrees over a stored level and emit something for each node's path to the root.

    ``above`` has ``tree, place, path`` of the stored level above, that is of the subtrees' tops.
    """

    def extract(nodes: pa.Table, tops: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = subtree(nodes["digest"].to_pylist(), nodes["width"][0].as_py())
        upper = tops["path"][0].as_py()
        return emit(nodes, [sibling_path(levels, i) + upper for i in range(len(nodes))])

    # New names for all columns, as both sides can come from the same stored level.
    tops = above.select(F.col("tree").alias("top_tree"), F.col("place").alias("top"), F.col("path").alias("path"))
    tops = tops.groupBy("top_tree", "top")
    return manifest.subtrees(level).groupBy("tree", "block").cogroup(tops).applyInArrow(extract, schema)


def tops_of_leaves(manifest: Manifest, above: DataFrame, name: str) -> DataFrame:
    """``tree, place, path`` of the lowest subtrees' tops; ``above`` has ``tree, path`` of the trees' roots."""

    def emit(nodes: pa.Table, paths: list[Path]) -> pa.Table:
        return pa.table([nodes["tree"], nodes["place"], pa.array(paths, PATH)], names=["tree", "place", "path"])

    found = above.select("tree", F.lit(0).cast("long").alias("place"), "path")
    for level in range(len(manifest.levels) - 2, 0, -1):
        found = store(descend(manifest, level, found, emit, f"tree STRING, place BIGINT, path {PATH_SQL}"), f"{name}-{level}")
    return found


def build(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang", also: Sequence[str] = ()) -> Manifest:
    """The manifest of a table: one tree per ``group``, its rows in ascending order of ``key``.

    A row's leaf covers ``columns``.  A null group is a tree of its own, and a
    null key comes first.  Rows with the same key stand in order of their
    digest, so the roots do not depend on the order in which rows are read.
    Columns named in ``also`` are kept beside the leaves.
    """
    # Trees are ordered by name, and the one of the null group has the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(key).alias("key"), leaf_hash([F.col(c) for c in columns]).alias("digest"), *also
    )
    return grow(running_sum(store(leaves, "manifest-leaves"), "place", ["key", "digest"], group="tree"), "manifest")


def verify(manifest: Manifest, claimed: str) -> DataFrame:
    """Extract the proof of every row and check a claimed leaf against it.

    ``claimed`` names a column kept beside the leaves: the digest of the row as
    somebody else holds it.  Returns ``key, leaf, subroot`` (of the row's tree),
    ``root`` (of all trees), ``proof_sha256`` (over all siblings from the leaf to
    the root), ``folded_root`` (where the claimed leaf and the siblings lead) and
    ``verified``.  An empty table has no root and gives no rows.
    """
    subroots = manifest.levels[-1].select(F.lit("").alias("group"), F.col("tree").alias("name"), "digest")
    ordered = running_sum(subroots, "place", ["name"])
    upper = grow(ordered.select(F.col("group").alias("tree"), "place", "digest", "name"), "manifest-groups")
    root = upper.levels[-1].select("tree", F.array().cast(PATH_SQL).alias("path"))

    def to_groups(nodes: pa.Table, paths: list[Path]) -> pa.Table:
        return pa.table([nodes["name"], pa.array(paths, PATH)], names=["tree", "path"])

    def check(nodes: pa.Table, paths: list[Path]) -> pa.Table:
        proofs = [node_hash(*(part for level in path for part in (level["before"], level["after"]))) for path in paths]
        ends = [folded(leaf, path) for leaf, path in zip(nodes[claimed].to_pylist(), paths)]
        return pa.table(
            [nodes["tree"], nodes["key"], nodes["digest"], pa.array(proofs, pa.string()), pa.array(ends, pa.string())],
            names=["tree", "key", "leaf", "proof_sha256", "folded_root"],
        )

    groups = store(
        descend(upper, 0, tops_of_leaves(upper, root, "manifest-group-paths"), to_groups, f"tree STRING, path {PATH_SQL}"),
        "manifest-group-paths",
    )
    kind = manifest.levels[0].schema["key"].dataType.simpleString()
    rows = descend(
        manifest, 0, tops_of_leaves(manifest, groups, "manifest-paths"), check,
        f"tree STRING, key {kind}, leaf STRING, proof_sha256 STRING, folded_root STRING",
    )
    roots = manifest.levels[-1].select("tree", F.col("digest").alias("subroot"))
    top = upper.levels[-1].first()
    root_digest = F.lit(top["digest"] if top else None).cast("string")
    return rows.join(roots, "tree").select(
        "key", "leaf", "subroot", root_digest.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root_digest).alias("verified"),
    )
