"""A Merkle manifest of a table: one root digest for all rows, and a short proof for each of them.

A row's leaf is the digest of its columns. The leaves of a group, in the order of their ids, are hashed
in runs of eight until one node remains, the group's subroot; the subroots, in the order of the groups,
give the root in the same way.

The nodes are stored in blocks: aligned subtrees of up to 4,096 leaves, each a Parquet row. Inside a
block they lie in van Emde Boas order: a tree is cut at half its height, its upper part comes first,
then each lower tree, all laid out by the same rule, so nodes that a proof needs lie close together
whatever the size of a cache line or page. The roots of a level's blocks are the leaves of the next.

A task holds one block and the rows in it, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaweave.llm.shared import written

# Levels below a block's root, with eight nodes under each.
HEIGHT = 4
_WIDTH = 8**HEIGHT
_STEP = "array<struct<place:int,run:binary>>"
_BLOCK = "tree string, block long, lone boolean, height int, leaves int, nodes binary, root binary"


@dataclass(frozen=True)
class Fields:
    """Columns that a leaf covers, the one that groups rows and the one that orders and names them."""

    covered: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"


@dataclass(frozen=True)
class Manifest:
    """Where each row's leaf lies (``key, tree, position, leaf``), and the blocks with what lies above them."""

    places: DataFrame
    blocks: DataFrame
    fields: Fields


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of some columns: each as its length in bytes, a colon and its text, or a dash for null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def tree_size(levels: int) -> int:
    return (8**levels - 1) // 7


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes of one depth lie in a tree of ``levels`` levels in van Emde Boas order."""
    start = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        start += tree_size(upper) + (index >> 3 * depth) * tree_size(levels)
        index = index & 8**depth - 1
    return start


def _digest(run: bytes) -> bytes:
    return sha256(run.hex().encode()).digest()


def _width(leaves: int, up: int) -> int:
    return -(-leaves // 8**up)


def _height(leaves: int) -> int:
    return next(up for up in range(leaves) if _width(leaves, up) == 1)


def build_block(leaves: Sequence[bytes], height: int) -> np.ndarray:
    """All nodes over some leaves, 32 bytes each, in van Emde Boas order; places without a node stay zero."""
    nodes = np.zeros((tree_size(height + 1), 32), np.uint8)
    level = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
    nodes[address(height + 1, height, np.arange(len(level)))] = level
    for depth in range(height, 0, -1):
        children = nodes[address(height + 1, depth, np.arange(_width(len(leaves), height - depth)))].tobytes()
        above = b"".join(_digest(children[i:i + 256]) for i in range(0, len(children), 256))
        level = np.frombuffer(above, np.uint8).reshape(-1, 32)
        nodes[address(height + 1, depth - 1, np.arange(len(level)))] = level
    return nodes


def read_levels(nodes: bytes, leaves: int, height: int) -> list[bytes]:
    """The digests of each level of a stored block, from the leaves up, without the root."""
    table = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    return [table[address(height + 1, height - up, np.arange(_width(leaves, up)))].tobytes() for up in range(height)]


def proof(levels: list[bytes], index: int) -> list[dict]:
    """For each level from a leaf up: the run that its node belongs to, and its place there."""
    steps = []
    for level in levels:
        steps.append({"place": index % 8, "run": level[index // 8 * 256:index // 8 * 256 + 256]})
        index //= 8
    return steps


def fold(leaf: bytes, steps: list[dict]) -> bytes:
    """The root that a leaf gives together with its siblings."""
    for step in steps:
        at = 32 * step["place"]
        leaf = _digest(step["run"][:at] + leaf + step["run"][at + 32:])
    return leaf


def _siblings(steps: list[dict]) -> str:
    """Digest of all siblings of a proof, from the lowest level up and from left to right."""
    found = sha256()
    for step in steps:
        at = 32 * step["place"]
        found.update((step["run"][:at] + step["run"][at + 32:]).hex().encode())
    return found.hexdigest()


def _numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's ``position`` in its tree, from 0, and the ``total`` of the tree's rows."""
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "part", F.sum("n").over(tree).alias("total"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _build(key: tuple, table: pa.Table) -> pa.Table:
    tree, block = (value.as_py() for value in key)
    table = table.sort_by("position")
    leaves, total = table["digest"].to_pylist(), table["total"][0].as_py()
    lone = total <= _WIDTH
    height = _height(total) if lone else HEIGHT
    nodes = build_block(leaves, height)
    row = {"tree": tree, "block": block, "lone": lone, "height": height, "leaves": len(leaves),
           "nodes": nodes.tobytes(), "root": nodes[0].tobytes()}
    return pa.Table.from_pylist([row], pa.schema([
        ("tree", pa.string()), ("block", pa.int64()), ("lone", pa.bool_()), ("height", pa.int32()),
        ("leaves", pa.int32()), ("nodes", pa.binary()), ("root", pa.binary())]))


def _forest(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over ``tree, position, total, digest``, lowest level first, until each tree has one root."""
    levels = []
    while True:
        leaves = leaves.select("tree", "position", "total", "digest", F.expr(f"position DIV {_WIDTH}").alias("block"))
        levels.append(written(leaves.groupBy("tree", "block").applyInArrow(_build, _BLOCK), "manifest-blocks"))
        rest = levels[-1].filter("NOT lone")
        if rest.isEmpty():
            return levels
        total = F.count("*").over(Window.partitionBy("tree"))
        leaves = rest.select("tree", F.col("block").alias("position"), total.alias("total"), F.col("root").alias("digest"))


def _proofs(batches):
    """The way from every leaf of a block to the root of everything."""
    for batch in batches:
        for row in batch.to_pylist():
            levels = read_levels(row["nodes"], row["leaves"], row["height"])
            first = row["block"] * _WIDTH
            for start in range(0, row["leaves"], 256):
                found = range(start, min(start + 256, row["leaves"]))
                steps = [proof(levels, i) + row["above"] for i in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["tree"]] * len(found), pa.string()),
                    pa.array([first + i for i in found], pa.int64()),
                    pa.array(steps, pa.list_(pa.struct([("place", pa.int32()), ("run", pa.binary())]))),
                ], names=["tree", "block", "above"])


def _with_above(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with the way from their root to the root of everything; ``tops`` has it for whole trees."""
    above = None
    for blocks in reversed(levels):
        found = blocks.filter("lone").join(tops, "tree")
        if above is not None:
            found = found.unionByName(blocks.filter("NOT lone").join(above, ["tree", "block"]))
        above = found.mapInArrow(_proofs, f"tree string, block long, above {_STEP}")
    return found


def build_manifest(rows: DataFrame, fields: Fields = Fields()) -> Manifest:
    """Hash every row of a table into a manifest, written to the shared folder.

    Groups are ordered by the bytes of their names, a missing one first, and rows in them by key, also with
    nulls first; rows that repeat a key follow by their digests. An empty table gives an empty manifest.
    """
    group = F.col(fields.group).cast("string")
    leaves = rows.select(
        F.col(fields.key).alias("key"), F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        row_digest([F.col(name) for name in fields.covered]).alias("digest"))
    places = written(_numbered(leaves, ["key", "digest"], "manifest-leaves"), "manifest-places")
    levels = _forest(places)
    roots = levels[0].filter("lone")
    for level in levels[1:]:
        roots = roots.union(level.filter("lone"))
    roots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    roots = written(_numbered(roots, ["name"], "manifest-subroots"), "manifest-subroots")
    upper = _forest(roots)
    top = upper[-1].select("tree", F.col("root").alias("all"))
    ways = _with_above(upper, top.select("tree", F.array().cast(_STEP).alias("above")))
    ways = ways.mapInArrow(_proofs, f"tree string, block long, above {_STEP}").withColumnRenamed("block", "position")
    tops = roots.join(ways, ["tree", "position"]).join(top, "tree").select(
        F.col("name").alias("tree"), "above", F.col("digest").alias("subroot"), "all")
    blocks = _with_above(levels, tops.select("tree", "above")).join(tops.drop("above"), "tree")
    return Manifest(places.select("key", "tree", "position", F.col("digest").alias("leaf")), written(blocks, "manifest"), fields)


def _check(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Fold the digest of each row with the siblings that its block and the way above it hold."""
    found = {"proof_sha256": [], "folded": [], "subroot": [], "root": []}
    if len(blocks):
        block = blocks.to_pylist()[0]
        levels = read_levels(block["nodes"], block["leaves"], block["height"])
        for position, digest in zip(rows["position"].to_pylist(), rows["digest"].to_pylist()):
            steps = proof(levels, position % _WIDTH) + block["above"]
            found["proof_sha256"].append(_siblings(steps))
            found["folded"].append(fold(digest, steps))
        found["subroot"], found["root"] = [block["subroot"]] * len(rows), [block["all"]] * len(rows)
    else:
        found = {name: [None] * len(rows) for name in found}
    types = {"proof_sha256": pa.string()}
    columns = {name: pa.array(values, types.get(name, pa.binary())) for name, values in found.items()}
    return pa.table({"key": rows["key"], "leaf": rows["leaf"], "copies": rows["copies"]} | columns)


def verify(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Check rows, perhaps from another copy of the table, against a manifest.

    Returns for each row its key, under its own name, ``leaf`` (the digest that the manifest has for it),
    ``subroot``, ``root``, ``proof_sha256`` (digest of the siblings on its way to the root), ``folded_root``
    (what the row as it is now gives with them) and ``verified``, all digests in hexadecimal. A row is
    compared with the place of an equal row of its key, else with the first place of that key. A key that
    the manifest lacks gives nulls and isn't verified. An empty table gives an empty table.
    """
    fields = manifest.fields
    rows = rows.select(F.col(fields.key).alias("key"), row_digest([F.col(name) for name in fields.covered]).alias("digest"))
    rows = rows.groupBy("key", "digest").agg(F.count("*").alias("copies"))
    place = F.struct("tree", "position", "leaf")
    equal = manifest.places.groupBy(F.col("key").alias("k"), F.col("leaf").alias("d")).agg(F.min(place).alias("equal"))
    first = equal.groupBy(F.col("k").alias("named")).agg(F.min("equal").alias("first"))
    rows = rows.join(equal, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left")
    rows = rows.join(first, F.col("key").eqNullSafe(F.col("named")), "left")
    rows = rows.select("key", "digest", "copies", F.coalesce("equal", "first").alias("place")).select(
        "key", "digest", "copies", "place.*", F.expr(f"place.position DIV {_WIDTH}").alias("block"))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, leaf binary, copies long, proof_sha256 string, folded binary, subroot binary, root binary"
    found = rows.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(_check, schema)
    text = lambda name: F.lower(F.hex(name))
    return found.withColumn("copy", F.explode(F.expr("sequence(1L, copies)"))).select(
        F.col("key").alias(fields.key), text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        "proof_sha256", text("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"))
