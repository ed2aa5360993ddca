"""The tree of shared conversation starts: a node for each distinct sequence of first turns.

Each distinct turn (role and text) gets an id of fixed width, and a conversation becomes the string of its
turns' ids. Conversations are sorted by these strings and cut into parts of even size, wherever that falls,
so a start that a third of all conversations share is spread over many tasks. A task puts its part into an
adaptive radix tree and reads off a node wherever a path reaches the end of a turn.

A node can only have members in two parts if it lies on the way to the first or last conversation of one.
These few nodes are added up between tasks. All counts are sums, because each part also knows the last
conversation before it, and so which nodes are new.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaweave.llm.radix_tree import Node, insert
from betaweave.llm.shared import written

# A turn's id: part of a digest, then the number of characters of its text.
_HASH, _LENGTH = 16, 4
_ID = _HASH + _LENGTH
# Members of one distinct conversation are joined by runs of so many consecutive ids.
_RUN = 4096
_NOBODY = sha256(b"").hexdigest()

_NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id in hexadecimal digits; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * _HASH), F.lpad(F.hex(F.char_length(text)), 2 * _LENGTH, "0"))


def _sequences(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """``conv_id`` and the ids of its turns in order, as one binary string."""
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn", turn_id(F.col("role"), F.col("text")).alias("id"))
    turns = turns.filter("conv_id IS NOT NULL").select("conv_id", place.alias("place"))
    if members is not None:
        none = F.lit(None).cast(turns.schema["place"].dataType)
        turns = turns.unionByName(members.filter("conv_id IS NOT NULL").select("conv_id", none.alias("place")))
    ids = F.transform(F.array_sort(F.collect_list("place")), lambda place: place["id"])
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.unhex(F.array_join(ids, "")).alias("sequence"))


class _Part:
    """The distinct conversations of one part of the sorted order."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.before: bytes | None = None
        self.last: bytes | None = None
        self.ends = self.value = None

    def add(self, row: dict) -> None:
        if not row["n"]:
            self.before = row["sequence"]
            return
        if row["sequence"] != self.last:
            self.close()
            self.last, self.value, self.ends = row["sequence"], [0, row["least"], ""], sha256()
        elif self.value[0]:
            self.ends.update(b",")
        self.value[0] += row["n"]
        self.value[1] = min(self.value[1], row["least"])
        self.ends.update(row["members"].encode())

    def close(self) -> None:
        if self.last is not None:
            self.value[2] = self.ends.hexdigest()
            insert(self.root, self.last, self.value)

    def _turns(self) -> tuple[list[int], list[int], list[int], list[list | None], list[bytes | None]]:
        """Parent, depth, characters and value of each node, parents first, and its whole path where other parts may have it too."""
        parents, depths, sizes, values, paths = [-1], [0], [0], [None], [b""]
        stack = [(self.root, b"", 0)]
        while stack:
            node, rest, above = stack.pop()
            rest += node.path
            for at in range(0, len(rest) - _ID + 1, _ID):
                turn = rest[at:at + _ID]
                path = paths[above] + turn if paths[above] is not None else None
                shared = path is not None and (self.last.startswith(path) or self.before is not None and self.before.startswith(path))
                parents.append(above)
                depths.append(depths[above] + 1)
                sizes.append(int.from_bytes(turn[_HASH:], "big"))
                values.append(None)
                paths.append(path if shared else None)
                above = len(parents) - 1
            if node.value is not None:
                values[above] = node.value
            rest = rest[len(rest) // _ID * _ID:]
            stack.extend((child, rest, above) for _, child in node)
        return parents, depths, sizes, values, paths

    def nodes(self) -> pa.RecordBatch:
        self.close()
        parents, depths, sizes, values, paths = self._turns()
        count = len(parents)
        convs, least, children, leaves, saved = [0] * count, [None] * count, [0] * count, [0] * count, [0] * count
        filled = [False] * count
        for i in reversed(range(count)):
            old = self.before is not None and paths[i] is not None and self.before.startswith(paths[i])
            if values[i]:
                convs[i] += values[i][0]
                least[i] = values[i][1] if least[i] is None else min(least[i], values[i][1])
            if not filled[i]:
                leaves[i] += 1
            elif old and paths[i] == self.before:
                leaves[i] -= 1
            saved[i] += (convs[i] - (not old)) * sizes[i]
            above = parents[i]
            if above >= 0:
                filled[above] = True
                convs[above] += convs[i]
                least[above] = least[i] if least[above] is None else min(least[above], least[i])
                children[above] += not old
                leaves[above] += leaves[i]
                saved[above] += saved[i]
        name = [None if path is None else sha256(path).digest() for path in paths]
        closed = [above >= 0 and paths[above] is None for above in parents]
        columns = [name, [None if c or p < 0 else name[p] for c, p in zip(closed, parents)], least, depths,
                   [least[p] if c else None for c, p in zip(closed, parents)], convs, children, leaves, saved,
                   [value[2] if value else None for value in values]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODE.types)], schema=_NODE)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each part; rows come sorted by part and sequence."""
    part, number = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != number:
                if part is not None:
                    yield part.nodes()
                part, number = _Part(), row["part"]
            part.add(row)
    if part is not None:
        yield part.nodes()


def shared_starts(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The tree of first turns of some conversations.

    ``turns`` has ``conv_id, turn, role, text``; turns follow by ``turn``, null first, and rows that agree in it
    by an id of their content. Null roles and texts count as empty; rows without ``conv_id`` are left out.
    ``members`` may name conversations that have no turn. Returns for each node: ``conv_id`` (its smallest member),
    ``depth`` (turns), ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children under or at it), ``saved_tokens`` (characters that needn't be read again when its subtree is processed
    as a tree) and ``ends_sha256`` (digest of the sorted ids, joined by commas, of the members that end there).
    Without conversations the result is empty. A conversation's turn ids, 20 bytes each, must fit into a task.
    """
    rows = _sequences(turns, members).groupBy("sequence", F.expr(f"conv_id DIV {_RUN}").alias("run")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("ids"))
    rows = rows.select("sequence", "run", F.size("ids").cast("long").alias("n"), F.element_at("ids", 1).alias("least"),
                       F.array_join(F.col("ids").cast("array<string>"), ",").alias("members"))
    rows = written(rows.repartitionByRange("sequence").withColumn("part", F.spark_partition_id()), "conversation-sequences")
    last = rows.groupBy("part").agg(F.max("sequence").alias("sequence"))
    before = last.select(F.lead("part").over(Window.orderBy("part")).alias("part"), "sequence").filter("part IS NOT NULL")
    rows = rows.unionByName(before.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
    rows = rows.repartition("part").sortWithinPartitions("part", "sequence", "run")
    schema = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
              "n_leaves long, saved_tokens long, ends_sha256 string")
    nodes = written(rows.mapInArrow(_grow, schema), "conversation-nodes")
    shared = nodes.filter("node IS NOT NULL").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(name).alias(name) for name in _COUNTS), F.max("ends_sha256").alias("ends_sha256"))
    shared = written(shared, "conversation-seams")
    own = nodes.filter("node IS NULL").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return own.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_COUNTS,
        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"))
