"""Near duplicates: documents whose word shingles have a Jaccard similarity above a threshold.

A size-aware join finds the documents that can be similar:

* Light sets are so small that two similar ones differ in one shingle at most, so the smaller one is
  among the larger one's subsets of one shingle less. Each light set lists itself and those subsets.
* Heavy sets are cut into parts by the shingles' hashes, some parts more than two similar sets can differ
  in shingles. They then agree on several whole parts. Each set may leave out as many of its most common
  parts as there are spare ones: two similar sets still meet in the inverted list of a part, and passages that
  many documents quote bring nobody together.

The boundary between the two is where they list the fewest entries, given the sizes in the corpus.
Each list links its members to its smallest one. Documents linked that way are compared shingle by
shingle, in blocks; a block only looks for similar documents among those it hasn't yet connected. So
large groups of copies never turn into all their pairs, yet no link between two components is lost.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaweave.llm.components import connected
from betaweave.llm.shared import WORD, small_batches, written
from betaweave.operators.joins import broadcast_if_small

_WORDS = re.compile(WORD)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)
# Parts that heavy sets are cut into beyond those needed, as a share of the needed ones.
_SPARE = 0.3
# Documents that one comparison block takes from each side.
_BLOCK = 1000
# The lists are joined in so many passes, each over its share of the keys; shuffle files take that much less disk.
_PASSES = 4


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words are compared; similar sets share ``percent`` of their union."""

    words: int = 5
    percent: int = 80

    def most_apart(self, size: int) -> int:
        """Shingles in which a set of this size can differ from a similar one that is no smaller."""
        return size * (100 - self.percent) // self.percent

    @functools.cached_property
    def light_sizes(self) -> range:
        """Sizes at which similar sets can differ, but only in one shingle."""
        sizes = [n for n in range(1, 201) if self.most_apart(n) == 1]
        return range(sizes[0], sizes[-1] + 1) if sizes else range(1, 1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD[2]
    return values ^ (values >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 150_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text with fewer words is one shingle, one without words has none."""
    found = _WORDS.findall((text or "").translate(_UPPER))
    values = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(values))
    if not width:
        return values
    total = np.full(len(values) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total * _ODD[0] + values[k : len(values) - width + 1 + k])
    return np.unique(total)


@functools.lru_cache(maxsize=100_000)
def _classes(size: int, similarity: Similarity) -> tuple[int, tuple[tuple[int, int, int], ...]]:
    """Where a set of this size meets others: its class number, and its own class and the one below.

    A class holds sizes whose largest is similar to its smallest. It is given as its smallest size, the parts
    that each set must be listed under, and all parts that sets are cut into.
    """
    low, below, index = 1, 0, 0
    while size > low * 100 // similarity.percent:
        low, below, index = low * 100 // similarity.percent + 1, low, index + 1
    found = []
    for start in filter(None, (low, below)):
        needed = similarity.most_apart(start * 100 // similarity.percent) + 1
        found.append((start, needed, needed + math.ceil(_SPARE * needed)))
    return index, tuple(found)


def part_keys(shingles: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, list[int]]:
    """A key for each part of a heavy set in each class it meets, and how many keys it can do without.

    A key's last bit tells even from odd classes, and the second result has a number for each of the two. Parts
    without shingles count as the most common ones, so they are left out first.
    """
    keys, spare = [], [0, 0]
    index, classes = _classes(len(shingles), similarity)
    for odd, (start, needed, parts) in zip((index % 2, 1 - index % 2), classes):
        at = (shingles % np.uint64(parts)).astype(np.int64)
        sums, listed = np.zeros(parts, np.uint64), np.zeros(parts, bool)
        np.add.at(sums, at, _mix(shingles))
        listed[at] = True
        empty = np.flatnonzero(~listed)
        listed[empty[parts - needed :]] = True
        key = _mix(sums * _ODD[0] + np.arange(parts, dtype=np.uint64) * _ODD[1] + np.uint64(start))
        keys.append((key[listed] & ~np.uint64(1)) | np.uint64(odd))
        spare[odd] = int(listed.sum()) - needed
    return np.concatenate(keys), spare


def subset_keys(shingles: np.ndarray) -> np.ndarray:
    """A key for a light set and for each of its subsets of one shingle less."""
    mixed = _mix(shingles)
    total = mixed.sum(dtype=np.uint64)
    return _mix(np.append(total, total - mixed) ^ _ODD[3])


def link_tree(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that are connected, one less than each component has members."""
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    owner = np.repeat(np.arange(len(sets)), sizes)
    waiting, marked = np.ones(len(sets), bool), np.zeros(codes.max(initial=0) + 1, bool)
    links, queue, left = [], [], len(sets)
    while waiting.any():
        if not queue:
            queue.append(int(waiting.argmax()))
            waiting[queue[0]] = False
        if 2 * waiting.sum() < left:
            left = waiting.sum()
            codes, owner = codes[waiting[owner]], owner[waiting[owner]]
        one = queue.pop()
        marked[own[one]] = True
        shared = np.bincount(owner[marked[codes]], minlength=len(sets))
        marked[own[one]] = False
        near = np.flatnonzero(waiting & (100 * shared >= percent * (sizes + sizes[one] - shared)))
        waiting[near] = False
        links += [(one, int(other)) for other in near]
        queue += near.tolist()
    return links


def _sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Size and hash of each document's set, and the keys it is listed under as a light and as a heavy set."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        light = similarity.light_sizes
        for batch in small_batches(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, similarity.words)
                n = len(shingles)
                parts, spare = part_keys(shingles, similarity) if n >= light.start else ([], [0, 0])
                rows.append((
                    n, xxhash.xxh3_128_digest(shingles.tobytes()),
                    subset_keys(shingles).view(np.int64) if light.start <= n <= light.stop else [],
                    np.asarray(parts, np.uint64).view(np.int64), spare))
            columns = list(zip(*rows))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()),
                 pa.array(columns[2], longs), pa.array(columns[3], longs), pa.array(columns[4], pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set_hash", "subsets", "parts", "spare"])

    schema = "doc_id long, n_shingles long, set_hash binary, subsets array<long>, parts array<long>, spare array<int>"
    return docs.select("doc_id", "text").mapInArrow(keys, schema)


def cheapest_boundary(sets: DataFrame, similarity: Similarity) -> int:
    """The size from which sets count as heavy, so that light and heavy sets together have the fewest entries."""
    light = similarity.light_sizes
    found = sets.filter(F.col("n_shingles").between(light.start, light.stop)).groupBy("n_shingles").agg(
        F.sum(F.size("subsets")).alias("subsets"), F.sum(F.size("parts")).alias("parts")).collect()
    cost = lambda start: sum(r["subsets"] * (r["n_shingles"] <= start > light.start) + r["parts"] * (r["n_shingles"] >= start) for r in found)
    return min(range(light.start, light.stop + 1), key=cost)


def _lists(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The lists with more than one member: ``key, doc_id``, each document in those it can't do without."""
    start = cheapest_boundary(sets, similarity)
    light = sets.filter((F.col("n_shingles") <= start) & F.lit(start > similarity.light_sizes.start))
    heavy = sets.filter(F.col("n_shingles") >= start).select("doc_id", "spare", F.explode("parts").alias("key"))
    odd = F.col("key").bitwiseAND(F.lit(1)).cast("int")
    listed = light.select("doc_id", F.explode("subsets").alias("key"), F.lit(0).alias("spare")).union(
        heavy.select("doc_id", "key", F.get("spare", odd)))
    shared = []
    for part in range(_PASSES):
        some = listed.filter(F.pmod(F.shiftright("key", 1), F.lit(_PASSES)) == part)
        sizes = written(some.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "list-sizes")
        shared.append(written(some.join(sizes, "key"), "shared-lists"))
    commonest = Window.partitionBy("doc_id", odd).orderBy(F.desc("members"), F.desc("key"))
    ranked = functools.reduce(DataFrame.union, shared).withColumn("rank", F.row_number().over(commonest))
    return written(ranked.filter("rank > spare").select("key", "doc_id"), "lists")


def _candidates(sets: DataFrame, copies: DataFrame, similarity: Similarity) -> DataFrame:
    """Links from each list's smallest document to its others; every similar pair is connected by them."""
    lists = _lists(sets.filter("doc_id IS NOT NULL").join(broadcast_if_small(copies), "doc_id", "left_anti"), similarity)
    heads = lists.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).filter("head < last")
    links = lists.join(written(heads.select("key", "head"), "list-heads"), "key").filter("head < doc_id")
    return links.select(F.col("head").alias("a"), F.col("doc_id").alias("b"))


def _similar(docs: DataFrame, groups: DataFrame, sizes: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the documents of each group in pairs of blocks; returns links that connect what is similar.

    Similar sets lie in the same tier of sizes or in neighbouring ones, so each tier is compared with
    itself and with the one below.
    """
    tier = F.floor(F.log("n_shingles") / (math.log(100 / similarity.percent) + 1e-9)).cast("int")
    tiered = groups.join(sizes, groups["node"] == sizes["doc_id"]).select("node", "component", tier.alias("of"))
    tiered = tiered.withColumn("tier", F.explode(F.array("of", F.col("of") + 1)))
    blocks = tiered.groupBy("component", "tier").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"), F.max("of").alias("top"))
    blocks = blocks.filter("top = tier").drop("top")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    members = written(tiered.join(blocks, ["component", "tier"]).select("node", "component", "tier", "blocks", own.alias("own")).distinct(), "blocks")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(members), F.col("doc_id") == F.col("node"))
    texts = texts.select("component", "tier", "doc_id", "text", F.inline(pairs))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pylist()
        links = link_tree([shingle_set(text.as_py(), similarity.words) for text in table["text"]], similarity.percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return texts.groupBy("component", "tier", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The component of similar documents that each document belongs to.

    Returns ``doc_id, n_shingles, component_id`` for each row of ``docs``; ``component_id`` is the smallest
    id that can be reached over links, the document's own included. Null and empty texts have no
    shingles and are linked with nothing. Rows that share an id are one document with the links of all its
    texts. A row without id gets the component of its equals, or null.
    """
    sets = written(_sets(docs, similarity), "shingle-sets")
    equal = sets.filter("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    equal = written(equal.filter("n > 1").select("set_hash", "first"), "equal-sets")
    sizes = sets.select("doc_id", "n_shingles", "set_hash").join(equal, "set_hash", "left")
    sizes = written(sizes.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "first-equals")
    copies = sizes.filter("doc_id <> first").select("doc_id", "first")
    groups = written(connected(_candidates(sets, copies.select("doc_id"), similarity)), "candidate-groups")
    links = _similar(docs, groups, sizes.select("doc_id", "n_shingles").filter("n_shingles > 0"), similarity).union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    components = written(connected(links), "components")
    return sizes.join(components, sizes["first"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Rows of ``docs`` without those whose component has a smaller id; rows without id stay."""
    found = near_duplicates(docs, similarity)
    dropped = written(found.filter("component_id < doc_id").select(F.col("doc_id").alias("dropped")).distinct(), "near-duplicates")
    return docs.join(broadcast_if_small(dropped), docs["doc_id"] == dropped["dropped"], "left_anti")
