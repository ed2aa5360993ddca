"""Removing passages that an earlier document already has.

Every byte goes that lies in a string of ``length`` bytes which also starts in a document with a smaller id.

1. Each string of that length contains an anchor, which only the string's own bytes decide: the
   leftmost of its short windows with the least hash. Documents list their anchors, each with a hash of
   its surroundings, that is of all strings it can be the anchor of.
2. Where all documents with an anchor agree on its surroundings, all but the first lose them.
3. Elsewhere, which is mostly at the ends of shared passages, the surroundings themselves are gathered.
   Suffix sorting and the common prefixes of neighbours show which of their strings are shared.
4. The covered bytes of each document are cut out.

Equal texts are set apart first: all but the first one go as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaweave.llm.shared import whole_text, written
from betaweave.llm.suffixes import common_prefixes, suffix_order, words
from betaweave.operators.joins import broadcast_if_small

_WINDOW = 20
_CHUNK = 1 << 20
_BATCH = 100_000
# Bytes of surroundings that are sorted together; more only if they belong to one anchor.
_SORTED_BYTES = 1_000_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_LAST_ID = 2**63 - 1


def _hash(words: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(words[0]), np.uint64)
    for word in words:
        total = (total ^ word) * _MIX[0]
        total = (total ^ (total >> np.uint64(32))) * _MIX[1]
    return total ^ (total >> np.uint64(29))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and window hashes of a text's anchors, in ascending order of place."""
    found, reach = [], length - _WINDOW + 1
    for start in range(0, max(0, len(data) - length + 1), _CHUNK):
        part = data[start : start + _CHUNK + length - 1]
        count, word = len(part) - _WINDOW + 1, words(part)
        hashes = _hash([word[k : k + count] for k in (0, 8, _WINDOW - 8)])
        least = (hashes & ~np.uint64((1 << 21) - 1)) | np.arange(count, dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = np.unique(least & np.uint64((1 << 21) - 1)).astype(np.int64)
        found.append((start + place, hashes[place]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, hashes = (np.concatenate(x) for x in zip(*found))
    places, first = np.unique(places, return_index=True)
    return places, hashes[first]


def surroundings(places: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """From where to where the strings reach that can have an anchor at these places."""
    return np.maximum(places - (length - _WINDOW), 0), np.minimum(places + length, size)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def _listed(docs: DataFrame, length: int, with_place: bool) -> DataFrame:
    """A row for each anchor: its hash, the document, and its place or the hash of its surroundings."""

    def detail(data: np.ndarray, places: np.ndarray) -> np.ndarray:
        if with_place:
            return places
        start, end = surroundings(places, len(data), length)
        word, parts = words(data), [(end - start).astype(np.uint64)]
        for k in range(0, 2 * length - _WINDOW, 8):
            bits = np.clip((end - start - k) * 8, 0, 64).astype(np.uint64)
            part = word[np.minimum(start + k, len(data))] >> np.minimum(np.uint64(64) - bits, np.uint64(63))
            parts.append(np.where(bits > 0, part, np.uint64(0)))
        return _hash(parts).view(np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        table = lambda: pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], ["anchor", "doc", "detail"])
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                data = _bytes(text)
                places, keys = anchors(data, length)
                held.append((keys.view(np.int64), np.full(len(keys), doc), detail(data, places)))
                size += len(keys)
                if size > _BATCH:
                    yield table()
                    held, size = [], 0
        if held:
            yield table()

    return docs.mapInArrow(find, "anchor long, doc long, detail long")


def shared_strings(texts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that a text with a smaller document id has too: which text, and where they start."""
    sizes = np.array([len(x) for x in texts])
    data, owner = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), sizes)
    starts = np.cumsum(sizes) - sizes
    order = suffix_order(data, length)
    order = order[order + length <= (starts + sizes)[owner[order]]]
    if not len(order):
        return order, order
    first = np.flatnonzero(common_prefixes(data, order, length) < length)
    least = np.repeat(np.minimum.reduceat(docs[owner[order]], first), np.diff(np.append(first, len(order))))
    later = order[docs[owner[order]] > least]
    return owner[later], later - starts[owner[later]]


def _with_partner(rows: list[tuple], length: int) -> list[int]:
    """Rows whose surroundings can share a string with another row's of the same anchor.

    A string reaches beyond its anchor by at least half of the remaining bytes, on one side or the other,
    so the rows must agree there.
    """
    half = (length - _WINDOW) // 2
    left = [(key, around[at - half : at]) if at >= half else None for key, _, _, at, around in rows]
    right = [(key, around[at + _WINDOW : at + _WINDOW + half]) if len(around) >= at + _WINDOW + half else None for key, _, _, at, around in rows]
    lefts, rights = Counter(left), Counter(right)
    return [i for i, (x, y) in enumerate(zip(left, right)) if (x and lefts[x] > 1) or (y and rights[y] > 1)]


def covered_spans(rows: list[tuple], length: int) -> tuple[list[int], list[int], list[int]]:
    """Documents, starts and ends of what earlier documents have, given all surroundings of some anchors.

    Rows are ``anchor, document, start, place of the anchor within, surroundings``. Where surroundings are
    equal, the first document stands for the others, which lose them as a whole.
    """
    first: dict[tuple, int] = {}
    for key, doc, _, _, around in rows:
        first[key, around] = min(doc, first.get((key, around), doc))
    found = [(doc, start, start + len(around)) for key, doc, start, _, around in rows if doc > first[key, around]]
    rows = [row for row in rows if row[1] == first[row[0], row[4]]]
    rows = [rows[i] for i in _with_partner(rows, length)]
    if rows:
        which, at = shared_strings([row[4] for row in rows], np.array([row[1] for row in rows]), length)
        if len(at):
            order = np.lexsort((at, which))
            which, at = which[order], at[order]
            new = np.flatnonzero(np.append(True, (which[1:] != which[:-1]) | (at[1:] > at[:-1] + length)))
            last = np.append(new[1:], len(at)) - 1
            found += [(rows[i][1], rows[i][2] + a, rows[i][2] + b + length) for i, a, b in zip(which[new].tolist(), at[new].tolist(), at[last].tolist())]
    docs, starts, ends = zip(*found) if found else ((), (), ())
    return docs, starts, ends


def _compare(rows: DataFrame, length: int) -> DataFrame:
    """Spans that earlier documents have, from the surroundings of anchors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        spans = lambda: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in covered_spans(held, length)], ["doc", "start", "end"])
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > _SORTED_BYTES and row[0] != held[-1][0]:
                    yield spans()
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield spans()

    ordered = rows.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(compare, "doc long, start long, end long")


def _around(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around each of the given places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(*(batch.column(name).to_pylist() for name in ("doc", "text", "places"))):
                data, keys, at = text.encode(), [x["anchor"] for x in found], np.array([x["place"] for x in found])
                start, end = surroundings(at, len(data), length)
                around = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([doc] * len(keys), pa.int64()), pa.array(start), pa.array(at - start), pa.array(around, pa.binary())],
                    ["anchor", "doc", "start", "at", "around"])

    by_doc = places.groupBy("doc").agg(F.collect_list(F.struct("anchor", "place")).alias("places"))
    return docs.join(by_doc, "doc").select("doc", "text", "places").mapInArrow(cut, "anchor long, doc long, start long, at long, around binary")


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the passages that documents with smaller ids have.

    Returns ``doc_id, n_bytes, starts, ends, kept``: the removed spans, in bytes of the UTF-8 text, and the
    remaining bytes. Null texts count as empty; texts shorter than ``length`` stay as they are. Rows
    without id come after all others and are equal in rank. Ids should be unique: rows that repeat an id
    are one document, and a span found in one of its texts is cut from all.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), whole_text().alias("text"))
    hashed = rows.select("doc", F.md5("text").alias("hash"))
    equal = written(hashed.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last"), "equal-texts")
    copies = written(hashed.join(equal, "hash").filter("doc > first").select(F.col("doc").alias("copy")).distinct(), "text-copies")
    distinct = rows.join(broadcast_if_small(copies), rows["doc"] == copies["copy"], "left_anti").select("doc", "text")

    found = _listed(distinct, length, with_place=False).groupBy("anchor").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.min("detail").alias("low"), F.max("detail").alias("high"))
    shared = written(found.filter("first < last").select("anchor", "first", (F.col("low") != F.col("high")).alias("mixed")), "shared-anchors")
    places = written(
        _listed(distinct, length, with_place=True).join(shared, "anchor").filter("mixed OR doc > first")
        .select("anchor", "doc", F.col("detail").alias("place"), "mixed"), "anchor-places")
    compared = _compare(_around(distinct, places.filter("mixed"), length), length)

    alike = places.filter("NOT mixed").select("doc", (F.col("place") - (length - _WINDOW)).alias("start"), (F.col("place") + length).alias("end"))
    whole = copies.select(F.col("copy").alias("doc"), F.lit(0).cast("long").alias("start"), F.lit(_LAST_ID).alias("end"))
    spans = alike.union(written(compared, "shared-strings")).union(whole)
    spans = spans.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                data, a, b = text.encode(), np.zeros(0, np.int64), np.zeros(0, np.int64)
                if starts and len(data) >= length:
                    a, b = merge_spans(np.clip(starts, 0, len(data)), np.clip(ends, 0, len(data)))
                    a, b = a[a < b], b[a < b]
                kept = b"".join(data[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(data)]))
                out.append((doc_id, len(data), a, b, kept))
            columns = list(zip(*out)) or [[]] * 5
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), longs, longs, pa.binary()))],
                ["doc_id", "n_bytes", "starts", "ends", "kept"])

    texts = rows.join(spans, "doc", "left").select("doc_id", "text", "starts", "ends")
    return texts.mapInArrow(cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
