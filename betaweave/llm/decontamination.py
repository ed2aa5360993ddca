"""Benchmark decontamination: which words of the corpus repeat a passage of a benchmark item.

Passages are found by winnowing. Every run of ``words`` words holds several shorter runs; of these, the one
with the smallest hash is its fingerprint. The choice depends on the words alone, so a passage that a
document shares with an item gives both the same fingerprint, and no shared passage of that length is
missed. Documents and items are joined on fingerprints, then each hit is extended word by word to see how
far the texts really agree.

Before the join, documents drop fingerprints that no item can have, by a bitmap of fixed size. Hits on many
items with the same words around them, such as a common instruction, stay one row until the end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaweave.llm.shared import small_batches, whole_text, written

# Digits, ASCII letters and everything beyond ASCII, after lower-casing.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SLICE = 1 << 18
_BITS = 1 << 26
# Pseudorandom value of each byte in a word, zero for bytes between words; capitals count as small letters.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([_WORD.fullmatch(bytes([b])) is not None for b in range(256)])[_LOWER]
_VALUES = np.where(_IN_WORD, np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[_LOWER], np.uint64(0))
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(_SLICE, _BASE, np.uint64)])
_INVERSE = pow(_BASE, -1, 2**64)
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(_SLICE, _INVERSE, np.uint64)])

_MARK = "struct<span:int,hash:long,at:int,gram:string,before:array<string>,after:array<string>>"
_MARK_TYPE = pa.struct([("span", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()), ("gram", pa.string()),
                        ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])


@dataclass(frozen=True)
class Passage:
    """How many words in a row make a passage, and how many of them a fingerprint covers."""

    words: int = 10
    gram: int = 5


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in some bytes; works through them in slices."""
    edges, sums = [], []
    total, inside, power, inverse = np.uint64(0), False, 1, []
    for start in range(0, len(data), _SLICE):
        part = data[start:start + _SLICE]
        mask = _IN_WORD[part]
        change = np.flatnonzero(mask != np.r_[inside, mask[:-1]])
        running = np.r_[np.uint64(0), np.cumsum(_VALUES[part] * _POWERS[:len(part)])] * np.uint64(power) + total
        edges.append(change + start)
        sums.append(running[change])
        inverse.append(_INVERSES[change] * np.uint64(pow(_INVERSE, start, 2**64)))
        total, inside, power = running[-1], mask[-1], power * pow(_BASE, len(part), 2**64) % 2**64
    if not edges:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    if inside:
        edges.append([len(data)])
        sums.append([total])
        inverse.append(np.ones(1, np.uint64))
    edges, sums, inverse = np.concatenate(edges), np.concatenate(sums), np.concatenate(inverse)
    return edges[::2], edges[1::2], (sums[1::2] - sums[::2]) * inverse[::2]


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    n = len(hashes) - size + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:n + i]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def winnow(hashes: np.ndarray, texts: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest of every ``window`` hashes in a row, the last of equals; ``texts`` tells texts apart."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.int64)
    best, place = hashes[:n].copy(), np.arange(n)
    for i in range(1, window):
        less = hashes[i:n + i] <= best
        best[less] = hashes[i:n + i][less]
        place[less] = np.flatnonzero(less) + i
    return np.unique(place[texts[:n] == texts[window - 1:]])


def _marks(texts: pa.Array, passage: Passage, spans: list[int], wanted: np.ndarray | None) -> tuple[np.ndarray, pa.Array]:
    """Number of words and fingerprints of each text. ``spans`` are lengths of shorter items, matched as a whole."""
    ended = pc.binary_join_element_wise(texts.cast(pa.large_binary()), *(pa.scalar(b, pa.large_binary()) for b in (b"", b"\n")))
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data, ends = data[ends[0]:ends[-1]], ends - ends[0]
    start, end, hashes = word_hashes(data)
    first = np.searchsorted(start, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    rows, marks = [], []
    for span in [passage.words, *spans]:
        gram = passage.gram if span == passage.words else span
        if len(hashes) < gram:
            continue
        runs = _runs(hashes, gram) + np.uint64(span)
        near = span - gram
        same = text[:len(runs)] == text[gram - 1:]
        if near:
            found = winnow(runs, np.where(same, text[:len(runs)], -1), near + 1)
            found = found[same[found]]
        else:
            found = np.flatnonzero(same)
        if wanted is not None:
            slot = runs[found] % np.uint64(_BITS)
            found = found[wanted[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
        for at, hashed in zip(found.tolist(), runs[found].view(np.int64).tolist()):
            row = int(text[at])
            low, high = max(int(first[row]), at - near), min(int(first[row + 1]), at + gram + near)
            around = _WORD.findall(data[start[low]:end[high - 1]].tobytes().lower())
            around = [word.decode() for word in around]
            rows.append(row)
            marks.append({"span": span, "hash": hashed, "at": at - int(first[row]), "gram": " ".join(around[at - low:at - low + gram]),
                          "before": around[:at - low][::-1], "after": around[at - low + gram:]})
    order = np.argsort(np.array(rows, np.int64), kind="stable")
    offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(texts)).astype(np.int64))] if rows else np.zeros(len(texts) + 1, np.int64)
    return np.diff(first), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([marks[i] for i in order], _MARK_TYPE))


def _marked(rows: DataFrame, key: str, passage: Passage, spans: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """``row`` (a number of its own), ``key``, ``n_words`` and ``marks`` for every row."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches):
            words, marks = _marks(batch.column("text"), passage, spans, wanted)
            numbers = pa.array(range(number, number + len(batch)), pa.int64())
            number += len(batch)
            yield pa.RecordBatch.from_arrays([numbers, batch.column("key"), pa.array(words, pa.int64()), marks],
                                             names=["row", "key", "n_words", "marks"])

    rows = rows.select(F.col(key).alias("key"), whole_text().alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(mark, f"row long, key {key_type}, n_words long, marks array<{_MARK}>")


def _bitmap(marks: DataFrame) -> np.ndarray:
    """Which hashes occur, modulo the size of the bitmap: 8 MB however many there are."""
    slots = marks.select(F.expr(f"hash & {_BITS - 1}").alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits"))
    found = np.zeros(_BITS // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        found[(row["part"] - 1) * len(bits):row["part"] * len(bits)] = bits
    return found


def _agreeing(left: str, right: str) -> Column:
    """How many words two lists share from their start on."""
    parted = F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.when(parted == 0, F.size(left)).otherwise(parted - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Number of words inside any of some sorted spans."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
    step = lambda found, span: F.struct(
        (found["words"] + F.greatest(span["until"] - F.greatest(span["from"], found["until"]), F.lit(0))).alias("words"),
        F.greatest(found["until"], span["until"]).alias("until"))
    return F.aggregate(spans, start, step, lambda found: found["words"])


def contaminated_words(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                       passage: Passage = Passage()) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how much of them.

    Words are runs of ASCII letters, digits and characters beyond ASCII, ASCII case aside. A word is hit when it
    lies in ``passage.words`` words in a row that an item has too; an item with fewer words counts as one passage.
    Returns for each row of ``docs`` its key, ``n_words``, ``n_hit``, ``items`` (texts of the ids of the items
    found, sorted, each once) and ``contaminated``. Null and empty texts have no words. Items without an id mark
    words but aren't listed; repeated items count once. Without items nothing is hit; without documents
    the result is empty.
    """
    of_items = written(_marked(items, item_key, passage, list(range(1, passage.words))), "benchmark-marks")
    whole = F.when(F.col("n_words") < passage.words, F.col("n_words")).otherwise(passage.words)
    marks = of_items.select("key", whole.alias("whole"), F.inline("marks")).filter("span = whole").drop("whole", "at")
    mark = F.md5(F.to_json(F.struct("span", "gram", "before", "after")))
    marks = written(marks.withColumn("mark", mark), "benchmark-marks")
    spans = [row["span"] for row in marks.filter(F.col("span") < passage.words).select("span").distinct().collect()]
    known = marks.drop("key").dropDuplicates(["mark"])
    found = written(_marked(docs, key, passage, spans, _bitmap(marks)), "document-marks")

    near = found.select("row", F.inline("marks")).withColumnsRenamed({"before": "doc_before", "after": "doc_after"})
    near = near.join(known, ["span", "hash", "gram"])
    size = F.when(F.col("span") == passage.words, passage.gram).otherwise(F.col("span"))
    near = near.select("row", "mark", "span", "at", size.alias("size"),
                       _agreeing("doc_before", "before").alias("left"), _agreeing("doc_after", "after").alias("right"))
    hits = near.filter("left + size + right >= span").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("from"),
                                            (F.col("at") + F.col("size") + F.col("right")).alias("until")))).alias("spans"),
        F.array_sort(F.collect_set("mark")).alias("marks"))
    hits = written(hits.select("row", _covered(F.col("spans")).cast("long").alias("n_hit"), "marks",
                               F.md5(F.array_join("marks", "")).alias("set")), "hits")
    names = marks.filter("key IS NOT NULL").select("mark", F.col("key").cast("string").alias("item")).distinct()
    sets = hits.select("set", "marks").dropDuplicates(["set"]).select("set", F.explode("marks").alias("mark"))
    sets = sets.join(names, "mark").groupBy("set").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = hits.select("row", "n_hit", "set").join(sets, "set", "left")
    return found.select("row", F.col("key").alias(key), "n_words").join(hits, "row", "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
