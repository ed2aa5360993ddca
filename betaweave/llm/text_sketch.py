"""Document fingerprints that tell which passages differ between two versions.

Passages are sentences; lines end them too. Long ones are cut further at places that the few characters
before them decide, so an edit changes only the passages around it.

A fingerprint is an invertible Bloom lookup table. Every distinct passage's digest is added to one
cell in each of three parts of the table; a cell holds how many digests it has, their XOR and the XOR
of their checksums. Subtracting the tables of two versions cancels what they share. A cell left with a
single digest gives it away; taking that digest out of its other cells frees the next ones, until all
differing digests are known. Where that gets stuck, the pair is compared again in larger tables: its
digests are dealt to as many tables as they need, and each of those is tried with more cells.

Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells in each part of a fingerprint, and of the tables tried after it.
WIDTH = 8
RETRY_WIDTHS = (9, 18, 36, 96)
# Digests of both versions that one of the later tables takes, on average.
_LOAD = 16
_ROUNDS = 8

# Where a line or a sentence ends.
_END = r"\n|(?<=[.!?…؟।])\s+|(?<=[。！？])"
# Longer passages are cut further, on average after so many characters; where no place is found, after the most.
_LONG = 200
_CUT_EVERY = 64
_MOST = 512
# Characters that decide whether a cut follows them.
_DECIDING = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _cut_long(passage: Column) -> Column:
    """A long passage's parts; the characters before a cut have a hash that few others have."""

    def cut(chars: Column) -> Column:
        ends = lambda i: F.pmod(F.xxhash64(*(F.get(chars, i - k) for k in range(_DECIDING))), F.lit(_CUT_EVERY)) == 0
        marked = F.array_join(F.transform(chars, lambda char, i: F.when(ends(i), F.concat(char, F.lit("\n"))).otherwise(char)), "")
        return F.split(F.regexp_replace(marked, f"[^\n]{{{_MOST}}}", "$0\n"), "\n")

    return F.when(F.char_length(passage) > _LONG, _let(F.split(passage, ""), cut)).otherwise(F.array(passage))


def passage_digests(text: Column) -> Column:
    """Digests of the distinct passages that aren't blank; null counts as the empty text."""
    passages = F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), _END), _cut_long))
    passages = F.filter(passages, lambda passage: F.length(F.trim(passage)) > 0)
    return F.array_distinct(F.transform(passages, lambda passage: F.xxhash64(passage)))


def _entry(digest: Column, n: Column, width: int) -> Column:
    """A digest to add ``n`` times, with its checksum and the number of its cell in each part."""
    places = [F.pmod(F.shiftrightunsigned(digest, 19 * part), F.lit(width)).cast("int") + part * width for part in range(3)]
    return F.struct(n.alias("n"), digest.alias("digest"), F.xxhash64(digest).alias("check"), F.array(*places).alias("places"))


def _add(cell: Column, entry: Column, n: Column) -> Column:
    return F.struct(
        (cell["n"] + n).alias("n"),
        cell["digest"].bitwiseXOR(entry["digest"]).alias("digest"),
        cell["check"].bitwiseXOR(entry["check"]).alias("check"),
    )


def sketch(digests: Column, width: int = WIDTH) -> Column:
    """The table of an array of distinct digests, as an array of cells ``n, digest, check``."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("check"))

    def cell(entries: Column, i: Column) -> Column:
        inside = F.filter(entries, lambda entry: F.array_contains(entry["places"], i))
        return F.aggregate(inside, zero, lambda total, entry: _add(total, entry, entry["n"]))

    entries = F.transform(digests, lambda digest: _entry(digest, F.lit(1), width))
    return _let(entries, lambda all_: F.transform(F.sequence(F.lit(0), F.lit(3 * width - 1)), lambda i: cell(all_, i)))


def fingerprint(table: Column) -> Column:
    """A table as text: count, digest and checksum of each cell in hexadecimal."""
    return F.array_join(F.transform(table, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["digest"]), F.hex(c["check"]))), "-")


def subtract(table: Column, other: Column) -> Column:
    return F.zip_with(table, other, lambda a, b: _add(a, b, -b["n"]))


def peel(difference: Column, width: int = WIDTH) -> Column:
    """The digests that only one of two subtracted tables has; null if peeling gets stuck."""

    def single(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (F.xxhash64(cell["digest"]) == cell["check"])

    def step(state: Column) -> Column:
        singles = F.array_distinct(F.transform(F.filter(state["cells"], single), lambda c: _entry(c["digest"], c["n"], width)))

        def without(found: Column, cell: Column, i: Column) -> Column:
            inside = F.filter(found, lambda entry: F.array_contains(entry["places"], i))
            return F.aggregate(inside, cell, lambda total, entry: _add(total, entry, -entry["n"]))

        return _let(singles, lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda cell, i: without(found, cell, i)).alias("cells"),
            F.concat(state["found"], F.transform(found, lambda entry: entry["digest"])).alias("found"))))

    start = F.struct(difference.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, lambda state, _: step(state))
    return _let(end, lambda state: F.when(
        F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0)), state["found"]))


def _compare_larger(digests: Column, other: Column) -> Column:
    """Differing digests by way of larger tables, each tried with more cells until it can be peeled."""
    def one(table: Column, tables: Column) -> Column:
        own = lambda side: F.filter(side, lambda digest: F.pmod(F.shiftrightunsigned(digest, 43), tables) == table)
        pair = F.struct(own(digests).alias("a"), own(other).alias("b"))
        tries = lambda p: [peel(subtract(sketch(p["a"], width), sketch(p["b"], width)), width) for width in RETRY_WIDTHS]
        return _let(pair, lambda p: F.coalesce(*tries(p), F.array_union(F.array_except(p["a"], p["b"]), F.array_except(p["b"], p["a"]))))

    tables = F.ceil((F.size(digests) + F.size(other)) / _LOAD).cast("int")
    return _let(tables, lambda n: F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda table: one(table, n))))


def differing_digests(digests: Column, table: Column, other_digests: Column, other_table: Column) -> Column:
    """Digests of the passages that only one of two versions has.

    The fingerprints' own tables are peeled first. If digests share all their cells even in the
    largest table, which is next to impossible, the lists themselves are compared.
    """
    return F.coalesce(peel(subtract(table, other_table)), _compare_larger(digests, other_digests))


def likeness(digests: Column, table: Column, other_digests: Column, other_table: Column) -> Column:
    """Shared passages as a part of all passages of two versions; 1 if neither has any."""
    both = F.size(digests) + F.size(other_digests)
    apart = F.size(differing_digests(digests, table, other_digests, other_table))
    return F.when(both == 0, F.lit(1.0)).otherwise(_let(apart, lambda n: (both - n) / (both + n)))


def version(text: Column) -> Column:
    """What comparisons need of a text: ``digests`` of its passages and their ``table``."""
    return _let(passage_digests(text), lambda digests: F.struct(digests.alias("digests"), sketch(digests).alias("table")))


def alike(version: Column, other: Column) -> Column:
    """Likeness of two texts, from 0 to 1, by what ``version`` gives for them."""
    return likeness(version["digests"], version["table"], other["digests"], other["table"])
