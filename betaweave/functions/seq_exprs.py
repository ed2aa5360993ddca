"""Column expressions over sequence strings.

Sequences can be tens of thousands of letters, and taking a substring at every offset of a
UTF-8 string is quadratic, so per-position work splits the string into an array of letters once
and indexes the array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nucleotide complements, upper and lower case: A-T, C-G, R-Y, K-M, B-V, D-H and U to A.
# S, W, N and every other letter are their own complement.
COMPLEMENT_FROM = "ATCGRYKMBVDHUatcgrykmbvdhu"
COMPLEMENT_TO = "TAGCYRMKVBHDAtagcyrmkvbhda"


def letters(seq: Column) -> Column:
    """The letters of a string as an array (empty for an empty or null-free empty string)."""
    return F.when(F.length(seq) > 0, F.split(seq, "")).otherwise(F.array().cast("array<string>"))


def complement(seq: Column) -> Column:
    return F.translate(seq, COMPLEMENT_FROM, COMPLEMENT_TO)


def reverse_complement(seq: Column) -> Column:
    return F.reverse(complement(seq))


def letter_count(seq: Column, letter: str) -> Column:
    """Occurrences of one letter, without splitting the string."""
    return F.length(seq) - F.length(F.replace(seq, F.lit(letter), F.lit("")))


# Unit separator: joins literal keys and values into one string each, so a map of thousands of
# entries costs two literals to build (one call into the JVM each) instead of one per entry. The
# split of a literal is folded to a constant map when the query is optimised.
_SEP = "\u001f"


def _joined(items: list[str]) -> Column:
    if any(_SEP in item for item in items):
        raise ValueError("map entries may not contain the unit separator")
    return F.split(F.lit(_SEP.join(items)), _SEP)


def string_map(mapping: dict[str, str]) -> Column:
    """A map literal from a Python dict of strings."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    keys = list(mapping)
    return F.map_from_arrays(_joined(keys), _joined([mapping[k] for k in keys]))


def double_map(mapping: dict[str, float]) -> Column:
    """A map literal from a Python dict of numbers (values exact: shortest round-trip text)."""
    if not mapping:
        return F.create_map().cast("map<string,double>")
    keys = list(mapping)
    return F.map_from_arrays(_joined(keys), _joined([repr(float(mapping[k])) for k in keys]).cast("array<double>"))


def words(chars: Column, width: int, step: int, offset: int = 0) -> Column:
    """Words of ``width`` letters starting at ``offset``, ``offset + step``, ...; a partial word is dropped."""
    n = F.size(chars)
    count = F.floor((n - F.lit(offset) - F.lit(width)) / F.lit(step)) + 1
    count = F.when(n - F.lit(offset) >= width, count).otherwise(F.lit(0))

    def word(k):
        start = k * step + offset
        return F.concat(*[chars[start + i] for i in range(width)])

    return F.when(count > 0, F.transform(F.sequence(F.lit(0), (count - 1).cast("int")), word)) \
        .otherwise(F.array().cast("array<string>"))
