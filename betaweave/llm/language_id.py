"""Language identification by compression.

A text gets short when it is compressed with a dictionary of its own language. Each language gets a
zstandard raw-content dictionary of excerpts from labelled documents, in lower case; a document is
compressed, piece by piece, with every dictionary, and the language with the smallest total wins. The totals'
difference says how clear the choice is, and a choice that isn't clear enough is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
_PIECE_BYTES, _LEVEL = 2048, 9


@dataclass(frozen=True)
class Sample:
    """Dictionaries are made from ``documents`` labelled texts of each language, an excerpt of ``chars`` from each."""

    documents: int = 500
    chars: int = 200


@dataclass(frozen=True)
class Dictionaries:
    languages: tuple[str, ...]
    contents: tuple[bytes, ...]


def learn_dictionaries(labelled: DataFrame, sample: Sample = Sample()) -> Dictionaries:
    """Collect each language's dictionary from ``text`` and ``lang``; rows with a null in either are left out.

    The sample is fixed by a hash of the text, and so is the place of the excerpt. Only the excerpts,
    at most ``documents * chars`` characters a language, come to the driver. Excerpts are first chosen within
    ranges of the hash, so no task gathers a language's excerpts from all others.
    """
    place = f"1 + pmod(xxhash64(text, 1), greatest(char_length(text) - {sample.chars}, 0) + 1)"
    excerpts = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", F.expr("xxhash64(text)").alias("order"), F.expr(f"lower(substring(text, int({place}), {sample.chars}))").alias("excerpt"))
    chosen = excerpts.withColumn("range", F.shiftright("order", 64 - 8))
    for group in ("lang, range", "lang"):
        place = F.expr(f"row_number() OVER (PARTITION BY {group} ORDER BY order, excerpt)")
        chosen = chosen.withColumn("n", place).filter(F.col("n") <= sample.documents)
    rows = chosen.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("excerpt")), "\n").alias("content")).collect()
    rows.sort(key=lambda row: row["lang"])
    return Dictionaries(tuple(r["lang"] for r in rows), tuple(r["content"].encode() for r in rows))


@functools.lru_cache(maxsize=1)
def _compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries.contents:
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=_LEVEL)
        made.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=raw, write_content_size=False))
    return made


def classify(text: str | None, dictionaries: Dictionaries) -> tuple[str, float]:
    """The language of a whole text, and how sure that is (the languages' scores add up to 1)."""
    if not text or not dictionaries.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = text.lower().encode()
    pieces = [data[i : i + _PIECE_BYTES] for i in range(0, len(data), _PIECE_BYTES)]
    sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in _compressors(dictionaries)])
    best = int(sizes.argmin())
    return dictionaries.languages[best], float(1 / np.exp(np.minimum(sizes[best] - sizes, 0)).sum())


def identify_language(docs: DataFrame, dictionaries: Dictionaries, least_score: float = 0.6) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    Texts that are null or have no letter are ``und`` with score 0. ``rejected`` marks those and every
    text whose score is below ``least_score``. Columns that already have these names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "rejected")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(text, dictionaries) for text in batch.column("text").to_pylist()]
            score = np.array([x[1] for x in found], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array(score), pa.array(score < least_score)],
                [*batch.schema.names, "lang_pred", "score", "rejected"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
    return kept.mapInArrow(predict, T.StructType([*kept.schema.fields, *added]))
