"""Exact duplicates: documents whose texts agree in everything but white space.

Documents are grouped by a 128-bit hash of the text without white space, and inside a group by the
text itself, so two texts that merely share a hash stay apart. Spark groups on the map side first: a
group that holds a third of the corpus leaves each map task as one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaweave.llm.shared import whole_text, without_spaces, written


def _best_first(text: Column, doc_id: Column) -> Column:
    """Sorts the row that stays first: longest original text, then smallest id; rows without id last."""
    return F.struct(-F.char_length(text), doc_id.isNull(), doc_id)


def duplicate_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every document with the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row for each row of ``docs``. Null
    and empty texts form one group. Rows that repeat both id and text count in ``group_size`` and
    are all marked as kept, as they carry the id that stays. An empty table gives an empty table.
    """
    text = whole_text()
    rows = docs.select("doc_id", text.alias("text"), without_spaces(text).alias("content"))
    rows = rows.withColumn("hash", content_hash(F.col("content")))
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.count("*").alias("group_size"), F.min(_best_first(F.col("text"), F.col("doc_id"))).alias("best"))
        .filter("group_size > 1")
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size", F.col("best.doc_id").alias("keep_id"))
    )
    keys = rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    repeated = F.col("group_size").isNotNull()
    return (
        keys.join(written(groups, "duplicate-groups"), ["hash", "text_sha256"], "left")
        .withColumn("keep_id", F.when(repeated, F.col("keep_id")).otherwise(F.col("doc_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One whole row of ``docs`` for each distinct text, chosen as in ``duplicate_groups``.

    Of rows that repeat id and text, one stays. All columns are returned, whatever their names.
    """
    text = whole_text(docs["text"])
    rows = docs.select(
        F.struct("*").alias("row"),
        _best_first(text, docs["doc_id"]).alias("order"),
        without_spaces(text).alias("content"),
    )
    return (
        rows.groupBy(content_hash(F.col("content")), "content")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*")
    )
