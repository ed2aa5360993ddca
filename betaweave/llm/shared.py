"""Text expressions and intermediate tables that the corpus operations share."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.session import checkpoint_dir, run_folder

# Blank, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\f\r"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def without_spaces(text: Column) -> Column:
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches where ``most`` more bytes of text are reached, which bounds a worker's memory; rows stay whole."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(np.diff(ends // most, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(ends))):
            yield batch.slice(start, end - start)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a session in local mode may leave that setting out; it then gets a temporary folder.
    """
    root = checkpoint_dir(spark)
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="betaweave-")
    return run_folder(root, name)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    What builds on it starts from files, so a lost executor costs no more than its own tasks. Shuffle
    files of the steps that made it are deleted as soon as it is written.
    """
    spark = df.sparkSession
    folder, before = shared_folder(spark, name), spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
