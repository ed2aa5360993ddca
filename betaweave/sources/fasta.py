"""FASTA files landed as rows (path, modified_at, content) parsed into records and a catalog.

Parsing is column expressions only: a file's text is split at every line that starts with
``>``; each piece's first line is the header and the rest, with all white space removed, is the
sequence. Files are processed independently, so the job scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ["path", "record_no", "seq_id", "description", "seq", "is_protein"]
CATALOG_COLUMNS = ["seq_id", "description", "seq", "is_protein", "path", "record_no"]


def parse_fasta(files: DataFrame) -> DataFrame:
    """One row per record: path, record_no (0-based in its file), seq_id, description, seq, is_protein.

    Lines end at LF and a CR before LF is dropped; text before the first header is ignored; a
    record repeated inside a file gives two rows.
    """
    text = F.regexp_replace(F.col("content"), "\r\n", "\n")
    pieces = F.split(F.concat(F.lit("\n"), text), "\n>")
    exploded = files.select("path", F.posexplode(pieces).alias("pos", "piece")).filter(F.col("pos") > 0)
    newline = F.instr(F.col("piece"), "\n")
    header = F.when(newline > 0, F.substring_index(F.col("piece"), "\n", 1)).otherwise(F.col("piece"))
    body = F.when(newline > 0, F.expr("substring(piece, instr(piece, '\n') + 1)")).otherwise(F.lit(""))
    description = F.regexp_replace(header, r"(?U)\s+$", "")
    return exploded.select(
        "path",
        (F.col("pos") - 1).cast("int").alias("record_no"),
        F.regexp_extract(description, r"(?U)^\s*(\S*)", 1).alias("seq_id"),
        description.alias("description"),
        F.regexp_replace(body, r"(?U)\s", "").alias("seq"),
        F.col("path").endswith(".faa").alias("is_protein"),
    )


def files_without_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Landed files that hold no record."""
    return files.select("path", "modified_at").join(records.select("path").distinct(), "path", "left_anti")


def sequence_catalog(records: DataFrame) -> DataFrame:
    """One row per distinct seq_id, from its first occurrence by (path, record_no)."""
    first = F.min(F.struct("path", "record_no", "description", "seq", "is_protein")).alias("r")
    return (records.groupBy("seq_id").agg(first)
            .select("seq_id", F.col("r.description").alias("description"), F.col("r.seq").alias("seq"),
                    F.col("r.is_protein").alias("is_protein"), F.col("r.path").alias("path"),
                    F.col("r.record_no").alias("record_no")))
