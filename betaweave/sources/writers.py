"""Table writers.

Each write goes to a folder of its own and Spark's commit protocol publishes the files only
when every task has succeeded, so a failed job leaves no table reported as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None) -> str:
    writer = df.write.mode("errorifexists").option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write a small report with a header line (arrays and maps must be flattened first)."""
    df.write.mode("errorifexists").option("header", str(header).lower()).csv(path)
    return path


def write_text(df: DataFrame, path: str, column: str = "text") -> str:
    """Write one string column as plain text; a value's own final LF is the line end."""
    from pyspark.sql import functions as F

    body = F.regexp_replace(F.col(column), "\n$", "").alias("value")
    df.select(body).write.mode("errorifexists").text(path)
    return path
