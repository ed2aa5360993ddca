"""How tables are stored: figures from the footers of their Parquet files, without a scan of the data."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            path = row["path"]
            local = path.startswith("file:")
            system, name = (fs.LocalFileSystem(), "/" + path[5:].lstrip("/")) if local else fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                footer = pq.read_metadata(file)
            found.append({"table_name": row["table_name"], "row_groups": footer.num_row_groups, "rows": footer.num_rows, "bytes": row["length"]})
        yield pa.RecordBatch.from_pylist(found, pa.schema([("table_name", pa.string()), ("row_groups", pa.int64()), ("rows", pa.int64()), ("bytes", pa.int64())]))


def storage_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name, n_files, n_row_groups, n_rows, n_columns, n_bytes`` of some Parquet tables, given where they lie.

    Spark lists the files, hidden ones aside, and its tasks read their footers, so the store must be one that
    Arrow can open too (local or shared folders, HDFS, S3, GCS). A table without files has zeros.
    """
    files = None
    for name, path in paths.items():
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        found = found.select(F.lit(name).alias("table_name"), "path", "length")
        files = found if files is None else files.union(found)
    columns = [(name, len(spark.read.parquet(path).columns)) for name, path in paths.items()]
    tables = spark.createDataFrame(columns, "table_name string, n_columns int")
    footers = files.mapInArrow(_footers, "table_name string, row_groups long, rows long, bytes long")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(f"n_{name}")
    return tables.join(footers, "table_name", "left").groupBy("table_name", "n_columns").agg(
        F.count("rows").alias("n_files"), total("row_groups"), total("rows"), total("bytes")).select(
        "table_name", "n_files", "n_row_groups", "n_rows", "n_columns", "n_bytes")
