"""Streaming ingest of landed FASTA files into the record table.

Each row of the landing table is one whole file, so a micro-batch parses complete files. Records
go to Spark's Parquet file sink, whose commit log together with the query checkpoint gives
exactly-once output: after a stop and restart no file is lost or written twice, and readers of
the sink folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from betaweave.sources.fasta import parse_fasta

FILES_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("content", StringType()),
])


def start_fasta_landing(spark: SparkSession, source: str, records_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest from Parquet landing files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = parse_fasta(reader.parquet(source))
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", records_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def record_table(spark: SparkSession, records_dir: str) -> DataFrame:
    """The committed records of the sink."""
    return spark.read.parquet(records_dir)
