"""Streaming ingests: any batch split and a stop/restart give the batch result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from betaweave.operators.calls import compact_array_calls
from betaweave.sources.fasta import parse_fasta
from betaweave.streaming.fasta_landing import record_table, start_fasta_landing


def _land(table: pa.Table, folder: str, parts: int, prefix: str = "part") -> None:
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"{prefix}-{k:03d}.parquet"))


def test_fasta_landing_is_exactly_once(spark, small_dir, scratch):
    files = pq.read_table(os.path.join(small_dir, "fasta_files.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for k in range(files.num_rows):
        pq.write_table(files.slice(k, 1), os.path.join(landing, f"f{k:03d}.parquet"))
    records, ck = os.path.join(scratch, "records"), os.path.join(scratch, "ck")
    start_fasta_landing(spark, landing, records, ck, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new must not write anything twice.
    start_fasta_landing(spark, landing, records, ck, max_files_per_trigger=1).awaitTermination()
    got = record_table(spark, records)
    want = parse_fasta(spark.read.parquet(os.path.join(small_dir, "fasta_files.parquet")))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
