"""Streaming jobs run to completion over a folder of tables.

Each job streams a table's Parquet files through its restartable query with an
``availableNow`` trigger (every file present is consumed, in as many micro-batches as
``max_files_per_trigger`` asks for), then returns the table the stream maintains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from betaweave.operators.models import LinearClassifier, fit_logistic
from betaweave.plans.modelling import DesignInputs
from betaweave.session import job_folder
from betaweave.sources.writers import write_parquet
from betaweave.streaming.cells_upsert import current_cells, start_cells_upsert
from betaweave.streaming.fasta_landing import record_table, start_fasta_landing


def table_glob(tables_dir: str, name: str) -> str:
    """The Parquet files of a table: ``<name>.parquet`` itself or ``<name>*.parquet`` parts."""
    return os.path.join(tables_dir, f"{name}*.parquet")


def cells_upsert_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all probe calls into the keyed current-cells table and return it."""
    folder = job_folder(spark, "cells_upsert_stream", out_dir)
    table = os.path.join(folder, "current_cells")
    query = start_cells_upsert(spark, table_glob(tables_dir, "array_calls"), table,
                               os.path.join(folder, "checkpoint"), max_files_per_trigger)
    query.awaitTermination()
    return current_cells(spark, table)


def fasta_landing_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all landed FASTA files into the record table and return it."""
    folder = job_folder(spark, "fasta_landing_stream", out_dir)
    records = os.path.join(folder, "records")
    query = start_fasta_landing(spark, table_glob(tables_dir, "fasta_files"), records,
                                os.path.join(folder, "checkpoint"), max_files_per_trigger)
    query.awaitTermination()
    return record_table(spark, records)


def score_arrivals(spark: SparkSession, source: str, folder: str, model: LinearClassifier, run: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the calls that arrived at ``source`` since the last run, then write one current score per sample.

    ``folder`` keeps the current calls and the stream's progress from run to run; a run that was stopped is taken up
    where it ended. The scores of this run go to ``scores/<run>``.
    """
    table = os.path.join(folder, "current_cells")
    start_cells_upsert(spark, source, table, os.path.join(folder, "checkpoint"), max_files_per_trigger).awaitTermination()
    scores = model.score_cells(current_cells(spark, table))
    return spark.read.parquet(write_parquet(scores, os.path.join(folder, "scores", run)))


def score_arriving_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Train on all study samples, then score every assayed sample, labelled or not, from the stream of its calls."""
    inputs = DesignInputs(spark, tables_dir)
    model = fit_logistic(inputs.design, inputs.manifest)
    folder = job_folder(spark, "score_arriving_samples", out_dir)
    model.save(spark, os.path.join(folder, "model"))
    return score_arrivals(spark, table_glob(tables_dir, "array_calls"), folder, model, "first", max_files_per_trigger)
