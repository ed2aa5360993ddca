"""Sample-major batch files: CSV text with one line per sample, one column per site and a label.

Such a file holds a handful of samples but hundreds of thousands of columns, too many for a table
schema, and files differ in the sites they have and in the order of their columns. A task reads one
file, finds columns by name, and parses only those it is asked for. Columns are rows from then on.
The list of wanted columns is sent to every task; it is bounded by the sites of an array.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MISSING = ["", "NA", "NaN", "nan", "null"]


def batch_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """``path, content`` of the files in a folder, sub-folders included; with ``max_files``, of the first ones by name."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    if max_files is not None:
        files = files.join(files.select("path").orderBy("path").limit(max_files), "path", "left_semi")
    return files.select("path", "content")


def _parse(content: bytes, **convert: object) -> pa.Table:
    options = csv.ConvertOptions(null_values=_MISSING, strings_can_be_null=True, **convert)
    return csv.read_csv(io.BytesIO(content), csv.ReadOptions(block_size=len(content) + 1, use_threads=False), convert_options=options)


def _header(content: bytes) -> list[str]:
    return _parse(content.split(b"\n", 1)[0] + b"\n").column_names


def _each_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for i in range(len(batch)):
            content = batch.column("content")[i].as_py()
            if content.strip():
                yield batch.column("path")[i].as_py(), content


def column_types(files: DataFrame) -> DataFrame:
    """Every column of any file and whether it is ``numeric``: each of its cells, in all files, is empty or a number."""
    def types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, content in _each_file(batches):
            schema = _parse(content).schema
            numeric = [pa.types.is_floating(t) or pa.types.is_integer(t) or pa.types.is_null(t) for t in schema.types]
            yield pa.RecordBatch.from_arrays([pa.array(schema.names, pa.string()), pa.array(numeric, pa.bool_())], names=["name", "numeric"])

    return files.mapInArrow(types, "name string, numeric boolean").groupBy("name").agg(F.every("numeric").alias("numeric"))


def file_report(files: DataFrame, sites: Sequence[str], label: str) -> DataFrame:
    """For each file whether it has the label column, and how many of ``sites`` it lacks. Reads headers only."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = set(sites)
        for path, content in _each_file(batches):
            names = set(_header(content))
            yield pa.RecordBatch.from_pylist([{"file": path, "labelled": label in names, "n_missing": len(wanted - names)}])

    return files.mapInArrow(report, "file string, labelled boolean, n_missing long")


def require_label(report: DataFrame, label: str) -> None:
    """Fail when a file lacks the label column."""
    bad = [row["file"] for row in report.filter("NOT labelled").select("file").orderBy("file").limit(5).collect()]
    if bad:
        raise ValueError(f"label column {label!r} is absent from: {', '.join(bad)}")


def read_cells(files: DataFrame, sites: Sequence[str], label: str, sample: str) -> DataFrame:
    """``file, sample_title, label, ilmn_id, beta``: a row for each line and wanted site, null where the file lacks it."""
    return files.mapInArrow(_cells(list(sites), label, sample), "file string, sample_title string, label int, ilmn_id string, beta double")


def _cells(sites: list[str], label: str, sample: str) -> Callable:
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(sites, pa.string())
        types = {name: pa.float64() for name in sites} | {label: pa.float64(), sample: pa.string()}
        for path, content in _each_file(batches):
            table = _parse(content, include_columns=[sample, label, *sites], include_missing_columns=True, column_types=types)
            titles, labels = table.column(0).to_pylist(), table.column(1).to_pylist()
            columns = [column.combine_chunks() for column in table.columns[2:]]
            # One column after the other, so that line i of all columns lies at i, i + lines, ...
            flat = pa.concat_arrays(columns) if columns else pa.array([], pa.float64())
            for i, (title, value) in enumerate(zip(titles, labels)):
                betas = flat.take(pa.array(range(i, len(flat), len(titles)), pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(sites), pa.string()), pa.array([title] * len(sites), pa.string()),
                    pa.array([None if value is None else int(value)] * len(sites), pa.int32()), names, betas,
                ], names=["file", "sample_title", "label", "ilmn_id", "beta"])

    return cells
