"""The published beta matrix: ingest, ingest report, header check, profiles and sample-major export.

The matrix is wide (one column per sample). It is joined to the autosomal manifest rows with a
size-checked broadcast (the manifest is fixed per array type), so the wide path is one stage
with no shuffle, and turned long with ``unpivot`` only where a long table is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betaweave.functions.labels import is_autosome
from betaweave.operators.joins import broadcast_if_small
from betaweave.sources.tables import REQUIRED_COLUMNS, require_columns

ANNOTATION_COLUMNS = ["chr", "mapinfo", "strand", "infinium_design_type", "genome_build"]


def autosomal_manifest(manifest: DataFrame) -> DataFrame:
    return manifest.filter(is_autosome(F.col("chr"))).select("ilmn_id", *ANNOTATION_COLUMNS)


def sample_columns(matrix: DataFrame, id_col: str = "IID") -> list[str]:
    return [c for c in matrix.columns if c != id_col]


def merged_matrix(matrix: DataFrame, manifest: DataFrame, id_col: str = "IID") -> DataFrame:
    """Wide merged matrix: six annotation columns, then one beta column per sample.

    A row is kept when its id has an autosomal manifest row; each such manifest row gives one
    output row (a probe annotated twice gives two). NaN cells become null.
    """
    require_columns(matrix, [id_col], "series_matrix")
    require_columns(manifest, REQUIRED_COLUMNS["probe_manifest"], "probe_manifest")
    annot = broadcast_if_small(autosomal_manifest(manifest))
    samples = sample_columns(matrix, id_col)
    cells = [F.when(F.isnan(F.col(f"`{c}`")), F.lit(None).cast("double")).otherwise(F.col(f"`{c}`").cast("double"))
             .alias(c) for c in samples]
    return (matrix.select(F.col(id_col).alias("ilmn_id"), *cells)
            .join(annot, "ilmn_id", "inner")
            .select("ilmn_id", *ANNOTATION_COLUMNS, *[F.col(f"`{c}`") for c in samples]))


def text_matrix_rows(lines: DataFrame, header: list[str]) -> DataFrame:
    """Lines of a tab-separated matrix as ``ilmn_id, betas``; header lines are left out, empty and NaN cells null."""
    cells = lines.select(F.split("value", "\t").alias("cells")).filter(F.col("cells")[0] != header[0])
    beta = lambda cell: F.nanvl(cell.try_cast("double"), F.lit(None).cast("double"))
    return cells.select(F.col("cells")[0].alias("ilmn_id"), F.transform(F.slice("cells", 2, len(header) - 1), beta).alias("betas"))


def merged_long(wide: DataFrame) -> DataFrame:
    """The merged matrix as one row per (annotated row, sample)."""
    keys = ["ilmn_id", *ANNOTATION_COLUMNS]
    cells = [F.struct(F.lit(c).alias("sample_title"), F.col(f"`{c}`").alias("beta")) for c in wide.columns if c not in keys]
    none = F.array().cast("array<struct<sample_title:string,beta:double>>")
    return wide.select(*keys, F.inline(F.array(*cells) if cells else none))


def ingest_summary(matrix: DataFrame, manifest: DataFrame, id_col: str = "IID") -> DataFrame:
    """Rows read, kept and removed, merged rows, samples, cells and missing cells of the ingest, in one pass over the matrix."""
    samples = sample_columns(matrix, id_col)
    places = manifest.groupBy("ilmn_id").agg(F.count("*").alias("rows"), F.count_if(is_autosome(F.col("chr"))).alias("merged"))
    known = broadcast_if_small(places.filter("merged > 0").select("ilmn_id", "merged"))
    missing = F.size(F.filter(F.array(*[F.col(f"`{c}`").cast("double") for c in samples]).cast("array<double>"), lambda beta: beta.isNull() | F.isnan(beta)))
    kept = F.coalesce("merged", F.lit(0))
    rows = matrix.select(F.col(id_col).alias("ilmn_id"), missing.alias("missing")).join(known, "ilmn_id", "left")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    rows = rows.agg(F.count("*").alias("rows_read"), F.count("merged").alias("rows_kept"), total(kept).alias("merged_rows"),
                    total(kept * F.col("missing")).alias("missing_cells"))
    ids = places.agg(total("rows").alias("manifest_rows"), F.count_if(F.col("merged") > 0).alias("autosomal_ids"))
    return ids.join(rows, F.lit(True)).select(
        "manifest_rows", "autosomal_ids", "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("rows_removed"),
        "merged_rows", F.lit(len(samples)).cast("bigint").alias("samples"),
        (F.col("merged_rows") * len(samples)).alias("cells"), "missing_cells")


def chromosome_counts(manifest: DataFrame) -> DataFrame:
    """Manifest rows per autosome (a probe listed twice counts twice), ranked in string order."""
    counts = manifest.filter(is_autosome(F.col("chr"))).groupBy("chr") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_sites"))
    # At most 22 rows: the ranking window is tiny.
    return counts.withColumn("rank", F.row_number().over(Window.orderBy("chr")).cast("int"))


def matrix_header(spark: SparkSession, matrix: DataFrame, sheet: DataFrame) -> DataFrame:
    """One row per matrix column: position, name, whether it is the id column, whether the sheet lists it."""
    header = spark.createDataFrame([(i, name, i == 0) for i, name in enumerate(matrix.columns)],
                                   "position int, column_name string, is_id boolean")
    titles = sheet.select(F.col("sample_title").alias("column_name")).distinct().withColumn("_listed", F.lit(True))
    return (header.join(titles, "column_name", "left")
            .select("position", "column_name", "is_id",
                    (F.coalesce(F.col("_listed"), F.lit(False)) & ~F.col("is_id")).alias("in_sheet")))


def table_profile(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, types and non-null counts (NaN counts as non-null) of one table, in one scan."""
    columns = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(columns)])
    meta = spark.createDataFrame([(i, c, t) for i, (c, t) in enumerate(df.dtypes)],
                                 "position int, column_name string, data_type string")
    per_column = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"_c{i}").alias("n_non_null")) for i in range(len(columns))
    ])).alias("x")).select("_rows", "x.position", "x.n_non_null")
    return (meta.join(per_column, "position")
            .select(F.lit(name).alias("table_name"), "column_name", F.col("position").cast("int"), "data_type",
                    F.col("_rows").cast("bigint").alias("n_rows"), F.col("n_non_null").cast("bigint"),
                    F.lit(len(columns)).cast("int").alias("n_columns")))


def sample_major_batches(rows: DataFrame, batch_size: int = 10) -> DataFrame:
    """Sample-major rows cut into batches of ``batch_size`` by sample title, betas as float.

    Only the titles are numbered in one place; the betas stay spread. ``rows`` is read twice.
    """
    number = (F.row_number().over(Window.orderBy("sample_title")) - 1) / batch_size
    numbered = rows.select("sample_title").withColumn("batch_no", F.floor(number).cast("int"))
    return rows.join(broadcast_if_small(numbered), "sample_title").select(
        "batch_no", "sample_title", "label", F.col("betas").cast("array<float>").alias("betas"))


def write_batches(batches: DataFrame, path: str) -> str:
    """One zstd-compressed Parquet file per batch, under ``batch_no=N`` folders.

    Spark's commit protocol publishes the output only when every task succeeded.
    """
    (batches.repartition("batch_no").write.mode("errorifexists").option("compression", "zstd")
     .partitionBy("batch_no").parquet(path))
    return path
