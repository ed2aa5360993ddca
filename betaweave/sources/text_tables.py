"""Delimited text inputs: headered CSV tables and the site x sample matrix.

Wide text files are never planned as wide schemas: a file with hundreds of thousands of columns
would exceed what the optimiser and the CSV reader handle well. Lines are split into arrays and
paired with the header by position (``arrays_zip``), which turns any width into long
(row, column, value) cells inside the task that read the line, with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from betaweave.operators.joins import broadcast_if_small
from betaweave.sources.tables import require_columns


def read_csv_table(spark: SparkSession, path: str, required: list[str], columns: dict[str, str] | None = None,
                   sep: str = ",") -> DataFrame:
    """A headered CSV table read as strings, checked for ``required`` columns, then typed by name.

    ``columns`` maps column names to Spark SQL types; a value such as ``"123.0"`` for a long column
    goes through double first, and malformed values become null.
    """
    header = spark.read.option("header", "true").option("sep", sep).csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in header])
    df = spark.read.option("header", "true").option("sep", sep).schema(schema).csv(path)
    require_columns(df, required, path)
    out = []
    for name in df.columns:
        kind = (columns or {}).get(name)
        col = F.col(f"`{name}`")
        if kind in ("bigint", "int", "long", "integer"):
            col = F.expr(f"try_cast(try_cast(`{name}` AS double) AS {kind})")
        elif kind:
            col = F.expr(f"try_cast(`{name}` AS {kind})")
        out.append(col.alias(name))
    return df.select(*out)


def _numeric(value):
    return F.expr(f"try_cast({value} AS double)")


def read_matrix_cells(spark: SparkSession, path: str, id_col: str = "IID", sep: str = "\t") -> DataFrame:
    """A site-major matrix file (id, then one column per sample) as long cells.

    Returns (ilmn_id, sample_title, beta); each file's header line names its sample columns,
    ``NA``, empty or malformed cells and NaN become null.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    lines = lines.withColumn("tokens", F.split(F.regexp_replace("value", "\r$", ""), sep))
    headers = lines.filter(F.col("tokens")[0] == id_col).select("file", F.col("tokens").alias("header"))
    body = lines.filter((F.col("tokens")[0] != id_col) & (F.length("value") > 0))
    joined = body.join(broadcast_if_small(headers), "file")
    cells = joined.select(F.col("tokens")[0].alias("ilmn_id"),
                          F.explode(F.slice(F.arrays_zip(F.col("header").alias("h"), F.col("tokens").alias("v")),
                                            2, 1 << 30)).alias("c"))
    beta = _numeric("c.v")
    return cells.select("ilmn_id", F.col("c.h").alias("sample_title"),
                        F.when(F.isnan(beta), F.lit(None).cast("double")).otherwise(beta).alias("beta"))
