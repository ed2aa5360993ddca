"""Biomarker report: annotate selected sites, assign tiers, summarise and export.

Features are the selected sites (at most the final selection size, 1,000 by default), so the
report tables are small. Global quantiles are computed by one exact aggregate and handed to the
tier rule as two literals; no cells or samples pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaweave.operators.selection import top_ranked

# Tier names with their report order.
TIER_ORDER = {"Priority": 1, "High": 2, "Medium": 3, "Low": 4}


def site_coordinates(manifest: DataFrame) -> DataFrame:
    """One coordinate row per probe from rows not on the stale build 36 (smallest position first)."""
    current = manifest.filter(~F.col("genome_build").eqNullSafe("36"))
    best = F.min(F.struct(F.col("mapinfo").isNull().alias("_nullpos"), "mapinfo", "chr", "strand")).alias("c")
    return (current.groupBy("ilmn_id").agg(best)
            .select("ilmn_id", F.col("c.chr").alias("chr"), F.col("c.mapinfo").alias("mapinfo"),
                    F.col("c.strand").alias("strand")))


def biomarker_features(selected: DataFrame, importance: DataFrame, manifest: DataFrame) -> DataFrame:
    """Selected sites with F, p, importance and coordinates; sites without an importance are dropped."""
    coords = F.broadcast(site_coordinates(manifest).join(selected.select("ilmn_id"), "ilmn_id", "left_semi"))
    return (selected.select("ilmn_id", "f_score", "p_value")
            .join(importance.select("ilmn_id", "importance"), "ilmn_id", "inner")
            .filter(F.col("importance").isNotNull())
            .join(coords, "ilmn_id", "left")
            .select("ilmn_id", "chr", "mapinfo", "strand", "f_score", "p_value", "importance"))


def importance_quantiles(features: DataFrame) -> tuple[float | None, float | None]:
    row = features.agg(F.percentile("importance", 0.5).alias("q50"),
                       F.percentile("importance", 0.75).alias("q75")).first()
    return row["q50"], row["q75"]


def tier_column(q50: float | None, q75: float | None):
    p, imp = F.col("p_value"), F.col("importance")
    q50c = F.lit(q50).cast("double")
    q75c = F.lit(q75).cast("double")
    return (F.when(p >= 0.01, F.lit("Low"))
            .when((p < 0.001) & (imp > q75c), F.lit("Priority"))
            .when((p < 0.01) & (imp > q50c), F.lit("High"))
            .otherwise(F.lit("Medium")))


def biomarker_tiers(features: DataFrame) -> DataFrame:
    """Low if p >= 0.01; Priority if p < 0.001 and importance above its 75th percentile;
    High if p < 0.01 and importance above the median; Medium otherwise (null p included)."""
    q50, q75 = importance_quantiles(features)
    return features.withColumn("tier", tier_column(q50, q75))


def _tier_rank():
    expr = F.lit(None).cast("int")
    for name, order in TIER_ORDER.items():
        expr = F.when(F.col("tier") == name, F.lit(order)).otherwise(expr)
    return expr


def tier_summary(tiers: DataFrame) -> DataFrame:
    """Rows and percent per non-empty tier, with the tier's report order."""
    total = F.sum("n").over(Window.partitionBy())
    return (tiers.groupBy("tier").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("tier", "n", (F.col("n") * 100.0 / total).alias("percent"), _tier_rank().alias("order")))


def chromosome_share(features: DataFrame) -> DataFrame:
    """Rows per all-digit chromosome; the percent's denominator counts every row."""
    total = features.count()
    numeric = features.filter(F.col("chr").rlike("^[0-9]+$"))
    return (numeric.groupBy(F.col("chr").cast("int").alias("chr_num"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("chr_num", "n", (F.col("n") * 100.0 / F.lit(total)).alias("percent")))


def score_summary(features: DataFrame) -> DataFrame:
    """Mean, median, min, max and 75th percentile of importance; mean, median and max of F."""
    imp, f = F.col("importance"), F.col("f_score")
    return features.agg(
        F.avg(imp).alias("imp_mean"), F.percentile(imp, 0.5).alias("imp_median"), F.min(imp).alias("imp_min"),
        F.max(imp).alias("imp_max"), F.percentile(imp, 0.75).alias("imp_q75"),
        F.avg(f).alias("f_mean"), F.percentile(f, 0.5).alias("f_median"), F.max(f).alias("f_max"))


def distinct_models(importance: DataFrame) -> DataFrame:
    """How many models rate the sites, and how many sites they rate between them."""
    rated = importance.filter(F.col("importance").isNotNull())
    return rated.agg(F.count_distinct("model").alias("n_models"), F.count_distinct("ilmn_id").alias("n_sites"))


def priority_biomarkers(tiers: DataFrame, fallback: int = 100) -> DataFrame:
    """All Priority rows by importance; if there are none, the ``fallback`` rows of highest importance."""
    order = [F.col("importance").desc_nulls_last(), F.col("ilmn_id").asc()]
    priority = tiers.filter(F.col("tier") == "Priority")
    if priority.limit(1).count() > 0:
        ranked = priority.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = top_ranked(tiers, order, fallback)
    return ranked.select("ilmn_id", "chr", "mapinfo", "p_value", "f_score", "importance", "tier", "rank")


def ranked_report(priority: DataFrame, n: int = 20) -> DataFrame:
    """Formatted report lines for the first ``n`` ranks."""
    top = priority.filter(F.col("rank") <= n)
    na = F.lit("N/A")
    return top.select(
        "rank", "ilmn_id",
        F.when(F.col("chr").isNull(), na).otherwise(F.concat(F.lit("chr"), F.col("chr"))).alias("chr_text"),
        F.when(F.col("mapinfo").isNull(), na).otherwise(F.format_number(F.col("mapinfo"), 0)).alias("position"),
        F.when(F.col("p_value").isNull(), na).otherwise(F.format_string("%.2e", F.col("p_value"))).alias("p_text"),
        F.when(F.col("importance").isNull(), na)
        .otherwise(F.format_string("%.4f", F.col("importance"))).alias("importance_text"),
    )
