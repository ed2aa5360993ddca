"""From site tests to biology: effect sizes with false discovery rates, enriched regions, and genes.

Tables here hold one row per site or annotation, so they are bounded by the array's design.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaweave.functions.distributions import hypergeometric_tail
from betaweave.operators.stats import class_moments, t_test_from_moments
from betaweave.session import stable


def _p_bucket(p: Column) -> Column:
    """A number that rises with p: hundredths, and powers of ten below the first of them."""
    small = -F.floor(-F.log10(F.greatest(p, F.lit(1e-320))))
    return F.when(p < 0.01, small).otherwise(F.floor(p * 100))


def adjusted_p_values(tests: DataFrame) -> DataFrame:
    """Benjamini-Hochberg: ``p_value, q_value`` for each distinct p-value of ``tests``.

    Ranks are counted inside buckets of p and shifted by the totals of the buckets below, and the running
    minimum works the same way from above, so no task sorts all sites.
    """
    counted = tests.filter(F.col("p_value").isNotNull()).groupBy("p_value").agg(F.count("*").alias("n"))
    counted = counted.withColumn("bucket", _p_bucket(F.col("p_value")))
    upward = Window.partitionBy("bucket").orderBy("p_value")
    ranked = stable(counted.withColumn("rank", F.sum("n").over(upward)))
    # A few hundred buckets at most: these two windows are tiny.
    lower = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranked.groupBy("bucket").agg(F.sum("n").alias("n_bucket"))
    totals = totals.select("bucket", F.coalesce(F.sum("n_bucket").over(lower), F.lit(0)).alias("before"),
                           F.sum("n_bucket").over(Window.partitionBy()).alias("m"))
    raw = ranked.join(F.broadcast(totals), "bucket").select(
        "bucket", "p_value", (F.col("p_value") * F.col("m") / (F.col("before") + F.col("rank"))).alias("raw"))
    higher = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    least = raw.groupBy("bucket").agg(F.min("raw").alias("least"))
    least = least.select("bucket", F.min("least").over(higher).alias("above"))
    downward = Window.partitionBy("bucket").orderBy(F.desc("p_value"))
    q = F.least(F.min("raw").over(downward), "above", F.lit(1.0))
    return raw.join(F.broadcast(least), "bucket").select("p_value", F.greatest(q, "p_value").alias("q_value"))


def differential_methylation(cells: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Mean difference (case minus control), t-test p-value and false discovery rate of every site."""
    moments = stable(class_moments(cells))
    tests = stable(t_test_from_moments(moments).select("ilmn_id", "p_value"))
    delta = moments.select("ilmn_id", (F.col("mean1") - F.col("mean0")).alias("delta"))
    found = delta.join(tests, "ilmn_id").join(adjusted_p_values(tests), "p_value", "left")
    return found.select("ilmn_id", "delta", "p_value", "q_value",
                        F.coalesce(F.col("q_value") < alpha, F.lit(False)).alias("significant"))


def current_rows(manifest: DataFrame) -> DataFrame:
    """Manifest rows without those of the stale build 36."""
    return manifest.filter(~F.col("genome_build").eqNullSafe("36"))


def site_places(manifest: DataFrame) -> DataFrame:
    """Chromosome and position of each site: its smallest position on a current row that has both."""
    placed = current_rows(manifest).filter(F.col("chr").isNotNull() & F.col("mapinfo").isNotNull())
    return placed.groupBy("ilmn_id").agg(F.min(F.struct("mapinfo", "chr")).alias("at")).select("ilmn_id", "at.chr", "at.mapinfo")


def methylated_regions(sites: DataFrame, manifest: DataFrame, max_gap: int = 1_000_000, alpha: float = 0.05) -> DataFrame:
    """Runs of two or more neighbouring sites that all differ between the classes in the same direction.

    ``sites`` is the result of ``differential_methylation``. Neighbours are at most ``max_gap`` apart, and any other tested
    site between them ends the run. A chromosome's sites are ordered in one task: their number is set by the array.
    """
    tested = sites.filter(F.col("p_value").isNotNull()).join(site_places(manifest), "ilmn_id")
    shift = F.when(F.col("p_value") < alpha, F.signum("delta")).otherwise(0)
    along = Window.partitionBy("chr").orderBy("mapinfo", "ilmn_id")
    near = F.col("mapinfo") - F.lag("mapinfo").over(along) <= max_gap
    follows = near & (F.col("shift") != 0) & (F.lag("shift").over(along) == F.col("shift"))
    runs = tested.withColumn("shift", shift).withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(along))
    regions = runs.filter("shift != 0").groupBy("chr", "run").agg(
        F.min_by("ilmn_id", F.struct("mapinfo", "ilmn_id")).alias("first_site"), F.min("mapinfo").cast("bigint").alias("region_start"),
        F.max("mapinfo").cast("bigint").alias("region_end"), F.count("*").alias("n_sites"), F.avg("delta").alias("mean_delta"),
        F.min("p_value").alias("min_p_value"))
    return regions.filter("n_sites > 1").select("first_site", "chr", "region_start", "region_end", "n_sites", "mean_delta", "min_p_value")


def gene_names() -> Column:
    """The distinct gene names of a manifest row; empty for a row between genes."""
    names = F.array_distinct(F.filter(F.split("ucsc_refgene_name", ";"), lambda name: name != ""))
    return F.coalesce(names, F.array().cast("array<string>"))


def site_enrichment(tests: DataFrame, manifest: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chromosomes, island regions and genes with their share of significant sites against chance.

    ``p_value`` is the chance of at least as many significant sites among equally many that are drawn from all
    tested ones without replacement. A site counts once for each value that any of its current rows names.
    """
    tested = stable(tests.filter(F.col("p_value").isNotNull()).select("ilmn_id", (F.col("p_value") < alpha).alias("hit")))
    total, hits = tested.agg(F.count("*"), F.count_if("hit")).first()
    single = lambda dimension, column: F.struct(F.lit(dimension).alias("dimension"), F.col(column).alias("value"))
    genes = F.transform(gene_names(), lambda name: F.struct(F.lit("gene").alias("dimension"), name.alias("value")))
    places = F.array(single("chromosome", "chr"), single("island", "relation_to_ucsc_cpg_island"))
    named = current_rows(manifest).select("ilmn_id", F.inline(F.concat(places, genes))).filter("value IS NOT NULL").distinct()
    counts = named.join(tested, "ilmn_id").groupBy("dimension", "value").agg(
        F.count("*").alias("n_sites"), F.count_if("hit").alias("n_significant"))

    @F.pandas_udf("double")
    def chance(drawn: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series(hypergeometric_tail(found.to_numpy(), drawn.to_numpy(), hits, total), dtype=np.float64)

    fold = F.try_divide(F.col("n_significant") / F.col("n_sites"), F.lit(hits / total if total else 0.0))
    return counts.select("*", fold.alias("fold"), chance("n_sites", "n_significant").alias("p_value"))


def site_genes(sites: DataFrame, manifest: DataFrame) -> DataFrame:
    """The genes of each site, or those of the nearest annotated place on its chromosome.

    Returns ``ilmn_id, gene, distance``, a row for each gene; places at the same least distance all count. A
    site without a position, or on a chromosome without genes, has one row of nulls.
    """
    rows = current_rows(manifest).select("ilmn_id", "chr", "mapinfo", gene_names().alias("genes"))
    rows = stable(rows)
    own = stable(rows.join(sites.select("ilmn_id"), "ilmn_id", "left_semi").select("ilmn_id", F.explode("genes").alias("gene")).distinct())
    between = sites.select("ilmn_id").distinct().join(own, "ilmn_id", "left_anti")
    first = F.min(F.when(F.col("mapinfo").isNotNull(), F.struct("mapinfo", F.col("chr").isNull().alias("unplaced"), "chr")))
    placed = rows.join(between, "ilmn_id").groupBy("ilmn_id").agg(first.alias("at")).select("ilmn_id", "at.chr", "at.mapinfo")

    annotated = rows.filter((F.size("genes") > 0) & F.col("chr").isNotNull() & F.col("mapinfo").isNotNull())
    annotated = annotated.select("chr", F.col("mapinfo").alias("place"), F.explode("genes").alias("gene")).distinct()
    both = placed.select("ilmn_id", "chr", "mapinfo", F.lit(None).cast("bigint").alias("place")).unionByName(
        annotated.select(F.lit(None).cast("string").alias("ilmn_id"), "chr", F.col("place").alias("mapinfo"), "place").distinct())
    along = Window.partitionBy("chr")
    nearest = both.select("*", F.max("place").over(along.orderBy("mapinfo")).alias("before"),
                          F.min("place").over(along.orderBy(F.desc("mapinfo"))).alias("after"))
    gap = lambda place: F.abs(F.col("mapinfo") - place)
    nearest = nearest.filter("ilmn_id IS NOT NULL").withColumn("distance", F.least(gap(F.col("before")), gap(F.col("after"))))
    nearest = nearest.select("ilmn_id", "chr", "distance", F.explode(F.array_distinct(F.array("before", "after"))).alias("place"), "mapinfo")
    nearest = nearest.filter(gap(F.col("place")) == F.col("distance")).join(annotated, ["chr", "place"])
    found = own.withColumn("distance", F.lit(0).cast("bigint")).unionByName(nearest.select("ilmn_id", "gene", "distance").distinct())
    return sites.select("ilmn_id").distinct().join(found, "ilmn_id", "left")
