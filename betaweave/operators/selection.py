"""Feature selection over site statistics: variance and F filters, top-k cuts, correlation pruning.

Ranks are exact and global: a top-k is Spark's ``TakeOrderedAndProject`` (each task keeps its
best k, one task merges them), so the cut never depends on file or chunk layout, and the
1-based rank is numbered on the at most k rows that survive. Ties go to the smaller id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaweave.functions.distributions import f_pvalue
from betaweave.operators.correlation import correlated_pairs
from betaweave.operators.stats import _anova_columns
from betaweave.session import stable

def _null_double() -> Column:
    return F.lit(None).cast("double")


def site_moments(cells: DataFrame) -> DataFrame:
    """One aggregate per site with overall and per-class moments (input of every filter and test)."""
    aggs = [F.count("beta").cast("bigint").alias("n"), F.avg("beta").alias("mean"),
            F.var_samp("beta").alias("var_samp"), F.var_pop("beta").alias("var_pop"),
            (F.min("beta") == F.max("beta")).alias("constant")]
    for label in (0, 1):
        value = F.when(F.col("label") == label, F.col("beta"))
        aggs += [F.count(value).cast("bigint").alias(f"n{label}"), F.avg(value).alias(f"mean{label}"),
                 F.var_pop(value).alias(f"var{label}")]
    return cells.groupBy("ilmn_id").agg(*aggs)


def with_f_score(moments: DataFrame) -> DataFrame:
    f_score, k, n = _anova_columns(F.col("n0"), F.col("n1"), F.col("mean0"), F.col("mean1"),
                                   F.col("var0"), F.col("var1"), F.col("constant"))
    return moments.withColumn("f_score", f_score).withColumn("_d1", k - 1).withColumn("_d2", n - k)


def with_f_pvalue(scored: DataFrame) -> DataFrame:
    p = F.when(F.col("f_score").isNull(), _null_double()).otherwise(f_pvalue("f_score", "_d1", "_d2"))
    return scored.withColumn("p_value", p)


def by_f_desc() -> list[Column]:
    return [F.col("f_score").desc_nulls_last(), F.col("ilmn_id").asc()]


def top_ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank (window over at most ``n`` rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def select_by_variance(variance: DataFrame, threshold: float = 0.01, ddof: int = 0) -> DataFrame:
    """Sites whose variance (population for ddof 0, sample for ddof 1) is strictly above threshold."""
    column = "var_pop" if ddof == 0 else "var_samp"
    return variance.filter(F.col(column) > threshold).select("ilmn_id", column)


def select_k_best(anova: DataFrame, k: int = 5000) -> DataFrame:
    """The k sites of largest F (+Infinity first, null last, ties to the smaller id)."""
    return top_ranked(anova, by_f_desc(), k).select("ilmn_id", "f_score", "p_value", "rank")


def select_significant(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Sites whose p-value is strictly below alpha; no multiple-testing correction."""
    return tests.filter(F.col("p_value") < alpha)


def preselect_sites(cells: DataFrame, k: int = 5000, threshold: float = 0.01) -> DataFrame:
    """First pass: sample variance strictly above threshold, then the exact best k by F.

    The p-value (a Python kernel) is evaluated only on the k surviving rows.
    """
    candidates = with_f_score(site_moments(cells).filter(F.col("var_samp") > threshold))
    top = top_ranked(candidates, by_f_desc(), k)
    return with_f_pvalue(top).select("ilmn_id", "f_score", "p_value", "rank")


def top_sites(anova: DataFrame, n: int = 100) -> DataFrame:
    """The n most significant sites: p ascending (null last), then F descending, then id."""
    order = [F.col("p_value").asc_nulls_last(), F.col("f_score").desc_nulls_last(), F.col("ilmn_id").asc()]
    return top_ranked(anova, order, n).select("ilmn_id", "p_value", "f_score", "rank")


def consensus_sites(k_best: DataFrame, significant: DataFrame) -> DataFrame:
    """Sites chosen both by the F best-k and by the t-test filter, with F and the t-test p."""
    return (k_best.select("ilmn_id", "f_score")
            .join(significant.select("ilmn_id", "p_value"), "ilmn_id", "inner")
            .dropDuplicates(["ilmn_id"]))


def consensus_top(anova: DataFrame, tests: DataFrame, n: int = 1000) -> DataFrame:
    """Sites in both the first n by F and the first n by t-test p, with both ranks."""
    ranked_f = top_ranked(anova, by_f_desc(), n, "rank_f").select("ilmn_id", "rank_f")
    ranked_t = top_ranked(tests, [F.col("p_value").asc_nulls_last(), F.col("ilmn_id").asc()], n,
                          "rank_t").select("ilmn_id", "rank_t")
    return ranked_f.join(ranked_t, "ilmn_id", "inner")


def significance_counts(anova: DataFrame, cutoffs: tuple[float, ...] = (0.001, 0.01, 0.05)) -> DataFrame:
    """Sites below each p-value cut-off, and their percent of all sites (null p included)."""
    counts = anova.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count_if(F.col("p_value") < c).alias(f"c{i}") for i, c in enumerate(cutoffs)])
    rows = F.explode(F.array(*[F.struct(F.lit(c).cast("double").alias("cutoff"),
                                        F.col(f"c{i}").cast("bigint").alias("n_sites"))
                               for i, c in enumerate(cutoffs)])).alias("r")
    return (counts.select("total", rows)
            .select("r.cutoff", "r.n_sites",
                    F.try_divide(F.col("r.n_sites") * 100.0, F.col("total")).alias("percent")))


def prune_correlated(ranked: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop every site that is ``site_j`` of some pair (not greedy: a dropped partner still counts)."""
    dropped = pairs.select(F.col("site_j").alias("ilmn_id")).distinct()
    return ranked.join(dropped, "ilmn_id", "left_anti")


def refine_features(cells: DataFrame, preselected: DataFrame, n_samples: int, var_threshold: float = 0.01,
                    k: int = 5000, final: int = 1000, corr_threshold: float = 0.95
                    ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Second pass over the preselected sites: variance, best k by F, correlation pruning, best ``final``.

    Returns one row per site reaching stage 2 (f_score, p_value, selected) and the per-stage
    site tables, whose counts make the stage report.
    """
    # At most the preselected sites, read by every step below.
    kept = stable(cells.join(F.broadcast(preselected.select("ilmn_id")), "ilmn_id", "left_semi"))
    moments = site_moments(kept)
    stage1 = moments.filter(F.col("var_pop") > var_threshold)
    stage2 = top_ranked(with_f_score(stage1), by_f_desc(), k)
    pairs = correlated_pairs(kept, stage2.select("ilmn_id", "rank"), n_samples, corr_threshold)
    survivors = prune_correlated(stage2.select("ilmn_id", "rank"), pairs)
    stage4 = top_ranked(survivors, [F.col("rank").asc()], final, "final_rank").select("ilmn_id")
    flagged = (with_f_pvalue(stage2)
               .join(stage4.withColumn("selected", F.lit(True)), "ilmn_id", "left")
               .select("ilmn_id", "f_score", "p_value", F.coalesce("selected", F.lit(False)).alias("selected")))
    stages = {"variance": stage1.select("ilmn_id"), "k_best": stage2.select("ilmn_id"),
              "decorrelated": survivors.select("ilmn_id"), "selected": stage4}
    return flagged, stages


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Sites left after each stage, as one small table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_sites")).select(F.lit(i).alias("stage_no"),
                                                                F.lit(name).alias("stage"), "n_sites")
             for i, (name, df) in enumerate(stages.items(), start=1)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
