"""Per-site statistics over the study cells.

Every statistic comes from one hash aggregate keyed by ``ilmn_id`` that collects the count, mean
and population variance of each class (Spark's variance aggregates combine central moments, so
no raw sum of squares is subtracted). The aggregate's partial step runs before any shuffle, and
on study cells already partitioned by ``ilmn_id`` there is no shuffle at all. Tail probabilities
are computed afterwards on one row per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaweave.functions.distributions import f_pvalue, t_pvalue

def _null_double() -> Column:
    return F.lit(None).cast("double")


def site_variance(cells: DataFrame) -> DataFrame:
    """Count, mean and sample / population variance of the non-null betas of each site."""
    return cells.groupBy("ilmn_id").agg(
        F.count("beta").cast("bigint").alias("n"),
        F.avg("beta").alias("mean"),
        F.var_samp("beta").alias("var_samp"),
        F.var_pop("beta").alias("var_pop"),
    )


def class_moments(cells: DataFrame) -> DataFrame:
    """Per site and class (label 0 and 1): count, mean and population variance of non-null betas.

    ``constant`` says whether all betas of the site are equal, which rounded means can't tell.
    """
    aggs = [(F.min("beta") == F.max("beta")).alias("constant")]
    for label in (0, 1):
        value = F.when(F.col("label") == label, F.col("beta"))
        aggs += [F.count(value).cast("bigint").alias(f"n{label}"), F.avg(value).alias(f"mean{label}"),
                 F.var_pop(value).alias(f"var{label}")]
    return cells.groupBy("ilmn_id").agg(*aggs)


def _anova_columns(n0: Column, n1: Column, m0: Column, m1: Column, v0: Column, v1: Column, constant: Column):
    n = n0 + n1
    k = (n0 > 0).cast("int") + (n1 > 0).cast("int")
    grand = F.try_divide(F.coalesce(m0 * n0, F.lit(0.0)) + F.coalesce(m1 * n1, F.lit(0.0)), n)
    ssb = (F.coalesce(n0 * (m0 - grand) * (m0 - grand), F.lit(0.0))
           + F.coalesce(n1 * (m1 - grand) * (m1 - grand), F.lit(0.0)))
    ssw = F.coalesce(v0 * n0, F.lit(0.0)) + F.coalesce(v1 * n1, F.lit(0.0))
    undefined = (k < 2) | ((n - k) < 1) | F.coalesce(constant, F.lit(True))
    f_score = (F.when(undefined, _null_double())
               .when(ssw == 0, F.lit(float("inf")))
               .otherwise(F.try_divide(F.try_divide(ssb, k - 1), F.try_divide(ssw, n - k))))
    return f_score, k, n


def anova_from_moments(moments: DataFrame) -> DataFrame:
    n0, n1 = F.col("n0"), F.col("n1")
    f_score, k, n = _anova_columns(n0, n1, F.col("mean0"), F.col("mean1"), F.col("var0"), F.col("var1"), F.col("constant"))
    scored = moments.select("ilmn_id", "n0", "n1", f_score.alias("f_score"), (k - 1).alias("_d1"),
                            (n - k).alias("_d2"))
    return scored.select("ilmn_id", "n0", "n1", "f_score",
                         F.when(F.col("f_score").isNull(), _null_double())
                         .otherwise(f_pvalue("f_score", "_d1", "_d2")).alias("p_value"))


def anova_f(cells: DataFrame) -> DataFrame:
    """One-way ANOVA of beta between the two classes at each site, with its upper-tail p-value."""
    return anova_from_moments(class_moments(cells))


def t_test_from_moments(moments: DataFrame) -> DataFrame:
    n0, n1 = F.col("n0"), F.col("n1")
    dof = n0 + n1 - 2
    pooled = F.try_divide(F.coalesce(F.col("var0") * n0, F.lit(0.0)) + F.coalesce(F.col("var1") * n1, F.lit(0.0)),
                          dof)
    undefined = (n0 == 0) | (n1 == 0) | ((n0 + n1) < 3) | (pooled == 0)
    t_stat = F.when(undefined, _null_double()).otherwise(
        F.try_divide(F.col("mean0") - F.col("mean1"),
                     F.sqrt(pooled * (F.try_divide(F.lit(1.0), n0) + F.try_divide(F.lit(1.0), n1)))))
    scored = moments.select("ilmn_id", t_stat.alias("t_stat"), dof.alias("_dof"))
    return scored.select("ilmn_id", "t_stat",
                         F.when(F.col("t_stat").isNull(), _null_double())
                         .otherwise(t_pvalue("t_stat", "_dof")).alias("p_value"))


def t_test(cells: DataFrame) -> DataFrame:
    """Two-sided pooled-variance t-test, control (0) minus case (1), at each site."""
    return t_test_from_moments(class_moments(cells))


def approx_beta_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error at most n / accuracy) plus exact min and max per site."""
    q = F.percentile_approx("beta", [0.25, 0.5, 0.75], accuracy)
    return (cells.filter(F.col("beta").isNotNull()).groupBy("ilmn_id")
            .agg(F.count("beta").cast("bigint").alias("n"), F.min("beta").alias("min"), q.alias("q"),
                 F.max("beta").alias("max"))
            .select("ilmn_id", "n", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "max"))
