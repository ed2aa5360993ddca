"""The feature-analysis job: annotate, tier, summarise and export the biomarkers of a trained model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.operators import models as md
from betaweave.operators import reports
from betaweave.plans import modelling, study
from betaweave.session import job_folder, stable


def biomarker_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tiered biomarkers of the logistic model trained on the train split.

    Importance is the absolute model coefficient of each selected site. The job also writes the tiered
    table, the tier, chromosome and score summaries, the priority export (CSV with a header), the
    formatted report lines, and for comparison the importance by a random forest with a count of models.
    """
    inputs = modelling.DesignInputs(spark, tables_dir)
    flagged = inputs.flagged
    model = md.fit_logistic(inputs.part("train"), inputs.manifest)
    importance = md.linear_importance(spark, model)
    forest = md.tree_importance(spark, md.fit_forest(inputs.part("train")), inputs.manifest, "forest")
    features = stable(reports.biomarker_features(flagged.filter(F.col("selected")), importance,
                                                 study.manifest(spark, tables_dir)))
    tiers = stable(reports.biomarker_tiers(features))
    folder = job_folder(spark, "biomarker_report", out_dir)
    priority = reports.priority_biomarkers(tiers)
    rated = importance.unionByName(forest)
    rated.write.parquet(os.path.join(folder, "importance"))
    reports.distinct_models(rated).write.option("header", "true").csv(os.path.join(folder, "models"))
    tiers.write.parquet(os.path.join(folder, "tiers"))
    reports.tier_summary(tiers).coalesce(1).write.option("header", "true").csv(os.path.join(folder, "tier_summary"))
    reports.chromosome_share(features).coalesce(1).write.option("header", "true").csv(
        os.path.join(folder, "chromosome_share"))
    reports.score_summary(features).coalesce(1).write.option("header", "true").csv(
        os.path.join(folder, "score_summary"))
    priority.coalesce(1).write.option("header", "true").csv(os.path.join(folder, "priority_biomarkers"))
    reports.ranked_report(priority).coalesce(1).write.option("header", "true").csv(
        os.path.join(folder, "ranked_report"))
    return tiers
