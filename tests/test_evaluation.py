"""Evaluation, sampling and report operators on small tables built here."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from betaweave.operators import evaluation as ev
from betaweave.operators import reports
from betaweave.operators import sampling as smp

SCORES = "model string, sample_title string, label int, probability double, prediction int"


def scores_of(spark, model, labels, probs):
    rows = [(model, f"s{k}", lab, p, int(p > 0.5)) for k, (lab, p) in enumerate(zip(labels, probs))]
    return spark.createDataFrame(rows, SCORES)


def test_golden_metrics(spark):
    # TN 8, FP 2, FN 1, TP 9.
    rows = [("m", f"s{k}", lab, 0.0, pred) for k, (lab, pred) in
            enumerate([(0, 0)] * 8 + [(0, 1)] * 2 + [(1, 0)] * 1 + [(1, 1)] * 9)]
    cm = ev.confusion_matrix(spark.createDataFrame(rows, SCORES))
    m = ev.classification_metrics(cm).first()
    assert (m["accuracy"], m["balanced_accuracy"], m["specificity"]) == pytest.approx((0.85, 0.85, 0.8))
    assert m["precision"] == pytest.approx(0.818182, abs=1e-6) and m["recall"] == pytest.approx(0.9)
    assert m["f1"] == pytest.approx(0.857143, abs=1e-6)


def test_zero_denominators_give_zero(spark):
    cm = ev.confusion_matrix(scores_of(spark, "m", [0, 0], [0.1, 0.2]))
    m = ev.classification_metrics(cm).first()
    assert m["precision"] == 0 and m["recall"] == 0 and m["f1"] == 0 and m["accuracy"] == 1


def test_golden_auc_and_ap(spark):
    s = scores_of(spark, "m", [0, 0, 1, 1], [.1, .4, .35, .8])
    assert ev.roc_auc(s).first()["auc"] == pytest.approx(0.75)
    assert ev.average_precision(s).first()["ap"] == pytest.approx(0.833333, abs=1e-6)


def _brute(labels, probs):
    pos = [p for lab, p in zip(labels, probs) if lab == 1]
    neg = [p for lab, p in zip(labels, probs) if lab == 0]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    ts = sorted(set(probs), reverse=True)
    pts, ap, prev = [], 0.0, 0.0
    for t in ts:
        tp = sum(1 for lab, p in zip(labels, probs) if p >= t and lab == 1)
        fp = sum(1 for lab, p in zip(labels, probs) if p >= t and lab == 0)
        pts.append((t, fp, tp))
        ap += (tp / len(pos) - prev) * tp / (tp + fp)
        prev = tp / len(pos)
    keep = [0] + [k for k in range(1, len(pts) - 1)
                  if (pts[k + 1][1] - 2 * pts[k][1] + pts[k - 1][1]) or (pts[k + 1][2] - 2 * pts[k][2] + pts[k - 1][2])]
    keep = sorted(set(keep + [len(pts) - 1]))
    curve = [(None, 0.0, 0.0)] + [(pts[k][0], pts[k][1] / len(neg), pts[k][2] / len(pos)) for k in keep]
    return auc, ap, curve


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curves_and_areas_equal_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    labels = [rng.randint(0, 1) for _ in range(40)] + [0, 1]
    probs = [rng.choice([0.1, 0.2, 0.3, 0.5, 0.7, 0.9]) for _ in range(42)]
    s = scores_of(spark, "m", labels, probs)
    auc, ap, curve = _brute(labels, probs)
    assert ev.roc_auc(s).first()["auc"] == pytest.approx(auc)
    assert ev.average_precision(s).first()["ap"] == pytest.approx(ap)
    got = [(r["threshold"], r["fpr"], r["tpr"]) for r in ev.roc_curve(s).orderBy("point_no").collect()]
    assert got == [(t, pytest.approx(f), pytest.approx(p)) for t, f, p in curve]
    pr = ev.pr_curve(s).collect()
    assert len(pr) == len(set(probs)) + 1
    assert [(r["precision"], r["recall"]) for r in pr if r["threshold"] is None] == [(1.0, 0.0)]


def test_curves_do_not_depend_on_how_a_model_is_spread(spark):
    rows = [("m", f"s{i}", int((i * 7919) % 13 < 6), ((i * 31) % 400) / 400, 1) for i in range(3000)]
    scores = spark.createDataFrame(rows, "model string, sample_title string, label int, probability double, prediction int")
    found = []
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for parts in (1, 23):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append([sorted(map(tuple, job(scores).collect()), key=repr) for job in (ev.roc_auc, ev.average_precision, ev.roc_curve, ev.pr_curve)])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found[0][2:] == found[1][2:]
    assert [r[0][1] for r in found[0][:2]] == pytest.approx([r[0][1] for r in found[1][:2]])


def test_auc_null_without_both_classes(spark):
    assert ev.roc_auc(scores_of(spark, "m", [1, 1], [.2, .3])).first()["auc"] is None


def test_report_and_vote(spark):
    s = scores_of(spark, "a", [0, 1], [0.3, 0.6]).unionByName(scores_of(spark, "b", [0, 1], [0.8, 0.5]))
    rep = {(r["model"], r["sample_title"]): r for r in ev.prediction_report(s).collect()}
    assert rep[("a", "s0")]["actual"] == "Control" and rep[("a", "s0")]["confidence"] == pytest.approx(0.7)
    assert rep[("b", "s0")]["predicted"] == "Parkinson's disease" and not rep[("b", "s0")]["correct"]
    vote = {r["sample_title"]: r for r in ev.soft_vote(s).collect()}
    assert vote["s0"]["probability"] == pytest.approx(0.55) and vote["s0"]["prediction"] == 1
    assert vote["s1"]["probability"] == pytest.approx(0.55) and vote["s1"]["n_models"] == 2


def test_test_quotas_follow_largest_remainder():
    assert smp.test_quotas({1: 959, 0: 930}, 0.2) == {1: 192, 0: 186}
    assert sum(smp.test_quotas({0: 7, 1: 5, 2: 1}, 0.2).values()) == math.ceil(0.2 * 13)


def test_split_folds_and_draw(spark):
    rows = [(f"s{k:03d}", k % 3 and 1 or 0) for k in range(97)]
    samples = spark.createDataFrame(rows, "sample_title string, label int")
    split = smp.stratified_split(samples).collect()
    assert sum(r["split"] == "test" for r in split) == math.ceil(0.2 * 97)
    assert smp.stratified_split(samples).collect() == split or sorted(split) == sorted(smp.stratified_split(samples).collect())
    folds = smp.stratified_folds(samples, 5).collect()
    assert len(folds) == 97
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r["label"] == label and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    drawn = smp.sample_rows(samples, 10).collect()
    assert len({r["sample_title"] for r in drawn}) == 10
    assert sorted(drawn) == sorted(smp.sample_rows(samples.repartition(5), 10).collect())
    assert smp.sample_rows(samples.limit(4), 10).count() == 4


FEATURES = "ilmn_id string, chr string, mapinfo bigint, strand string, f_score double, p_value double, importance double"


def test_tiers_cover_all_four_and_report_formats(spark):
    rows = [(f"cg{k:02d}", None if k == 0 else str(k % 22 + 1), 1234567 + k, "F", 10.0 - k, p, imp)
            for k, (p, imp) in enumerate([(1e-5, .9), (1e-4, .8), (5e-3, .6), (2e-3, .1), (0.5, .95), (None, .7),
                                          (1e-4, .05), (0.02, .3)])]
    tiers = reports.biomarker_tiers(spark.createDataFrame(rows, FEATURES))
    got = {r["ilmn_id"]: r["tier"] for r in tiers.collect()}
    assert set(got.values()) == {"Priority", "High", "Medium", "Low"}
    assert got["cg00"] == "Priority" and got["cg04"] == "Low" and got["cg05"] == "Medium"
    summary = {r["tier"]: (r["n"], r["order"]) for r in reports.tier_summary(tiers).collect()}
    assert sum(n for n, _ in summary.values()) == 8 and summary["Priority"][1] == 1
    pri = reports.priority_biomarkers(tiers)
    lines = reports.ranked_report(pri).orderBy("rank").collect()
    assert lines[0]["chr_text"] == "N/A" and lines[0]["position"] == "1,234,567"
    assert lines[0]["p_text"] == "1.00e-05" and lines[0]["importance_text"] == "0.9000"


def test_priority_falls_back_to_top_by_importance(spark):
    rows = [(f"cg{k:03d}", "1", k, "R", 1.0, 0.5, float(k)) for k in range(150)]
    tiers = reports.biomarker_tiers(spark.createDataFrame(rows, FEATURES))
    top = reports.priority_biomarkers(tiers, fallback=100).orderBy("rank").collect()
    assert len(top) == 100 and top[0]["ilmn_id"] == "cg149" and top[-1]["rank"] == 100


def test_chromosome_share_counts_every_row_in_the_denominator(spark):
    rows = [("a", "1", 1, "F", 1.0, .1, .1), ("b", "1", 2, "F", 1.0, .1, .1), ("c", "X", 3, "F", 1.0, .1, .1),
            ("d", None, 4, "F", 1.0, .1, .1)]
    out = {r["chr_num"]: (r["n"], r["percent"]) for r in
           reports.chromosome_share(spark.createDataFrame(rows, FEATURES)).collect()}
    assert out == {1: (2, 50.0)}
