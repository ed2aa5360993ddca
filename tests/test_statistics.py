"""Site statistics and selection on small cell tables built here, with golden values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from betaweave.functions.distributions import betainc, f_upper_tail, t_two_sided
from betaweave.operators import selection as sel
from betaweave.operators import stats

CELLS_SCHEMA = "sample_title string, ilmn_id string, label int, beta double"
LABELS = [0, 0, 0, 1, 1, 1]
# Six samples, three per class; one row of betas per site (None is a missing beta).
GOLDEN = {
    "s1": [.1, .2, .3, .7, .8, .9],
    "s2": [.9, .8, .7, .3, .2, .2],
    "s3": [.4, .6, .4, .6, .41, .59],
    "s4": [.1, None, .3, .5, .7, .9],
    "s5": [.5, .5, .5, .5, .5, .5],
}


def cells_of(spark, sites: dict, labels=LABELS):
    rows = [(f"p{k}", site, labels[k], v) for site, values in sites.items() for k, v in enumerate(values)]
    return spark.createDataFrame(rows, CELLS_SCHEMA)


def by_id(df):
    return {r["ilmn_id"]: r for r in df.collect()}


def test_golden_variances(spark):
    out = by_id(stats.site_variance(cells_of(spark, GOLDEN)))
    assert out["s1"]["var_samp"] == pytest.approx(0.116)
    assert out["s1"]["var_pop"] == pytest.approx(0.096667, abs=1e-6)
    assert out["s3"]["var_samp"] == pytest.approx(0.01124, abs=1e-6)
    assert out["s4"]["n"] == 5 and out["s4"]["var_pop"] == pytest.approx(0.08)
    assert out["s5"]["var_samp"] == 0


def test_golden_anova_and_t(spark):
    cells = cells_of(spark, GOLDEN)
    f = by_id(stats.anova_f(cells))
    t = by_id(stats.t_test(cells))
    assert f["s1"]["f_score"] == pytest.approx(54) and f["s1"]["p_value"] == pytest.approx(0.001826, abs=1e-6)
    assert f["s2"]["f_score"] == pytest.approx(72.25) and f["s2"]["p_value"] == pytest.approx(0.001051, abs=1e-6)
    assert f["s3"]["p_value"] == pytest.approx(0.503801, abs=1e-6)
    assert t["s1"]["t_stat"] == pytest.approx(-7.348469, abs=1e-6)
    assert t["s2"]["t_stat"] == pytest.approx(8.5)
    assert t["s4"]["t_stat"] == pytest.approx(-3) and t["s4"]["p_value"] == pytest.approx(0.057669, abs=1e-6)
    assert f["s4"]["n0"] == 2 and f["s4"]["n1"] == 3
    for site in ("s1", "s2", "s3", "s4"):
        assert t[site]["t_stat"] ** 2 == pytest.approx(f[site]["f_score"])
        assert t[site]["p_value"] == pytest.approx(f[site]["p_value"])
    assert f["s5"]["f_score"] is None and f["s5"]["p_value"] is None and t["s5"]["t_stat"] is None


def test_anova_edge_cases(spark):
    sites = {
        "only_controls": [.1, .2, .3, None, None, None],
        "zero_within": [.2, .2, .2, .7, .7, .7],
        "all_missing": [None] * 6,
    }
    f = by_id(stats.anova_f(cells_of(spark, sites)))
    assert f["only_controls"]["f_score"] is None
    assert f["zero_within"]["f_score"] == math.inf and f["zero_within"]["p_value"] == 0.0
    assert f["all_missing"]["n0"] == 0 and f["all_missing"]["f_score"] is None


def test_tail_probabilities_against_closed_forms():
    # F(2, d2) has the closed-form tail (1 + 2F/d2)^(-d2/2); t with 1 dof is Cauchy.
    for fval, d2 in [(0.5, 3), (3.0, 10), (25.0, 40)]:
        assert f_upper_tail([fval], [2], [d2])[0] == pytest.approx((1 + 2 * fval / d2) ** (-d2 / 2), rel=1e-10)
    for tval in (0.3, 2.0, 40.0):
        assert t_two_sided([tval], [1])[0] == pytest.approx(1 - 2 * math.atan(tval) / math.pi, rel=1e-9)
    assert betainc([2.0], [3.0], [0.4])[0] == pytest.approx(0.5248, abs=1e-12)


def test_select_by_variance_threshold_zero_keeps_non_constant(spark):
    out = by_id(sel.select_by_variance(stats.site_variance(cells_of(spark, GOLDEN)), 0.0))
    assert set(out) == {"s1", "s2", "s3", "s4"}


def test_k_best_orders_by_f_with_ties_and_nulls(spark):
    sites = dict(GOLDEN)
    sites["a_copy_of_s1"] = list(GOLDEN["s1"])
    sites["inf"] = [.2, .2, .2, .7, .7, .7]
    best = sel.select_k_best(stats.anova_f(cells_of(spark, sites)), k=10).orderBy("rank").collect()
    assert [r["ilmn_id"] for r in best] == ["inf", "s2", "a_copy_of_s1", "s1", "s4", "s3", "s5"]
    assert [r["rank"] for r in best] == list(range(1, 8))
    assert sel.select_k_best(stats.anova_f(cells_of(spark, sites)), k=2).count() == 2


def test_preselect_uses_sample_variance(spark):
    out = by_id(sel.preselect_sites(cells_of(spark, GOLDEN), k=10, threshold=0.01))
    assert "s3" in out  # sample variance 0.01124 passes, population variance 0.009367 would not
    assert "s5" not in out


def _brute_pairs(sites: dict, order: list, threshold: float):
    hits = {}
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            x = np.array([np.nan if v is None else v for v in sites[a]])
            y = np.array([np.nan if v is None else v for v in sites[b]])
            m = ~np.isnan(x) & ~np.isnan(y)
            if m.sum() < 2 or np.std(x[m]) == 0 or np.std(y[m]) == 0:
                continue
            r = abs(np.corrcoef(x[m], y[m])[0, 1])
            if r > threshold:
                hits[(a, b)] = r
    return hits


@pytest.mark.parametrize(("sites", "samples", "run"), [(1, 1000, 64), (2, 9, 1), (3, 4, 2), (50, 5, 3)])
def test_correlated_pairs_equal_brute_force(spark, sites, samples, run):
    rng = np.random.default_rng(7)
    n = 12
    base = {f"x{i}": [float(v) for v in rng.uniform(0.1, 0.9, n)] for i in range(6)}
    # Near copies planted next to the originals, some cells missing.
    base["x6"] = [0.9 * a + 0.1 * b for a, b in zip(base["x0"], base["x1"])]
    base["x7"] = [None if k % 5 == 0 else 1 - v for k, v in enumerate(base["x2"])]
    base["x8"] = [0.5] * n
    labels = [k % 2 for k in range(n)]
    cells = cells_of(spark, base, labels)
    order = [f"x{i}" for i in range(9)]
    ranked = spark.createDataFrame([(s, i + 1) for i, s in enumerate(order)], "ilmn_id string, rank int")
    got = {(r["site_i"], r["site_j"]): r["abs_r"] for r in
           sel.correlated_pairs(cells, ranked, n, threshold=0.5, sites=sites, samples=samples, run=run).collect()}
    want = _brute_pairs(base, order, 0.5)
    assert set(got) == set(want)
    for key, r in want.items():
        assert got[key] == pytest.approx(r, abs=1e-9)


def test_pruning_is_not_greedy(spark):
    # r(a, b) = 0.970, r(b, c) = 0.976, r(a, c) = 0.894: only a survives in that order.
    sites = {"a": [4, 4, -4, -4], "b": [5, 3, -3, -5], "c": [6, 2, -2, -6]}
    cells = cells_of(spark, {k: [float(v) for v in vals] for k, vals in sites.items()}, [0, 1, 0, 1])
    ranked = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "ilmn_id string, rank int")
    pairs = sel.correlated_pairs(cells, ranked, 4, threshold=0.95)
    assert sorted(r["ilmn_id"] for r in sel.prune_correlated(ranked, pairs).collect()) == ["a"]


def test_significance_counts_share_includes_null_p(spark):
    anova = spark.createDataFrame([("a", 0.0005), ("b", 0.005), ("c", 0.04), ("d", None)],
                                  "ilmn_id string, p_value double")
    out = {r["cutoff"]: (r["n_sites"], r["percent"]) for r in sel.significance_counts(anova).collect()}
    assert out == {0.001: (1, 25.0), 0.01: (2, 50.0), 0.05: (3, 75.0)}
