"""False discovery rates, enrichment, genes, replicate agreement and reading frames against plain Python."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime

import pytest

from betaweave.functions.distributions import hypergeometric_tail
from betaweave.operators import annotation, calls, sequences


def test_adjusted_p_values_follow_their_definition(spark):
    rng = random.Random(3)
    values = [rng.random() ** 4 for _ in range(300)] + [0.0, 0.01, 0.01, 0.5, 0.5, 1.0, 1e-30]
    table = spark.createDataFrame([(p,) for p in values] + [(None,)], "p_value double")
    found = {r.p_value: r.q_value for r in annotation.adjusted_p_values(table).collect()}
    raw = {p: len(values) * p / sum(x <= p for x in values) for p in values}
    assert set(found) == set(values)
    for p in values:
        assert found[p] == pytest.approx(min(1.0, *(raw[x] for x in values if x >= p)), rel=1e-12)


def test_hypergeometric_tail_matches_exact_sums():
    def exact(x, n, marked, total):
        hits = range(x, min(n, marked) + 1)
        return sum(math.comb(marked, k) * math.comb(total - marked, n - k) for k in hits if n - k <= total - marked) / math.comb(total, n)

    cases = [(0, 5), (1, 5), (5, 5), (7, 30), (12, 40), (10, 50)]
    found = hypergeometric_tail([x for x, _ in cases], [n for _, n in cases], 12, 50)
    assert found == pytest.approx([exact(x, n, 12, 50) for x, n in cases], rel=1e-12)


MANIFEST = "ilmn_id string, chr string, mapinfo bigint, genome_build string, ucsc_refgene_name string, relation_to_ucsc_cpg_island string"


def test_enrichment_counts_a_site_once_per_value(spark):
    manifest = spark.createDataFrame([
        ("a", "1", 10, "37", "G1;G1;G2", "Island"), ("a", "1", 10, None, "G1", None), ("b", "1", 20, "37", "G1", None),
        ("c", "2", 30, "37", "", None), ("c", "9", 30, "36", "G9", None)], MANIFEST)
    tests = spark.createDataFrame([("a", 0.01), ("b", 0.5), ("c", 0.2), ("d", 0.9), ("e", None)], "ilmn_id string, p_value double")
    found = {(r.dimension, r.value): (r.n_sites, r.n_significant, r.fold, r.p_value) for r in annotation.site_enrichment(tests, manifest).collect()}
    assert found == {
        ("chromosome", "1"): (2, 1, 2.0, pytest.approx(0.5)), ("chromosome", "2"): (1, 0, 0.0, 1.0),
        ("island", "Island"): (1, 1, 4.0, pytest.approx(0.25)), ("gene", "G1"): (2, 1, 2.0, pytest.approx(0.5)),
        ("gene", "G2"): (1, 1, 4.0, pytest.approx(0.25))}


def test_sites_between_genes_take_the_nearest(spark):
    manifest = spark.createDataFrame([
        ("own", "1", 100, "37", "A;B;A", None), ("left", "1", 100, "37", "C", None), ("mid", "1", 150, "37", None, None),
        ("right", "1", 200, "37", "D", None), ("near", "1", 190, "37", "", None), ("stale", "1", 151, "36", "Z", None),
        ("alone", "2", 5, "37", None, None), ("lost", None, None, "37", None, None)], MANIFEST)
    sites = spark.createDataFrame([(x,) for x in ("own", "mid", "near", "alone", "lost", "unknown")], "ilmn_id string")
    found = sorted(tuple(r) for r in annotation.site_genes(sites, manifest).fillna({"gene": "-", "distance": -1}).collect())
    assert found == [
        ("alone", "-", -1), ("lost", "-", -1), ("mid", "A", 50), ("mid", "B", 50), ("mid", "C", 50), ("mid", "D", 50),
        ("near", "D", 10), ("own", "A", 0), ("own", "B", 0), ("unknown", "-", -1)]


def test_replicates_are_compared_with_the_other_slots(spark):
    at = datetime(2020, 1, 1)
    betas = {"s1": [0.1, 0.4, 0.9, None], "s2": [0.2, 0.5, 0.7, 0.3], "s3": [0.3, 0.3, None, 0.2]}
    rows = [(slot, f"cg{i}", "twin", at, beta) for slot, row in betas.items() for i, beta in enumerate(row)]
    rows += [("s9", "cg0", "single", at, 0.5), rows[0]]
    table = spark.createDataFrame(rows, "sentrix string, ilmn_id string, sample_title string, scanned_at timestamp, beta double")
    found = {r.sentrix: r for r in calls.replicate_concordance(table).collect()}
    assert set(found) == {"s1", "s2", "s3"}
    assert found["s1"].n_sites == 3 and found["s1"].mean_shift == pytest.approx((0.1 - 0.25 + 0.4 - 0.4 + 0.9 - 0.7) / 3)
    own, others = [0.1, 0.4, 0.9], [0.25, 0.4, 0.7]
    mean = lambda xs: sum(xs) / len(xs)
    products = lambda xs, ys: sum((x - mean(xs)) * (y - mean(ys)) for x, y in zip(xs, ys))
    assert found["s1"].pearson_r == pytest.approx(products(own, others) / math.sqrt(products(own, own) * products(others, others)))


def _longest_frame(seq: str) -> tuple:
    plus = seq.upper().replace("U", "T")
    minus = plus.translate(str.maketrans("ACGTRY", "TGCAYR"))[::-1]
    found = [(0, 0, 0, None, None)]
    for order, (strand, read) in enumerate((("+", plus), ("-", minus))):
        for start in (m.start() for m in re.finditer("ATG", read)):
            for at in range(start, len(read) - 2, 3):
                if read[at : at + 3] in ("TAA", "TAG", "TGA", "TAR", "TRA"):
                    found.append((at + 3 - start, -order, -start, strand, start))
                    break
    best = max(found, key=lambda x: x[:3])
    return best[3], best[4], best[0]


def test_longest_reading_frames_match_a_plain_search(spark):
    rng = random.Random(5)
    seqs = ["", "ATG", "ATGTAA", "TTACAT", "atguaa", "CCATGAAATRA"] + ["".join(rng.choices("ACGTR", [9, 9, 9, 9, 1], k=rng.randrange(400))) for _ in range(40)]
    catalog = spark.createDataFrame([(str(i), s, False) for i, s in enumerate(seqs)], "seq_id string, seq string, is_protein boolean")
    for row in sequences.longest_orfs(catalog).collect():
        assert (row.strand, row.start, row.length) == _longest_frame(seqs[int(row.seq_id)])
        if row.length:
            assert row.protein[0] == "M" and len(row.protein) == row.length // 3 - 1 and "*" not in row.protein
