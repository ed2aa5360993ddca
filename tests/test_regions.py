"""CpG islands and methylated regions against plain searches."""

from __future__ import annotations

import random

import pytest

from betaweave.operators import annotation, islands


def _islands(seq: str, window: int) -> list[tuple]:
    seq, covered = seq.upper(), set()
    for at in range(len(seq) - window + 1):
        part = seq[at : at + window]
        c, g = part.count("C"), part.count("G")
        if 2 * (c + g) > window and 10 * part.count("CG") * window > 6 * c * g:
            covered.update(range(at, at + window))
    found = []
    for start in sorted(x for x in covered if x - 1 not in covered):
        end = next(x for x in range(start, len(seq) + 1) if x not in covered)
        part = seq[start:end]
        c, g = part.count("C"), part.count("G")
        found.append((start, end, pytest.approx((c + g) / len(part)), pytest.approx(part.count("CG") * len(part) / (c * g))))
    return found


@pytest.mark.parametrize("piece", [7, 20, 45, 1_000_000])
def test_islands_match_a_plain_search(spark, piece):
    rng = random.Random(8)
    seqs = ["", "CG" * 10, "cg" * 9 + "C", "A" * 50, "CG" * 10 + "GC" * 10 + "CG" * 10]
    for _ in range(40):
        parts = [rng.choices("ACGTNé", rng.choice([(9, 3, 3, 9, 1, 1), (2, 9, 9, 2, 0, 0)]), k=rng.randrange(60)) for _ in range(5)]
        seqs.append("".join(x for part in parts for x in part))
    catalog = spark.createDataFrame([(str(i), s, False) for i, s in enumerate(seqs)] + [("protein", "CG" * 30, True), ("none", None, False)],
                                    "seq_id string, seq string, is_protein boolean")
    found = {}
    for row in islands.cpg_islands(catalog, window=20, piece=piece).collect():
        found.setdefault(row.seq_id, []).append(tuple(row)[1:])
    expected = {str(i): _islands(s, 20) for i, s in enumerate(seqs)}
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in expected.items() if v}
    assert len(found) > 20


def test_regions_are_runs_of_sites_that_shift_alike(spark):
    # Site, position, difference and p-value along chromosome 1.
    rows = [("a", 10, 0.1, 0.01), ("b", 20, 0.3, 0.02), ("c", 20, 0.2, 0.03), ("d", 30, -0.2, 0.01), ("e", 40, -0.2, 0.01),
            ("f", 41, -0.2, 0.05), ("g", 42, -0.2, 0.01), ("h", 143, -0.4, 0.001), ("i", 243, -0.2, 0.002), ("j", 250, 0.5, None), ("k", 260, -0.3, 0.04)]
    sites = spark.createDataFrame([(s, d, p) for s, _, d, p in rows] + [("x", 0.1, 0.01), ("lost", 0.1, 0.01)], "ilmn_id string, delta double, p_value double")
    manifest = [(s, "1", at, "37") for s, at, _, _ in rows]
    manifest += [("x", "2", 5, None), ("a", "1", 500, "37"), ("b", "1", 1, "36"), ("lost", None, 15, "37"), ("x", "3", 5, "37")]
    manifest = spark.createDataFrame(manifest, "ilmn_id string, chr string, mapinfo bigint, genome_build string")
    found = sorted(tuple(r) for r in annotation.methylated_regions(sites, manifest, max_gap=100).collect())
    assert found == [("a", "1", 10, 20, 3, pytest.approx(0.2), 0.01), ("d", "1", 30, 40, 2, pytest.approx(-0.2), 0.01),
                     ("h", "1", 143, 260, 3, pytest.approx(-0.3), 0.001)]
