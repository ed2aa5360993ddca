"""Sequence jobs on FASTA files and catalogs built here (all records are made up for the tests)."""

from __future__ import annotations

import random

import pytest
from betaweave.operators import lookup
from betaweave.operators import sequences as seq
from betaweave.sources.fasta import parse_fasta, sequence_catalog

FILES = "path string, modified_at timestamp, content string"
CATALOG = "seq_id string, description string, seq string, is_protein boolean"


def files_of(spark, items):
    import datetime as dt

    return spark.createDataFrame([(p, dt.datetime(2024, 1, 1), c) for p, c in items], FILES)


def test_fasta_parsing_of_untidy_files(spark):
    files = files_of(spark, [
        ("a.fna", "junk before\r\n>QX1.1 first  record\r\nACGT\r\nacgt\r\n\r\n>QX2.1\nNNNN\n>QX1.1 first  record\nACGTacgt"),
        ("b.faa", ">QX3.2 prot déjà vu   \nMKT*\n>QX4.1 empty\n"),
        ("c.fna", "no header at all\nACGT\n"),
    ])
    rows = {(r["path"], r["record_no"]): r for r in parse_fasta(files).collect()}
    assert set(rows) == {("a.fna", 0), ("a.fna", 1), ("a.fna", 2), ("b.faa", 0), ("b.faa", 1)}
    first = rows[("a.fna", 0)]
    assert (first["seq_id"], first["description"], first["seq"]) == ("QX1.1", "QX1.1 first  record", "ACGTacgt")
    assert rows[("a.fna", 1)]["seq"] == "NNNN" and rows[("a.fna", 2)]["seq"] == "ACGTacgt"
    assert rows[("b.faa", 0)]["description"] == "QX3.2 prot déjà vu" and rows[("b.faa", 0)]["is_protein"]
    assert rows[("b.faa", 1)]["seq"] == ""
    cat = {r["seq_id"]: r for r in sequence_catalog(parse_fasta(files)).collect()}
    assert len(cat) == 4 and cat["QX1.1"]["record_no"] == 0


def test_write_fasta_round_trips(spark):
    rng = random.Random(3)
    rows = [("QX9.1", "QX9.1 long one", "".join(rng.choice("ACGTacgtN") for _ in range(185)), False),
            ("QX8.1", "other words here", "ACGT" * 15, False),
            ("QX7.1", "QX7.1", "", True)]
    catalog = spark.createDataFrame(rows, CATALOG)
    text = {r["seq_id"]: r["text"] for r in seq.fasta_text(catalog).collect()}
    assert text["QX8.1"] == ">QX8.1 other words here\n" + "ACGT" * 15 + "\n"
    assert text["QX7.1"] == ">QX7.1\n"
    assert all(len(line) <= 60 for line in text["QX9.1"].split("\n")[1:])
    back = parse_fasta(files_of(spark, [(f"{k}.fna", v) for k, v in text.items()]))
    got = {r["seq_id"]: (r["description"], r["seq"]) for r in back.collect()}
    assert got["QX9.1"] == (rows[0][1], rows[0][2]) and got["QX7.1"] == ("QX7.1", "")
    assert got["QX8.1"] == ("QX8.1 other words here", "ACGT" * 15)


def test_reverse_complement_twice_is_identity(spark):
    rng = random.Random(5)
    rows = [(f"n{k}", "d", "".join(rng.choice("ACGTRYKMBVDHSWNacgtn") for _ in range(rng.randint(0, 50))), False)
            for k in range(20)]
    views = seq.strand_views(spark.createDataFrame(rows, CATALOG))
    back = views.select("seq_id", seq.reverse_complement("reverse_complement").alias("twice"))
    original = {r[0]: r[2] for r in rows}
    assert all(r["twice"] == original[r["seq_id"]] for r in back.collect())


def test_counts_add_up(spark):
    rows = [("n1", "d", "ACGTTGCAN", False), ("n2", "d", "A", False), ("n3", "d", "", False)]
    cat = spark.createDataFrame(rows, CATALOG)
    dimers = {}
    for r in seq.dimer_counts(cat).collect():
        dimers[r["seq_id"]] = dimers.get(r["seq_id"], 0) + r["n"]
    assert dimers == {"n1": 8}
    codons = {}
    for r in seq.codon_usage(cat).collect():
        codons[(r["seq_id"], r["strand"], r["frame"])] = codons.get((r["seq_id"], r["strand"], r["frame"]), 0) + r["n"]
    assert codons[("n1", "+", 1)] == 3 and codons[("n1", "-", 3)] == 2 and ("n2", "+", 1) not in codons
    shares = {}
    for r in seq.base_counts(cat).collect():
        shares[(r["seq_id"], r["strand"])] = shares.get((r["seq_id"], r["strand"]), 0) + r["share"]
    assert all(v == pytest.approx(1.0) for v in shares.values()) and ("n3", "forward") not in shares


def test_density_window_rule(spark):
    rows = [(f"n{n}", "d", "A" * n, False) for n in (200, 400, 401)]
    out = seq.nucleotide_density(spark.createDataFrame(rows, CATALOG), 200).collect()
    per = {}
    for r in out:
        per[r["seq_id"]] = per.get(r["seq_id"], 0) + 1
    assert per == {"n400": 1, "n401": 2}


def test_translation_back_translation_and_codes(spark):
    rows = [("p", "d", "MA*", True), ("n", "d", "ATGGCCATTGTAATGGGCCGCTGAAAGGGTGCCCGATAG", False),
            ("u", "d", "AUGGCC", False), ("x", "d", "MKTXB", True)]
    cat = spark.createDataFrame(rows, CATALOG)
    assert {r[0]: r[1] for r in seq.back_translate(cat).collect()} == {"p": "ATGGCTTAA", "x": "ATGAAAACTNNNNNN"}
    assert {r[0]: r[1] for r in seq.translate_sequences(cat).collect()} == {"n": "MAIVMGR*KGAR*", "u": "MA"}
    codes = {r[0]: (r[1], r[2]) for r in seq.encode_sequences(cat).collect()}
    assert codes["x"] == ([13, 12, 17, 0, 0], "MKTXX") and codes["u"][0] == [1, 4, 3, 3, 2, 2]
    # Translating a back-translation gives the protein back.
    dna = seq.back_translate(cat).filter("seq_id = 'p'").select("seq_id", "dna")
    again = seq.translate_sequences(dna.selectExpr("seq_id", "'d' AS description", "dna AS seq", "false AS is_protein"))
    assert again.first()["protein"] == "MA*"


def _brute_dots(a, b, window, thr):
    out = set()
    for i in range(len(a) - window + 1):
        for j in range(len(b) - window + 1):
            m = sum(a[i + k] == b[j + k] for k in range(window))
            if m >= thr:
                out.add((i, j, m))
    return out


def test_lookup_kinds(spark):
    rows = [("QX1.2", "QX1.2 Homo exemplar fooA (FOOA), mRNA", "ACGT", False),
            ("QX2.1", "QX2.1 Mus fictus fooA (FOOA), mRNA", "ACGT", False),
            ("QX3.1", "QX3.1 fooa protein [Homo exemplar]", "MK", True),
            ("QX4.1", "QX4.1 Homo exemplar (FOOA) complete cds", "ACGT", False)]
    cat = spark.createDataFrame(rows, CATALOG)
    req = spark.createDataFrame([
        (1, "qx1", None, None, None), (2, "QX1.1", None, None, None), (3, None, "EXEMPLAR", None, None),
        (4, None, None, "fooa", "homo exemplar"), (5, None, None, "FOOA", None), (6, None, "zz", None, None),
        (7, "QX2.1", None, None, None), (8, None, "a", None, None)],
        "request_id bigint, accession string, term string, gene string, organism string")
    out = {r["request_id"]: (r["kind"], r["seq_id"], r["n_matches"]) for r in lookup.sequence_lookup(req, cat).collect()}
    assert out[1] == ("accession", "QX1.2", 1)
    assert out[2] == ("accession", None, 0)
    assert out[3] == ("term", "QX1.2", 3)
    assert out[4] == ("gene", "QX1.2", 1)
    assert out[5] == ("gene", "QX1.2", 2)
    assert out[6] == ("term", None, 0)
    assert out[7] == ("accession", "QX2.1", 1)
    assert out[8] == ("term", "QX1.2", 4)


def test_lookup_terms_equal_a_plain_search(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("aabcé (") for _ in range(rng.randint(0, 12))) for _ in range(80)]
    cat = spark.createDataFrame([(f"s{i:02d}", text.upper() if i % 2 else text, "", False) for i, text in enumerate(texts)], CATALOG)
    terms = ["", "a", "aa", "aab", "aabc", "É", "zzz", "bcéa", "a (a", "(((((", *(text[1:7] for text in texts[:20])] + ["aabc"] * 30
    req = spark.createDataFrame([(i, None, term, None, None) for i, term in enumerate(terms)],
                                "request_id bigint, accession string, term string, gene string, organism string")
    found = {r["request_id"]: (r["seq_id"], r["n_matches"]) for r in lookup.sequence_lookup(req, cat).collect()}
    for i, term in enumerate(terms):
        hits = [f"s{k:02d}" for k, text in enumerate(texts) if term.lower() in text]
        assert found[i] == (min(hits, default=None), len(hits))


def _gotoh_brute(a, b, match, mismatch, open_, extend, local):
    """Cell-by-cell affine-gap recurrences, the textbook form the vectorised kernel must equal."""
    neg = -1e18
    n, m = len(a), len(b)
    h = [[neg] * (m + 1) for _ in range(n + 1)]
    e = [[neg] * (m + 1) for _ in range(n + 1)]
    f = [[neg] * (m + 1) for _ in range(n + 1)]
    h[0][0] = 0
    for j in range(1, m + 1):
        e[0][j] = open_ + (j - 1) * extend
        h[0][j] = 0 if local else e[0][j]
    for i in range(1, n + 1):
        f[i][0] = open_ + (i - 1) * extend
        h[i][0] = 0 if local else f[i][0]
        for j in range(1, m + 1):
            e[i][j] = max(h[i][j - 1] + open_, e[i][j - 1] + extend)
            f[i][j] = max(h[i - 1][j] + open_, f[i - 1][j] + extend)
            h[i][j] = max(h[i - 1][j - 1] + (match if a[i - 1] == b[j - 1] else mismatch), e[i][j], f[i][j])
            if local:
                h[i][j] = max(h[i][j], 0)
    return max(max(r) for r in h) if local else h[n][m]
