"""Genetic codes, nucleotide ambiguity codes and the codon tables built from them."""

from __future__ import annotations

from itertools import product

# Codon order used by every table here: first letter T, C, A, G, then the second, then the third.
TCAG = "TCAG"

# NCBI translation tables as published: amino acids for the 64 codons in TCAG order.
GENETIC_CODES = {
    1: "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG",   # standard code
    11: "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG",  # bacterial, archaeal, plastid
}

# IUPAC nucleotide codes and the bases each stands for.
IUPAC_BASES = {
    "A": "A", "C": "C", "G": "G", "T": "T",
    "R": "AG", "Y": "CT", "S": "CG", "W": "AT", "K": "GT", "M": "AC",
    "B": "CGT", "D": "AGT", "H": "ACT", "V": "ACG", "N": "ACGT",
}

# Ambiguous residues: a codon whose expansions all fall in one of these sets translates to its code.
AMBIGUOUS_RESIDUES = [("B", set("DN")), ("Z", set("EQ")), ("J", set("IL"))]


def codons_in_order() -> list[str]:
    return ["".join(c) for c in product(TCAG, repeat=3)]


def standard_codons(table: int = 1) -> dict[str, str]:
    """The 64 unambiguous codons of a table and their amino acid (``*`` for stop)."""
    if table not in GENETIC_CODES:
        raise ValueError(f"genetic code table {table} is not available; known: {sorted(GENETIC_CODES)}")
    return dict(zip(codons_in_order(), GENETIC_CODES[table]))


def translation_table(table: int = 1) -> dict[str, str]:
    """Every triplet over the IUPAC nucleotide codes mapped to a residue.

    A triplet whose expansions agree gives that residue; otherwise B, Z or J when all
    expansions lie in {D, N}, {E, Q} or {I, L}, else X.
    """
    code = standard_codons(table)
    out = {}
    for triplet in product(IUPAC_BASES, repeat=3):
        residues = {code["".join(bases)] for bases in product(*(IUPAC_BASES[b] for b in triplet))}
        if len(residues) == 1:
            residue = residues.pop()
        else:
            residue = next((name for name, members in AMBIGUOUS_RESIDUES if residues <= members), "X")
        out["".join(triplet)] = residue
    return out


def back_translation_table(table: int = 1) -> dict[str, str]:
    """Each residue (and ``*``) to the first codon in TCAG order that codes for it."""
    out: dict[str, str] = {}
    for codon, residue in standard_codons(table).items():
        out.setdefault(residue, codon)
    return out
