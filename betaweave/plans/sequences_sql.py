"""DuckDB SQL stating what the sequence queries return, over the tables as views of their own names."""

from betaweave.functions.genetic_code import back_translation_table
from betaweave.functions.residues import ATOMS, RESIDUE_FORMULAS, STANDARD_RESIDUES

# FASTA records: split each file at lines starting with ">", header line, then the sequence lines.
RECORDS_CTE = r"""
files AS (SELECT path, chr(10) || replace(content, chr(13) || chr(10), chr(10)) AS text FROM fasta_files),
pieces AS (
  SELECT path, unnest(string_split(text, chr(10) || '>')) AS piece,
         generate_subscripts(string_split(text, chr(10) || '>'), 1) AS pos
  FROM files),
split_pieces AS (
  SELECT path, (pos - 2)::INTEGER AS record_no,
         CASE WHEN strpos(piece, chr(10)) > 0 THEN substr(piece, 1, strpos(piece, chr(10)) - 1) ELSE piece END AS header,
         CASE WHEN strpos(piece, chr(10)) > 0 THEN substr(piece, strpos(piece, chr(10)) + 1) ELSE '' END AS body
  FROM pieces WHERE pos > 1),
records AS (
  SELECT path, record_no, regexp_extract(regexp_replace(header, '\s+$', ''), '^\s*(\S*)', 1) AS seq_id,
         regexp_replace(header, '\s+$', '') AS description, regexp_replace(body, '\s', '', 'g') AS seq,
         ends_with(path, '.faa') AS is_protein
  FROM split_pieces),
catalog AS (
  SELECT seq_id, description, seq, is_protein FROM (
    SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY path, record_no) AS rn FROM records) t
  WHERE rn = 1)"""

FASTA_INGEST_SQL = "WITH" + RECORDS_CTE + "\nSELECT path, record_no, seq_id, description, seq, is_protein FROM records"

SEQUENCE_SUMMARY_SQL = "WITH" + RECORDS_CTE + """
SELECT seq_id, description, is_protein, length(seq)::INTEGER AS length, left(seq, 100) AS head FROM catalog"""

WRITE_FASTA_SQL = "WITH" + RECORDS_CTE + r"""
SELECT seq_id,
       CASE WHEN regexp_extract(description, '^\s*(\S*)', 1) = seq_id THEN '>' || description
            ELSE '>' || seq_id || ' ' || description END
       || chr(10) || regexp_replace(seq, '(.{1,60})', '\1' || chr(10), 'g') AS text
FROM catalog"""

STRAND_VIEWS_SQL = "WITH" + RECORDS_CTE + """
SELECT seq_id, replace(upper(seq), 'T', 'U') AS rna, replace(upper(seq), 'U', 'T') AS dna, reverse(seq) AS reverse,
       translate(seq, 'ATCGRYKMBVDHUatcgrykmbvdhu', 'TAGCYRMKVBHDAtagcyrmkvbhda') AS complement,
       reverse(translate(seq, 'ATCGRYKMBVDHUatcgrykmbvdhu', 'TAGCYRMKVBHDAtagcyrmkvbhda')) AS reverse_complement
FROM catalog WHERE NOT is_protein"""

BASE_COUNTS_SQL = "WITH" + RECORDS_CTE + """,
strands AS (
  SELECT seq_id, 'forward' AS strand, upper(seq) AS s FROM catalog WHERE NOT is_protein
  UNION ALL
  SELECT seq_id, 'reverse', reverse(translate(upper(seq), 'ATCGRYKMBVDHU', 'TAGCYRMKVBHDA')) FROM catalog WHERE NOT is_protein),
letters AS (SELECT seq_id, strand, length(s) AS len, unnest(string_split(s, '')) AS symbol FROM strands WHERE length(s) > 0)
SELECT seq_id, strand, symbol, count(*)::BIGINT AS n, count(*) / any_value(len) AS share
FROM letters GROUP BY seq_id, strand, symbol"""

DIMER_COUNTS_SQL = "WITH" + RECORDS_CTE + """,
words AS (
  SELECT seq_id, substr(upper(seq), i + 1, 2) AS dimer
  FROM (SELECT seq_id, seq, unnest(range(length(seq) - 1)) AS i FROM catalog WHERE NOT is_protein AND length(seq) >= 2) t)
SELECT seq_id, dimer, count(*)::BIGINT AS n FROM words GROUP BY seq_id, dimer"""

CODON_USAGE_SQL = "WITH" + RECORDS_CTE + """,
strands AS (
  SELECT seq_id, '+' AS strand, upper(seq) AS s FROM catalog WHERE NOT is_protein
  UNION ALL
  SELECT seq_id, '-', reverse(translate(upper(seq), 'ATCGRYKMBVDHU', 'TAGCYRMKVBHDA')) FROM catalog WHERE NOT is_protein),
framed AS (
  SELECT seq_id, strand, f AS frame, s FROM strands, (SELECT unnest([1, 2, 3]) AS f) fr),
codons AS (
  SELECT seq_id, strand, frame, substr(s, frame + 3 * k, 3) AS codon
  FROM (SELECT *, unnest(range((length(s) - frame + 1) // 3)) AS k FROM framed WHERE length(s) - frame + 1 >= 3) t)
SELECT seq_id, strand, frame::INTEGER AS frame, codon, count(*)::BIGINT AS n FROM codons GROUP BY ALL"""

NUCLEOTIDE_DENSITY_SQL = "WITH" + RECORDS_CTE + """,
wins AS (
  SELECT seq_id, upper(seq) AS s, unnest(range(0, length(seq) - 200, 200)) AS start
  FROM catalog WHERE NOT is_protein AND length(seq) > 200)
SELECT seq_id, (start + 100)::INTEGER AS position,
       (200 - length(replace(substr(s, start + 1, 200), 'A', ''))) / 200.0 AS a,
       (200 - length(replace(substr(s, start + 1, 200), 'T', ''))) / 200.0 AS t,
       (200 - length(replace(substr(s, start + 1, 200), 'G', ''))) / 200.0 AS g,
       (200 - length(replace(substr(s, start + 1, 200), 'C', ''))) / 200.0 AS c
FROM wins"""

ENCODE_SEQUENCES_SQL = "WITH" + RECORDS_CTE + """,
coded AS (
  SELECT seq_id, is_protein,
         CASE WHEN length(seq) = 0 THEN []::INTEGER[]
              WHEN is_protein THEN list_transform(string_split(upper(seq), ''), lambda c: instr('ARNDCQEGHILKMFPSTWYV', c)::INTEGER)
              ELSE list_transform(string_split(replace(upper(seq), 'U', 'T'), ''), lambda c: instr('ACGT', c)::INTEGER) END AS codes
  FROM catalog)
SELECT seq_id, codes,
       array_to_string(list_transform(codes, lambda c: CASE WHEN c = 0 THEN (CASE WHEN is_protein THEN 'X' ELSE 'N' END)
                                                     WHEN is_protein THEN substr('ARNDCQEGHILKMFPSTWYV', c, 1)
                                                     ELSE substr('ACGT', c, 1) END), '') AS decoded
FROM coded"""

_COUNT_COLUMNS = ",\n         ".join(
    f"length(seq) - length(replace(seq, '{r}', '')) AS n_{r}" for r in STANDARD_RESIDUES)


def _atom_total(i: int, atom: str) -> str:
    total = " + ".join(f"{RESIDUE_FORMULAS[r][i]} * n_{r}" for r in STANDARD_RESIDUES)
    bonds = {"h": " - 2 * (n - 1)", "o": " - (n - 1)"}.get(atom, "")
    return f"({total}{bonds})::BIGINT AS {atom}"


ATOMIC_COMPOSITION_SQL = "WITH" + RECORDS_CTE + f""",
counts AS (
  SELECT seq_id, length(seq) AS n,
         {_COUNT_COLUMNS}
  FROM catalog WHERE is_protein)
SELECT seq_id, {", ".join(_atom_total(i, a) for i, a in enumerate(ATOMS))} FROM counts"""

_BACK_CODONS = "{" + ", ".join(f"'{r}': '{c}'" for r, c in back_translation_table(1).items()) + "}"

BACK_TRANSLATE_SQL = "WITH" + RECORDS_CTE + f"""
SELECT seq_id,
       array_to_string(list_transform(CASE WHEN length(seq) = 0 THEN []::VARCHAR[] ELSE string_split(upper(seq), '') END,
                                      lambda r: coalesce(MAP {_BACK_CODONS}[r], 'NNN')), '') AS dna
FROM catalog WHERE is_protein"""

SEQUENCE_LOOKUP_SQL = "WITH" + RECORDS_CTE + r""",
req AS (
  SELECT request_id, accession, term, gene, organism,
         CASE WHEN accession IS NOT NULL THEN 'accession' WHEN term IS NOT NULL THEN 'term' ELSE 'gene' END AS kind
  FROM lookup_requests),
hits AS (
  SELECT r.request_id, c.seq_id FROM req r JOIN catalog c ON
    (r.kind = 'accession' AND (lower(c.seq_id) = lower(r.accession)
        OR (strpos(r.accession, '.') = 0 AND lower(regexp_replace(c.seq_id, '\.[^.]*$', '')) = lower(r.accession))))
    OR (r.kind = 'term' AND strpos(lower(c.description), lower(r.term)) > 0)
    OR (r.kind = 'gene' AND NOT c.is_protein AND strpos(lower(c.description), '(' || lower(r.gene) || ')') > 0
        AND strpos(lower(c.description), 'mrna') > 0
        AND (r.organism IS NULL OR strpos(lower(c.description), lower(r.organism)) > 0)))
SELECT r.request_id, r.kind, min(h.seq_id) AS seq_id, count(DISTINCT h.seq_id)::BIGINT AS n_matches
FROM req r LEFT JOIN hits h ON h.request_id = r.request_id GROUP BY r.request_id, r.kind"""
