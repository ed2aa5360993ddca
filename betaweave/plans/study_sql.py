"""DuckDB SQL stating what the study queries return, over the tables as views of their own names.

These are reference definitions used to test the Spark jobs; they are written for clarity,
not speed. Queries whose result needs a tail probability have none (SQL has no incomplete beta).
"""

# The cleaned sample sheet: one row per sample title, label by the state rule.
SAMPLES_CTE = r"""
samples AS (
  SELECT DISTINCT sample_title,
         regexp_replace(patient_id, '^[\s"]+|[\s"]+$', '', 'g') AS patient_id,
         regexp_replace(disease_state, '^\s+|\s+$', '', 'g') AS disease_state,
         CASE lower(replace(regexp_replace(disease_state, '^\s+|\s+$', '', 'g'), '’', ''''))
              WHEN 'control' THEN 0 WHEN 'parkinson''s disease' THEN 1 END AS label
  FROM sample_sheet)"""

# The latest call per slot and probe, with its beta as delivered.
CURRENT_CTE = r"""
current AS (
  SELECT sentrix, ilmn_id, sample_title, scanned_at, beta AS raw_beta, detection_p
  FROM (SELECT *, row_number() OVER (PARTITION BY sentrix, ilmn_id ORDER BY scanned_at DESC) AS rn
        FROM array_calls) t
  WHERE rn = 1)"""

VALID_BETA = "CASE WHEN isnan(raw_beta) OR raw_beta < 0 OR raw_beta > 1 THEN NULL ELSE raw_beta END"

CELLS_CTE = SAMPLES_CTE + "," + CURRENT_CTE + f""",
autosomal AS (
  SELECT DISTINCT ilmn_id FROM probe_manifest
  WHERE chr IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')),
cells AS (
  SELECT c.sample_title, c.ilmn_id, any_value(s.label) AS label, avg({VALID_BETA}) AS beta
  FROM current c JOIN samples s ON s.sample_title = c.sample_title AND s.label IS NOT NULL
  WHERE c.ilmn_id IN (SELECT ilmn_id FROM autosomal)
  GROUP BY c.sample_title, c.ilmn_id)"""

LOAD_SAMPLE_SHEET_SQL = "WITH" + SAMPLES_CTE + "\nSELECT sample_title, patient_id, disease_state, label FROM samples"

CLASS_COUNTS_SQL = "WITH" + SAMPLES_CTE + """
SELECT label, count(DISTINCT sample_title)::BIGINT AS n_samples FROM samples GROUP BY label"""

COMPACT_ARRAY_CALLS_SQL = "WITH" + CURRENT_CTE + f"""
SELECT sentrix, ilmn_id, sample_title, scanned_at, {VALID_BETA} AS beta, detection_p FROM current"""

CALL_QUALITY_SUMMARY_SQL = r"""
WITH versions AS (
  SELECT sentrix, ilmn_id, scanned_at, count(*) AS copies, any_value(sample_title) AS sample_title,
         any_value(beta) AS beta
  FROM array_calls GROUP BY sentrix, ilmn_id, scanned_at),
flagged AS (
  SELECT *, scanned_at = max(scanned_at) OVER (PARTITION BY sentrix, ilmn_id) AS is_current FROM versions)
SELECT sample_title,
       sum(copies)::BIGINT AS n_rows,
       sum(copies - 1)::BIGINT AS n_repeats,
       count(DISTINCT sentrix)::BIGINT AS n_slots,
       count(DISTINCT (sentrix, ilmn_id))::BIGINT AS n_calls,
       count(*) FILTER (WHERE NOT is_current)::BIGINT AS n_superseded,
       count(*) FILTER (WHERE is_current AND beta IS NULL)::BIGINT AS n_failed,
       count(*) FILTER (WHERE is_current AND (isnan(beta) OR beta < 0 OR beta > 1))::BIGINT AS n_invalid
FROM flagged GROUP BY sample_title"""

LABELLED_CELLS_SQL = "WITH" + CELLS_CTE + "\nSELECT sample_title, ilmn_id, label, beta FROM cells"

SITE_VARIANCE_SQL = "WITH" + CELLS_CTE + """
SELECT ilmn_id, count(beta)::BIGINT AS n, avg(beta) AS mean, var_samp(beta) AS var_samp, var_pop(beta) AS var_pop
FROM cells GROUP BY ilmn_id"""

SELECT_BY_VARIANCE_SQL = "WITH" + CELLS_CTE + """
SELECT ilmn_id, var_pop(beta) AS var_pop FROM cells GROUP BY ilmn_id HAVING var_pop(beta) > 0.01"""

IMPUTE_SITE_MEAN_SQL = "WITH" + CELLS_CTE + """
SELECT sample_title, ilmn_id, coalesce(beta, avg(beta) OVER (PARTITION BY ilmn_id)) AS beta,
       beta IS NULL AND avg(beta) OVER (PARTITION BY ilmn_id) IS NOT NULL AS imputed
FROM cells"""

STANDARDIZE_SITES_SQL = "WITH" + CELLS_CTE + """,
imputed AS (SELECT sample_title, ilmn_id, coalesce(beta, avg(beta) OVER (PARTITION BY ilmn_id)) AS beta FROM cells)
SELECT sample_title, ilmn_id,
       (beta - avg(beta) OVER (PARTITION BY ilmn_id))
       / CASE WHEN stddev_pop(beta) OVER (PARTITION BY ilmn_id) = 0 THEN 1
              ELSE stddev_pop(beta) OVER (PARTITION BY ilmn_id) END AS z
FROM imputed"""

CHROMOSOME_COUNTS_SQL = """
SELECT chr, count(*)::BIGINT AS n_sites, (row_number() OVER (ORDER BY chr))::INTEGER AS rank
FROM probe_manifest
WHERE chr IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')
GROUP BY chr"""

AUTOSOMES_SQL_LIST = "('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')"

INGEST_MERGED_MATRIX_SQL = f"""
WITH annot AS (
  SELECT ilmn_id, chr, mapinfo, strand, infinium_design_type, genome_build FROM probe_manifest
  WHERE chr IN {AUTOSOMES_SQL_LIST}),
long AS (SELECT * FROM series_matrix UNPIVOT INCLUDE NULLS (beta FOR sample_title IN (COLUMNS(* EXCLUDE (IID)))))
SELECT a.ilmn_id, a.chr, a.mapinfo, a.strand, a.infinium_design_type, a.genome_build, l.sample_title,
       CASE WHEN isnan(l.beta) THEN NULL ELSE l.beta END AS beta
FROM long l JOIN annot a ON a.ilmn_id = l.IID"""

INGEST_SUMMARY_SQL = f"""
WITH auto AS (SELECT DISTINCT ilmn_id FROM probe_manifest WHERE chr IN {AUTOSOMES_SQL_LIST}),
merged AS (SELECT m.* FROM series_matrix m JOIN probe_manifest p ON p.ilmn_id = m.IID AND p.chr IN {AUTOSOMES_SQL_LIST}),
cells AS (SELECT * FROM merged UNPIVOT INCLUDE NULLS (beta FOR sample_title IN (COLUMNS(* EXCLUDE (IID))))),
figures AS (
  SELECT (SELECT count(*) FROM probe_manifest) AS manifest_rows,
         (SELECT count(*) FROM auto) AS autosomal_ids,
         (SELECT count(*) FROM series_matrix) AS rows_read,
         (SELECT count(*) FROM series_matrix WHERE IID IN (SELECT ilmn_id FROM auto)) AS rows_kept,
         (SELECT count(*) FROM merged) AS merged_rows,
         (SELECT count(*) - 1 FROM information_schema.columns WHERE table_name = 'series_matrix') AS samples,
         (SELECT count(*) FROM cells WHERE beta IS NULL OR isnan(beta)) AS missing_cells)
SELECT manifest_rows::BIGINT AS manifest_rows, autosomal_ids::BIGINT AS autosomal_ids, rows_read::BIGINT AS rows_read,
       rows_kept::BIGINT AS rows_kept, (rows_read - rows_kept)::BIGINT AS rows_removed,
       merged_rows::BIGINT AS merged_rows, samples::BIGINT AS samples, (merged_rows * samples)::BIGINT AS cells,
       missing_cells::BIGINT AS missing_cells
FROM figures"""

MATRIX_HEADER_SQL = """
SELECT (ordinal_position - 1)::INTEGER AS position, column_name, ordinal_position = 1 AS is_id,
       ordinal_position > 1 AND column_name IN (SELECT sample_title FROM sample_sheet) AS in_sheet
FROM information_schema.columns WHERE table_name = 'series_matrix'"""

TRANSPOSE_SAMPLE_MAJOR_SQL = "WITH" + CELLS_CTE + """,
sites AS (SELECT DISTINCT ilmn_id FROM cells),
people AS (SELECT sample_title, any_value(label) AS label FROM cells GROUP BY sample_title),
grid AS (
  SELECT p.sample_title, p.label, s.ilmn_id, c.beta
  FROM people p CROSS JOIN sites s
  LEFT JOIN cells c ON c.sample_title = p.sample_title AND c.ilmn_id = s.ilmn_id)
SELECT sample_title, label, list(beta ORDER BY ilmn_id) AS betas FROM grid GROUP BY sample_title, label"""

# Seeded order of samples within their class: md5 of "<seed>:<sample_title>", then the title.
_RANKED_SAMPLES = """
people AS (SELECT sample_title, any_value(label) AS label FROM cells GROUP BY sample_title),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || sample_title), sample_title) - 1 AS r
  FROM people)"""

STRATIFIED_SPLIT_SQL = "WITH" + CELLS_CTE + "," + _RANKED_SAMPLES + """,
sizes AS (SELECT label, count(*) AS n_c FROM people GROUP BY label),
total AS (SELECT sum(n_c) AS n, ceil(0.2 * sum(n_c))::BIGINT AS test FROM sizes),
base AS (
  SELECT label, (test * n_c) // n AS q, (test * n_c) % n AS rem, test FROM sizes, total),
extra AS (
  SELECT label, q + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= test - sum(q) OVER () THEN 1 ELSE 0 END
         AS quota
  FROM base)
SELECT r.sample_title, r.label, CASE WHEN r.r < e.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN extra e ON e.label = r.label"""

STRATIFIED_FOLDS_SQL = "WITH" + CELLS_CTE + "," + _RANKED_SAMPLES + """
SELECT sample_title, label, (r % 5)::INTEGER AS fold FROM ranked"""

SAMPLE_ROWS_SQL = "WITH" + CELLS_CTE + """,
people AS (SELECT sample_title, any_value(label) AS label FROM cells GROUP BY sample_title)
SELECT sample_title, label FROM people ORDER BY md5('42:' || sample_title), sample_title LIMIT 10"""

PROBE_CALL_RATE_SQL = "WITH" + CURRENT_CTE + f"""
SELECT ilmn_id, count(*)::BIGINT AS n_calls,
       count(*) FILTER (WHERE ({VALID_BETA}) IS NOT NULL AND detection_p < 0.01)::BIGINT AS n_detected,
       count(*) FILTER (WHERE ({VALID_BETA}) IS NOT NULL AND detection_p < 0.01) / count(*) AS call_rate
FROM current GROUP BY ilmn_id"""

# Per-site class moments and the one-way ANOVA F (no p-value), then the preselection ranks.
_F_CTE = """,
moments AS (
  SELECT ilmn_id, var_samp(beta) AS var_samp,
         count(beta) FILTER (WHERE label = 0) AS n0, count(beta) FILTER (WHERE label = 1) AS n1,
         avg(beta) FILTER (WHERE label = 0) AS m0, avg(beta) FILTER (WHERE label = 1) AS m1,
         var_pop(beta) FILTER (WHERE label = 0) AS v0, var_pop(beta) FILTER (WHERE label = 1) AS v1
  FROM cells GROUP BY ilmn_id),
parts AS (
  SELECT *, n0 + n1 AS n, (n0 > 0)::INT + (n1 > 0)::INT AS k,
         (coalesce(m0 * n0, 0) + coalesce(m1 * n1, 0)) / nullif(n0 + n1, 0) AS grand
  FROM moments),
sums AS (
  SELECT *, coalesce(n0 * (m0 - grand) * (m0 - grand), 0) + coalesce(n1 * (m1 - grand) * (m1 - grand), 0) AS ssb,
         coalesce(v0 * n0, 0) + coalesce(v1 * n1, 0) AS ssw
  FROM parts),
scored AS (
  SELECT ilmn_id, var_samp,
         CASE WHEN k < 2 OR n - k < 1 OR (ssb = 0 AND ssw = 0) THEN NULL
              WHEN ssw = 0 THEN 'Infinity'::DOUBLE
              ELSE (ssb / (k - 1)) / (ssw / (n - k)) END AS f_score
  FROM sums),
preselected AS (
  SELECT ilmn_id, row_number() OVER (ORDER BY f_score DESC NULLS LAST, ilmn_id) AS rank
  FROM scored WHERE var_samp > 0.01
  ORDER BY f_score DESC NULLS LAST, ilmn_id LIMIT 5000)"""

CORRELATED_PAIRS_SQL = "WITH" + CELLS_CTE + _F_CTE + """,
pairs AS (
  SELECT pa.ilmn_id AS site_i, pb.ilmn_id AS site_j, corr(a.beta, b.beta) AS r,
         count(*) AS n, var_samp(a.beta) AS va, var_samp(b.beta) AS vb
  FROM preselected pa JOIN preselected pb ON pa.rank < pb.rank
  JOIN cells a ON a.ilmn_id = pa.ilmn_id AND a.beta IS NOT NULL
  JOIN cells b ON b.ilmn_id = pb.ilmn_id AND b.beta IS NOT NULL AND b.sample_title = a.sample_title
  GROUP BY pa.ilmn_id, pb.ilmn_id)
SELECT site_i, site_j, abs(r) AS abs_r FROM pairs WHERE n >= 2 AND va > 0 AND vb > 0 AND abs(r) > 0.95"""
