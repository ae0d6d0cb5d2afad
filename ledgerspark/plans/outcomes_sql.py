"""SQL statements of the outcome, headed-table, ordering, preview and party
statistics jobs, run in DuckDB to check them.

They state from the input tables which routed files fail and why, the
per-file outcome and its summary, the records of headed workbooks, the order
of each delivery's fused ledger, the first load errors per delivery, and the
per-file counts of the party-ledger reports.
"""

from __future__ import annotations

from ledgerspark.plans.delivery_sql import LEDGER_FUSION_SQL, LOAD_ROW_ERRORS_SQL
from ledgerspark.plans.reports_sql import PARTY_DIRECTORY_LATEST_SQL, PARTY_GRID, PARTY_LEDGER_EXTRACT_SQL, trim
from ledgerspark.plans.routing import DIRECTORY_PAIRING_SQL, DROP_FOLDER_ROUTING_SQL

# The five report folders a delivery is expected to hold, as typed from the
# upper-cased parent folder of each file.
EXPECTED = "('GRAND_LIVRE_COMPTES', 'GRAND_LIVRE_TIERS', 'CODE_JOURNAL', 'PLAN_COMPTES', 'PLAN_TIERS')"

FILE_ERROR_REPORTS_SQL = f"""
WITH routed AS (
  SELECT file_id, tenant_id, folder, file_type FROM ({DROP_FOLDER_ROUTING_SQL}) WHERE folder <> 'plan_tiers'
  UNION ALL
  SELECT file_id, tenant_id, NULL, upper(split_part(path, '/', -2)) FROM workbook_files
  WHERE batch_id IS NOT NULL AND upper(split_part(path, '/', -2)) IN {EXPECTED}
),
readable AS (SELECT DISTINCT file_id FROM workbook_cells),
journal_hdr AS (SELECT DISTINCT file_id FROM workbook_cells WHERE row_no < 15 AND cells[1] = 'Code'),
chart_hdr AS (
  SELECT DISTINCT file_id FROM workbook_cells
  WHERE row_no < 15 AND cells[1] = 'Type' AND contains(lower(coalesce(cells[2], '')), 'compte')
)
SELECT file_id, tenant_id, file_type, 'ERREUR' AS statut, CASE
  WHEN file_id NOT IN (SELECT file_id FROM readable) THEN 'illisible'
  ELSE 'en-tête introuvable' END AS raison
FROM routed
WHERE file_id NOT IN (SELECT file_id FROM readable)
   OR (folder = 'code_journal' AND file_id NOT IN (SELECT file_id FROM journal_hdr))
   OR (folder = 'plan_comptable' AND file_id NOT IN (SELECT file_id FROM chart_hdr))"""

FILE_OUTCOMES_SQL = f"""
WITH routed AS (SELECT * FROM ({DROP_FOLDER_ROUTING_SQL}) WHERE folder <> 'plan_tiers'),
files AS (SELECT file_id, split_part(path, '/', -1) AS filename FROM workbook_files),
errs AS ({FILE_ERROR_REPORTS_SQL}),
pairing AS ({DIRECTORY_PAIRING_SQL})
SELECT r.file_id, f.filename, r.folder, r.file_type,
  CASE WHEN r.folder = 'gl_tiers' AND p.status = 'SKIPPED' THEN NULL ELSE r.mode END AS mode,
  CASE WHEN r.folder = 'gl_tiers' THEN df.filename END AS reference_file,
  CASE WHEN r.folder = 'gl_tiers' AND p.status = 'SKIPPED' THEN 'SKIPPED'
       WHEN e.file_id IS NOT NULL THEN 'ERROR' ELSE 'SUCCESS' END AS status,
  CASE WHEN r.folder = 'gl_tiers' AND p.status = 'SKIPPED' THEN NULL ELSE e.raison END AS error
FROM routed r JOIN files f USING (file_id)
LEFT JOIN errs e USING (file_id)
LEFT JOIN pairing p USING (file_id)
LEFT JOIN files df ON df.file_id = p.directory_file_id"""

RUN_OUTCOME_SUMMARY_SQL = f"""
WITH o AS ({FILE_OUTCOMES_SQL})
SELECT folder, count(*) AS fichiers, count(*) FILTER (WHERE status = 'SUCCESS') AS succes,
  count(*) FILTER (WHERE status = 'ERROR') AS erreurs, count(*) FILTER (WHERE status = 'SKIPPED') AS ignores,
  round(100.0 * count(*) FILTER (WHERE status = 'SUCCESS') / count(*), 1)::DOUBLE AS taux_succes
FROM o GROUP BY GROUPING SETS ((folder), ())"""

HEADED_TABLE_ROWS_SQL = f"""
WITH hf AS (
  SELECT file_id FROM workbook_files
  WHERE (batch_id IS NULL AND split_part(path, '/', -2) = 'plan_tiers')
     OR (batch_id IS NOT NULL AND upper(split_part(path, '/', -2)) IN {EXPECTED})
),
g AS (
  SELECT c.file_id, c.row_no, list_transform(c.cells, lambda x: {trim('x')}) AS cells
  FROM workbook_cells c JOIN hf USING (file_id)
),
hdr AS (
  SELECT file_id, unnest(cells) AS colonne, generate_subscripts(cells, 1) AS pos FROM g WHERE row_no = 0
),
named AS (
  SELECT file_id, colonne, min(pos) AS pos FROM hdr WHERE colonne <> '' GROUP BY file_id, colonne
)
SELECT d.file_id, d.row_no, n.colonne, coalesce(d.cells[n.pos], '') AS valeur
FROM g d JOIN named n USING (file_id)
WHERE d.row_no > 0 AND list_bool_or(list_transform(d.cells, lambda x: x <> ''))"""

FUSED_LEDGER_ORDER_SQL = f"""
WITH f AS ({LEDGER_FUSION_SQL}),
o AS (SELECT batch_id, row_no, min(row_no) OVER (PARTITION BY batch_id, numero_compte) AS first_row FROM f)
SELECT batch_id, row_no, row_number() OVER (PARTITION BY batch_id ORDER BY first_row, row_no) AS position FROM o"""

AUDIT_PREVIEWS_SQL = f"""
WITH e AS ({LOAD_ROW_ERRORS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY file_id, row_no, colonne) AS rang FROM e)
SELECT batch_id, rang, file_id, row_no, colonne, substr(valeur, 1, 60) AS valeur FROM r WHERE rang <= 5"""

PARTY_LEDGER_STATS_SQL = f"""
WITH {PARTY_GRID},
sec AS (
  SELECT *, max(CASE WHEN role IN ('header', 'closer') THEN row_no END)
              OVER (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM roles
),
owners AS (
  SELECT s.file_id, count(DISTINCT s.b) AS tiers FROM sec s
  JOIN roles h ON h.file_id = s.file_id AND h.row_no = s.b AND h.role = 'header' WHERE s.role = 'entry' GROUP BY s.file_id
),
pairing AS ({DIRECTORY_PAIRING_SQL}),
lines AS (SELECT tenant_id, file_id, count(*) AS lignes FROM g GROUP BY ALL),
entries AS (SELECT file_id, count(*) AS n FROM ({PARTY_LEDGER_EXTRACT_SQL}) GROUP BY file_id),
dkeys AS (SELECT file_id, count(*) AS n FROM ({PARTY_DIRECTORY_LATEST_SQL}) GROUP BY file_id)
SELECT l.tenant_id, l.file_id, l.lignes, coalesce(o.tiers, 0) AS tiers, coalesce(e.n, 0) AS ecritures,
  coalesce(k.n, 0) AS cles_annuaire
FROM lines l JOIN pairing p ON p.file_id = l.file_id AND p.status = 'PAIRED'
LEFT JOIN owners o ON o.file_id = l.file_id LEFT JOIN entries e ON e.file_id = l.file_id
LEFT JOIN dkeys k ON k.file_id = p.directory_file_id"""


STATEMENTS = {
    "file_error_reports": FILE_ERROR_REPORTS_SQL,
    "file_outcomes": FILE_OUTCOMES_SQL,
    "run_outcome_summary": RUN_OUTCOME_SUMMARY_SQL,
    "headed_table_rows": HEADED_TABLE_ROWS_SQL,
    "fused_ledger_order": FUSED_LEDGER_ORDER_SQL,
    "audit_previews": AUDIT_PREVIEWS_SQL,
    "party_ledger_stats": PARTY_LEDGER_STATS_SQL,
}
