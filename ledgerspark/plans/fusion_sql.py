"""SQL statements of the fusion jobs' results, run in DuckDB to check them.

The grid fusion builds on the statements of the two ledger extracts: each
tenant's newest account and party ledgers (when the tenant has a party
directory), the party side reduced to one winner per key, and a left join on
the five-part key. The pairing, match statistics, orphans and batch periods
follow from it and from the flat-ledger fusion.
"""

from __future__ import annotations

from ledgerspark.plans.delivery_sql import LEDGER_FUSION_SQL
from ledgerspark.plans.reports_sql import ACCOUNT_LEDGER_EXTRACT_SQL, PARTY_LEDGER_EXTRACT_SQL

# Per tenant, the newest drop workbook of one folder.
NEWEST_IN_FOLDER_SQL = """
SELECT tenant_id, file_id FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY mtime DESC, path DESC, file_id DESC) AS rk
  FROM workbook_files
  WHERE batch_id IS NULL AND string_split(path, '/')[-2] = '{folder}' AND regexp_matches(lower(string_split(path, '/')[-1]), '\\.xlsx?$')
) WHERE rk = 1"""


GRID_LEDGER_FUSION_SQL = f"""
WITH acc_all AS ({ACCOUNT_LEDGER_EXTRACT_SQL}),
par_all AS ({PARTY_LEDGER_EXTRACT_SQL}),
na AS ({NEWEST_IN_FOLDER_SQL.format(folder='gl_compte')}),
np AS ({NEWEST_IN_FOLDER_SQL.format(folder='gl_tiers')}),
nd AS ({NEWEST_IN_FOLDER_SQL.format(folder='plan_tiers')}),
pairs AS (
  SELECT na.tenant_id, na.file_id AS account_file_id, np.file_id AS party_file_id
  FROM na JOIN np USING (tenant_id) WHERE tenant_id IN (SELECT tenant_id FROM nd)
),
acc AS (
  SELECT p.tenant_id, p.account_file_id, p.party_file_id, a.*,
    first_value(a.libelle_compte) OVER (PARTITION BY a.file_id, a.numero_compte ORDER BY a.row_no) AS first_label,
    first_value(a.periode) OVER (PARTITION BY a.file_id, a.numero_compte ORDER BY a.row_no) AS first_period
  FROM acc_all a JOIN pairs p ON a.file_id = p.account_file_id
),
par AS (
  SELECT p.*,
    min(p.row_no) OVER (PARTITION BY p.file_id, p.compte_tiers) AS party_first_row,
    first_value(struct_pack(ct := p.compte_tiers, it := p.intitule_du_tiers, ty := p.type, ce := p.centralisateur))
      OVER (PARTITION BY p.file_id, p.compte_tiers ORDER BY p.row_no) AS attrs
  FROM par_all p WHERE p.file_id IN (SELECT party_file_id FROM pairs)
),
winner AS (
  SELECT file_id, centralisateur, date, code_journal, numero_piece, libelle_ecriture,
    arg_max(attrs, (party_first_row, row_no)) AS attrs
  FROM par GROUP BY ALL
)
SELECT a.tenant_id, a.account_file_id, a.party_file_id, a.row_no, a.numero_compte, a.first_label AS libelle_compte,
  a.first_period AS periode, a.date_gl, a.entite, a.compte,
  coalesce(w.attrs.ct, '') AS compte_tiers, coalesce(w.attrs.it, '') AS intitule_du_tiers,
  coalesce(w.attrs.ty, '') AS type, coalesce(w.attrs.ce, '') AS centralisateur,
  a.date, a.code_journal, a.numero_piece, a.libelle_ecriture, a.debit, a.credit, a.solde,
  CASE WHEN w.attrs IS NULL THEN 'Non trouvé' ELSE 'Trouvé' END AS statut_jointure
FROM acc a LEFT JOIN winner w
  ON w.file_id = a.party_file_id AND w.centralisateur = a.compte AND w.date = a.date
  AND w.code_journal = a.code_journal AND w.numero_piece = a.numero_piece AND w.libelle_ecriture = a.libelle_ecriture
"""


# ---------------------------------------------------------------- pairs and fusion statistics

# The period default: the run month, yyyyMM.
RUN_MONTH = "strftime(current_date, '%Y%m')"


FUSION_MATCH_STATS_SQL = f"""
WITH f AS ({GRID_LEDGER_FUSION_SQL})
SELECT tenant_id, account_file_id, count(*) AS total, count(*) FILTER (WHERE statut_jointure = 'Trouvé') AS trouves,
  count(*) FILTER (WHERE statut_jointure <> 'Trouvé') AS non_trouves, count(DISTINCT numero_compte) AS comptes,
  round_even(100.0 * count(*) FILTER (WHERE statut_jointure = 'Trouvé') / count(*), 2)::DOUBLE AS taux
FROM f GROUP BY tenant_id, account_file_id"""

ORPHAN_PARTY_ENTRIES_SQL = f"""
WITH acc_all AS ({ACCOUNT_LEDGER_EXTRACT_SQL}),
par_all AS ({PARTY_LEDGER_EXTRACT_SQL}),
na AS ({NEWEST_IN_FOLDER_SQL.format(folder='gl_compte')}),
np AS ({NEWEST_IN_FOLDER_SQL.format(folder='gl_tiers')}),
nd AS ({NEWEST_IN_FOLDER_SQL.format(folder='plan_tiers')}),
pairs AS (
  SELECT na.tenant_id, na.file_id AS account_file_id, np.file_id AS party_file_id
  FROM na JOIN np USING (tenant_id) WHERE tenant_id IN (SELECT tenant_id FROM nd)
)
SELECT p.tenant_id, p.file_id AS party_file_id, p.row_no, p.compte_tiers, p.centralisateur, p.date, p.code_journal,
  p.numero_piece, p.libelle_ecriture, p.debit, p.credit
FROM par_all p JOIN pairs pr ON p.file_id = pr.party_file_id
WHERE NOT EXISTS (
  SELECT 1 FROM acc_all a WHERE a.file_id = pr.account_file_id AND a.compte = p.centralisateur AND a.date = p.date
    AND a.code_journal = p.code_journal AND a.numero_piece = p.numero_piece AND a.libelle_ecriture = p.libelle_ecriture
)"""

BATCH_PERIOD_SQL = f"""
WITH f AS ({LEDGER_FUSION_SQL}),
firsts AS (SELECT batch_id, arg_min(periode, row_no) AS p FROM f GROUP BY batch_id)
SELECT batch_id, CASE WHEN regexp_full_match(p, '[0-9]{{6}}') THEN p ELSE {RUN_MONTH} END AS periode,
  NOT regexp_full_match(p, '[0-9]{{6}}') AS defaulted
FROM firsts"""

TENANT_MATCH_RATES_SQL = f"""
WITH f AS ({LEDGER_FUSION_SQL}),
bp AS ({BATCH_PERIOD_SQL})
SELECT f.tenant_id, bp.periode, count(DISTINCT f.batch_id) AS lots, count(*) AS total,
  count(*) FILTER (WHERE statut_jointure = 'Trouvé') AS trouves,
  round_even(100.0 * count(*) FILTER (WHERE statut_jointure = 'Trouvé') / count(*), 2)::DOUBLE AS taux
FROM f JOIN bp USING (batch_id) GROUP BY f.tenant_id, bp.periode"""

LATEST_LEDGER_PAIR_SQL = f"""
WITH na AS ({NEWEST_IN_FOLDER_SQL.format(folder='gl_compte')}),
np AS ({NEWEST_IN_FOLDER_SQL.format(folder='gl_tiers')}),
readable AS (SELECT DISTINCT file_id FROM workbook_cells),
pairs AS (
  SELECT coalesce(na.tenant_id, np.tenant_id) AS tenant_id, na.file_id AS account_file_id, np.file_id AS party_file_id
  FROM na FULL OUTER JOIN np USING (tenant_id)
)
SELECT tenant_id, account_file_id, party_file_id, CASE
  WHEN account_file_id IS NULL OR party_file_id IS NULL THEN 'SKIPPED'
  WHEN account_file_id NOT IN (SELECT file_id FROM readable) OR party_file_id NOT IN (SELECT file_id FROM readable) THEN 'ERROR'
  ELSE 'SUCCESS' END AS status
FROM pairs"""

# Flattening the account-grouped fused ledger gives back the delivery fusion,
# whose account label and period are already the group's.
NESTED_LEDGER_FLATTEN_SQL = LEDGER_FUSION_SQL


STATEMENTS = {
    "grid_ledger_fusion": GRID_LEDGER_FUSION_SQL,
    "fusion_match_stats": FUSION_MATCH_STATS_SQL,
    "orphan_party_entries": ORPHAN_PARTY_ENTRIES_SQL,
    "batch_period": BATCH_PERIOD_SQL,
    "tenant_match_rates": TENANT_MATCH_RATES_SQL,
    "nested_ledger_flatten": NESTED_LEDGER_FLATTEN_SQL,
}
