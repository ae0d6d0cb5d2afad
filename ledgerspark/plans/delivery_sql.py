"""SQL statements of the delivery jobs' results, run in DuckDB to check them.

They state the delivery listing, the missing deliverables, the load-time
amount errors, the fact typing and the fusion of delivered flat ledgers
directly from the input tables.
"""

from __future__ import annotations

from ledgerspark.plans.reports_sql import trim

# The latest request per batch with a client and a prefix (req), and the
# files under each prefix, typed by their upper-cased parent folder (listing).
REQUESTS = f"""
req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC) AS rk FROM tenant_deliveries)
  WHERE rk = 1 AND client_id IS NOT NULL AND {trim('client_id')} <> '' AND s3_prefix IS NOT NULL AND {trim('s3_prefix')} <> ''
),
listing AS (
  SELECT r.batch_id, r.client_id, f.file_id, f.path, upper(string_split(f.path, '/')[-2]) AS file_type
  FROM req r JOIN workbook_files f ON starts_with(f.path, r.s3_prefix)
  WHERE NOT starts_with(string_split(f.path, '/')[-1], '.')
)"""

DELIVERY_FILE_LISTING_SQL = f"WITH {REQUESTS} SELECT * FROM listing"

MISSING_DELIVERABLES_SQL = f"""WITH {REQUESTS},
ok AS (
  SELECT DISTINCT r.batch_id FROM req r JOIN workbook_files f ON starts_with(f.path, r.s3_prefix)
),
expanded AS (
  SELECT batch_id, unnest([
    {{'t': 'GRAND_LIVRE_COMPTES', 's': 'fatal'}}, {{'t': 'GRAND_LIVRE_TIERS', 's': 'fatal'}},
    {{'t': 'CODE_JOURNAL', 's': 'warning'}}, {{'t': 'PLAN_COMPTES', 's': 'warning'}}, {{'t': 'PLAN_TIERS', 's': 'warning'}}
  ]) AS e FROM ok
)
SELECT x.batch_id, x.e.t AS file_type, x.e.s AS severity FROM expanded x
WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.batch_id = x.batch_id AND l.file_type = x.e.t)"""


def headed(file_cte: str, cols: list[str]) -> str:
    """Headed sheets of the files in ``file_cte`` as records (names ignoring case)."""
    vals = ",\n    ".join(
        f"coalesce(d.cells[list_position(h.hdr, '{c}')], '') AS {c}" for c in cols)
    return f"""
hg AS (
  SELECT c.tenant_id, c.file_id, c.row_no, list_transform(c.cells, lambda x: {trim('x')}) AS cells
  FROM workbook_cells c JOIN {file_cte} USING (file_id)
),
hh AS (SELECT file_id, list_transform(cells, lambda x: lower(x)) AS hdr FROM hg WHERE row_no = 0),
hrows AS (
  SELECT d.tenant_id, d.file_id, d.row_no,
    {vals}
  FROM hg d JOIN hh h USING (file_id) WHERE d.row_no > 0 AND list_bool_or(list_transform(d.cells, lambda x: x <> ''))
)"""

# Columns of the delivered flat account and party ledgers.
ACC_COLS = ["numero_compte", "libelle_compte", "periode", "date_gl", "entite", "compte", "date", "code_journal",
            "numero_piece", "libelle_ecriture", "debit", "credit", "solde"]
PAR_COLS = ["compte_tiers", "type", "intitule_du_tiers", "centralisateur", "periode", "date_gl", "entite", "compte",
            "date", "code_journal", "numero_piece", "libelle_ecriture", "debit", "credit", "solde"]

# Delivered flat account ledgers.
DELIVERED_ACCOUNTS = """
acc_files AS (SELECT file_id, batch_id FROM workbook_files WHERE batch_id IS NOT NULL AND upper(string_split(path, '/')[-2]) = 'GRAND_LIVRE_COMPTES')"""

LOAD_ROW_ERRORS_SQL = "WITH " + DELIVERED_ACCOUNTS + "," + headed("acc_files", ["debit", "credit", "solde"]) + """,
cellv AS (
  SELECT f.batch_id, r.file_id, r.row_no, 'debit' AS colonne, r.debit AS valeur FROM hrows r JOIN acc_files f USING (file_id) UNION ALL
  SELECT f.batch_id, r.file_id, r.row_no, 'credit', r.credit FROM hrows r JOIN acc_files f USING (file_id) UNION ALL
  SELECT f.batch_id, r.file_id, r.row_no, 'solde', r.solde FROM hrows r JOIN acc_files f USING (file_id)
)
SELECT * FROM cellv WHERE valeur <> '' AND NOT regexp_full_match(valeur, '[+-]?[0-9]+(\\.[0-9]+)?')"""


def day_first(x: str) -> str:
    """dd/MM/yyyy text (one-digit day or month allowed) as a date, else null."""
    return f"""(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
      THEN try_strptime({x}, '%d/%m/%Y')::DATE END)"""


def strict_amount(x: str) -> str:
    """A plain decimal amount in cents; blank is 0."""
    return f"(CASE WHEN {x} = '' THEN 0::DECIMAL(18,2) ELSE round(CAST({x} AS DECIMAL(38,12)), 2)::DECIMAL(18,2) END)"

FACT_TYPING_SQL = "WITH " + DELIVERED_ACCOUNTS + "," + headed("acc_files", ["date_gl", "date", "debit", "credit", "solde"]) + f"""
SELECT f.batch_id, r.file_id, r.row_no, {day_first('r.date_gl')} AS date_gl, {day_first('r.date')} AS date,
  {strict_amount('r.debit')} AS debit, {strict_amount('r.credit')} AS credit, {strict_amount('r.solde')} AS solde
FROM hrows r JOIN acc_files f USING (file_id)
WHERE NOT (r.debit <> '' AND NOT regexp_full_match(r.debit, '[+-]?[0-9]+(\\.[0-9]+)?'))
  AND NOT (r.credit <> '' AND NOT regexp_full_match(r.credit, '[+-]?[0-9]+(\\.[0-9]+)?'))
  AND NOT (r.solde <> '' AND NOT regexp_full_match(r.solde, '[+-]?[0-9]+(\\.[0-9]+)?'))"""


def lenient_amount(x: str) -> str:
    """Numeric text in cents, anything else 0."""
    return f"""(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN round(CAST(CAST({x} AS DOUBLE) AS DECIMAL(38,12)), 2)::DECIMAL(18,2) ELSE 0::DECIMAL(18,2) END)"""


def last_file(t: str) -> str:
    """Per batch, its delivery file of type ``t`` that sorts last by path."""
    return f"""(SELECT batch_id, file_id FROM (
    SELECT batch_id, file_id, row_number() OVER (PARTITION BY batch_id ORDER BY path DESC, file_id DESC) AS rk
    FROM workbook_files WHERE batch_id IS NOT NULL AND upper(string_split(path, '/')[-2]) = '{t}') WHERE rk = 1)"""


def headed_named(prefix: str, file_cte: str, cols: list[str]) -> str:
    """:func:`headed` with its views prefixed, to read two tables in one statement."""
    return headed(file_cte, cols).replace("hg AS", f"{prefix}hg AS").replace("FROM hg", f"FROM {prefix}hg") \
        .replace("hh AS", f"{prefix}hh AS").replace("JOIN hh", f"JOIN {prefix}hh").replace("hrows AS", f"{prefix}rows AS")

LEDGER_FUSION_SQL = f"""WITH
af AS {last_file('GRAND_LIVRE_COMPTES')},
pf AS {last_file('GRAND_LIVRE_TIERS')},
pairs AS (SELECT af.batch_id, af.file_id AS afile, pf.file_id AS pfile FROM af JOIN pf USING (batch_id)),
a_files AS (SELECT afile AS file_id, batch_id FROM pairs),
p_files AS (SELECT pfile AS file_id, batch_id FROM pairs),
{headed_named('a', 'a_files', ACC_COLS).strip()},
{headed_named('p', 'p_files', PAR_COLS).strip()},
acc AS (
  SELECT r.*, f.batch_id, CASE WHEN r.numero_compte <> '' THEN r.numero_compte ELSE r.compte END AS key
  FROM arows r JOIN a_files f USING (file_id)
),
acc2 AS (
  SELECT *, first_value(libelle_compte) OVER (PARTITION BY batch_id, key ORDER BY row_no) AS first_label,
    first_value(periode) OVER (PARTITION BY batch_id, key ORDER BY row_no) AS first_period
  FROM acc WHERE key <> ''
),
par AS (
  SELECT r.*, f.batch_id,
    min(r.row_no) OVER (PARTITION BY f.batch_id, r.compte_tiers) AS pfirst,
    first_value(struct_pack(ct := r.compte_tiers, it := r.intitule_du_tiers, ty := r.type, ce := r.centralisateur))
      OVER (PARTITION BY f.batch_id, r.compte_tiers ORDER BY r.row_no) AS attrs
  FROM prows r JOIN p_files f USING (file_id)
),
winner AS (
  SELECT batch_id, centralisateur, date, code_journal, numero_piece, libelle_ecriture, arg_max(attrs, (pfirst, row_no)) AS attrs
  FROM par GROUP BY ALL
)
SELECT a.tenant_id, a.batch_id, a.row_no, a.key AS numero_compte, a.first_label AS libelle_compte, a.first_period AS periode,
  a.date_gl, a.entite, a.compte, coalesce(w.attrs.ct, '') AS compte_tiers, coalesce(w.attrs.it, '') AS intitule_du_tiers,
  coalesce(w.attrs.ty, '') AS type, coalesce(w.attrs.ce, '') AS centralisateur, a.date, a.code_journal, a.numero_piece,
  a.libelle_ecriture, {lenient_amount('a.debit')} AS debit, {lenient_amount('a.credit')} AS credit, {lenient_amount('a.solde')} AS solde,
  CASE WHEN w.attrs IS NULL THEN 'Non trouvé' ELSE 'Trouvé' END AS statut_jointure
FROM acc2 a LEFT JOIN winner w ON w.batch_id = a.batch_id AND w.centralisateur = a.compte AND w.date = a.date
  AND w.code_journal = a.code_journal AND w.numero_piece = a.numero_piece AND w.libelle_ecriture = a.libelle_ecriture
"""

DELIVERY_STATEMENTS = {
    "ledger_fusion": LEDGER_FUSION_SQL,
}


# ---------------------------------------------------------------- dimension upserts

# Requests that may run: latest per batch, a valid client id, a prefix that
# lists at least one file (names starting with '.' are not listed).
RUNNABLE = f"""
req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC) AS rk FROM tenant_deliveries)
  WHERE rk = 1 AND regexp_full_match(client_id, '[a-z0-9_]+') AND s3_prefix IS NOT NULL
),
listing AS (
  SELECT r.batch_id, f.file_id, f.path, upper(string_split(f.path, '/')[-2]) AS file_type
  FROM req r JOIN workbook_files f ON starts_with(f.path, r.s3_prefix)
  WHERE NOT starts_with(string_split(f.path, '/')[-1], '.')
),
runnable AS (SELECT * FROM req WHERE batch_id IN (SELECT batch_id FROM listing))"""

def upsert(existing: str, file_type: str, keys: list[str], values: list[str], picks: dict, drop_blank: str | None = None) -> str:
    """A dimension after every runnable delivery: existing rows plus the rows of
    each request's ``file_type`` file, newest version per key.

    ``picks`` maps each column to the lower-case header names it may carry,
    the first non-blank winning.
    """
    def pick(names: list[str]) -> str:
        parts = [f"nullif(coalesce(d.cells[list_position(h.hdr, '{n}')], ''), '')" for n in names]
        return f"coalesce({', '.join(parts)}, '')"
    cols = ",\n    ".join(f"{pick(n)} AS {c}" for c, n in picks.items())
    blank = f"AND {drop_blank} <> ''" if drop_blank else ""
    vals = ", ".join(values)
    return f"""WITH {RUNNABLE},
dfile AS (
  SELECT batch_id, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY path DESC, file_id DESC) AS rk
    FROM listing WHERE file_type = '{file_type}' AND batch_id IN (SELECT batch_id FROM runnable)
  ) WHERE rk = 1
),
hg AS (
  SELECT c.file_id, c.row_no, list_transform(c.cells, lambda x: {trim('x')}) AS cells, f.batch_id
  FROM workbook_cells c JOIN dfile f USING (file_id)
),
hh AS (SELECT file_id, list_transform(cells, lambda x: lower(x)) AS hdr FROM hg WHERE row_no = 0),
recs AS (
  SELECT d.batch_id, d.row_no,
    {cols}
  FROM hg d JOIN hh h USING (file_id) WHERE d.row_no > 0 AND list_bool_or(list_transform(d.cells, lambda x: x <> ''))
),
fresh AS (
  SELECT r.client_id AS tenant_id, x.*, r.requested_at AS created_at, r.requested_at AS updated_at, r.requested_at AS req
  FROM recs x JOIN runnable r USING (batch_id) WHERE true {blank}
),
both_rows AS (
  SELECT tenant_id, {', '.join(keys)}, {vals}, created_at, updated_at, 0 AS is_new,
    TIMESTAMP '1900-01-01' AS req, '' AS batch, -1 AS rowno FROM {existing}
  UNION ALL
  SELECT tenant_id, {', '.join(keys)}, {vals}, created_at, updated_at, 1, req, batch_id, row_no FROM fresh
)
SELECT tenant_id, {', '.join(keys)}, w.* FROM (
  SELECT tenant_id, {', '.join(keys)},
    arg_max(struct_pack({', '.join(f'{v} := {v}' for v in values)}, created_at := created_at, updated_at := updated_at),
            (updated_at, is_new, req, batch, rowno, {vals}, created_at)) AS w
  FROM both_rows GROUP BY ALL
)"""


CHART_DIM_UPSERT_SQL = upsert("chart_dim_rows", "PLAN_COMPTES", ["compte"], ["type", "intitule_compte", "nature_compte"],
    {"compte": ["compte"], "type": ["type"], "intitule_compte": ["intitule_compte"], "nature_compte": ["nature_compte"]})
JOURNAL_DIM_UPSERT_SQL = upsert("journal_dim_rows", "CODE_JOURNAL", ["code_journal"], ["intitule", "type"],
    {"code_journal": ["code", "code_journal"], "intitule": ["intitule", "intitule_journal"], "type": ["type"]}, "code_journal")
PARTY_DIM_UPSERT_SQL = upsert("party_dim_rows", "PLAN_TIERS", ["compte_tiers"], ["type", "intitule_du_tiers", "centralisateur"],
    {"compte_tiers": ["compte_tiers", "compte tiers"], "type": ["type"], "intitule_du_tiers": ["intitule_du_tiers", "intitulé du tiers"],
     "centralisateur": ["centralisateur"]})

UPSERT_STATEMENTS = {
}
