"""SQL statements of the report jobs' results, run in DuckDB to check them.

Each statement reads the input tables as views under their own names and
states a job's result directly from the report rules (roles, sections,
metadata, values) with plain SQL windows and joins. Tests compare every job
with its statement on whole tables.
"""

from __future__ import annotations

# Unicode white space as the jobs trim it, in RE2 syntax: ASCII controls
# tab to carriage return, the information separators, next-line and the Z
# separators.
WHITE_SPACE = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F}\x{85}\p{Z}]"

TRIM_TEMPLATE = f"regexp_replace(regexp_replace(coalesce({{x}}, ''), '^{WHITE_SPACE}+', ''), '{WHITE_SPACE}+$', '')"


def trim(x: str) -> str:
    """SQL trimming Unicode white space from text ``x`` (null becomes '')."""
    return TRIM_TEMPLATE.replace("{x}", x)


# Rows of the account-ledger drop files with their cleaned cells (g), the
# date-like test (gd) and the row roles (roles).
ACCOUNT_GRID = f"""
account_files AS (
  SELECT file_id FROM workbook_files
  WHERE batch_id IS NULL AND string_split(path, '/')[-2] = 'gl_compte'
),
g AS (
  SELECT c.tenant_id, c.file_id, c.row_no, c.cells, c.kinds,
    {trim('c.cells[1]')} AS c0, {trim('c.cells[2]')} AS c1, {trim('c.cells[3]')} AS c2,
    {trim('c.cells[6]')} AS c5, {trim('c.cells[12]')} AS c11, {trim('c.cells[15]')} AS c14, {trim('c.cells[18]')} AS c17
  FROM workbook_cells c JOIN account_files USING (file_id)
),
gd AS (
  SELECT *, (regexp_full_match(c0, '[0-9]+') OR regexp_full_match(c0, '[0-9]+/[0-9]+/[0-9]+')
             OR regexp_full_match(split_part(c0, ' ', 1), '[0-9]+-[0-9]+-[0-9]+')) AS dl
  FROM g
),
roles AS (
  SELECT *, CASE
    WHEN dl AND length(c0) = 6 AND c1 = '' AND c2 <> '' AND NOT contains(c2, 'Total') THEN 'header'
    WHEN (dl AND length(c0) = 6 AND c1 = '') OR contains(c2, 'Total') THEN 'closer'
    WHEN c1 <> '' AND dl AND (regexp_full_match(c0, '[0-9]{{4,8}}') OR contains(c0, '-') OR contains(c0, '/')) THEN 'entry'
    ELSE 'other' END AS role
  FROM gd
)"""


ACCOUNT_ROW_ROLES_SQL = f"WITH {ACCOUNT_GRID} SELECT file_id, row_no, role FROM roles"

DATE_LIKE_FLAGS_SQL = f"WITH {ACCOUNT_GRID} SELECT file_id, row_no, c0, dl AS date_like FROM gd WHERE c0 <> ''"


def pad2(x: str) -> str:
    """Left zero padding to 2 characters, never truncating."""
    return f"(CASE WHEN length({x}) < 2 THEN lpad({x}, 2, '0') ELSE {x} END)"


def dmy(d: str, m: str, y: str) -> str:
    return f"concat_ws('/', {pad2(d)}, {pad2(m)}, {y})"


def grp(x: str, pat: str, i: int) -> str:
    return f"regexp_extract({x}, '{pat}', {i})"


# Three digit groups joined by '-' or by '/'.
DASH = r'^([0-9]+)-([0-9]+)-([0-9]+)$'

SLASH = r'^([0-9]+)/([0-9]+)/([0-9]+)$'


def ledger_date(c0: str) -> str:
    """The account ledger's date spellings rewritten as dd/MM/yyyy."""
    fw = f"split_part({c0}, ' ', 1)"
    y2 = lambda y: f"(CASE WHEN length({y}) = 2 THEN '20' || {y} ELSE {y} END)"
    return f"""(CASE
      WHEN {c0} = '' THEN ''
      WHEN contains({c0}, '-') AND contains({c0}, ':') AND regexp_matches({fw}, '{DASH}')
        THEN {dmy(grp(fw, DASH, 3), grp(fw, DASH, 2), grp(fw, DASH, 1))}
      WHEN regexp_matches({c0}, '{DASH}') AND length({grp(c0, DASH, 1)}) = 4
        THEN {dmy(grp(c0, DASH, 3), grp(c0, DASH, 2), grp(c0, DASH, 1))}
      WHEN regexp_matches({c0}, '{DASH}') AND length({grp(c0, DASH, 3)}) = 4
        THEN {dmy(grp(c0, DASH, 1), grp(c0, DASH, 2), grp(c0, DASH, 3))}
      WHEN regexp_matches({c0}, '{SLASH}')
        THEN {dmy(grp(c0, SLASH, 1), grp(c0, SLASH, 2), y2(grp(c0, SLASH, 3)))}
      WHEN regexp_full_match({c0}, '[0-9]{{8}}') THEN concat_ws('/', substr({c0}, 1, 2), substr({c0}, 3, 2), substr({c0}, 5, 4))
      WHEN regexp_full_match({c0}, '[0-9]{{6}}') THEN concat_ws('/', substr({c0}, 1, 2), substr({c0}, 3, 2), '20' || substr({c0}, 5, 2))
      WHEN regexp_full_match({c0}, '[0-9]{{5}}') THEN concat_ws('/', '0' || substr({c0}, 1, 1), substr({c0}, 2, 2), '20' || substr({c0}, 4, 2))
      WHEN regexp_full_match({c0}, '[0-9]{{4}}') THEN concat_ws('/', '0' || substr({c0}, 1, 1), '0' || substr({c0}, 2, 1), '20' || substr({c0}, 3, 2))
      ELSE {c0} END)"""


LEDGER_DATE_NORMALIZE_SQL = f"WITH {ACCOUNT_GRID} SELECT file_id, row_no, c0, {ledger_date('c0')} AS date FROM g WHERE c0 <> ''"


def ledger_amount(x: str) -> str:
    """A printed amount, French or dot-decimal, in cents (failure gives 0)."""
    nows = f"regexp_replace({x}, '{WHITE_SPACE}', '', 'g')"
    step = f"""(CASE WHEN contains({nows}, ',') THEN replace(replace({nows}, '.', ''), ',', '.')
                 WHEN length({nows}) - length(replace({nows}, '.', '')) > 1 THEN replace({nows}, '.', '')
                 ELSE {nows} END)"""
    kept = f"regexp_replace({step}, '[^0-9.\\-]', '', 'g')"
    return f"""(CASE WHEN regexp_full_match({kept}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                THEN round(CAST({kept} AS DECIMAL(38,12)), 2)::DECIMAL(18,2) ELSE 0::DECIMAL(18,2) END)"""


LEDGER_AMOUNT_NORMALIZE_SQL = f"""WITH {ACCOUNT_GRID},
amounts AS (
  SELECT file_id, row_no, 11 AS colonne, c11 AS texte FROM g UNION ALL
  SELECT file_id, row_no, 14, c14 FROM g UNION ALL
  SELECT file_id, row_no, 17, c17 FROM g
)
SELECT file_id, row_no, colonne, texte, {ledger_amount('texte')} AS montant FROM amounts WHERE texte <> ''"""

# A printed date inside the period cell.
PERIOD_RE = r'([0-9]{2})/([0-9]{2})/([0-9]{2,4})'

ACCOUNT_LEDGER_EXTRACT_SQL = f"""WITH {ACCOUNT_GRID},
ent AS (
  SELECT file_id, arg_min(c0, row_no) AS entite FROM g
  WHERE row_no < 10 AND c0 <> '' AND NOT contains(c0, 'Date') AND NOT contains(c0, 'Impression') AND NOT contains(c0, '©')
  GROUP BY file_id
),
pos AS (
  SELECT file_id, row_no,
    list_position(list_transform(cells, lambda x: contains(coalesce(x, ''), 'Période du')), true) AS p
  FROM g WHERE row_no < 10
),
target AS (
  SELECT pos.file_id, pos.row_no, {trim('n.cells[pos.p + 1]')} AS t, n.kinds[pos.p + 1] AS k
  FROM pos JOIN g n ON n.file_id = pos.file_id AND n.row_no = pos.row_no + 1
  WHERE pos.p IS NOT NULL AND pos.p > 0
),
found AS (
  SELECT file_id, row_no,
    CASE WHEN k = 'd' AND t <> '' THEN substr(t, 1, 4) || substr(t, 6, 2)
         ELSE (CASE WHEN length(regexp_extract(t, '{PERIOD_RE}', 3)) = 2 THEN '20' ELSE '' END)
              || regexp_extract(t, '{PERIOD_RE}', 3) || regexp_extract(t, '{PERIOD_RE}', 2) END AS periode,
    CASE WHEN k = 'd' AND t <> '' THEN concat_ws('/', substr(t, 9, 2), substr(t, 6, 2), substr(t, 1, 4)) ELSE t END AS date_gl
  FROM target WHERE (k = 'd' AND t <> '') OR regexp_matches(t, '{PERIOD_RE}')
),
per AS (SELECT file_id, arg_max(periode, row_no) AS periode, arg_max(date_gl, row_no) AS date_gl FROM found GROUP BY file_id),
sec AS (
  SELECT *, max(CASE WHEN role IN ('header', 'closer') THEN row_no END)
              OVER (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM roles
)
SELECT s.tenant_id, s.file_id, s.row_no, h.c0 AS numero_compte, h.c2 AS libelle_compte,
  coalesce(per.periode, '202412') AS periode, coalesce(per.date_gl, '31/12/2024') AS date_gl,
  coalesce(ent.entite, 'ENTREPRISE') AS entite, h.c0 AS compte, {ledger_date('s.c0')} AS date,
  s.c1 AS code_journal, s.c2 AS numero_piece, s.c5 AS libelle_ecriture,
  {ledger_amount('s.c11')} AS debit, {ledger_amount('s.c14')} AS credit, {ledger_amount('s.c17')} AS solde
FROM sec s JOIN roles h ON h.file_id = s.file_id AND h.row_no = s.b AND h.role = 'header'
LEFT JOIN ent ON ent.file_id = s.file_id LEFT JOIN per ON per.file_id = s.file_id
WHERE s.role = 'entry'"""

CLEAN_TEXT_CELLS_SQL = f"SELECT tenant_id, file_id, row_no, list_transform(cells, lambda x: {trim('x')}) AS cells FROM workbook_cells"

ACCOUNT_STATEMENTS = {
    "account_row_roles": ACCOUNT_ROW_ROLES_SQL,
    "date_like_flags": DATE_LIKE_FLAGS_SQL,
    "ledger_date_normalize": LEDGER_DATE_NORMALIZE_SQL,
    "ledger_amount_normalize": LEDGER_AMOUNT_NORMALIZE_SQL,
    "account_ledger_extract": ACCOUNT_LEDGER_EXTRACT_SQL,
    "clean_text_cells": CLEAN_TEXT_CELLS_SQL,
}


# ---------------------------------------------------------------- party ledger

# Rows of the party-ledger drop files with cleaned cells and kinds (g) and
# the row roles (roles).
PARTY_GRID = f"""
party_files AS (
  SELECT file_id FROM workbook_files
  WHERE batch_id IS NULL AND string_split(path, '/')[-2] = 'gl_tiers'
),
g AS (
  SELECT c.tenant_id, c.file_id, c.row_no, c.cells, c.kinds,
    {trim('c.cells[1]')} AS c0, coalesce(c.kinds[1], 's') AS k0, {trim('c.cells[2]')} AS c1, {trim('c.cells[3]')} AS c2,
    {trim('c.cells[4]')} AS c3, {trim('c.cells[5]')} AS c4,
    {trim('c.cells[10]')} AS c9, coalesce(c.kinds[10], 's') AS k9,
    {trim('c.cells[12]')} AS c11, coalesce(c.kinds[12], 's') AS k11,
    {trim('c.cells[15]')} AS c14, coalesce(c.kinds[15], 's') AS k14
  FROM workbook_cells c JOIN party_files USING (file_id)
),
roles AS (
  SELECT *, CASE
    WHEN k0 <> 'd' AND regexp_full_match(c0, '[0-9A-Z]+') AND c1 = '' AND c2 <> '' AND NOT contains(c2, 'Total') THEN 'header'
    WHEN (k0 <> 'd' AND regexp_full_match(c0, '[0-9A-Z]+') AND c1 = '') OR contains(c3, 'Total') THEN 'closer'
    WHEN k0 = 'd' OR regexp_full_match(c0, '[0-9]{{6}}') THEN 'entry'
    ELSE 'other' END AS role
  FROM g
)"""


PARTY_ROW_ROLES_SQL = f"WITH {PARTY_GRID} SELECT file_id, row_no, role FROM roles"


def party_date(c0: str, k0: str) -> str:
    """A datetime cell as dd/MM/yyyy, or six digits DDMMYY (years above 50 are 19xx)."""
    return f"""(CASE WHEN {k0} = 'd' THEN concat_ws('/', substr({c0}, 9, 2), substr({c0}, 6, 2), substr({c0}, 1, 4))
      WHEN regexp_full_match({c0}, '[0-9]{{6}}')
        THEN concat_ws('/', substr({c0}, 1, 2), substr({c0}, 3, 2),
             (CASE WHEN CAST(substr({c0}, 5, 2) AS INT) > 50 THEN '19' ELSE '20' END) || substr({c0}, 5, 2))
      END)"""


PARTY_DATE_NORMALIZE_SQL = f"WITH {PARTY_GRID} SELECT file_id, row_no, c0, k0 AS kind, {party_date('c0', 'k0')} AS date FROM g WHERE c0 <> ''"


def party_amount(x: str, k: str) -> str:
    """A number cell as is; text without spaces and dots, commas as dots (failure gives 0)."""
    t = f"replace(replace(replace({x}, ' ', ''), '.', ''), ',', '.')"
    return f"""(CASE WHEN {k} = 'n' THEN round(CAST({x} AS DOUBLE)::DECIMAL(38,12), 2)::DECIMAL(18,2)
      WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
        THEN round(CAST({t} AS DECIMAL(38,12)), 2)::DECIMAL(18,2) ELSE 0::DECIMAL(18,2) END)"""


PARTY_AMOUNT_NORMALIZE_SQL = f"""WITH {PARTY_GRID},
amounts AS (
  SELECT file_id, row_no, 9 AS colonne, c9 AS texte, k9 AS kind FROM g UNION ALL
  SELECT file_id, row_no, 11, c11, k11 FROM g UNION ALL
  SELECT file_id, row_no, 14, c14, k14 FROM g
)
SELECT file_id, row_no, colonne, texte, kind, {party_amount('texte', 'kind')} AS montant FROM amounts WHERE texte <> ''"""


def header_value(name: str, loose: bool) -> str:
    """Value under the first column named ``name`` (ignoring case when ``loose``)."""
    if loose:
        return f"coalesce(cells[list_position(list_transform(hdr, lambda h: lower(h)), '{name}')], '')"
    return f"coalesce(cells[list_position(hdr, '{name}')], '')"


def directory_sql(files_where: str) -> str:
    """Party directories of the files selected by ``files_where``, one row per code."""
    return f"""
dfiles AS (SELECT file_id, batch_id IS NOT NULL AS loose FROM workbook_files WHERE {files_where}),
dg AS (
  SELECT c.tenant_id, c.file_id, c.row_no, d.loose, list_transform(c.cells, lambda x: {trim('x')}) AS cells
  FROM workbook_cells c JOIN dfiles d USING (file_id)
),
dh AS (SELECT file_id, cells AS hdr FROM dg WHERE row_no = 0),
drec AS (
  SELECT dg.tenant_id, dg.file_id, dg.row_no,
    CASE WHEN loose THEN coalesce(nullif({header_value('compte_tiers', True)}, ''), {header_value('compte tiers', True)}) ELSE {header_value('Compte tiers', False)} END AS compte_tiers,
    CASE WHEN loose THEN {header_value('type', True)} ELSE {header_value('Type', False)} END AS type,
    CASE WHEN loose THEN coalesce(nullif({header_value('intitule_du_tiers', True)}, ''), {header_value('intitulé du tiers', True)}) ELSE {header_value('Intitulé du tiers', False)} END AS intitule_du_tiers,
    CASE WHEN loose THEN {header_value('centralisateur', True)} ELSE {header_value('Centralisateur', False)} END AS centralisateur,
    CASE WHEN loose THEN {header_value('periode', True)} ELSE {header_value('Periode', False)} END AS periode
  FROM dg JOIN dh USING (file_id) WHERE dg.row_no > 0
),
dir AS (
  SELECT tenant_id, file_id, compte_tiers, type, intitule_du_tiers, centralisateur, periode, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, compte_tiers ORDER BY row_no DESC) AS rk FROM drec WHERE compte_tiers <> ''
  ) WHERE rk = 1
)"""


PARTY_DIRECTORY_LATEST_SQL = "WITH " + directory_sql(
    "(batch_id IS NULL AND string_split(path, '/')[-2] = 'plan_tiers') OR (batch_id IS NOT NULL AND lower(string_split(path, '/')[-2]) = 'plan_tiers')"
) + " SELECT * FROM dir"


PARTY_LEDGER_EXTRACT_SQL = "WITH " + PARTY_GRID + "," + directory_sql(
    "batch_id IS NULL AND string_split(path, '/')[-2] = 'plan_tiers' AND regexp_matches(lower(string_split(path, '/')[-1]), '\\.xlsx?$')"
) + f""",
newest_dir AS (
  SELECT tenant_id, file_id AS dir_file FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY mtime DESC, path DESC, file_id DESC) AS rk
    FROM workbook_files
    WHERE batch_id IS NULL AND string_split(path, '/')[-2] = 'plan_tiers' AND regexp_matches(lower(string_split(path, '/')[-1]), '\\.xlsx?$')
  ) WHERE rk = 1
),
ent AS (
  SELECT file_id, arg_min(c0, row_no) AS entite FROM g
  WHERE row_no < 10 AND c0 <> '' AND NOT contains(c0, 'Date') AND NOT contains(c0, 'Impression') AND NOT contains(c0, '©')
  GROUP BY file_id
),
pos AS (
  SELECT file_id, row_no,
    list_position(list_transform(cells, lambda x: contains(coalesce(x, ''), 'Période du')), true) AS p
  FROM g WHERE row_no < 10
),
target AS (
  SELECT pos.file_id, pos.row_no, {trim('n.cells[pos.p + 1]')} AS t, n.kinds[pos.p + 1] AS k
  FROM pos JOIN g n ON n.file_id = pos.file_id AND n.row_no = pos.row_no + 1
  WHERE pos.p IS NOT NULL AND pos.p > 0
),
found AS (
  SELECT file_id, row_no,
    CASE WHEN k = 'd' AND t <> '' THEN substr(t, 1, 4) || substr(t, 6, 2)
         ELSE (CASE WHEN length(regexp_extract(t, '{PERIOD_RE}', 3)) = 2 THEN '20' ELSE '' END)
              || regexp_extract(t, '{PERIOD_RE}', 3) || regexp_extract(t, '{PERIOD_RE}', 2) END AS periode,
    CASE WHEN k = 'd' AND t <> '' THEN concat_ws('/', substr(t, 9, 2), substr(t, 6, 2), substr(t, 1, 4)) ELSE t END AS date_gl
  FROM target WHERE (k = 'd' AND t <> '') OR regexp_matches(t, '{PERIOD_RE}')
),
per AS (SELECT file_id, arg_max(periode, row_no) AS periode, arg_max(date_gl, row_no) AS date_gl FROM found GROUP BY file_id),
sec AS (
  SELECT *, max(CASE WHEN role IN ('header', 'closer') THEN row_no END)
              OVER (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM roles
)
SELECT s.tenant_id, s.file_id, s.row_no, h.c0 AS compte_tiers,
  CASE WHEN d.compte_tiers IS NOT NULL THEN d.type ELSE 'Non défini' END AS type,
  CASE WHEN d.compte_tiers IS NOT NULL THEN d.intitule_du_tiers ELSE h.c2 END AS intitule_du_tiers,
  CASE WHEN d.compte_tiers IS NOT NULL THEN d.centralisateur ELSE h.c3 END AS centralisateur,
  CASE WHEN d.compte_tiers IS NOT NULL THEN d.periode ELSE coalesce(per.periode, '202412') END AS periode,
  coalesce(per.date_gl, '31/12/2024') AS date_gl, coalesce(ent.entite, 'ENTREPRISE') AS entite, h.c0 AS compte,
  {party_date('s.c0', 's.k0')} AS date, s.c1 AS code_journal, s.c2 AS numero_piece, s.c4 AS libelle_ecriture,
  {party_amount('s.c9', 's.k9')} AS debit, {party_amount('s.c11', 's.k11')} AS credit, {party_amount('s.c14', 's.k14')} AS solde
FROM sec s JOIN roles h ON h.file_id = s.file_id AND h.row_no = s.b AND h.role = 'header'
JOIN newest_dir nd ON nd.tenant_id = s.tenant_id
LEFT JOIN dir d ON d.file_id = nd.dir_file AND d.compte_tiers = h.c0
LEFT JOIN ent ON ent.file_id = s.file_id LEFT JOIN per ON per.file_id = s.file_id
WHERE s.role = 'entry'"""

PARTY_STATEMENTS = {
    "party_row_roles": PARTY_ROW_ROLES_SQL,
    "party_date_normalize": PARTY_DATE_NORMALIZE_SQL,
    "party_amount_normalize": PARTY_AMOUNT_NORMALIZE_SQL,
    "party_directory_latest": PARTY_DIRECTORY_LATEST_SQL,
    "party_ledger_extract": PARTY_LEDGER_EXTRACT_SQL,
}


# ---------------------------------------------------------------- journal lists, charts, sections

def report_grid(folder: str) -> str:
    """Rows of one drop folder's reports with raw and cleaned cells."""
    return f"""
rfiles AS (SELECT file_id FROM workbook_files WHERE batch_id IS NULL AND string_split(path, '/')[-2] = '{folder}'),
g AS (
  SELECT c.tenant_id, c.file_id, c.row_no, c.cells, c.kinds, c.cells[1] AS raw0, c.cells[2] AS raw1,
    {trim('c.cells[1]')} AS c0, {trim('c.cells[2]')} AS c1, {trim('c.cells[5]')} AS c4,
    {trim('c.cells[7]')} AS c6, {trim('c.cells[9]')} AS c8, {trim('c.cells[15]')} AS c14
  FROM workbook_cells c JOIN rfiles USING (file_id)
)"""

def print_date(format_datetime: bool) -> str:
    """Per file, the last non-empty cell two right of 'Date de tirage' in rows 0-9."""
    val = "t" if not format_datetime else "CASE WHEN k = 'd' THEN concat_ws('/', substr(t, 9, 2), substr(t, 6, 2), substr(t, 1, 4)) ELSE t END"
    return f"""
ppos AS (
  SELECT file_id, row_no, cells, kinds,
    list_position(list_transform(cells, lambda x: contains(coalesce(x, ''), 'Date de tirage')), true) AS p
  FROM g WHERE row_no < 10
),
pt AS (SELECT file_id, row_no, {trim('cells[p + 2]')} AS t, kinds[p + 2] AS k FROM ppos WHERE p IS NOT NULL AND p > 0),
pd AS (SELECT file_id, arg_max({val}, row_no) AS date_tirage FROM pt WHERE t <> '' GROUP BY file_id)"""

# The print date default: the run date, dd/MM/yyyy.
RUN_DATE = "strftime(current_date, '%d/%m/%Y')"

# Journal-list data rows with a non-blank code and their status.
JOURNAL_BASE = "WITH " + report_grid("code_journal") + "," + print_date(False) + """,
ent AS (
  SELECT file_id, arg_min(c0, row_no) AS entite FROM g
  WHERE row_no < 10 AND c0 <> '' AND NOT starts_with(c0, '©') AND NOT contains(c0, 'Code') AND length(c0) < 50
  GROUP BY file_id
),
hdr AS (SELECT file_id, min(row_no) AS h FROM g WHERE row_no < 15 AND raw0 = 'Code' GROUP BY file_id),
rows AS (
  SELECT g.*, CASE
      WHEN starts_with(c0, '=') OR contains(c0, 'C.L') OR contains(c0, 'Som') OR contains(c0, 'Rap') OR length(c0) > 10 THEN 'legend'
      WHEN c1 = '' THEN 'missing' ELSE 'code' END AS status
  FROM g JOIN hdr USING (file_id) WHERE g.row_no >= hdr.h + 3 AND c0 <> ''
)"""

JOURNAL_CODE_EXTRACT_SQL = JOURNAL_BASE + f"""
SELECT r.tenant_id, r.file_id, r.row_no, r.c0 AS code_journal, r.c1 AS intitule_journal, r.c6 AS type,
  r.c8 AS compte_tresorerie, coalesce(ent.entite, 'ENTREPRISE') AS entite, coalesce(pd.date_tirage, {RUN_DATE}) AS date_tirage
FROM rows r LEFT JOIN ent USING (file_id) LEFT JOIN pd USING (file_id) WHERE r.status = 'code'"""

JOURNAL_REJECTS_SQL = JOURNAL_BASE + """
SELECT tenant_id, file_id, row_no AS ligne, c0 AS code, c1 AS intitule,
  CASE WHEN status = 'legend' THEN 'Ligne de légende ou invalide' ELSE 'Code ou intitulé manquant' END AS raison
FROM rows WHERE status <> 'code'"""

CHART_EXTRACT_SQL = "WITH " + report_grid("plan_comptable") + "," + print_date(True) + f""",
ent AS (
  SELECT file_id, arg_min(c0, row_no) AS entite FROM g
  WHERE row_no < 10 AND c0 <> '' AND NOT contains(c0, '©') AND NOT contains(c0, 'Type') AND length(c0) < 50
  GROUP BY file_id
),
hdr AS (SELECT file_id, min(row_no) AS h FROM g WHERE row_no < 15 AND raw0 = 'Type' AND contains(lower(coalesce(raw1, '')), 'compte') GROUP BY file_id)
SELECT g.tenant_id, g.file_id, g.row_no, g.c1 AS compte, CASE WHEN g.c0 = '' THEN 'Détail' ELSE g.c0 END AS type,
  g.c4 AS intitule_compte, CASE WHEN g.c14 = '' THEN 'Aucune' ELSE g.c14 END AS nature_compte,
  CASE substr(g.c1, 1, 1)
    WHEN '1' THEN 'Classe 1 - Capitaux' WHEN '2' THEN 'Classe 2 - Immobilisations'
    WHEN '3' THEN 'Classe 3 - Stocks' WHEN '4' THEN 'Classe 4 - Tiers'
    WHEN '5' THEN 'Classe 5 - Trésorerie' WHEN '6' THEN 'Classe 6 - Charges'
    WHEN '7' THEN 'Classe 7 - Produits' WHEN '8' THEN 'Classe 8 - Comptes spéciaux'
    WHEN '9' THEN 'Classe 9 - Analytique' ELSE 'Autre' END AS classe,
  coalesce(ent.entite, 'ENTREPRISE') AS entite, coalesce(pd.date_tirage, {RUN_DATE}) AS date_tirage
FROM g JOIN hdr USING (file_id) LEFT JOIN ent USING (file_id) LEFT JOIN pd USING (file_id)
WHERE g.row_no >= hdr.h + 3 AND length(g.c1) >= 3"""

# Account sections: rows inside a section with their header row (inside),
# entry counts per header occurrence (counts), key rows and Total rows.
SECTIONS = f"""WITH {ACCOUNT_GRID},
sec AS (
  SELECT *, max(CASE WHEN role IN ('header', 'closer') THEN row_no END)
              OVER (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM roles
),
inside AS (SELECT s.*, h.row_no AS hrow FROM sec s JOIN roles h ON h.file_id = s.file_id AND h.row_no = s.b AND h.role = 'header'),
counts AS (
  SELECT h.tenant_id, h.file_id, h.row_no, h.c0, h.c2, count(i.row_no) FILTER (WHERE i.role = 'entry') AS n
  FROM roles h LEFT JOIN inside i ON i.file_id = h.file_id AND i.hrow = h.row_no
  WHERE h.role = 'header' GROUP BY ALL
),
keyrows AS (SELECT file_id, row_no FROM gd WHERE dl AND length(c0) = 6 AND c1 = ''),
totals AS (SELECT file_id, row_no FROM gd WHERE contains(c2, 'Total'))"""

ACCOUNT_SECTION_SPANS_SQL = SECTIONS + """,
spans AS (
  SELECT c.*,
    (SELECT min(k.row_no) FROM keyrows k WHERE k.file_id = c.file_id AND k.row_no > c.row_no) AS next_key,
    (SELECT min(t.row_no) FROM totals t WHERE t.file_id = c.file_id AND t.row_no > c.row_no) AS next_total
  FROM counts c WHERE n > 0
)
SELECT tenant_id, file_id, c0 AS compte, c2 AS libelle, row_no AS premiere_ligne,
  CASE WHEN next_total IS NOT NULL AND (next_key IS NULL OR next_total <= next_key) THEN next_total
       WHEN next_key IS NOT NULL THEN next_key - 1 ELSE row_no END AS derniere_ligne,
  n AS ecritures
FROM spans"""

EMPTY_ACCOUNT_SECTIONS_SQL = SECTIONS + """
SELECT tenant_id, file_id, row_no, c0 AS compte, 'Compte ' || c0 || ' sans transactions' AS message FROM counts WHERE n = 0"""

ACCOUNT_REJECTS_SQL = SECTIONS + """
SELECT tenant_id, file_id, row_no AS ligne, c0 AS col0, c1 AS col1, c2 AS col2, CASE
  WHEN dl AND length(c0) BETWEEN 4 AND 5 THEN 'col0 est une date mais col1 (code journal) est vide'
  WHEN dl AND length(c0) < 4 THEN 'col0 a ' || length(c0) || ' caractères (trop court pour une date)'
  WHEN dl AND length(c0) > 6 THEN 'col0 a ' || length(c0) || ' caractères (trop long pour une date)'
  WHEN c0 <> '' AND NOT dl THEN 'col0 n''est pas numérique'
  WHEN c0 = '' THEN 'col0 vide mais col2 remplie (ligne descriptive?)'
  ELSE 'structure non reconnue' END AS raison
FROM inside WHERE role = 'other' AND (c0 <> '' OR c2 <> '')"""

LIST_STATEMENTS = {
    "journal_code_extract": JOURNAL_CODE_EXTRACT_SQL,
    "journal_rejects": JOURNAL_REJECTS_SQL,
    "chart_extract": CHART_EXTRACT_SQL,
    "account_section_spans": ACCOUNT_SECTION_SPANS_SQL,
    "empty_account_sections": EMPTY_ACCOUNT_SECTIONS_SQL,
    "account_rejects": ACCOUNT_REJECTS_SQL,
}


# ---------------------------------------------------------------- per-file statistics


def folder_files(folder: str) -> str:
    """Drop files of one folder that have cells, with their sheet row count."""
    return f"""SELECT DISTINCT c.tenant_id, c.file_id, count(*) OVER (PARTITION BY c.file_id) AS lignes
  FROM workbook_cells c JOIN workbook_files f USING (file_id)
  WHERE f.batch_id IS NULL AND string_split(f.path, '/')[-2] = '{folder}'"""

def per_file(sql: str) -> str:
    """Row count per file of another statement."""
    return f"(SELECT file_id, count(*) AS n FROM ({sql}) GROUP BY file_id)"

ACCOUNT_LEDGER_STATS_SQL = f"""
SELECT f.tenant_id, f.file_id, f.lignes, coalesce(s.n, 0) AS sections, coalesce(e.n, 0) AS ecritures,
  coalesce(r.n, 0) AS ignorees, coalesce(x.n, 0) AS erreurs
FROM ({folder_files('gl_compte')}) f
LEFT JOIN {per_file(ACCOUNT_SECTION_SPANS_SQL)} s USING (file_id)
LEFT JOIN {per_file(ACCOUNT_LEDGER_EXTRACT_SQL)} e USING (file_id)
LEFT JOIN {per_file(ACCOUNT_REJECTS_SQL)} r USING (file_id)
LEFT JOIN {per_file(EMPTY_ACCOUNT_SECTIONS_SQL)} x USING (file_id)"""

JOURNAL_LIST_STATS_SQL = "WITH " + report_grid("code_journal") + "," + print_date(False) + f""",
ent AS (
  SELECT file_id, arg_min(c0, row_no) AS entite FROM g
  WHERE row_no < 10 AND c0 <> '' AND NOT starts_with(c0, '©') AND NOT contains(c0, 'Code') AND length(c0) < 50
  GROUP BY file_id
),
hdr AS (SELECT DISTINCT tenant_id, file_id FROM g WHERE row_no < 15 AND raw0 = 'Code')
SELECT h.tenant_id, h.file_id, coalesce(ent.entite, 'ENTREPRISE') AS entite, coalesce(pd.date_tirage, {RUN_DATE}) AS date_tirage,
  coalesce(c.n, 0) AS codes, coalesce(r.n, 0) AS ignorees,
  (CASE WHEN ent.entite IS NULL THEN 1 ELSE 0 END) + (CASE WHEN pd.date_tirage IS NULL THEN 1 ELSE 0 END) AS erreurs
FROM hdr h LEFT JOIN ent USING (file_id) LEFT JOIN pd USING (file_id)
LEFT JOIN {per_file(JOURNAL_CODE_EXTRACT_SQL)} c USING (file_id)
LEFT JOIN {per_file(JOURNAL_REJECTS_SQL)} r USING (file_id)"""

CHART_TYPE_COUNTS_SQL = "WITH " + report_grid("plan_comptable") + f""",
hdr AS (SELECT file_id, min(row_no) AS h FROM g WHERE row_no < 15 AND raw0 = 'Type' AND contains(lower(coalesce(raw1, '')), 'compte') GROUP BY file_id)
SELECT any_value(g.tenant_id) AS tenant_id, hdr.file_id,
  count(g.row_no) AS comptes, count(g.row_no) FILTER (WHERE g.c0 = 'Détail') AS detail,
  count(g.row_no) FILTER (WHERE g.c0 = 'Total') AS total
FROM hdr LEFT JOIN g ON g.file_id = hdr.file_id AND g.row_no >= hdr.h + 3 AND length(g.c1) >= 3
GROUP BY hdr.file_id"""

CHART_DISTRIBUTION_SQL = f"""
WITH c AS ({CHART_EXTRACT_SQL})
SELECT tenant_id, file_id, 'nature' AS axe, nature_compte AS libelle, count(*) AS n FROM c GROUP BY ALL
UNION ALL SELECT tenant_id, file_id, 'classe', classe, count(*) FROM c GROUP BY ALL
UNION ALL SELECT tenant_id, file_id, 'type', type, count(*) FROM c GROUP BY ALL"""

# Census of the nested account export: sections owning entries, entries,
# entries with a non-zero debit, and the sorted distinct accounts per file.
EXPORT_CENSUS_SQL = f"""
WITH e AS ({ACCOUNT_LEDGER_EXTRACT_SQL}),
s AS ({SECTIONS} SELECT file_id, count(*) AS sections FROM counts WHERE n > 0 GROUP BY file_id)
SELECT e.tenant_id, e.file_id, any_value(s.sections) AS sections, count(*) AS ecritures,
  count(*) FILTER (WHERE e.debit <> 0) AS debits_non_nuls, list_sort(list_distinct(list(e.numero_compte))) AS comptes
FROM e JOIN s USING (file_id) GROUP BY e.tenant_id, e.file_id"""

# The two ledger folders; the other two report folders are lists.
LEDGERS = "('gl_compte', 'gl_tiers')"

# One metadata row per print report, each value from its kind's rule or its default.
REPORT_METADATA_SQL = f"""
WITH mf AS (
  SELECT f.file_id, f.tenant_id, d.folder, d.file_type FROM workbook_files f
  JOIN drop_folders d ON d.folder = string_split(f.path, '/')[-2]
  WHERE f.batch_id IS NULL AND d.folder IN ('gl_compte', 'gl_tiers', 'code_journal', 'plan_comptable')
    AND f.file_id IN (SELECT file_id FROM workbook_cells)
),
g AS (
  SELECT c.file_id, c.row_no, c.cells, c.kinds, mf.folder, {trim('c.cells[1]')} AS c0
  FROM workbook_cells c JOIN mf USING (file_id) WHERE c.row_no <= 10
),
ent AS (
  SELECT file_id, arg_min(c0, row_no) AS entite FROM g
  WHERE row_no < 10 AND c0 <> '' AND CASE
    WHEN folder IN {LEDGERS} THEN NOT contains(c0, 'Date') AND NOT contains(c0, 'Impression') AND NOT contains(c0, '©')
    WHEN folder = 'code_journal' THEN NOT starts_with(c0, '©') AND NOT contains(c0, 'Code') AND length(c0) < 50
    ELSE NOT contains(c0, '©') AND NOT contains(c0, 'Type') AND length(c0) < 50 END
  GROUP BY file_id
),
pos AS (
  SELECT file_id, row_no,
    list_position(list_transform(cells, lambda x: contains(coalesce(x, ''), 'Période du')), true) AS p
  FROM g WHERE row_no < 10 AND folder IN {LEDGERS}
),
target AS (
  SELECT pos.file_id, pos.row_no, {trim('n.cells[pos.p + 1]')} AS t, n.kinds[pos.p + 1] AS k
  FROM pos JOIN g n ON n.file_id = pos.file_id AND n.row_no = pos.row_no + 1
  WHERE pos.p IS NOT NULL AND pos.p > 0
),
found AS (
  SELECT file_id, row_no,
    CASE WHEN k = 'd' AND t <> '' THEN substr(t, 1, 4) || substr(t, 6, 2)
         ELSE (CASE WHEN length(regexp_extract(t, '{PERIOD_RE}', 3)) = 2 THEN '20' ELSE '' END)
              || regexp_extract(t, '{PERIOD_RE}', 3) || regexp_extract(t, '{PERIOD_RE}', 2) END AS periode,
    CASE WHEN k = 'd' AND t <> '' THEN concat_ws('/', substr(t, 9, 2), substr(t, 6, 2), substr(t, 1, 4)) ELSE t END AS date_gl
  FROM target WHERE (k = 'd' AND t <> '') OR regexp_matches(t, '{PERIOD_RE}')
),
per AS (SELECT file_id, arg_max(periode, row_no) AS periode, arg_max(date_gl, row_no) AS date_gl FROM found GROUP BY file_id),
ppos AS (
  SELECT file_id, row_no, folder, cells, kinds,
    list_position(list_transform(cells, lambda x: contains(coalesce(x, ''), 'Date de tirage')), true) AS p
  FROM g WHERE row_no < 10 AND folder NOT IN {LEDGERS}
),
pt AS (SELECT file_id, row_no, folder, {trim('cells[p + 2]')} AS t, kinds[p + 2] AS k FROM ppos WHERE p IS NOT NULL AND p > 0),
pd AS (
  SELECT file_id, arg_max(CASE WHEN folder = 'plan_comptable' AND k = 'd'
                               THEN concat_ws('/', substr(t, 9, 2), substr(t, 6, 2), substr(t, 1, 4)) ELSE t END, row_no) AS date_tirage
  FROM pt WHERE t <> '' GROUP BY file_id
)
SELECT mf.tenant_id, mf.file_id, mf.file_type, coalesce(ent.entite, 'ENTREPRISE') AS entite,
  CASE WHEN mf.folder IN {LEDGERS} THEN coalesce(per.periode, '202412') END AS periode,
  CASE WHEN mf.folder IN {LEDGERS} THEN coalesce(per.date_gl, '31/12/2024') END AS date_gl,
  CASE WHEN mf.folder NOT IN {LEDGERS} THEN coalesce(pd.date_tirage, {RUN_DATE}) END AS date_tirage,
  ent.entite IS NULL OR (mf.folder IN {LEDGERS} AND per.file_id IS NULL)
    OR (mf.folder NOT IN {LEDGERS} AND pd.file_id IS NULL) AS defaulted
FROM mf LEFT JOIN ent USING (file_id) LEFT JOIN per USING (file_id) LEFT JOIN pd USING (file_id)"""

STATS_STATEMENTS = {
    "account_ledger_stats": ACCOUNT_LEDGER_STATS_SQL,
    "journal_list_stats": JOURNAL_LIST_STATS_SQL,
    "chart_type_counts": CHART_TYPE_COUNTS_SQL,
    "chart_distribution": CHART_DISTRIBUTION_SQL,
    "export_census": EXPORT_CENSUS_SQL,
    "report_metadata": REPORT_METADATA_SQL,
}


STATEMENTS = {**ACCOUNT_STATEMENTS, **PARTY_STATEMENTS, **LIST_STATEMENTS, **STATS_STATEMENTS}
