"""Parse print-formatted report grids into typed rows.

A report is a sheet whose meaning depends on row order: a header row opens
an account or party section, entries follow, a total row closes it. All of
that is expressed as window functions over one partitioning of the grid by
``file_id`` ordered by ``row_no``. A sheet holds at most 1,048,576 rows, so
a window partition is bounded however large a tenant is, and every window,
per-file aggregate and per-section aggregate below reuses that one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning as C

DEFAULT_ENTITY = "ENTREPRISE"
DEFAULT_PERIOD = "202412"
DEFAULT_REPORT_DATE = "31/12/2024"

HEADER, CLOSER, ENTRY, OTHER = "header", "closer", "entry", "other"


def by_file() -> Window:
    """Rows of one sheet in sheet order."""
    return Window.partitionBy("file_id").orderBy("row_no")


def whole_file() -> Window:
    return by_file().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def up_to_row() -> Window:
    return by_file().rowsBetween(Window.unboundedPreceding, Window.currentRow)


PERIOD_MARK = "Période du"
PRINT_DATE_MARK = "Date de tirage"
PERIOD_RE = r"(\d{2})/(\d{2})/(\d{2,4})"

# Cell positions of each layout (0-based columns of the sheet).
ACCOUNT_CELLS = (0, 1, 2, 5, 11, 14, 17)
PARTY_CELLS = (0, 1, 2, 3, 4, 6, 7, 9, 11, 14)
JOURNAL_CELLS = (0, 1, 6, 8)
CHART_CELLS = (0, 1, 4, 14)


def grid_of(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the grids of the given files (``files`` has ``file_id``)."""
    return cells.join(files.select("file_id").distinct(), "file_id", "left_semi")


def with_cells(grid: DataFrame, positions, kinds=()) -> DataFrame:
    """Add cleaned text ``cN`` for each position and kind ``kN`` where asked."""
    cols = {f"c{i}": C.cell(F.col("cells"), i) for i in positions}
    cols.update({f"k{i}": C.kind(F.col("kinds"), i) for i in kinds})
    return grid.withColumns(cols)


def with_head_cells(grid: DataFrame) -> DataFrame:
    """Keep the cell arrays of rows 0-14 only. Titles, dates and column headers
    stand there; the other rows go through shuffles with their named cells."""
    head = F.col("row_no") < 15
    return grid.withColumns({c: F.when(head, F.col(c)) for c in ("cells", "kinds")})


def _first_cell_containing(cells: Column, text: str) -> Column:
    """1-based position of the first cell containing ``text``; 0 when none."""
    return F.array_position(F.transform(cells, lambda x: F.coalesce(x, F.lit("")).contains(text)), True)


# ---------------------------------------------------------------- metadata


def with_entity(grid: DataFrame, entity_ok, entity_default: str) -> DataFrame:
    """Add ``entite``: the first acceptable non-blank c0 of rows 0-9, else the
    default (``entite_found`` tells whether one was found)."""
    c0 = C.cell(F.col("cells"), 0)
    candidate = F.when((F.col("row_no") < 10) & (c0 != "") & entity_ok(c0), c0)
    found = F.first(candidate, ignorenulls=True).over(whole_file())
    return (
        grid.withColumn("_entite", found)
        .withColumn("entite", F.coalesce(F.col("_entite"), F.lit(entity_default)))
        .withColumn("entite_found", F.col("_entite").isNotNull())
        .drop("_entite")
    )


def with_period(grid: DataFrame, period_default: str, date_default: str) -> DataFrame:
    """Add ``periode`` and ``date_gl`` read one down and one right of the
    first 'Période du' cell of rows 0-9; the last row that succeeds wins.
    A datetime cell is accepted."""
    pos = _first_cell_containing(F.col("cells"), PERIOD_MARK)
    # Only rows 1-10 can hold the value, so only their cells are carried up
    # one row; the other rows of the sheet carry nulls instead of a copy.
    head = F.col("row_no") <= 10
    g = (
        grid.withColumn("_pos", pos)
        .withColumn("_nc", F.lead(F.when(head, F.col("cells"))).over(by_file()))
        .withColumn("_nk", F.lead(F.when(head, F.col("kinds"))).over(by_file()))
        .withColumn("_nr", F.lead("row_no").over(by_file()))
    )
    target = C.clean_text(F.get(F.col("_nc"), F.col("_pos")))
    target_kind = F.get(F.col("_nk"), F.col("_pos"))
    year = F.regexp_extract(target, PERIOD_RE, 3)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    looked = (F.col("row_no") < 10) & (F.col("_pos") > 0) & (F.col("_nr") == F.col("row_no") + 1)
    as_datetime = looked & (target_kind == "d") & (target != "")
    as_text = looked & ~as_datetime & (F.regexp_extract(target, PERIOD_RE, 0) != "")
    found = F.when(
        as_datetime,
        F.struct(C.datetime_cell_to_period(target).alias("p"), C.datetime_cell_to_dmy(target).alias("d")),
    ).when(
        as_text,
        F.struct(F.concat(full_year, F.regexp_extract(target, PERIOD_RE, 2)).alias("p"), target.alias("d")),
    )
    g = g.withColumn("_period", F.last(found, ignorenulls=True).over(whole_file()))
    return (
        g.withColumn("periode", F.coalesce(F.col("_period.p"), F.lit(period_default)))
        .withColumn("date_gl", F.coalesce(F.col("_period.d"), F.lit(date_default)))
        .withColumn("period_found", F.col("_period").isNotNull())
        .drop("_pos", "_nc", "_nk", "_nr", "_period")
    )


def with_print_date(grid: DataFrame, format_datetime: bool, default_date: str) -> DataFrame:
    """Add ``date_tirage``: the cell two right of 'Date de tirage' in rows
    0-9, the last non-empty one winning; datetimes optionally as dd/MM/yyyy."""
    pos = _first_cell_containing(F.col("cells"), PRINT_DATE_MARK)
    target = C.clean_text(F.get(F.col("cells"), pos + 1))
    target_kind = F.get(F.col("kinds"), pos + 1)
    value = target
    if format_datetime:
        value = F.when(target_kind == "d", C.datetime_cell_to_dmy(target)).otherwise(target)
    candidate = F.when((F.col("row_no") < 10) & (pos > 0) & (target != ""), value)
    found = F.last(candidate, ignorenulls=True).over(whole_file())
    return (
        grid.withColumn("_dt", found)
        .withColumn("date_tirage", F.coalesce(F.col("_dt"), F.lit(default_date)))
        .withColumn("print_date_found", F.col("_dt").isNotNull())
        .drop("_dt")
    )


def _ledger_entity_ok(c0: Column) -> Column:
    return ~c0.contains("Date") & ~c0.contains("Impression") & ~c0.contains("©")


def _journal_entity_ok(c0: Column) -> Column:
    return ~c0.startswith("©") & ~c0.contains("Code") & (F.length(c0) < 50)


def _chart_entity_ok(c0: Column) -> Column:
    return ~c0.contains("©") & ~c0.contains("Type") & (F.length(c0) < 50)


# ---------------------------------------------------------------- sections


def with_sections(classified: DataFrame) -> DataFrame:
    """Carry the latest boundary down: a row is inside a section exactly when
    the latest header-or-closer at or before it is a header. Adds the
    section's header row and its code (c0) and label (c2)."""
    boundary = F.col("role").isin(HEADER, CLOSER)
    mark = F.when(
        boundary,
        F.struct(
            F.col("row_no").alias("row"),
            (F.col("role") == HEADER).alias("open"),
            F.col("c0").alias("code"),
            F.col("c2").alias("label"),
        ),
    )
    g = classified.withColumn("_sec", F.last(mark, ignorenulls=True).over(up_to_row()))
    inside = F.coalesce(F.col("_sec.open"), F.lit(False))
    return (
        g.withColumn("in_section", inside)
        .withColumn("section_row", F.when(inside, F.col("_sec.row")))
        .withColumn("section_code", F.when(inside, F.col("_sec.code")))
        .withColumn("section_label", F.when(inside, F.col("_sec.label")))
        .drop("_sec")
    )


def with_next_boundary(sectioned: DataFrame) -> DataFrame:
    """Boundary rows only, each with the next boundary row after it."""
    b = sectioned.filter(F.col("role").isin(HEADER, CLOSER))
    nxt = F.lead(F.struct(F.col("row_no").alias("row"), F.col("c2").contains("Total").alias("total"))).over(by_file())
    return b.withColumn("next_boundary", nxt)


# ---------------------------------------------------------------- account ledger


def classify_account_rows(grid: DataFrame) -> DataFrame:
    """Tag each account-ledger row as header, closer, entry or other.

    key: c0 date-like, 6 characters, c1 blank. header: key and a label in c2
    without 'Total'. closer: key, or c2 containing 'Total'. entry: c1 set,
    c0 date-like and either 4-8 digits or containing '-' or '/'.
    """
    g = with_cells(grid, ACCOUNT_CELLS)
    c0, c1, c2 = F.col("c0"), F.col("c1"), F.col("c2")
    dl = C.date_like(c0)
    key = dl & (F.length(c0) == 6) & (c1 == "")
    role = (
        F.when(key & (c2 != "") & ~c2.contains("Total"), F.lit(HEADER))
        .when(key | c2.contains("Total"), F.lit(CLOSER))
        .when((c1 != "") & dl & (c0.rlike(r"^[0-9]{4,8}$") | c0.contains("-") | c0.contains("/")), F.lit(ENTRY))
        .otherwise(F.lit(OTHER))
    )
    return g.withColumn("date_like", dl).withColumn("role", role)


def parse_account_ledger(
    grid: DataFrame,
    entity_default: str = DEFAULT_ENTITY,
    period_default: str = DEFAULT_PERIOD,
    date_default: str = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Classified, sectioned account-ledger rows with report metadata."""
    g = with_entity(with_head_cells(classify_account_rows(grid)), _ledger_entity_ok, entity_default)
    return with_sections(with_period(g, period_default, date_default))


def account_entries(parsed: DataFrame) -> DataFrame:
    """Typed entry rows of parsed account ledgers."""
    return parsed.filter((F.col("role") == ENTRY) & F.col("in_section")).select(
        "tenant_id",
        "file_id",
        "row_no",
        F.col("section_code").alias("numero_compte"),
        F.col("section_label").alias("libelle_compte"),
        "periode",
        "date_gl",
        "entite",
        F.col("section_code").alias("compte"),
        C.normalize_ledger_date(F.col("c0")).alias("date"),
        F.col("c1").alias("code_journal"),
        F.col("c2").alias("numero_piece"),
        F.col("c5").alias("libelle_ecriture"),
        C.ledger_amount(F.col("c11")).alias("debit"),
        C.ledger_amount(F.col("c14")).alias("credit"),
        C.ledger_amount(F.col("c17")).alias("solde"),
        F.col("section_row"),
    )


def account_rejects(parsed: DataFrame) -> DataFrame:
    """Explain each ignored row inside an open account section."""
    c0, c2 = F.col("c0"), F.col("c2")
    n = F.length(c0)
    reason = (
        F.when(F.col("date_like") & n.between(4, 5), F.lit("col0 est une date mais col1 (code journal) est vide"))
        .when(F.col("date_like") & (n < 4), F.format_string("col0 a %d caractères (trop court pour une date)", n))
        .when(F.col("date_like") & (n > 6), F.format_string("col0 a %d caractères (trop long pour une date)", n))
        .when((c0 != "") & ~F.col("date_like"), F.lit("col0 n'est pas numérique"))
        .when(c0 == "", F.lit("col0 vide mais col2 remplie (ligne descriptive?)"))
        .otherwise(F.lit("structure non reconnue"))
    )
    return parsed.filter((F.col("role") == OTHER) & F.col("in_section") & ((c0 != "") | (c2 != ""))).select(
        "tenant_id",
        "file_id",
        F.col("row_no").alias("ligne"),
        c0.alias("col0"),
        F.col("c1").alias("col1"),
        c2.alias("col2"),
        reason.alias("raison"),
    )


def section_entry_counts(parsed: DataFrame) -> DataFrame:
    """Entry count of every section header occurrence (zero included)."""
    return (
        parsed.filter(F.col("in_section"))
        .groupBy("file_id", "section_row")
        .agg(F.count_if(F.col("role") == ENTRY).alias("ecritures"))
    )


def account_sections(parsed: DataFrame) -> DataFrame:
    """One row per account header occurrence with its span and entry count.

    The span ends on the next boundary when that row has 'Total' in c2, on the
    row before it otherwise, and stays on the header at the end of the sheet.
    """
    headers = with_next_boundary(parsed).filter(F.col("role") == HEADER)
    nb = F.col("next_boundary")
    last_line = (
        F.when(nb.isNull(), F.col("row_no")).when(nb["total"], nb["row"]).otherwise(nb["row"] - 1)
    )
    counts = section_entry_counts(parsed).withColumnRenamed("section_row", "row_no")
    return headers.join(counts, ["file_id", "row_no"], "left").select(
        "tenant_id",
        "file_id",
        F.col("c0").alias("compte"),
        F.col("c2").alias("libelle"),
        F.col("row_no").alias("premiere_ligne"),
        last_line.alias("derniere_ligne"),
        F.coalesce(F.col("ecritures"), F.lit(0)).cast("bigint").alias("ecritures"),
    )


# ---------------------------------------------------------------- party ledger


def classify_party_rows(grid: DataFrame) -> DataFrame:
    """Tag each party-ledger row as header, closer, entry or other.

    key: c0 not a datetime, made of digits and capitals, c1 blank. header:
    key and a name in c2 without 'Total'. closer: key, or 'Total' in c3.
    entry: c0 a datetime cell or exactly six digits.
    """
    g = with_cells(grid, PARTY_CELLS, kinds=(0, 7, 9, 11, 14))
    c0, c1, c2, c3 = F.col("c0"), F.col("c1"), F.col("c2"), F.col("c3")
    key = (F.col("k0") != "d") & c0.rlike(r"^[0-9A-Z]+$") & (c1 == "")
    role = (
        F.when(key & (c2 != "") & ~c2.contains("Total"), F.lit(HEADER))
        .when(key | c3.contains("Total"), F.lit(CLOSER))
        .when((F.col("k0") == "d") | c0.rlike(r"^[0-9]{6}$"), F.lit(ENTRY))
        .otherwise(F.lit(OTHER))
    )
    return g.withColumn("role", role)


def with_party_sections(classified: DataFrame) -> DataFrame:
    """Sections of the party ledger: header code c0, name c2, control c3."""
    boundary = F.col("role").isin(HEADER, CLOSER)
    mark = F.when(
        boundary,
        F.struct(
            F.col("row_no").alias("row"),
            (F.col("role") == HEADER).alias("open"),
            F.col("c0").alias("code"),
            F.col("c2").alias("label"),
            F.col("c3").alias("control"),
        ),
    )
    g = classified.withColumn("_sec", F.last(mark, ignorenulls=True).over(up_to_row()))
    inside = F.coalesce(F.col("_sec.open"), F.lit(False))
    return (
        g.withColumn("in_section", inside)
        .withColumn("section_row", F.when(inside, F.col("_sec.row")))
        .withColumn("section_code", F.when(inside, F.col("_sec.code")))
        .withColumn("section_label", F.when(inside, F.col("_sec.label")))
        .withColumn("section_control", F.when(inside, F.col("_sec.control")))
        .drop("_sec")
    )


def parse_party_ledger(
    grid: DataFrame,
    entity_default: str = DEFAULT_ENTITY,
    period_default: str = DEFAULT_PERIOD,
    date_default: str = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Classified, sectioned party-ledger rows with report metadata."""
    g = with_entity(with_head_cells(classify_party_rows(grid)), _ledger_entity_ok, entity_default)
    return with_party_sections(with_period(g, period_default, date_default))


def party_raw_entries(parsed: DataFrame, pivot: int = 50) -> DataFrame:
    """Party entries before enrichment from the directory."""
    return parsed.filter((F.col("role") == ENTRY) & F.col("in_section")).select(
        "tenant_id",
        "file_id",
        "row_no",
        F.col("section_row"),
        F.col("section_code").alias("compte_tiers"),
        F.col("section_label").alias("header_name"),
        F.col("section_control").alias("header_control"),
        "periode",
        "date_gl",
        "entite",
        C.normalize_party_date(F.col("c0"), F.col("k0"), pivot).alias("date"),
        F.col("c1").alias("code_journal"),
        F.col("c2").alias("numero_piece"),
        F.col("c4").alias("libelle_ecriture"),
        C.party_amount(F.col("c9"), F.col("k9")).alias("debit"),
        C.party_amount(F.col("c11"), F.col("k11")).alias("credit"),
        C.party_amount(F.col("c14"), F.col("k14")).alias("solde"),
        F.col("periode").alias("report_period"),
        F.col("c6").alias("matching_letters"),
        C.due_date(F.col("c7"), F.col("k7")).alias("due_date"),
    )


UNKNOWN_PARTY_TYPE = "Non défini"


def enrich_parties(raw: DataFrame, pairing: DataFrame, directory: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Attach directory values to party entries.

    ``pairing`` maps a ledger ``file_id`` to its ``directory_file_id``;
    ``directory`` has one row per ``(file_id, compte_tiers)``. A hit takes the
    directory's four values, even blank ones; a miss takes 'Non défini', the
    header's name and control account, and the report period. ``also`` names
    further columns of ``raw`` to keep.
    """
    d = directory.select(
        F.col("file_id").alias("directory_file_id"),
        "compte_tiers",
        F.col("type").alias("_d_type"),
        F.col("intitule_du_tiers").alias("_d_name"),
        F.col("centralisateur").alias("_d_control"),
        F.col("periode").alias("_d_periode"),
        F.lit(True).alias("_hit"),
    )
    paired = raw.join(pairing.select("file_id", "directory_file_id"), "file_id", "inner")
    j = paired.join(d, ["directory_file_id", "compte_tiers"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        "tenant_id",
        "file_id",
        "row_no",
        "compte_tiers",
        F.when(hit, F.col("_d_type")).otherwise(F.lit(UNKNOWN_PARTY_TYPE)).alias("type"),
        F.when(hit, F.col("_d_name")).otherwise(F.col("header_name")).alias("intitule_du_tiers"),
        F.when(hit, F.col("_d_control")).otherwise(F.col("header_control")).alias("centralisateur"),
        F.when(hit, F.col("_d_periode")).otherwise(F.col("periode")).alias("periode"),
        "date_gl",
        "entite",
        F.col("compte_tiers").alias("compte"),
        "date",
        "code_journal",
        "numero_piece",
        "libelle_ecriture",
        "debit",
        "credit",
        "solde",
        "section_row",
        "directory_file_id",
        *also,
    )


# ---------------------------------------------------------------- journal list


def _header_row(condition: Column) -> Column:
    """Row number of the first row of rows 0-14 meeting ``condition``."""
    return F.min(F.when((F.col("row_no") < 15) & condition, F.col("row_no"))).over(whole_file())


def parse_journal_list(grid: DataFrame, run_date: str, entity_default: str = DEFAULT_ENTITY) -> DataFrame:
    """Journal-list rows with metadata, header row and a row status.

    ``status`` is 'code' for an output row, 'legend' or 'missing_label' for a
    reject, and null for rows that are skipped silently.
    """
    g = with_entity(with_head_cells(with_cells(grid, JOURNAL_CELLS)), _journal_entity_ok, entity_default)
    g = with_print_date(g, format_datetime=False, default_date=run_date)
    g = g.withColumn("header_row", _header_row(F.get(F.col("cells"), 0) == "Code"))
    code, label = F.col("c0"), F.col("c1")
    is_data = F.col("header_row").isNotNull() & (F.col("row_no") >= F.col("header_row") + 3)
    legend = code.startswith("=") | code.contains("C.L") | code.contains("Som") | code.contains("Rap") | (F.length(code) > 10)
    status = (
        F.when(~is_data | (code == ""), F.lit(None).cast("string"))
        .when(legend, F.lit("legend"))
        .when(label == "", F.lit("missing_label"))
        .otherwise(F.lit("code"))
    )
    return g.withColumn("status", status)


JOURNAL_REASONS = {"legend": "Ligne de légende ou invalide", "missing_label": "Code ou intitulé manquant"}


def journal_codes(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "code").select(
        "tenant_id",
        "file_id",
        "row_no",
        F.col("c0").alias("code_journal"),
        F.col("c1").alias("intitule_journal"),
        F.col("c6").alias("type"),
        F.col("c8").alias("compte_tresorerie"),
        "entite",
        "date_tirage",
    )


def journal_rejects(parsed: DataFrame) -> DataFrame:
    reason = F.when(F.col("status") == "legend", F.lit(JOURNAL_REASONS["legend"])).otherwise(
        F.lit(JOURNAL_REASONS["missing_label"])
    )
    return parsed.filter(F.col("status").isin("legend", "missing_label")).select(
        "tenant_id",
        "file_id",
        F.col("row_no").alias("ligne"),
        F.col("c0").alias("code"),
        F.col("c1").alias("intitule"),
        reason.alias("raison"),
    )


# ---------------------------------------------------------------- chart of accounts

DETAIL_TYPE = "Détail"
TOTAL_TYPE = "Total"
NO_NATURE = "Aucune"


def parse_chart(grid: DataFrame, run_date: str, entity_default: str = DEFAULT_ENTITY) -> DataFrame:
    """Chart rows with metadata, header row and a ``kept`` flag."""
    g = with_entity(with_head_cells(with_cells(grid, CHART_CELLS)), _chart_entity_ok, entity_default)
    g = with_print_date(g, format_datetime=True, default_date=run_date)
    is_header = (F.get(F.col("cells"), 0) == "Type") & F.lower(F.coalesce(F.get(F.col("cells"), 1), F.lit(""))).contains(
        "compte"
    )
    g = g.withColumn("header_row", _header_row(is_header))
    is_data = F.col("header_row").isNotNull() & (F.col("row_no") >= F.col("header_row") + 3)
    return g.withColumn("kept", is_data & (F.length(F.col("c1")) >= 3))


def chart_accounts(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kept")).select(
        "tenant_id",
        "file_id",
        "row_no",
        F.col("c1").alias("compte"),
        F.when(F.col("c0") == "", F.lit(DETAIL_TYPE)).otherwise(F.col("c0")).alias("type"),
        F.col("c4").alias("intitule_compte"),
        F.when(F.col("c14") == "", F.lit(NO_NATURE)).otherwise(F.col("c14")).alias("nature_compte"),
        C.account_class(F.col("c1")).alias("classe"),
        "entite",
        "date_tirage",
        F.col("c0").alias("type_imprime"),
    )
