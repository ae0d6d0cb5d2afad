"""Jobs over the print reports of the drop folders.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning as C
from ledgerspark.operators import reports as R
from ledgerspark.sources import headed as H
from ledgerspark.sources import listing as L
from ledgerspark.sources.tables import Tables


def today_dmy() -> str:
    return _dt.date.today().strftime("%d/%m/%Y")


def folder_grid(t: Tables, folder: str) -> DataFrame:
    files = L.drop_files(t.files).filter(F.col("folder") == folder)
    return R.grid_of(t.cells, files)


# ---------------------------------------------------------------- account ledger


def parsed_account_ledgers(t: Tables, entity_default: str = R.DEFAULT_ENTITY, only: DataFrame | None = None) -> DataFrame:
    """Parsed account ledgers of the drop folders (optionally only the files
    whose ``file_id`` is listed in ``only``)."""
    grid = folder_grid(t, L.ACCOUNT_FOLDER)
    if only is not None:
        grid = R.grid_of(grid, only)
    return R.parse_account_ledger(grid, entity_default)


def account_ledger_extract(spark: SparkSession, root: str, entity_default: str = R.DEFAULT_ENTITY) -> DataFrame:
    """Typed entry rows of every account-ledger report in the drop folders."""
    return R.account_entries(parsed_account_ledgers(Tables(spark, root), entity_default)).drop("section_row")


def account_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every ignored row inside an account section, with the reason."""
    return R.account_rejects(parsed_account_ledgers(Tables(spark, root)))


def account_section_spans(spark: SparkSession, root: str) -> DataFrame:
    """First line, last line and entry count of each non-empty account section."""
    return R.account_sections(parsed_account_ledgers(Tables(spark, root))).filter(F.col("ecritures") > 0)


def empty_account_sections(spark: SparkSession, root: str) -> DataFrame:
    """Account headers that own no entry, as error messages."""
    sections = R.account_sections(parsed_account_ledgers(Tables(spark, root)))
    return sections.filter(F.col("ecritures") == 0).select(
        "tenant_id",
        "file_id",
        F.col("premiere_ligne").alias("row_no"),
        "compte",
        F.concat(F.lit("Compte "), F.col("compte"), F.lit(" sans transactions")).alias("message"),
    )


def account_ledger_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines, non-empty sections, entries, ignored rows and errors per report."""
    parsed = parsed_account_ledgers(Tables(spark, root))
    counts = R.section_entry_counts(parsed)
    per_section = counts.groupBy("file_id").agg(
        F.count_if(F.col("ecritures") > 0).alias("sections"),
        F.count_if(F.col("ecritures") == 0).alias("erreurs"),
    )
    rejected = (
        (F.col("role") == R.OTHER) & F.col("in_section") & ((F.col("c0") != "") | (F.col("c2") != ""))
    )
    per_file = parsed.groupBy("tenant_id", "file_id").agg(
        F.count(F.lit(1)).alias("lignes"),
        F.count_if((F.col("role") == R.ENTRY) & F.col("in_section")).alias("ecritures"),
        F.count_if(rejected).alias("ignorees"),
    )
    return per_file.join(per_section, "file_id", "left").select(
        "tenant_id",
        "file_id",
        "lignes",
        F.coalesce("sections", F.lit(0)).cast("bigint").alias("sections"),
        "ecritures",
        "ignorees",
        F.coalesce("erreurs", F.lit(0)).cast("bigint").alias("erreurs"),
    )


def account_row_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every account-ledger row: header, closer, entry or other."""
    return R.classify_account_rows(folder_grid(Tables(spark, root), L.ACCOUNT_FOLDER)).select("file_id", "row_no", "role")


def date_like_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each non-blank account-ledger first cell looks like a date or number."""
    g = R.with_cells(folder_grid(Tables(spark, root), L.ACCOUNT_FOLDER), (0,))
    return g.filter(F.col("c0") != "").select("file_id", "row_no", "c0", C.date_like(F.col("c0")).alias("date_like"))


def ledger_date_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Account-ledger first cells rewritten as dd/MM/yyyy by the ledger's rules."""
    g = R.with_cells(folder_grid(Tables(spark, root), L.ACCOUNT_FOLDER), (0,))
    return g.filter(F.col("c0") != "").select(
        "file_id", "row_no", "c0", C.normalize_ledger_date(F.col("c0")).alias("date")
    )


def party_date_normalize(spark: SparkSession, root: str, pivot: int = 50) -> DataFrame:
    """Party-ledger first cells read as dates (datetime cells or DDMMYY)."""
    g = R.with_cells(folder_grid(Tables(spark, root), L.PARTY_FOLDER), (0,), kinds=(0,))
    return g.filter(F.col("c0") != "").select(
        "file_id", "row_no", "c0", F.col("k0").alias("kind"),
        C.normalize_party_date(F.col("c0"), F.col("k0"), pivot).alias("date"),
    )


def _amount_cells(grid: DataFrame, positions) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(
                F.lit(p).cast("bigint").alias("colonne"),
                C.cell(F.col("cells"), p).alias("texte"),
                C.kind(F.col("kinds"), p).alias("kind"),
            )
            for p in positions
        ]
    )
    return grid.select("file_id", "row_no", F.inline(pairs)).filter(F.col("texte") != "")


def ledger_amount_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Printed amounts of account ledgers (columns 11, 14, 17) as decimals."""
    cells = _amount_cells(folder_grid(Tables(spark, root), L.ACCOUNT_FOLDER), (11, 14, 17))
    return cells.select("file_id", "row_no", "colonne", "texte", C.ledger_amount(F.col("texte")).alias("montant"))


def party_amount_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Amounts of party ledgers (columns 9, 11, 14) as decimals."""
    cells = _amount_cells(folder_grid(Tables(spark, root), L.PARTY_FOLDER), (9, 11, 14))
    return cells.select(
        "file_id", "row_no", "colonne", "texte", "kind", C.party_amount(F.col("texte"), F.col("kind")).alias("montant")
    )


def clean_text_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row with null cells as '' and surrounding white space removed."""
    cells = Tables(spark, root).cells
    return cells.select("tenant_id", "file_id", "row_no", C.clean_cells(F.col("cells")).alias("cells"))


def account_sections_nested(spark: SparkSession, root: str) -> DataFrame:
    """Entries nested under their section header occurrence, in sheet order."""
    entries = R.account_entries(parsed_account_ledgers(Tables(spark, root)))
    txn = F.struct("row_no", "date", "code_journal", "numero_piece", "libelle_ecriture", "debit", "credit", "solde")
    # Sections live inside one file, and the entries are already partitioned
    # by file, so this grouping adds no shuffle; each list is bounded by the
    # sheet's row limit.
    return entries.groupBy("tenant_id", "file_id", "section_row", "numero_compte", "libelle_compte", "periode").agg(
        F.array_sort(F.collect_list(txn)).alias("transactions")
    )


def export_census(spark: SparkSession, root: str) -> DataFrame:
    """Sections, entries, non-zero debits and accounts of each nested export."""
    nested = account_sections_nested(spark, root)
    return nested.groupBy("tenant_id", "file_id").agg(
        F.count(F.lit(1)).alias("sections"),
        F.sum(F.size("transactions")).cast("bigint").alias("ecritures"),
        F.sum(F.size(F.filter("transactions", lambda t: t["debit"] != 0))).cast("bigint").alias("debits_non_nuls"),
        F.array_sort(F.collect_set("numero_compte")).alias("comptes"),
    )


def account_ledger_recaps(spark: SparkSession, root: str) -> DataFrame:
    """A recap per account-ledger file: name, metadata, counts, rejects, errors."""
    t = Tables(spark, root)
    stats = account_ledger_stats(spark, root)
    parsed = parsed_account_ledgers(t)
    meta = parsed.groupBy("file_id").agg(
        F.first("entite").alias("entite"), F.first("periode").alias("periode"), F.first("date_gl").alias("date_gl")
    )
    rejects = (
        R.account_rejects(parsed)
        .groupBy("file_id")
        .agg(F.array_sort(F.collect_list(F.struct("ligne", "col0", "col1", "col2", "raison"))).alias("lignes_ignorees"))
    )
    empties = empty_account_sections(spark, root)
    messages = empties.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", "message"))), lambda s: s["message"]).alias("messages")
    )
    names = t.files.select("file_id", L.file_name(F.col("path")).alias("fichier"))
    return (
        stats.join(meta, "file_id", "left")
        .join(names, "file_id", "left")
        .join(rejects, "file_id", "left")
        .join(messages, "file_id", "left")
        .select(
            "tenant_id", "file_id", "fichier", "entite", "periode", "date_gl",
            "lignes", "sections", "ecritures", "ignorees", "erreurs",
            F.coalesce("lignes_ignorees", F.array().cast("array<struct<ligne:bigint,col0:string,col1:string,col2:string,raison:string>>")).alias("lignes_ignorees"),
            F.coalesce("messages", F.array().cast("array<string>")).alias("messages"),
        )
    )


# ---------------------------------------------------------------- party ledger


def drop_directory(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """Party directories of the drop folders, one row per (file, code)
    (optionally only the files whose ``file_id`` is listed in ``only``)."""
    grid = folder_grid(t, L.DIRECTORY_FOLDER)
    if only is not None:
        grid = R.grid_of(grid, only)
    return H.party_directory(grid, exact=True)


def party_directory_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every party directory file (drop or delivery), one row per party code."""
    t = Tables(spark, root)
    drop = drop_directory(t)
    delivered_files = L.delivery_files(t.files).filter(F.col("file_type") == "PLAN_TIERS")
    delivered = H.party_directory(R.grid_of(t.cells, delivered_files), exact=False)
    return drop.unionByName(delivered)


def party_entries(
    t: Tables,
    entity_default: str = R.DEFAULT_ENTITY,
    pivot: int = 50,
    only: DataFrame | None = None,
    pairing: DataFrame | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Party entries enriched from a directory: by default the tenant's newest
    one, or the ``directory_file_id`` that ``pairing`` gives each ledger
    ``file_id`` (optionally only for the files listed in ``only``). ``also``
    names further columns of ``party_raw_entries`` to keep."""
    grid = folder_grid(t, L.PARTY_FOLDER)
    if only is not None:
        grid = R.grid_of(grid, only)
    parsed = R.parse_party_ledger(grid, entity_default)
    raw = R.party_raw_entries(parsed, pivot)
    if pairing is None:
        pairing = L.directory_pairing(t.files).filter(F.col("status") == "PAIRED")
    used = pairing.select(F.col("directory_file_id").alias("file_id"))
    return R.enrich_parties(raw, pairing, drop_directory(t, only=used), also)


def party_ledger_extract(spark: SparkSession, root: str, entity_default: str = R.DEFAULT_ENTITY) -> DataFrame:
    """Party entries of every party-ledger report, enriched from the directory."""
    return party_entries(Tables(spark, root), entity_default).drop("section_row", "directory_file_id")


def party_row_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every party-ledger row: header, closer, entry or other."""
    return R.classify_party_rows(folder_grid(Tables(spark, root), L.PARTY_FOLDER)).select("file_id", "row_no", "role")


def party_ledger_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines, parties with entries, entries and directory keys per report."""
    t = Tables(spark, root)
    pairing = L.directory_pairing(t.files).filter(F.col("status") == "PAIRED")
    grid = R.grid_of(t.cells, pairing)
    parsed = R.parse_party_ledger(grid)
    per_file = parsed.groupBy("tenant_id", "file_id").agg(
        F.count(F.lit(1)).alias("lignes"),
        F.count_distinct(F.when((F.col("role") == R.ENTRY) & F.col("in_section"), F.col("section_row"))).alias("tiers"),
        F.count_if((F.col("role") == R.ENTRY) & F.col("in_section")).alias("ecritures"),
    )
    keys = drop_directory(t).groupBy(F.col("file_id").alias("directory_file_id")).agg(F.count(F.lit(1)).alias("cles_annuaire"))
    return (
        per_file.join(pairing.select("file_id", "directory_file_id"), "file_id", "inner")
        .join(keys, "directory_file_id", "left")
        .select(
            "tenant_id", "file_id", "lignes", "tiers", "ecritures",
            F.coalesce("cles_annuaire", F.lit(0)).cast("bigint").alias("cles_annuaire"),
        )
    )


# ---------------------------------------------------------------- journal lists


def parsed_journal_lists(t: Tables, run_date: str | None = None, only: DataFrame | None = None) -> DataFrame:
    grid = folder_grid(t, L.JOURNAL_FOLDER)
    if only is not None:
        grid = R.grid_of(grid, only)
    return R.parse_journal_list(grid, run_date or today_dmy())


def journal_code_extract(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Journal codes of every journal-list report in the drop folders."""
    return R.journal_codes(parsed_journal_lists(Tables(spark, root), run_date))


def journal_rejects(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Legend rows and label-less rows of the journal lists."""
    return R.journal_rejects(parsed_journal_lists(Tables(spark, root), run_date))


def journal_list_stats(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Entity, print date and counts of codes, rejects and defaults per list."""
    parsed = parsed_journal_lists(Tables(spark, root), run_date).filter(F.col("header_row").isNotNull())
    return parsed.groupBy("tenant_id", "file_id").agg(
        F.first("entite").alias("entite"),
        F.first("date_tirage").alias("date_tirage"),
        F.count_if(F.col("status") == "code").alias("codes"),
        F.count_if(F.col("status").isin("legend", "missing_label")).alias("ignorees"),
        (
            F.first((~F.col("entite_found")).cast("bigint")) + F.first((~F.col("print_date_found")).cast("bigint"))
        ).alias("erreurs"),
    )


# ---------------------------------------------------------------- charts


def parsed_charts(t: Tables, run_date: str | None = None, only: DataFrame | None = None) -> DataFrame:
    grid = folder_grid(t, L.CHART_FOLDER)
    if only is not None:
        grid = R.grid_of(grid, only)
    return R.parse_chart(grid, run_date or today_dmy())


def chart_extract(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Chart of accounts of every chart report, with account class."""
    return R.chart_accounts(parsed_charts(Tables(spark, root), run_date)).drop("type_imprime")


def chart_type_counts(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """All, detail and total accounts of each chart, by the type as printed."""
    parsed = parsed_charts(Tables(spark, root), run_date).filter(F.col("header_row").isNotNull())
    kept = F.col("kept")
    return parsed.groupBy("tenant_id", "file_id").agg(
        F.count_if(kept).alias("comptes"),
        F.count_if(kept & (F.col("c0") == R.DETAIL_TYPE)).alias("detail"),
        F.count_if(kept & (F.col("c0") == R.TOTAL_TYPE)).alias("total"),
    )


def chart_distribution(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Accounts of each chart counted by nature, by class and by type."""
    accounts = chart_extract(spark, root, run_date)
    axes = F.array(
        F.struct(F.lit("nature").alias("axe"), F.col("nature_compte").alias("libelle")),
        F.struct(F.lit("classe").alias("axe"), F.col("classe").alias("libelle")),
        F.struct(F.lit("type").alias("axe"), F.col("type").alias("libelle")),
    )
    return (
        accounts.select("tenant_id", "file_id", F.inline(axes))
        .groupBy("tenant_id", "file_id", "axe", "libelle")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def account_classes(spark: SparkSession, root: str) -> DataFrame:
    """Accounting class of each tenant account of the chart dimension."""
    dims = Tables(spark, root).chart_dim_rows
    return dims.select("tenant_id", "compte").distinct().withColumn("classe", C.account_class(F.col("compte")))


# ---------------------------------------------------------------- metadata


def report_metadata(spark: SparkSession, root: str, entity_default: str = R.DEFAULT_ENTITY, run_date: str | None = None) -> DataFrame:
    """Entity, period and report date, or print date, of every print report."""
    t = Tables(spark, root)
    run_date = run_date or today_dmy()
    routes = t.drop_folders.select("folder", "file_type")
    files = L.drop_files(t.files).filter(F.col("folder").isin(*L.REPORT_FOLDERS)).select("file_id", "folder")
    # Titles and dates stand in rows 0 to 10 of a sheet.
    grid = R.grid_of(t.cells.filter(F.col("row_no") <= 10), files)
    ledgers = grid.join(files.filter(F.col("folder").isin(L.ACCOUNT_FOLDER, L.PARTY_FOLDER)), "file_id", "left_semi")
    ledgers = R.with_period(R.with_entity(ledgers, R._ledger_entity_ok, entity_default), R.DEFAULT_PERIOD, R.DEFAULT_REPORT_DATE)
    ledger_meta = ledgers.groupBy("tenant_id", "file_id").agg(
        F.first("entite").alias("entite"),
        F.first("periode").alias("periode"),
        F.first("date_gl").alias("date_gl"),
        F.lit(None).cast("string").alias("date_tirage"),
        F.first(~(F.col("entite_found") & F.col("period_found"))).alias("defaulted"),
    )
    journals = grid.join(files.filter(F.col("folder") == L.JOURNAL_FOLDER), "file_id", "left_semi")
    journals = R.with_print_date(R.with_entity(journals, R._journal_entity_ok, entity_default), False, run_date)
    charts = grid.join(files.filter(F.col("folder") == L.CHART_FOLDER), "file_id", "left_semi")
    charts = R.with_print_date(R.with_entity(charts, R._chart_entity_ok, entity_default), True, run_date)
    list_meta = journals.unionByName(charts).groupBy("tenant_id", "file_id").agg(
        F.first("entite").alias("entite"),
        F.lit(None).cast("string").alias("periode"),
        F.lit(None).cast("string").alias("date_gl"),
        F.first("date_tirage").alias("date_tirage"),
        F.first(~(F.col("entite_found") & F.col("print_date_found"))).alias("defaulted"),
    )
    meta = ledger_meta.unionByName(list_meta)
    return (
        meta.join(files, "file_id", "inner")
        .join(F.broadcast(routes), "folder", "left")
        .select("tenant_id", "file_id", "file_type", "entite", "periode", "date_gl", "date_tirage", "defaulted")
    )


# ---------------------------------------------------------------- catalog documents

CATALOG_ITEM = "array<struct<code:string,intitule:string,type:string,extra:string>>"


def catalog_json_export(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """One document per journal list or chart: metadata, items and statistics."""
    t = Tables(spark, root)
    journals = parsed_journal_lists(t, run_date).filter(F.col("header_row").isNotNull())
    j_items = R.journal_codes(journals).groupBy("file_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_no", "code_journal", "intitule_journal", "type", "compte_tresorerie"))),
            lambda s: F.struct(
                s["code_journal"].alias("code"), s["intitule_journal"].alias("intitule"),
                s["type"].alias("type"), s["compte_tresorerie"].alias("extra"),
            ),
        ).alias("items")
    )
    j_stats = journal_list_stats(spark, root, run_date).select(
        "file_id", "entite", "date_tirage",
        F.create_map(
            F.lit("codes"), F.col("codes"), F.lit("ignorees"), F.col("ignorees"), F.lit("erreurs"), F.col("erreurs")
        ).alias("statistiques"),
    )
    journal_docs = j_items.join(j_stats, "file_id").select(
        "file_id", F.lit("journaux").alias("kind"), "entite", "date_tirage", "items", "statistiques"
    )
    accounts = chart_extract(spark, root, run_date)
    c_items = accounts.groupBy("file_id").agg(
        F.first("entite").alias("entite"),
        F.first("date_tirage").alias("date_tirage"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_no", "compte", "intitule_compte", "type", "nature_compte"))),
            lambda s: F.struct(
                s["compte"].alias("code"), s["intitule_compte"].alias("intitule"),
                s["type"].alias("type"), s["nature_compte"].alias("extra"),
            ),
        ).alias("items"),
    )
    counts = chart_type_counts(spark, root, run_date).select(
        "file_id",
        F.array(
            F.struct(F.lit("total").alias("k"), F.col("comptes").alias("v")),
            F.struct(F.lit("detail").alias("k"), F.col("detail").alias("v")),
            F.struct(F.lit("total_comptes").alias("k"), F.col("total").alias("v")),
        ).alias("_base"),
    )
    dist = chart_distribution(spark, root, run_date).groupBy("file_id").agg(
        F.collect_list(F.struct(F.concat(F.col("axe"), F.lit(":"), F.col("libelle")).alias("k"), F.col("n").alias("v"))).alias("_dist")
    )
    chart_docs = (
        c_items.join(counts, "file_id")
        .join(dist, "file_id", "left")
        .select(
            "file_id", F.lit("comptes").alias("kind"), "entite", "date_tirage", "items",
            F.map_from_entries(F.concat(F.col("_base"), F.coalesce(F.col("_dist"), F.array().cast("array<struct<k:string,v:bigint>>")))).alias(
                "statistiques"
            ),
        )
    )
    return journal_docs.unionByName(chart_docs)


# SQL statement of the same result, used to check the job.
ACCOUNT_CLASSES_SQL = """
SELECT DISTINCT tenant_id, compte,
  CASE substr(compte, 1, 1)
    WHEN '1' THEN 'Classe 1 - Capitaux' WHEN '2' THEN 'Classe 2 - Immobilisations'
    WHEN '3' THEN 'Classe 3 - Stocks' WHEN '4' THEN 'Classe 4 - Tiers'
    WHEN '5' THEN 'Classe 5 - Trésorerie' WHEN '6' THEN 'Classe 6 - Charges'
    WHEN '7' THEN 'Classe 7 - Produits' WHEN '8' THEN 'Classe 8 - Comptes spéciaux'
    WHEN '9' THEN 'Classe 9 - Analytique' ELSE 'Autre' END AS classe
FROM chart_dim_rows
"""
