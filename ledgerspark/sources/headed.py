"""Headed tables: sheets whose first row names the columns.

Values are always read as text, so '001' stays '001'. What the header tells
(column positions) is spread to the rows of its file with a window over the
grid's ``file_id`` partitioning, so no extra shuffle or join with a header
table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.cleaning import clean_cells, clean_text


def _whole_file() -> Window:
    return Window.partitionBy("file_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def non_blank_row(cells: Column) -> Column:
    return F.exists(cells, lambda x: clean_text(x) != "")


def headed_records(grid: DataFrame, columns: dict[str, list[str]], case_insensitive: bool, keep=()) -> DataFrame:
    """Read headed sheets as records.

    ``columns`` maps each output column to the names it may carry, tried in
    order; the first non-blank wins and a missing column gives ''. Rows with
    no non-blank cell are dropped.

    The header is the same for every row of a file, so the position of each
    wanted name is found once, on row 0, and carried to the file's rows by
    the window over the grid's ``file_id`` partitioning; each data row then
    only picks its cells by position.
    """
    names = clean_cells(F.col("cells"))
    if case_insensitive:
        names = F.transform(names, F.lower)
    wanted = list(dict.fromkeys(n.lower() if case_insensitive else n for ns in columns.values() for n in ns))
    slot = {n: f"p{i}" for i, n in enumerate(wanted)}
    positions = F.struct(*[F.array_position(names, n).alias(slot[n]) for n in wanted])
    found = F.first(F.when(F.col("row_no") == 0, positions), ignorenulls=True).over(_whole_file())
    rows = grid.withColumn("_pos", found).filter((F.col("row_no") > 0) & non_blank_row(F.col("cells")))

    def value(name: str) -> Column:
        pos = F.col("_pos")[slot[name.lower() if case_insensitive else name]]
        return F.when(pos > 0, clean_text(F.get(F.col("cells"), (pos - 1).cast("int")))).otherwise(F.lit(""))

    def first_value(candidates: list[str]) -> Column:
        values = [value(n) for n in candidates]
        return values[0] if len(values) == 1 else F.coalesce(*[F.when(v != "", v) for v in values], F.lit(""))

    out = [F.col(k) for k in ("tenant_id", "file_id", "row_no", *keep)]
    out += [first_value(candidates).alias(col) for col, candidates in columns.items()]
    return rows.select(*out)


def headed_cells(grid: DataFrame) -> DataFrame:
    """One row per (data row, named column): the long form of a headed sheet.

    Blank names are skipped and a repeated name keeps its first position.
    The named positions are found once, on row 0, and carried to the file's
    rows by the window over the grid's ``file_id`` partitioning.
    """
    names = clean_cells(F.col("cells"))
    named = F.filter(
        F.transform(names, lambda name, i: F.struct(name.alias("colonne"), i.alias("pos"))),
        lambda s: (s["colonne"] != "") & (F.array_position(names, s["colonne"]) == s["pos"] + 1),
    )
    found = F.first(F.when(F.col("row_no") == 0, named), ignorenulls=True).over(_whole_file())
    rows = grid.withColumn("_named", found).filter((F.col("row_no") > 0) & non_blank_row(F.col("cells")))
    values = F.transform(
        "_named", lambda s: F.struct(s["colonne"].alias("colonne"), clean_text(F.get(F.col("cells"), s["pos"])).alias("valeur"))
    )
    return rows.select("file_id", "row_no", F.inline(values))


# Column names of a party directory as printed in drop folders.
DIRECTORY_COLUMNS_EXACT = {
    "compte_tiers": ["Compte tiers"],
    "type": ["Type"],
    "intitule_du_tiers": ["Intitulé du tiers"],
    "centralisateur": ["Centralisateur"],
    "periode": ["Periode"],
}
# Column names accepted in delivered directories (matched ignoring case).
DIRECTORY_COLUMNS_LOOSE = {
    "compte_tiers": ["compte_tiers", "compte tiers"],
    "type": ["type"],
    "intitule_du_tiers": ["intitule_du_tiers", "intitulé du tiers"],
    "centralisateur": ["centralisateur"],
    "periode": ["periode"],
}


def party_directory(grid: DataFrame, exact: bool) -> DataFrame:
    """One row per (file, party code); a repeated code keeps its last row."""
    cols = DIRECTORY_COLUMNS_EXACT if exact else DIRECTORY_COLUMNS_LOOSE
    recs = headed_records(grid, cols, case_insensitive=not exact).filter(F.col("compte_tiers") != "")
    payload = F.struct("row_no", "tenant_id", "type", "intitule_du_tiers", "centralisateur", "periode")
    # Grouping on (file_id, compte_tiers) reuses the grid's file_id partitioning.
    return (
        recs.groupBy("file_id", "compte_tiers")
        .agg(F.max_by(payload, F.col("row_no")).alias("d"))
        .select(
            F.col("d.tenant_id").alias("tenant_id"),
            "file_id",
            "compte_tiers",
            F.col("d.type").alias("type"),
            F.col("d.intitule_du_tiers").alias("intitule_du_tiers"),
            F.col("d.centralisateur").alias("centralisateur"),
            F.col("d.periode").alias("periode"),
            F.col("d.row_no").alias("row_no"),
        )
    )


# Flat ledgers as delivered (names matched ignoring case).
FLAT_ACCOUNT_COLUMNS = {
    c.lower(): [c.lower()]
    for c in (
        "Numero_Compte", "Libelle_Compte", "Periode", "Date_GL", "Entite", "Compte", "Date",
        "Code_Journal", "Numero_Piece", "Libelle_Ecriture", "Debit", "Credit", "Solde",
    )
}
FLAT_PARTY_COLUMNS = {
    c.lower(): [c.lower()]
    for c in (
        "Compte_tiers", "Type", "Intitule_du_tiers", "Centralisateur", "Periode", "Date_GL", "Entite",
        "Compte", "Date", "Code_Journal", "Numero_Piece", "Libelle_Ecriture", "Debit", "Credit", "Solde",
    )
}
CHART_DIM_COLUMNS = {c: [c] for c in ("compte", "type", "intitule_compte", "nature_compte")}
JOURNAL_DIM_COLUMNS = {
    "code_journal": ["code", "code_journal"],
    "intitule": ["intitule", "intitule_journal"],
    "type": ["type"],
}
PARTY_DIM_COLUMNS = {
    "compte_tiers": ["compte_tiers", "compte tiers"],
    "type": ["type"],
    "intitule_du_tiers": ["intitule_du_tiers", "intitulé du tiers"],
    "centralisateur": ["centralisateur"],
}
