"""The accounting entries file (FEC) that French tax inspections require."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning as C
from ledgerspark.plans import fusion as PF
from ledgerspark.plans import warehouse as PW
from ledgerspark.session import materialize, new_work_dir

# The legal columns in legal order, and the column of ``fec_lines`` that fills each (none: always empty).
LEGAL_COLUMNS = {
    "JournalCode": "journal_code", "JournalLib": "journal_lib", "EcritureNum": "ecriture_num",
    "EcritureDate": "ecriture_date", "CompteNum": "compte_num", "CompteLib": "compte_lib",
    "CompAuxNum": "comp_aux_num", "CompAuxLib": "comp_aux_lib", "PieceRef": "piece_ref",
    "PieceDate": "piece_date", "EcritureLib": "ecriture_lib", "Debit": "debit", "Credit": "credit",
    "EcritureLet": None, "DateLet": None, "ValidDate": "valid_date", "Montantdevise": None, "Idevise": None,
}


def _text(name: str) -> Column:
    """Text for a tab-separated line: '' for null, a space for each tab or line end."""
    return F.coalesce(F.translate(F.col(name), "\t\r\n", "   "), F.lit(""))


def _day(name: str) -> Column:
    return F.coalesce(F.date_format(C.day_first_date(F.col(name)), "yyyyMMdd"), F.lit(""))


def fec_lines(fused: DataFrame, journals: DataFrame) -> DataFrame:
    """Fused ledger entries as FEC lines, labelled from ``journals`` (one row
    per tenant and code). Vouchers, which are the distinct (date, journal,
    piece) of a delivery, are numbered from 1 in that order; the window holds
    one delivery's ledger, which a sheet's row limit bounds."""
    labels = journals.select("tenant_id", "code_journal", "intitule")
    lines = fused.join(labels, ["tenant_id", "code_journal"], "left").select(
        "batch_id", "row_no",
        _text("code_journal").alias("journal_code"), _text("intitule").alias("journal_lib"),
        _day("date").alias("ecriture_date"),
        _text("numero_compte").alias("compte_num"), _text("libelle_compte").alias("compte_lib"),
        _text("compte_tiers").alias("comp_aux_num"), _text("intitule_du_tiers").alias("comp_aux_lib"),
        _text("numero_piece").alias("piece_ref"), _day("date").alias("piece_date"),
        _text("libelle_ecriture").alias("ecriture_lib"), "debit", "credit", _day("date_gl").alias("valid_date"),
    )
    vouchers = Window.partitionBy("batch_id").orderBy("ecriture_date", "journal_code", "piece_ref")
    numbered = lines.withColumn("ecriture_num", F.dense_rank().over(vouchers).cast("bigint"))
    return numbered.select(
        "batch_id", "row_no", "journal_code", "journal_lib", "ecriture_num", "ecriture_date", "compte_num", "compte_lib",
        "comp_aux_num", "comp_aux_lib", "piece_ref", "piece_date", "ecriture_lib", "debit", "credit", "valid_date",
    )


def write_fec(lines: DataFrame, out_dir: str) -> None:
    """One tab-separated file per delivery (``{out_dir}/batch_id=…/``) with a
    header line, vouchers in order and decimal commas. ``out_dir`` must be new."""
    def value(source: str | None) -> Column:
        if source is None:
            return F.lit("")
        text = F.col(source).cast("string")
        return F.translate(text, ".", ",") if source in ("debit", "credit") else text

    # Sorting on the output columns keeps the order through the partitioned write.
    placed = lines.repartition("batch_id").sortWithinPartitions("batch_id", "ecriture_num", "row_no")
    columns = [value(source).alias(name) for name, source in LEGAL_COLUMNS.items()]
    placed.select("batch_id", *columns).write.partitionBy("batch_id").csv(
        out_dir, sep="\t", header=True, quote="", emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def fec_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each delivery's accounting entries file (to a new folder under the
    shared one unless ``out_dir`` is given) and return its lines."""
    lines = materialize(fec_lines(PF.ledger_fusion(spark, root), PW.journal_dim_upsert(spark, root)), "fec-lines")
    write_fec(lines, out_dir or new_work_dir(spark, "fec"))
    return lines
