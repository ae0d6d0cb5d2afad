"""Jobs that match ledger entries to their customer or supplier.

Two inputs are fused: each tenant's newest raw print reports (drop folders),
and the flat ledgers of each delivery batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning as C
from ledgerspark.operators import fusion as FU
from ledgerspark.operators import reports as R
from ledgerspark.plans import reports as PR
from ledgerspark.sources import headed as H
from ledgerspark.sources import listing as L
from ledgerspark.sources.tables import Tables

FUSED_COLUMNS = [
    "numero_compte", "libelle_compte", "periode", "date_gl", "entite", "compte",
    "compte_tiers", "intitule_du_tiers", "type", "centralisateur", "date", "code_journal",
    "numero_piece", "libelle_ecriture", "debit", "credit", "solde", "statut_jointure",
]


# ---------------------------------------------------------------- newest print reports


def newest_pairs(t: Tables) -> DataFrame:
    """Per tenant, the newest account and party ledgers, when the tenant also
    has a party directory."""
    # A ledger without cells simply yields no entries, so the pair needs no
    # scan of the grids here.
    accounts = L.newest_in_folder(t.files, L.ACCOUNT_FOLDER).select("tenant_id", F.col("file_id").alias("account_file_id"))
    parties = L.newest_in_folder(t.files, L.PARTY_FOLDER).select("tenant_id", F.col("file_id").alias("party_file_id"))
    directories = L.newest_in_folder(t.files, L.DIRECTORY_FOLDER).select("tenant_id")
    return accounts.join(parties, "tenant_id").join(directories, "tenant_id", "left_semi")


def _newest_sheets(t: Tables) -> Tables:
    """``t`` with the grids cut down to the sheets a fusion of the newest
    ledgers reads: both ledgers of each pair and the tenant's directory."""
    pairs = newest_pairs(t)
    directories = L.directory_pairing(t.files).filter(F.col("status") == "PAIRED").select(
        F.col("directory_file_id").alias("file_id")
    )
    needed = (
        pairs.select(F.col("account_file_id").alias("file_id"))
        .unionByName(pairs.select(F.col("party_file_id").alias("file_id")))
        .unionByName(directories)
    )
    return t.with_cells_of(needed)


def newest_entries(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Entries of each tenant's newest account ledger and of its newest party
    ledger, both with ``account_file_id`` and ``party_file_id``."""
    t = _newest_sheets(t)
    pairs = newest_pairs(t)
    accounts = R.account_entries(
        PR.parsed_account_ledgers(t, only=pairs.select(F.col("account_file_id").alias("file_id")))
    )
    parties = PR.party_entries(t, only=pairs.select(F.col("party_file_id").alias("file_id")))
    return with_pairs(accounts, parties, pairs)


def with_pairs(accounts: DataFrame, parties: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries whose ledgers are in ``pairs``, with both ledgers' ids."""
    ids = pairs.select("account_file_id", "party_file_id")
    return (
        accounts.withColumnRenamed("file_id", "account_file_id").join(ids, "account_file_id"),
        parties.withColumnRenamed("file_id", "party_file_id").join(ids, "party_file_id"),
    )


def grid_ledger_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Which customer or supplier is behind each ledger entry: each tenant's
    newest account ledger fused with its newest party ledger."""
    return fuse_newest(Tables(spark, root))


def fuse_newest(t: Tables) -> DataFrame:
    """Fuse each tenant's newest ledgers among the files ``t`` lists."""
    return fuse_pairs(*newest_entries(t))


def fuse_pairs(accounts: DataFrame, parties: DataFrame) -> DataFrame:
    """Fuse the entries of ledgers that ``with_pairs`` paired."""
    pair = ["tenant_id", "account_file_id", "party_file_id"]
    fused = FU.fuse(accounts.select(*pair, "row_no", *[c for c in FUSED_COLUMNS if c not in FU.PARTY_FIELDS and c != "statut_jointure"]),
                    parties.select(*pair, "row_no", *FU.PARTY_FIELDS, *FU.ENTRY_KEY), pair)
    return fused.select(*pair, "row_no", *FUSED_COLUMNS)


def fusion_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total, matched and unmatched entries, accounts and match rate per fused ledger."""
    return FU.match_stats(grid_ledger_fusion(spark, root), ["tenant_id", "account_file_id"])


def orphan_party_entries(spark: SparkSession, root: str) -> DataFrame:
    """Party entries of each fused pair that no account entry matched."""
    accounts, parties = newest_entries(Tables(spark, root))
    pair = ["tenant_id", "account_file_id", "party_file_id"]
    orphans = FU.orphan_parties(accounts, parties, pair)
    return orphans.select(
        "tenant_id", "party_file_id", "row_no", "compte_tiers", "centralisateur", "date", "code_journal",
        "numero_piece", "libelle_ecriture", "debit", "credit",
    )


# ---------------------------------------------------------------- delivered flat ledgers


def delivered_pairs(files: DataFrame) -> DataFrame:
    """Per batch, the last account and party flat ledgers by path."""
    acc = L.last_delivery_file(files, "GRAND_LIVRE_COMPTES").select(
        "batch_id", "tenant_id", F.col("file_id").alias("account_file_id")
    )
    par = L.last_delivery_file(files, "GRAND_LIVRE_TIERS").select("batch_id", F.col("file_id").alias("party_file_id"))
    return acc.join(par, "batch_id", "inner")


def flat_account_rows(cells: DataFrame, pairs: DataFrame, raw_amounts: bool = False) -> DataFrame:
    """Delivered flat account rows with a non-blank account, keyed to their
    batch; amounts typed leniently, or kept as text with ``raw_amounts``."""
    grid = R.grid_of(cells, pairs.select(F.col("account_file_id").alias("file_id")))
    recs = H.headed_records(grid, H.FLAT_ACCOUNT_COLUMNS, case_insensitive=True)
    key = F.when(F.col("numero_compte") != "", F.col("numero_compte")).otherwise(F.col("compte"))
    recs = recs.withColumn("numero_compte", key).filter(F.col("numero_compte") != "")
    amount = (lambda c: F.col(c)) if raw_amounts else (lambda c: C.flat_amount(F.col(c)).alias(c))
    return recs.join(pairs.select("batch_id", F.col("account_file_id").alias("file_id")), "file_id").select(
        "tenant_id", "batch_id", "file_id", "row_no", "numero_compte", "libelle_compte", "periode", "date_gl",
        "entite", "compte", "date", "code_journal", "numero_piece", "libelle_ecriture",
        amount("debit"), amount("credit"), amount("solde"),
    )


def flat_party_rows(cells: DataFrame, party_files: DataFrame) -> DataFrame:
    """Delivered flat party rows (non-blank party code) keyed to their batch."""
    grid = R.grid_of(cells, party_files.select(F.col("party_file_id").alias("file_id")))
    recs = H.headed_records(grid, H.FLAT_PARTY_COLUMNS, case_insensitive=True).filter(F.col("compte_tiers") != "")
    return recs.join(party_files.select("batch_id", F.col("party_file_id").alias("file_id")), "file_id").select(
        "tenant_id", "batch_id", "file_id", "row_no", "compte_tiers", "type", "intitule_du_tiers", "centralisateur",
        "periode", "date_gl", "entite", "compte", "date", "code_journal", "numero_piece", "libelle_ecriture",
        C.flat_amount(F.col("debit")).alias("debit"),
        C.flat_amount(F.col("credit")).alias("credit"),
        C.flat_amount(F.col("solde")).alias("solde"),
    )


def paired_sheets(t: Tables, pairs: DataFrame) -> Tables:
    """``t`` with the grids cut down to both ledgers of each pair
    (``account_file_id``, ``party_file_id``)."""
    needed = pairs.select(F.col("account_file_id").alias("file_id")).unionByName(
        pairs.select(F.col("party_file_id").alias("file_id"))
    )
    return t.with_cells_of(needed)


def fuse_deliveries(t: Tables) -> DataFrame:
    pairs = delivered_pairs(t.files)
    t = paired_sheets(t, pairs)
    accounts = flat_account_rows(t.cells, pairs)
    parties = flat_party_rows(t.cells, pairs)
    fused = FU.fuse(
        accounts.drop("file_id"),
        parties.select("batch_id", "row_no", *FU.PARTY_FIELDS, *FU.ENTRY_KEY),
        ["batch_id"],
    )
    return fused.select("tenant_id", "batch_id", "row_no", *FUSED_COLUMNS, "account_first_row")


def ledger_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery's flat account entries with the customer or supplier
    found in its flat party ledger."""
    return fuse_deliveries(Tables(spark, root)).drop("account_first_row")


def fused_ledger_order(spark: SparkSession, root: str) -> DataFrame:
    """Position of each fused row: accounts by first appearance, then source order."""
    fused = fuse_deliveries(Tables(spark, root))
    w = Window.partitionBy("batch_id").orderBy("account_first_row", "row_no")
    return fused.select("batch_id", "row_no", F.row_number().over(w).cast("bigint").alias("position"))


TXN_FIELDS = [
    "row_no", "date_gl", "entite", "compte", "compte_tiers", "intitule_du_tiers", "type", "centralisateur",
    "date", "code_journal", "numero_piece", "libelle_ecriture", "debit", "credit", "solde", "statut_jointure",
]


def fused_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery's fused ledger nested by account, entries in row order."""
    fused = ledger_fusion(spark, root)
    return FU.nest_by_account(fused, ["tenant_id", "batch_id"], TXN_FIELDS)


def nested_ledger_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The account-grouped fused ledger unnested to one row per entry."""
    flat = FU.flatten_accounts(fused_by_account(spark, root), ["tenant_id", "batch_id"])
    return flat.select("tenant_id", "batch_id", "row_no", *FUSED_COLUMNS)


def fused_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery's flat party ledger grouped by party, each entry keyed
    to its own control account."""
    t = Tables(spark, root)
    party_files = L.last_delivery_file(t.files, "GRAND_LIVRE_TIERS").select(
        "batch_id", F.col("file_id").alias("party_file_id")
    )
    rows = flat_party_rows(t.cells, party_files)
    first = F.struct("row_no", "type", "intitule_du_tiers", "centralisateur", "periode")
    txn = F.struct(
        "row_no", F.col("centralisateur").alias("compte"), "date", "code_journal", "numero_piece",
        "libelle_ecriture", "debit", "credit", "solde",
    )
    g = rows.groupBy("tenant_id", "batch_id", "compte_tiers").agg(
        F.min_by(first, F.col("row_no")).alias("f"), F.array_sort(F.collect_list(txn)).alias("transactions")
    )
    return g.select(
        "tenant_id", "batch_id", "compte_tiers",
        F.col("f.type").alias("type"),
        F.col("f.intitule_du_tiers").alias("intitule_du_tiers"),
        F.col("f.centralisateur").alias("centralisateur"),
        F.col("f.periode").alias("periode"),
        F.col("f.row_no").alias("premiere_ligne"),
        "transactions",
    )


def run_month() -> str:
    return _dt.date.today().strftime("%Y%m")


def batch_period_column(periode, month: str):
    """Over one batch's fused rows: the period of its first row when it is
    yyyyMM, else the run month."""
    first = F.min_by(periode, F.col("row_no")).over(Window.partitionBy("batch_id"))
    return F.when(first.rlike(L.PERIOD_PATTERN), first).otherwise(F.lit(month))


def batch_periods(fused: DataFrame, month: str) -> DataFrame:
    """Period of each batch: its first fused row's period when it is yyyyMM,
    else the run month (flagged as a default)."""
    first = fused.groupBy("batch_id").agg(F.min_by("periode", "row_no").alias("_p"))
    ok = F.col("_p").rlike(L.PERIOD_PATTERN)
    return first.select(
        "batch_id",
        F.when(ok, F.col("_p")).otherwise(F.lit(month)).alias("periode"),
        (~F.coalesce(ok, F.lit(False))).alias("defaulted"),
    )


def batch_period(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Period of each delivery from its fused ledger's first row."""
    return batch_periods(ledger_fusion(spark, root), month or run_month())


def tenant_match_rates(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Per tenant and period, how many delivered entries found their party."""
    fused = ledger_fusion(spark, root)
    # The batch's period rides along each row (a window over one delivery's
    # ledger), so the fused rows are computed once, not joined back.
    j = fused.withColumn("batch_periode", batch_period_column(F.col("periode"), month or run_month()))
    total = F.count(F.lit(1))
    found = F.count_if(F.col("statut_jointure") == FU.FOUND)
    return j.groupBy("tenant_id", F.col("batch_periode").alias("periode")).agg(
        F.count_distinct("batch_id").alias("lots"),
        total.alias("total"),
        found.alias("trouves"),
        F.coalesce(F.bround(F.try_divide(found * F.lit(100.0), total), 2), F.lit(0.0)).alias("taux"),
    )
