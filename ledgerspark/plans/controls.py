"""Accounting controls: do extracted ledgers agree with their printed totals,
with each other, and what is overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning as C
from ledgerspark.operators import reports as R
from ledgerspark.plans import fusion as PF
from ledgerspark.plans import reports as PR
from ledgerspark.sources import listing as L
from ledgerspark.sources.tables import Tables

SUMS = "decimal(28,2)"


def check_sections(rows: DataFrame) -> DataFrame:
    """Compare each section's entries with the totals printed at its end.

    ``rows`` has one sheet row each: ``role``, ``c0``, ``is_total`` (a closer
    that prints totals), ``debit`` and ``credit``. Every row belongs to at most
    one section: a header to its own, an entry to the one it stands in, printed
    totals to the one they close. So one aggregation answers for all.
    """
    boundary = F.when(F.col("role").isin(R.HEADER, R.CLOSER), F.struct("row_no", (F.col("role") == R.HEADER).alias("open")))
    before = F.last(boundary, ignorenulls=True).over(R.by_file().rowsBetween(Window.unboundedPreceding, -1))
    inside = (F.col("role") == R.ENTRY) | F.col("is_total")
    section = F.when(F.col("role") == R.HEADER, F.col("row_no")).when(inside & F.col("_before.open"), F.col("_before.row_no"))
    entry = F.col("role") == R.ENTRY

    def entries(column: str):
        return F.coalesce(F.sum(F.when(entry, F.col(column))), F.lit(0)).cast(SUMS).alias(column)

    def printed(column: str):
        return F.max(F.when(F.col("is_total"), F.col(column))).alias(f"{column}_imprime")

    sections = (
        rows.withColumn("_before", before)
        .withColumn("section_row", section)
        .filter(F.col("section_row").isNotNull())
        .groupBy("tenant_id", "file_id", "section_row")
        .agg(
            F.max(F.when(F.col("role") == R.HEADER, F.col("c0"))).alias("compte"),
            F.count_if(entry).alias("ecritures"),
            entries("debit"), entries("credit"), printed("debit"), printed("credit"),
        )
    )
    agree = (F.col("debit") == F.col("debit_imprime")) & (F.col("credit") == F.col("credit_imprime"))
    return sections.withColumn("concorde", agree)


def section_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Each account's or party's extracted entries against its printed totals,
    to find entries that were lost or misread."""
    t = Tables(spark, root)
    base = ["tenant_id", "file_id", "row_no", "role", "c0"]
    closer = F.col("role") == R.CLOSER
    accounts = R.classify_account_rows(PR.folder_grid(t, L.ACCOUNT_FOLDER)).select(
        *base,
        (closer & F.col("c2").contains("Total")).alias("is_total"),
        C.ledger_amount(F.col("c11")).alias("debit"),
        C.ledger_amount(F.col("c14")).alias("credit"),
    )
    parties = R.classify_party_rows(PR.folder_grid(t, L.PARTY_FOLDER)).select(
        *base,
        (closer & F.col("c3").contains("Total")).alias("is_total"),
        C.party_amount(F.col("c9"), F.col("k9")).alias("debit"),
        C.party_amount(F.col("c11"), F.col("k11")).alias("credit"),
    )
    return check_sections(accounts.unionByName(parties))


def reconcile(accounts: DataFrame, parties: DataFrame, pair: list[str]) -> DataFrame:
    """Totals per control account in both ledgers of each pair.

    Both sides are stacked and summed by account in one aggregation, so no
    entry is multiplied by a join. Accounts that control no party are left
    out, and so are pairs whose account ledger has no entry.
    """
    def side(entries: DataFrame, account: str, party: bool) -> DataFrame:
        return entries.select(*pair, F.col(account).alias("compte"), F.lit(party).alias("party"), "debit", "credit")

    def sums(column: str, party: bool):
        mine = F.when(F.col("party") == party, F.col(column))
        return F.coalesce(F.sum(mine), F.lit(0)).cast(SUMS).alias(f"{column}_{'tiers' if party else 'comptes'}")

    both = side(accounts, "compte", False).unionByName(side(parties, "centralisateur", True))
    totals = both.groupBy(*pair, "compte").agg(
        F.count_if(~F.col("party")).alias("ecritures_comptes"), sums("debit", False), sums("credit", False),
        F.count_if(F.col("party")).alias("ecritures_tiers"), sums("debit", True), sums("credit", True),
    )
    of_pair = F.sum("ecritures_comptes").over(Window.partitionBy(*pair))
    gap = F.col("debit_comptes") - F.col("credit_comptes") - (F.col("debit_tiers") - F.col("credit_tiers"))
    kept = totals.withColumn("_entries", of_pair).filter((F.col("_entries") > 0) & (F.col("ecritures_tiers") > 0))
    return kept.drop("_entries").withColumn("ecart", gap.cast(SUMS))


def control_account_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's newest party ledger against its newest account ledger, by
    control account, with the difference."""
    accounts, parties = PF.newest_entries(Tables(spark, root))
    return reconcile(accounts, parties, ["tenant_id", "account_file_id", "party_file_id"])


# Days overdue: lower bound (exclusive) and upper bound (inclusive) of each column.
AGES = {"non_echu": (None, 0), "j1_30": (0, 30), "j31_60": (30, 60), "j61_90": (60, 90), "plus_90": (90, None)}


def aged_balance(entries: DataFrame) -> DataFrame:
    """What each party owes (or is owed, when negative) by days overdue at the
    end of the report's month.

    An entry is open while it has no matching letters. It is due on its due
    date, else on its own date; without either it is not yet due. A report
    whose period is no real month gives nothing.
    """
    period = F.col("report_period")
    month_end = F.last_day(F.when(period.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(period, F.lit("01")), "yyyyMMdd")))
    due = F.coalesce("due_date", C.full_date(F.col("date")))
    open_entries = entries.filter(F.col("matching_letters") == "").withColumn("_end", month_end).filter(F.col("_end").isNotNull())
    late = F.coalesce(F.datediff("_end", due), F.lit(0))

    def amount(low: int | None, high: int | None):
        fits = (late > low if low is not None else F.lit(True)) & (late <= high if high is not None else F.lit(True))
        return F.sum(F.when(fits, F.col("debit") - F.col("credit")).otherwise(0)).cast(SUMS)

    return open_entries.groupBy("tenant_id", "file_id", "compte_tiers").agg(
        F.min_by("intitule_du_tiers", "row_no").alias("intitule_du_tiers"),
        F.count(F.lit(1)).alias("ecritures"),
        *[amount(*bounds).alias(name) for name, bounds in AGES.items()],
        amount(None, None).alias("total"),
    )


def party_aged_balance(spark: SparkSession, root: str) -> DataFrame:
    """What each customer owes and each supplier is owed, by how long it is
    overdue, from each tenant's newest party ledger."""
    t = Tables(spark, root)
    newest = L.newest_in_folder(t.files, L.PARTY_FOLDER)
    return aged_balance(PR.party_entries(t, only=newest, also=("report_period", "matching_letters", "due_date")))
