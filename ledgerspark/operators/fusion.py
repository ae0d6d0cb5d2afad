"""Fuse an account ledger with a party ledger.

Every account entry looks up the party entry with the same key
``(compte, date, code_journal, numero_piece, libelle_ecriture)``, where the
party side's ``compte`` is that entry's own control account. The fusion
never changes the number of account rows: the party side is first reduced to
one winner per key, so the join is a plain equi-join that Spark partitions
on the key (with adaptive skew splitting for hot keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY_KEY = ["date", "code_journal", "numero_piece", "libelle_ecriture"]
FOUND, NOT_FOUND = "Trouvé", "Non trouvé"
PARTY_FIELDS = ["compte_tiers", "intitule_du_tiers", "type", "centralisateur"]


def _whole(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_account_first_values(accounts: DataFrame, pair_cols: list[str]) -> DataFrame:
    """Label and period of each account come from its first row in the pair."""
    w = _whole([*pair_cols, "numero_compte"])
    return (
        accounts.withColumn("libelle_compte", F.first("libelle_compte").over(w))
        .withColumn("periode", F.first("periode").over(w))
        .withColumn("account_first_row", F.min("row_no").over(w))
    )


def party_index(parties: DataFrame, pair_cols: list[str]) -> DataFrame:
    """One party per fusion key.

    Party attributes come from the party's first entry. On a repeated key the
    winner has the greatest (first row of its party, row): parties are taken
    in order of first appearance and each overwrites the earlier ones.
    """
    w = _whole([*pair_cols, "compte_tiers"])
    attrs = F.struct(*[F.col(c).alias(c) for c in PARTY_FIELDS])
    p = parties.withColumn("_attrs", F.first(attrs).over(w)).withColumn("_first_row", F.min("row_no").over(w))
    return p.groupBy(*pair_cols, F.col("centralisateur").alias("compte"), *ENTRY_KEY).agg(
        F.max_by(F.col("_attrs"), F.struct(F.col("_first_row"), F.col("row_no"))).alias("party")
    )


def fuse(accounts: DataFrame, parties: DataFrame, pair_cols: list[str]) -> DataFrame:
    """Attach the matching party to every account entry of the same pair.

    ``accounts`` carries ``numero_compte, libelle_compte, periode, compte`` and
    the entry key; ``parties`` carries the party fields and the entry key.
    A miss gives '' party fields and 'Non trouvé'.
    """
    acc = with_account_first_values(accounts, pair_cols)
    idx = party_index(parties, pair_cols)
    j = acc.join(idx, [*pair_cols, "compte", *ENTRY_KEY], "left")
    hit = F.col("party").isNotNull()
    return j.select(
        "*",
        *[F.when(hit, F.col("party")[c]).otherwise(F.lit("")).alias(c) for c in PARTY_FIELDS],
        F.when(hit, F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)).alias("statut_jointure"),
    ).drop("party")


def orphan_parties(accounts: DataFrame, parties: DataFrame, pair_cols: list[str]) -> DataFrame:
    """Party entries whose key equals no account entry of the same pair."""
    keys = accounts.select(*pair_cols, F.col("compte").alias("centralisateur"), *ENTRY_KEY).distinct()
    return parties.join(keys, [*pair_cols, "centralisateur", *ENTRY_KEY], "left_anti")


def match_stats(fused: DataFrame, group_cols: list[str]) -> DataFrame:
    """Total, matched and unmatched rows, distinct accounts and match rate."""
    total = F.count(F.lit(1))
    found = F.count_if(F.col("statut_jointure") == FOUND)
    return fused.groupBy(*group_cols).agg(
        total.alias("total"),
        found.alias("trouves"),
        (total - found).alias("non_trouves"),
        F.count_distinct("numero_compte").alias("comptes"),
        F.coalesce(F.bround(F.try_divide(found * F.lit(100.0), total), 2), F.lit(0.0)).alias("taux"),
    )


def nest_by_account(fused: DataFrame, pair_cols: list[str], txn_fields: list[str]) -> DataFrame:
    """One record per (pair, account) with its entries ordered by row."""
    txn = F.struct("row_no", *[c for c in txn_fields if c != "row_no"])
    return fused.groupBy(*pair_cols, "numero_compte", "libelle_compte", "periode").agg(
        F.array_sort(F.collect_list(txn)).alias("transactions")
    )


def flatten_accounts(nested: DataFrame, pair_cols: list[str]) -> DataFrame:
    """Back to one row per entry, repeating the account fields."""
    return nested.select(*pair_cols, "numero_compte", "libelle_compte", "periode", F.inline("transactions"))
