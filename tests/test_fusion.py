"""Fusion of account and party entries: matching, tie-breaking, row count."""

from decimal import Decimal

from ledgerspark.operators import fusion as FU

ACC_SCHEMA = (
    "pair string, row_no bigint, numero_compte string, libelle_compte string, periode string, compte string, "
    "date string, code_journal string, numero_piece string, libelle_ecriture string, debit decimal(18,2)"
)
PAR_SCHEMA = (
    "pair string, row_no bigint, compte_tiers string, type string, intitule_du_tiers string, centralisateur string, "
    "date string, code_journal string, numero_piece string, libelle_ecriture string"
)


def _acc(spark, rows):
    return spark.createDataFrame([("p", *r, Decimal("1.00")) for r in rows], ACC_SCHEMA)


def _par(spark, rows):
    return spark.createDataFrame([("p", *r) for r in rows], PAR_SCHEMA)


def test_match_and_first_values(spark):
    accounts = _acc(spark, [
        (5, "411000", "Clients", "202306", "411000", "05/01/2023", "VE", "001", "Facture A"),
        (6, "411000", "Clients", "202306", "411000", "06/01/2023", "BQ", "002", "Règlement"),
        (16, "411000", "Clients bis", "202306", "411000", "01/02/2023", "VE", "006", "Facture B"),
        (18, "020223", "007", "202306", "020223", "03/02/2023", "OD", "008", "Divers"),
    ])
    parties = _par(spark, [
        (3, "CA", "Client", "Alpha", "411000", "05/01/2023", "VE", "001", "Facture A"),
        (7, "CB", "Non défini", "Beta", "411000", "01/02/2023", "VE", "006", "Facture B"),
        (9, "CC", "Client", "", "", "01/03/2023", "", "009", "Avoir"),
    ])
    fused = FU.fuse(accounts, parties, ["pair"]).orderBy("row_no").collect()
    assert [(r.row_no, r.libelle_compte, r.compte_tiers, r.statut_jointure) for r in fused] == [
        (5, "Clients", "CA", "Trouvé"), (6, "Clients", "", "Non trouvé"),
        (16, "Clients", "CB", "Trouvé"), (18, "007", "", "Non trouvé"),
    ]
    stats = FU.match_stats(FU.fuse(accounts, parties, ["pair"]), ["pair"]).collect()[0]
    assert (stats.total, stats.trouves, stats.non_trouves, stats.comptes, stats.taux) == (4, 2, 2, 2, 50.0)


def test_tie_goes_to_party_grouped_last(spark):
    key = ("411000", "05/01/2023", "VE", "001", "Facture")
    accounts = _acc(spark, [(1, "411000", "Clients", "202306", *key)])
    parties = _par(spark, [
        (1, "CA", "Client", "A", *key), (2, "CB", "Client", "B", *key), (3, "CA", "Client", "A", *key),
    ])
    fused = FU.fuse(accounts, parties, ["pair"]).collect()
    assert len(fused) == 1 and fused[0].compte_tiers == "CB"
    orphans = FU.orphan_parties(accounts, parties, ["pair"])
    assert orphans.count() == 0


def test_fusion_keeps_row_count(spark):
    key = ("411000", "05/01/2023", "VE", "001", "X")
    accounts = _acc(spark, [(i, "411000", "C", "202306", *key) for i in range(5)])
    parties = _par(spark, [(i, f"P{i}", "Client", "n", *key) for i in range(3)])
    assert FU.fuse(accounts, parties, ["pair"]).count() == 5
