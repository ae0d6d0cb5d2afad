"""Golden tests of report parsing on small hand-built grids."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import reports as R
from ledgerspark.plans import reports as PR
from ledgerspark.sources import headed as H
from tests.conftest import make_grid

# The account ledger's documented example: one account, three entries.
EXAMPLE = {
    0: {0: "512000", 2: "Banque"},
    1: {0: "010124", 1: "BQ", 2: "001", 5: "Virement", 11: "1000.00", 17: "1000.00"},
    2: {0: "020124", 1: "BQ", 2: "002", 5: "Dépôt", 11: "500.00", 17: "1500.00"},
    3: {0: "030124", 1: "BQ", 2: "003", 5: "Retrait", 14: "200.00", 17: "1300.00"},
}

# Edge cases: metadata rows, rejects, closers, repeated and empty accounts.
EDGES = {
    0: {0: "© Editeur"},
    1: {0: "DEMO SA", 1: "Période du", 2: "01/01/23"},
    2: {1: "au", 2: "30/06/23"},
    4: {0: "411000", 2: "Clients"},
    5: {0: "050123", 1: "VE", 2: "001", 5: "Facture A", 11: "1 200,50", 17: "1 200,50"},
    6: {0: "60123", 1: "BQ", 2: "002", 5: "Règlement", 14: "200,50", 17: "1 000,00"},
    7: {0: "70123", 2: "003"},
    8: {0: "12", 1: "VE"},
    9: {0: "08/01/2023", 2: "004"},
    10: {0: "Report"},
    11: {2: "suite"},
    12: {2: "Total compte"},
    13: {0: "090123", 1: "VE", 2: "005", 5: "Orpheline", 11: "9"},
    14: {0: "401000", 2: "Fournisseurs"},
    15: {0: "411000", 2: "Clients bis"},
    16: {0: "2023-02-01", 1: "VE", 2: "006", 5: "Facture B", 11: "300", 17: "1300"},
    17: {0: "020223", 2: "007"},
    18: {0: "030223", 1: "OD", 2: "008", 5: "Divers", 11: "1", 17: "1"},
}


def test_documented_example(spark):
    parsed = R.parse_account_ledger(make_grid(spark, EXAMPLE, 18))
    rows = R.account_entries(parsed).orderBy("row_no").collect()
    assert [(r.date, r.numero_piece, r.debit, r.credit, r.solde) for r in rows] == [
        ("01/01/2024", "001", Decimal("1000.00"), Decimal("0.00"), Decimal("1000.00")),
        ("02/01/2024", "002", Decimal("500.00"), Decimal("0.00"), Decimal("1500.00")),
        ("03/01/2024", "003", Decimal("0.00"), Decimal("200.00"), Decimal("1300.00")),
    ]
    assert {(r.numero_compte, r.libelle_compte, r.periode, r.entite) for r in rows} == {
        ("512000", "Banque", "202412", "512000")
    }


def test_edge_cases_entries_and_metadata(spark):
    parsed = R.parse_account_ledger(make_grid(spark, EDGES, 18))
    rows = R.account_entries(parsed).orderBy("row_no").collect()
    assert [(r.row_no, r.numero_compte) for r in rows] == [(5, "411000"), (6, "411000"), (16, "411000"), (18, "020223")]
    assert {(r.entite, r.periode, r.date_gl) for r in rows} == {("DEMO SA", "202306", "30/06/23")}
    assert rows[0].debit == Decimal("1200.50") and rows[1].credit == Decimal("200.50")


def test_edge_cases_rejects(spark):
    parsed = R.parse_account_ledger(make_grid(spark, EDGES, 18))
    got = {r.ligne: r.raison for r in R.account_rejects(parsed).collect()}
    assert got == {
        7: "col0 est une date mais col1 (code journal) est vide",
        8: "col0 a 2 caractères (trop court pour une date)",
        9: "col0 a 10 caractères (trop long pour une date)",
        10: "col0 n'est pas numérique",
        11: "col0 vide mais col2 remplie (ligne descriptive?)",
    }


def test_edge_cases_spans_and_empty_sections(spark):
    parsed = R.parse_account_ledger(make_grid(spark, EDGES, 18))
    spans = R.account_sections(parsed).collect()
    non_empty = sorted((r.premiere_ligne, r.derniere_ligne, r.ecritures) for r in spans if r.ecritures > 0)
    assert non_empty == [(4, 12, 2), (15, 16, 1), (17, 17, 1)]
    assert [(r.premiere_ligne, r.compte) for r in spans if r.ecritures == 0] == [(14, "401000")]


def test_account_roles(spark):
    roles = {r.row_no: r.role for r in R.classify_account_rows(make_grid(spark, EDGES, 18)).collect()}
    assert roles[4] == "header" and roles[12] == "closer" and roles[17] == "header"
    assert roles[5] == "entry" and roles[13] == "entry" and roles[3] == "other"


PARTY = {
    0: {0: "DEMO SA", 1: "Période du"},
    1: {1: "au", 2: ("d", "2023-06-30 00:00:00")},
    2: {0: "CA", 2: "Alpha imprimé", 3: "411999"},
    3: {0: ("d", "2023-01-05 00:00:00"), 1: "VE", 2: "001", 4: "Facture A", 9: ("n", "1200.5"), 14: ("n", "1200.5")},
    4: {0: "06/01/2023", 1: "BQ", 2: "002", 4: "Règlement", 11: "200,50"},
    5: {3: "Total du tiers"},
    6: {0: "CB", 2: "Beta", 3: "411000"},
    7: {0: "010223", 1: "VE", 2: "006", 4: "Facture B", 9: "300,00", 14: "300,00"},
    8: {0: "CC", 2: "Gamma", 3: "411000"},
    9: {0: ("d", "2023-03-01 00:00:00"), 2: "009", 4: "Avoir", 11: "5", 14: "-5"},
    10: {0: "CD", 2: "Delta", 3: "411000"},
}
DIRECTORY = {
    0: {0: "Compte tiers", 1: "Type", 2: "Intitulé du tiers", 3: "Centralisateur", 4: "Periode"},
    1: {0: "CA", 1: "Client", 2: "Ancien nom", 3: "411000", 4: "202301"},
    2: {0: "CA", 1: "Client", 2: "Alpha", 3: "411000", 4: "202306"},
    3: {0: "CC", 1: "Client"},
    4: {1: "Client", 2: "Sans code", 3: "411000", 4: "202306"},
}


def _party_entries(spark, party=PARTY):
    directory = H.party_directory(make_grid(spark, DIRECTORY, 5, file_id="dir"), exact=True)
    raw = R.party_raw_entries(R.parse_party_ledger(make_grid(spark, party, 15, file_id="glt")))
    pairing = spark.createDataFrame([("glt", "dir")], "file_id string, directory_file_id string")
    return directory, R.enrich_parties(raw, pairing, directory)


def test_party_directory_last_wins(spark):
    directory, _ = _party_entries(spark)
    got = {r.compte_tiers: (r.intitule_du_tiers, r.row_no) for r in directory.collect()}
    assert got == {"CA": ("Alpha", 2), "CC": ("", 3)}


def test_party_ledger_enrichment(spark):
    _, entries = _party_entries(spark)
    got = sorted(
        (r.compte_tiers, r.type, r.intitule_du_tiers, r.centralisateur, r.periode, r.date, r.debit, r.credit)
        for r in entries.collect()
    )
    assert got == [
        ("CA", "Client", "Alpha", "411000", "202306", "05/01/2023", Decimal("1200.50"), Decimal("0.00")),
        ("CB", "Non défini", "Beta", "411000", "202306", "01/02/2023", Decimal("300.00"), Decimal("0.00")),
        ("CC", "Client", "", "", "", "01/03/2023", Decimal("0.00"), Decimal("5.00")),
    ]


JOURNAL = {
    0: {0: "DEMO SA", 1: "Date de tirage", 3: "15/07/2023"},
    2: {0: "Code", 1: "Intitulé", 6: "Type"},
    4: {0: "XX", 1: "Trop tôt"},
    5: {0: "VE", 1: "Ventes", 6: "Ventes"},
    6: {0: "BQ", 1: "Banque", 6: "Trésorerie", 8: "512000"},
    7: {0: "OD", 1: "Divers", 7: "Général"},
    8: {0: "AN"},
    9: {0: "Rap.", 1: "Rapprochement"},
    10: {0: "ABCDEFGHIJK", 1: "Long"},
}


def test_journal_list(spark):
    parsed = R.parse_journal_list(make_grid(spark, JOURNAL, 10), run_date="01/01/2030")
    codes = R.journal_codes(parsed).orderBy("row_no").collect()
    assert [(r.code_journal, r.type, r.compte_tresorerie) for r in codes] == [
        ("VE", "Ventes", ""), ("BQ", "Trésorerie", "512000"), ("OD", "", "")
    ]
    assert {(r.entite, r.date_tirage) for r in codes} == {("DEMO SA", "15/07/2023")}
    rejects = {r.ligne: r.raison for r in R.journal_rejects(parsed).collect()}
    assert rejects == {8: "Code ou intitulé manquant", 9: "Ligne de légende ou invalide", 10: "Ligne de légende ou invalide"}


def test_journal_list_without_header_yields_nothing(spark):
    rows = dict(JOURNAL)
    rows[2] = {}
    parsed = R.parse_journal_list(make_grid(spark, rows, 10), run_date="01/01/2030")
    assert R.journal_codes(parsed).count() == 0


CHART = {
    0: {0: "DEMO SA", 1: "Date de tirage", 3: ("d", "2023-07-15 00:00:00")},
    1: {0: "Type", 1: "N° Compte", 4: "Intitulé", 14: "Nature"},
    4: {0: "Détail", 1: "411000", 4: "Clients", 14: "Client"},
    5: {1: "512000", 4: "Banque"},
    6: {0: "Total", 1: "411", 4: "Total clients"},
    7: {0: "Total", 1: "41", 4: "Trop court"},
    8: {0: "Détail", 1: "X01", 4: "Attente"},
}


def test_chart(spark):
    parsed = R.parse_chart(make_grid(spark, CHART, 15), run_date="01/01/2030")
    accounts = R.chart_accounts(parsed).orderBy("row_no").collect()
    assert [(r.compte, r.type, r.nature_compte, r.classe) for r in accounts] == [
        ("411000", "Détail", "Client", "Classe 4 - Tiers"),
        ("512000", "Détail", "Aucune", "Classe 5 - Trésorerie"),
        ("411", "Total", "Aucune", "Classe 4 - Tiers"),
        ("X01", "Détail", "Aucune", "Autre"),
    ]
    assert {r.date_tirage for r in accounts} == {"15/07/2023"}
    printed = [r.type_imprime for r in accounts]
    assert printed.count("Détail") == 2 and printed.count("Total") == 1


def test_headed_cells_first_position_and_blank_names(spark):
    grid = make_grid(spark, {0: {0: "A", 1: "", 2: "A", 3: "B"}, 1: {0: "001", 1: "x", 2: "y", 3: " z "}, 2: {}}, 4)
    got = sorted((r.row_no, r.colonne, r.valeur) for r in H.headed_cells(grid).collect())
    assert got == [(1, "A", "001"), (1, "B", "z")]
