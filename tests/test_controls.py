"""Accounting controls and the tax file over small built ledgers."""

import datetime as dt
from decimal import Decimal as D

from ledgerspark.plans import controls, fec

SHEET = "tenant_id string, file_id string, row_no bigint, role string, c0 string, is_total boolean, debit decimal(18,2), credit decimal(18,2)"


def _sheet(spark, *rows):
    return spark.createDataFrame([("t", "f", i, role, c0, total, D(debit), D(credit)) for i, (role, c0, total, debit, credit) in enumerate(rows)], SHEET)


def test_sections_agree_with_their_printed_totals(spark):
    rows = _sheet(
        spark,
        ("entry", "before any section", False, 9, 9),
        ("header", "411000", False, 0, 0), ("entry", "", False, 5, 0), ("other", "", False, 7, 7), ("entry", "", False, 0, 2), ("closer", "", True, 5, 2),
        ("entry", "after the total", False, 9, 9), ("closer", "", True, 9, 9),
        ("header", "401000", False, 0, 0), ("entry", "", False, 5, 0), ("closer", "", True, 6, 0),
        ("header", "411000", False, 0, 0), ("closer", "no totals", False, 0, 0),
        ("header", "512000", False, 0, 0), ("header", "530000", False, 0, 0), ("entry", "", False, 1, 1),
    )
    got = sorted((r.section_row, r.compte, r.ecritures, r.debit, r.credit, r.debit_imprime, r.credit_imprime, r.concorde) for r in controls.check_sections(rows).collect())
    assert got == [
        (1, "411000", 2, 5, 2, 5, 2, True), (8, "401000", 1, 5, 0, 6, 0, False), (11, "411000", 0, 0, 0, None, None, None),
        (13, "512000", 0, 0, 0, None, None, None), (14, "530000", 1, 1, 1, None, None, None),
    ]


def test_reconciliation_counts_every_entry_once(spark):
    accounts = spark.createDataFrame([("p", "411000", D(10), D(0)), ("p", "411000", D(10), D(0)), ("p", "707000", D(1), D(0))], "pair string, compte string, debit decimal(18,2), credit decimal(18,2)")
    parties = spark.createDataFrame(
        [("p", "411000", D(5), D(0)), ("p", "411000", D(0), D(1)), ("p", "", D(3), D(0)), ("no accounts", "411000", D(3), D(0))],
        "pair string, centralisateur string, debit decimal(18,2), credit decimal(18,2)",
    )
    got = {r.compte: (r.ecritures_comptes, r.debit_comptes, r.ecritures_tiers, r.debit_tiers, r.credit_tiers, r.ecart) for r in controls.reconcile(accounts, parties, ["pair"]).collect()}
    assert got == {"411000": (2, 20, 2, 5, 1, 16), "": (0, 0, 1, 3, 0, -3)}


def test_aged_balance_by_days_overdue(spark):
    def entry(row, due, amount, letters="", date="01/01/2023", period="202306", party="C1"):
        return ("t", "f", row, party, f"name {row}", period, letters, due and dt.date.fromisoformat(due), date, D(amount), D(0))

    rows = [
        entry(3, "2023-06-30", 1), entry(2, "2023-06-29", 2), entry(4, "2023-05-31", 4), entry(5, "2023-05-30", 8), entry(6, "2023-04-01", 16),
        entry(7, "2023-03-31", 32), entry(8, None, 64, date="29/06/2023"), entry(9, None, 128, date="31/02/2023"), entry(1, "2020-01-01", 999, letters="A"),
        entry(1, "2023-06-30", 5, period="202313", party="no real month"),
    ]
    schema = "tenant_id string, file_id string, row_no bigint, compte_tiers string, intitule_du_tiers string, report_period string, matching_letters string, due_date date, date string, debit decimal(18,2), credit decimal(18,2)"
    (r,) = controls.aged_balance(spark.createDataFrame(rows, schema)).collect()
    assert (r.compte_tiers, r.intitule_du_tiers, r.ecritures, r.total) == ("C1", "name 2", 8, 255)
    assert (r.non_echu, r.j1_30, r.j31_60, r.j61_90, r.plus_90) == (129, 2 + 4 + 64, 8, 16, 32)


def test_tax_file_numbers_vouchers_and_writes_legal_columns(spark, tmp_path):
    def entry(row, date, journal, piece, label="x"):
        return ("t", "b1", row, date, "30/06/2023", journal, "411000", "Clients", "", "", piece, label, D("12.50"), D(0))

    schema = (
        "tenant_id string, batch_id string, row_no bigint, date string, date_gl string, code_journal string, numero_compte string, libelle_compte string, "
        "compte_tiers string, intitule_du_tiers string, numero_piece string, libelle_ecriture string, debit decimal(18,2), credit decimal(18,2)"
    )
    fused = spark.createDataFrame([entry(3, "02/01/2023", "VE", "1"), entry(1, "02/01/2023", "VE", "1", 'a\t"b"\n'), entry(2, "01/01/2023", "ZZ", "9"), entry(4, "bad", "VE", "1")], schema)
    journals = spark.createDataFrame([("t", "VE", "Ventes"), ("other", "ZZ", "Autre")], "tenant_id string, code_journal string, intitule string")
    lines = fec.fec_lines(fused, journals)
    got = {r.row_no: (r.ecriture_num, r.ecriture_date, r.journal_lib, r.ecriture_lib) for r in lines.collect()}
    assert got == {4: (1, "", "Ventes", "x"), 2: (2, "20230101", "", "x"), 1: (3, "20230102", "Ventes", 'a "b" '), 3: (3, "20230102", "Ventes", "x")}
    fec.write_fec(lines, str(tmp_path / "fec"))
    (path,) = (tmp_path / "fec" / "batch_id=b1").glob("*.csv")
    written = [line.split("\t") for line in path.read_text().rstrip("\n").split("\n")]
    assert written[0] == list(fec.LEGAL_COLUMNS) and len(written) == 5
    assert [line[2] for line in written[1:]] == ["1", "2", "3", "3"]
    assert written[3] == ["VE", "Ventes", "3", "20230102", "411000", "Clients", "", "", "1", "20230102", 'a "b" ', "12,50", "0,00", "", "", "20230630", "", ""]
