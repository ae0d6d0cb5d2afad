"""Per-file recaps and catalog documents agree with the jobs they summarise
(odd tables: nulls, repeated rows and repeated keys)."""

from collections import defaultdict

import pytest

from ledgerspark.plans import reports


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _by_file(df, key="file_id"):
    return {r[key]: r for r in df.collect()}


def test_recaps_gather_stats_metadata_rejects_and_messages(spark, odd):
    recaps = _by_file(reports.account_ledger_recaps(spark, odd))
    stats = _by_file(reports.account_ledger_stats(spark, odd))
    assert set(recaps) == set(stats)
    meta = _by_file(reports.report_metadata(spark, odd))
    rejects = defaultdict(list)
    for r in reports.account_rejects(spark, odd).collect():
        rejects[r.file_id].append((r.ligne, r.col0, r.col1, r.col2, r.raison))
    messages = defaultdict(list)
    for r in reports.empty_account_sections(spark, odd).collect():
        messages[r.file_id].append((r.row_no, r.message))
    for file_id, recap in recaps.items():
        s, m = stats[file_id], meta[file_id]
        assert (recap.lignes, recap.sections, recap.ecritures, recap.ignorees, recap.erreurs) == (
            s.lignes, s.sections, s.ecritures, s.ignorees, s.erreurs
        )
        assert (recap.entite, recap.periode, recap.date_gl) == (m.entite, m.periode, m.date_gl)
        assert [tuple(x) for x in recap.lignes_ignorees] == sorted(rejects[file_id])
        assert list(recap.messages) == [msg for _, msg in sorted(messages[file_id])]
        assert recap.fichier and "/" not in recap.fichier


def test_catalog_documents_hold_items_and_statistics(spark, odd):
    docs = _by_file(reports.catalog_json_export(spark, odd, run_date="01/02/2026"))
    codes = defaultdict(list)
    for r in reports.journal_code_extract(spark, odd, run_date="01/02/2026").collect():
        codes[r.file_id].append(r)
    accounts = defaultdict(list)
    for r in reports.chart_extract(spark, odd, run_date="01/02/2026").collect():
        accounts[r.file_id].append(r)
    assert set(docs) == set(codes) | set(accounts)
    journal_stats = _by_file(reports.journal_list_stats(spark, odd, run_date="01/02/2026"))
    chart_counts = _by_file(reports.chart_type_counts(spark, odd, run_date="01/02/2026"))
    distribution = defaultdict(dict)
    for r in reports.chart_distribution(spark, odd, run_date="01/02/2026").collect():
        distribution[r.file_id][f"{r.axe}:{r.libelle}"] = r.n
    for file_id, doc in docs.items():
        if file_id in codes:
            rows = sorted(codes[file_id], key=lambda r: r.row_no)
            assert doc.kind == "journaux"
            assert [tuple(i) for i in doc.items] == [
                (r.code_journal, r.intitule_journal, r.type, r.compte_tresorerie) for r in rows
            ]
            s = journal_stats[file_id]
            assert doc.statistiques == {"codes": s.codes, "ignorees": s.ignorees, "erreurs": s.erreurs}
            assert (doc.entite, doc.date_tirage) == (rows[0].entite, rows[0].date_tirage)
        else:
            rows = sorted(accounts[file_id], key=lambda r: r.row_no)
            assert doc.kind == "comptes"
            assert [tuple(i) for i in doc.items] == [(r.compte, r.intitule_compte, r.type, r.nature_compte) for r in rows]
            c = chart_counts[file_id]
            expected = {"total": c.comptes, "detail": c.detail, "total_comptes": c.total, **distribution[file_id]}
            assert doc.statistiques == expected
            assert (doc.entite, doc.date_tirage) == (rows[0].entite, rows[0].date_tirage)
