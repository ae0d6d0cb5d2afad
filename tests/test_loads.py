"""Nested exports, period replacement and the warehouse load over the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import fusion, reports

FACT_COLUMNS = [
    "id", "tenant_id", "date_gl", "entite", "compte", "date", "code_journal", "numero_piece",
    "libelle_ecriture", "debit", "credit", "solde", "periode", "batch_id", "created_at",
]


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _rows(df, columns):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*columns).collect())


def test_sections_nested_flatten_gives_extract(spark, odd):
    nested = reports.account_sections_nested(spark, odd)
    keys = nested.groupBy("file_id", "section_row").count().filter("count > 1")
    assert keys.count() == 0
    # Each section's entries come in row order.
    unordered = nested.filter(F.col("transactions.row_no") != F.array_sort("transactions.row_no"))
    assert unordered.count() == 0
    flat = nested.select("tenant_id", "file_id", "numero_compte", "libelle_compte", "periode", F.explode("transactions").alias("t")).select(
        "tenant_id", "file_id", "numero_compte", "libelle_compte", "periode", "t.*"
    )
    columns = ["tenant_id", "file_id", "row_no", "numero_compte", "libelle_compte", "periode", "date",
               "code_journal", "numero_piece", "libelle_ecriture", "debit", "credit", "solde"]
    assert _rows(flat, columns) == _rows(reports.account_ledger_extract(spark, odd), columns)


def test_fused_by_party_one_row_per_party(spark, odd):
    grouped = fusion.fused_by_party(spark, odd).cache()
    assert grouped.count() > 0
    assert grouped.groupBy("batch_id", "compte_tiers").count().filter("count > 1").count() == 0
    assert grouped.filter(F.trim("compte_tiers") == "").count() == 0
    checks = grouped.select(
        (F.col("premiere_ligne") == F.col("transactions")[0]["row_no"]).alias("first"),
        (F.col("transactions.row_no") == F.array_sort("transactions.row_no")).alias("ordered"),
    )
    assert checks.filter(~F.col("first") | ~F.col("ordered")).count() == 0
    grouped.unpersist()
