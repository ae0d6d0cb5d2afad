"""Loading each delivery request once, into tables that readers use meanwhile."""

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerspark.sources.tables import Tables

FACT = (
    "id string, tenant_id string, date_gl date, entite string, compte string, date date, code_journal string, numero_piece string, "
    "libelle_ecriture string, debit decimal(18,2), credit decimal(18,2), solde decimal(18,2), periode string, batch_id string, created_at timestamp_ntz"
)


def facts(spark, *rows):
    """Made-up facts of tenant ``acme`` in 2024-01: id, batch and day."""
    day = lambda d: dt.date(2024, 1, d)
    return spark.createDataFrame([(i, "acme", day(31), "e", "101", day(d), "j", "p", "l", Decimal(1), Decimal(0), Decimal(1), "202401", b, None) for i, b, d in rows], FACT)


def _rows(df, columns=None):
    return sorted(tuple(map(str, r)) for r in df.select(*(columns or df.columns)).collect())


def test_few_sheets_are_named_in_the_scan(spark, data_dir, capsys):
    t = Tables(spark, f"{data_dir}/odd")
    some = t.cells.select("file_id").distinct().limit(3)
    few = t.with_few_sheets(some)
    few.cells.explain("formatted")
    assert "PushedFilters: [In(file_id" in capsys.readouterr().out
    assert few.cells.select("file_id").distinct().count() == 3
    assert t.with_few_sheets(some, few=2).cells.select("file_id").distinct().count() == 3
