"""Readers for the tables the jobs consume, with the columns they need.

All inputs are Parquet: selecting the declared columns right after the scan
lets Catalyst prune every other column and push filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "workbook_cells": ["tenant_id", "file_id", "row_no", "cells", "kinds"],
    "workbook_files": ["file_id", "tenant_id", "batch_id", "path", "mtime", "length"],
    "drop_folders": ["folder", "file_type", "mode", "reference_folder", "delivery_folder"],
    "tenant_deliveries": ["batch_id", "client_id", "s3_prefix", "requested_at", "accept_default_period"],
    "ledger_facts": [
        "id", "tenant_id", "date_gl", "entite", "compte", "date", "code_journal", "numero_piece",
        "libelle_ecriture", "debit", "credit", "solde", "periode", "batch_id", "created_at",
    ],
    "chart_dim_rows": ["compte", "type", "intitule_compte", "nature_compte", "created_at", "updated_at", "tenant_id"],
    "journal_dim_rows": ["code_journal", "intitule", "type", "created_at", "updated_at", "tenant_id"],
    "party_dim_rows": [
        "compte_tiers", "type", "intitule_du_tiers", "centralisateur", "created_at", "updated_at", "tenant_id",
    ],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` keeping the columns the jobs use."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, files: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._files = files
        self._read: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        # One DataFrame per table: the file listing and Parquet footers are
        # read once per job, however many times the plan uses the table.
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def with_files(self, files: DataFrame) -> "Tables":
        """The same tables seen through another file listing (for example the
        files a stream has consumed so far)."""
        view = Tables(self.spark, self.root, files)
        view._read = self._read
        return view

    def with_cells_of(self, file_ids: DataFrame) -> "Tables":
        """The same tables with the grids cut down to the files that
        ``file_ids`` lists (column ``file_id``)."""
        view = Tables(self.spark, self.root, self._files)
        view._read = {**self._read, "workbook_cells": self.cells.join(file_ids.select("file_id").distinct(), "file_id", "left_semi")}
        return view

    def with_requests(self, requests: DataFrame) -> "Tables":
        """The same tables with other delivery requests."""
        view = Tables(self.spark, self.root, self._files)
        view._read = {**self._read, "tenant_deliveries": requests}
        return view

    def with_few_sheets(self, file_ids: DataFrame, few: int = 1000) -> "Tables":
        """As ``with_cells_of``. Up to ``few`` files are named in the scan's own
        filter, so that Parquet skips the row groups that hold none of them."""
        named = [r[0] for r in file_ids.select("file_id").distinct().limit(few + 1).collect()]
        if len(named) > few:
            return self.with_cells_of(file_ids)
        view = Tables(self.spark, self.root, self._files)
        view._read = {**self._read, "workbook_cells": self.cells.filter(F.col("file_id").isin(named))}
        return view

    def __getattr__(self, name: str) -> DataFrame:
        if name in COLUMNS:
            return self._table(name)
        raise AttributeError(name)

    @property
    def cells(self) -> DataFrame:
        return self._table("workbook_cells")

    @property
    def files(self) -> DataFrame:
        if self._files is not None:
            return self._files
        return self._table("workbook_files")
