"""File listings: drop-folder routing, delivery listings and newest-file picks.

The listing has one row per file, so it is far smaller than the cell grids;
still, nothing here assumes it fits on one machine: joins are equi-joins that
Spark may broadcast only when it measures a side as small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.cleaning import clean_text

# The five files a delivery is expected to hold, and whether a missing one
# blocks the fact load.
EXPECTED_DELIVERY_TYPES = [
    ("GRAND_LIVRE_COMPTES", "fatal"),
    ("GRAND_LIVRE_TIERS", "fatal"),
    ("CODE_JOURNAL", "warning"),
    ("PLAN_COMPTES", "warning"),
    ("PLAN_TIERS", "warning"),
]

ACCOUNT_FOLDER = "gl_compte"
PARTY_FOLDER = "gl_tiers"
JOURNAL_FOLDER = "code_journal"
CHART_FOLDER = "plan_comptable"
DIRECTORY_FOLDER = "plan_tiers"
REPORT_FOLDERS = [ACCOUNT_FOLDER, PARTY_FOLDER, JOURNAL_FOLDER, CHART_FOLDER]

CLIENT_ID_PATTERN = r"^[a-z0-9_]+$"
PERIOD_PATTERN = r"^[0-9]{6}$"


def file_name(path: Column) -> Column:
    """Last element of a path."""
    return F.element_at(F.split(path, "/"), -1)


def parent_folder(path: Column) -> Column:
    """The path element before the file name."""
    return F.element_at(F.split(path, "/"), -2)


def is_workbook_name(name: Column) -> Column:
    """Names ending in .xlsx or .xls, in any case (lock files included)."""
    return F.lower(name).rlike(r"\.xlsx?$")


def with_path_parts(files: DataFrame) -> DataFrame:
    return files.withColumn("filename", file_name(F.col("path"))).withColumn("folder", parent_folder(F.col("path")))


def drop_files(files: DataFrame) -> DataFrame:
    """Files of the drop folders (not part of a delivery)."""
    return with_path_parts(files.filter(F.col("batch_id").isNull()))


def drop_workbooks(files: DataFrame) -> DataFrame:
    return drop_files(files).filter(is_workbook_name(F.col("filename")))


def route_drop_files(files: DataFrame, drop_folders: DataFrame) -> DataFrame:
    """Drop-folder workbooks routed to their report type and mode.

    The routing table has one row per folder and does not grow with the data,
    so it is broadcast.
    """
    routes = drop_folders.select("folder", "file_type", "mode", "reference_folder").dropDuplicates(["folder"])
    return drop_workbooks(files).join(F.broadcast(routes), "folder", "inner")


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (Spark plans this as a
    per-key top-1 with a window group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def newest_first() -> list[Column]:
    return [F.col("mtime").desc(), F.col("path").desc(), F.col("file_id").desc()]


def latest_reference_files(files: DataFrame) -> DataFrame:
    """Each tenant's newest drop workbook in each folder."""
    return latest_by(drop_workbooks(files), ["tenant_id", "folder"], newest_first()).select(
        "tenant_id", "folder", "file_id", "path", "mtime"
    )


def newest_in_folder(files: DataFrame, folder: str) -> DataFrame:
    """Per tenant, the newest drop workbook of one folder."""
    return latest_by(drop_workbooks(files).filter(F.col("folder") == folder), ["tenant_id"], newest_first())


def directory_pairing(files: DataFrame) -> DataFrame:
    """Pair each party ledger with its tenant's newest party directory."""
    ledgers = drop_workbooks(files).filter(F.col("folder") == PARTY_FOLDER).select("file_id", "tenant_id")
    directories = newest_in_folder(files, DIRECTORY_FOLDER).select(
        "tenant_id", F.col("file_id").alias("directory_file_id"), F.col("filename").alias("directory_filename")
    )
    return ledgers.join(directories, "tenant_id", "left").select(
        "file_id",
        "tenant_id",
        "directory_file_id",
        F.when(F.col("directory_file_id").isNotNull(), F.lit("PAIRED")).otherwise(F.lit("SKIPPED")).alias("status"),
        "directory_filename",
    )


def latest_ledger_pair(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per tenant, the newest account ledger and newest party ledger, with a
    status: SKIPPED when one is missing, ERROR when one has no cells."""
    accounts = newest_in_folder(files, ACCOUNT_FOLDER).select("tenant_id", F.col("file_id").alias("account_file_id"))
    parties = newest_in_folder(files, PARTY_FOLDER).select("tenant_id", F.col("file_id").alias("party_file_id"))
    pairs = accounts.join(parties, "tenant_id", "full_outer")
    readable = cells.select("file_id").distinct()
    acc_ok = readable.select(F.col("file_id").alias("account_file_id"), F.lit(True).alias("_acc_ok"))
    par_ok = readable.select(F.col("file_id").alias("party_file_id"), F.lit(True).alias("_par_ok"))
    pairs = pairs.join(acc_ok, "account_file_id", "left").join(par_ok, "party_file_id", "left")
    status = (
        F.when(F.col("account_file_id").isNull() | F.col("party_file_id").isNull(), F.lit("SKIPPED"))
        .when(F.col("_acc_ok").isNull() | F.col("_par_ok").isNull(), F.lit("ERROR"))
        .otherwise(F.lit("SUCCESS"))
    )
    return pairs.select("tenant_id", "account_file_id", "party_file_id", status.alias("status"))


def delivery_requests(deliveries: DataFrame) -> DataFrame:
    """The latest request per batch id (a batch may be requested again)."""
    return latest_by(
        deliveries,
        ["batch_id"],
        [F.col("requested_at").desc(), F.col("client_id").desc_nulls_last(), F.col("s3_prefix").desc_nulls_last()],
    )


def _files_under_prefixes(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose path starts with a request's prefix, as an equi-join.

    The requests' prefixes have few lengths, at most as many as the longest path
    has characters. Each path is cut to each of them, and a cut path that equals a
    prefix is a match. So a key holds only the files that its requests list.
    """
    lengths = requests.agg(F.collect_set(F.length("s3_prefix"))).scalar()
    listed = files.select("file_id", "path", F.col("tenant_id").alias("file_tenant_id"), lengths.alias("_lengths"))
    cut = listed.withColumn("_n", F.explode("_lengths")).filter(F.col("_n") <= F.length("path"))
    return requests.join(cut.withColumn("s3_prefix", F.substring("path", F.lit(1), F.col("_n"))).drop("_n", "_lengths"), "s3_prefix")


def delivery_listing(deliveries: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """List the files of each requested delivery.

    Returns ``(listing, failures)``. A request fails when its client or prefix
    is null or blank, or when no listed path starts with its prefix.
    """
    req = delivery_requests(deliveries)
    blank_client = F.col("client_id").isNull() | (clean_text(F.col("client_id")) == "")
    blank_prefix = F.col("s3_prefix").isNull() | (clean_text(F.col("s3_prefix")) == "")
    valid = req.filter(~blank_client & ~blank_prefix)
    matched = _files_under_prefixes(valid.select("batch_id", "client_id", "s3_prefix"), files)
    with_files = matched.select("batch_id").distinct()
    failures = (
        req.join(with_files.withColumn("_has", F.lit(True)), "batch_id", "left")
        .withColumn(
            "reason",
            F.when(blank_client, F.lit("client_id manquant"))
            .when(blank_prefix, F.lit("s3_prefix manquant"))
            .when(F.col("_has").isNull(), F.lit("aucun fichier sous le préfixe")),
        )
        .filter(F.col("reason").isNotNull())
        .select("batch_id", "client_id", "s3_prefix", "reason")
    )
    listing = matched.filter(~file_name(F.col("path")).startswith(".")).select(
        "batch_id",
        "client_id",
        "file_id",
        "path",
        F.upper(parent_folder(F.col("path"))).alias("file_type"),
    )
    return listing, failures


def missing_deliverables(listing: DataFrame, requests_ok: DataFrame) -> DataFrame:
    """Per listed request, the expected file types it lacks, with severity."""
    expected = F.array(
        *[F.struct(F.lit(t).alias("file_type"), F.lit(s).alias("severity")) for t, s in EXPECTED_DELIVERY_TYPES]
    )
    present = listing.select("batch_id", "file_type").distinct()
    wanted = requests_ok.select("batch_id").distinct().select("batch_id", F.inline(expected))
    return wanted.join(present, ["batch_id", "file_type"], "left_anti").select("batch_id", "file_type", "severity")


def delivery_files(files: DataFrame) -> DataFrame:
    """Files that belong to a delivery, typed by their upper-cased parent folder."""
    return (
        files.filter(F.col("batch_id").isNotNull())
        .withColumn("filename", file_name(F.col("path")))
        .withColumn("file_type", F.upper(parent_folder(F.col("path"))))
    )


def last_delivery_file(files: DataFrame, file_type: str) -> DataFrame:
    """Per batch, the delivery file of one type that sorts last by path."""
    typed = delivery_files(files).filter(F.col("file_type") == file_type)
    return latest_by(typed, ["batch_id"], [F.col("path").desc(), F.col("file_id").desc()])
