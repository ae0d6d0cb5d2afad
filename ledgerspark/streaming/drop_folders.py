"""Consume drop-folder files as they arrive.

The stream's rows are file listings (``file_id, tenant_id, batch_id, path,
mtime, length``). Keyed state (``tenant_files``) turns them into tasks: reports
to extract, party ledgers that wait for a directory of their tenant, and tenants
whose fused ledger is out of date. Each micro-batch sends its tasks through the
batch jobs and keeps one outcome per file. It copies the sheets of its own tasks
once and parses each of them once, for the extracts and the fused ledgers alike;
it never reads the earlier files or outcomes.

Every write is keyed by the micro-batch id and overwrites its own folder, so a
replayed micro-batch replaces what it wrote instead of appending twice, and a
restart from the checkpoint neither loses nor repeats a file. A file that is
listed again is not taken again, whether it passed or failed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators import reports as R
from ledgerspark.plans import fusion as PF
from ledgerspark.plans import reports as PR
from ledgerspark.session import side_by_side
from ledgerspark.sources import headed as H
from ledgerspark.sources import listing as L
from ledgerspark.sources.tables import Tables
from ledgerspark.streaming import tenant_files as TF

LISTING_SCHEMA = "file_id string, tenant_id string, batch_id string, path string, mtime timestamp_ntz, length bigint"
LISTING_COLUMNS = ["file_id", "tenant_id", "batch_id", "path", "mtime", "length"]
OUTCOME_SCHEMA = (
    "file_id string, tenant_id string, folder string, file_type string, status string, "
    "reference_file_id string, first_directory_id string, `rows` bigint, waited boolean, arrived timestamp_ntz"
)
AMOUNTS = ["debit", "credit", "solde"]
EXTRACTS = {
    "account_entries": L.ACCOUNT_FOLDER,
    "party_entries": L.PARTY_FOLDER,
    "journal_codes": L.JOURNAL_FOLDER,
    "chart_accounts": L.CHART_FOLDER,
}
EXTRACT_COLUMNS = [
    "numero_compte", "libelle_compte", "compte_tiers", "type", "intitule_du_tiers", "centralisateur", "periode",
    "date_gl", "entite", "compte", "date", "code_journal", "numero_piece", "libelle_ecriture", *AMOUNTS,
    "intitule_journal", "compte_tresorerie", "intitule_compte", "nature_compte", "classe", "date_tirage",
]
FUSED_KEY = ["tenant_id", "account_file_id", "party_file_id"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _schema(texts: list[str], columns: list[str]) -> str:
    """Text columns, the row number, and further columns typed by name."""
    typed = [f"`{c}` {'decimal(18,2)' if c in AMOUNTS else 'string'}" for c in columns]
    return ", ".join([*(f"{c} string" for c in texts), "row_no bigint", *typed])


class DropFolderPipeline:
    """The ``foreachBatch`` handler of the drop-folder stream."""

    def __init__(self, tables: Tables, state_dir: str, run_date: str | None = None):
        self.tables = tables
        self.state_dir = state_dir.rstrip("/")
        self.work_dir = f"{self.state_dir}/work-{uuid.uuid4().hex[:12]}"
        self.run_date = run_date or PR.today_dmy()

    # -- state folders

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.state_dir}/{name}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def _read(self, name: str, schema: str) -> DataFrame:
        spark = self.tables.spark
        try:
            return spark.read.schema(f"{schema}, batch bigint").parquet(self._path(name))
        except Exception as exc:  # the folder does not exist before its first write
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], f"{schema}, batch bigint")
            raise

    def outcomes_log(self) -> DataFrame:
        return self._read("outcomes", OUTCOME_SCHEMA)

    # -- one micro-batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Written first: the state is updated once, however often the tasks are read.
        # Dealt anew, so that the few tasks don't make a file for each state partition.
        few = self.tables.spark.sparkContext.defaultParallelism
        batch.repartition(few).write.mode("overwrite").parquet(self._path("tasks", batch_id))
        tasks = L.with_path_parts(self.tables.spark.read.parquet(self._path("tasks", batch_id)))

        sheets = self._copy_sheets(tasks)
        ledgers = self._read_ledgers(sheets)
        newest = tasks.filter(F.col("task") == TF.FUSE).withColumns(
            {"batch_id": F.lit(None).cast("string"), "length": F.lit(None).cast("bigint")}
        )
        # Neither needs the other, and each has steps that leave cores idle.
        side_by_side(self.tables.spark, lambda step: step(), [
            lambda: self._take_reports(sheets, ledgers, tasks.filter(F.col("task") == TF.EXTRACT), batch_id),
            lambda: self.refresh_fusion(ledgers, newest.select(*LISTING_COLUMNS), batch_id),
        ])

    def _keep(self, name: str, rows: DataFrame, *by: str) -> DataFrame:
        """``rows`` written to this run's work folder, where the next micro-batch replaces them."""
        path = f"{self.work_dir}/{name}"
        rows.write.mode("overwrite").partitionBy(*by).parquet(path)
        return self.tables.spark.read.schema(rows.schema).parquet(path)

    def _copy_sheets(self, tasks: DataFrame) -> DataFrame:
        """The sheets of all tasks by ``folder``. The table of all sheets is read
        once for them; every later step reads the folders it needs."""
        folders = tasks.select("file_id", "folder").distinct()
        return self._keep("sheets", self.tables.with_few_sheets(tasks).cells.join(folders, "file_id"), "folder")

    def _read_ledgers(self, sheets: DataFrame) -> dict[str, DataFrame]:
        """Entries of the account and party ledgers, and the party directories.
        Both the extracts and the fused ledgers are made of them."""
        accounts, parties, directories = (
            sheets.filter(F.col("folder") == folder).drop("folder") for folder in TF.FUSION_FOLDERS
        )
        parsed = {
            "accounts": R.account_entries(R.parse_account_ledger(accounts)),
            "parties": R.party_raw_entries(R.parse_party_ledger(parties)),
            "directories": H.party_directory(directories, exact=True),
        }
        kept = {}
        side_by_side(self.tables.spark, lambda name: kept.update({name: self._keep(name, parsed[name])}), parsed)
        return kept

    def _take_reports(self, sheets: DataFrame, ledgers: dict[str, DataFrame], reports: DataFrame, batch_id: int) -> None:
        """Extract the reports and keep the outcome of each."""
        counts = self._extract(sheets, ledgers, reports, batch_id)
        final = self._judge(sheets, reports).join(counts, "file_id", "left")
        final = final.withColumn("rows", F.coalesce("_rows", F.lit(0)).cast("bigint")).drop("_rows")
        final.write.mode("overwrite").parquet(self._path("outcomes", batch_id))

    def _judge(self, sheets: DataFrame, reports: DataFrame) -> DataFrame:
        """Status of each report: a list needs its header row, a ledger any row."""
        routes = self.tables.drop_folders.select("folder", "file_type").dropDuplicates(["folder"])
        c0 = F.get(F.col("cells"), 0)
        c1 = F.lower(F.coalesce(F.get(F.col("cells"), 1), F.lit("")))
        header = F.when(F.col("folder") == L.JOURNAL_FOLDER, c0 == "Code").otherwise((c0 == "Type") & c1.contains("compte"))
        is_list = F.col("folder").isin(L.JOURNAL_FOLDER, L.CHART_FOLDER)
        lists = sheets.filter(is_list & (F.col("row_no") < 15)).filter(header)
        readable = sheets.filter(~is_list).select("file_id").unionByName(lists.select("file_id")).distinct()
        status = (
            F.when((F.col("folder") == L.PARTY_FOLDER) & F.col("reference_file_id").isNull(), "SKIPPED")
            .when(F.col("readable"), "SUCCESS")
            .otherwise("ERROR")
        )
        # The routing table has one row per folder, whatever the data.
        reports = reports.join(F.broadcast(routes), "folder", "left")
        return reports.join(readable.withColumn("readable", F.lit(True)), "file_id", "left").select(
            "file_id", "tenant_id", "folder", "file_type", status.alias("status"), "reference_file_id",
            "first_directory_id", "waited", F.col("mtime").alias("arrived"),
        )

    def _extract(self, sheets: DataFrame, ledgers: dict[str, DataFrame], reports: DataFrame, batch_id: int) -> DataFrame:
        """Write each report's extracted rows for this micro-batch and return
        the row count per file. Waiting ledgers and unreadable files have none."""
        pairing = reports.filter((F.col("folder") == L.PARTY_FOLDER) & F.col("reference_file_id").isNotNull()).select(
            "file_id", F.col("reference_file_id").alias("directory_file_id")
        )
        journals, charts = (
            sheets.filter(F.col("folder") == folder).drop("folder") for folder in (L.JOURNAL_FOLDER, L.CHART_FOLDER)
        )
        extracts = {
            "account_entries": R.grid_of(ledgers["accounts"], reports).drop("section_row"),
            "party_entries": R.enrich_parties(ledgers["parties"], pairing, ledgers["directories"]).drop(
                "section_row", "directory_file_id"
            ),
            "journal_codes": R.journal_codes(R.parse_journal_list(journals, self.run_date)),
            "chart_accounts": R.chart_accounts(R.parse_chart(charts, self.run_date)).drop("type_imprime"),
        }
        paths = {name: self._path(f"extracts/{name}", batch_id) for name in extracts}
        side_by_side(self.tables.spark, lambda name: extracts[name].write.mode("overwrite").parquet(paths[name]), extracts)
        written = [self.tables.spark.read.parquet(path).select("file_id") for path in paths.values()]
        return reduce(DataFrame.unionByName, written).groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))

    def refresh_fusion(self, ledgers: dict[str, DataFrame], newest: DataFrame, batch_id: int) -> None:
        """Recompute the fused ledger of the tenants whose newest files ``newest`` lists.

        The rows and the list of tenants are written under the micro-batch
        id, so a tenant whose new result is empty has no rows afterwards.
        """
        pairing = L.directory_pairing(newest).filter(F.col("status") == "PAIRED")
        parties = R.enrich_parties(ledgers["parties"], pairing, ledgers["directories"])
        pairs = PF.newest_pairs(self.tables.with_files(newest))
        fused = PF.fuse_pairs(*PF.with_pairs(ledgers["accounts"], parties, pairs))
        fused.write.mode("overwrite").parquet(self._path("fused", batch_id))
        # Written last: readers switch to this batch once its rows are there.
        newest.select("tenant_id").distinct().write.mode("overwrite").parquet(self._path("refreshed", batch_id))

    # -- results

    def final_outcomes(self) -> DataFrame:
        """One row per consumed report: its latest outcome."""
        return L.latest_by(self.outcomes_log(), ["file_id"], [F.col("batch").desc()]).drop("batch")

    def processed_log(self) -> DataFrame:
        """Files consumed once, passed or failed; waiting ledgers are absent."""
        final = self.final_outcomes().filter(F.col("status").isin("SUCCESS", "ERROR"))
        return final.select("file_id", "file_type", (F.col("status") == "SUCCESS").alias("success"))

    def pending_ledgers(self) -> DataFrame:
        """Party ledgers that arrived before any directory of their tenant,
        with the directory that ended their wait."""
        return self.final_outcomes().filter("waited").select(
            "file_id", "tenant_id", "arrived", F.col("first_directory_id").alias("directory_file_id"),
            F.col("first_directory_id").isNotNull().alias("processed"),
        )

    def file_extracts(self) -> DataFrame:
        """Every extracted row with the micro-batch that wrote it. Columns that
        a report type lacks are null."""
        found = None
        for name, folder in EXTRACTS.items():
            rows = self._read(f"extracts/{name}", _schema(["tenant_id", "file_id"], EXTRACT_COLUMNS))
            rows = rows.withColumn("folder", F.lit(folder))
            found = rows if found is None else found.unionByName(rows)
        routes = self.tables.drop_folders.select("folder", "file_type").dropDuplicates(["folder"])
        return found.join(F.broadcast(routes), "folder", "left").select(
            F.col("batch").alias("micro_batch"), "tenant_id", "file_id", "row_no", "file_type", *EXTRACT_COLUMNS
        )

    def fused(self) -> DataFrame:
        """Each tenant's fused ledger as of its latest refresh."""
        latest = self._read("refreshed", "tenant_id string").groupBy("tenant_id").agg(F.max("batch").alias("batch"))
        return self._read("fused", _schema(FUSED_KEY, PF.FUSED_COLUMNS)).join(latest, ["tenant_id", "batch"]).drop("batch")


def start(
    listing_stream: DataFrame,
    pipeline: DropFolderPipeline,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the stream: once over what is available, or polling each minute."""
    writer = TF.tasks(listing_stream).writeStream.foreachBatch(pipeline).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    # Keyed state needs this store. A query keeps the settings it was started
    # with, so the session's own setting is put back.
    conf = listing_stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def listing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of listing rows from Parquet files dropped into ``folder``,
    taken in order of arrival."""
    return (
        spark.readStream.schema(LISTING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
