"""The drop-folder stream: its memory of each tenant's files, and what it keeps of files it has seen."""

import datetime as dt
import random
import threading

from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerspark.plans import fusion
from ledgerspark.plans import reports
from ledgerspark.session import new_work_dir
from ledgerspark.sources import listing as L
from ledgerspark.sources.tables import Tables
from ledgerspark.streaming import drop_folders as S


class MemoryMap(dict):
    """A map or value state held in a dictionary."""

    containsKey = dict.__contains__
    getValue = dict.get
    updateValue = dict.__setitem__

    def exists(self):
        return () in self

    def get(self):
        return self[()]

    def update(self, value):
        self[()] = value


def _listed(name, folder, day):
    return Row(file_id=name, folder=folder, path=f"/in/{folder}/{name}.xlsx", mtime=f"2024-01-{day:02d} 00:00:00")


def _newest(files):
    return max(files, key=lambda f: (f.mtime, f.path)).file_id


def test_files_are_taken_once_and_party_ledgers_wait(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    pair = fusion.newest_pairs(t).orderBy("tenant_id").first()
    directory = L.newest_in_folder(t.files, L.DIRECTORY_FOLDER).filter(f"tenant_id = '{pair.tenant_id}'").first().file_id
    base = new_work_dir(spark, "stream-test")
    pipeline = S.DropFolderPipeline(t, f"{base}/state")

    def arrive(number, *files):
        rows = [(i, pair.tenant_id, None, f"/in/{folder}/{i}.xlsx", dt.datetime(2024, 1, number), 1) for i, folder in files]
        spark.createDataFrame(rows, S.LISTING_SCHEMA).coalesce(1).write.parquet(f"{base}/arrivals/{number}")
        # Each arrival is taken by a new run of the stream.
        S.start(S.listing_stream(spark, f"{base}/arrivals"), pipeline, f"{base}/checkpoint").awaitTermination()
        return {r.file_id: (r.status, r.reference_file_id) for r in pipeline.final_outcomes().collect()}

    account, party = (pair.account_file_id, L.ACCOUNT_FOLDER), (pair.party_file_id, L.PARTY_FOLDER)
    unreadable = ("no-cells", L.CHART_FOLDER)
    before = {account[0]: ("SUCCESS", None), party[0]: ("SKIPPED", None), "no-cells": ("ERROR", None)}
    assert arrive(1, account, party, unreadable) == before
    assert arrive(2, account, party, unreadable) == before
    assert {(r.file_id, r.success) for r in pipeline.processed_log().collect()} == {(account[0], True), ("no-cells", False)}
    assert pipeline.fused().count() == 0
    assert arrive(3, (directory, L.DIRECTORY_FOLDER)) == {**before, party[0]: ("SUCCESS", directory)}

    times = {r.file_id: r["count"] for r in pipeline.outcomes_log().groupBy("file_id").count().collect()}
    assert times == {account[0]: 1, "no-cells": 1, party[0]: 2}
    waited = pipeline.pending_ledgers().collect()
    assert [(r.file_id, r.directory_file_id, r.processed) for r in waited] == [(party[0], directory, True)]

    extracts = pipeline.file_extracts()
    for file_id, extract in [(account[0], reports.account_ledger_extract), (party[0], reports.party_ledger_extract)]:
        expected = extract(spark, t.root).filter(f"file_id = '{file_id}'")
        found = extracts.filter(f"file_id = '{file_id}'").select(*expected.columns)
        assert expected.count() > 0 and sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    expected = fusion.grid_ledger_fusion(spark, t.root).filter(f"tenant_id = '{pair.tenant_id}'")
    assert sorted(pipeline.fused().select(*expected.columns).collect(), key=str) == sorted(expected.collect(), key=str)

    # A newer account ledger that can't be read leaves no stale fused ledger.
    assert arrive(4, ("later", L.ACCOUNT_FOLDER))["later"] == ("ERROR", None)
    assert pipeline.fused().count() == 0
