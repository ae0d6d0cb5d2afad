"""Delivery listings: prefix matching, failed requests and newest requests."""

import datetime as dt

from ledgerspark.sources import listing as L

FILES = "file_id string, tenant_id string, batch_id string, path string, mtime timestamp, length bigint"
REQS = "batch_id string, client_id string, s3_prefix string, requested_at timestamp, accept_default_period boolean"
T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _files(spark):
    # Made-up bucket paths for the test.
    rows = [
        ("f1", "c1", "B1", "s3a://bkt/c1/B1/GRAND_LIVRE_COMPTES/gl.xlsx"),
        ("f2", "c1", "B1", "s3a://bkt/c1/B1/plan_tiers/pt.xlsx"),
        ("f3", "c1", "B1", "s3a://bkt/c1/B1/CODE_JOURNAL/.~lock.cj.xlsx"),
        ("f4", "c1", "B10", "s3a://bkt/c1/B10/PLAN_COMPTES/pc.xlsx"),
        ("f5", "c2", "B2", "s3a://bkt/c2/B2/GRAND_LIVRE_TIERS/gt.xlsx"),
    ]
    return spark.createDataFrame([(*r, T0, 1) for r in rows], FILES)


def test_listing_types_files_and_skips_hidden_names(spark):
    reqs = spark.createDataFrame([("B1", "c1", "s3a://bkt/c1/B1/", T0, False)], REQS)
    listing, failures = L.delivery_listing(reqs, _files(spark))
    got = sorted((r.file_id, r.file_type) for r in listing.collect())
    assert got == [("f1", "GRAND_LIVRE_COMPTES"), ("f2", "PLAN_TIERS")]
    assert failures.count() == 0


def test_prefix_is_a_text_prefix_not_a_folder(spark):
    # 's3a://bkt/c1/B1' also starts the paths of batch B10.
    reqs = spark.createDataFrame([("B1", "c1", "s3a://bkt/c1/B1", T0, False)], REQS)
    listing, _ = L.delivery_listing(reqs, _files(spark))
    assert sorted(r.file_id for r in listing.collect()) == ["f1", "f2", "f4"]


def test_failed_requests_have_a_reason_and_list_nothing(spark):
    reqs = spark.createDataFrame(
        [
            ("B1", " ", "s3a://bkt/c1/B1/", T0, False),
            ("B2", "c2", None, T0, False),
            ("B3", "c3", "s3a://bkt/c3/B3/", T0, False),
            ("B4", "c2", "s3a://bkt/c2/B2/", T0, False),
        ],
        REQS,
    )
    listing, failures = L.delivery_listing(reqs, _files(spark))
    reasons = {r.batch_id: r.reason for r in failures.collect()}
    assert reasons == {
        "B1": "client_id manquant",
        "B2": "s3_prefix manquant",
        "B3": "aucun fichier sous le préfixe",
    }
    assert sorted(r.file_id for r in listing.collect()) == ["f5"]


def test_latest_request_per_batch_wins(spark):
    reqs = spark.createDataFrame(
        [("B1", "c1", "s3a://bkt/c1/nothing/", T0, False), ("B1", "c1", "s3a://bkt/c1/B1/", T1, False)], REQS
    )
    listing, failures = L.delivery_listing(reqs, _files(spark))
    assert failures.count() == 0
    assert sorted(r.file_id for r in listing.collect()) == ["f1", "f2"]


def test_a_prefix_without_a_slash_lists_the_folders_that_it_starts(spark):
    rows = [("a1", "a", "x", "acme-2024/PLAN_TIERS/p.xlsx"), ("a2", "a", "x", "acme/PLAN_TIERS/p.xlsx"), ("b1", "b", "x", "bolt/PLAN_TIERS/acme.xlsx")]
    files = spark.createDataFrame([(*r, T0, 1) for r in rows], FILES)
    reqs = spark.createDataFrame([("B1", "a", "acme", T0, False), ("B2", "b", "b", T0, False), ("B3", "b", "acme-2024/PLAN_TIERS/p.xlsx.and.more", T0, False)], REQS)
    listing, failures = L.delivery_listing(reqs, files)
    assert sorted((r.batch_id, r.file_id) for r in listing.collect()) == [("B1", "a1"), ("B1", "a2"), ("B2", "b1")]
    assert [r.batch_id for r in failures.collect()] == ["B3"]
