"""The text operators applied to whole tables, each as ``(spark, tables_dir) -> DataFrame``.

Each job calls its operator with the parameters used in production and derives
short, comparable columns from the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, language_id, license_scan, line_dedup, packing, quality_rules, secret_scan, simhash, toxicity, url_filter, warc
from ledgerspark.session import new_work_dir

#: Whole domains and parts of sites that are known to be wanted or not.
URL_RULES = (
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and keep those that no quality rule rejects."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, quality_rules.plan_cascade(docs))
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    return judged.select("doc_id", *(q[m].alias(m) for m in quality_rules.MEASURES), failed.alias("base_failed"), (q["kept"] & ~failed).alias("kept"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the secrets in every document."""
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document with text: its lines, and those that repeat an earlier line of the corpus."""
    found = line_dedup.repeated_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeats").cast("long").alias("n_repeats"), "repeats")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licenses that every document names or quotes."""
    found = license_scan.scan(_table(spark, tables_dir, "documents"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page with each payload stored once, and read the archive back."""
    pages = _table(spark, tables_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = new_work_dir(spark, "archive")
    warc.write_archive(warc.resolve_revisits(pages), path)
    read = warc.read_archive(spark, path, with_payload=False)
    kind = dict(pages.dtypes)["id"]
    return read.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark passages in every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.size("leaks.spans") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents and place their pieces in training sequences."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.tokenize(docs, vocabulary_path()).drop("ids")
    return packing.pack(pieces, packing.most_pieces(docs))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in three bits or fewer."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by a checksum of the id, never serves for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~_held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from the labels of three quarters of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
