"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)`` over the columns of the
``documents`` table. ``run`` writes each result to the shared folder and reads
it back for the next stage, so a lost executor costs one stage at most. All
stages but the last return the columns that they were given.

Rows with null texts or ids, repeated rows, empty tables and further columns
are taken by every stage as the operator that it calls documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, language_id, line_dedup, packing, simhash
from ledgerspark.llm.common import free_name
from ledgerspark.llm.queries import vocabulary_path
from ledgerspark.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no letter, and so no language."""
    if not {"lang", "doc_id"} <= set(docs.columns):
        raise ValueError("documents need the columns doc_id and lang")
    into = free_name(docs, "language")
    found = language_id.identify(docs, language_id.train(docs), into=into)
    return found.where(F.col(into)["lang"] != language_id.UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of each class of repeated lines; documents left without text go."""
    return _measured(line_dedup.drop_repeated_lines(docs))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it is there, set anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Rows with the id that stays are kept once for each different text.
    Documents without an id belong to no group and stay.
    """
    found = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    own = free_name(docs, "group_id")
    stays = found.where("doc_id = component_id").select(F.col("doc_id").alias(own)).distinct()
    kept = docs.where("doc_id is not null").join(stays, F.col("doc_id") == F.col(own), "left_semi")
    kept = kept.withColumn(own, F.sha2("text", 256)).dropDuplicates(["doc_id", own]).drop(own)
    return kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages of benchmark items out of the documents; those left without words go."""
    into = free_name(docs, "leaks")
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"), into=into)
    return _measured(decontamination.cut_leaks(found, leaks=into).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of up to 2,048 tokens, with the ids of their documents."""
    return packing.packed_sequences(packing.tokenize(docs, vocabulary_path()), packing.most_pieces(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
