"""Find license notices in documents by diagonal voting.

Every run of words in a document whose hash equals that of a run in a license
template votes for a diagonal: the document position minus the template
position. A notice quoted word by word puts all its votes on one diagonal; one
with a few words added or left out spreads them over neighbouring diagonals,
which are merged. Only DataFrame operations are used: the hashes are joined
with the templates, which are few and fixed, and only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import let, lower_ascii

#: Phrases that name a license, each with its label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Further phrases and the standard notices of common licenses.
NOTICES = (
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("bsd license", "bsd"),
    ("creative commons attribution", "cc-by"),
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("all rights reserved", "proprietary"),
    ("dedicated to the public domain", "public-domain"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "mit",
    ),
    (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "apache",
    ),
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "gpl",
    ),
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "bsd",
    ),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
        "isc",
    ),
)
#: Templates of up to this many words must be quoted whole.
SHORT = 6
#: The share of a longer template's word runs that must be found, and how far apart the diagonals of one quotation may lie.
COVERAGE, DRIFT = 0.6, 3


def split_words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of other characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column) -> Column:
    """At each word the hash of two words from there, and of four."""
    following = lambda i, k: F.get(words, i + k)
    return F.transform(words, lambda w, i: F.struct(F.xxhash64(w, following(i, 1)).alias("two"), F.xxhash64(w, following(i, 1), following(i, 2), following(i, 3)).alias("four")))


def _templates(spark: SparkSession, texts: tuple[tuple[str, str], ...]) -> DataFrame:
    """The word runs of the templates: pairs for those under four words, else fours."""
    listed = F.array(*(F.struct(F.lit(k).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label")) for k, (text, label) in enumerate(texts)))
    words = spark.range(1).select(F.inline(listed)).select("template", "label", split_words(F.col("text")).alias("words")).withColumn("size", F.size("words"))
    rows = words.select("template", "label", "size", F.posexplode(_runs(F.col("words"))).alias("place", "run"))
    width = F.when(F.col("size") < 4, 2).otherwise(4)
    return rows.where(F.col("place") <= F.col("size") - width).select(
        "template", "label", "size", "place", F.col("run.two").alias("two"), F.when(F.col("size") >= 4, F.col("run.four")).alias("wanted"), (F.col("size") - width + 1).alias("runs")
    )


def scan(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (each place
    of a phrase as start word, words and label, in order), ``notices`` (the same for
    the notices found, with the share of the template that is there).

    A null text has no words. Repeated rows get equal results, also those that
    share a null id. Other columns are not kept.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    runs = keyed.select("doc_id", "text_hash", F.posexplode(let(split_words(F.col("text")), _runs)).alias("at", "run"))
    templates = _templates(spark, (*phrases, *notices))
    votes = (
        runs.select("doc_id", "text_hash", "at", F.col("run.two").alias("two"), F.col("run.four").alias("four"))
        .join(F.broadcast(templates), "two")
        .where("wanted is null or wanted = four")
        .select("doc_id", "text_hash", "template", "label", "size", "runs", "place", "at")
        .distinct()
    )
    diagonals = votes.groupBy("doc_id", "text_hash", "template", "label", "size", "runs", (F.col("at") - F.col("place")).alias("start")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    whole = diagonals.where(f"size <= {SHORT} and votes = runs").select("doc_id", "text_hash", "template", "label", "start", "size", F.lit(1.0).alias("share"))
    order = Window.partitionBy("doc_id", "text_hash", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > DRIFT, F.lit(True)).cast("int")
    quoted = (
        diagonals.where(f"size > {SHORT}")
        .withColumn("apart", apart)
        .withColumn("place", F.sum("apart").over(order))
        .groupBy("doc_id", "text_hash", "template", "label", "size", "runs", "place")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
        .where(F.col("votes") >= COVERAGE * F.col("runs"))
        # The span must be about as long as the template, or the votes are scattered over other text.
        .where("last - first + 4 between 0.5 * size and 1.5 * size")
        .select("doc_id", "text_hash", "template", "label", F.col("first").alias("start"), (F.col("last") - F.col("first") + 4).alias("size"), F.least(F.lit(1.0), F.col("votes") / F.col("runs")).alias("share"))
    )
    span = F.struct(F.col("start").cast("long").alias("start"), F.col("size").cast("long").alias("words"), "label", "share")
    is_phrase = F.col("template") < len(phrases)
    found = whole.unionByName(quoted).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.when(is_phrase, span))).alias("phrases"), F.sort_array(F.collect_list(F.when(~is_phrase, span))).alias("notices")
    )
    counted = keyed.select("doc_id", "text_hash", F.size(split_words(F.col("text"))).cast("long").alias("n_words"))
    match = counted["doc_id"].eqNullSafe(found["doc_id"]) & (counted["text_hash"] == found["text_hash"])
    none = F.array().cast("array<struct<start:bigint,words:bigint,label:string,share:double>>")
    return counted.join(found, match, "left").select(counted["doc_id"], "n_words", F.coalesce("phrases", none).alias("phrases"), F.coalesce("notices", none).alias("notices"))
