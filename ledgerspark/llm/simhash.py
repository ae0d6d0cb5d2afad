"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it. Documents whose fingerprints differ in few bits are
linked. Equal fingerprints are compared once, however many documents share
them.

The distinct fingerprints are compared exactly, tile by tile, with exclusive-or
and bit counts. To compare only tiles that can hold links, fingerprints are
dealt by some of their bits: the 64 bits are split into one band more than the
radius, and the rest of the word into as many again, so two fingerprints within
the radius agree in a band and in a part of the rest, and meet in a tile. Tiles
that hold too many are dealt out by further bits in the same way. Within a tile,
rows are ordered by population count, and blocks whose counts differ by more
than the radius are skipped.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import as_bytes, join_spread
from ledgerspark.llm.components import connected_components
from ledgerspark.session import materialize, ship_package

_LOWER = bytes(ord(chr(c).lower()) if chr(c) in string.ascii_uppercase else c for c in range(256))
HASH_SEED = 42
BLOCK = 1024
#: Fingerprints that a tile may hold.
TILE = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text, unsigned; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * counts > n).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the column ``into``: the fingerprint of the whole text as a
    signed 64-bit integer; 0 for a null text or one without words. A column
    already named ``into`` is replaced."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], np.uint64).view(np.int64))

    return docs.withColumn(into, hashed.asNondeterministic()(text))


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with each of several parts of the bits that it leaves free. Words that
    agree in its bits and differ in at most ``radius`` others agree in all bits of
    one of the results."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(free, radius + 1)]


def _masks(masks: list[int]) -> Column:
    return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))


def deal_tiles(prints: DataFrame, radius: int, most: int = TILE) -> DataFrame:
    """``fingerprint, mask, bits``: the tiles of each fingerprint, named by some of its bits.

    Tiles of over ``most`` fingerprints, as the copies of one text with small changes can fill,
    are dealt out again by more bits. The fewer bits are left free, the fewer
    fingerprints a tile can hold, so this ends. ``most`` is at least ``2 ** radius``.
    """
    masks = [finer for band in finer_masks(0, radius) for finer in finer_masks(band, radius)]
    tiles = prints.select("fingerprint", F.explode(_masks(masks)).alias("mask")).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    while True:
        large = materialize(tiles.groupBy("mask", "bits").count().where(F.col("count") > most).select("mask", "bits", F.lit(True).alias("large")), "large-tiles")
        found = [r["mask"] for r in large.select("mask").distinct().collect()]  # no more than there are masks
        if not found:
            return tiles
        finer = F.map_from_arrays(F.array(*(F.lit(m).cast("long") for m in found)), F.array(*(_masks(finer_masks(m % (1 << 64), radius)) for m in found)))
        own = F.when(F.col("large"), F.element_at(finer, F.col("mask"))).otherwise(F.array("mask"))
        dealt = join_spread(tiles, large, ["mask", "bits"], "left").select("fingerprint", F.explode(own).alias("mask")).distinct()
        tiles = materialize(dealt.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))), "tiles")


def link_tile(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct fingerprints of a tile, ordered by population
    count, the first one that it is linked to through others of the tile."""
    ones = np.bitwise_count(prints)
    labels = np.arange(len(prints))
    while True:
        before = labels.copy()
        for i in range(0, len(prints), BLOCK):
            for j in range(0, i + 1, BLOCK):
                if int(ones[i]) - int(ones[min(j + BLOCK, len(prints)) - 1]) > radius:
                    continue
                near = np.bitwise_count(prints[i : i + BLOCK, None] ^ prints[None, j : j + BLOCK]) <= radius
                a, b = np.nonzero(near)
                low = np.minimum(labels[i + a], labels[j + b])
                np.minimum.at(labels, i + a, low)
                np.minimum.at(labels, j + b, low)
        labels = labels[labels]
        if np.array_equal(labels, before):
            return labels


def near_links(prints: DataFrame, radius: int = 3, most: int = TILE) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints of ``prints`` (column
    ``fingerprint``). They join every two fingerprints that differ in at most
    ``radius`` bits, directly or through others as near, and no two that such
    steps don't join. One task holds no more than ``most`` of a tile's fingerprints and a batch."""
    ship_package(prints.sparkSession)
    dealt = deal_tiles(prints, radius, most).select("mask", "bits", "fingerprint").repartition("mask", "bits").sortWithinPartitions("mask", "bits", F.bit_count("fingerprint"))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)  # the tile that the next batch may go on with
        for batch in _with_end(batches):
            rows = held if batch is None else np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns]).astype(np.int64)], axis=1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            starts = np.concatenate([[0], new, [rows.shape[1]]])
            if batch is not None:
                held, starts = rows[:, starts[-2] :], starts[:-1]
            found = []
            for k in np.flatnonzero(np.diff(starts) > 1).tolist():
                tile = rows[2, starts[k] : starts[k + 1]]
                labels = link_tile(tile.view(np.uint64), radius)
                linked = np.flatnonzero(labels != np.arange(len(tile)))
                found.append(np.stack([tile[linked], tile[labels[linked]]]))
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(tiles, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id that links reach from it.

    Null texts and texts without words share fingerprint 0, which is linked
    like any other. Repeated rows stay. Where no document of a component has an
    id, ``component_id`` is null. Other columns are not kept.
    """
    prints = materialize(fingerprints(docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(first.select("fingerprint"), radius))
    classes = first.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = materialize(classes.join(named, "component").select("fingerprint", "component_id"), "classes")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
