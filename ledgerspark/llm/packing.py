"""Pack tokenised documents into training sequences of a fixed length.

A document becomes its token ids and an end token. Documents longer than a
sequence are cut into full pieces and a rest. The pieces are dealt into groups
of bounded size by a hash, and each group is packed on its own by first-fit
decreasing: longest piece first, each into the first sequence with room. A
tournament tree over the free room of the sequences finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import free_name
from ledgerspark.session import ship_package

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_PIECES = 4096
#: How a byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
#: A text that holds this has one token there, numbered after all others.
END_OF_TEXT = "<|endoftext|>"


class WordTokens(dict):
    """Token ids (as little-endian unsigned 32-bit bytes) by word.

    A single space before a word always belongs to that word, so a text can be
    tokenised word by word and most words come from this cache, which is
    emptied when full. Texts with other white space after a space, or with
    ``END_OF_TEXT``, are tokenised whole.
    """

    def __init__(self, path: str):
        """``path``: the byte-level BPE vocabulary as lines of token and rank."""
        import base64

        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: str) -> bytes:
        found = self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text)
        return np.array(found, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("white space after a space")
        found = self.ids(" " + word)
        if len(word) <= 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:  # white space before it is split as at the end of a text
            return self.ids(text)
        head, *words = text.split(" ")
        try:
            return self.ids(head) + b"".join(map(self.__getitem__, words))
        except ValueError:
            return self.ids(text)


def tokenize(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: ``doc_id, start, length, ids`` (little-endian
    unsigned 32-bit token ids), ``ids_crc32`` and ``doc_tokens``.

    ``vocabulary`` is a file on every executor. A null text gives the end token
    alone. Repeated rows give their pieces repeatedly; other columns are not
    kept.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]))

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:binary,ids_crc32:bigint,doc_tokens:bigint>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, end = WordTokens(vocabulary), END_TOKEN.to_bytes(4, "little")
        for texts in batches:
            rows = []
            for t in texts.to_pylist():
                ids = words.encode(t or "") + end
                cut = [(k, ids[4 * k : 4 * (k + length)]) for k in range(0, len(ids) // 4, length)]
                rows.append([{"start": k, "length": len(p) // 4, "ids": p, "ids_crc32": zlib.crc32(p), "doc_tokens": len(ids) // 4} for k, p in cut])
            yield pa.array(rows, kind)

    return docs.select(F.col(id).alias("doc_id"), F.inline(pieces.asNondeterministic()(text)))


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its bin and its offset there.

    The tree's leaves hold the free room of the bins, each inner node the
    larger of its two children. Pieces as long as a bin don't enter the tree.
    """
    full = sizes >= room
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    bins[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    rest = rest[np.argsort(-sizes[rest], kind="stable")]
    leaves = 1 << max(0, len(rest) - 1).bit_length()
    tree = [room] * (2 * leaves)
    for k, size in zip(rest.tolist(), sizes[rest].tolist(), strict=True):
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[k], offsets[k] = int(full.sum()) + node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def most_pieces(docs: DataFrame, text: str = "text", length: int = SEQUENCE_TOKENS) -> int:
    """A bound on the pieces that ``tokenize`` makes of ``docs``: no token is shorter than a byte."""
    rest = F.sum(F.floor(F.octet_length(text) / length))
    return docs.agg(F.count("*") + F.coalesce(rest, F.lit(0))).first()[0]


def _dealt(pieces: DataFrame, n_pieces: int, group: str) -> DataFrame:
    """``pieces`` with the number of their group as column ``group``."""
    groups = max(1, -(-n_pieces // GROUP_PIECES))
    return pieces.withColumn(group, F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit("group")), F.lit(groups)))


def pack(pieces: DataFrame, n_pieces: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (columns ``doc_id, start, length, ids_crc32`` and any others) with
    ``sequence_id`` and ``offset``.

    ``n_pieces``, their number or a bound such as ``most_pieces``, sets the number of groups, of about
    ``GROUP_PIECES`` pieces each. A document's pieces are dealt to all groups, so a
    document of any length is spread. Pieces lie in a sequence without
    gaps from offset 0, and the order within a group follows id, start and checksum, so a
    repeated task packs alike.
    """
    ship_package(pieces.sparkSession)
    group = free_name(pieces, "group")
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable").drop(columns=group)
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return _dealt(pieces, n_pieces, group).groupBy(group).applyInPandas(place, schema)


def packed_sequences(pieces: DataFrame, n_pieces: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The ``sequences`` of ``pack(pieces, n_pieces)``, with the token ids shuffled once: the task that
    packs a group, which holds its sequences whole, also lays them out."""
    ship_package(pieces.sparkSession)
    types = {f.name: f.dataType.simpleString() for f in pieces.schema}
    schema = f"sequence_id bigint, doc_ids array<{types['doc_id']}>, starts array<{types['start']}>, n_tokens bigint, ids binary"

    def lay_out(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids_crc32")])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        order = np.lexsort((offsets, bins))
        rows, bins = rows.take(order), bins[order]
        cuts = [*np.flatnonzero(np.diff(bins, prepend=-1)).tolist(), len(bins)]
        in_sequences = lambda name: (lambda x: [x[a:b] for a, b in pairwise(cuts)])(rows[name].to_pylist())
        kind = lambda name: pa.list_(rows.schema.field(name).type)
        return pa.table(
            {
                "sequence_id": pa.array((key[0].as_py() << 32) + bins[cuts[:-1]], pa.int64()),
                "doc_ids": pa.array(in_sequences("doc_id"), kind("doc_id")),
                "starts": pa.array(in_sequences("start"), kind("start")),
                "n_tokens": pa.array(map(sum, in_sequences("length")), pa.int64()),
                "ids": pa.array(map(b"".join, in_sequences("ids")), pa.binary()),
            }
        )

    wanted = pieces.select("doc_id", "start", "length", "ids", "ids_crc32")
    return _dealt(wanted, n_pieces, "group").groupBy("group").applyInArrow(lay_out, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per training sequence: ``sequence_id``, ``doc_ids`` and ``starts``
    of its pieces in order, ``n_tokens``, and ``ids``, the pieces' token ids
    laid end to end."""
    piece = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    rows = packed.groupBy("sequence_id").agg(piece.alias("p"))
    return rows.select(
        "sequence_id",
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.start").alias("starts"),
        F.aggregate("p.length", F.lit(0).cast("long"), lambda n, x: n + x).alias("n_tokens"),
        F.aggregate("p.ids", F.lit(b""), lambda ids, x: F.concat(ids, x)).alias("ids"),
    )
