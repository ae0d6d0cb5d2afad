"""Find passages of benchmark items in documents with a full-text index per shard.

Words are compared after A-Z are put in lower case; everything ASCII that is not
a letter or digit parts words. An item's windows are all its runs of
``window`` words, or its whole text where that is shorter. Each shard (a group
of whole documents inside one task) gets an FM-index over its words: the
Burrows-Wheeler transform in a wavelet matrix that answers rank queries. All
windows are searched backwards at once, their occurrences located by walking to
sampled suffix positions, and overlapping spans merged.

Only stretches of benchmark words long enough to hold a window enter the index.
No occurrence can lie elsewhere, so this changes the cost and not the result.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import as_bytes, free_name, let
from ledgerspark.session import ship_package

#: Lower-cases ASCII letters, keeps digits and bytes of other characters, makes the rest spaces.
_WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c) in string.ascii_letters + string.digits else c if c >= 128 else 32 for c in range(256))
SAMPLED = 8
SHARD_WORDS = 1 << 20
#: Benchmark windows that one pass over the documents searches for.
BLOCK_WINDOWS = 2_000_000


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WaveletMatrix:
    """A sequence of small integers that counts a symbol in any prefix."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for b in range(bits - 1, -1, -1):
            bit = (symbols >> b) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((b, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``end``; element by element."""
        start = np.zeros_like(end)
        for b, ones, zeros in self.levels:
            up = (symbol >> b) & 1 == 1
            end = np.where(up, zeros + ones[end], end - ones[end])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return end - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    n, width = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        both = rank * (max(n, int(rank.max())) + 2) + following
        order = np.argsort(both, kind="stable")
        ordered = both[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Backward search over a sequence of positive integers."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)  # the end, smaller than any other
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.ranks = WaveletMatrix(self.last, max(1, int(symbols.max()).bit_length()))
        kept = order % SAMPLED == 0
        self.kept, self.place = np.concatenate([[0], np.cumsum(kept)]), order[kept]

    def search(self, patterns: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each pattern. The
        patterns are the rows of a matrix, filled from the right."""
        lo, hi = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.last), np.int64)
        for k in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((sizes >= k) & (lo < hi))
            symbol = patterns[live, -k]
            there = symbol < len(self.before) - 1
            hi[live[~there]] = lo[live[~there]]
            live, symbol = live[there], symbol[there]
            lo[live] = self.before[symbol] + self.ranks.rank(symbol, lo[live])
            hi[live] = self.before[symbol] + self.ranks.rank(symbol, hi[live])
        return lo, np.maximum(lo, hi)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row's suffix."""
        found, steps = np.full(len(rows), -1, np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            at = rows[open_]
            done = self.kept[at + 1] > self.kept[at]
            found[open_[done]] = self.place[self.kept[at[done]]] + steps[open_[done]]
            open_, at = open_[~done], at[~done]
            symbol = self.last[at]
            rows[open_] = self.before[symbol] + self.ranks.rank(symbol, at)
            steps[open_] += 1
        return found


@dataclass
class Phrases:
    """The distinct windows of some benchmark items."""

    vocabulary: dict[bytes, int]
    patterns: np.ndarray
    sizes: np.ndarray
    items: list[list]  # the items that hold each window

    @classmethod
    def of(cls, items: list[tuple[object, str | None]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words((text or "").encode("utf-8", "replace"))]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[k : k + window])].add(item)
        patterns = np.zeros((len(owners), window), np.int64)
        for row, w in zip(patterns, owners, strict=True):
            row[window - len(w) :] = w
        return cls(vocabulary, patterns, np.array([len(w) for w in owners], np.int64), [list(x) for x in owners.values()])

    def find(self, texts: list[list[int]]) -> list[tuple[list[tuple[int, int]], set]]:
        """For each text (as word numbers, 0 for words of no item): the merged
        spans of words inside windows, and the items whose windows occur."""
        out: list[tuple[list[tuple[int, int]], set]] = [([], set()) for _ in texts]
        if not len(self.sizes):
            return out
        symbols = np.fromiter((s for t in texts for s in (*t, 0)), np.int64)
        known = np.concatenate([[0], symbols > 0, [0]]).astype(np.int8)
        begin, end = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
        long_enough = end - begin >= self.sizes.min()
        begin, end = begin[long_enough], end[long_enough]
        if not len(begin):
            return out
        size = end - begin + 1  # with the unknown word, or the end of the text, that follows
        place = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
        index = FMIndex(symbols[place] + 1)
        lo, hi = index.search(np.where(self.patterns > 0, self.patterns + 1, 0), self.sizes)
        which = np.repeat(np.arange(len(lo)), hi - lo)
        rows = np.arange(len(which)) + np.repeat(lo - (np.cumsum(hi - lo) - (hi - lo)), hi - lo)
        starts = place[index.locate(rows)]
        text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        order = np.argsort(starts, kind="stable")
        owner = np.searchsorted(text_start, starts, side="right") - 1
        for k in order.tolist():
            spans, items = out[owner[k]]
            first = int(starts[k] - text_start[owner[k]])
            last = first + int(self.sizes[which[k]])
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
            else:
                spans.append((first, last))
            items.update(self.items[which[k]])
        return out


def _search(docs: DataFrame, phrases: Phrases, text: str, into: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value.vocabulary
        for texts in batches:
            rows, shard, held = [], [], 0
            given = as_bytes(texts)
            for k, t in enumerate(given):
                shard.append([known.get(w, 0) for w in split_words(t)])
                held += len(shard[-1])
                if held >= SHARD_WORDS or k == len(given) - 1:
                    for ids, (spans, items) in zip(shard, shared.value.find(shard), strict=True):
                        rows.append({"n_words": len(ids), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(map(str, items))})
                    shard, held = [], 0
            yield pa.array(rows, kind)

    return docs.withColumn(into, hits.asNondeterministic()(text))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", into: str = "leaks", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, the merged ``spans``
    of words (end exclusive) inside any occurrence of a benchmark window, and
    the ``items`` whose windows occur, as sorted strings.

    Null texts have no words; items without words or id match nothing; repeated
    items count once. A column already named ``into`` is replaced. The benchmark
    is read to the driver item by item and searched for in blocks of bounded
    size, each against all documents.
    """
    ship_package(docs.sparkSession)
    blocks, block, held = [], [], 0
    for row in benchmark.where(F.col(item).isNotNull()).select(item, item_text).distinct().orderBy(item, item_text).toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1] or "") // 2
        if held >= BLOCK_WINDOWS:
            blocks.append(block)
            block, held = [], 0
    blocks.append(block)
    out = _search(docs, Phrases.of(blocks[0], window), text, into)
    earlier = free_name(out, "earlier")
    for more in blocks[1:]:
        out = _search(out.withColumnRenamed(into, earlier), Phrases.of(more, window), text, into)
        spans = F.array_sort(F.concat(F.col(earlier)["spans"], F.col(into)["spans"]))
        merged = F.aggregate(
            spans,
            F.slice(spans, 1, 0),
            lambda done, s: F.when(
                (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
                F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
            ).otherwise(F.concat(done, F.array(s))),
        )
        items = F.array_sort(F.array_union(F.col(earlier)["items"], F.col(into)["items"]))
        out = out.withColumn(into, F.struct(F.col(into)["n_words"].alias("n_words"), merged.alias("spans"), items.alias("items"))).drop(earlier)
    return out


def cut_leaks(found: DataFrame, text: str = "text", leaks: str = "leaks") -> DataFrame:
    """The result of ``find_leaks`` with the spans cut out of the texts, and without the documents that have no words
    left because of it. What stands between a removed word and the next goes too; all other characters stay. Texts
    without spans, null ones among them, don't change."""
    mark = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    words = F.regexp_extract_all(text, F.lit(f"([^{mark}]+[{mark}]*)"), F.lit(1))
    spans = F.col(leaks)["spans"]
    kept = F.arrays_zip(
        F.concat(F.array(F.lit(0).cast("long")), spans["end"]).alias("start"), F.concat(spans["start"], F.array(F.col(leaks)["n_words"])).alias("end")
    )
    rest = let(words, lambda w: F.array_join(F.transform(kept, lambda k: F.array_join(F.slice(w, k["start"].cast("int") + 1, (k["end"] - k["start"]).cast("int")), "")), ""))
    before = F.regexp_extract(text, f"^[{mark}]*", 0)
    gone = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    left = found.where((F.size(spans) == 0) | (gone < F.col(leaks)["n_words"]))
    return left.withColumn(text, F.when(F.size(spans) > 0, F.concat(before, rest)).otherwise(F.col(text)))
