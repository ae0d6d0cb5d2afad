"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept when no rule rejects it. Whichever order the rules run in,
the verdict is the same; the order decides only what it costs. ``plan_cascade``
therefore measures each rule's time and rejections on a bounded sample and puts
the rules with most rejections per second first, so that most bad documents
never reach the expensive rules.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import as_bytes
from ledgerspark.session import ship_package

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Page:
    """One text (UTF-8 bytes) and its measures, each computed when first asked for.

    Words are separated by ASCII white space only.
    """

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 8-word windows that occur twice or more."""
        n = self.n_words
        if n <= WINDOW:
            return 0
        ids = np.fromiter(map(hash, self.words), np.int64, n).view(np.uint64)
        windows = np.zeros(n - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[k : n - WINDOW + 1 + k]
        ordered = np.sort(windows)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            return 0
        starts = np.flatnonzero(np.isin(windows, repeated))
        edges = np.zeros(n + 1, np.int64)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Page], bool]


def _too_short(p: Page) -> bool:
    return p.n_words < 20


def _repeats_passages(p: Page) -> bool:
    return 100 * p.n_repeat_words > 30 * p.n_words


def _full_of_symbols(p: Page) -> bool:
    return 10 * p.n_symbols > p.n_words


def _repeats_lines(p: Page) -> bool:
    return 2 * p.n_dup_lines > len(p.lines)


def _odd_word_length(p: Page) -> bool:
    return not 2 * p.n_words <= p.word_chars <= 15 * p.n_words


def _one_word_dominates(p: Page) -> bool:
    return p.n_words > 0 and 100 * Counter(p.words).most_common(1)[0][1] > 35 * p.n_words


def _few_letters(p: Page) -> bool:
    """Under half of the characters in words are letters."""
    joined = b"".join(p.words).decode("utf-8", "replace")
    return 2 * sum(map(str.isalpha, joined)) < len(joined)


#: Fewer than 20 words; over 30 % of the words in repeated passages; more than
#: a symbol for each 10 words; over half of the lines repeated; mean word length
#: outside 2 to 15; one word over 35 % of all; under half of the characters letters.
RULES = (
    Rule("too_short", _too_short),
    Rule("repeats_passages", _repeats_passages),
    Rule("full_of_symbols", _full_of_symbols),
    Rule("repeats_lines", _repeats_lines),
    Rule("odd_word_length", _odd_word_length),
    Rule("one_word_dominates", _one_word_dominates),
    Rule("few_letters", _few_letters),
)


def plan_cascade(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = 2000) -> tuple[Rule, ...]:
    """``rules`` ordered by rejections per second of work on a sample.

    About ``sample_rows`` documents are sampled, whatever the size of ``docs``;
    one row per rule comes back. Each rule is timed on a text of its own, so
    it pays for every measure that it needs.
    """
    ship_package(docs.sparkSession)
    n = docs.count()
    if not n:
        return rules

    @F.arrow_udf("array<struct<rule:int,ns:bigint,rejected:int>>")
    def trial(texts: pa.Array) -> pa.Array:
        out = []
        for t in as_bytes(texts):
            row = []
            for k, rule in enumerate(rules):
                began = time.perf_counter_ns()
                rejected = int(rule.rejects(Page(t)))
                row.append({"rule": k, "ns": time.perf_counter_ns() - began, "rejected": rejected})
            out.append(row)
        return pa.array(out, pa.list_(pa.struct([("rule", pa.int32()), ("ns", pa.int64()), ("rejected", pa.int32())])))

    sample = docs.select(text).sample(fraction=min(1.0, sample_rows / n), seed=7)
    found = sample.select(F.inline(trial.asNondeterministic()(text))).groupBy("rule").agg(F.sum("ns").alias("ns"), F.sum("rejected").alias("rejected")).collect()
    # One rejection more than seen: a rule that rejected nothing in the sample is ordered by its cost alone.
    gain = {r["rule"]: (r["rejected"] + 1) / max(1, r["ns"]) for r in found}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0)))


def judge(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", into: str = "quality", measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """``docs`` with a struct column ``into``: ``kept`` and the ``measures`` of each text.

    The rules run in the given order and stop at the first that rejects. The
    measures asked for are taken of every text; with none, a rejected text costs
    no more than the rules that it reached. A null text counts as empty;
    repeated rows are judged alike; an empty table stays empty. A column already
    named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    fields = [*((m, pa.int64()) for m in measures), ("kept", pa.bool_())]

    @F.arrow_udf(f"struct<{''.join(f'{m}:bigint,' for m in measures)}kept:boolean>")
    def verdicts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for t in as_bytes(texts):
                page = Page(t)
                kept = not any(rule.rejects(page) for rule in rules)
                rows.append((*(getattr(page, m) for m in measures), kept))
            columns = zip(*rows, strict=True) if rows else [()] * len(fields)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)], [f for f, _ in fields])

    return docs.withColumn(into, verdicts.asNondeterministic()(text))
