"""Small helpers shared by the text operators."""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of ``df`` has (Spark
    compares column names without regard to case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def join_spread(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner", tasks: int = 16) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row per ``keys``. The rows of each key are
    dealt to up to ``tasks`` tasks, so a key that many rows share doesn't end up in one."""
    part = free_name(rows, "part")
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(*rows.columns), F.lit(tasks)).cast("int"))
    copies = facts.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return dealt.join(copies, [*keys, part], how).drop(part)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as an empty text."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def number_rows(rows: DataFrame, within: list[str], by: list[str], into: str = "at") -> DataFrame:
    """``rows`` with a bigint column ``into``: each row's place, from 0, among those with equal ``within``, in the
    order of ``by`` (nulls first, and equal to each other).

    The rows are dealt out by ranges of both, so however many share their ``within``, no task holds them all, not
    even rows that are alike. Only the ranges' row counts are added up. The result is written to the shared folder.
    """
    keys, place, part, first, n, start = [*within, *by], *(free_name(rows, x) for x in ("place", "part", "first", "rows", "start"))
    tie = free_name(rows, "tie")
    # Written first: the rows are read twice, once for the ranges, and must come in the same order each time.
    written = materialize(rows, "unnumbered").withColumn(tie, F.monotonically_increasing_id() % 64)
    dealt = written.repartitionByRange(*keys, tie).sortWithinPartitions(*keys, tie).drop(tie)
    dealt = materialize(dealt.withColumn(place, F.monotonically_increasing_id()), "ranges")
    dealt = dealt.withColumn(part, F.shiftright(place, 33))
    ranges = dealt.groupBy(part, *within).agg(F.min(place).alias(first), F.count("*").alias(n))
    before = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn(start, F.coalesce(F.sum(n).over(before), F.lit(0)) - F.col(first))
    named = {w: free_name(rows, f"of_{w}") for w in within} | {part: free_name(rows, "of_part")}
    starts = materialize(starts.select(start, *(F.col(w).alias(own) for w, own in named.items())), "starts")
    same = reduce(and_, (F.col(w).eqNullSafe(F.col(own)) for w, own in named.items()))
    return dealt.join(starts, same).select(*rows.columns, (F.col(place) + F.col(start)).alias(into))
