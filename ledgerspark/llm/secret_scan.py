"""Find secrets in documents: known formats, and tokens that look random.

Known formats are regular expressions. Any other long token is put through a
battery of randomness tests in the alphabet that it seems to be written in
(digits, hexadecimal, base32 or base64): a chi-squared test that all symbols are
equally frequent, a runs test, and a test for serial correlation. A token is
reported if it passes all three and its symbols are too evenly spread for
text. How even that is depends on the number of tokens seen: the rate of false
discoveries is controlled over all documents, and separately by length, because
short text can look random by chance. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
#: Kinds of span, in the order in which spans with one start are listed.
PATTERNS = (
    ("assign", ASSIGNED),
    ("access", r"AKIA[A-Z0-9]{14,}"),
    ("hex", r"[0-9a-f]{16,}"),
    ("random", r"[A-Za-z0-9+/_-]{20,}"),
)
DIGITS = "0123456789"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets by the tokens that they are taken for; the last fits all.
ALPHABETS = (
    (r"^[0-9]+$", DIGITS),
    (r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"", UPPER + LOWER + DIGITS + "+/"),
)
#: Standard errors at which a token fails a randomness test (about 5 % over the three).
REJECT_RANDOM = 2.4
#: In text two letters are equal with about this probability, or this many times the chance of the alphabet if that is larger.
TEXT_REPEATS, TEXT_EXCESS = 0.0667, 1.8
LENGTH_CLASSES = (32, 64)
FALSE_DISCOVERIES = 0.05


def _count(text: Column, part: str | Column) -> Column:
    part = F.lit(part) if isinstance(part, str) else part
    return (F.length(text) - F.length(F.replace(text, part, F.lit("")))) / F.length(part)


def _battery(token: Column) -> Column:
    """``random``, whether the token passes the tests, and ``evidence`` against
    text: ten times the negative decimal logarithm of its probability."""
    alphabet = F.lit(ALPHABETS[-1][1])
    for pattern, symbols in reversed(ALPHABETS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
    plain = F.when(token.rlike(ALPHABETS[1][0]), F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
    given = F.struct(plain.alias("s"), alphabet.alias("abc"), F.length(plain).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"))

    def measure(x: Column) -> Column:
        s, abc, n, k = x["s"], x["abc"], x["n"], x["k"]
        squares = F.aggregate(F.split(abc, ""), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0)))
        halves = F.call_function("translate", s, abc, F.concat(F.repeat(F.lit("0"), (k / 2).cast("int")), F.repeat(F.lit("1"), (k / 2).cast("int"))))
        codes = F.transform(F.split(s, ""), lambda c: F.instr(abc, c) - (k + 1) / 2)
        products = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * b)
        return F.struct(n.alias("n"), k.alias("k"), squares.alias("squares"), _count(halves, "1").alias("high"), (_count(halves, "01") + _count(halves, "10") + 1).alias("runs"), F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("products"))

    def judge(m: Column) -> Column:
        n, k, free = m["n"], m["k"], m["k"] - 1
        chi = m["squares"] * k / n - n
        uneven = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        expected = 2 * m["high"] * (n - m["high"]) / n
        runs = (m["runs"] - 1 - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        serial = m["products"] / ((k * k - 1) / 12) / F.sqrt(n)
        repeats = F.greatest(F.lit(TEXT_REPEATS), TEXT_EXCESS / k)
        spread = F.sqrt(n * n * n * repeats * repeats + 2 * n * n * repeats)
        below = (n * (n - 1) * repeats - (m["squares"] - n)) / spread
        # The normal distribution's tail, by its logistic approximation.
        evidence = 10 * F.log10(1 + F.exp(F.least(F.lit(300.0), 1.5976 * below + 0.07056 * F.pow(below, F.lit(3.0)))))
        passes = (uneven <= REJECT_RANDOM) & (F.abs(runs) <= REJECT_RANDOM) & (F.abs(serial) <= REJECT_RANDOM)
        return F.struct(passes.alias("random"), F.floor(evidence).cast("int").alias("evidence"))

    step = lambda value, f: F.get(F.transform(F.array(value), f), F.lit(0))
    return step(step(given, measure), judge)


def _matches(keyed: DataFrame) -> DataFrame:
    """Each match of each pattern, with its place in code points.

    Between the matches lie the pieces that splitting at the pattern leaves, so
    a running sum of both lengths gives the places.
    """
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,found:string>>")

    def of(k: int, pattern: str) -> Column:
        both = F.arrays_zip(F.split("text", pattern), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).cast("array<struct<gap:string,found:string>>")
        rows = F.transform(both, lambda x, i: F.struct(F.lit(k).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), x["found"].alias("found")))
        return F.when(F.col("text").rlike(pattern), rows).otherwise(none)

    parts = keyed.select("doc_id", "text_hash", F.inline(F.flatten(F.array(*(of(k, p) for k, (_, p) in enumerate(PATTERNS)))))).where("found is not null").distinct()
    order = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("found")).over(order)
    return parts.withColumn("end", end).withColumn("start", F.col("end") - F.length("found"))


def _least_evidence(tokens: DataFrame) -> Column:
    """The evidence that a token of each length class needs, by the
    Benjamini-Hochberg rule over all tokens of that class. Only counts by class
    and evidence reach the driver."""
    counts = tokens.groupBy("size_class", "evidence").count().collect()
    least = F.lit(None).cast("int")
    for size_class in {r["size_class"] for r in counts}:
        own = sorted(((r["evidence"], r["count"]) for r in counts if r["size_class"] == size_class), reverse=True)
        total, found, needed = sum(n for _, n in own), 0, None
        for evidence, n in own:
            found += n
            if total * 10 ** (-evidence / 10) <= FALSE_DISCOVERIES * found:
                needed = evidence
        least = F.when(F.col("size_class") == size_class, F.lit(needed)).otherwise(least)
    return least


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``start, kind_no, end, kind`` in order (code points, end exclusive).

    Spans of one kind don't overlap; those of different kinds may. A null text
    is empty. Repeated rows get equal results, also those that share a null id.
    Other columns are not kept.
    """
    keyed = docs.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    kinds = F.array(*(F.lit(name) for name, _ in PATTERNS))
    size_class = sum((F.when(F.length("found") >= n, 1).otherwise(0) for n in LENGTH_CLASSES), F.lit(0))
    loose = F.col("kind") == len(PATTERNS) - 1
    kept = ~((F.col("kind") == 0) & (F.length(F.regexp_extract("found", ASSIGNED, 2)) < ASSIGNED_CHARS))
    tested = _matches(keyed).where(kept).withColumn("test", F.when(loose, _battery(F.col("found"))))
    spans = materialize(tested.select("doc_id", "text_hash", "kind", "start", "end", size_class.alias("size_class"), "test.random", "test.evidence"), "secrets")
    found = spans.where(F.col("evidence").isNull() | F.col("random") & (F.col("evidence") >= _least_evidence(spans.where("evidence is not null"))))
    span = F.struct(F.col("start").cast("long").alias("start"), F.col("kind").alias("kind_no"), F.col("end").cast("long").alias("end"), F.get(kinds, F.col("kind")).alias("kind"))
    by_doc = found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    all_docs = keyed.select("doc_id", "text_hash")
    match = all_docs["doc_id"].eqNullSafe(by_doc["doc_id"]) & (all_docs["text_hash"] == by_doc["text_hash"])
    none = F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>")
    return all_docs.join(by_doc, match, "left").select(all_docs["doc_id"], F.coalesce("spans", none).alias("spans"))
