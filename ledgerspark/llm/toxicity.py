"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their first letters, each counted once. A
linear model gives every term a weight, so it can't tell an insult aimed at a
group from the mention of the group and an insult elsewhere. A factorization
machine adds a weight for every pair of terms: the product of two short vectors
learned for the terms. So it also scores pairs that it has never seen together,
and the sum over all pairs of a text costs no more than a sum over its terms.

Training uses a bounded sample of labelled texts, whose terms are extracted in
the tasks; the driver sees no text. The model has a fixed size of 5 MB.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import ship_package

TABLE_BITS = 18
FACTORS = 4
#: Words are also known by their first letters, which inflected forms share.
STEM = 4
PIECE = 1 << 20
#: Only terms of so many training texts have factors; the pairs of rarer ones would be noise.
PAIRED_TEXTS = 200
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Places in the model's table of the text's terms, in order and each once. Long texts are read in pieces, so that
    only their distinct words are held."""
    words: set[str] = set()
    start, text = 0, text or ""
    while start < len(text):
        end = start + PIECE
        while end < len(text) and text[end - 1].isalpha():
            end += 1
        words.update(_WORD.findall(text[start:end].lower()))
        start = end
    stems = {w[:STEM] for w in words}
    hashes = [crc32(w.encode("utf-8", "replace")) for w in words] + [crc32(s.encode("utf-8", "replace"), 1) for s in stems]
    return np.unique(np.array(hashes, np.int64) & ((1 << TABLE_BITS) - 1)).astype(np.int32)


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class Model:
    bias: float = 0.0
    scale: float = 1.0  # of the log odds, and what is added to them, so that scores are true shares
    shift: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << TABLE_BITS, np.float32))
    factors: np.ndarray = field(default_factory=lambda: np.random.default_rng(5).normal(0, 0.05, (1 << TABLE_BITS, FACTORS)).astype(np.float32))

    def sums(self, found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text and the sum of its terms' factors; ``found`` has the terms of all texts end to end,
        ``first`` the start of each. Texts without terms aren't taken."""
        own = self.factors[found]
        total = np.add.reduceat(own, first)
        pairs = (total**2).sum(axis=1) - np.add.reduceat((own**2).sum(axis=1), first)
        return self.bias + np.add.reduceat(self.weights[found], first) + pairs / 2, total

    def score(self, found: np.ndarray) -> float:
        """How likely a text with these terms is toxic."""
        odds = self.sums(found, np.zeros(1, np.int64))[0][0] if len(found) else self.bias
        return float(chance(self.scale * odds + self.shift))


def shrunk(value: np.ndarray, slope: np.ndarray, price: np.ndarray, step: np.ndarray) -> np.ndarray:
    """``value`` after a step down the slope and another towards zero, which it doesn't pass."""
    value = value - step * slope
    return np.sign(value) * np.maximum(np.abs(value) - step * price, 0)


def fit(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 6, batch: int = 64, rate: float = 0.2, least: float = 0.03, least_texts: int = 4, seed: int = 11) -> Model:
    """Learn from the terms of labelled texts by gradient steps on the log likelihood, each scaled by earlier slopes.

    Most terms say nothing about toxicity, and a long text has hundreds of them. So a term's weight and factors shrink
    to zero unless its texts are misjudged by ``least`` on average; terms in fewer than ``least_texts`` texts get none.
    """
    model, rng = Model(), np.random.default_rng(seed)
    seen = np.bincount(np.concatenate([*texts, np.zeros(0, np.int32)]), minlength=1 << TABLE_BITS)
    texts = [t[seen[t] >= least_texts] for t in texts]
    model.factors[seen < PAIRED_TEXTS] = 0  # and so they stay: without factors there is no slope
    used = [k for k, t in enumerate(texts) if len(t)]
    squares, factor_squares, bias_squares = np.full_like(model.weights, 1e-4), np.full_like(model.factors, 1e-4), 1e-4
    for _ in range(rounds):
        rng.shuffle(used)
        for at in range(0, len(used), batch):
            chosen = used[at : at + batch]
            size = np.array([len(texts[k]) for k in chosen])
            found, first = np.concatenate([texts[k] for k in chosen]), np.cumsum(size) - size
            odds, total = model.sums(found, first)
            miss = (chance(odds) - toxic[chosen]).astype(np.float32) / len(chosen)
            each = np.repeat(miss, size)
            order = np.argsort(found, kind="stable")
            term, heads = np.unique(found[order], return_index=True)
            slope = np.add.reduceat(each[order], heads)
            factor_slope = np.add.reduceat((each[:, None] * (np.repeat(total, size, axis=0) - model.factors[found]))[order], heads)
            squares[term] += slope**2
            factor_squares[term] += factor_slope**2
            bias_squares += float(miss.sum()) ** 2
            price = least / len(chosen) * np.diff(np.append(heads, len(found)))
            model.weights[term] = shrunk(model.weights[term], slope, price, rate / np.sqrt(squares[term]))
            model.factors[term] = (seen[term] >= PAIRED_TEXTS)[:, None] * shrunk(model.factors[term], factor_slope, 0.3 * price[:, None], rate / 5 / np.sqrt(factor_squares[term]))
            model.bias -= rate * float(miss.sum()) / bias_squares**0.5
    return model


def calibrate(model: Model, texts: list[np.ndarray], toxic: np.ndarray, shares: tuple[float, float]) -> None:
    """Set the model's scale and shift by a logistic regression on its log odds. It undoes the shrinking of weights and,
    with the ``shares`` of clean and toxic texts that were drawn, unlike sampling rates."""
    odds = np.array([model.sums(t, np.zeros(1, np.int64))[0][0] if len(t) else model.bias for t in texts])
    weight = np.where(toxic == 1, 1 / shares[1], 1 / shares[0])
    # Not quite 0 and 1, or classes that the odds part cleanly would have no best scale.
    goal = np.where(toxic == 1, 1 - 1 / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2))
    given, found = np.stack([odds, np.ones_like(odds)]), np.array([1.0, 0.0])
    for _ in range(50):
        now = chance(found @ given)
        slope = given @ (weight * (now - goal)) + 1e-3 * (found - [1, 0])
        found -= 0.5 * np.linalg.solve((given * weight * now * (1 - now)) @ given.T + 1e-3 * np.eye(2), slope)
    model.scale, model.shift = map(float, found)


def train(docs: DataFrame, labels: DataFrame, toxic_texts: int = 2000, clean_texts: int = 6000, id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit a model on up to ``toxic_texts`` texts labelled 1 and ``clean_texts`` labelled 0, chosen by a hash of the id.

    If the classes were drawn at unlike rates, the scores are set right for their true shares. Labels that are null,
    or belong to no text, are not used. With one class or none, every text gets that class's share as its score.
    """
    known = labels.where(F.col(id).isNotNull() & F.col(label).isin(0, 1)).select(F.col(id).alias("of"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Model(bias=30.0 if 1 in counts else -30.0)
    draw = [F.xxhash64("of"), "of"]
    chosen = known.where("label = 0").orderBy(*draw).limit(clean_texts).unionByName(known.where("label = 1").orderBy(*draw).limit(toxic_texts))
    ship_package(docs.sparkSession)

    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    # The sample has a fixed bound, so it may be sent to every task.
    drawn = docs.where(F.col(text).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("of"))
    rows = drawn.select("label", F.arrow_udf(extract, "array<int>")("text").alias("terms")).limit(toxic_texts + clean_texts).toArrow()
    # In a fixed order, so that a repeated run trains the same model.
    sample = sorted(zip((t.values.to_numpy() for t in rows["terms"]), rows["label"].to_pylist(), strict=True), key=lambda row: (row[0].tobytes(), row[1]))
    texts, toxic = [found for found, _ in sample], np.array([toxic for _, toxic in sample], np.float32)
    model = fit(texts, toxic)
    if 0 < toxic.sum() < len(toxic):
        calibrate(model, texts, toxic, (min(1, clean_texts / counts[0]), min(1, toxic_texts / counts[1])))
    return model


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a double column ``into``: how likely the text is toxic, from 0 to 1.

    Whole texts count. A null or empty text, or one without letters, gets the score of a text of which nothing is known.
    Repeated rows get equal scores, an empty table stays empty, and a column already named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(terms(t.as_py())) for t in texts], pa.float64())

    return docs.withColumn(into, F.arrow_udf(scores, "double").asNondeterministic()(text))
