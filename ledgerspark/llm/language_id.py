"""Language identification with a linear-chain conditional random field.

Every word gets a distribution over the languages, so that text which changes
language in mid-line is labelled word by word; a document's language is the one
with the largest share of its words. A word's score comes from hashed features:
its first and last letters (affixes), its letter n-grams, and the word itself
(lexicon). Learned transition scores say how rarely the language changes from
one word to the next, and forward-backward combines both.

Training uses a bounded sample of labelled documents on the driver; the trained
weights (a few MB, of fixed size) travel to the tasks, which label whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import ship_package

UNKNOWN = "und"
TABLE_BITS = 18
#: Longer lines are labelled in pieces of this many words.
MAX_SEQUENCE = 200
#: Characters labelled at once with up to 32 languages; they take about 50 MB at most.
PIECE_CHARS = 1 << 17
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: ASCII letters and bytes of other characters stay, line feeds stay, the rest parts words.
_WORD_BYTES = bytes(c if chr(c).isalpha() and c < 128 or c >= 128 or c == 10 else 32 for c in range(256))


@dataclass
class Words:
    """The words of many texts laid end to end."""

    features: np.ndarray  # indexes into the weight table, word after word
    first: np.ndarray  # each word's first entry in ``features``
    line: np.ndarray  # each word's line, counted over all texts
    text: np.ndarray  # each word's text


def split_words(texts: list[str]) -> Words:
    """Words are runs of letters; digits, marks and white space part them."""
    encoded = [t.lower().encode("utf-8", "replace").translate(_WORD_BYTES) for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    inside = data > 32
    edges = np.diff(inside.astype(np.int8))
    start, end = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    size = end - start
    wide = data.astype(np.uint64)
    # Letter trigrams around each letter; at a word's ends they hold the space, so they mark affixes of two letters.
    blank = np.where(inside, wide, np.uint64(32))
    grams = np.zeros(len(data), np.uint64)
    grams[1:-1] = (blank[:-2] << np.uint64(16)) | (blank[1:-1] << np.uint64(8)) | blank[2:]
    at = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum()) if len(size) else np.zeros(0, np.int64)
    letter = grams[at] + np.uint64(1 << 24)
    third = np.minimum(2, size - 1)
    prefix = (grams[start + third // 2] ^ (size < 3).astype(np.uint64) << np.uint64(30)) + np.uint64(2 << 24)
    suffix = (grams[end - 1 - third // 2] ^ (size < 3).astype(np.uint64) << np.uint64(30)) + np.uint64(3 << 24)
    place = (np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)).astype(np.uint64)
    spelled = (wide[at] + np.uint64(7)) * (place * np.uint64(2) + np.uint64(1)) * _PRIME
    spelled ^= spelled >> np.uint64(29)
    whole = np.add.reduceat(spelled * _PRIME, np.cumsum(size) - size) if len(size) else np.zeros(0, np.uint64)
    # Each word's features in a row: its letter n-grams, then prefix, suffix and the word itself.
    first = np.cumsum(size + 3) - (size + 3)
    features = np.empty(int((size + 3).sum()), np.uint64)
    features[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(len(at))] = letter
    for k, own in enumerate((prefix, suffix, whole)):
        features[first + size + k] = own
    features = ((features * _PRIME) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
    line_ends = np.flatnonzero(data == 10)
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return Words(features, first, np.searchsorted(line_ends, start), np.searchsorted(text_ends, start, side="left"))


def sequences(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each sequence: the lines, long ones in pieces."""
    n = len(line)
    heads = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if n else np.zeros(0, np.int64)
    own = np.arange(n) - np.repeat(heads, np.diff(np.append(heads, n)))
    start = np.flatnonzero(own % MAX_SEQUENCE == 0)
    return start, np.diff(np.append(start, n))


def cut(text: str, size: int) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut at line ends, or in a longer line at a space. Only a
    longer run without any is cut anywhere."""
    start = 0
    while len(text) - start > size:
        end = text.rfind("\n", start, start + size) + 1 or text.rfind(" ", start, start + size) + 1 or start + size
        yield text[start:end]
        start = end
    yield text[start:]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # table entries x languages
    moves: np.ndarray  # log score of language j after language i

    def scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.weights[words.features], words.first, axis=0)

    def marginals(self, scores: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all sequences at once: each word's
        distribution over languages, and the expected number of each move."""
        local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
        moves = np.exp(self.moves)
        by_size = np.argsort(-size, kind="stable")
        start, size = start[by_size], size[by_size]
        steps = int(size[0]) if len(size) else 0
        running = np.searchsorted(-size, -np.arange(1, steps + 1), side="right")  # sequences with a word at each step
        ahead, behind = np.empty_like(local), np.ones_like(local)
        for t in range(steps):
            at = start[: running[t]] + t
            a = local[at] if t == 0 else (ahead[at - 1] @ moves) * local[at]
            ahead[at] = a / a.sum(axis=1, keepdims=True)
        counts = np.zeros_like(moves)
        for t in range(steps - 1, 0, -1):
            at = start[: running[t]] + t
            b = local[at] * behind[at]
            pairs_norm = ((ahead[at - 1] @ moves) * b).sum(axis=1, keepdims=True)
            counts += (ahead[at - 1] / pairs_norm).T @ b * moves
            b = b @ moves.T
            behind[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = ahead * behind
        return (both / both.sum(axis=1, keepdims=True) if len(both) else both), counts

    def label(self, text: str) -> list[str]:
        """The language of each word of one text."""
        words = split_words([text])
        found, _ = self.marginals(self.scores(words), *sequences(words.line))
        return [self.languages[k] for k in found.argmax(axis=1)]

    def identify(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """Each text's main language and that language's share of its words."""
        known, totals = [], []
        pieces, owners, held = [], [], 0
        # The more languages, the more memory each word takes.
        room = PIECE_CHARS * 32 // max(32, len(self.languages))

        def add_up() -> None:
            words = split_words(pieces)
            found, _ = self.marginals(self.scores(words), *sequences(words.line))
            if len(found):
                heads = np.flatnonzero(np.concatenate([[True], words.text[1:] != words.text[:-1]]))
                for piece, total in zip(words.text[heads].tolist(), np.add.reduceat(found.astype(np.float64), heads, axis=0), strict=True):
                    totals[owners[piece]] += total
            pieces.clear()
            owners.clear()

        for text in texts:
            text = text or ""
            known.append(next(filter(str.isalpha, text), None) is not None)
            totals.append(np.zeros(len(self.languages)))
            for piece in cut(text, room):
                if held + len(piece) > room and pieces:
                    add_up()
                    held = 0
                pieces.append(piece)
                owners.append(len(totals) - 1)
                held += len(piece)
        if pieces:
            add_up()
        langs = [self.languages[int(t.argmax())] if k else UNKNOWN for t, k in zip(totals, known, strict=True)]
        return langs, [min(1.0, float(t.max() / max(t.sum(), 1e-9))) if k else 0.0 for t, k in zip(totals, known, strict=True)]


def fit(texts: list[str], labels: list[str], rounds: int = 15, rate: float = 0.4, seed: int = 7) -> Model:
    """Train on labelled texts by gradient steps on the field's log likelihood.

    The texts are cut into runs of 5 to 40 words which are shuffled together:
    so the training sequences switch languages, and the transition scores are
    learned from them.
    """
    languages = sorted(set(labels))
    words = split_words(texts)
    gold = np.array([languages.index(x) for x in labels])[words.text]
    rng, n = np.random.default_rng(seed), len(gold)
    cuts = np.cumsum(rng.integers(5, 41, n // 5 + 1))
    runs = np.split(np.arange(n), cuts[cuts < n])
    rng.shuffle(runs)
    order = np.concatenate(runs) if n else np.zeros(0, np.int64)
    size = np.diff(np.append(words.first, len(words.features)))[order]
    first = np.cumsum(size) - size
    features = words.features[np.repeat(words.first[order] - first, size) + np.arange(size.sum())]
    mixed, gold = Words(features, first, np.zeros(n, np.int64), np.zeros(n, np.int64)), gold[order]
    start, length = sequences(mixed.line)
    k = len(languages)
    model = Model(languages, np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((k, k), np.float32))
    inner = np.ones(n, bool)
    inner[start] = False
    seen = np.zeros((k, k))
    np.add.at(seen, (gold[np.flatnonzero(inner) - 1], gold[inner]), 1)
    squares, move_squares = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    for _ in range(rounds if n else 0):
        found, counts = model.marginals(model.scores(mixed), start, length)
        found[np.arange(n), gold] -= 1
        spread = np.repeat(found, size, axis=0)
        slope = np.stack([np.bincount(features, spread[:, j], 1 << TABLE_BITS) for j in range(k)], axis=1) / n + 1e-7 * model.weights
        squares += slope**2
        model.weights -= (rate * slope / np.sqrt(squares)).astype(np.float32)
        turn = (counts - seen) / n
        move_squares += turn**2
        model.moves -= (rate * turn / np.sqrt(move_squares)).astype(np.float32)
    return model


def train(docs: DataFrame, docs_per_language: int = 200, max_chars: int = 4000, id: str = "doc_id", text: str = "text", label: str = "lang") -> Model:
    """Fit a model on about ``docs_per_language`` labelled documents of each language.

    The sample is chosen by a hash of id and text, so a repeated run trains the
    same model. Of a longer text up to ``max_chars`` characters serve for
    training, in lines drawn from all of it. Rows without text or label are not used.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return fit([], [UNKNOWN])
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col(label) == lang, min(1.0, docs_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(id).cast("string"), F.col(text)), F.lit(1_000_000)) / 1_000_000
    lines = F.array_sort(F.transform(F.split(text, "\n"), lambda line: F.struct(F.xxhash64(line).alias("draw"), line.alias("line"))))
    sample = F.substring(F.array_join(F.transform(lines, lambda x: x["line"]), "\n"), 1, max_chars)
    rows = labelled.where(draw < share).select(sample.alias("text"), F.col(label).alias("label")).orderBy("text", "label").toPandas()
    return fit(rows["text"].tolist(), rows["label"].tolist())


def identify(docs: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang`` and ``score``.

    ``lang`` is ``und`` with score 0 for a text that is null or has no letter.
    Whole texts are labelled. Repeated rows get equal results, an empty table
    stays empty, and a column already named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = shared.value.identify(t.as_py() for t in texts)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(into, languages.asNondeterministic()(text))
