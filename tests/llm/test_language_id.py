import itertools
import random
import tracemalloc

import numpy as np
import pytest

from ledgerspark.llm import language_id
from tests.llm.rows import documents, empty_frame, odd_documents, odd_frame, prose

# Short word lists from which the tests make up text in three languages.
POOLS = {
    "de": "der die das und nicht ein haus schreiben zwischen überall möglich straße freundlich wasser gegangen",
    "en": "the and not a house writing between everywhere possible street friendly water gone through their",
    "fr": "le la les et ne pas une maison écrire entre partout possible rue aimable eau allée où très",
}


@pytest.fixture(scope="module")
def model():
    texts = [(prose(k, 60, pool), lang) for lang, pool in POOLS.items() for k in range(40)]
    return language_id.fit([t for t, _ in texts], [lang for _, lang in texts])


def test_held_out_texts(model):
    texts = [(prose(1000 + k, 30, pool), lang) for lang, pool in POOLS.items() for k in range(50)]
    found, scores = model.identify([t for t, _ in texts])
    assert np.mean([a == lang for a, (_, lang) in zip(found, texts)]) >= 0.98 and min(scores) > 0.5


def test_words_of_switching_text(model):
    rng = random.Random(1)
    parts = [(lang, prose(rng.random(), 12, POOLS[lang])) for lang in ("en", "fr", "de", "en")]
    gold = [lang for lang, t in parts for _ in t.split()]
    assert np.mean([a == b for a, b in zip(model.label(" ".join(t for _, t in parts)), gold, strict=True)]) >= 0.9


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(3)
    model = language_id.Model(["a", "b", "c"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    scores, sizes = rng.normal(size=(9, 3)), [4, 1, 3, 1]
    starts = np.cumsum([0, *sizes[:-1]])
    found, moves = model.marginals(scores, starts, np.array(sizes))
    want, want_moves = np.zeros((9, 3)), np.zeros((3, 3))
    for s, n in zip(starts, sizes):
        paths = list(itertools.product(range(3), repeat=n))
        weight = np.array([np.exp(sum(scores[s + k, p[k]] for k in range(n)) + sum(model.moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for k in range(n):
                want[s + k, p[k]] += w
            for a, b in zip(p, p[1:]):
                want_moves[a, b] += w
    assert np.allclose(found, want) and np.allclose(moves, want_moves)


def test_spark_training_and_prediction(spark):
    rows = [(k, prose(k, 40, pool), lang, None, 0) for k, (lang, pool) in enumerate(itertools.islice(itertools.cycle(POOLS.items()), 240))]
    docs = spark.createDataFrame([*rows, (None, None, "en", None, 0), (1000, "text", None, None, 0)], docs_schema())
    model = language_id.train(docs, docs_per_language=60)
    found = language_id.identify(docs.where("lang is not null and text is not null"), model).collect()
    assert np.mean([r.language.lang == r.lang for r in found]) >= 0.98


def docs_schema():
    return "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_odd_rows(spark, model):
    found = language_id.identify(odd_frame(spark), model).collect()
    assert len(found) == len(odd_documents())
    assert all((r.language.lang == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.language.score <= 1 for r in found)
    assert language_id.identify(empty_frame(spark), model).count() == 0
    unlabelled = language_id.train(empty_frame(spark))
    assert {r.language.lang for r in language_id.identify(documents(spark, [(1, "abc"), (2, "")]), unlabelled).collect()} == {"und"}


def test_long_texts_are_labelled_in_pieces_with_the_same_result(model, monkeypatch):
    texts = ["\n".join(prose(100 * t + k, 30, pool) for k in range(40) for pool in list(POOLS.values())[: t % 3 + 1]) for t in range(6)] + [None, "", "x" * 500]
    whole = model.identify(texts)
    monkeypatch.setattr(language_id, "PIECE_CHARS", 400)
    pieces = model.identify(texts)
    assert whole[0] == pieces[0] and np.allclose(whole[1], pieces[1], atol=1e-6)


def test_a_very_long_text_takes_little_memory(model):
    text = "\n".join(prose(k, 50, POOLS["fr"]) for k in range(2000)) + "\n"
    text *= 10_000_000 // len(text) + 1
    tracemalloc.start()
    found = model.identify([text])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0] == ["fr"] and most < 60_000_000


def test_numbers_and_marks_are_no_letters(model):
    assert model.identify(["½ ² Ⅷ 12 !", "٣", "é"])[0][:2] == ["und", "und"]
