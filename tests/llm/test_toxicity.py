import random

import numpy as np

from ledgerspark.llm import toxicity

from tests.llm.rows import documents, empty_frame, odd_frame, prose


def test_pairs_of_terms_count_beyond_their_single_weights():
    """Made-up words: each is found as often in toxic texts as in clean ones, so only pairs of words can tell."""
    kinds = [("zorgs vile", 1), ("zorgs kind", 0), ("blobs vile", 0), ("blobs kind", 1)]
    model = toxicity.fit([toxicity.terms(f"{prose(k, 12)} {kinds[k % 4][0]}") for k in range(1600)], np.array([kinds[k % 4][1] for k in range(1600)], np.float32))
    found = [model.score(toxicity.terms(f"{prose(k, 12)} {kinds[k % 4][0]}")) for k in range(9000, 9200)]
    assert np.mean([(s >= 0.5) == kinds[k % 4][1] for k, s in enumerate(found)]) > 0.97


def test_the_score_equals_the_sum_over_all_pairs():
    model = toxicity.Model(0.3)
    model.weights += np.random.default_rng(1).normal(0, 0.1, len(model.weights)).astype(np.float32)
    model.factors *= 50
    found = toxicity.terms("a handful of different words")
    odds = model.bias + sum(model.weights[i] for i in found) + sum(model.factors[i] @ model.factors[j] for i in found for j in found if i < j)
    assert abs(model.score(found) - 1 / (1 + np.exp(-odds))) < 1e-5


def test_long_texts_are_read_in_pieces_without_splitting_words(monkeypatch):
    text = prose(1, 500)
    whole = toxicity.terms(text)
    monkeypatch.setattr(toxicity, "PIECE", 7)
    assert (toxicity.terms(text) == whole).all()


def test_training_and_scoring_tables(spark):
    """Made-up insults mark the toxic texts; a third of the rows is held out."""
    rng = random.Random(5)
    rows = [(k, prose(k, 40) + (f" {rng.choice(['dolt', 'dolts', 'nitwit'])} {prose(-k, 5)}" if k % 4 == 0 else "")) for k in range(600)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (1, None), (99_999, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    found = toxicity.score(docs, model).where("doc_id >= 400").collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id % 4 == 0) for r in found]) > 0.97
    odd = toxicity.score(odd_frame(spark), model)
    assert odd.where("toxicity between 0 and 1").count() == odd_frame(spark).count()
    assert len({r.toxicity for r in odd.where("coalesce(text, '') = ''").collect()}) == 1


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score(empty_frame(spark), toxicity.train(empty_frame(spark), none)).collect() == []
    assert all(r.toxicity < 0.01 for r in toxicity.score(odd_frame(spark), toxicity.train(odd_frame(spark), none)).collect())
    only = spark.createDataFrame([(4, 0), (5, 1)], "doc_id bigint, toxic int")
    assert toxicity.train(empty_frame(spark), only).score(toxicity.terms("a")) >= 0
