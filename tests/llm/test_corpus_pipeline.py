import numpy as np
import pytest

import corpus_pipeline
from ledgerspark.session import new_work_dir
from tests.llm.rows import SCHEMA, empty_frame, odd_documents, prose


def tables(spark, rows, items):
    folder = new_work_dir(spark, "tables")
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as language", "1 as leaks", "2 as group_id")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_remove_what_they_should_and_keep_clean_documents(spark):
    clean = [(k, "\n".join(prose(100 * k + j, 25) for j in range(4)), "en", "s", 0) for k in range(60)]
    leaked = prose(7777, 30)
    copy = (70, clean[5][1], "en", "s", 0)
    near = (71, clean[6][1].replace("machines", "machines,", 1), "en", "s", 0)
    rows = [*clean, copy, near, (72, f"{prose(5555, 40)} {leaked} {prose(5556, 40)}", "en", "s", 0), (73, "12 34 !!", None, "s", 0), *odd_documents()]
    folder = tables(spark, rows, [(1, leaked), (2, None)])
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        path = new_work_dir(spark, "stage")
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids[name] >= set(range(10, 60))
    assert 73 not in ids["language identification"] and {70, 71, 72} <= ids["language identification"]
    assert 70 not in ids["line deduplication"]
    # The passage goes, the rest of its document stays.
    rest = docs.where("doc_id = 72").first()
    assert rest.text == f"{prose(5555, 40)} {prose(5556, 40)}" and rest.n_chars == len(rest.text)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {i for r in packed for i in r.doc_ids} == ids["benchmark decontamination"]
    assert all(np.frombuffer(r.ids, "<u4").size == r.n_tokens <= 2048 for r in packed)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_empty_table(spark, stage):
    folder = tables(spark, odd_documents(), [])
    assert stage(spark, empty_frame(spark), folder).count() == 0


def test_unlike_texts_under_one_id_and_mixed_languages_stay(spark):
    pools = ["le chat dort dans la grande maison rouge", "the dog runs over an old green bridge", "der Hund schläft unter dem alten Tisch"]
    texts = [prose(1, 60), prose(2, 60), " ".join(prose(k, 20, pool) for k, pool in enumerate(pools))]
    labelled = [(100 + k, prose(k, 40, pools[k % 3]), str(k % 3), "s", 0) for k in range(30)]
    folder = tables(spark, [(1, texts[0], None, "s", 0), (1, texts[1], None, "s", 0), (1, texts[1], None, "s", 0), (2, texts[2], None, "s", 0), *labelled], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.count() == docs.count()
    left = corpus_pipeline.drop_near_duplicates(spark, kept, folder).where("doc_id < 3").collect()
    assert sorted(r.text for r in left) == sorted(texts)
