import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import line_dedup
from tests.llm.rows import documents, empty_frame, odd_documents, odd_frame, prose

LETTERS = "abcdefghij "


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line, edits, rng):
    for _ in range(edits):
        k = rng.randrange(len(line))
        line = rng.choice([line[:k] + line[k + 1 :], line[:k] + "#" + line[k:], line[:k] + "#" + line[k + 1 :]])
    return line


def test_within_edits_matches_a_full_table(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices("ab\U0001f600", k=rng.randint(1, 9))) for _ in range(300)]
    pairs = [(a, edited(a, rng.randint(0, 4), rng) if len(a) > 4 else rng.choice(lines)) for a in lines]
    for edits in (1, 2, 3):
        found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", line_dedup.within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
        assert [r.near for r in found] == [distance(r.a, r.b) <= edits for r in found]


def test_near_lines_match_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices(LETTERS, k=rng.choice([38, 39, 40, 41, 63, 64, 65, 90]))) for _ in range(60)]
    lines = base + [edited(x, rng.randint(0, 3), rng) for x in base for _ in range(2)]
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        if min(len(lines[a]), len(lines[b])) >= 40 and abs(len(lines[a]) - len(lines[b])) <= 1 and distance(lines[a], lines[b]) <= 1 or lines[a] == lines[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r.repeats[0].first_doc if r.repeats else r.doc_id for r in line_dedup.repeated_lines(documents(spark, list(enumerate(lines)))).collect()}
    assert found == dict(enumerate(group))


@pytest.mark.parametrize("block", [1024, 2])
def test_longer_lines_may_differ_by_more_edits(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    monkeypatch.setattr(line_dedup, "CROWDED", block // 2)
    rng = random.Random(8)
    base = ["".join(rng.choices(LETTERS, k=rng.choice([97, 99, 100, 101, 149, 151, 200, 203, 251]))) for _ in range(24)]
    lines = base + [edited(x, rng.randint(1, 7), rng) for x in base for _ in range(3)]
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        size = min(len(lines[a]), len(lines[b]))
        if abs(len(lines[a]) - len(lines[b])) <= 5 and distance(lines[a], lines[b]) <= max(1, size // 50):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r.repeats[0].first_doc if r.repeats else r.doc_id for r in line_dedup.repeated_lines(documents(spark, list(enumerate(lines)))).collect()}
    assert found == dict(enumerate(group))
    assert len(set(group)) < 80


def test_lines_with_one_word_changed_are_linked(spark):
    line = prose(5, 110)
    words = line.split()
    other = " ".join([*words[:60], "winter", *words[61:]])
    found = line_dedup.repeated_lines(documents(spark, [(1, line), (2, other), (3, prose(6, 110))])).collect()
    assert {r.doc_id: len(r.repeats) for r in found} == {1: 0, 2: 1, 3: 0}


def test_crowded_groups_are_grouped_anew(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    monkeypatch.setattr(line_dedup, "CROWDED", 1)
    rng = random.Random(2)
    shared = prose(1, 12)
    lines = [f"{shared} {prose(k, 14)}" for k in range(10, 40)]
    lines += [edited(x, 1, rng) for x in lines]
    found = {r.doc_id: r.repeats[0].first_doc if r.repeats else r.doc_id for r in line_dedup.repeated_lines(documents(spark, list(enumerate(lines)))).collect()}
    assert found == {k: k % 30 for k in range(60)}


def test_form_letters_are_not_paired_with_each_other(spark):
    lines = [(k, f"Dear customer, your parcel number {k:06d} has been sent to the address that you gave us.") for k in range(0, 300_000, 1001)]
    texts = documents(spark, [*lines, (1, lines[0][1].replace("000000", "000009"))]).selectExpr("doc_id as hash", "text as line")
    assert {(r.a, r.b) for r in line_dedup.near_links(texts).collect()} == {(0, 1), (1, 9009)}


def test_first_line_stays_and_the_rest_goes(spark):
    note = "All material on this site may be used freely for teaching."
    docs = documents(spark, [(3, f"{note}\nthird"), (1, f"first\n\n{note}\nfirst"), (2, note), (4, f"x\n{note[:-1]}!\n ")])
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {1: f"first\n\n{note}", 3: "third", 4: "x\n "}


def test_odd_rows(spark):
    docs = odd_frame(spark)
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    kept = left.collect()
    assert sum(r.text is None for r in kept) == 2 and len(kept) == len(odd_documents())
    assert line_dedup.drop_repeated_lines(empty_frame(spark)).count() == 0
    same = documents(spark, [(1, prose(1, 9)), (1, prose(1, 9)), (2, prose(1, 9))])
    assert [r.doc_id for r in line_dedup.drop_repeated_lines(same).collect()] == [1, 1]


def test_columns_named_like_those_of_the_job_stay(spark):
    docs = documents(spark, [(1, "same\na"), (2, "same\nb")]).selectExpr("*", "1 as of_doc", "2 as dropped", "3 as is_empty", "4 as Of_Text")
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns and {r.text: r.dropped for r in left.collect()} == {"same\na": 2, "b": 2}


def test_groups_of_the_same_lines_are_kept_once(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (2, 6), (2, 5), (3, 5), (3, 6), (3, 7), (4, 5), (5, 5), (5, 7)], "key bigint, hash bigint")
    assert sorted(map(tuple, line_dedup.distinct_groups(rows).collect())) == [(1, 5), (1, 6), (3, 5), (3, 6), (3, 7), (5, 5), (5, 7)]
