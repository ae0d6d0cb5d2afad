import random
import re

import numpy as np
import pytest

from ledgerspark.llm import decontamination
from tests.llm.rows import documents, empty_frame, odd_documents, odd_frame, prose

ITEM = "item_id bigint, text string"


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 500)
    text[200:300] = text[:100]
    index = decontamination.FMIndex(text)
    for size in (1, 3, 7, 30):
        pattern = text[40 : 40 + size]
        lo, hi = index.search(pattern[None, :], np.array([size]))
        want = [k for k in range(len(text) - size + 1) if (text[k : k + size] == pattern).all()]
        assert sorted(index.locate(np.arange(lo[0], hi[0])).tolist()) == want
    lo, hi = index.search(np.array([[9]]), np.array([1]))
    assert lo[0] == hi[0]


def plain(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            part = w[k : k + 10]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(str(item))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block", [2_000_000, 20])
def test_leaks_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    rng = random.Random(2)
    items = [(k, prose(100 + k, n)) for k, n in enumerate([30, 12, 10, 5, 3, 25])] + [(6, None), (7, "?!"), (0, prose(100, 30)), (8, "Über die Brücke")]
    texts = []
    for k in range(40):
        words = prose(k, 60).split()
        part = (rng.choice(items)[1] or "").split()
        begin = rng.randrange(30)
        texts.append((k, " ".join(words[:begin] + part[rng.randrange(3) :][: rng.randrange(5, 30)] + words[begin:]).upper()))
    texts.append((40, "über ÜBER DIE brücke Über die Brücke"))
    found = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame(items, ITEM)).collect()
    for row in found:
        n, hit, names = plain(texts[row.doc_id][1], items)
        assert (row.leaks.n_words, {k for s in row.leaks.spans for k in range(s.start, s.end)}, row.leaks.items) == (n, hit, names)
        assert all(a.end < b.start for a, b in zip(row.leaks.spans, row.leaks.spans[1:]))


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, prose(2, 40))], ITEM)
    found = decontamination.find_leaks(odd_frame(spark), items).collect()
    assert len(found) == len(odd_documents())
    assert [r.doc_id for r in found if r.leaks.spans] == [4, 4, 6]
    assert decontamination.find_leaks(empty_frame(spark), items).count() == 0
    assert decontamination.find_leaks(odd_frame(spark), items.limit(0)).where("size(leaks.spans) > 0").count() == 0


def test_found_spans_are_cut_out_of_the_texts(spark):
    rows = [(1, "(Keep: this) One two three. And THIS, too!"), (2, "one, two three"), (3, None), (4, "... !"), (5, "Ünder one two\nthree one two three four")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    left = decontamination.cut_leaks(decontamination.find_leaks(docs, items))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "(Keep: this) And THIS, too!", 3: None, 4: "... !", 5: "Ünder four"}
