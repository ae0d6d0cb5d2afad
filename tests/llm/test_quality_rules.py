import re
from collections import Counter

import pytest

from ledgerspark.llm import quality_rules as rules
from tests.llm.rows import documents, empty_frame, odd_documents, odd_frame, prose


def measured_plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
    }


REPEATED = "one two three four five six seven eight nine "


@pytest.mark.parametrize("text", [t for _, t, *_ in odd_documents()] + [REPEATED * 3, REPEATED + "x " + REPEATED, "a b\na b\n\n\nc", "# a | b <c>", "w " * 50])
def test_measures_match_a_plain_count(text):
    page = rules.Page((text or "").encode())
    assert {m: getattr(page, m) for m in rules.MEASURES} == measured_plainly(text)


def test_clean_text_is_kept_and_junk_rejected(spark):
    texts = [(1, prose(1, 200)), (2, "too short"), (3, REPEATED * 20), (4, " | ".join(prose(2, 80).split())), (5, "spam " * 60)]
    docs = documents(spark, texts)
    for order in (rules.RULES, rules.RULES[::-1], rules.plan_cascade(docs)):
        assert sorted(order, key=lambda r: r.name) == sorted(rules.RULES, key=lambda r: r.name)
        kept = {r.doc_id: r.quality.kept for r in rules.judge(docs, order).collect()}
        assert kept == {1: True, 2: False, 3: False, 4: False, 5: False}
    verdicts = rules.judge(docs, rules.RULES, measures=()).select("doc_id", "quality.*")
    assert {tuple(r) for r in verdicts.collect()} == set(kept.items())


def test_cheap_rules_that_reject_much_come_first(spark):
    slow = rules.Rule("slow", lambda p: sum(range(20000)) < 0)
    sharp = rules.Rule("sharp", lambda p: True)
    assert rules.plan_cascade(documents(spark, [(k, "a b") for k in range(50)]), (slow, sharp)) == (sharp, slow)


def test_odd_rows(spark):
    assert rules.judge(odd_frame(spark), rules.RULES).count() == len(odd_documents())
    assert rules.plan_cascade(empty_frame(spark)) == rules.RULES
    assert rules.judge(empty_frame(spark).withColumnRenamed("source", "quality"), rules.RULES).columns.count("quality") == 1
