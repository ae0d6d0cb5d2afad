import re

from ledgerspark.llm import license_scan
from tests.llm.rows import documents, empty_frame, odd_documents, odd_frame, prose

TEXTS = [
    "Licensed under CC BY-NC 4.0. cc by cc by", "The MIT license; not MITlicense. MIT\nLicense", "GNU General Public License", "gnu general public licence",
    "Apache  License, Apache-License é apache license", "mit", "", "gnu gnu general public license mit license",
]


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
    return len(words), sorted((k, len(p.split()), label) for p, label in license_scan.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())


def test_phrases_match_a_plain_search(spark):
    for row in license_scan.scan(documents(spark, list(enumerate(TEXTS)))).collect():
        assert (row.n_words, [(s.start, s.words, s.label) for s in row.phrases]) == plain_places(TEXTS[row.doc_id])


def test_changed_notices_are_found_by_neighbouring_diagonals(spark):
    notice = next(t for t, label in license_scan.NOTICES if label == "isc")
    changed = notice.replace("modify, and/or distribute", "and change or distribute").replace("granted, provided", "granted provided only")
    half = " ".join(notice.split()[:12])
    docs = documents(spark, [(1, f"{prose(1, 50)} {notice}"), (2, f"{changed} {prose(2, 50)}"), (3, f"{half} {prose(3, 50)}")])
    found = {r.doc_id: [s.label for s in r.notices] for r in license_scan.scan(docs).collect()}
    assert found == {1: ["isc"], 2: ["isc"], 3: []}


def test_odd_rows(spark):
    assert license_scan.scan(odd_frame(spark)).count() == len(odd_documents())
    assert license_scan.scan(empty_frame(spark)).count() == 0
    twice = documents(spark, [(None, TEXTS[0]), (None, TEXTS[0]), (None, TEXTS[5])])
    assert sorted(len(r.phrases) for r in license_scan.scan(twice).collect()) == [0, 3, 3]
