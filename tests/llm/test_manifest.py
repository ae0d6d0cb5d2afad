import hashlib
import random

from ledgerspark.llm import manifest

from tests.llm.rows import empty_frame, odd_documents, odd_frame

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    made = [nodes]
    while len(made[-1]) > 1:
        made.append([digest(*made[-1][k : k + 8]) for k in range(0, len(made[-1]), 8)])
    return made


def expected(rows):
    """``{leaf: (subroot, root)}`` for rows of (doc_id, source, lang, n_chars, text)."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append(leaf(row))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = [levels(trees[lang])[-1][0] for lang in order]
    root = levels(tops)[-1][0]
    return {x: (top, root) for lang, top in zip(order, tops, strict=True) for x in trees[lang]}


def build(docs):
    return manifest.build(docs, FIELDS, tree="lang", id="doc_id", altered={"text": "later"}).collect()


def test_manifest_equals_a_tree_built_in_memory_and_changes_give_new_roots(spark):
    rng = random.Random(3)
    rows = [(k, "s", rng.choice(["en", "en", "en", "fr", None, "é", "zz"]), k, f"Text {k}", f"Text {k}" if k % 3 else f"text {k}") for k in range(1500)]
    rows.append((5000, "s", "alone", 1, "One", "one"))
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string, later string")
    found = build(docs)
    want = expected([r[:5] for r in rows])
    later = {r[0]: leaf((*r[:4], r[5])) for r in rows}
    assert len(found) == len(rows)
    for r in found:
        path = [level.asDict() for level in r.proof]
        assert want[r.leaf] == (r.subroot, r.root)
        assert manifest.fold(r.leaf, path) == r.root
        assert manifest.fold(later[r.doc_id], path) == r.version_root
        assert (r.version_root == r.root) == (later[r.doc_id] == r.leaf)


def test_a_version_shares_all_nodes_but_the_ancestors_of_its_leaf():
    base = manifest.grow([digest(str(k)) for k in range(100)], 3)
    new = manifest.replace(base, 70, 3, "changed")
    assert new.digest != base.digest
    assert new.children[0] is base.children[0]
    assert [a is b for a, b in zip(new.children[1].children, base.children[1].children, strict=True)] == [False, True, True, True, True]
    assert base.children[1].children[0].children[6].digest == digest("70")
    assert new.children[1].children[0].children[6].digest == "changed"


def test_odd_rows_are_leaves_too(spark):
    found = manifest.build(odd_frame(spark).selectExpr("*", "1 as leaf", "2 as tree", "3 as at"), FIELDS, tree="lang", id="doc_id").collect()
    want = expected([(i, source, lang, n, text) for i, text, lang, source, n in odd_documents()])
    assert len(found) == len(odd_documents())
    assert all(want[r.leaf] == (r.subroot, r.root) and r.version_root is None for r in found)


def test_an_empty_table_has_no_manifest(spark):
    assert manifest.build(empty_frame(spark), FIELDS, tree="lang", id="doc_id").collect() == []
