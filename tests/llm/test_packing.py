import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import packing
from ledgerspark.llm.queries import vocabulary_path
from tests.llm.rows import documents, empty_frame, odd_documents, odd_frame, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_by_word_equals_whole_text(tokenizer):
    words = packing.WordTokens(vocabulary_path())
    texts = [t or "" for _, t, *_ in odd_documents()] + [" a  b", "a \n b\n c", "it's 'll x's  ", "<|endoftext|> a", "a <|endoftext|> b", "a\n <|endoftext|><|endoftext|>\n  b", "x<|endoftext|", "\u3000 a\u00a0 b", " ", "a ", "12 34abc,.d \x1c e", "\x85 x \x85"]
    for t in texts:
        assert np.frombuffer(words.encode(t), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids


def test_first_fit_decreasing_matches_a_plain_search():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 50, 300):
        sizes = rng.integers(1, 101, n)
        bins, offsets = packing.first_fit_decreasing(sizes, 100)
        free, want = [], {}
        for k in np.argsort(-sizes, kind="stable").tolist():
            b = next((b for b, room in enumerate(free) if room >= sizes[k]), len(free))
            free[b:] = free[b:] or [100]
            want[k] = (b, 100 - free[b])
            free[b] -= sizes[k]
        assert {k: (int(b), int(o)) for k, (b, o) in enumerate(zip(bins, offsets))} == want


def test_every_token_lies_in_one_place(spark, tokenizer):
    docs = documents(spark, [(k, prose(k, 3 + 7 * k)) for k in range(120)] + [(500, prose(9, 6000)), (501, None)])
    packed = packing.pack(packing.tokenize(docs, vocabulary_path()), 122)
    rows = packed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for id, pieces in by_doc.items():
        ids = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(texts[id], add_special_tokens=False).ids, 1]
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert len(by_sequence) <= sum(r.length for r in rows) / 2048 * 1.05 + 1
    whole = packing.sequences(packed).collect()
    assert sum(r.n_tokens for r in whole) == sum(r.length for r in rows) and all(len(r.ids) == 4 * r.n_tokens for r in whole)


def test_odd_rows(spark):
    packed = packing.pack(packing.tokenize(odd_frame(spark), vocabulary_path()), len(odd_documents()))
    assert packed.where("start = 0").count() == len(odd_documents())
    assert packing.pack(packing.tokenize(empty_frame(spark), vocabulary_path()), 0).count() == 0


def test_groups_are_sized_by_pieces(spark):
    docs = documents(spark, [(None, prose(k, 3000)) for k in range(6)] + [(7, None), (8, "x" * 2047), (9, "x" * 2048)])
    pieces = packing.tokenize(docs, vocabulary_path()).withColumnRenamed("doc_tokens", "group")
    assert packing.most_pieces(docs) >= pieces.count() and packing.most_pieces(empty_frame(spark)) == 0
    packed = packing.pack(pieces, 5 * packing.GROUP_PIECES).collect()
    assert len({r.sequence_id >> 32 for r in packed if r.doc_id is None}) > 1
    assert sorted(r.group for r in packed) == sorted(r.group for r in pieces.collect())


def test_sequences_are_laid_out_where_they_are_packed(spark, monkeypatch, capsys):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    docs = documents(spark, [(k, prose(k, 3 + 9 * k)) for k in range(90)] + [(None, prose(7, 50)), (500, prose(9, 6000)), (501, None), (2**60 + 1, "x")])
    pieces = packing.tokenize(docs, vocabulary_path())
    found = packing.packed_sequences(pieces, 120)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    rows = {r.sequence_id: r for r in found.collect()}
    ids = {(r.doc_id, r.start): bytes(r.ids) for r in pieces.collect()}
    assert sorted(ids, key=str) == sorted(((d, s) for r in rows.values() for d, s in zip(r.doc_ids, r.starts, strict=True)), key=str)
    for r in rows.values():
        assert bytes(r.ids) == b"".join(ids[p] for p in zip(r.doc_ids, r.starts, strict=True)) and len(r.ids) == 4 * r.n_tokens <= 4 * 2048
    known = packing.sequences(packing.pack(pieces.where("doc_id < 1000"), 120))
    assert known.exceptAll(packing.packed_sequences(pieces.where("doc_id < 1000"), 120)).count() == 0
