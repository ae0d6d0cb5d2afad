import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from ledgerspark.llm import simhash
from ledgerspark.llm.components import connected_components
from tests.llm.rows import documents, empty_frame, odd_documents, odd_frame, prose


def components_plainly(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [t for _, t, *_ in odd_documents()] + ["A b", "a b c", "A B C d"])
def test_fingerprint_matches_a_plain_count(text):
    assert simhash.fingerprint((text or "").encode(), 3) == plain_fingerprint(text)


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-1000, 1000), 400)
    links = [*zip(ids[:150], ids[1:151]), *((ids[200], x) for x in ids[201:300]), *zip(ids[300:380:2], ids[301:380:2]), (ids[0], ids[0])]
    rows = connected_components(spark.createDataFrame([*links, *links[:5]], "a bigint, b bigint")).collect()
    nodes = {x for link in links if link[0] != link[1] for x in link}
    assert len(rows) == len(nodes) and {r.node: r.component for r in rows} == components_plainly(nodes, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_links_match_all_pairs(spark, radius):
    rng = random.Random(radius)
    prints = {0, 2**64 - 1, 7, 31}
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(6):
            prints.add(x)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= radius]
    found = [(r.a, r.b) for r in simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), radius).collect()]
    assert components_plainly(signed, found) == components_plainly(signed, near)


def test_crowded_tiles_are_dealt_out_and_lose_no_link(spark):
    rng = random.Random(2)
    # Small changes to one text: only 14 bits, spread over the word, ever differ.
    bits = rng.sample(range(64), 14)
    prints = sorted({sum(1 << b for b in bits if rng.random() < 0.5) - (1 << 63) for _ in range(250)})
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    assert simhash.deal_tiles(rows, 1, 40).groupBy("mask", "bits").count().agg({"count": "max"}).first()[0] <= 40
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 1]
    found = [(r.a, r.b) for r in simhash.near_links(rows, 1, 40).collect()]
    assert components_plainly(prints, found) == components_plainly(prints, near)


def test_a_large_tile_is_compared_in_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    chain = np.array(sorted({(1 << k) - 1 for k in range(0, 60)}, key=lambda p: p.bit_count()), np.uint64)
    assert set(simhash.link_tile(chain, 3).tolist()) == {0}
    assert len(set(simhash.link_tile(chain, 0).tolist())) == len(chain)


def test_copies_share_a_component(spark):
    text = prose(1, 300)
    docs = documents(spark, [(5, text), (3, text), (9, text.replace(" mill", " Mill")), (4, prose(2, 300)), (8, ""), (7, None)])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 8: 7, 7: 7}


def test_odd_rows(spark):
    assert simhash.near_duplicates(odd_frame(spark)).count() == len(odd_documents())
    assert simhash.near_duplicates(empty_frame(spark)).count() == 0
