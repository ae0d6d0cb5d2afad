import random
import re
from collections import Counter, defaultdict
from math import sqrt

import pytest

from ledgerspark.llm import url_filter
from ledgerspark.llm.url_filter import UrlRule

RULES = (UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"), UrlRule("com", "/de/", "block"))
URLS = [
    None, "", "no scheme/de/", "http://Example.ORG/es/1?x=/", "http://a.example.org/en/12", "https://badexample.org/es/1", "http://example.org", "http://example.org?q=1/es/",
    "x://b.com/de/1#y", "http://com/de/", "http://b.com:80/de/1", "a://b://c.org/d", "http://É.org/É#", "http://\n.com/de/\nx",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_urls_and_rules_match_a_plain_reading(spark):
    pages = spark.createDataFrame([(k, u, "") for k, u in enumerate(URLS)], "page_id bigint, url string, html string")
    for r in url_filter.judge(pages, RULES).collect():
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)


def test_templates_carry_verdicts_to_pages_without_a_rule(spark):
    # Rules judge the first half of the numbers; the rest follow their templates.
    rules = tuple(UrlRule("shop.test", f"/ads/{k}", "block") for k in range(1, 6)) + (UrlRule("shop.test", "/news/1", "allow"),)
    urls = [f"http://shop.test/{part}/{k}" for part in ("ads", "news") for k in range(1000, 9000, 40)] + ["http://new.test/x"] * 2
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id bigint, url string")
    found = url_filter.judge(pages, rules).collect()
    assert len(found) == len(urls)
    assert {r.template for r in found} == {"/ads/*", "/news/*", "/x"}
    assert {(r.path.split("/")[1], r.verdict) for r in found if r.rule is None} == {("ads", "block"), ("news", "allow"), ("x", "allow")}


def test_a_folder_without_rules_follows_its_siblings(spark):
    rules = (*(UrlRule("shop.test", f"/ads/cat{k}/", "block") for k in range(1, 10)), UrlRule("shop.test", "/news/", "allow"))
    urls = [f"http://shop.test/{part}/x{n}" for part in [*(f"ads/cat{k}" for k in range(1, 11)), "news", "other"] for n in range(3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    verdicts = {(r.path.rsplit("/", 1)[0], r.verdict) for r in url_filter.judge(pages, rules).collect() if r.rule is None}
    assert verdicts == {("/ads/cat10", "block"), ("/other", "allow")}


def plain_purity(counts):
    """``{template: purity}`` of one host from ``{template: (judged, blocked)}``, branch by branch."""
    own = defaultdict(Counter)
    for template, (judged, blocked) in counts.items():
        names = template.split("/")
        for d in range(1, len(names) + 1):
            own["/".join(names[:d])].update(judged=judged, blocked=blocked)
    parent = lambda node: node.rpartition("/")[0] if node else None

    def is_apart(node):
        others = [own[x] for x in own if x != node and parent(x) == parent(node)]
        j, b, oj, ob = own[node]["judged"], own[node]["blocked"], sum(x["judged"] for x in others), sum(x["blocked"] for x in others)
        if not j or not oj:
            return False
        share = (b + ob) / (j + oj)
        return abs(b / j - ob / oj) > url_filter.DIFFERENT * sqrt(share * (1 - share) * (1 / j + 1 / oj))

    apart = {node: is_apart(node) for node in own}

    def purity(node):
        if node is None:
            return url_filter.PRIOR
        group = [node] if apart[node] else [x for x in own if parent(x) == parent(node) and not apart[x]]
        judged, blocked = sum(own[x]["judged"] for x in group), sum(own[x]["blocked"] for x in group)
        if not any(own[x]["judged"] for x in own if parent(x) == parent(node)):
            return purity(parent(node))
        return (blocked + url_filter.PRIOR * url_filter.PRIOR_PAGES) / (judged + url_filter.PRIOR_PAGES)

    return {template: purity(template) for template in counts}


def test_merged_branches_match_a_plain_reading_of_random_trees(spark):
    rng = random.Random(7)
    trees = {}
    for host in range(40):
        counts = {}
        for _ in range(rng.randint(1, 25)):
            judged = rng.choice([0, 0, 1, 3, 20])
            counts["".join(f"/{rng.choice('abc')}" for _ in range(rng.randint(0, 4)))] = (judged, rng.choice([0, judged, rng.randint(0, judged)]))
        trees[f"h{host}"] = counts
    rows = [(host, template, *n) for host, counts in trees.items() for template, n in counts.items()]
    found = url_filter.template_purity(spark.createDataFrame(rows, "host string, template string, judged bigint, blocked bigint")).collect()
    want = {(host, template): p for host, counts in trees.items() for template, p in plain_purity(counts).items()}
    assert {(r.host, r.template): r.purity for r in found} == pytest.approx(want)


def test_paths_deeper_than_the_tree_end_in_one_name(spark):
    deep = "/".join("abcdefghijklmnopqrst")
    pages = spark.createDataFrame([(1, f"http://x.test/{deep}"), (2, "http://x.test//a///b/")], "page_id bigint, url string")
    assert {r.page_id: r.template for r in url_filter.judge(pages, RULES).collect()} == {1: f"/{deep}", 2: "/a/b"}


def test_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id bigint, url string"), RULES).count() == 0
