"""Addresses judged by rules and by templates of labelled pages, all made up here."""

from __future__ import annotations

import re

import pytest

from venuespread.llm import url_filter as uf

URLS = [None, "", "no address", "http://", "HTTP://A.ORG", "http://a.org/", "http://EXAMPLE.org/es/1", "http://x.example.org/es", "http://example.org/en/12?q=/es/", "http://badexample.org/es/1",
        "http://m.example.com/fr/1", "http://m.example.com/de/1#x", "https://é.com/de/ü", "x://y://z.org/", "http://a.com?b/de/", "http://a.net/\nb", "http://org/x", "http://a.org/" + "x/" * 5000,
        "http://*.net/{a|b}/*", "http://a.net/99999999999999999999999"]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id bigint, url string, good boolean, host string, branch string").repartition(3)


def by_rules(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in uf.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_rules_on_odd_addresses(spark):
    rows = [(i, u, None) for i, u in enumerate(URLS)] + [(5, URLS[5], None), (None, URLS[6], None)]
    found = uf.judge_urls(pages(spark, rows)).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found), key=repr) == sorted(((i, *by_rules(u)) for i, u, _ in rows), key=repr)


@pytest.fixture(scope="module")
def judged(spark):
    """One host sells pills under /shop/<name>/ and tells news elsewhere; small hosts have a few pages each."""
    rows = [(f"http://news.net/{'shop' if i % 4 == 0 else ('world', 'sport', 'local')[i % 3]}/item-{i}/view", None if i % 2 else i % 4 != 0) for i in range(2000)]
    rows += [(f"http://h{i}.net/a/{i}", i % 9 != 0) for i in range(300)]
    return uf.judge_urls(pages(spark, [(i, *r) for i, r in enumerate(rows)])).collect()


def test_bad_templates_are_blocked_without_their_neighbours(judged):
    assert len(judged) == 2300
    for row in judged:
        assert row.verdict == ("block" if row.path.startswith("/shop/") else "allow"), row


def test_variable_segments_become_wildcards_and_like_branches_merge(judged):
    assert {r.template for r in judged if r.host == "news.net"} == {"/shop/*/view", "/{local|sport|world}/*/view"}


def test_few_labels_do_not_block_a_host(judged):
    assert all(r.verdict == "allow" for r in judged if r.host != "news.net")


def test_labels_come_from_the_document_that_a_path_ends_with(spark):
    labels = spark.createDataFrame([(7, 1, 0), (8, 0, 0), (9, 1, 1), (9, 1, 0), (5, None, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    rows = [(i, u, None) for i, u in enumerate(["http://a.b/en/7.html?x=8", "http://a.b/8/", "http://a.b/9", "http://a.b/5", "http://a7.b/", None])]
    found = uf.with_document_labels(pages(spark, rows), labels).collect()
    assert [r.good for r in sorted(found)] == [True, False, False, None, None, None]


def test_no_pages(spark):
    assert uf.judge_urls(pages(spark, [(1, "http://a.b/", True)]).limit(0)).count() == 0
