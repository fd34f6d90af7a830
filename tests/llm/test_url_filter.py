import pytest

from caresight.llm.url_filter import Rule, host_scores, judge_pages


def test_rules_and_odd_addresses(spark):
    urls = {1: "http://A.Example.NET/en/x?y", 2: "https://example.net/fr/", 3: "http://example.net", 4: "x://b.example.com/de/#t", 5: "http://badexample.com/de/", 6: None,
            7: "no address", 8: "http://h.org/fr/a://b.net/", 9: "http:///p", 10: "http://a.net?x=/"}
    pages = spark.createDataFrame([(i, u, None) for i, u in urls.items()], "page_id long, url string, html string").selectExpr("*", "1 as host")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages).collect()}
    assert got == {1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/fr/", "net/", "block"), 3: ("example.net", "", None, "allow"),
                   4: ("b.example.com", "/de/", "example.com/de/", "block"), 5: ("badexample.com", "/de/", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("", "", None, "allow"), 8: ("h.org", "/fr/a://b.net/", "org/fr/", "allow"), 9: ("", "/p", None, "allow"), 10: ("a.net", "", None, "allow")}
    assert judge_pages(pages.limit(0)).collect() == []


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = lambda *hosts: "".join(f'<p><a class="x" href="http://{h}/page">x</a>' for h in hosts)
    pages = [(1, "http://good.org/", link("friend.com", "Friend.com")), (2, "http://shady.com/", link("bad.net", "good.org")), (3, "http://friend.com/", link("other.com")),
             (4, "http://bad.net/", link("victim.com")), (5, "http://victim.com/", None), (6, "http://other.com/", ""), (7, "http://accomplice.com/", "<a href='//shady.com'>")]
    rules = (Rule("good.org", "/", "allow"), Rule("bad.net", "/", "block"))
    got = {r.host: r.verdict for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {"good.org": "allow", "bad.net": "block", "shady.com": "block", "accomplice.com": "block", "friend.com": "allow", "other.com": "allow", "victim.com": "allow"}


def test_scores_match_a_plain_walk(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "a", 1), ("c", "b", 2), ("c", "c", 5)]
    rank = {"a": 1.0}
    for _ in range(10):
        rank = {"a": 0.15 + 0.85 * rank.get("b", 0), "b": 0.85 * (rank.get("a", 0) / 4 + rank.get("c", 0)), "c": 0.85 * rank.get("a", 0) * 3 / 4}
    got = host_scores(spark.createDataFrame(edges, "source string, target string, n long"), spark.createDataFrame([("a", 1.0, 0.0)], "host string, trusted double, blocked double"))
    assert {r.host: r.trust for r in got.collect()} == pytest.approx(rank)
