import os
import re

from reelstats.llm.link_trust import Rule, host_trust, judge_urls
from reelstats.llm.queries import url_verdicts

RULES = (Rule("good.test", "/", "allow"), Rule("bad.test", "/", "block"), Rule("bad.test", "/ok/", "allow"))


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, h, 1, 2) for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, trust int, host int")


def test_rules_and_links_decide(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/p">t</a>' for h in hosts)
    pages = _pages(spark, [
        ("http://GOOD.test/a?x#y", link("friend.test")), ("https://www.bad.test/ok/1", None), ("https://bad.test", ""), ("https://bad.test/x", "<p>"),
        ("http://friend.test/", ""), ("http://spam.test/", link("bad.test")), ("http://alone.test/", link()), (None, None), ("no-scheme.test/a", ""), ("http://notgood.test/", "")])
    got = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert [got[i].verdict for i in range(10)] == ["allow", "allow", "block", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert got[0].rule == "good.test/" and got[1].rule == "bad.test/ok/" and got[4].rule is None and got[5].rule is None
    assert got[4].trust > 0 and got[5].distrust > 0 and (got[7].host, got[7].path, got[8].host) == ("", "", "")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_trust_equals_power_iteration(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3)]
    seeds = spark.createDataFrame([("a", 3.0, 0.0), ("b", 1.0, 2.0)], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in host_trust(spark.createDataFrame(links, "source string, target string, weight long"), seeds, 0.85, 8).collect()}
    for side, seed, edges in ((0, {"a": 0.75, "b": 0.25}, links), (1, {"b": 1.0}, [(t, s, w) for s, t, w in links])):
        rank = dict(seed)
        for _ in range(8):
            out = {s: sum(w for a, _, w in edges if a == s) for s, _, _ in edges}
            rank = {h: 0.15 * seed.get(h, 0) + sum(0.85 * rank.get(s, 0) * w / out[s] for s, t, w in edges if t == h) for h in "abc"}
        assert all(abs(got[h][side] - rank[h]) < 1e-12 for h in "abc")


def test_default_rules_by_definition(spark, data_root):
    """The longest of the default rules, worked out row by row."""
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    d = os.path.join(data_root, "sf0.01")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{d}/pages.parquet").select("page_id", "url").collect()}
    for r in url_verdicts(spark, d).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [k for k in rules if f".{host}".endswith("." + k.partition("/")[0]) and path.startswith("/" + k.partition("/")[2])]
        best = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, best) and (best is None or r.verdict == rules[best])


def test_distrust_goes_the_whole_length_of_a_chain(spark):
    """Twenty-five made-up hosts, each linking to the next; only the last one has a blocked page."""
    hosts = [f"h{i}.test" for i in range(25)]
    rows = [(i, f"http://{h}/", f'<a href="http://{n}/">' if n else None) for i, (h, n) in enumerate(zip(hosts, [*hosts[1:], None]))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(pages, (Rule("h24.test", "/", "block"),)).collect()} == {"block"}
