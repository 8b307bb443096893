"""URL rules and the decisions that aliases inherit, against a search over all rules and links."""

import random

from tallyspark.llm import url_filter

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("com", "/x", "block"), ("com", "/x", "allow"), ("b.com", "", "block")]


def expected(urls, links):
    def fit(url):
        if not url or "://" not in url:
            return None
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        return min(fits, key=lambda r: (-len(r[0]), r)) if fits else None

    group = {u: {u} for u in urls + [u for link in links for u in link] if u}
    for a, b in links:
        if all(u and "://" in u for u in (a, b)):
            merged = group[a] | group[b]
            for u in merged:
                group[u] = merged
    found = []
    for u in urls:
        verdicts = {fit(v)[1] for v in group.get(u, ()) if fit(v)}
        rule = fit(u)
        found.append((u, rule and rule[0], rule[1] if rule else min(verdicts, default="allow")))
    return sorted(found, key=str)


def test_verdicts_equal_a_search_over_all_rules_and_links(spark):
    pick = random.Random(2)
    urls = [f"{pick.choice(['http', 'https'])}://{pick.choice(['', 'www.', 'A.'])}{pick.choice('abc')}.{pick.choice(['net', 'com', 'org', 'de'])}"
            f"{pick.choice(['', '/', '/en/', '/x/y', '?q=/en/', '#/x'])}" for _ in range(150)]
    urls += [None, "", "no scheme", "http://net/", "http://xnet/", urls[0], "http://" + "a." * 5000 + "net/" + "y" * 50_000, "http://c.de/://a.net/"]
    links = [(pick.choice(urls), pick.choice(urls)) for _ in range(60)] + [(f"http://old{i}.de/", "http://hub.de/") for i in range(40)] + [("http://hub.de/", "http://www.b.com")]
    urls += ["http://old7.de/"]
    pages = spark.createDataFrame([(u, "x", "y") for u in urls], "url string, verdict string, component string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    joined = spark.createDataFrame(links, "url string, target string")
    rows = url_filter.judge_urls(pages, rules, joined).collect()
    assert sorted(((r.url, r.rule, r.verdict) for r in rows), key=str) == expected(urls, links)
    assert all(r.component == "y" for r in rows)
    assert url_filter.judge_urls(pages.limit(0), rules, joined).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0), joined.limit(0)).collect()} == {"allow"}


def test_links_that_pages_declare(spark):
    html = ['<LINK href="/new" rel="canonical">', "<link rel=canonical href=https://b.de/x><meta content='0; URL=http://c.de/' http-equiv='refresh'>",
            '<link rel="icon" href="http://no.de/">', '<link rel="canonical" href="other.html">', None, ""]
    pages = spark.createDataFrame([(f"http://a.de/{i}", h) for i, h in enumerate(html)], "url string, html string")
    assert sorted(map(tuple, url_filter.declared_links(pages).collect())) == [
        ("http://a.de/0", "http://a.de/new"), ("http://a.de/1", "http://c.de/"), ("http://a.de/1", "https://b.de/x")]
