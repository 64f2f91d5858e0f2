"""URL verdicts against rules written out in plain Python."""

from ferrule.llm import url_rules as u

SITES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
URLS = [
    "https://a.Example.ORG/es/4", "http://example.org/en/12?x=1", "http://example.org/en/2", "http://example.org", "http://notexample.org/es/1",
    "https://x.com/fr/1#a/b", "https://x.com/de/", "https://x.com/De/", "http://casino-win.x.net/en", "http://m.ads-track.com/fr/1", "http://www.cheap-pills.org/a",
    "http://poker7.net/a", "http://net.example/poker", "", None, "no scheme/com/de/", "://com/de/x", "http://a\nb.com/de/\n?", "http://x.net/?u=://y.com/de/", "http://org/", "HTTP://ÄB.org/É",
]


def judged(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        rest = rest[cut:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    best = None
    for rule in SITES:
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start) and (best is None or len(rule) > len(best)):
            best = rule
    labels = host.split(".")[:-1]
    bad = any(x in ("casino-win", "free-bets", "cheap-pills", "ads-track", "poker7") for x in labels)
    return host, path, best, SITES[best] if best else "block" if bad else "allow"


def test_verdicts(spark):
    table = spark.createDataFrame([(i, x, "y", 1) for i, x in enumerate(URLS + URLS[:3])], "page_id long, url string, host string, word int")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in u.judge(table).collect() if r.page_id is not None)
    for row, url in zip(got, URLS + URLS[:3]):
        assert row[1:] == judged(url), url
    assert len(got) == len(URLS) + 3


def test_empty_table_and_no_rules(spark):
    assert u.judge(spark.createDataFrame([], "page_id long, url string")).collect() == []
