"""Revisits against a search through the captures of each address."""

import random
from datetime import datetime, timedelta

from ferrule.llm import revisits as v

SCHEMA = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string, source_id string"


def test_canonical_urls(spark):
    urls = ["HTTPS://www.A.org:443/Path/?utm_source=x#top", "http://a.org/Path", "http://a.org/?b=1&utm_medium=z&c=2", "a.org", None, ""]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in table.select(v.canonical_url(table.url)).collect()] == ["a.org/Path", "a.org/Path", "a.org?b=1&c=2".replace("?", "/?"), "a.org", None, ""]


def made_captures():
    """Invented captures of three addresses over a few days, in any order."""
    rng = random.Random(6)
    rows = []
    for i in range(300):
        status = rng.choice([200, 304, 304, 404])
        headers = {"ETag": rng.choice(['"a"', 'W/"a"', '"b"']), "Content-Length": str(i), "Date": str(i)}
        if rng.random() < 0.3:
            headers.pop("ETag")
        when = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(150))
        rows.append((i, rng.choice(["http://a.org/x", "https://www.a.org/x#y", "http://b.org", "http://c.org"]), when, status, headers, f"body {i}" if status == 200 and i % 9 else None, "clash"))
    return rows


def test_sources_match_a_search(spark):
    rows = made_captures()
    site = lambda url: url.split("//")[1].replace("www.", "").split("#")[0]
    got = {r.record_id: r for r in v.resolve_revisits(spark.createDataFrame(rows + rows[:20], SCHEMA)).collect()}
    assert len(got) == sum(r[3] == 304 for r in rows)
    outcomes = set()
    for i, url, when, status, headers, _, _ in rows:
        if status != 304:
            continue
        earlier = [(r[2], r[0]) for r in rows if r[3] == 200 and r[5] and site(r[1]) == site(url) and r[2] < when]
        r = got[i]
        outcomes.add(r.outcome)
        if not earlier:
            assert (r.outcome, r.source_id, r.body) == ("missing", None, None)
            continue
        source = rows[max(earlier)[1]]
        assert r.source_id == source[0]
        tags = [h.get("ETag", "").removeprefix("W/") for h in (headers, source[4])]
        if all(tags) and tags[0] != tags[1]:
            assert (r.outcome, r.body, r.headers) == ("changed", None, None)
        else:
            assert (r.outcome, r.body) == ("resolved", source[5])
            assert r.headers["content-length"] == source[4]["Content-Length"] and r.headers["date"] == headers["Date"]
    assert outcomes == {"missing", "changed", "resolved"}


def test_odd_rows(spark):
    now = datetime(2024, 1, 1)
    rows = [(1, None, now, 304, None, None, ""), (2, "a.org", None, 304, {}, None, ""), (3, "a.org", now, 200, None, "x", ""), (4, "a.org", now + timedelta(1), 304, None, None, "")]
    got = {r.record_id: (r.outcome, r.body) for r in v.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("missing", None), 2: ("missing", None), 4: ("resolved", "x")}
    assert v.resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
