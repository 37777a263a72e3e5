"""Address rules against trying every rule on every address."""

import re

from bazaar.llm.url_filter import judge

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("a.net", "/", "allow"), ("org", "", "block"), ("x.org", "/p", "allow")]
URLS = [None, "", "no scheme.com/en/", "http://example.com", "http://example.com/", "HTTP://EXAMPLE.com/en/1?q",
        "https://www.example.com/en/2#x", "https://a.www.example.com/en/", "http://badexample.com/en/",
        "http://example.com/EN/", "http://a.net/es/1", "http://b.net/es/1", "http://net/es/", "http://b.net/es",
        "http://org", "http://x.org/page", "http://x.org?u=http://b.net/es/", "x://://com/", "http://É.com/é",
        "http://a..com/", "http://line\nbreak.com/\n", "http://" + "a." * 3000 + "com/" + "b" * 50_000,
        "http://com:80/en/", "http://.com/"]


def plain(url):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", after)[0]
    path = re.split(r"[?#]", after[len(host):])[0]
    host = host.encode().lower().decode()
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts(spark):
    rows = [(i, url, "x") for i, url in enumerate(URLS * 2)] + [(None, URLS[5], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)
    rules = spark.createDataFrame(RULES * 2, "host string, path string, verdict string")
    found = sorted(map(str, judge(pages, rules).collect()))
    assert found == sorted(
        f"Row(page_id={i}, host={h!r}, path={p!r}, rule={r!r}, verdict={v!r})"
        for i, url, _ in rows for h, p, r, v in [plain(url)])


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in judge(pages, none, default="block").collect()] == ["block"]
    assert judge(pages.limit(0), none).count() == 0
