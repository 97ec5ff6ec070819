"""Address rules against a plain loop, and the model's accuracy on addresses that it did not learn from."""

import random

from pyspark.sql import functions as F

from visitlens.llm import url_filter

BLOCKED, ALLOWED = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min(k for k in (*(rest.find(c) for c in "/?#"), len(rest)) if k >= 0)
    host, path = rest[:end], rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path[:min(k for k in (path.find("?"), path.find("#"), len(path)) if k >= 0)]
    fits = [
        rule for rule in BLOCKED + ALLOWED for own, start in [rule.split("/", 1)]
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start)
    ]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "http://A.Example.NET/en/x", "https://example.net/EN/", "http://net/", "http://net",
        "http://net?x=/", "https://notnet/", "http://a.org/fr/1?u=http://b.net/", "x://y.com/de/://z.net/", "http://example.com/de",
        "http://shop.example.com/de/#/fr/", "http://myexample.com/de/", "http://ÀÉ.Net/\nen/", "//a.net/", "http://a.net:80/", "a\nb://c.net/x",
        "http://long.org/" + "fr/" * 50_000,
    ]
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, BLOCKED, ALLOWED).collect()}
    for k, url in enumerate(urls):
        host, path, rule = expected(url)
        assert tuple(found[k])[1:4] == (host, path, rule), url
        assert found[k].verdict in (("block",) if rule in BLOCKED else ("allow",) if rule else ("allow", "block"))


def test_without_rules_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.filter_urls(pages, ["net/"], []).collect()] == ["allow", "allow"]
    assert url_filter.filter_urls(pages.where("page_id = 2"), BLOCKED, ALLOWED).collect() == []


def test_accuracy_on_addresses_not_learned(spark):
    """Made-up addresses: blocked ones are long, with digits and parameters, or end in a bad suffix."""
    rng = random.Random(1)

    def made_up(blocked):
        name = "".join(rng.choice("aeiourstln") for _ in range(8))
        if not blocked:
            return f"https://{name}.org/news/{name}"
        number = rng.randrange(10**9)
        return rng.choice([f"https://{name}.biz/a/{name}", f"http://{name}{number}.org/x/{number}?id={number}&ref={number}"])

    rows = [(made_up(k % 2 == 0), float(k % 2 == 0)) for k in range(2000)]
    pages = spark.createDataFrame(rows, "url string, blocked double").withColumns({
        "host": url_filter.host_of(F.col("url")), "path": url_filter.path_of(F.col("url")),
    })
    featured = url_filter.lexical_features(pages)
    held_out = F.crc32("url") % 4 == 2
    judged = url_filter.fit_url_model(featured.where(~held_out)).verdicts(featured.where(held_out))
    right, n = judged.agg(F.sum(((F.col("predicted") == "block") == (F.col("blocked") == 1)).cast("int")), F.count("*")).first()
    assert n > 300 and right / n > 0.95


def test_entropy(spark):
    pages = spark.createDataFrame([("aabb",), ("aaaa",), ("abcd",), (None,), ("",)], "url string").selectExpr("url", "'' host", "'' path")
    assert [r.entropy for r in url_filter.lexical_features(pages).collect()] == [1.0, 0.0, 2.0, 0.0, 0.0]
