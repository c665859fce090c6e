"""Address verdicts: rules against literal cases, splits against all possible ones, and held-out names. All addresses are invented."""

from __future__ import annotations

from itertools import combinations

from contrail.llm import urls
from tests.llm.conftest import prose

PAGES = "page_id long, url string, html string, host string, words string"


def judged(spark, addresses, html=lambda i: "free bets online casino win news garden recipes travel") -> dict:
    rows = [(i, url, html(i), "clash", "clash") for i, url in enumerate(addresses)]
    return {r["page_id"]: r for r in urls.judge(spark.createDataFrame(rows, PAGES).repartition(3)).collect()}


def test_rules(spark):
    cases = {
        "https://a.Example.NET/en/x?y=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://net/": ("net", "/", "net/", "block"),
        "https://net?a://b/c": ("net", "", None, "allow"),
        "http://my.example.net/EN/x#top": ("my.example.net", "/EN/x", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "x://example.com/de": ("example.com", "/de", None, "allow"),
        "x://w.org/fr/": ("w.org", "/fr/", "org/fr/", "allow"),
        "://org/fr/\nb": ("org", "/fr/\nb", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark, cases)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(got.items())] == list(cases.values())


def test_splits_are_the_most_likely_of_all():
    splitter = urls.Splitter({"free": 50, "bets": 9, "be": 80, "reef": 3, "on": 90, "line": 20, "online": 30, "ts": 2, "f": 5})
    for name in ("freebets", "freebetsonline", "reefbe", "qfreeq", "onfline", "f", "beonbe"):
        cuts = [c for n in range(len(name)) for c in combinations(range(1, len(name)), n)]
        splits = [[name[a:b] for a, b in zip((0, *c), (*c, len(name)))] for c in cuts]
        cost = lambda words: sum(map(splitter.cost, words))
        assert abs(cost(splitter.split(name)) - min(map(cost, splits))) < 1e-9
    assert splitter.split("freebetsonline") == ("free", "bets", "online")
    assert "".join(splitter.split("x" * 5000)) == "x" * 5000


def test_names_that_were_never_seen(spark):
    known = [f"http://{name}.example.com/en/{i}" for i, name in enumerate(["free-bets", "casino-win", "freebets", "wincasino"] * 12 + ["garden-news", "travel", "recipes", "gardentravel"] * 60)]
    new = ["http://winfree.example.com/en/1", "http://freewin.example.com/en/7", "http://newsrecipes.example.com/en/1", "http://travelgarden.example.com/en/2"]
    got = judged(spark, known + new)
    assert [got[len(known) + i]["verdict"] for i in range(4)] == ["block", "block", "allow", "allow"]


def test_odd_pages(spark):
    assert judged(spark, []) == {}
    odd = [None, "", "http://", "http:///", "http://é漢.example.com/😀", "http://" + "ab" * 20_000 + ".org/de", "http://a.com/" + "x/" * 20_000]
    got = judged(spark, odd + odd, lambda i: None if i % 2 else "<" * 50_000 + prose(i, 50))
    assert len(got) == 14 and {r["verdict"] for r in got.values()} == {"allow"}
