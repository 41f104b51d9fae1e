"""Neighbours against brute force, link-graph verdicts, and revisits on small captures."""

from datetime import datetime, timedelta

import numpy as np

from pagetally.llm import linkgraph, neighbours, revisits


def test_recall_against_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas()
    assert sorted(got.query_id.unique()) == list(range(0, 3000, 100)) and (got.groupby("query_id").size() == 10).all()
    found = 0
    for query, near in got.groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        assert np.allclose(near.score, distance[near.vec_id], rtol=1e-12) and query not in set(near.vec_id)
        distance[query] = np.inf
        found += len(set(near.vec_id) & set(np.argsort(distance)[:10]))
    assert found / len(got) >= 0.9
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rules_win_and_links_decide_the_rest(spark):
    pages = [(1, "http://a.org/x"), (2, "http://b.com/de/1"), (3, "HTTP://Good.net?q"), (4, "http://bad.net/#x"), (5, None), (6, "no address"), (7, "http://www.example.org/en/12")]
    links = [("http://a.org/", "http://good.net/"), ("http://bad.net/", "http://b.com/"), (None, "http://a.org/")]
    got = linkgraph.judged(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(links, "from_url string, to_url string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("b.com", "/de/1", "com/de/", "block"), 3: ("good.net", "", None, "allow"), 4: ("bad.net", "/", None, "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("www.example.org", "/en/12", "example.org/en/1", "block"),
    }


def test_distrust_reaches_hosts_at_any_distance(spark):
    # h0 links to h1 and so on to h16, which links to a blocked page; next to them a chain of trusted hosts.
    pages = [(i, f"http://h{i}.net/") for i in range(17)] + [(20, "http://b.com/de/"), (21, "http://a.org/")] + [(30 + i, f"http://t{i}.net/") for i in range(17)]
    links = [(f"http://h{i}.net/", f"http://h{i + 1}.net/") for i in range(16)] + [("http://h16.net/", "http://b.com/de/"), ("http://a.org/", "http://t0.net/")]
    links += [(f"http://t{i}.net/", f"http://t{i + 1}.net/") for i in range(16)]
    got = linkgraph.judged(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(links, "from_url string, to_url string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {*range(17), 20}
    assert all(r.distrust is not None for r in got)
    assert linkgraph.judged(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "from_url string, to_url string")).count() == 0


def test_a_repeated_query_asks_once(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in [*range(20), 0, 0, 7]]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == list(zip(range(1, 11), [1, 2, 3, 4, 5, 6, 7, 7, 8, 9]))


def test_revisits_find_the_latest_earlier_response(spark):
    at = lambda hours: datetime(2020, 1, 1) + timedelta(hours=hours)
    tag = lambda value, **more: {"ETag": value} | more
    rows = [
        (1, "http://A.org:80/p/", at(0), 200, tag("one", **{"Content-Type": "text/html", "Date": "old"})), (2, "https://a.org/p#top", at(5), 200, tag("two")), (3, "http://a.org/p", at(2), 304, {"etag": "one", "date": "new", "content-length": "0"}),
        (4, "http://a.org/p", at(9), 304, tag("one")), (5, "http://a.org/p", at(9), 304, None), (6, "http://b.org/", at(9), 304, tag("one")), (7, None, None, 304, None), (8, "http://a.org/p", at(-1), 304, tag("one")), (9, "http://a.org/p", at(8), 404, None),
    ]
    # One busy address over many partitions: each revisit follows its own response.
    rows += [(100 + i, "http://busy.org/", at(i), 200 if i % 2 == 0 else 304, tag(str(i // 2))) for i in range(400)]
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")).collect()}
    assert {i: (got[i].refers_to, got[i].verdict) for i in range(3, 9)} == {3: (1, "confirmed"), 4: (None, "changed"), 5: (2, "unchecked"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing")}
    assert got[3].headers == {"etag": "one", "date": "new", "content-type": "text/html"}
    assert all((got[i].refers_to, got[i].verdict) == (i - 1, "confirmed") for i in range(101, 500, 2))
