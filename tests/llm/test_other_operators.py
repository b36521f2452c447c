"""Operators on vectors, URLs, sources and archive records, over small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from shelfprice.llm import mixing, neighbours, revisits, sharding, url_filter
from shelfprice.llm.components import connected_components


def test_nearest_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 16)).astype(np.float32)
    x[300:600] = x[50]  # a third of the rows hold one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (950, [0.0] * 16), (951, [float("nan")] * 16), (952, [None] * 16), (953, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect()
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(900), -score.round(12)))[:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(score[r.vec_id], abs=1e-12) for r in mine)
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
    assert hits >= 0.9 * 18 * 5
    assert {r.query_id for r in found} == set(range(0, 900, 50))
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_nearest_returns_all_candidates_of_small_tables(spark):
    for seed in range(3):
        x = np.random.default_rng(seed).normal(size=(4, 8))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        found = neighbours.nearest(table, "true").collect()
        assert sorted((r.query_id, r.vec_id) for r in found) == [(a, b) for a in range(4) for b in range(4) if a != b]


def test_probes_come_in_order_of_cost():
    x = [0.1, 0.45, 0.8]
    found = neighbours.probes(x, 27)
    cost = [sum((v if s < 0 else 1 - v) ** 2 for v, s in zip(x, move) if s) for move in found]
    assert len({tuple(m) for m in found}) == 27 and cost == sorted(cost)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (95, 100), (100, 90)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_mixed_sources_stay_within_a_block_of_their_share(spark):
    sizes = {"a": 6000, "b": 1500, None: 500}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    weights = {"a": 0.5, "b": 0.3, "": 0.2}
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_rows=5).toPandas()
    assert len(found) == 8000 and found["position"].is_unique
    assert ((found["released"] <= found["slot"]) & (found["slot"] < found["due"])).all()
    order = found.drop_duplicates("slot").sort_values("slot").head(480)["source"].fillna("")
    for source, weight in weights.items():
        placed = (order == source).cumsum().to_numpy()
        assert np.abs(placed - np.arange(1, 481) * weight).max() < 1
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_a_long_mix_of_uneven_sources_does_not_drift(spark):
    small = {f"s{k}": 0.1 / 9 for k in range(9)}
    rows = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 10 > 0, 'big', concat('s', id div 10 % 9)) AS source")
    found = mixing.mix_sources(rows, {"big": 0.9, **small}, block_rows=1).toPandas().sort_values("position")
    for source, weight in {"big": 0.9, **small}.items():
        placed = (found["source"] == source).cumsum().to_numpy()[:39_000]
        assert np.abs(placed - np.arange(1, 39_001) * weight).max() < 1


def test_blocks_grow_with_the_corpus(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "cast(id % 3 AS string) AS source")
    found = mixing.mix_sources(rows, most_blocks=100).toPandas()
    assert found["slot"].nunique() <= 102 and found["position"].is_unique and len(found) == 5000


def test_more_sources_than_a_thousand_and_sources_without_weight(spark):
    rows = spark.range(4500).selectExpr("id AS doc_id", "cast(id % 1500 AS string) AS source")
    found = mixing.mix_sources(rows, {"7": 2.0, "8": 1.0}, block_rows=1).toPandas().sort_values("position")
    assert len(found) == 4500 and found["position"].is_unique
    assert set(found["source"].head(6)) == {"7", "8"}
    assert mixing.mix_sources(rows).count() == 4500


def test_url_rules_and_ratio(spark):
    urls = [f"http://news{i}.example.net/en/{i}" for i in range(60)] + [f"http://pills{i}.example.com/de/{i}" for i in range(60)]
    odd = ["http://News7.org/en/3", "http://pills-pills.org/de/8", None, "", "no scheme", "HTTP://A.NET", "http://x.net?q", "http://a.org/fr/\nb#c", "http://" + "a" * 5000]
    rules = {"net/": False, "example.net/en/": True, "example.com/de/": False, "org/fr/": True}
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    found = [r for r in url_filter.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert all(r.rule == "example.net/en/" and r.verdict == "allow" for r in found[:60])
    assert all(r.rule == "example.com/de/" and r.verdict == "block" for r in found[60:120])
    host_path_rule = [(r.host, r.path, r.rule) for r in found[120:128]]
    assert host_path_rule == [
        ("news7.org", "/en/3", None), ("pills-pills.org", "/de/8", None), ("", "", None), ("", "", None), ("", "", None),
        ("a.net", "", None), ("x.net", "", None), ("a.org", "/fr/\nb", "org/fr/"),
    ]
    assert [r.verdict for r in found[120:123]] == ["allow", "block", "allow"]
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_revisits(spark):
    schema = "record_id long, warc_type string, target_uri string, warc_date timestamp, status int, headers array<struct<name:string,value:string>>"
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    rows = [
        (1, "response", "http://A.org:80/x#top", at(1), 200, [("ETag", '"1"'), ("Content-Length", "9"), ("Date", "old")]),
        (2, "response", "http://a.org/x", at(5), 200, [("ETag", '"2"')]),
        (3, "response", "http://a.org/x", at(8), 500, None),
        (10, "revisit", "http://a.org/x", at(0), 304, None),
        (11, "revisit", "http://a.org/x", at(3), 304, [("etag", 'W/"1"'), ("content-length", "0"), ("date", "new")]),
        (12, "revisit", "http://a.org/x", at(9), 304, [("ETag", '"1"')]),
        (13, "revisit", "http://a.org/x", at(9), 304, None),
        (14, "revisit", None, at(9), 304, None),
        (15, "revisit", "http://a.org/x", None, 304, None),
        (16, "request", "http://a.org/x", at(9), None, None),
    ]
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.outcome, r.resolved_id) for k, r in found.items()} == {
        10: ("missing", None), 11: ("resolved", 1), 12: ("changed", None), 13: ("resolved", 2), 14: ("missing", None), 15: ("missing", None),
    }
    assert [tuple(h) for h in found[11].headers] == [("Content-Length", "9"), ("etag", 'W/"1"'), ("date", "new")]
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_shards_are_even_and_cut_only_large_groups_of_copies(spark):
    # 20,000 texts in pairs of copies, and one text that holds a third of all rows.
    rows = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'common text', concat('text ', id div 6, ' ', id % 3)) AS text")
    found = sharding.shard_by_bytes(rows.union(spark.createDataFrame([(-1, None), (-2, "")], rows.schema)), shards=40).toPandas()
    assert len(found) == 30_002 and found["doc_id"].is_unique
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and (sizes / sizes.mean()).between(0.98, 1.02).all()
    spread = found.groupby("text_crc32")["shard"].nunique()
    assert (spread > 1).sum() == 1
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_by_bytes(rows.limit(0)).count() == 0
