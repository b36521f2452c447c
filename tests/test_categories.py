"""Category-tree flattening against a brute-force recursive walk."""

import json

from shelfprice.operators import categories as cats


def brute_leaves(body):
    try:
        nodes = json.loads(body)
    except ValueError:
        return []
    if not isinstance(nodes, list):
        return []
    out = []

    def walk(node, parent_path):
        if not isinstance(node, dict):
            return
        name = node.get("name") or ""
        path = name if parent_path == "" else f"{parent_path}/{name}"
        children = node.get("children")
        if not children:
            out.append((name, node.get("id"), path))
        else:
            for c in children:
                walk(c, path)

    for n in nodes:
        walk(n, "")
    return out


def test_flatten_matches_brute_force(spark, odd_dir):
    trees = spark.read.parquet(f"{odd_dir}/category_trees.parquet")
    expected = set()
    for r in trees.collect():
        if r.status == 200:
            for i, (name, cid, path) in enumerate(brute_leaves(r.body), 1):
                expected.add((r.seq, i, name, cid, path))
    got = {tuple(r) for r in cats.flatten_categories(trees).collect()}
    assert got == expected and expected


def test_made_up_tree(spark):
    # made-up tree: unnamed node, childless top node, deep chain, trailing space
    body = json.dumps([
        {"id": 1, "name": "A", "children": [{"id": 2, "children": [{"id": 3, "name": "x "}]}, {"id": 4, "name": "B", "children": []}]},
        {"id": 5, "name": "Solo"},
        {"id": 6, "name": "D", "children": [{"id": 7, "name": "E", "children": [{"id": 8, "name": "F", "children": [{"id": 9, "name": "G"}]}]}]},
    ])
    trees = spark.createDataFrame([(1, 200, body), (2, 503, "<html>")], "seq long, status int, body string")
    got = [tuple(r) for r in cats.flatten_categories(trees).orderBy("pos").collect()]
    assert got == [(1, 1, "x ", 3, "A//x "), (1, 2, "B", 4, "A/B"), (1, 3, "Solo", 5, "Solo"), (1, 4, "G", 9, "D/E/F/G")]


def test_deep_tree(spark):
    # made-up trees of 500 and 20,000 levels
    bodies = []
    for depth in (500, 20_000):
        above = "".join(f'{{"id": {k}, "name": "{k}", "children": [' for k in range(1, depth))
        bodies.append((depth, 200, f'[{above}{{"id": {depth}, "name": "le\\"af"}}{"]}" * (depth - 1)}]'))
    trees = spark.createDataFrame(bodies, "seq long, status int, body string")
    for leaf in cats.flatten_categories(trees).collect():
        assert (leaf.pos, leaf.category_id, leaf.path) == (1, leaf.seq, "/".join([*map(str, range(1, leaf.seq)), 'le"af']))


def test_flatten_matches_sql(spark, sf001):
    from tests.compare import assert_same, duck
    trees = spark.read.parquet(f"{sf001}/category_trees.parquet")
    assert_same(cats.flatten_categories(trees), duck(sf001), cats.FLATTEN_CATEGORIES_SQL, key=["seq", "pos"])
    assert_same(cats.category_list(trees), duck(sf001), cats.CATEGORY_LIST_SQL, key=["pos"])
