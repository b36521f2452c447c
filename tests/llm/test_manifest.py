"""The manifest against a plain hash tree built with hashlib."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfprice.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The top digest, and each leaf's siblings level by level."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, at in enumerate(place):
            siblings[leaf] += [n for k, n in enumerate(runs[at // 8]) if k != at % 8]
            place[leaf] = at // 8
        nodes = [digest(*run) for run in runs]
    return nodes[0], siblings


def plain_manifest(rows):
    """(leaf, subroot, root, proof) of each row of (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((-(1 << 63) if row[0] is None else row[0], plain_leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names])
    out = []
    for g, above in zip(names, upper):
        for (_, leaf), siblings in zip(sorted(groups[g]), trees[g][1]):
            out.append((leaf, trees[g][0], root, digest(*siblings, *above)))
    return sorted(out)


def built(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(manifest.FIELDS).alias("leaf"), F.lit("mine").alias("path"), F.lit(5).alias("_size"))
    return manifest.build_manifest(leaves)


@pytest.mark.parametrize("languages", [1, 3, 11])
def test_manifest_equals_plain_tree(spark, languages):
    ids = [*range(-70, 70, 3), *range(1000, 1100), 1 << 40, (1 << 63) - 1, -(1 << 63) + 1]
    rows = [(i, "s", f"l{k * k % languages}", k, f"t{i} é") for k, i in enumerate(ids)]
    found = built(spark, rows)
    assert found.columns == ["doc_id", "lang", "leaf", "_size", "subroot", "root", "path"]
    found = found.select("leaf", "subroot", "root", manifest.proof_digest(F.col("path")), manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == plain_manifest(rows)
    assert all(r.folded == r.root for r in found)


def test_manifest_of_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, "a", None, 1, ""), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (3, "b", "en", 1, "y"), (4, "a", "", 1, "z"), (5, "a", "en", 1, "w" * 300_000)]
    found = built(spark, rows).select("leaf", "subroot", "root", manifest.proof_digest(F.col("path"))).collect()
    assert sorted(map(tuple, found)) == plain_manifest(rows)
    assert built(spark, rows[:0]).count() == 0


def test_a_changed_row_fails_its_proof(spark):
    found = built(spark, [(i, "s", "en", 1, "T") for i in range(20)])
    other = manifest.leaf_digest([F.col("doc_id"), F.lit("s"), F.lit("en"), F.lit(1), F.when(F.col("doc_id") == 7, F.lit("t")).otherwise(F.lit("T"))])
    assert [r.doc_id for r in found.where(manifest.fold(other, F.col("path")) != F.col("root")).collect()] == [7]
