"""Runs of repeated words against a plain search over all periods."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.llm import periodic_runs


def plain_runs(words):
    """Every run by comparing all words at every distance."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q):
                found.setdefault((i, length), q)
            i = max(j, i + 1)
    return sorted((s, length, q) for (s, length), q in found.items())


def plain_collapse(words):
    gone = {k for s, length, q in plain_runs(words) for k in range(s + q, s + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def hashed(words):
    return periodic_runs.mix(np.array(words, dtype=np.uint64) + np.uint64(1))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 7)), max_size=6))
def test_find_runs_in_nested_repeats(parts):
    words = [w for part, times in parts for w in part * times]
    start, length, period = periodic_runs.find_runs(hashed(words), len(words))
    assert list(zip(start.tolist(), length.tolist(), period.tolist())) == plain_runs(words)


@pytest.mark.parametrize("period", [8, 15, 16, 17, 31, 33, 64, 100])
def test_find_runs_of_long_periods(period):
    words = [1000 + k for k in range(30)] + list(range(period)) * 4 + [0, 1, 5000]
    start, length, found = periodic_runs.find_runs(hashed(words), len(words))
    assert (start.tolist(), length.tolist(), found.tolist()) == ([30], [4 * period + 2], [period])


def test_collapse_runs(spark):
    long = " ".join(f"w{k % 5000}" for k in range(40_000))  # made up for the test: 190 kB
    texts = [
        None, "", " \t\n", "a", "a a a a a", "a a a a a a", "Año año año año  año\taño año fin", "x y " * 9, "uno dos tres\n" * 5 + "fin",
        "a b a b a b a b c c c c c c d", "a b " * 8, long,
    ]
    rows = [(k, t, "other", 7) for k, t in enumerate(texts)] + [(9, texts[9], "other", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, runs int")
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "words", "n_words", "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = [w for w in periodic_runs_split(r.text) if w]
        assert r.n_words == len(words) and r.words == "other"
        if r.text == long:
            assert [tuple(x) for x in r.runs] == [(0, 40_000, 5000)] and r.collapsed == " ".join(words[:5000])
        else:
            assert [tuple(x) for x in r.runs] == plain_runs(words)
            assert r.collapsed == plain_collapse(words)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def periodic_runs_split(text):
    return (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")


def test_run_summary_picks_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c x"), (2, "none"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_summary(periodic_runs.collapse_runs(docs)).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 6, 8, 2, 4000)
    assert (rows[2].n_runs, rows[2].start, rows[None].exponent_milli) == (0, None, None)
