"""Conversations formatted from reply trees and read back. All messages are made up for the tests."""

import random

from pyspark.sql import functions as F

from shelfprice.llm import reply_trees

SCHEMA = "conv_id long, message long, parent long, role string, text string, score double"


def read_back(found):
    turns = reply_trees.read_turns(F.col("formatted")).alias("turns")
    learned = reply_trees.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    return {(r.conv_id, r.path): ([tuple(t) for t in r.turns], r.learned) for r in found.select("conv_id", "path", turns, learned).collect()}


def test_any_text_and_role_is_read_back(spark):
    draw, marks = random.Random(5), ["\\", "#", "###", "</turn>", "</turn>\n", "<", ": ", ":", " ", "\n", "ä", "x"]
    chats = {c: ["".join(draw.choices(marks, k=draw.randrange(9))) for _ in range(draw.randrange(1, 12))] for c in range(400)}
    rows = [(c, k, k - 1 if k else None, ("assistant", t)[k % 2], t, None) for c, texts in chats.items() for k, t in enumerate(texts)]
    found = read_back(reply_trees.format_conversations(spark.createDataFrame(rows, SCHEMA)))
    for c, texts in chats.items():
        turns = [(r[3], r[4]) for r in rows if r[0] == c]
        assert found[c, len(texts) - 1] == (turns, "".join(t for role, t in turns if role == "assistant"))


def test_paths_are_ranked_by_mean_score(spark):
    # 1 -> 2 -> (3, 4 -> 5), 1 -> 6; a second tree 7; an answer to an unknown message 9; two in a circle.
    parents = {1: None, 2: 1, 3: 2, 4: 2, 5: 4, 6: 1, 7: None, 9: 8, 10: 11, 11: 10}
    scores = {3: 1.0, 5: 9.0, 6: 3.0}
    rows = [(c, m, p, "user", f"m{m}", scores.get(m)) for c in (1, None) for m, p in parents.items()]
    messages = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("clash"))
    best = read_back(reply_trees.format_conversations(messages))
    assert {k: [t for _, t in v[0]] for k, v in best.items() if k[0] == 1} == {(1, 5): ["m1", "m2", "m4", "m5"], (1, 7): ["m7"], (1, 9): ["m9"]}
    two = read_back(reply_trees.format_conversations(messages, branches=2))
    assert {k[1] for k in two if k[0] is None} == {5, 6, 7, 9}
    every = read_back(reply_trees.format_conversations(messages, branches=None))
    assert [t for _, t in every[1, 3][0]] == ["m1", "m2", "m3"] and len(every) == 10


def test_linear_conversations_with_odd_rows(spark):
    long = "palabra " * 50_000
    rows = [(1, 2, "assistant", long), (1, 0, "system", None), (1, 1, None, "hi"), (2, None, "assistant", ""), (2, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "b")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = read_back(reply_trees.format_conversations(reply_trees.linear_messages(chats)))
    assert found == {
        (1, 3): ([("system", ""), ("", "hi"), ("assistant", long)], long),
        (2, 3): ([("assistant", ""), ("user", "a"), ("user", "a")], ""),
        (None, 1): ([("user", "b")], ""),
    }
    assert reply_trees.format_conversations(reply_trees.linear_messages(chats.limit(0))).count() == 0


def test_a_long_chain_is_one_path(spark):
    rows = [(1, k, k - 1, "user", str(k), 0.0) for k in range(1000)]
    found = read_back(reply_trees.format_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert [t for _, t in found[1, 999][0]] == [str(k) for k in range(1000)]
