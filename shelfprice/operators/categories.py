"""Category trees: flatten fetched trees into leaf categories.

A tree is a JSON array of nodes ``{id, name, children: [...]}`` of any depth.
Each tree is one document, walked where its row lies, so the work grows with the
number and size of the fetched trees.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAVES_SCHEMA = "seq long, pos int, nombre string, category_id long, path string"


_TOKEN = re.compile(r"""([\[{])|([\]}])|("(?:[^"\\]|\\.)*"|[^\s,:\[\]{}"]+)""", re.DOTALL)


def _deep_json(body: str):
    """A JSON value that is nested too deeply for the standard reader, which has accepted the text up to that depth."""
    held: list[list] = [[]]
    for opens, closes, scalar in _TOKEN.findall(body):
        if opens:
            held.append([])
        elif closes:
            items = held.pop()
            held[-1].append(items if closes == "]" else dict(zip(items[::2], items[1::2])))
        else:
            held[-1].append(json.loads(scalar))
    if len(held) != 1 or len(held[0]) != 1:
        raise ValueError("brackets do not match")
    return held[0][0]


def tree_leaves(body: str | None) -> Iterator[tuple[str, int | None, str]]:
    """Name, id and path of each leaf, depth first; a body that is no JSON array has none."""
    try:
        try:
            tree = json.loads(body or "")
        except RecursionError:
            tree = _deep_json(body)
    except (ValueError, IndexError):
        return
    waiting = [(node, "") for node in reversed(tree)] if isinstance(tree, list) else []
    while waiting:
        node, above = waiting.pop()
        if not isinstance(node, dict):
            continue
        name, number, children = node.get("name"), node.get("id"), node.get("children")
        if not isinstance(name, str):
            name = "" if name is None else json.dumps(name)
        path = f"{above}/{name}" if above else name
        if children:
            waiting += [(child, path) for child in reversed(children)]
        else:
            yield name, number if isinstance(number, int) else None, path


def _leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for seq, body in zip(batch["seq"], batch["body"]):
            rows = [(seq, pos, *leaf) for pos, leaf in enumerate(tree_leaves(body), 1)]
            found = pd.DataFrame(rows, columns=["seq", "pos", "nombre", "category_id", "path"])
            yield found.astype({"category_id": "Int64"})


def flatten_categories(trees: DataFrame) -> DataFrame:
    """Leaves of every status-200 tree, depth first: seq, pos, nombre, category_id, path.

    A node without children (absent or empty) is a leaf, a childless top node
    included; a missing name counts as ''. Trees may have any number of levels and nodes.
    """
    return trees.where(F.col("status") == 200).select("seq", "body").mapInPandas(_leaves, LEAVES_SCHEMA)


def tree_at(trees: DataFrame, at=None) -> DataFrame:
    """The latest status-200 tree fetched at or before ``at`` (a timestamp Column or value; default: any time)."""
    good = trees.where(F.col("status") == 200)
    if at is not None:
        at_col = at if not isinstance(at, str) else F.lit(at).cast("timestamp")
        good = good.where(F.col("fetched_at") <= at_col)
    return good.orderBy(F.col("fetched_at").desc(), F.col("seq").desc()).limit(1)


def category_list(trees: DataFrame, at=None) -> DataFrame:
    """Leaves of the tree valid at ``at`` (default: the latest good tree): pos, nombre, category_id, path."""
    return flatten_categories(tree_at(trees, at)).select("pos", "nombre", "category_id", "path")


# The same leaves stated in SQL (DuckDB dialect) over the stored trees; the tests compare the two.
FLATTEN_CATEGORIES_SQL = """
WITH RECURSIVE nodes(seq, node, path, ord) AS (
  SELECT t.seq, e.value, coalesce(json_extract_string(e.value, '$.name'), ''), [CAST(e.key AS INTEGER)]
  FROM category_trees t, json_each(t.body) e
  WHERE t.status = 200 AND json_valid(t.body) AND json_type(t.body) = 'ARRAY'
  UNION ALL
  SELECT n.seq, c.value,
         CASE WHEN n.path = '' THEN coalesce(json_extract_string(c.value, '$.name'), '')
              ELSE n.path || '/' || coalesce(json_extract_string(c.value, '$.name'), '') END,
         list_append(n.ord, CAST(c.key AS INTEGER))
  FROM nodes n, json_each(json_extract(n.node, '$.children')) c
  WHERE json_type(json_extract(n.node, '$.children')) = 'ARRAY'
)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY ord) AS INTEGER) AS pos,
       coalesce(json_extract_string(node, '$.name'), '') AS nombre,
       CAST(json_extract(node, '$.id') AS BIGINT) AS category_id, path
FROM nodes
WHERE coalesce(json_array_length(json_extract(node, '$.children')), 0) = 0
"""

CATEGORY_LIST_SQL = f"""
WITH leaves AS ({FLATTEN_CATEGORIES_SQL}),
latest AS (SELECT seq FROM category_trees WHERE status = 200 ORDER BY fetched_at DESC, seq DESC LIMIT 1)
SELECT pos, nombre, category_id, path FROM leaves WHERE seq = (SELECT seq FROM latest)
"""


# The walk runs in Python workers. Pickling the module by value lets workers run
# it even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
