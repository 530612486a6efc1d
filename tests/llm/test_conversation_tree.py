"""The conversation tree against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tixlake.llm import conversation_tree as ct

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_tree(rows):
    own = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        path = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    totals = {}
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        below = [totals[k] for k in children[path]]
        totals[path] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *totals[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def spark_tree(spark, rows):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    out = ct.conversation_tree(*ct.with_family_beginnings(df))
    return sorted(map(tuple, out.collect()), key=lambda r: (r[0], r[1]))


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(3)
    rows = []
    for c in [*range(100, 160), *range(300, 330), *range(405, 412), 7]:
        start = rng.choice([["a"], ["a", "b"], ["a", "b", "c"], ["né"]])
        texts = start + [rng.choice(["x", "yy", "", "zz z"]) for _ in range(rng.randint(0, 7))]
        rows += [(c, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]
    rows += [(100, None, None, None), (100, 2, "user", "again"), (100, 2, "user", "again"), (None, 0, "user", "lost"), (9, 0, "user", None)]
    return rows


def test_tree_of_many_conversations(spark, talks):
    assert spark_tree(spark, talks) == plain_tree(talks)


def test_long_conversations_are_scanned_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ct, "BLOCK", 8)
    rng = random.Random(4)
    long = [(200, i, "user", f"t{i % 3}") for i in range(150)]
    rows = long + [(c, i, r, t if i < 20 * (c - 200) else rng.choice("pq")) for c in (201, 202, 203) for _, i, r, t in long]
    rows += [(300 + c, 0, "user", "same") for c in range(40)]
    assert spark_tree(spark, rows) == plain_tree(rows)


def test_few_busy_parents_are_broadcast(spark, talks, monkeypatch):
    monkeypatch.setattr(ct, "BUSY_SHARE", 0.05)
    assert spark_tree(spark, talks) == plain_tree(talks)


def test_empty_table_has_no_tree(spark):
    assert spark_tree(spark, []) == []


def test_rows_that_form_no_tree_are_an_error(spark):
    loop = spark.createDataFrame([(1, 2, 1, 1, 1), (2, 1, 2, 1, 1)], "node long, parent long, depth long, n_children long, v long")
    with pytest.raises(ValueError):
        ct.subtree_totals(loop, ["v"]).collect()


def test_totals_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"),
                                    F.col("id").alias("depth"), (F.col("id") < 299).cast("long").alias("n_children"), F.lit(1).cast("long").alias("v"))
    assert {r.node: r.v for r in ct.subtree_totals(chain, ["v"]).collect()} == {i: 300 - i for i in range(300)}
