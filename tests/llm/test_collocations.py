"""Collocations against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tixlake.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {(p[i:i + k], c) for p, c in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "of", "New", "york", "city", "a", "née", "x-y", "10", "hall"]
    fixed = ["new York city hall is open", "once upon a time there was", "to be or not to be", "the the the the the the"]
    texts = [None, "", " ", "\t.\n", "A" * 5000, "\x01 \x1c ÀB"]
    for _ in range(400):
        parts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) if rng.random() < 0.7 else rng.choice(fixed) for _ in range(rng.randint(1, 5))]
        texts.append("".join(p + rng.choice([". ", ", ", "\n", " ", "\t", "?! ", "\r\n"]) for p in parts))
    return [(t, rng.choice(["en", "en", "fr", None])) for t in texts + texts[50:90]]


@pytest.mark.parametrize("least, shards, held", [(5, 2, 48_000_000), (12, 3, 500)])
def test_phrases(spark, rows, monkeypatch, least, shards, held):
    monkeypatch.setattr(co, "HELD_BYTES", held)
    monkeypatch.setattr(co, "SPLIT_BYTES", held // 3)
    df = spark.createDataFrame([(i, t, lang, "p", 0) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    assert sorted(map(tuple, co.collocations(df, least=least, top=50, shards=shards).collect())) == plain(rows, least, 50)


def test_crowded_hash_table_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(co, "MOST_SLOTS", 16)
    monkeypatch.setattr(co, "SLICE", 16)
    df = spark.createDataFrame([(i, t, lang, "p", 0) for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, co.collocations(df, least=8, top=2000).collect())) == plain(rows, 8, 2000)


def test_hash_table_takes_as_many_jobs_for_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(co, "SLICE", 16)
    frequent = spark.createDataFrame([("en", f"w{i}", 1 + i % 3) for i in range(40)], "lang string, phrase string, reach int").localCheckpoint()
    group, context, partitions = "hash table", spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    jobs, tables = [], []
    try:
        spark.conf.set(merge, False)
        for n in (2, 30):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            context.setJobGroup(f"{group} {n}", group)
            tables.append(co.reached_table(frequent))
            jobs.append(len(context.statusTracker().getJobIdsForGroup(f"{group} {n}")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset(merge)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert max(jobs) <= 5, jobs
    assert (tables[0] == tables[1]).all()
    assert all(tables[0][co._hash_of("en", f"w{i}") & (len(tables[0]) - 1)] >= 1 + i % 3 for i in range(40))


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_needs_little_memory_for_each_word():
    rng = random.Random(3)
    n_words = 400_000
    text = " ".join(f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(n_words))
    task = {}
    context = SimpleNamespace(broadcast=lambda table: SimpleNamespace(value=table))
    shard = SimpleNamespace(sparkSession=SimpleNamespace(sparkContext=context), mapInArrow=lambda count, schema: task.update(count=count))
    co.scan_shard(shard, np.ones(co.SLICE, np.uint8), 1, 2)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    tracemalloc.start()
    try:
        sizes = [int(size) for out in task["count"]([batch]) for size in out.column("size").unique().to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(sizes) == {0, 1, 2, 3, 4, 5}
    assert peak < 80 * n_words, peak / n_words
