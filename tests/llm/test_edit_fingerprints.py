"""Edit fingerprints against plain Python and real edits. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tixlake.llm import edit_fingerprints as ef

SCHEMA = "doc_id long, text string, part string, fingerprint string"
RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def edited(text, edits):
    for _ in range(edits):
        at = RNG.randrange(len(text))
        text = text[:at] + RNG.choice(["", "x", "x" + text[at]]) + text[at + 1:]
    return text


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_each_document_beside_the_next(spark):
    texts = [None, "", "a", "né 😀 ß", "same " * 50, "same " * 50, "", "z" * 70_000] + [prose(RNG.randint(1, 300)) for _ in range(60)]
    rows = [(3 * i - 20, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "p", "f") for i, t in rows], SCHEMA).repartition(5)
    out = {r.doc_id: r for r in ef.spliced_neighbours(df).collect()}
    assert len(out) == len(rows)
    nearer = 0
    for k, (i, text) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        new = text[:len(text) - half] + following[:half]
        r = out[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(new.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (ef.fingerprint(text), ef.fingerprint(new))
        own, other = ef.from_text(r.fingerprint), ef.from_text(ef.fingerprint(following))
        assert r.near_edited == ef.likeness(own, ef.from_text(r.edited_fingerprint)) and r.near_next == ef.likeness(own, other)
        assert 0 <= r.near_edited <= 1 and (text != following or r.near_next == 1)
        nearer += len(text) > 200 and text != following and r.near_edited > r.near_next + 0.1
    assert nearer >= 0.95 * sum(len(t or "") > 200 for t in texts[7:])


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "last"), (None, "also last"), (5, "b"), (5, "a"), (5, "a"), (1, None)]
    df = spark.createDataFrame([(i, t, "p", "f") for i, t in rows], SCHEMA)
    assert ef.spliced_neighbours(df).count() == len(rows)
    assert ef.spliced_neighbours(df.limit(1)).first().near_next == 1
    assert ef.spliced_neighbours(df.limit(0)).count() == 0
    assert ef.similar_texts(df.limit(0), df.limit(0)).count() == 0


def test_likeness_falls_with_the_number_of_edits():
    texts = [prose(300) for _ in range(40)]
    mean = [sum(ef.likeness(ef.from_text(ef.fingerprint(t)), ef.from_text(ef.fingerprint(edited(t, n)))) for t in texts) / 40
            for n in (0, 1, 10, 100)]
    assert mean[0] == 1 and mean == sorted(mean, reverse=True) and mean[1] > 0.9 and mean[3] < 0.6


def test_search_finds_the_texts_that_few_edits_tell_apart(spark):
    base = [prose(RNG.randint(20, 120)) for _ in range(60)]
    texts = [t for b in base for t in (b, edited(b, RNG.randint(1, 4)), edited(b, 3))] + base[:5] + [None, "", "a", "ab"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "p", "f") for i, t in rows], SCHEMA)
    found = {(r.query_id, r.id): r.edits for r in ef.similar_texts(df.where("doc_id % 20 = 0"), df).collect()}
    near = {(i, j): d for i, a in rows if i % 20 == 0 for j, b in rows
            if i != j and abs(len(a or "") - len(b or "")) <= 5 and (d := distance(a or "", b or "")) <= 5}
    assert found.items() <= near.items()
    assert len(found) >= 0.9 * len(near) and all(p in found for p, d in near.items() if d == 0)
