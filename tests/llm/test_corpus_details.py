"""Single rules of the corpus operators, and the whole pipeline. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tixlake.llm import mixing, packing, quality_rules, shared, simhash, toxicity, web_archives


def test_marks_that_lower_casing_leaves_stay_with_the_punctuation():
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    for text in ("TÜRKİ?", "BELEDİYESİ. İ!", "é. É?", "ạ̇.", "ß. ŉ! ǰ?", "ẋ..", "ΑΣ. Σ!"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def test_words_of_small_latin_letters_need_no_normalizing(monkeypatch):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    letters = [c for c in map(chr, range(0x250)) if c.isalpha() and c.islower()]
    text = " ".join([*letters, "".join(letters), "naïve", "œuvre", "łódź", "straße", "unlikeliest"])
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "tokenizer", None)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_caches_are_bounded_by_bytes():
    cache = shared.BoundedCache(lambda key: key.upper(), 50_000)
    for i in range(2000):
        assert cache[f"long {i} " * 1000] == f"LONG {i} " * 1000
    assert not cache and not cache.old
    for i in range(5000):
        assert cache[f"word {i}"] == f"WORD {i}"
    assert len(cache) + len(cache.old) < 600


def plain_targets(sizes, weights=(5, 2, 1), share=Fraction(3, 2), most=2):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if part[s] > most * sizes[s]}
        out |= {s: Fraction(most * sizes[s]) for s in full} if full else part
        left -= sum(most * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def test_mixing_targets(spark):
    rng = random.Random(1)
    sources = [None, "a", "b", "B", "é", "z", ""]
    rows = [(i, "w " * rng.randint(1, 40), rng.choices(sources, [1, 9, 1, 2, 3, 1, 1])[0]) for i in range(700)]
    plan = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = plain_targets(sizes)
    assert all(r.target == pytest.approx(float(expected[r.source])) and r.source_size == sizes[r.source] for r in plan)


def test_copies_of_very_many_equal_documents(spark):
    """The places of a document among billions must not pass through a floating-point number."""
    whole, n = 3 * 10**9 + 1, 2 * 10**9 + 1
    places = spark.range(10**9, 10**9 + 2000).select(F.col("id").alias("place"))
    got = places.select("place", mixing.evenly(F.lit(whole), F.col("place") - 1, F.col("place"), F.lit(n)).alias("copies")).collect()
    assert all(r.copies == whole * r.place // n - whole * (r.place - 1) // n for r in got)


def test_stop_words_judge_their_own_languages_only(spark):
    russian = " ".join(["дом", "стоит", "на", "берегу", "большой", "реки", "рядом", "растет", "старый", "лес"] * 2 + ["и", "тихо"])
    df = spark.createDataFrame([(1, russian, "ru"), (2, russian, "en"), (3, russian, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id: "stop_words" not in r.broken_rules for r in quality_rules.judge(df, lang_col="lang").collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_denser_toxic_texts_score_higher(spark):
    model = toxicity.Model(tuple(toxicity.windows("vile")), tuple(toxicity.windows("kind")), (0.01,) * 5 + (0.6,) * 6)
    texts = [(i, "kind " * 100 + "vile " * i) for i in range(0, 60, 4)]
    scores = [r.score for r in toxicity.score(spark.createDataFrame(texts, "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert len(set(scores[3:])) == len(scores[3:]) and scores == sorted(scores) and scores[-1] < 1


def record(version, kind, block):
    head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nContent-Type: application/{'http' if kind == 'response' else 'warc-fields'}\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_archives_from_elsewhere(spark, workdir):
    page = b"HTTP/1.1 200 OK\r\nX-Long: \xc3\xa9" + b"x" * 70_000 + b"\r\n\r\nhello"
    with open(os.path.join(workdir, "old.warc"), "wb") as f:
        f.write(record("1.0", "warcinfo", b"software: made up, writes WARC/1.0") + record("1.0", "response", page) + record("1.1", "response", page[:17] + b"\r\nabc"))
    found = [(r.record_type, r.payload_bytes) for r in web_archives.read_archives(spark, workdir).collect()]
    assert sorted(found) == [("response", 3), ("response", 5), ("warcinfo", 34)]


def test_files_that_are_no_archives_are_an_error(spark, workdir):
    with open(os.path.join(workdir, "page.warc"), "wb") as f:
        f.write(b"<html></html>" + record("1.1", "response", b"HTTP/1.1 200 OK\r\n\r\nabc"))
    with pytest.raises(Exception, match="doesn't begin with a record"):
        web_archives.read_archives(spark, workdir).collect()


def test_crowded_nodes_of_the_index_are_split(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) & ~0xFFFFFFFF for _ in range(3)]
    codes = sorted({rng.choice(base) | rng.getrandbits(14) for _ in range(400)})
    fps = spark.createDataFrame([(simhash._signed(c),) for c in codes], "fp long")
    nodes = simhash.upper_nodes(fps, 2, largest=20).collect()
    below = {}
    for r in nodes:
        below.setdefault((r["mask"], r.pattern), set()).add(r.fp & (1 << 64) - 1)
    together = {(a, b) for group in below.values() for a in group for b in group if a < b}
    assert all((a, b) in together for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 2)
    assert any(r["mask"].bit_count() > 32 for r in nodes)


def test_pipeline_stages(spark, workdir):
    """Each stage drops what it is for and keeps clean documents."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(500)]
    clean = [" ".join(rng.choices(words, k=120)) for _ in range(300)]
    toxic = [" ".join(rng.choices(words, k=60) + rng.choices(["vilescum", "uglyhate", "grossfoul"], k=40)) for _ in range(60)]
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(clean + toxic)]
    docs += [(1000 + i, clean[i], "en", "s1", 0) for i in range(20)]
    docs += [(2000 + i, clean[i] + " more", "en", "s2", 0) for i in range(20, 40)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, 1, int(300 <= i)) for i in range(360)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact dedup", "near duplicates", "mixing", "packing"]
    df = spark.read.parquet(f"{workdir}/documents.parquet")
    ids, columns = [], df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = shared.stored(stage(spark, df, workdir))
        assert df.columns == columns
        ids.append([r.doc_id for r in df.select("doc_id").collect()])
    assert not set(ids[0]) & set(range(300, 360)) and len(set(ids[0]) & set(range(300))) == 300
    assert set(ids[1]) == set(ids[0]) - set(range(1000, 1020))
    far = {2000 + i for i in range(20, 40) if (simhash.fingerprint(clean[i]) ^ simhash.fingerprint(clean[i] + " more")).bit_count() > 2}
    assert sorted(ids[2]) == sorted(set(range(300)) | far) and len(far) < 10
    assert max(Counter(ids[3]).values()) <= 2 and set(ids[3]) <= set(ids[2])
    packed = corpus_pipeline.run(spark, workdir)
    totals = {r.doc_id: (r.tokens, r.doc_tokens * r.copies) for r in packed.groupBy("doc_id").agg(
        F.sum("length").alias("tokens"), F.max("doc_tokens").alias("doc_tokens"), F.count_if(F.col("start") == 0).alias("copies")).collect()}
    assert set(totals) == set(ids[3]) and all(a == b for a, b in totals.values())


def test_buckets_hold_one_length_each(spark, workdir):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(9)], "doc_id long, text string")
    sequences = packing.pack(docs, packing.default_tokenizer(), longest=4)
    packing.write_buckets(sequences, f"{workdir}/buckets")
    back = spark.read.parquet(f"{workdir}/buckets")
    assert {r.length: r.n for r in back.groupBy("length").agg(F.count("*").alias("n")).collect()} == Counter(
        r.length for r in sequences.collect())
    assert all(len(r.token_ids) == 4 * r.length for r in back.collect())
