"""Corpus operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tixlake.llm import (exact_copies, language_model, mixing, packing, quality_rules, simhash, token_counts, toxicity,
                         url_rules, web_archives)
from tixlake.llm.shared import stored

SCHEMA = "doc_id long, text string, source string, kept string, size string, digest string"
ODD = [None, "", " ", "\n\n", "one", "a b  c", "a\tb c ", "▁x  <s>", "né ΣΑΣ <|endoftext|> don't!", "word " * 3000, "x" * 20000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(300)] + ["the", "of", "and"] * 20
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(150)]
    texts += rng.choices(texts, k=60) + [texts[30] + " extra"]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "k", "s", "d") for i, t in enumerate(texts)]
    rows += [rows[20], (None, "no id", None, None, None, None), (None, texts[40], "s1", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def least(ids):
    return min((i for i in ids if i is not None), default=None)


def test_exact_copies(docs, rows, empty):
    def key(text):
        return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
    groups = defaultdict(list)
    for r in rows:
        groups[key(r.text)].append(r.doc_id)
    for share in (1e-4, 0.02):  # all copies broadcast, or only the most frequent
        found = exact_copies.label_copies(docs, share=share).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.keep_id, r.group_size) == (least(groups[r.text_sha256]), len(groups[r.text_sha256]))
        assert Counter(r.text_sha256 for r in found if r.kept) == Counter(groups.keys())
        kept = exact_copies.drop_copies(docs, share=share)
        assert kept.columns == docs.columns
        assert Counter((key(r.text), r.doc_id) for r in kept.collect()) == Counter((k, least(v)) for k, v in groups.items())
    assert exact_copies.label_copies(empty).count() == 0


def test_token_counts(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in rows)
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()) == expected
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_keeps_every_token(docs, rows, empty):
    path = packing.default_tokenizer()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1])) for r in rows)
    pieces = packing.pack(docs, path, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length <= 64 and p.length & (p.length - 1) == 0 and len(p.token_ids) == 4 * p.length for p in pieces)
    texts, own = Counter(), []
    for p in sorted(pieces, key=lambda p: p.sequence_id):  # the pieces of a document follow each other
        own = own if p.start else []
        own += np.frombuffer(p.token_ids, "<u4").tolist()
        if p.start + p.length == p.doc_tokens:
            texts[p.doc_id, tuple(own)] += 1
    assert texts == expected
    assert packing.pack(empty, path).count() == 0


def test_mixing_meets_targets(docs, rows, empty):
    found = mixing.plan_copies(docs).collect()
    assert len(found) == len(rows)
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        assert 0 <= r.copies <= 2 and r.size == len(words(r.text))
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6 and taken[source] == pytest.approx(target[source], rel=0.02, abs=5)
    assert mixing.mix(docs).count() == sum(r.copies for r in found)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(empty).count() == 0


def test_quality_measures(docs, rows, empty):
    def measure(text):
        text, own = text or "", words(text)
        lines = [line for line in text.split("\n") if words(line)]
        seen = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        covered = {j for i in range(len(own) - 7) if seen[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    found = quality_rules.judge(docs).collect()
    assert (Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
            == Counter((r.doc_id, *measure(r.text)) for r in rows))
    assert all(not r.kept for r in found if r.base_failed) and quality_rules.judge(empty).count() == 0


def test_good_texts_pass_the_quality_rules(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = stored(quality_rules.judge_documents_at(spark, sf001)).join(labels, "doc_id").where("NOT base_failed")
    assert judged.where("quality = 1 AND NOT kept").count() == 0
    assert judged.where("quality = 0 AND kept").count() <= 0.1 * judged.where("quality = 0").count()


def test_url_rules(spark):
    rules = url_rules.RULES + [("net", "/es/x", "allow"), ("a.net", "/", "allow")]
    urls = [None, "", "x", "http://", "http://com", "HTTP://WWW.Example.COM/en/?q=/", "http://example.com/en", "http://notexample.com/en/a",
            "http://m.example.com/en/a#b", "http://b.net/es/x1", "http://b.net/es/w", "http://a.net/es/w", "http://net/fr/", "http://é.net/fr/é", "http://.com/"]
    pages = spark.createDataFrame([(i % 40, u, "r") for i, u in enumerate(urls * 5)], "page_id long, url string, rule string")

    def judge(url):
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[2:] if fit else (None, "allow")))
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()
    assert Counter(tuple(r) for r in found) == Counter((i % 40, *judge(u)) for i, u in enumerate(urls * 5))


def test_simhash_groups(docs, rows, empty):
    found = simhash.near_duplicates(docs, distance=3).collect()
    codes = {r.text: simhash.fingerprint(r.text) for r in rows}
    parent = {c: c for c in codes.values()}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    ids = defaultdict(list)
    for r in rows:
        ids[root(codes[r.text])].append(r.doc_id)
    expected = Counter((r.doc_id, f"{codes[r.text]:016x}", least(ids[root(codes[r.text])])) for r in rows)
    assert Counter(tuple(r) for r in found) == expected
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprint_hashes_like_spark(spark):
    row = spark.sql("SELECT xxhash64('a b c') AS h").first()
    assert simhash.fingerprint("A b\tC") == row.h % (1 << 64)


def test_language_model(docs, rows, empty):
    found = language_model.score_texts(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))).collect()
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 5 for t in language_model.tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    expected = {r.text or "": sum(np.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in language_model.tokens(r.text)) for r in rows}
    by_id = {r.doc_id: r.text or "" for r in rows if r.doc_id is not None}
    for r in found:
        assert r.train_tokens == n and r.score < 0
        if r.doc_id is not None:
            own = language_model.tokens(by_id[r.doc_id])
            assert r.base_score == pytest.approx(expected[by_id[r.doc_id]]) and (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, empty):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["calm", "tree", "river", "stone", "cloud", "green"], k=30)) for _ in range(400)]
    labelled = [(i, t + (" vilezor nastikum" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    assert toxicity.score(table, model).where("doc_id >= 300 AND toxic != predicted").count() == 0
    assert toxicity.score(docs, model).where("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    nothing = toxicity.fit(empty, table.select("doc_id", "toxic"))
    assert toxicity.score(docs, nothing).where("predicted = 1").count() == 0


def test_toxic_words_that_ordinary_texts_have_at_times(spark):
    # Made up for the test: "vilezor" stands for an insult, which one in ten ordinary texts also has, once.
    rng = random.Random(4)
    texts = [rng.choices(["calm", "tree", "river", "stone", "cloud", "green"], k=100) for _ in range(800)]
    labelled = [(i, " ".join(t + ["vilezor"] * (4 if i % 4 == 0 else i % 10 == 1)), int(i % 4 == 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 600").select("doc_id", "toxic"))
    assert toxicity.score(table, model).where("doc_id >= 600 AND toxic != predicted").count() == 0


def test_toxicity_scores_follow_the_share_of_all_labels(spark):
    # Made up for the test: labels that don't depend on the text, so every text is toxic with the same probability.
    labelled = [(i, "calm tree river stone cloud green", int(i % 10 == 0)) for i in range(2000)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), per_class=200)
    assert toxicity.score(table.limit(1), model).first().score == pytest.approx(0.1, abs=0.03)


def test_web_archives_round_trip(spark):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    long = "y" * 1500 + "é"
    html = [None, "", "a WARC/1.1\r\n b", record * 3, "\r\n\r\n", long, long, long, "WARC/1.1\r\n" * 60]
    pages = spark.createDataFrame([(i, f"http://é/ {i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = web_archives.scratch_path(spark)
    web_archives.write_archives(pages.repartition(2), path)
    found = {r.page_id: r for r in web_archives.archived_pages(spark, path).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        kind = ("revisit", 7) if i in (5, 6) else ("response", None)
        assert tuple(found[i])[1:] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_pointer_jumping_skips_false_starts():
    starts, lengths = np.array([0, 4, 10, 14, 30]), np.array([10, 26, 20, 3, 0])
    assert web_archives.reachable(starts, lengths).tolist() == [True, False, True, False, True]
