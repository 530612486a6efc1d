"""Phrases whose words go together more often than chance, by dynamic itemset counting.

Documents are dealt into shards that are scanned again and again, in a circle. Each scan counts phrases of
every length at once: a phrase joins in as soon as the phrase without its last word and the one without its
first have both been found often enough, and takes part until it has seen every shard once. So long phrases
are counted while short ones still are, and phrases that can't be frequent are never counted.

What a scan must know are the frequent phrases so far and the scan at which each became frequent. Its tasks
get a hash table of them with one byte a slot and at most ``MOST_SLOTS`` slots. Phrases that share a slot only
make tasks count more than needed: of each phrase, Spark keeps every shard's count once.

Rules for odd rows: a NULL text counts as empty, a NULL language is ``und``. Equal rows all count. An empty
table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.llm.shared import read_table, stored

LONGEST = 5
LEAST_COUNT = 100
#: A phrase goes if a longer one holds at least this percentage of its occurrences.
ABSORBED = 100
TOP = 2000
SHARDS = 2
MOST_SLOTS = 1 << 26
SLICE = 1 << 16
#: Bytes of folded text that a task holds before it passes on its counts, and that it splits at once.
HELD_BYTES = 48_000_000
SPLIT_BYTES = 4_000_000
#: A task counts its phrases in this many parts, dealt by their first word, as sorting all at once takes most memory.
PARTS = 8

#: A-Z become a-z; the marks that end a piece become full stops, each of which is then a word of its own.
FOLDED = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
BREAK = "."
SCHEMA = "lang string, phrase string, size int, until int, n long"


def split_words(texts: list[str]) -> pa.StringArray:
    """The words of all texts in order, with a full stop wherever a piece ends."""
    folded = "\n".join([*texts, ""]).encode().translate(FOLDED).replace(b".", b" . ").strip()
    return pc.ascii_split_whitespace(pa.array([folded], pa.string())).flatten()


def _extended(h: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word, written over those in ``h``."""
    h ^= word
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    return h


def _slots(h: np.ndarray, n_slots: int) -> np.ndarray:
    return (h & np.uint64(n_slots - 1)).view(np.int64)


def _hash_of(lang: str, phrase: str) -> int:
    h = np.array([xxhash.xxh64_intdigest(lang.encode())], np.uint64)
    for word in phrase.split(" "):
        h = _extended(h, np.array([xxhash.xxh64_intdigest(word.encode())], np.uint64))
    return int(h[0])


def _numbered(parts: list[pa.DictionaryArray]) -> tuple[pa.StringArray, np.ndarray]:
    """The distinct words of all ``parts``, which are used up, and the number of each word in order."""
    chunks = pa.chunked_array(parts).unify_dictionaries().chunks
    parts.clear()
    return chunks[-1].dictionary.cast(pa.string()), np.concatenate([c.indices.to_numpy() for c in chunks])


def _counted(words: pa.StringArray, ids: np.ndarray, starts: np.ndarray, known: np.ndarray, size: int, shards: int) -> tuple:
    """The phrases of ``size`` words that begin at ``starts``, as :func:`_phrase_counts` gives them."""
    code = ids[starts].astype(np.int64)
    for k in range(1, size):
        if len(code) and int(code.max()) >= (1 << 62) // len(words):
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(words) + ids[starts + k]
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    spelled = [words.take(pa.array(ids[starts[first] + k])) for k in range(size)]
    return pc.binary_join_element_wise(*spelled, " "), np.full(len(n), size), known[first].astype(np.int64) + shards, n


def _phrase_counts(words: pa.StringArray, ids: np.ndarray, lang: str, reached: np.ndarray, scan: int, shards: int) -> Iterator[tuple]:
    """``(phrases, size, until, counts)`` of all phrases of the numbered ``words`` that take part in ``scan``."""
    spelled = words.to_pylist()
    end = spelled.index(BREAK)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in spelled), np.uint64, len(words))
    if scan <= shards:
        n = np.bincount(ids, minlength=len(words))
        word = np.arange(len(words)) != end
        yield words.filter(pa.array(word)), np.ones(word.sum(), np.int32), np.full(word.sum(), shards), n[word]
        yield pa.array([""]), np.zeros(1, np.int32), np.full(1, shards), n[word].sum(keepdims=True)  # all words
    single = _extended(np.full(len(words), xxhash.xxh64_intdigest(lang.encode()), np.uint64), hashes)
    since = reached[_slots(single, len(reached))]
    since[end] = 0
    at = np.flatnonzero(since[ids]).astype(np.int32)  # where frequent phrases begin, since which scan they are known, and their hashes
    since, h = since[ids[at]], single[ids[at]]
    for size in range(2, LONGEST + 1):
        both = at[1:] == at[:-1] + 1
        at, since, h = at[:-1][both], np.maximum(since[:-1][both], since[1:][both]), h[:-1][both]
        h = _extended(h, hashes[ids[at + size - 1]])
        open_ = since >= scan - shards
        starts, known = at[open_], since[open_]
        dealt = ids[starts] % PARTS
        for part in range(PARTS):
            yield _counted(words, ids, starts[dealt == part], known[dealt == part], size, shards)
        since = reached[_slots(h, len(reached))]
        frequent = since > 0
        at, since, h = at[frequent], since[frequent], h[frequent]


def scan_shard(shard: DataFrame, reached: np.ndarray, scan: int, shards: int) -> DataFrame:
    """``(lang, phrase, size, until, n)``: partial counts of the phrases that take part in ``scan``."""
    table = shard.sparkSession.sparkContext.broadcast(reached)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.DictionaryArray]] = {}
        waiting: dict[str, list[str]] = {}
        n_held = n_waiting = 0

        def split() -> None:
            for lang, texts in waiting.items():
                held.setdefault(lang, []).append(split_words(texts).dictionary_encode())
            waiting.clear()

        def passed_on() -> Iterator[pa.RecordBatch]:
            split()
            while held:
                lang, parts = held.popitem()
                for phrases, size, until, n in _phrase_counts(*_numbered(parts), lang, table.value, scan, shards):
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), phrases, pa.array(size, pa.int32()),
                                                      pa.array(until, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "size", "until", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                waiting.setdefault(lang, []).append(text)
                n_waiting += len(text) + 1
                if n_waiting > SPLIT_BYTES:
                    split()
                    n_held, n_waiting = n_held + n_waiting, 0
                if n_held > HELD_BYTES:
                    yield from passed_on()
                    n_held = 0
        yield from passed_on()

    return shard.mapInArrow(count, SCHEMA)


def reached_table(frequent: DataFrame) -> np.ndarray:
    """The hash table of the frequent phrases: a slot holds the latest scan at which one of its phrases got there.

    The table is put together slice by slice on the cluster and fetched by a single job, however many partitions there are.
    """
    n_slots = min(max(SLICE, 1 << (16 * frequent.count()).bit_length()), MOST_SLOTS)

    @F.pandas_udf("long")
    def slot(langs, phrases):
        return langs.__class__([_hash_of(a, b) & (n_slots - 1) for a, b in zip(langs, phrases)], dtype="int64")

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, reach in zip(*[c.to_pylist() for c in batch.columns]):
                part = made.setdefault(s // SLICE, np.zeros(SLICE, np.uint8))
                part[s % SLICE] = max(part[s % SLICE], reach)
        yield pa.RecordBatch.from_arrays([pa.array(made.keys(), pa.int64()), pa.array([p.tobytes() for p in made.values()], pa.binary())], ["slice", "reached"])

    placed = frequent.select(slot("lang", "phrase").alias("slot"), "reach").repartition((F.col("slot") / SLICE).cast("long"))
    table = np.zeros(n_slots, np.uint8)
    for batch in placed.mapInArrow(slices, "slice long, reached binary").toArrow().to_batches():
        for number, part in zip(*batch.columns):
            table[number.as_py() * SLICE:(number.as_py() + 1) * SLICE] = np.frombuffer(part.as_buffer(), np.uint8)
    return table


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, phrase, size, n)``: phrases of up to ``LONGEST`` words with at least ``least`` occurrences.

    The empty phrase, of size 0, has the number of all words of its language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dealt = [stored(texts.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == s)) for s in range(shards)]
    # Per phrase: the shards counted so far, their total, the scan when it became frequent, the last scan it takes part in.
    state, reached, scan, latest = None, np.zeros(SLICE, np.uint8), 0, 0
    while scan < shards or latest > scan - shards:
        bit = 1 << scan % shards
        shard = dealt[scan % shards]
        scan += 1
        found = scan_shard(shard, reached, scan, shards).selectExpr("*", "0 AS seen", "0L AS total", "CAST(NULL AS INT) AS reach")
        if state is not None:
            found = found.unionByName(state.withColumn("n", F.lit(0).cast("long")))
        merged = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), *[F.max(c).alias(c) for c in ("size", "until", "seen", "total", "reach")])
        state = stored(merged.withColumn("total", F.col("total") + F.when(F.col("seen").bitwiseAND(bit) == 0, F.col("n")).otherwise(0))
                       .withColumn("seen", F.when(F.col("n") > 0, F.col("seen").bitwiseOR(bit)).otherwise(F.col("seen")))
                       .withColumn("reach", F.coalesce("reach", F.when(F.col("total") >= least, scan)))
                       .where((F.col("until") > scan) | (F.col("total") >= least) | (F.col("size") == 0)).drop("n"))
        frequent = state.where(F.col("reach").isNotNull() & F.col("size").between(1, LONGEST - 1)).select("lang", "phrase", "reach")
        latest = frequent.agg(F.max("reach")).first()[0] or 0
        reached = reached_table(frequent)
    return state.where((F.col("total") >= least) | (F.col("size") == 0)).select("lang", "phrase", "size", F.col("total").alias("n"))


def _words(first: str, n: str) -> str:
    return f"array_join(slice(words, {first}, {n}), ' ')"


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, **columns: str) -> DataFrame:
    """Each language's ``top`` phrases ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is the phrase's count and ``n`` that of all words. The phrase is cut in two where its parts, with
    counts ``l`` and ``r``, explain it best; it is ``score / 1000`` times as frequent as they would have it.
    Phrases that occur inside one longer phrase only are left out.
    """
    counts = stored(frequent_phrases(docs, least, **columns))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")
    inner = (phrases.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        f"flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> {_words('i', 'k')})))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {ABSORBED} * a")
    cuts = kept.select("lang", "phrase", "a", "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", f"{_words('1', 'k')} AS left", f"{_words('k + 1', 'size - k')} AS right")
    part = counts.where("size > 0")
    totals = counts.where("size = 0").select("lang", "n")
    whole = "CAST({} AS DECIMAL(18, 0))".format
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr(f"({whole('1000 * a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")))
    best = (scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all stored documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
