"""Log-probabilities of whole texts under a model that mixes bit predictions.

A text is a row of tokens: its words, with A-Z lower-cased, and one end. Each token has a binary code, whose
bits are predicted from the running text by several hashed contexts and mixed, as ``context_mixing`` describes.
A training text's own token isn't among the counts that predict it, so texts that occur twice score higher.

Frequent words have codes of their own. Words that share a code are told apart by their overall probability:
their share of all training tokens, and that of their spelling. The spelling is predicted letter by letter in the
same manner, from tables that learn from every distinct word, so words never seen have a probability too.

All counts cover the whole training corpus. Those of contexts stay spread over the tasks and grow with it.
Words with at least one in ``frequent`` of all tokens, which can't be more than ``frequent``, go to all tasks, so
most tokens are looked up where the text is read; the others are joined to the vocabulary.

Rules for odd rows: a NULL or empty text is an end alone. A text without an id is used for training.
Repeated rows count as often as they occur, and
score about alike, as the mixer learns between them. With no training text every token is new.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.llm import context_mixing
from tixlake.llm.context_mixing import OWN
from tixlake.llm.shared import in_fold, read_table, stored, worker_model

ORDERS = 4
SLOTS = 1 << 18
PARTS = 32
FREQUENT = 2_000_000
SPACE = 32


def tokens(text: str | None) -> list[bytes]:
    """The lower-cased words and, as an empty word, the end."""
    return (text or "").encode().lower().split() + [b""]


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Rows of some columns, with few texts at a time as Python strings."""
    for at in range(0, batch.num_rows, 200):
        yield from zip(*[batch.column(c).slice(at, 200).to_pylist() for c in columns])


def count_words(texts: DataFrame, most_held: int = 300_000) -> DataFrame:
    """``(word, c)`` of all tokens of ``(text, train)``; ``c`` counts those in training texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "c"])

        for batch in batches:
            for text, train in _rows(batch, "text", "train"):
                if train:
                    found.update(tokens(text))
                else:
                    found.update(dict.fromkeys(tokens(text), 0))
                if len(found) > most_held:
                    yield rows()
                    found.clear()
        yield rows()

    return texts.select("text", "train").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Spelling:
    """Letters of many words in a row, each word ended by a space, and the slots of their contexts."""

    def __init__(self, words: list[bytes]):
        self.letters = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        before, context, self.contexts = np.full(len(self.letters), SPACE, np.uint64), np.zeros(len(self.letters), np.uint64), []
        inside = np.ones(len(self.letters), bool)
        for k in range(1, ORDERS + 1):
            before = np.r_[np.full(min(k, len(self.letters)), SPACE), self.letters[:-k]].astype(np.uint64)
            context = context * np.uint64(257) + np.where(inside, before, 0) + np.uint64(1)
            inside = inside & (before != SPACE)
            self.contexts.append(context)

    def bits(self) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For each place of a bit, from the highest: the place, the bits, and the slots per order."""
        letters = self.letters.astype(np.uint64)
        for place in range(8):
            node = (letters | np.uint64(256)) >> np.uint64(8 - place)
            slots = [((c * np.uint64(256) + node) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64) for c in self.contexts]
            yield place, (self.letters >> (7 - place)) & 1, slots


def _chunks(column: pa.Array, size: int) -> Iterator[list[bytes]]:
    for at in range(0, len(column), size):
        yield column.slice(at, size).to_pylist()


def context_counts(words: DataFrame) -> np.ndarray:
    """How often each slot saw a 0 and a 1, as ``(order, slot, bit)``, over all ``words``.

    The table has a fixed size. Tasks add up their own, and parts of it are summed in parallel.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ORDERS, SLOTS * 2), np.float32)
        for batch in batches:
            for some in _chunks(batch.column("word"), 20_000):
                for _, bits, slots in Spelling(some).bits():
                    for order, slot in enumerate(slots):
                        table[order] += np.bincount(slot * 2 + bits, minlength=SLOTS * 2)
        if table.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([p.tobytes() for p in np.split(table.ravel(), PARTS)], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32) for x in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    parts = words.select("word").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    table = np.zeros((PARTS, ORDERS * SLOTS * 2 // PARTS), np.float32)
    for row in parts:
        table[row["part"]] = np.frombuffer(row["counts"], np.float32)
    return table.reshape(ORDERS, SLOTS, 2)


class Mixer:
    """Mixes what the predictors say, on the logistic scale, by gated weights."""

    GATES = np.arange(ORDERS + 1, dtype=np.int8)[:, None]

    def __init__(self, counts: np.ndarray):
        self.says = np.log((counts[..., 1] + 0.4) / (counts[..., 0] + 0.4)).astype(np.float32)
        self.seen = counts.sum(axis=2) > 0
        self.weights = np.full((8, ORDERS, ORDERS + 1), 0.3, np.float32)

    def predict(self, words: list[bytes], rate: float = 0.0) -> np.ndarray:
        """Log10 probability of each word's spelling; with a ``rate``, the weights learn from it."""
        spelling = Spelling(words)
        total = np.zeros(len(spelling.letters))
        says = np.empty((ORDERS, len(total)), np.float32)
        for weights, (_, bits, slots) in zip(self.weights, spelling.bits()):
            gate = np.zeros(len(total), np.int8)
            for order, slot in enumerate(slots):
                says[order] = self.says[order][slot]
                gate += self.seen[order][slot]
            np.negative(says, out=says, where=bits == 0)
            chosen = (gate == self.GATES).astype(np.float32)
            p = 1 / (1 + np.exp(-np.clip((weights @ chosen * says).sum(axis=0), -15, 15)))
            total += np.log10(p)
            if rate:
                weights += rate * (says * (1 - p)) @ chosen.T / np.maximum(chosen.sum(axis=1), 100)
        ends = np.flatnonzero(spelling.letters == SPACE)
        return np.diff(np.r_[0, np.cumsum(total)[ends]])


def score_words(vocabulary: DataFrame) -> tuple[DataFrame, int, float]:
    """``(word, c, base, score)`` for a vocabulary ``(word, c)``, the number of training tokens, and the
    probability that a token is a known word: tokens seen once tell how often new ones come."""
    trained = vocabulary.where("c > 0")
    n, distinct, once = trained.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("c") == 1)).first()
    known = 1 - max(once, 1) / (n + 1) if n else 0.0
    counts = np.maximum(context_counts(trained) - 1, 0)  # new words have no part in the counts

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(counts)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                c = some.column("c").to_numpy()
                spelled = mixer.predict(some.column("word").to_pylist(), rate=0.05) + np.log10(1 - known)
                with np.errstate(divide="ignore"):
                    counted = np.log10(known * c / max(n, 1))
                high, low = np.maximum(counted, spelled), np.minimum(counted, spelled)
                yield pa.RecordBatch.from_arrays(
                    [some.column("word"), some.column("c"), pa.array(np.log10((c + 0.1) / (n + 0.1 * (distinct + 1)))),
                     pa.array(high + np.log10(1 + 10 ** (low - high)))], ["word", "c", "base", "score"])

    mixed = vocabulary.select("word", "c").sortWithinPartitions(F.xxhash64("word"))  # the same order each time
    return mixed.mapInArrow(score, "word binary, c long, base double, score double"), n, known


class FrequentWords:
    """Values of the most frequent words, found by their rank."""

    def __init__(self, table: pa.Table):
        words = table["word"].to_pylist()
        self.rank = {w: i for i, w in enumerate(words)}
        self.rest = len(words)
        self.end = self.rank.get(b"", self.rest)
        self.known, self.base, self.score = (np.r_[x, 0] for x in (table["c"].to_numpy() > 0, table["base"].to_numpy(), table["score"].to_numpy()))
        self.short = np.array([len(w) <= 3 for w in words] + [False])
        self.code = np.array([i if i < OWN else shared_code(w) for i, w in enumerate(words)] + [0], np.uint16)
        after_short = np.r_[table["c"].to_numpy(), 0] * self.short
        self.share = after_short / max(after_short.sum(), 1)

    def ids(self, ranks: np.ndarray, rare: list[bytes]) -> np.ndarray:
        """The ranks of a text's words, with a hash above all ranks for each of the ``rare`` ones."""
        ids = ranks.astype(np.uint32)
        ids[ranks == self.rest] = [self.rest + zlib.crc32(w) % (1 << 31) for w in rare]
        return ids

    def ranks(self, own: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.rank.get, own, repeat(self.rest)), np.int64, len(own))


def _unpack(broadcast) -> FrequentWords:
    return FrequentWords(pa.ipc.open_stream(broadcast.value).read_all())


def shared_code(word: bytes) -> int:
    """The code of a word that isn't among the :data:`OWN` most frequent ones."""
    return OWN + zlib.crc32(word) % OWN


def code_shares(words: DataFrame, own: np.ndarray, n: int, known: float) -> np.ndarray:
    """The share of all tokens that each code has. ``own`` holds the words with codes of their own, and their
    counts; new words fall on the other codes alike."""
    shares = np.zeros(2 * OWN)
    code = (F.crc32("word") % OWN).cast("int")
    for row in words.where("c > 0").groupBy(code.alias("code")).agg(F.sum("c").alias("c")).collect():
        shares[OWN + row["code"]] = row["c"]
    for at, (word, c) in enumerate(own):
        shares[at] = c
        shares[shared_code(word)] -= c
    shares *= known / max(n, 1)
    shares[OWN:] += (1 - known) / OWN
    return shares


#: What is sent of each word: its code and whether to learn from it, its text's place in the block, the last
#: short word, the word before the previous one, and the previous one.
SENT = (np.uint16, np.uint16, np.uint16, np.uint16, np.uint32)
PART_SCHEMA = "bucket int, block long, is_home boolean, data binary"


def _pack(*columns: np.ndarray) -> bytes:
    """Compressed columns. Bytes of the same weight lie together, as high ones are mostly zero."""
    return pa.compress(b"".join(c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns), "zstd", asbytes=True)


def _part(bucket: int, block: int, is_home: bool, *columns: np.ndarray) -> tuple:
    return bucket, block, is_home, _pack(*columns), sum(c.nbytes for c in columns)


def _columns(data: bytes, size: int, types: tuple) -> list[np.ndarray]:
    """The columns, of these types, that were packed into ``data``."""
    raw = np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8)
    widths = [np.dtype(t).itemsize for t in types]
    n, starts = size // sum(widths), np.r_[0, np.cumsum(widths)]
    return [np.ascontiguousarray(raw[start * n:(start + width) * n].reshape(width, n).T).view(t).ravel()
            for t, start, width in zip(types, starts, widths)]


def _batch(parts: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), types)], ["bucket", "block", "is_home", "data", "size"])


def context_scores(texts: DataFrame, shared, shares: np.ndarray, n: int, bucket_words: int = 750_000) -> DataFrame:
    """``(row, context)``: the log10 probability of the codes of each text, by the mixed predictions, for texts
    ``(row, train, n_tokens, ids)`` with the ids that :class:`FrequentWords` gives their words.

    Words that follow the same short word meet in a bucket, or in several if there are many; then those with
    the same two words before them stay together. There, all their contexts are counted. Contexts that would
    crowd a bucket are spread over all. The number of buckets grows with the text, so none outgrows a task.
    Blocks of texts get the sums of their words back.
    """
    buckets = 1 + n // bucket_words
    nodes = context_mixing.overall(shares)
    schema = PART_SCHEMA + ", size long"

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = worker_model(_unpack, shared)
        spread = np.maximum(np.ceil(frequent.share * buckets), 1).astype(np.uint64)
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            rows, train, ids = zip(*held)
            held.clear()
            text = np.repeat(np.arange(len(rows), dtype=np.uint16), [len(i) for i in ids])
            ids = np.concatenate(ids)
            ranks = np.minimum(ids, frequent.rest)
            codes = np.where(ranks < frequent.rest, frequent.code[ranks], OWN + (ids - np.uint32(frequent.rest)) % OWN).astype(np.uint16)
            codes |= np.array(train, np.uint16)[text] << np.uint16(15)
            padded = np.r_[frequent.end, frequent.end, ids].astype(np.uint32)
            last, earlier = padded[1:-1], np.where(padded[1:-1] == frequent.end, frequent.end, padded[:-2])
            at = np.maximum.accumulate(np.where(frequent.short[ranks], np.arange(1, len(ranks) + 1), 0))
            short = np.r_[frequent.end, ranks][np.r_[0, at[:-1]]]
            group = context_mixing.joined(last, earlier) % spread[short]
            bucket = ((context_mixing.joined(short) + group) % np.uint64(buckets)).astype(np.int64)
            crowded = np.bincount(bucket, minlength=1)[bucket] > max(50, 8 * len(bucket) / buckets)
            bucket[crowded] = (bucket[crowded] + text[crowded]) % buckets
            order = np.argsort(bucket, kind="stable")
            columns = [c[order].astype(t) for c, t in zip((codes, text, short, earlier, last), SENT)]
            edges = np.r_[0, np.flatnonzero(np.diff(bucket[order])) + 1, len(order)]
            parts = [_part(int(bucket[order[a]]), rows[0], False, *[c[a:b] for c in columns]) for a, b in zip(edges, edges[1:])]
            return _batch(parts + [_part(rows[0] % buckets, rows[0], True, np.array(rows, np.int64))])

        words = 0
        for batch in batches:
            for row, train, n_tokens, ids in _rows(batch, "row", "train", "n_tokens", "ids"):
                held.append((row, train, _columns(ids, 4 * n_tokens, (np.uint32,))[0]))
                words += n_tokens
                if words > 500_000 or len(held) == 1 << 16:
                    yield block()
                    words = 0
        if held:
            yield block()

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def sums() -> pa.RecordBatch:
            code, _, short, earlier, last = (np.concatenate(c) for c in zip(*[columns for _, columns in held]))
            contexts = [context_mixing.joined(short), context_mixing.joined(short, last), context_mixing.joined(short, last, earlier)]
            found = context_mixing.log_probabilities(code & np.uint16(2 * OWN - 1), contexts, code >> 15 == 1, nodes) / np.log(10)
            at, parts = 0, []
            for name, (_, text, *_) in held:
                starts = np.r_[0, np.flatnonzero(np.diff(text)) + 1]
                parts.append(_part(0, name, False, text[starts], np.add.reduceat(found[at:at + len(text)], starts).astype(np.float32)))
                at += len(text)
            held.clear()
            return _batch(parts)

        words = 0
        for batch in batches:
            for name, is_home, data, size in _rows(batch, "block", "is_home", "data", "size"):
                if is_home:
                    yield _batch([(0, name, True, data, size)])
                else:
                    held.append((name, _columns(data, size, SENT)))
                    words += len(held[-1][1][0])
                if words > 2 * bucket_words:
                    yield sums()
                    words = 0
        if held:
            yield sums()

    def gather(table: pa.Table) -> pa.Table:
        parts = table.select(["is_home", "data", "size"]).to_pylist()
        rows = next(_columns(p["data"], p["size"], (np.int64,))[0] for p in parts if p["is_home"])
        total = np.zeros(len(rows))
        for part in parts:
            if not part["is_home"]:
                text, found = _columns(part["data"], part["size"], (np.uint16, np.float32))
                total[text] += found
        return pa.table({"row": rows, "context": total})

    return (texts.select("row", "train", "n_tokens", "ids").mapInArrow(send, schema)
            .repartitionById(buckets, "bucket").mapInArrow(predict, schema)
            .groupBy("block").applyInArrow(gather, "row long, context double"))


def score_texts(docs: DataFrame, held_out, frequent: int = FREQUENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)`` per row; the
    column ``held_out`` says which texts are kept from training."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), (~held_out).alias("train"))
    scored, n, known = score_words(stored(count_words(texts)))
    words = stored(scored)
    own = [tuple(r) for r in words.where("c > 0").select("word", "c").orderBy(F.desc("c"), "word").limit(OWN).collect()]
    shares = code_shares(words, own, n, known)
    of_code = docs.sparkSession.createDataFrame(enumerate(np.log10(shares[OWN:]).tolist()), "code int, share double")
    words = (words.withColumn("code", (F.crc32("word") % OWN).cast("int")).join(F.broadcast(of_code), "code")
             .select("word", "c", "base", F.least(F.col("score") - F.col("share"), F.lit(0.0)).alias("score")))
    top = words.where((F.col("c") > 0) & (F.col("c") * frequent >= n)).toPandas().sort_values(["c", "word"], ascending=[False, True], ignore_index=True)
    top.loc[top.index[:OWN], "score"] = 0.0
    table = pa.Table.from_pandas(top, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    shared = docs.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = worker_model(_unpack, shared)
        for batch in batches:
            sums, rare, ids = [], [], []
            for text, in _rows(batch, "text"):
                own = tokens(text)
                ranks = frequent.ranks(own)
                rare.append([own[i] for i in np.flatnonzero(ranks == frequent.rest)])
                ids.append(_pack(frequent.ids(ranks, rare[-1])))
                sums.append((len(own), int(frequent.known[ranks].sum()), frequent.base[ranks].sum(), frequent.score[ranks].sum(), len((text or "").encode())))
            columns = [pa.array(c, t) for c, t in zip(zip(*sums), [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()])]
            if sums:
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("train"), *columns, pa.array(ids, pa.binary()), pa.array(rare, pa.list_(pa.binary()))],
                                                 ["id", "train", "n_tokens", "n_known", "base", "score", "n_bytes", "ids", "rare"])

    id_type = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(look_up, f"id {id_type}, train boolean, n_tokens long, n_known long, base double, score double, "
                                            "n_bytes long, ids binary, rare array<binary>")
                  .withColumn("row", F.monotonically_increasing_id()))
    more = (rows.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row")
            .agg(F.count_if(F.col("c") > 0).alias("more_known"), F.sum("base").alias("more_base"), F.sum(words["score"]).alias("more_score")))
    total = F.col("score") + F.coalesce("more_score", F.lit(0.0)) + F.col("context")
    return (rows.drop("ids", "rare").join(more, "row", "left").join(context_scores(rows, shared, shares, n), "row")
            .select(F.col("id").alias(id_col), (~F.col("train")).alias("held_out"), "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), total.alias("score"),
                    F.try_divide(-total / np.log10(2).item(), F.col("n_bytes")).alias("bits_per_byte")))


def score_documents_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every stored document; a tenth of them, by id, is held out from training."""
    return score_texts(read_table(spark, tables_dir, "documents"), in_fold(F.col("doc_id"), 10))
