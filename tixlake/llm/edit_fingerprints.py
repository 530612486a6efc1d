"""Fingerprints whose likeness follows the edit distance of the texts.

A random walk reads each text: at every step it writes down the present character and, by a rule that all
texts share, stays on it or goes to the next. Two walks that an insertion has put out of step soon fall into
step again, since both stay and go at random, so a few edits change a few places of what is written
(Chakraborty, Goldenberg and Koucky, 2016). Edit distance has become Hamming distance.

A fingerprint keeps the number of steps and sampled bits of the walk: the first 128 steps, then 128 places of
every later range ``[2^k, 2^(k+1))``. It thus covers the whole text, and grows with the logarithm of its length.

``similar_texts`` finds texts that few edits tell apart by bands: texts that agree in all bits of one of
several samples are candidates, and these are verified by their real edit distance. Now and then two walks
take long to fall into step again, so each text is walked over by several rules.

Rules for odd rows: a NULL text counts as empty, and empty texts are like each other only. Documents follow
each other by id, those without an id last, equal ids by text. The only document follows itself.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.llm.shared import read_table, stored

#: The walk's rule repeats after this many steps; characters fall into as many classes.
PERIOD = 256
#: Sampled places of each range of steps.
PLACES = 128
RANGES = 40
#: Edits that similar texts are apart at most, walks that look for them, and bands of each range of a walk.
MAX_EDITS = 5
WALKS = 4
BANDS = 4
#: Characters that are walked at once.
STRETCH = 1 << 16


def _random_bytes(name: str, n: int) -> np.ndarray:
    return np.frombuffer(hashlib.shake_128(name.encode()).digest(n), np.uint8)


@cache
def _rule(number: int) -> tuple[np.ndarray, list[bytes]]:
    """Steps that a character of each class keeps the walk, by phase, and the phase that follows."""
    go = np.unpackbits(_random_bytes(f"go {number}", PERIOD * PERIOD // 8)).reshape(PERIOD, PERIOD).astype(bool)
    stay = np.zeros((PERIOD, PERIOD), np.int64)
    waiting = np.ones((PERIOD, PERIOD), bool)
    for t in range(PERIOD):
        stay += waiting
        waiting &= ~np.roll(go, -t, axis=0)
    following = (np.arange(PERIOD)[:, None] + stay) % PERIOD
    return stay, [bytes(row) for row in following.astype(np.uint8)]


def _places() -> np.ndarray:
    """Sampled steps in ascending order, ``PLACES`` of each range."""
    draws = _random_bytes("places", RANGES * PLACES * 8).view("<u8").reshape(RANGES, PLACES)
    ranges = [np.arange(PLACES, dtype=np.int64)]
    for k in range(1, RANGES):
        width = PLACES << (k - 1)
        ranges.append(np.sort(width + (draws[k] % np.uint64(width)).astype(np.int64)))
    return np.concatenate(ranges)


PLACE = _places()
SALT = _random_bytes("salt", 8 * len(PLACE)).view("<u8")
END = 0x110000  # stands for what follows the text


def _bits(characters: np.ndarray, places: slice) -> np.ndarray:
    mixed = (characters.astype(np.uint64) + SALT[places]) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(np.uint8)


def _words(bits: np.ndarray) -> list[int]:
    packed = np.packbits(bits).tobytes()
    return [int.from_bytes(packed[i:i + PLACES // 8]) for i in range(0, len(packed), PLACES // 8)]


AFTER_END = _words(_bits(np.full(len(PLACE), END), slice(None)))


class Walk:
    """The walk over a text: its characters, and the phase and the step at which each one is left."""

    def __init__(self, text: str, start: Walk | None = None, kept: int = 0, rule: int = 0):
        """Walks over ``text``; with ``start``, over its first ``kept`` characters and then ``text``."""
        stay, following = _rule(rule)
        new = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        phase = start.phases[kept - 1] if kept else 0
        classes = (new * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8).tobytes()
        left = bytearray()
        for i in range(0, len(classes), STRETCH):
            left += bytes([phase := following[phase][c] for c in classes[i:i + STRETCH]])
        entered = bytes([start.phases[kept - 1] if kept else 0]) + bytes(left[:-1]) if left else b""
        steps = np.cumsum(stay[np.frombuffer(entered, np.uint8), np.frombuffer(classes, np.uint8)])
        self.characters, self.phases, self.steps = new, bytes(left), steps
        if kept:
            self.characters = np.concatenate([start.characters[:kept], new])
            self.phases = start.phases[:kept] + self.phases
            self.steps = np.concatenate([start.steps[:kept], start.steps[kept - 1] + steps])

    def fingerprint(self) -> tuple[int, list[int]]:
        """The number of steps, and the sampled bits of each range that the walk enters."""
        length = int(self.steps[-1]) if len(self.steps) else 0
        seen = int(np.searchsorted(PLACE, length))
        ranges = 0 if not length else max((length - 1) // PLACES, 0).bit_length() + 1
        read = np.full(ranges * PLACES, END, np.uint32)
        read[:seen] = self.characters[np.searchsorted(self.steps, PLACE[:seen], "right")]
        return length, _words(_bits(read, slice(len(read))))


def to_text(fingerprint: tuple[int, list[int]]) -> str:
    length, words = fingerprint
    return f"{length:x}-" + "".join(f"{w:0{PLACES // 4}x}" for w in words)


def from_text(text: str) -> tuple[int, list[int]]:
    length, _, digits = text.partition("-")
    return int(length, 16), [int(digits[i:i + PLACES // 4], 16) for i in range(0, len(digits), PLACES // 4)]


def fingerprint(text: str | None) -> str:
    return to_text(Walk(text or "").fingerprint())


def likeness(a: tuple[int, list[int]], b: tuple[int, list[int]]) -> float:
    """Estimated share of steps at which both walks read the same: 1 for equal texts, about 0 for unrelated ones."""
    if a == b:
        return 1.0
    length = max(a[0], b[0])
    same = total = 0
    for k in range(max(len(a[1]), len(b[1]))):
        x = a[1][k] if k < len(a[1]) else AFTER_END[k]
        y = b[1][k] if k < len(b[1]) else AFTER_END[k]
        counted = PLACES
        if length <= PLACES << k:  # the last range: places after both texts say nothing
            counted = int(np.searchsorted(PLACE[k * PLACES:(k + 1) * PLACES], length))
        weight = 1 << max(k - 1, 0)
        total += weight * counted
        same += weight * (counted - ((x ^ y) >> (PLACES - counted)).bit_count())
    return max(2 * same / total - 1, 0.0) if total else 0.0


def add_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text."""
    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None)

    return docs.withColumn(name, prints(text_col))


def band_keys(text: str, n_bits: int) -> list[str]:
    """Sampled bits of the last three ranges of every walk; texts of nearly the same length share two of them."""
    keys = []
    for rule in range(WALKS):
        words = Walk(text, rule=rule).fingerprint()[1]
        for k in range(max(len(words) - 3, 0), len(words)):
            bits = np.unpackbits(np.frombuffer(words[k].to_bytes(PLACES // 8), np.uint8))
            keys += [f"{rule}.{k}.{band}." + np.packbits(bits[_sample(band)[:n_bits]]).tobytes().hex() for band in range(BANDS)]
    return keys or ["empty"]


@cache
def _sample(band: int) -> np.ndarray:
    return np.argsort(_random_bytes(f"band {band}", PLACES * 4).view("<u4"), kind="stable")


def similar_texts(queries: DataFrame, docs: DataFrame, max_edits: int = MAX_EDITS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(query_id, id, edits)``: for each query, the rows of ``docs`` whose texts are at most ``max_edits`` apart.

    A band has a bit more for each doubling of ``docs``, so that unrelated texts seldom meet. A text is searched
    for once, however many rows have it. The row of a query itself isn't returned.
    """
    def distinct(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = stored(df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                      .withColumn("digest", F.sha2(F.col("text").cast("binary"), 256)))
        return rows.select("id", "digest"), rows.groupBy("digest").agg(F.any_value("text").alias("text"))

    members, texts = distinct(docs)
    asking, asked = distinct(queries)
    n_bits = min(8 + math.ceil(math.log2(members.count() + 1)), PLACES)

    @F.pandas_udf("array<string>")
    def keys(column: pd.Series) -> pd.Series:
        return column.map(lambda text: band_keys(text, n_bits))

    left = asked.select(F.col("digest").alias("q"), F.explode(keys("text")).alias("band"))
    right = texts.select("digest", F.explode(keys("text")).alias("band"))
    candidates = stored(left.join(right, "band").select("q", "digest").distinct())
    near = (candidates.join(asked.select(F.col("digest").alias("q"), F.col("text").alias("q_text")), "q").join(texts, "digest")
            .select("q", "digest", F.levenshtein("q_text", "text", max_edits).alias("edits")).where("edits >= 0"))
    return (stored(near).join(asking.select(F.col("id").alias("query_id"), F.col("digest").alias("q")), "q")
            .join(members, "digest").where("NOT query_id <=> id").select("query_id", "id", "edits"))


def spliced_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's likeness to the next one by id, and to itself with its last half taken from there.

    Returns ``(id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``. Documents
    are sorted over the cluster; the first one of every part is also sent to the part before it.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), place.alias("place"), F.coalesce(text_col, F.lit("")).alias("text"))
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = np.array(sorted(r[1] for r in rows.select("place").repartitionByRange(n_parts, "place").groupBy(F.spark_partition_id())
                            .agg(F.min("place")).collect()), np.int64)

    @F.pandas_udf("array<int>")
    def parts(places: pd.Series) -> pd.Series:
        part = np.searchsorted(first, places, "right") - 1
        return pd.Series([[p, (p - 1) % len(first)] if first[p] == x else [p] for p, x in zip(part.tolist(), places)])

    schema = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                part, follows, id_, text = (column[i].as_py() for column in batch.columns)
                if before and before[0] == part and before[1]:
                    continue  # one following document is enough
                walk = Walk(text)
                own = walk.fingerprint()
                if before and before[0] == part:
                    _, _, last_id, last_text, last_walk, last = before
                    kept = len(last_text) - len(last_text) // 2
                    put = text[:len(last_text) // 2]
                    edited = Walk(put, last_walk, kept).fingerprint()
                    digest = hashlib.sha256((last_text[:kept] + put).encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((last_id, len(last_text), digest, to_text(last), to_text(edited), likeness(last, edited), likeness(last, own)))
                before = part, follows, id_, text, walk, own
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * len(schema), schema)], schema=schema)

    order = ["part", "follows", "place", "text"]
    sent = (rows.withColumn("to", parts("place")).select("*", F.posexplode("to").alias("copy", "part"))
            .withColumn("follows", F.col("copy") > 0))
    pairs = (sent.repartitionById(max(len(first), 1), "part").sortWithinPartitions(*order).select("part", "follows", "id", "text")
             .mapInArrow(compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                  "near_edited double, near_next double"))
    return pairs.withColumnRenamed("id", id_col)


def compare_documents_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every stored document, and how it tells an edited text from another one."""
    return spliced_neighbours(read_table(spark, tables_dir, "documents"))
