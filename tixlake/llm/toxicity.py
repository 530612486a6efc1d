"""Toxic texts found by how well two zstandard dictionaries compress them.

Both dictionaries hold windows of five characters, taken within words: one the most frequent windows
of toxic texts, the other, much larger, those of all texts, without the ones that are several times as
frequent in toxic texts. What is common in any text is thus in both, and a window that only the toxic
dictionary compresses is typical of toxic texts, even if ordinary ones have it at times. Each
window is written as 16 pseudo-random bytes, so that a known one saves the same whatever its letters.

A word counts if the toxic dictionary saves enough bytes more on one of its windows. The
score of a text is the share of toxic ones among labelled texts in which such words are about as dense,
measured on texts that the dictionaries were not built from. Texts of one level are ordered by their density.

The model is fitted on at most ``per_class`` labelled texts of each class; every text is scored whole.

Rules for odd rows: NULL and empty texts have no words and are scored as such. Labels that are NULL or
have no text are not used. Without any toxic example every score is 0. Repeated rows are scored each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.llm.shared import BoundedCache, in_fold, read_table, stored, worker_model

WORDS = re.compile(r"\w+")
WINDOW = 5
CODE = 16
#: Steps of half a percent in the density of toxic words; the last has all higher ones.
LEVELS = 10
STEP = 0.005
#: Within its level, a score rises by this part of the way to the next level's.
WITHIN = 0.1
#: So many words are added to the length of each text, so that one chance find in a short text weighs little.
DOUBT = 50


def windows(word: str) -> list[str]:
    """The windows of a word with its start and end marked."""
    marked = f"^{word}$"
    return [marked[i:i + WINDOW] for i in range(max(1, len(marked) - WINDOW + 1))]


def _code(window: str) -> bytes:
    return blake2b(window.encode(), digest_size=CODE).digest()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Tables large enough to hold every place of the dictionary.
    params = zstandard.ZstdCompressionParameters(window_log=22, hash_log=20, chain_log=20, search_log=1, min_match=5,
                                                 strategy=zstandard.STRATEGY_DFAST, write_content_size=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)


@dataclass(frozen=True)
class Model:
    """``toxic`` and ``ordinary`` windows, the most frequent first; ``scores[k]`` for level ``k``."""

    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    scores: tuple[float, ...] = field(default=())
    least_gain: int = 3


class DensityMeter:
    """Finds how dense the toxic words of a text are, as a level from 0 to :data:`LEVELS`."""

    def __init__(self, model: Model):
        toxic, ordinary = (_compressor(b"".join(map(_code, reversed(w)))) for w in (model.toxic, model.ordinary))

        def gain(window: str) -> int:
            code = _code(window)
            return len(ordinary.compress(code)) - len(toxic.compress(code))

        self.gains = BoundedCache(gain, 18_000_000)
        self.words = BoundedCache(lambda word: max(map(self.gains.__getitem__, windows(word))) >= model.least_gain, 18_000_000)

    def density(self, text: str | None) -> float:
        words = WORDS.findall((text or "").lower())
        return sum(map(self.words.__getitem__, words)) / (len(words) + DOUBT)


def _density(text_col: str, model: Model) -> Column:
    if not model.toxic or not model.ordinary:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return texts.map(worker_model(DensityMeter, model).density).astype("float64")

    return density(text_col)


def _level(density: Column) -> Column:
    return F.least(F.floor(density / STEP), F.lit(LEVELS)).cast("int")


def _window_counts(texts: DataFrame) -> DataFrame:
    """``(window, toxic, ordinary)``: in how many texts of each class a window is found."""
    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, own in frame.groupby("label")["text"]:
                found: Counter[str] = Counter()
                for text in own:
                    found.update({w for word in set(WORDS.findall(text.lower())) for w in windows(word)})
                yield pd.DataFrame({"window": list(found), "label": label, "n": list(found.values())})

    return (texts.select("label", "text").mapInPandas(count, "window string, label int, n long").groupBy("window")
            .agg(*(F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name)
                   for label, name in ((1, "toxic"), (0, "ordinary")))))


def _first(counts: DataFrame, n: int, *order) -> tuple[str, ...]:
    return tuple(row["window"] for row in counts.orderBy(*order, "window").limit(n).select("window").collect())


def _rising(values: list[float], weights: list[float]) -> tuple[float, ...]:
    """``values`` with neighbours that fall averaged by weight until none does."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        pools.append((value, weight, 1))
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            (v, w, n), (v2, w2, n2) = pools[-2:]
            pools[-2:] = [((v * w + v2 * w2) / (w + w2), w + w2, n + n2)]
    return tuple(value for value, _, n in pools for _ in range(n))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 8000, toxic_windows: int = 4096,
        ordinary_windows: int = 65536, times: float = 4.0, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model from at most ``per_class`` labelled texts with label 1 and as many with label 0.

    Windows found in ``times`` as large a share of the toxic texts as of the ordinary ones are typical of them.
    Every fourth text is kept for the scores. The sample follows a hash of the id, so reruns agree.
    """
    by_hash = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    order = [F.xxhash64("id"), "id"]
    chosen = by_hash.where("label = 1").orderBy(*order).limit(per_class).unionByName(
        by_hash.where("label = 0").orderBy(*order).limit(per_class))
    # At most 2 * per_class ids: small enough to broadcast.
    sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
                    .join(F.broadcast(chosen), "id")
                    .withColumn("held", F.pmod(F.xxhash64("id", F.lit("scores")), F.lit(4)) == 0))
    built = {r["label"]: r["n"] for r in sample.where("NOT held").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = stored(_window_counts(sample.where("NOT held")))
    typical = F.col("toxic") * built.get(0, 0) >= times * (F.col("ordinary") + 1) * built.get(1, 0)
    model = Model(_first(counts.where("toxic >= 3"), toxic_windows, F.desc("toxic")),
                  _first(counts.where(~typical | (F.col("toxic") < 3)), ordinary_windows, F.desc(F.col("toxic") + F.col("ordinary"))))
    if not model.toxic or not built.get(0):
        return Model((), (), (0.0,) * (LEVELS + 1))
    # Each sampled text stands for as many labelled ones, so that scores follow the share of toxic texts among all.
    stands_for = {r["label"]: max(1.0, r["n"] / per_class) for r in by_hash.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    found = {(r["label"], r["level"]): r["n"] * stands_for[r["label"]] for r in
             sample.where("held").groupBy("label", _level(_density("text", model)).alias("level"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    # One text more at each level, toxic to a growing part, keeps ranks apart where the sample shows no difference.
    toxic = [found.get((1, k), 0) + k / LEVELS for k in range(LEVELS + 1)]
    both = [found.get((1, k), 0) + found.get((0, k), 0) + 1 for k in range(LEVELS + 1)]
    return Model(model.toxic, model.ordinary, _rising([t / n for t, n in zip(toxic, both)], both))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5."""
    by_level = F.array(*map(F.lit, [*model.scores, 1.0 if any(model.scores) else 0.0]))
    level, density = F.col("_level"), F.col("_density")
    base = F.get(by_level, level)
    # The last level reaches up to a density of 1.
    width = F.when(level == LEVELS, 1 - LEVELS * STEP).otherwise(STEP)
    inside = WITHIN * (F.get(by_level, level + 1) - base) * (density - level * STEP) / width
    return (docs.withColumn("_density", _density(text_col, model)).withColumn("_level", _level(density))
            .withColumn("score", F.greatest(base, F.least(base + inside, F.lit(1.0)))).drop("_density", "_level")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that a model fitted on their labels does not find toxic."""
    kept = score(docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text")), fit(docs, labels, **options))
    return kept.where("predicted = 0").select("row.*")


def score_documents_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every stored document; a fifth of them, by id, is held out from the fit."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 5)
    return (score(docs.select("doc_id", "text"), fit(docs, labels.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
