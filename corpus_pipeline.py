"""From stored documents to training sequences, one written stage after the other.

Every stage but the last keeps all columns of its input. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tixlake.llm import exact_copies, mixing, packing, simhash, toxicity
from tixlake.llm.shared import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted on the stored labels does not find toxic.

    NULL and empty texts are scored as texts without words. Repeated rows share their text's verdict.
    Without any toxic label nothing is dropped.
    """
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id.

    A NULL text equals an empty one, and runs of white space equal one space. NULL ids come last; of
    repeated rows one stays.
    """
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by like fingerprints, the one with the smallest id.

    Texts without words are linked to each other. Rows without an id always stay.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents left out or repeated so that each source meets its share of the words.

    A NULL source is one of its own. Texts without words are taken once.
    """
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of token ids, each of one document and a power of two long.

    A NULL or empty text gives a sequence of its end token alone.
    """
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents taken through every stage."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
