"""Token counts of whole texts under a sentencepiece BPE model.

No piece of such a vocabulary holds a space mark after another character, so the
encoding of a text is that of its parts, each a run of spaces and the characters up to
the next space. :func:`whole_tokens` proves, by encoding the vocabulary itself, which
parts encode as exactly one token. Those are counted directly; only other parts run the
merges, once for as long as a worker remembers them.

Rules for odd rows: a NULL or empty text has no bytes and no tokens. Begin and end tokens
are not added, and their strings inside a text are ordinary text.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.llm.shared import BoundedCache, read_table, worker_model

MARK = "▁"
PARTS = re.compile(r" +[^ ]*|[^ ]+")


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """The parts, without their first space, that the model encodes as one token."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError("a piece spans two words, so words can't be counted apart")
    parts = [p[1:].replace(MARK, " ") for p in pieces if p[0] == MARK]
    return {p: 1 for p, ids in zip(parts, model.encode(parts, num_threads=1)) if len(ids) == 1}


class TokenCounter:
    """Counts the tokens of texts; ``cache_bytes`` bounds the remembered parts."""

    def __init__(self, model_bytes: bytes, cache_bytes: int = 36_000_000):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.whole = whole_tokens(model)
        self.parts = BoundedCache(lambda part: self.whole.get(part) or len(model.encode(part)), cache_bytes)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            # A part of spaces alone keeps them all but the first, which the model adds.
            parts = [part[1:] for part in PARTS.findall(" " + text)]
            return sum(self.parts[p] if p else 1 for p in parts)
        return sum(map(self.parts.__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` of every row; the model goes to the tasks with the code."""
    model_bytes = Path(model_file).read_bytes()

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        return texts.map(worker_model(TokenCounter, model_bytes).count).astype("int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                        n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_tokens_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every stored document under the 32,000-piece model in ``TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), model_file)
