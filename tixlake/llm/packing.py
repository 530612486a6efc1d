"""Training sequences of a power-of-two length that never cross documents.

A document of ``n`` tokens is cut into as many pieces of the longest length as fit, and
the rest into the powers of two that its binary form names. Each piece is a sequence of
its own: none holds padding or parts of two documents. A training batch takes sequences of one
length; :func:`write_buckets` stores each length in its own folder for that. As no piece
depends on another document, the job needs no shuffle.

Rules for odd rows: a NULL or empty text has the end token alone; repeated rows are
repeated in the output; other columns are left out.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tixlake.llm.shared import BoundedCache, read_table, worker_model

LONGEST = 2048
END_ID = 1

#: Byte-level vocabularies spell bytes that aren't printable in Latin-1 as the letters from U+0100 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a falling sum of powers of two, none over ``longest`` (itself one)."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    For byte-level tokenizers that drop white space and case and never join characters across white
    space, or letters with the marks after them: such parts are encoded alone, once for as long as they
    are remembered. Normalizing and splitting leave a word of small Latin letters as it is, so it goes
    straight to the merges, which saves more than half of its time.
    """

    MARKS = ".,;:!?*%&$#"
    AFTER_LATIN = "\u0250"

    def __init__(self, tokenizer_json: str, cache_bytes: int = 48_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        self.words = BoundedCache(self._encode_word, cache_bytes)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text.islower() and max(text) < self.AFTER_LATIN:
            return self._pack([token.id for token in self.merges.tokenize(word.decode("latin-1").translate(BYTE_LETTERS))])
        letters = text.rstrip(self.MARKS)
        # Lower-casing can leave a mark at the end, which the tokenizer keeps with what follows.
        if len(letters) < len(text) and normalize("NFC", letters).lower()[-1:].isalpha():
            return self.words[letters.encode()] + self.words[text[len(letters):].encode()]
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        data = (text or "").encode()
        # A special token is spelled in lower case only, so its text keeps its case.
        words = (data if b"<|" in data else data.lower()).split()
        return b"".join(map(self.words.__getitem__, words))


def pack(docs: DataFrame, tokenizer_file: str, longest: int = LONGEST, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: ``(id, start, length, doc_tokens, token_ids, sequence_id, offset)``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit numbers.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_model(WordEncoder, tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(some.column("text").to_pylist()):
                    own, start = encoder.encode(text) + end, 0
                    for length in piece_lengths(len(own) // 4, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(own) // 4)
                        ids.append(own[4 * start:4 * (start + length)])
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [some.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType)]
                          + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens")]
                          + [T.StructField("token_ids", T.BinaryType())])
    return (rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences with one folder per length, from which equal-length batches are read."""
    sequences.write.partitionBy("length").parquet(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document as sequences of at most 2048 tokens, with a CRC-32 of each one's ids."""
    return (pack(read_table(spark, tables_dir, "documents"), default_tokenizer())
            .select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
