"""Rules on the shape of a text, compiled from a threshold table into column expressions.

:func:`measure` counts words, symbols, stop words, repeated lines and repeated passages
with built-in functions. :func:`verdict` turns the rows of :data:`THRESHOLDS` into one
projection: a text is kept if each of its ratios lies within its bounds. The thresholds
were set so that texts labelled good pass with room to spare.

Write the result before filtering on it: Spark moves a filter below the projection, and would then work
out the counts many times over.

Rules for odd rows: a NULL text counts as empty and fails the least number of words; no
ratio is judged over a count of zero. Texts in a language without a list of stop words aren't judged by
them; a NULL language is judged. Other columns are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.llm.shared import WORD, read_table

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of the languages that the stop-word rule can judge.
STOP_WORDS_OF = ("en", "fr", "es", "de")
STOP_WORDS = """
a an and are as at be by for from in is it not of on or that the this to was were with
au aux des du elle en est et il la le les ne pas pour que qui se sur un une
al con de del el es las los no para por su y
auf das dem den der die ein eine für ist mit nicht sich und von zu
""".split()

#: (rule, count, per count, least ratio, greatest ratio); None leaves a side open.
THRESHOLDS = [
    ("word_length", "word_chars", "n_words", 2.0, 12.0),
    ("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    ("exclamations_per_word", "n_exclamations", "n_words", None, 0.3),
    ("stop_words", "n_stop_words", "n_words", 0.02, None),
    ("echoed_words", "n_echoes", "n_words", None, 0.3),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
]


def _shifted(a: str, by: int) -> Column:
    """Hashes of each element of the array column with the one ``by`` places on."""
    return F.zip_with(a, F.slice(F.col(a), by + 1, F.size(a)), lambda x, y: F.xxhash64(x, y))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """The counts that the rules use, per row of ``docs``.

    A passage is a window of eight words. Windows are compared by 64-bit hashes built by
    doubling: pairs, then fours, then eights. Only texts that repeat a window sort theirs.
    """
    t, w, lines = F.col("text"), F.col("words"), F.col("lines")
    stages = [
        {"words": F.regexp_extract_all(t, F.lit(WORD), F.lit(0)),
         "lines": F.filter(F.split(t, "\n", -1), lambda line: line.rlike(WORD))},
        {"hashes": F.transform(w, lambda x: F.xxhash64(x)), "n_words": F.size(w).cast("long")},
        {"pairs": _shifted("hashes", 1)},
        {"fours": _shifted("pairs", 2)},
        {"eights": _shifted("fours", 4)},
        {"windows": F.slice("eights", 1, F.greatest(F.size("eights") - (WINDOW - 1), F.lit(0)))},
        {"placed": F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                          F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))))},
        # Equal windows are neighbours now.
        {"repeats": F.array_sort(F.transform(F.filter("placed", lambda x, i: (
            (F.get("placed", i - 1)["hash"] == x["hash"]) | F.coalesce(F.get("placed", i + 1)["hash"] == x["hash"], F.lit(False)))),
            lambda x: x["at"]))},
    ]
    lang = F.lit(None).cast("string") if lang_col is None else F.col(lang_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), lang.alias("lang"))
    rows = reduce(lambda df, new: df.withColumns(new), stages, rows)
    # Repeated windows may overlap: each adds the words past the end of the last one.
    covered = F.aggregate(
        "repeats", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, at: F.struct((s["n"] + at + WINDOW - F.greatest(at, s["end"])).alias("n"), (at + WINDOW).alias("end")),
        lambda s: s["n"])
    return rows.select(
        F.col("id").alias(id_col), "n_words",
        F.char_length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.regexp_count(t, F.lit("!")).cast("long").alias("n_exclamations"),
        F.when(F.coalesce("lang", F.lit(STOP_WORDS_OF[0])).isin(*STOP_WORDS_OF),
               F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS)))).cast("long").alias("n_stop_words"),
        F.size(F.filter("hashes", lambda x, i: F.get("hashes", i - 1) == x)).cast("long").alias("n_echoes"))


def verdict(thresholds=THRESHOLDS) -> Column:
    """Names of the rules that a measured row breaks, as one array expression."""
    def broken(name, count, per, least, most):
        ratio = F.try_divide(F.col(count), F.col(per))
        sides = ([ratio < least] if least is not None else []) + ([ratio > most] if most is not None else [])
        return F.when(reduce(Column.__or__, sides), F.lit(name))
    return F.array_compact(F.array(*[broken(*row) for row in thresholds]))


def judge(docs: DataFrame, thresholds=THRESHOLDS, least_words: int = 20, most_repeated: int = 30,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """Measured rows with ``base_failed`` (too short, or over ``most_repeated`` percent in
    repeated passages), ``broken_rules`` and ``kept``."""
    base_failed = ((F.col("n_words") < least_words)
                   | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    return (measure(docs, id_col, text_col, lang_col)
            .withColumns({"base_failed": base_failed, "broken_rules": verdict(thresholds)})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def judge_documents_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of every stored document."""
    return judge(read_table(spark, tables_dir, "documents"), lang_col="lang")
