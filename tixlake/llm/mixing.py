"""Mixing sources to target sizes by entropy balancing.

Each source gets a target in words. Within a source, document ``d`` is taken at the rate

    rate(d) = most / (1 + (most - 1) * exp(-tilt * pull(d))),

the solution that stays closest, in entropy, to taking every document once while the
taken words meet the target and no rate passes ``most``. ``pull`` is the document's size
over its size plus the source's mean, so long documents take more of the change than short ones.
The tilt of each source solves a convex dual by Newton steps, all sources at once.

Rates depend on the source and the size only, so the steps run over a histogram
``(source, size, count)``. Whole copies are then dealt out so that the taken words come as near to
the target as the sizes allow: sums of rates are rounded along the histogram, and what that leaves
is made up by single copies of falling size. Histogram cells are split by a hash of the id, so a
source or a size that holds much of the table is spread over many tasks.

Rules for odd rows: a NULL text has size 0 and NULL is a source of its own, the last one. Rows
of size 0 are taken once and add nothing. Repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.llm.shared import WORD, read_table, stored

SOURCE = ["no_source", "source_key"]
SLICES = 64


def set_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``sources`` with ``target``: weighted parts of ``share`` times all words, each at most
    ``most`` times its source, with the excess shared anew by weight.

    Sources in order of their limit over weight are full up to some level, which is the largest of
    the levels that fill each one together with all after it. There is one row per source.
    """
    by_name = Window.orderBy(*SOURCE)
    full = F.col("source_size") * most
    ranked = (sources.withColumn("nth", F.row_number().over(by_name))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") - 1) % len(weights) + 1)))
    fill = Window.orderBy(full / F.col("weight"), "nth")
    before = F.coalesce(F.sum(full).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (ranked.withColumn("level", (share * F.sum("source_size").over(everything) - before) / after)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(full, F.col("weight") * F.col("level")))
            .select(*SOURCE, "source_size", "mean", "target"))


def _rate(most: float) -> Column:
    pull = F.col("size") / (F.col("size") + F.col("mean"))
    tilted = most / (1 + (most - 1) * F.exp(-F.col("tilt") * pull))
    return F.when(F.col("target") >= most * F.col("source_size"), F.lit(float(most))).otherwise(tilted)


def balance(sizes: DataFrame, sources: DataFrame, most: float, tolerance: float = 1e-6,
            steps: int = 60) -> DataFrame:
    """``sources`` with the ``tilt`` at which their taken words meet ``target``.

    A Newton step that leaves the interval known to hold the solution is replaced by halving it.
    """
    state = stored(sources.withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e3), "high": F.lit(1e3)}))
    pull = F.col("size") / (F.col("size") + F.col("mean"))
    words = F.col("n") * F.col("size") * F.col("rate")
    for _ in range(steps):
        sums = (sizes.join(state, SOURCE).withColumn("rate", _rate(most)).groupBy(*SOURCE)
                .agg(F.sum(words).alias("words"), F.sum(words * pull * (1 - F.col("rate") / most)).alias("slope")))
        over = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.try_divide(over, F.col("slope"))
        state = stored(
            state.join(sums, SOURCE)
            .withColumns({"low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")),
                          "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))})
            .withColumn("done", F.abs(over) <= F.greatest(F.lit(0.01), tolerance * F.col("target")))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt"))
                        .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select(*sources.columns, "tilt", "low", "high", "done"))
        if state.where("NOT done").limit(1).count() == 0:
            return state.select(*sources.columns, "tilt")
        state = state.drop("done")
    raise RuntimeError(f"no balance after {steps} steps")


def whole_copies(sizes: DataFrame, tilted: DataFrame, most: int) -> DataFrame:
    """``(source, size, copies, source_size, target)``: whole copies that each histogram row gets."""
    falling = Window.partitionBy(*SOURCE).orderBy(F.desc("size"))
    one_source = Window.partitionBy(*SOURCE)
    expected = F.sum(F.col("n") * F.col("rate")).over(falling)
    rounded = (sizes.join(tilted, SOURCE).withColumn("rate", _rate(most))
               .withColumn("upto", F.floor(F.round(expected, 6) + 0.5))
               .withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(falling), F.lit(0)))
               .withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(one_source)))
    # Of each power of two of size, the row with most room takes part in making up the rest.
    room = F.when(F.col("missing") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    coins = (rounded.where("size > 0")
             .groupBy(*SOURCE, "missing", F.floor(F.log2("size")).alias("power"))
             .agg(F.max(F.struct(room.alias("room"), F.col("size"))).alias("coin"))
             .groupBy(*SOURCE, "missing")
             .agg(F.sort_array(F.collect_list(F.struct("coin.size", "coin.room")), asc=False).alias("coins")))
    picks_type = "array<struct<size:bigint,more:bigint>>"

    def pick(state, coin):
        more = F.least(coin["room"], F.floor(state["rest"] / coin["size"])).cast("long")
        return F.struct((state["rest"] - more * coin["size"]).alias("rest"),
                        F.concat(state["picks"], F.array(F.struct(coin["size"].cast("long").alias("size"), more.alias("more")))).alias("picks"))

    picks = F.aggregate("coins", F.struct(F.abs("missing").alias("rest"), F.array().cast(picks_type).alias("picks")),
                        pick, lambda s: s["picks"])
    change = (coins.select(*SOURCE, F.signum("missing").cast("long").alias("sign"), F.explode(picks).alias("pick"))
              .select(*SOURCE, F.col("pick.size").alias("size"), (F.col("sign") * F.col("pick.more")).alias("change")))
    return (rounded.join(change, [*SOURCE, "size"], "left")
            .select(*SOURCE, "size", "n", "source_size", "target",
                    (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")))


def evenly(whole: Column, first: Column, last: Column, n: Column) -> Column:
    """Copies for places ``first + 1`` to ``last`` of ``n`` when ``whole`` are spread evenly, in exact numbers."""
    def upto(place: Column) -> Column:
        return F.call_function("div", whole.cast("decimal(19,0)") * place.cast("decimal(19,0)"), n.cast("decimal(19,0)"))

    return upto(last) - upto(first)


def plan_copies(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``)."""
    keys = {
        "no_source": F.col(source_col).isNull(), "source_key": F.coalesce(F.col(source_col), F.lit("")),
        "size": F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"),
        "slice": F.pmod(F.xxhash64(id_col), F.lit(SLICES)),
    }
    cell = [*SOURCE, "size", "slice"]
    cells = stored(docs.select(*[c.alias(k) for k, c in keys.items()]).groupBy(*cell).agg(F.count(F.lit(1)).alias("n")))
    sizes = stored(cells.groupBy(*SOURCE, "size").agg(F.sum("n").alias("n")))
    sources = sizes.groupBy(*SOURCE).agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                         F.greatest(F.sum(F.col("n") * F.col("size")) / F.sum("n"), F.lit(1.0)).alias("mean"))
    planned = whole_copies(sizes, balance(sizes, set_targets(sources, weights, share, most), most), most)

    upto = F.sum("cells.n").over(Window.partitionBy(*[f"cells.{c}" for c in [*SOURCE, "size"]]).orderBy("cells.slice"))
    dealt = (cells.alias("cells").join(planned.alias("plan"), [*SOURCE, "size"])
             .withColumn("upto", upto)
             .select(*cell, "source_size", "target", F.col("cells.n").alias("_n"),
                     evenly(F.col("plan.copies"), F.col("upto") - F.col("cells.n"), F.col("upto"), F.col("plan.n")).alias("_copies")))
    dealt = stored(dealt.toDF(*[f"_{c}" for c in cell], "_source_size", "_target", "_n", "_copies"))
    in_cell = [f"_{c}" for c in cell]
    rows = (docs.withColumns({f"_{k}": c for k, c in keys.items()}).join(dealt, in_cell)
            .withColumn("_nth", F.row_number().over(Window.partitionBy(*in_cell).orderBy(F.col(id_col).asc_nulls_last()))))
    return (rows.withColumns({"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"),
                              "copies": evenly(F.col("_copies"), F.col("_nth") - 1, F.col("_nth"), F.col("_n"))})
            .drop(*in_cell, "_source_size", "_target", "_n", "_copies", "_nth"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` repeated as :func:`plan_copies` says, with their own columns only."""
    planned = plan_copies(docs.withColumn("_row", F.struct(*docs.columns)), **options)
    return (planned.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))


def mix_documents_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every stored document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return (plan_copies(docs)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))
