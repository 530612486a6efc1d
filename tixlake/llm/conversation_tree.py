"""The tree of shared conversation beginnings, with totals of every subtree.

Conversations that start with the same turns share a path from the root, so a node stands for one
distinct sequence of first turns. Training on the tree computes such a beginning once; the totals say
what each subtree saves.

Totals are found by parallel tree contraction. Rounds of joins alternate two steps until nothing is left:

* rake: leaves have their total; it is added to their parents, and they go;
* compress: in chains of nodes with one child each, every second node is spliced out, and its child
  remembers what lay between it and its new parent.

Afterwards the spliced nodes are put back, last round first, each with the total of the child it had. A
chain of n turns takes about log2(n) rounds. Every join is on a key that both sides hold once, so a node
with many children or conversations burdens no single task.

Rules for odd rows: turns are ordered by number, NULL first, then role and text; a NULL role or text counts
as empty. Equal turns of a conversation all count. Rows without a conversation id belong to no conversation
and are left out. An empty table has no tree: no rows, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.llm.shared import read_table, stored

#: Conversations come in families of this many ids; the first one lends its beginning to the others.
FAMILY = 100
#: A conversation takes over fewer turns than this.
MOST_BORROWED = 6
#: Positions scanned together; longer conversations are scanned block by block.
BLOCK = 4096
#: Parents with more than this share of all nodes as children are looked up by broadcast: 1,000 at most.
BUSY_SHARE = 1e-3


def numbered_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns in order, and where each conversation's run of turns begins in every sorted part.

    Turns are ``(conv_id, part, seq, role, text)``. Runs are ``(conv_id, part, first, before)``: turn ``seq``
    has position ``seq - first + before + 1``. Long conversations extend over several parts.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    turns = (conversations.where("conv_id IS NOT NULL")
             .select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
             .withColumn("salt", F.monotonically_increasing_id())  # equal turns may lie in different parts
             .repartitionByRange(*order, "salt").sortWithinPartitions(*order)
             .select("conv_id", F.monotonically_increasing_id().alias("seq"), "role", "text"))
    turns = stored(turns.withColumn("part", F.shiftright("seq", 33)))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (turns.groupBy("conv_id", "part").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return turns, runs


def with_family_beginnings(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each conversation with its first turns replaced by those of its family's first conversation.

    How many are replaced follows from the CRC-32 of the id. Returns the turns ``(conv_id, depth, last, role,
    text)``, ``last`` marking the final one, and ``(conv_id, length)`` of every conversation.
    """
    turns, runs = numbered_turns(conversations)
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % MOST_BORROWED
    lengths = runs.groupBy("conv_id").agg(F.sum("n").alias("n"))
    plan = stored(lengths.withColumns({"taken": taken, "lender": F.col("conv_id") - F.col("conv_id") % FAMILY})
                  .join(lengths.select(F.col("conv_id").alias("lender"), F.col("n").alias("lender_n")), "lender", "left")
                  .withColumn("lent", F.least("taken", F.coalesce("lender_n", F.lit(0))))
                  .withColumn("length", F.col("lent") + F.greatest(F.col("n") - F.col("taken"), F.lit(0))))
    placed = (turns.join(runs.select("conv_id", "part", "first", "before")
                         .join(plan.select("conv_id", "taken", "lent", "length"), "conv_id"), ["conv_id", "part"])
              .withColumn("position", F.expr("seq - first + before + 1")))
    own = (placed.where("position > taken")
           .select("conv_id", F.expr("position - taken + lent").alias("depth"), "length", "role", "text"))
    beginnings = placed.where(F.col("position") < MOST_BORROWED).select(F.col("conv_id").alias("lender"), "position", "role", "text")
    borrowed = (plan.where("lent > 0").select("conv_id", "lender", "lent", "length").join(beginnings, "lender")
                .where("position <= lent").select("conv_id", F.col("position").alias("depth"), "length", "role", "text"))
    rebuilt = own.unionByName(borrowed).withColumn("last", F.col("depth") == F.col("length")).drop("length")
    return rebuilt, plan.select("conv_id", "length")


def _node(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "a").alias("a"), F.col(prefix + "b").alias("b"))


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, last, n_chars, node, parent)`` per turn: the nodes that it leads to and comes from.

    A node is named by 128 bits: the XOR of the hashes of its turns with their depths. The root is zero.
    """
    hashed = turns.select("conv_id", "depth", "last", F.char_length("text").alias("n_chars"),
                          F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
                          F.xxhash64("role", "text", "depth").alias("ha"),
                          F.xxhash64(F.lit(1), "depth", "text", "role").alias("hb"))
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored(hashed.withColumns({"a": F.bit_xor("ha").over(upto), "b": F.bit_xor("hb").over(upto)}))
    # What the blocks before the present one add; conversations of one block need nothing.
    blocks = (rows.groupBy("conv_id", "block").agg(F.bit_xor("ha").alias("ha"), F.bit_xor("hb").alias("hb"))
              .select("conv_id", "block", F.bit_xor("ha").over(earlier).alias("oa"), F.bit_xor("hb").over(earlier).alias("ob"))
              .where("block > 0"))
    whole = rows.join(blocks, ["conv_id", "block"], "left").withColumns(
        {c: F.col(c).bitwiseXOR(F.coalesce("o" + c, F.lit(0))) for c in "ab"})
    back = whole.withColumns({"p" + c: F.col(c).bitwiseXOR(F.col("h" + c)) for c in "ab"})
    return back.select("conv_id", "depth", "last", "n_chars", _node().alias("node"), _node("p").alias("parent"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: each value summed over the node and everything below it.

    ``tree`` has ``(node, parent, depth, n_children, *values)``, each node once; the root's parent is NULL.
    """
    deepest = tree.agg(F.max("depth")).first()[0] or 0
    state = tree.select("node", "parent", "depth", F.col("n_children").alias("kids"), *values,
                        *[F.lit(0).cast("long").alias("via_" + v) for v in values])
    totals, spliced, left = [], [], None
    while True:
        state = stored(state)
        n = state.count()
        if n == 0:
            break
        if n == left:
            raise ValueError("the rows don't form a tree")
        left = n
        # Rake: a leaf has its total. What goes up includes the spliced nodes on the way.
        totals.append(state.where("kids = 0").select("node", *values))
        from_kids = state.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(F.col("kids") > 0).alias("inner_kids"),
            *[F.sum(F.when(F.col("kids") == 0, F.col(v) + F.col("via_" + v)).otherwise(0)).alias("add_" + v) for v in values],
            F.max(F.when(F.col("kids") > 0, F.struct("node", "depth", *["via_" + v for v in values]))).alias("kid"))
        # Compress: of a chain's nodes, those go whose depth has the round's bit while their child's has not.
        bit = 1 << len(spliced) % max(deepest.bit_length(), 1)
        alone = ((F.col("inner_kids") == 1) & F.col("parent").isNotNull() & (F.col("depth").bitwiseAND(bit) != 0)
                 & (F.col("kid.depth").bitwiseAND(bit) == 0))
        inner = stored(state.where("kids > 0").join(from_kids, "node")
                       .withColumns({v: F.col(v) + F.col("add_" + v) for v in values} | {"gone": alone}))
        gone = inner.where("gone")
        spliced.append(gone.select("node", F.col("kid.node").alias("kid"),
                                   *[(F.col(v) + F.col("kid.via_" + v)).alias(v) for v in values]))
        moved = gone.select(F.col("kid.node").alias("node"), F.col("parent").alias("new_parent"),
                            *[(F.col(v) + F.col("via_" + v)).alias("new_" + v) for v in values])
        state = inner.where("NOT gone").join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", F.col("inner_kids").alias("kids"), *values,
            *[(F.col("via_" + v) + F.coalesce("new_" + v, F.lit(0))).alias("via_" + v) for v in values])
    if not totals:
        return tree.select("node", *values)
    known = totals[0]
    for more in totals[1:]:
        known = known.unionByName(more)
    for chain in reversed(spliced):  # put the spliced nodes back
        below = known.select(F.col("node").alias("kid"), *[F.col(v).alias("kid_" + v) for v in values])
        known = known.unionByName(stored(chain.join(below, "kid").select(
            "node", *[(F.col(v) + F.col("kid_" + v)).alias(v) for v in values])))
    return known


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of each node's ``conv_id`` in ascending order, comma-joined.

    Ids are joined in bounded pieces by Spark; a node's pieces then stream through its hash, in order.
    """
    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in
                                               enumerate((pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])

        for batch in batches:
            done = []
            for a, b, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, sha.hexdigest()))
                node, sha = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(*node, sha.hexdigest())])

    return (pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")
            .select("a", "b", "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(_node().alias("node"), "ends_sha256"))


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``conv_id`` of their parents; the few parents of very many nodes are broadcast."""
    ids = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children").where("n_children > 0")
    many = nodes.count() * BUSY_SHARE
    busy = F.broadcast(ids.where(F.col("n_children") > many).drop("n_children"))
    other = ids.where(F.col("n_children") <= many).drop("n_children")
    return (nodes.join(busy, "parent").unionByName(nodes.join(other, "parent"))
            .unionByName(nodes.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the tree over ``turns`` ``(conv_id, depth, last, role, text)``.

    ``conversations`` has ``(conv_id, length)`` of each conversation, those without turns too; they end at the
    root. ``n_convs`` conversations lead through a node, the smallest being ``conv_id``. ``saved_tokens`` is the
    number of characters below and at the node that need no second pass.
    """
    steps = stored(prefix_nodes(turns))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    top = (conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
           .select(root.alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("n_chars"),
                   F.lit(None).cast(steps.schema["parent"].dataType).alias("parent")))
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                      *[F.min(c).alias(c) for c in ("depth", "n_chars", "parent")]).unionByName(top)
    nodes = stored(nodes)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    tree = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"),
                              "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars")})
    ends = (steps.where("last").select("node", "conv_id")
            .unionByName(conversations.where("length = 0").select(root.alias("node"), "conv_id")))
    return (_with_parent_ids(nodes).join(subtree_totals(tree, ["n_leaves", "saved_tokens"]), "node")
            .join(id_list_digests(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def family_tree_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree over all stored conversations, each beginning as its family does."""
    return conversation_tree(*with_family_beginnings(read_table(spark, tables_dir, "conversations")))
