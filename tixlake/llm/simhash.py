"""Near duplicates by SimHash fingerprints, found in a hierarchical index in Gray order.

A fingerprint has one bit for each bit of the shingle hashes, set if more than half of them set it.
Fingerprints that differ in few bits are linked, and documents are grouped along the links.

The index is a tree whose nodes hold what their fingerprints share: a mask of agreeing bits and their
values. A search sums the differences from such patterns and drops whole nodes once they exceed the
distance.

* The upper nodes are spread over the cluster. The free bits are cut into ``distance + 2`` blocks. Two
  fingerprints within the distance agree in at least two blocks, so each one is filed under every
  pair of blocks. Nodes that are still large are split again, by the same rule, on their free bits.
* Below each of these, a task sorts the fingerprints by Gray rank, which puts similar ones side by
  side, groups neighbours into nodes level by level, and searches the tree against itself.

Every distinct fingerprint is indexed once, however many documents have it, and only links that join
two groups leave a task, so a dense group yields no more links than it has members.

Rules for odd rows: a NULL text counts as empty. Texts without words have fingerprint zero, which is
linked like any other. A NULL id has a fingerprint and a group, but never names the group unless all are NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.llm.shared import read_table, stored
from tixlake.operators.graph import connected_components

SHINGLE = 3
DISTANCE = 2
SEED = 42
BITS = 64
#: Fingerprints that one task may index below one upper node.
LARGEST_NODE = 200_000
FANOUT = 8


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of the word shingles, with A-Z lower-cased and repeats counted."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, starts, at = b" ".join(words), [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [s - 1 for s in starts[shingle:]] + [at - 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), "<u8", len(ends))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` per row of ``docs``; ``fp`` holds the 64 bits as a signed number."""
    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), fp(text_col).alias("fp"))


def finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with every pair of ``distance + 2`` equal blocks of its free bits added."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    blocks = [sum(1 << int(b) for b in block) for block in np.array_split(free, distance + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def upper_nodes(fps: DataFrame, distance: int, largest: int = LARGEST_NODE) -> DataFrame:
    """``(mask, pattern, fp)``: each fingerprint below every upper node that may hold its partners."""
    done, masks = None, {0}
    rows = fps.select(F.lit(0).cast("long").alias("mask"), "fp")
    while True:
        finer = {m: finer_masks(m, distance) for m in masks}
        children = F.create_map(*[x for m, f in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(c)) for c in f]))])
        rows = (rows.select(F.explode(children[F.col("mask")]).alias("mask"), "fp")
                .withColumn("pattern", F.col("mask").bitwiseAND(F.col("fp"))))
        rows = rows if len(masks) == 1 else rows.distinct()  # several ways lead to a finer mask
        masks = {c for f in finer.values() for c in f}
        if min(BITS - m.bit_count() for m in masks) < 2 * (distance + 2):
            break  # so few free bits bound a node by themselves
        crowded = stored(rows.groupBy("mask", "pattern").count().where(F.col("count") > largest))
        if crowded.limit(1).count() == 0:
            break
        small = rows.join(crowded, ["mask", "pattern"], "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = rows.join(crowded, ["mask", "pattern"], "left_semi")
    return rows if done is None else done.unionByName(rows)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the groups of ``a[i]`` and ``b[i]``; a group's root is its first member."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _roots(parent)


def link_groups(node: np.ndarray, codes: np.ndarray, distance: int, at_once: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """Codes in order, and for each the position of the first one of its group.

    ``node`` numbers the upper node of each code; only codes below the same one are linked.
    """
    order = np.lexsort((gray_rank(codes), node))
    codes, node = codes[order], node[order]
    parent = np.arange(len(codes))
    # Levels of the tree: for each node, the bits set in all and in any of its codes, and its children.
    levels = [(codes, codes, None, node)]
    while len(levels[-1][3]) > len(np.unique(node)):
        every, some, _, owner = levels[-1]
        new = np.r_[True, owner[1:] != owner[:-1]]
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        first = np.flatnonzero(place % FANOUT == 0)
        levels.append((np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first),
                       np.r_[first, len(owner)], owner[first]))
    roots = np.arange(len(levels[-1][3]))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > at_once:
            half = len(a) // 2
            todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        if level == 0:
            apart = a != b
            parent = _join(parent, a[apart], b[apart])
            continue
        children = levels[level][2]
        na, nb = children[a + 1] - children[a], children[b + 1] - children[b]
        pair = np.repeat(np.arange(len(a)), na * nb)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(na * nb) - na * nb, na * nb)
        a, b = children[a][pair] + nth // nb[pair], children[b][pair] + nth % nb[pair]
        every, some = levels[level - 1][:2]
        # Bits on which all codes of a node agree, for both nodes, count if they differ.
        differ = (every[a] ^ every[b]) & ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        near = (a <= b) & (np.bitwise_count(differ) <= distance)
        if near.any():
            todo.append((level - 1, a[near], b[near]))
    return codes, parent


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """``(a, b)``: links that join all fingerprints within ``distance`` below a common upper node."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
            shared = ~(new & np.r_[new[1:], True])  # alone below its node: no partner
            codes, parent = link_groups(np.cumsum(new)[shared], rows[shared, 2].view(np.uint64), distance)
            far = parent != np.arange(len(parent))
            return pa.RecordBatch.from_arrays([pa.array(codes[far].view(np.int64)), pa.array(codes[parent[far]].view(np.int64))], ["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])])
            if len(held) < LARGEST_NODE:
                continue
            open_node = int(np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1)).max(initial=-1)) + 1
            if open_node:
                yield linked(held[:open_node])
                held = held[open_node:]
        if len(held):
            yield linked(held)

    return (nodes.select("mask", "pattern", "fp").repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern").mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: the smallest id that links lead to."""
    rows = stored(add_fingerprints(docs, shingle, id_col, text_col))
    fps = stored(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    links = stored(near_links(upper_nodes(fps, distance), distance).distinct())
    groups = (fps.join(connected_components(links, "a", "b").withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(groups.join(named, "component").select("fp", "component_id"))
    return (rows.join(labels, "fp")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id names their group: one document of each group stays.

    Rows that share an id share its fate, except that rows without an id always stay.
    """
    gone = (near_duplicates(docs, id_col=id_col, **options).where(F.col(id_col) != F.col("component_id"))
            .select(id_col).distinct())
    return docs.join(stored(gone), id_col, "left_anti").select(*docs.columns)


def near_duplicates_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and group of every stored document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
