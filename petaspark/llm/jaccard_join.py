"""Exact n-gram Jaccard join: groups of documents connected by links between their shingle sets.

The global n-gram order is the order of 64-bit shingle hashes.  It is cut into fragments twice:

* To find candidates.  Two sets with a Jaccard similarity of ``threshold`` differ in few shingles.
  Cut into more fragments than that, at least one fragment holds the same shingles in both, so an
  equi-join on fragment contents finds every linked pair.  A fragment holds several shingles, so
  a passage that many documents share makes candidates only of documents that share most of it.
* To check them.  The overlaps of many pairs are counted in one fragment after the other and summed
  per pair, so a task holds a narrow slice of the comparison at a time.

Equal sets are one node.  Nodes connected by shared fragments make up a cluster, which is dealt into
blocks of bounded size.  A task compares the nodes of one block, or of two, and passes on which of
them are connected, never the pairs.  Two blocks of a cluster meet only where nodes that share a
fragment are still in different groups, so large groups of near copies cost little more than their
size and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petaspark.llm.text import mixed, shingle_set, utf8_texts
from petaspark.operators.graph import star_forest
from petaspark.session import work_dir

#: Sizes at which classes of sets begin.  A class's sets are cut into the same number of fragments.
SIZE_STEPS = np.unique(np.floor(1.5 ** np.arange(100)).astype(object)).astype(np.float64)
LEAST_THRESHOLD = Fraction(7, 10)
#: Sizes of a block: nodes, and shingles in all of its sets unless one set alone has more.
BLOCK_NODES, BLOCK_SHINGLES = 2048, 2**20
#: Cells of the table of sets and shingles that a task fills at once.
TABLE_CELLS = 2**22
#: Bits of the table that marks wanted rows, whatever their number, and bits of each part that Spark makes of it.
MARKS, PART_MARKS = 2**26, 2**15


def row_key() -> Column:
    """Tells apart rows that share a ``doc_id``; only repeated rows have the same."""
    return F.xxhash64("doc_id", "text")


def set_node(shingles: np.ndarray) -> int:
    """A signed 64-bit identifier of a set's contents."""
    return int(mixed(mixed(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def most_differing(sizes: int, threshold: Fraction) -> int:
    """Shingles in which two linked sets differ at most, from the sum of their sizes."""
    return int(sizes * (1 - threshold) / (1 + threshold))


def fragment_keys(shingles: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, int]:
    """Hashes of the set's fragments, and how many the cut with the fewest has.

    Two linked sets have at least that many in common, less the shingles in which they differ, and
    always one.

    Linked sets of sizes a <= b differ in at most (a + b)(1 - t)/(1 + t) shingles and fulfil
    a >= t b, so the smaller one also takes the fragments of the next class if a partner may lie
    there.  A set with too many empty fragments for the argument is cut once more, by a new order.
    """
    n, keys = len(shingles), []
    own = int(np.searchsorted(SIZE_STEPS, n, "right"))
    for size_class in (own, own + 1):
        if size_class > own and n < threshold * int(SIZE_STEPS[own]):
            continue
        largest = int(SIZE_STEPS[size_class]) - 1
        differing = most_differing(2 * largest, threshold)
        fragments = np.uint64(max(1, (differing + 1) * 5 // 4))
        order, cut = 0, shingles
        while True:
            fragment = ((cut >> np.uint64(32)) * fragments) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(fragment, prepend=fragments))
            label = np.uint64((size_class << 40) + (order << 48)) + fragment[starts]
            keys.append(mixed(np.add.reduceat(mixed(cut), starts) + mixed(label)))
            if len(starts) > differing:
                break
            order += 1
            cut = np.sort(mixed(shingles + np.uint64(order)))
    return np.concatenate(keys).view(np.int64), min(map(len, keys))


def shingle_nodes(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """``doc_id, row_key, node, n_shingles, fragments, keys`` of every row; node is null without words.

    Within a task only the first of equal sets carries keys, so exact copies are not shuffled.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for text in utf8_texts(batch["text"]):
                shingles = shingle_set(text, width)
                node, fragments, keys = set_node(shingles) if len(shingles) else None, None, None
                if len(shingles) and node not in seen:
                    keys, fragments = fragment_keys(shingles, threshold)
                    seen.add(node)
                rows.append((node, len(shingles), fragments, keys))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch([batch["doc_id"], batch["row_key"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                  ["doc_id", "row_key", "node", "n_shingles", "fragments", "keys"])

    return documents.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(
        nodes, f"doc_id {doc_id}, row_key long, node long, n_shingles long, fragments long, keys array<long>")


def selective_keys(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """``key, node`` of the fragments that several nodes share and that can decide a pair.

    Two linked nodes have ``required`` fragments in common or more.  So each can leave out one less
    than that of its most frequent ones, and a common one is still left.  Fragments of passages
    that many documents share are the first to go.
    """
    differing = F.floor(F.col("n_shingles") * (1 / threshold - 1).numerator / (1 / threshold - 1).denominator)
    spread = (nodes.where("keys is not null")
              .select("node", F.greatest(F.col("fragments") - differing, F.lit(1)).alias("required"), F.explode("keys").alias("key")))
    shared = spread.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1").distinct()
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("size"), "key"))
    return shared.withColumn("place", place).where("place >= required").select("key", "node")


def clusters(members: DataFrame, nodes: DataFrame, block_nodes: int) -> DataFrame:
    """``node, n_shingles, cluster, blocks``: nodes that shared fragments connect, and how many blocks they need."""
    first = members.groupBy("key").agg(F.min("node").alias("first"))
    edges = members.join(first, "key").where("node != first").select(F.col("node").alias("src"), F.col("first").alias("dst")).distinct().checkpoint()
    sizes = nodes.where("keys is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"))
    found = groups_of(edges).withColumnRenamed("label", "cluster").join(sizes, "node")
    needed = F.ceil(F.greatest(F.count("*") / block_nodes, F.sum("n_shingles") / BLOCK_SHINGLES))
    return found.join(found.groupBy("cluster").agg(needed.alias("blocks")), "cluster").select("node", "n_shingles", "cluster", "blocks").checkpoint()


def row_marks(rows: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits in which the bit of each ``row_key`` modulo ``MARKS`` is set."""
    place = F.pmod("row_key", F.lit(MARKS)) + 1  # Spark's bitmaps count from one
    parts = (rows.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    marks = np.zeros((MARKS // PART_MARKS, PART_MARKS // 8), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def is_marked(marks: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    place = row_keys % MARKS
    return (marks[place >> 3] >> (place & 7) & 1).astype(bool)


def sets_of(wanted: DataFrame, nodes: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """The checkpointed ``node, shingles`` of the ``wanted(node)``, made anew from one text each.

    The texts are picked by a table of marks of fixed size, so neither they nor their identifiers are
    shuffled or broadcast.  A few other texts share a mark; their nodes may be among the result.
    """
    holders = nodes.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("row_key").alias("row_key"))
    marks = documents.sparkSession.sparkContext.broadcast(row_marks(holders))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].filter(pa.array(is_marked(marks.value, batch["row_key"].to_numpy())))
            found = [shingle_set(text, width) for text in utf8_texts(texts)]
            yield pa.record_batch([pa.array(map(set_node, found), pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                                  ["node", "shingles"])

    return documents.select("text", row_key().alias("row_key")).mapInArrow(sets, "node long, shingles array<long>").checkpoint()


def overlaps(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets share, counted by fragments of the order and summed."""
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    held = np.diff(begins, append=len(shingles))
    owner, held = owner[np.repeat(held > 1, held)], held[held > 1]
    column, ends = np.repeat(np.arange(len(held)), held), np.cumsum(held)
    shared, step = np.zeros((n, n)), max(1, TABLE_CELLS // n)
    for first in range(0, len(held), step):
        part = slice(ends[first] - held[first], ends[min(first + step, len(held)) - 1])
        table = np.zeros((n, min(step, len(held) - first)), np.float32)
        table[owner[part], column[part] - first] = 1
        shared += table @ table.T
    return shared


def connected_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each of the distinct sets, the first one that links lead to."""
    n, sizes = len(sets), np.array(list(map(len, sets)))
    shared = overlaps(np.concatenate(sets), np.repeat(np.arange(n), sizes), n)
    linked = shared * (threshold.numerator + threshold.denominator) >= threshold.numerator * np.add.outer(sizes, sizes)
    first = np.full(n, -1)
    for i in range(n):
        reached = np.array([i] if first[i] < 0 else [], int)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(linked[reached].any(0) & (first < 0))
    return first


def connections(placed: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """``src, dst``: nodes of ``placed(node, n_shingles, unit)`` that links within a unit connect."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("unit").combine_chunks()
        unit, node = rows["unit"].to_numpy(), rows["node"].to_numpy()
        found = [np.empty((2, 0), np.int64)]
        for part in np.split(np.arange(len(unit)), np.flatnonzero(np.diff(unit)) + 1):
            part = part[np.unique(node[part], return_index=True)[1]]
            if len(part) > 1:
                sets = [rows["shingles"][i].values.to_numpy() for i in part.tolist()]
                first = connected_sets(sets, threshold)
                joined = np.flatnonzero(first != np.arange(len(part)))
                found.append(np.stack([node[part[joined]], node[part[first[joined]]]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["src", "dst"])

    rows = placed.join(sets, "node").select("unit", "node", "shingles")
    total = placed.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    tasks = F.pmod("unit", F.lit(ceil(total / BLOCK_SHINGLES * 4) + 1))
    return rows.groupBy(tasks.alias("task")).applyInArrow(compare, "src long, dst long").checkpoint()


def groups_of(links: DataFrame) -> DataFrame:
    """``node, label`` of every node that has a link; equal labels mean connected."""
    stars = star_forest(links)
    roots = stars.select("root", "root").distinct()
    return stars.unionAll(roots).toDF("node", "label")


def still_apart(members: DataFrame, cluster: DataFrame, labels: DataFrame, block: Column) -> DataFrame:
    """``node, n_shingles, unit``: where two blocks must meet, as nodes in them share a fragment but no label.

    A node goes to another block once, however many of its nodes it shares fragments with.  It meets
    its cluster and label as one row that holds all its fragments.
    """
    held_by = members.groupBy("node").agg(F.collect_list("key").alias("keys"))
    known = (held_by.join(cluster.where("blocks > 1").withColumn("block", block), "node").join(labels, "node", "left")
             .select(F.explode("keys").alias("key"), "node", "n_shingles", "cluster", "block", F.coalesce("label", "node").alias("label")))
    held = known.groupBy("key", "block").agg(F.min("label").alias("low"), F.max("label").alias("high")).withColumnRenamed("block", "other")
    met = known.join(held, "key").where("block != other and (low != label or high != label)")
    return met.select("node", "n_shingles", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("unit")).distinct()


def grouped_rows(documents: DataFrame, width: int, threshold: Fraction, block_nodes: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, group`` of every row; linked rows have the same group, rows without words none."""
    if not LEAST_THRESHOLD <= threshold <= 1:
        raise ValueError(f"the threshold must lie between {LEAST_THRESHOLD} and 1, not {threshold}")
    spark = documents.sparkSession
    path = work_dir(spark, "shingle-nodes")
    shingle_nodes(documents, width, threshold).write.parquet(path)
    nodes = spark.read.parquet(path)

    members = selective_keys(nodes, threshold).checkpoint()
    cluster = clusters(members, nodes, block_nodes)
    sets = sets_of(cluster.select("node"), nodes, documents, width)
    block, again = (F.pmod(F.xxhash64("node", F.lit(turn)), "blocks") for turn in (0, 1))
    links = connections(cluster.select("node", "n_shingles", F.xxhash64("cluster", block, block).alias("unit")), sets, threshold)
    large = cluster.where("blocks > 1")
    if not large.isEmpty():
        # Dealt anew, the blocks' groups of near copies grow together before blocks meet in pairs.
        links = links.union(connections(large.select("node", "n_shingles", F.xxhash64("cluster", again, again).alias("unit")), sets, threshold))
        apart = still_apart(members, cluster, groups_of(links), block).checkpoint()
        links = links.union(connections(apart, sets, threshold))
    labelled = nodes.select("doc_id", "row_key", "node", "n_shingles").join(groups_of(links), "node", "left")
    return labelled.select("doc_id", "row_key", "n_shingles", F.coalesce("label", "node").alias("group"))


def similar_groups(documents: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5), block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents(doc_id, text)``.

    Two documents link when the Jaccard similarity of their sets of distinct ``width``-word
    shingles is at least ``threshold``; ``component_id`` is the smallest ``doc_id`` that links
    reach.  Texts are compared with A-Z as a-z.  A text of fewer words has all of them as its one
    shingle; null texts and texts without words have none and link with nothing.  Repeated rows
    are grouped like any copies, an empty table gives an empty result, and other columns are
    ignored.  ``block_nodes`` bounds how many texts a task compares at once, not the result.
    """
    rows = grouped_rows(documents, width, threshold, block_nodes)
    smallest = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """One row of each group of linked documents, the one with the smallest ``doc_id``.

    A null ``doc_id`` comes last, and different texts that share one are told apart.  Rows without
    words are no copies of each other and all stay.  An empty table gives an empty one.
    """
    rows = grouped_rows(documents, width, threshold, BLOCK_NODES).where("group is not null")
    kept = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("kept"))
    counted = rows.groupBy("group", "row_key").agg(F.count("*").alias("n")).join(kept, "group")
    leaving = counted.where("row_key != kept or n > 1").select(F.col("row_key").alias("_row_key"), (F.col("row_key") == F.col("kept")).alias("_one")).checkpoint()
    keyed = documents.withColumn("_row_key", row_key())
    repeated = keyed.join(leaving.where("_one"), "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return keyed.join(leaving, "_row_key", "left_anti").unionByName(repeated).drop("_row_key")
