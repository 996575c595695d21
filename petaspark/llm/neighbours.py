"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors into binary codes whose Hamming distance follows the
Euclidean one.  A code is cut into bytes, each with an index of its own.  Codes within a radius r
of a query's must agree with it up to r / bytes bits in at least one byte, so probing every index
that far finds them all; their vectors are then compared exactly.

Queries and vectors meet in blocks of bounded size, one row for each pair of blocks, and only the
nearest of each pair of blocks are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_VECTORS = 4096
SAMPLE_QUERIES = 256
MOST_BITS = 64
#: Part of the sample's true neighbours that the radius must reach.
SAMPLE_RECALL = 0.97
ROTATION_STEPS = 30
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 256
LANES = 64

Coder = tuple[np.ndarray, np.ndarray, int]


def codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of code bytes a vector."""
    return np.packbits((vectors - mean) @ rotation > 0, axis=1)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(1))


def fit_coder(sample: np.ndarray, k: int) -> Coder:
    """Mean, rotation and search radius from sample vectors.

    The vectors' principal axes are rotated until the signs of the coordinates lie closest to the
    coordinates themselves (iterative quantization).  The radius is the smallest that holds
    ``SAMPLE_RECALL`` of the ``k`` nearest within the sample; in more vectors neighbours are nearer.
    """
    mean = sample.mean(0)
    axes = np.linalg.eigh(np.cov(sample - mean, rowvar=False).reshape(len(mean), -1))[1][:, ::-1][:, :MOST_BITS]
    projected = (sample - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    rotation = axes @ turn
    code = codes(sample, mean, rotation)
    apart = [np.bitwise_count(code[np.argsort(distances(sample, sample[i]), kind="stable")[1:k + 1]] ^ code[i]).sum(1)
             for i in range(min(len(sample), SAMPLE_QUERIES))]
    return mean, rotation, int(np.quantile(np.concatenate(apart), SAMPLE_RECALL, method="higher")) if len(sample) > 1 else 0


class ByteIndexes:
    """For each byte of the codes, the rows in order of that byte and where each value's rows begin."""

    def __init__(self, code: np.ndarray) -> None:
        self.code = code
        self.rows = np.argsort(code, axis=0, kind="stable")
        self.begins = np.array([np.searchsorted(np.sort(column), np.arange(257)) for column in code.T])

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from the query's in at most ``radius`` bits."""
        reach = radius // len(query)
        met = np.zeros(len(self.code), bool)
        for rows, begins, byte in zip(self.rows.T, self.begins, query, strict=True):
            probed = np.repeat(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ byte) <= reach, np.diff(begins))
            met[rows[probed]] = True
        found = np.flatnonzero(met)
        return found[np.bitwise_count(self.code[found] ^ query).sum(1) <= radius]


def block_arrays(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids and vectors of a block."""
    values = block.values
    return (values.field("row").to_numpy(), values.field("id").to_numpy(),
            values.field("vector").flatten().to_numpy().reshape(len(values), -1))


def nearest_in_blocks(pairs: DataFrame, coder: Coder, k: int) -> DataFrame:
    """The ``k`` nearest of every pair's vectors for each of its queries."""
    shared = pairs.sparkSession.sparkContext.broadcast(coder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, rotation, radius = shared.value
        for batch in batches:
            for block, asked in zip(batch["vectors"], batch["queries"], strict=True):
                (numbers, ids, vectors), (query_rows, query_ids, queries) = block_arrays(block), block_arrays(asked)
                index, found = ByteIndexes(codes(vectors, mean, rotation)), []
                for query_row, query_id, query, code in zip(query_rows, query_ids, queries, codes(queries, mean, rotation), strict=True):
                    rows = index.within(code, radius)
                    if len(rows) <= k:  # too few near ones, perhaps with the query itself: take all
                        rows = np.arange(len(ids))
                    rows = rows[numbers[rows] != query_row]
                    score = distances(vectors[rows], query)
                    best = np.lexsort((ids[rows], score))[:k]
                    found.append((np.full(len(best), query_row), np.full(len(best), query_id), ids[rows][best], score[best]))
                columns = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.record_batch(list(map(pa.array, columns)), ["query_row", "query_id", "vec_id", "score"])

    return pairs.select("vectors", "queries").mapInArrow(search, "query_row long, query_id long, vec_id long, score double")


def in_blocks(vectors: DataFrame, size: int, n: int, name: str) -> DataFrame:
    """``vectors(row, vec_id, vector)`` packed into rows of about ``size``, dealt by the hash of their row numbers."""
    block = F.pmod(F.xxhash64("row"), F.lit(ceil(n / size)))
    return vectors.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct("row", F.col("vec_id").alias("id"), "vector")).alias(name))


def nearest_neighbours(embeddings: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row that ``is_query`` selects.

    ``embeddings(vec_id, embedding)``; ``score`` is the Euclidean distance, ties go to the smaller
    ``vec_id``, and a query is no neighbour of its own.  Vectors that are null or zero, hold null or
    non-finite components, or have another length than most take no part, nor do rows without a
    ``vec_id``.  Rows that share one are rows like others, also as each other's neighbours.  With
    fewer than ``k`` other vectors all are returned; an empty table or a single vector gives no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    valid = (embeddings.where("vec_id is not null").where(usable).select("vec_id", vector.alias("vector"))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None or lengths["count"] < 2:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, n = lengths
    valid = valid.where(F.size("vector") == length)
    sample = valid.where(F.pmod(F.xxhash64("row", F.lit("sample")), F.lit(ceil(n / SAMPLE_VECTORS))) == 0).select("vector").limit(2 * SAMPLE_VECTORS)
    coder = fit_coder(np.array(sample.toArrow()["vector"].to_pylist() or valid.select("vector").first(), float).reshape(-1, length), k)

    queries = valid.where(is_query)
    lanes = F.sequence(F.lit(0), F.lit(LANES - 1))
    asked = in_blocks(queries, BLOCK_QUERIES, max(1, queries.count()), "queries").withColumn("lane", F.explode(lanes))
    index = in_blocks(valid, BLOCK_VECTORS, n, "vectors").withColumn("lane", (F.col("vectors_block") % LANES).cast("int"))
    # Once in every lane, the queries are far larger than Spark expects, too large to broadcast.
    found = nearest_in_blocks(index.join(asked.hint("merge"), "lane"), coder, k)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
