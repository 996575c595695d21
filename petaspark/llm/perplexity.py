"""A modified Kneser-Ney model over the bytes of a corpus, counted by Spark.

An n-gram is kept as one integer made of its bytes, most significant first, so its context is the
integer without the last byte and its lower-order gram the one without the first.  With three
bytes there are at most 2**24 grams, which bounds what is collected and broadcast whatever the
size of the corpus; real text uses well under a hundredth of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
CHUNK_BYTES = 1 << 21


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each text starts, with the end at last."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def gram_ids(data: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The gram that starts at each byte; the last ``order - 1`` bytes start none."""
    n = max(0, len(data) - order + 1)
    ids = np.zeros(n, np.int32)
    for k in range(order):
        ids = (ids << 8) | data[k:k + n]
    return ids


def gram_slices(data: np.ndarray, order: int = ORDER) -> Iterator[tuple[int, np.ndarray]]:
    """The grams of all texts in slices of bounded size, each with the place where it starts."""
    for at in range(0, len(data) - order + 1, CHUNK_BYTES):
        yield at, gram_ids(data[at:at + CHUNK_BYTES + order - 1], order)


def count_grams(texts: DataFrame, column: str, order: int = ORDER) -> DataFrame:
    """``gram int, n long``: how often each byte gram occurs in all texts; grams never span texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 8 * order, np.int64)
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            # Grams that begin in one text and end in the next.
            astray = np.unique([starts[1:-1] - k for k in range(1, order)])
            for at, ids in gram_slices(data, order):
                here = astray[np.searchsorted(astray, at):np.searchsorted(astray, at + len(ids))]
                grams, n = np.unique(np.delete(ids, here - at), return_counts=True)
                total[grams] += n
        grams = np.flatnonzero(total)
        yield pa.record_batch({"gram": grams.astype(np.int32), "n": total[grams]})

    counted = texts.select(column).mapInArrow(count, "gram int, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """The three Kneser-Ney discounts for grams seen once, twice and more often.

    Corpora too small to hold grams of all four lowest counts use half, one and one and a half.
    """
    n1, n2, n3, n4 = (np.count_nonzero(counts == k) for k in (1, 2, 3, 4))
    if not min(n1, n2, n3, n4):
        return np.array([0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                   [0.1, 0.1, 0.1], [0.9, 1.9, 2.9])


#: One order of the model: its sorted grams with their log probabilities, and the sorted contexts
#: with the log weights of what follows them unseen.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fit_model(grams: np.ndarray, counts: np.ndarray, order: int = ORDER) -> list[Level]:
    """The interpolated model from the highest order's counts; the levels come lowest order first."""
    by_order = [(grams, counts)]
    for k in range(order - 1, 0, -1):
        by_order.append(np.unique(by_order[-1][0] & ((1 << 8 * k) - 1), return_counts=True))
    levels: list[Level] = []
    for k, (keys, seen) in enumerate(reversed(by_order), 1):
        cut = discounts(seen)[np.minimum(seen, 3) - 1]
        contexts, context = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(context, seen)
        weight = np.bincount(context, cut) / total
        lower = 1 / 256
        if levels:
            below, log_p = levels[-1][:2]
            lower = np.exp(log_p[np.searchsorted(below, keys & ((1 << 8 * (k - 1)) - 1))])
        p = (seen - cut) / total[context] + weight[context] * lower
        levels.append((keys, np.log(p).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
    return levels


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value at each wanted key of the sorted ``keys``; NaN where it is missing."""
    if not len(keys):
        return np.full(len(wanted), np.nan, np.float32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.float32(np.nan))


def log_probabilities(levels: list[Level], ids: np.ndarray) -> np.ndarray:
    """Natural log probability of each gram's last byte after the bytes before it."""
    if not levels:
        return np.full(len(ids), -np.log(256), np.float32)
    grams, log_p, contexts, log_weight = levels[-1]
    out = looked_up(grams, log_p, ids)
    unseen = np.isnan(out)
    if unseen.any():
        rest = ids[unseen]
        shorter = log_probabilities(levels[:-1], rest & ((1 << 8 * (len(levels) - 1)) - 1))
        out[unseen] = np.nan_to_num(looked_up(contexts, log_weight, rest >> 8)) + shorter
    return out


def mean_log_loss(levels: list[Level], data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's mean negative log probability a byte; NaN for texts shorter than a gram."""
    order = len(levels)
    sums, sizes = np.zeros(len(starts) - 1), np.maximum(np.diff(starts) - order + 1, 0)
    ends = starts[:-1] + sizes
    for at, ids in gram_slices(data, order):
        running = np.concatenate([[0], np.cumsum(log_probabilities(levels, ids), dtype=np.float64)])
        first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts[:-1], at + len(ids))
        here = slice(max(first, 0), last)
        low, high = (np.clip(edge[here] - at, 0, len(ids)) for edge in (starts[:-1], ends))
        sums[here] -= running[high] - running[low]
    return np.divide(sums, sizes, out=np.full(len(sums), np.nan), where=sizes > 0)
