"""How usual the word pairs of each text are in the other texts of a corpus, counted by Spark.

Words in an order that makes no sense form pairs that hardly any other text has.  The table of pairs
grows with the corpus, so it is never in one place: pairs are known by hashes, which are dealt over
groups, and each group is counted and looked up in a task of its own.  A text's sums are added up last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.llm.text import shingle_set, utf8_texts

#: Pairs that a task holds before it deals them out.
BLOCK_PAIRS = 1 << 22
#: Bytes of text whose pairs make up one group.  Within a group 32 bits tell pairs apart.
GROUP_BYTES = 1 << 29
LEAST_GROUPS = 16
DEALT = {"texts": np.int64, "sizes": np.uint32, "pairs": np.uint32}


def dealt_pairs(keys: list[int], sets: list[np.ndarray], groups: int) -> pa.RecordBatch:
    """A row for each group: the texts with pairs there, how many each has, and these pairs."""
    pairs, text = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    group = (pairs % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    rows = []
    for places in np.split(order, np.cumsum(np.bincount(group, minlength=groups))[:-1]):
        found, sizes = np.unique(text[places], return_counts=True)
        values = np.array(keys, np.int64)[found], sizes, pairs[places] >> np.uint64(32)
        rows.append([v.astype(t).tobytes() for v, t in zip(values, DEALT.values())])
    return pa.record_batch([pa.array(range(groups), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                           ["group", *DEALT])


def pair_losses(group: pa.Table) -> pa.Table:
    """Each text's summed loss over its pairs in the group; equal texts count as one."""
    blocks = [[np.frombuffer(v.as_buffer(), t) for v, t in zip(row, DEALT.values())] for row in zip(*(group[c] for c in DEALT))]
    texts, first = np.unique(np.concatenate([b[0] for b in blocks]), return_index=True)
    new = np.zeros(sum(len(b[0]) for b in blocks), bool)
    new[first] = True
    news = np.split(new, np.cumsum([len(b[0]) for b in blocks])[:-1])
    blocks = [(t[n], s[n], p[np.repeat(n, s)]) for (t, s, p), n in zip(blocks, news)]
    known, holders = np.unique(np.concatenate([b[2] for b in blocks]), return_counts=True)
    loss = -np.log(holders - 0.5)
    sums = [np.bincount(np.repeat(np.arange(len(t)), s), loss[np.searchsorted(known, p)], len(t)) for t, s, p in blocks]
    return pa.table({"text_key": np.concatenate([b[0] for b in blocks]), "loss": np.concatenate(sums).astype(np.float32),
                     "n": np.concatenate([b[1] for b in blocks]).astype(np.int32)})


def word_pair_loss(texts: DataFrame, n_bytes: int) -> DataFrame:
    """``text_key long, pair_loss double``: one row for each different text with words.

    ``texts`` has ``text_key``, equal for equal texts only, and ``text``; ``n_bytes`` is about their
    size.  The loss is the mean over the text's distinct word pairs of ``-log(k + 0.5)``, where ``k``
    other texts have the pair too.
    """
    groups = max(LEAST_GROUPS, n_bytes // GROUP_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                keys.append(key)
                sets.append(shingle_set(text, 2))
                held += len(sets[-1])
                if held >= BLOCK_PAIRS:
                    yield dealt_pairs(keys, sets, groups)
                    keys, sets, held = [], [], 0
        if held:
            yield dealt_pairs(keys, sets, groups)

    dealt = texts.select("text_key", "text").mapInArrow(deal, "group int, texts binary, sizes binary, pairs binary")
    losses = dealt.groupBy("group").applyInArrow(pair_losses, "text_key long, loss float, n int")
    # Rounded, as the order in which floating-point numbers are added up varies.
    return losses.groupBy("text_key").agg(F.round(F.sum("loss") / F.sum("n"), 9).alias("pair_loss"))
