"""Packing documents into sequences of equal length with little padding.

Each document's tokens are cut into full sequences and, after them, shorter pieces.  The pieces are
dealt into bounded groups, and Karmarkar-Karp differencing spreads each group over near-equal
sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.llm.differencing import windows_within
from petaspark.llm.text import utf8_texts
from petaspark.llm.tokens import text_encoder, tokenizer_json

SEQUENCE_TOKENS = 2048
END_ID = np.uint32(1)
#: The part of a document after its last full sequence is cut into pieces of this many tokens and a rest.
PIECE_TOKENS = 512
#: Sequences that one group of pieces fills, about.
GROUP_SEQUENCES = 128
PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def piece_starts(n_tokens: int) -> np.ndarray:
    full = n_tokens // SEQUENCE_TOKENS * SEQUENCE_TOKENS
    return np.concatenate([np.arange(0, full, SEQUENCE_TOKENS), np.arange(full, n_tokens, PIECE_TOKENS)])


def document_pieces(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``PIECE`` of every piece; each id of a document lies in exactly one."""
    tokenizer = documents.sparkSession.sparkContext.broadcast(definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer.value)
        for batch in batches:
            rows, document = [], []
            for row, text in enumerate(utf8_texts(batch["text"])):
                ids = encode(text or b"") + END_ID.tobytes()
                starts = piece_starts(len(ids) // 4).tolist()
                rows += [(a, b - a, crc32(ids[4 * a:4 * b]), len(ids) // 4)
                         for a, b in zip(starts, [*starts[1:], len(ids) // 4], strict=True)]
                document += [row] * len(starts)
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch["doc_id"].take(pa.array(document, pa.int64())), *map(pa.array, columns)],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pieces, f"doc_id {doc_id}, {PIECE}")


def packed_group(rows: pa.Table) -> pa.Table:
    """Give each of a group's pieces its sequence and its offset there."""
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids_crc32")])
    length, part = rows["length"].to_numpy(), rows["part"].to_numpy()
    full = length == SEQUENCE_TOKENS
    window = np.cumsum(full) - 1
    if not full.all():
        window[~full] = full.sum() + windows_within(length[~full], SEQUENCE_TOKENS)
    offset = pd.Series(length).groupby(window).cumsum().to_numpy() - length
    return (rows.drop_columns("part").append_column("sequence_id", pa.array(part * 2**32 + window))
            .append_column("offset", pa.array(offset)))


def pack_documents(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of ``documents(doc_id, text)`` lies in sequences of at most 2048 tokens.

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: the piece's ids begin at
    ``start`` of its document and at ``offset`` of the sequence.  ``doc_tokens`` counts the closing
    id, so null and empty texts have one token.  Repeated rows are packed each on their own and
    dealt to groups like others, and a null ``doc_id`` stays null.  An empty table gives no pieces.
    """
    pieces = document_pieces(documents, tokenizer_json(tokenizer_folder)).checkpoint()
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = max(1, round(total / SEQUENCE_TOKENS / GROUP_SEQUENCES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups)))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("part").applyInArrow(packed_group, f"{kept}, sequence_id long, offset long")
