"""Benchmark passages in training texts, found with a distributed positional inverted index.

The index stores, for each batch of documents, the places of every word: postings, grouped by word.
A passage is looked up from its rarest word: each place of that word says where the passage would
have to start, and the postings of its next rarest words, moved by their offsets, rule places out
until a whole passage is left.  With some slack in the offsets the same search finds passages whose
words stand near their places.  The index is built once and serves any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from petaspark.llm.license_scan import scan_words
from petaspark.llm.text import utf8_texts

#: Words of a passage, and how far from its place a word may stand in a near match.
WIDTH, SLACK = 10, 2
#: Benchmark words that one pass over the index looks for, and places that are compared at once.
PASS_WORDS, PLACES = 2 ** 22, 2 ** 21
#: Bytes of text that are cut into words at once.
SLICE = 2 ** 22


class Postings(NamedTuple):
    """Distinct word hashes in order, where each one's places begin, all places, and where each document begins."""

    words: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    documents: np.ndarray


class Passages(NamedTuple):
    """Passages of one length, as rows of word hashes, and the items that each one stands in."""

    words: np.ndarray
    items: list[list[str]]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A hash for each word: runs of letters, digits and non-ASCII characters, A-Z taken as a-z."""
    text, parts, start = text or b"", [np.empty(0, np.uint64)], 0
    while start < len(text):
        end = start + SLICE
        if end < len(text):
            end = max(text.rfind(b" ", start, end), text.rfind(b"\n", start, end)) + 1 or len(text)
        words = scan_words(text[start:end])
        parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        start = end
    return np.concatenate(parts)


def index_documents(documents: DataFrame) -> DataFrame:
    """Postings of all words of ``documents(doc_id, text)``, one row for each batch of documents."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "documents", "words", "starts", "places"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [word_hashes(text) for text in utf8_texts(batch.column(2))]
            begins = np.cumsum([0, *map(len, hashes)])
            hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
            places = np.argsort(hashes, kind="stable")
            words, starts = np.unique(hashes[places], return_index=True)
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.record_batch([pa.ListArray.from_arrays(whole, batch.column(0)), pa.ListArray.from_arrays(whole, batch.column(1)),
                                   *(pa.array([a.tobytes()], pa.binary()) for a in (begins, words, np.append(starts, len(places)), places.astype(np.uint32)))],
                                  names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(index, f"row array<long>, doc_id array<{id_type}>, documents binary, words binary, starts binary, places binary")


def occurrences(postings: Postings, passages: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Passage numbers, documents, the places where passages start, and whether each word stands exactly in its place.

    Words may be up to ``slack`` off, counted from the passage's rarest word, but in the same document.
    """
    if not len(postings.words) or not len(passages):
        return
    terms = np.minimum(np.searchsorted(postings.words, passages), len(postings.words) - 1)
    known = np.flatnonzero((postings.words[terms] == passages).all(axis=1))
    terms = terms[known]
    counts = postings.starts[terms + 1] - postings.starts[terms]
    rarest_first = np.argsort(counts, axis=1, kind="stable")
    first = np.arange(len(known)), rarest_first[:, 0]
    total, size = np.cumsum(counts[first]), len(postings.places)
    keys = np.append(np.repeat(np.arange(len(postings.words)), np.diff(postings.starts)) * size + postings.places, np.iinfo(np.int64).max)

    def stands(passage: np.ndarray, document: np.ndarray, start: np.ndarray, offset: np.ndarray, slack: int) -> np.ndarray:
        """Whether the passage's word at ``offset`` has a place near where it should stand."""
        term, low, high = terms[passage, offset] * size, postings.documents[document], postings.documents[document + 1]
        at = np.searchsorted(keys, term + np.maximum(start + offset - slack, low))
        return keys[at] - term <= np.minimum(start + offset + slack, high - 1)

    begin = 0
    while begin < len(known):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PLACES)))
        n = counts[first][begin:end]
        passage = np.repeat(np.arange(begin, end), n)
        nth = np.arange(len(passage)) - np.repeat(np.cumsum(n) - n, n)
        place = postings.places[postings.starts[terms[first][passage]] + nth].astype(np.int64)
        document = np.searchsorted(postings.documents, place, "right") - 1
        start = place - first[1][passage]
        exact = np.ones(len(passage), bool)
        for k in range(1, passages.shape[1]):
            offset = rarest_first[passage, k]
            left = stands(passage, document, start, offset, slack)
            passage, document, start, offset, exact = (a[left] for a in (passage, document, start, offset, exact))
            exact &= stands(passage, document, start, offset, 0)
        yield known[passage], document, start, exact
        begin = end


def cut_passages(items: list[Row]) -> list[Passages]:
    """The distinct runs of ``WIDTH`` words of the items' hashes, or all words of a shorter item, by length."""
    found: dict[tuple, set[str]] = {}
    for item in items:
        words = np.frombuffer(item.words, np.uint64).tolist()
        for start in range(max(len(words) - WIDTH, 0) + 1) if words else ():
            found.setdefault(tuple(words[start:start + WIDTH]), set()).update(() if item.item_id is None else [item.item_id])
    lengths: dict[int, list] = {}
    for passage in found:
        lengths.setdefault(len(passage), []).append(passage)
    return [Passages(np.array(group, np.uint64), [sorted(found[p]) for p in group]) for group in lengths.values()]


def runs(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def search(index: DataFrame, passages: list[Passages], all_documents: bool) -> DataFrame:
    """What each document holds of the passages; documents without any only if ``all_documents``."""
    id_type = index.schema["doc_id"].dataType.elementType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                raw = {name: batch.column(name)[k].as_py() for name in ("words", "starts", "places", "documents")}
                kinds = {"words": np.uint64, "starts": np.int64, "places": np.uint32, "documents": np.int64}
                postings = Postings(**{name: np.frombuffer(value, kinds[name]) for name, value in raw.items()})
                begins, covered = postings.documents, np.zeros(len(postings.places), bool)
                items, near = ([set() for _ in begins[1:]] for _ in range(2))
                for group in passages:
                    length = group.words.shape[1]
                    for passage, document, start, exact in occurrences(postings, group.words, SLACK):
                        for offset in range(length):
                            covered[start[exact] + offset] = True
                        for p, d, e in np.unique(np.stack([passage, document, exact]), axis=1).T.tolist():
                            (items if e else near)[d].update(group.items[p])
                n_words = np.diff(begins)
                hits = np.diff(np.concatenate([[0], np.cumsum(covered)])[begins])
                chosen = [d for d in range(len(n_words)) if all_documents or hits[d] or near[d]]
                places = pa.array(chosen, pa.int64())
                yield pa.record_batch([
                    batch.column("row")[k].values.take(places), batch.column("doc_id")[k].values.take(places),
                    pa.array(n_words[chosen]), pa.array([sorted(items[d]) for d in chosen], pa.list_(pa.string())),
                    pa.array([sorted(near[d]) for d in chosen], pa.list_(pa.string())),
                    pa.array([runs(covered[begins[d]:begins[d + 1]]) if hits[d] else [] for d in chosen], run_type),
                ], ["row", "doc_id", "n_words", "items", "near_items", "runs"])

    return index.mapInArrow(find, f"row long, doc_id {id_type}, n_words long, items array<string>, near_items array<string>, "
                                  "runs array<struct<start:long,end:long>>")


def in_passes(benchmark: DataFrame) -> Iterator[list[Passages]]:
    """The passages of ``benchmark(item_id, text)`` in blocks of bounded size; one without passages if there are no items."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(text).tobytes() for text in utf8_texts(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(words, pa.binary())], ["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(hashed, "item_id string, words binary")
    block, size, passes = [], 0, 0
    for item in items.toLocalIterator():
        block.append(item)
        size += len(item.words) // 8
        if size >= PASS_WORDS:
            yield cut_passages(block)
            block, size, passes = [], 0, passes + 1
    if block or not passes:
        yield cut_passages(block)


def find_passages(index: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items, near_items, runs`` of every document in the index of ``index_documents``.

    ``runs(start, end)`` are the words inside any passage of ``benchmark(item_id, text)``, ``n_hit`` their number, ``items``
    the items that passages were found of, and ``near_items`` those found only with words up to ``SLACK`` places off.
    """
    found = None
    for passages in in_passes(benchmark):
        hits = search(index, passages, all_documents=found is None)
        found = hits if found is None else found.unionByName(hits)

    def together(name: str) -> Column:
        return F.flatten(F.collect_list(name))

    def add(so_far: Column, run: Column) -> Column:
        new = F.greatest(run["end"] - F.greatest(run["start"], so_far["end"]), F.lit(0))
        return F.struct(F.greatest(so_far["end"], run["end"]).alias("end"), (so_far["n"] + new).alias("n"))

    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                     F.array_sort(F.array_distinct(together("items"))).alias("items"),
                                     F.array_distinct(together("near_items")).alias("near_items"), F.array_sort(together("runs")).alias("runs"))
            .select("doc_id", "n_words", F.aggregate("runs", nothing, add, lambda end: end["n"]).alias("n_hit"), "items",
                    F.array_sort(F.array_except("near_items", "items")).alias("near_items"), "runs"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items`` of every row of ``documents(doc_id, text)``.

    ``items_sha256`` is the digest of the found items' ids, sorted as strings and joined by commas.  A passage is
    ten words in a row, or all words of a shorter item.  Null and empty texts have no words, and items
    without words are not found.  Items with a null id hit words but are not listed.  Repeated rows each have their row,
    repeated items count once, and no documents give no rows.
    """
    found = find_passages(index_documents(documents).checkpoint(), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
