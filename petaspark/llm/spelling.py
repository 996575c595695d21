"""Spelling variants: words one edit apart, grouped under the spelling that the corpus uses most.

Pivotal grams find the pairs.  Each word's two-letter grams are ordered by how many words have them,
rarest first.  Its first three grams in that order are its prefix; two disjoint ones of them are its
pivots.  An edit touches one pivot at most, so of two words one edit apart, one has a pivot that is a
gram of the other's prefix.

The edit lies on one side of that gram.  On the other side both words are equal and the gram stands
equally far from the end: that is the position limit.  Of the edited side, either its first or its
last half is equal too.  Grams are therefore joined together with these equal parts, which keeps
groups small even where many words share a gram, and every pair found is verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from heapq import nsmallest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from xxhash import xxh3_64_intdigest

from petaspark.llm.text import utf8_texts

#: Least code points and occurrences of a word.
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: A word's form is used so many times as often as the word.
FORM_RATIO = 10
#: Letters of a gram, and grams of which one edit leaves two disjoint ones.
GRAM, PREFIX = 2, 3
#: An edit adds so many grams; if they equal the prefix's last one, the place of another such one moves by that.
ADDED = 2
#: Added to the rank of a prefix's last gram in rows of grams that are no pivots; there are fewer grams.
NO_PIVOT = 2 ** 30
#: Runs of letters long enough for a word, once A-Z are taken as a-z.
WORD = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n`` of all texts; each batch of texts is counted before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for text in utf8_texts(batch.column(0)):
                if text:
                    total.update(WORD.findall(text.lower().decode()))
            yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """The place of each gram in the order of how many words have it; there are no more than pairs of letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                total.update({word[i:i + GRAM] for i in range(len(word) - 1)})
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["gram", "n"])

    counts = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram: rank for rank, row in enumerate(sorted(counts.collect(), key=lambda row: (row.n, row.gram)))}


def choose_pivots(grams: list[tuple[int, int]]) -> set[int]:
    """Starts of the two disjoint grams of least total rank among ``(start, rank)``.

    From left to right, each gram is paired with the lightest one that ends before it starts.
    """
    waiting, lightest, best = deque(), (math.inf, -1), (math.inf, -1, -1)
    for start, rank in sorted(grams):
        while waiting and waiting[0][1] + GRAM <= start:
            lightest = min(lightest, waiting.popleft())
        best = min(best, (lightest[0] + rank, lightest[1], start))
        waiting.append((rank, start))
    return set(best[1:])


def equal_parts(word: str, start: int) -> list[int]:
    """Hashes of what a word one edit away would share with this one if it has the gram at ``start`` too.

    Beyond the gram, the shorter of the two goes on for as many letters as this one or one less, and one half of them is equal.
    """
    keys = []
    for side, text, before in (("a", word, start), ("b", word[::-1], len(word) - GRAM - start)):
        end = before + GRAM
        beyond = len(word) - end
        for shorter in (beyond, beyond - 1) if beyond else (0,):
            half = shorter // 2
            keys.append(xxh3_64_intdigest(f"{side}{before},{shorter},{text[:end + half]}") - 2 ** 63)
            keys.append(xxh3_64_intdigest(f"{side}{before},{shorter},{text[:end]},{text[end + beyond - shorter + half:]}") - 2 ** 63)
    return keys


def odd_letters(word: str) -> int:
    """A bit for each letter that the word has an odd number of times; an edit changes two at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word of the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    place = next((i for i, letter in enumerate(a) if letter != b[i]), len(a))
    return a[place + (len(a) == len(b)):] == b[place + 1:]


@F.arrow_udf(BooleanType())
def verified(words: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(map(one_edit_apart, words.to_pylist(), others.to_pylist()), pa.bool_())


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of words exactly one edit apart, in both directions."""
    ranks = gram_ranks(words)
    fields = {"word": pa.string(), "n": pa.int64(), "letters": pa.int64(), "reach": pa.int32(), "keys": pa.list_(pa.int64())}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = nsmallest(PREFIX + ADDED, ((ranks[word[i:i + GRAM]], i) for i in range(len(word) - 1)))
                last, letters = grams[PREFIX - 1][0], odd_letters(word)
                pivots = choose_pivots([(start, rank) for rank, start in grams[:PREFIX]])
                rows += [(word, n, letters, last if start in pivots else last + NO_PIVOT, equal_parts(word, start))
                         for rank, start in grams if rank <= last]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), fields.values())], list(fields))

    grams = (words.mapInArrow(index, "word string, n long, letters long, reach int, keys array<long>")
             .select("word", "n", "letters", "reach", F.explode("keys").alias("key")).repartition("key"))
    pivots = grams.select("key", *(F.col(c).alias(f"near_{c}") for c in ("word", "n", "letters", "reach")))
    # No filter tells the pivots from the other grams, so that both sides of the join read the same shuffle.
    last = F.col("reach") % NO_PIVOT
    first = (F.col("near_reach") < last) | (F.col("near_reach") == last) & (F.col("near_word") < F.col("word"))
    pairs = (grams.join(pivots, "key")
             .where(first & (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)).where(verified("word", "near_word")))
    both = F.array(F.struct("word", F.col("near_word").alias("near"), "near_n"),
                   F.struct(F.col("near_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both)).repartition("word").distinct()


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in ``documents(text)``.

    Words are runs of Latin letters with A-Z taken as a-z, of at least 7 letters and 2 occurrences ``n``.
    ``n_near`` words differ from the word by one inserted, deleted or replaced letter.  The most frequent of them, of
    equals the first in code-point order, is its ``form`` if it is used at least 10 times as often; else that
    is null.  ``root`` is where the forms lead, the word itself without one.  Null and empty texts have no words,
    repeated rows count each time, and no rows give no rows.
    """
    words = count_words(documents).checkpoint()
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")))
    often = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = (words.join(near, "word", "left")
             .select("word", F.when(often, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(often, F.col("form_n")).alias("form_n")).checkpoint())
    links = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next")).checkpoint()
    rows = found.withColumn("root", F.coalesce("form", "word"))
    # Each form is used ten times as often as the one before, so the way ends after a few steps.
    most = found.agg(F.max("form_n")).first()[0] or 1
    for _ in range(int(math.log(most, FORM_RATIO))):
        rows = rows.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rows.select("word", "form", "root", "n", "n_near", "form_n")
