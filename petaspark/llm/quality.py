"""Quality rules: text statistics and language-specific perplexity bands decide which documents stay.

The perplexity comes from a modified Kneser-Ney model that Spark counts over all documents.  A
document is rejected when it is much harder to predict than its language's usual documents
(symbol noise, broken text) or much easier (capitals only, endless repetition).  That model knows how
words are spelled; how usual their neighbourhoods are is judged by pairs of words, likewise counted
over all documents, which also finds real words in an order that makes no sense.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaspark.llm.perplexity import count_grams, fit_model, mean_log_loss, text_bytes
from petaspark.llm.text import utf8_texts
from petaspark.llm.word_pairs import word_pair_loss

SYMBOLS = b"#*$%&|<>"
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",n_bytes:bigint,log_loss:double>"

#: Half widths of the bands, in half interquartile ranges of the language's documents.  The upper one
#: is set on labelled documents, to catch the most junk for one good document in a hundred.
LOWER_WIDTH, UPPER_WIDTH = 4.5, 2.5
#: The same for word pairs.  Pairs found in many texts are no fault, as copies have them, so there is no lower one.
PAIR_WIDTH = 1.25
#: A document of this many bytes gets a band wider by the square root of two; shorter ones vary more.
SHORT_BYTES = 2000
#: Least half interquartile range in nats, for languages with few or equal documents.
LEAST_SPREAD, LEAST_PAIR_SPREAD = 0.01, 0.1


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, its first place included."""
    if len(words) < 4:
        return 0
    numbers: defaultdict = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-2] * len(numbers) + ids[1:-1], return_inverse=True)[1]
    _, window, times = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = np.zeros(len(words) + 2, bool)
    twice[2:-2] = times[window] > 1
    return int(np.count_nonzero(twice[2:] | twice[1:-1] | twice[:-2]))


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all zero for null."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def language_model(documents: DataFrame) -> tuple[list, int]:
    """The Kneser-Ney levels counted over all texts of ``documents``, and how many grams these have."""
    counts = count_grams(documents, "text").toArrow().sort_by("gram")
    grams, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
    return fit_model(grams, n), int(n.sum())


def text_statistics(documents: DataFrame, levels: list) -> Column:
    """A struct of ``COUNTS``, the bytes and the mean log loss a byte of the column ``text``."""
    model = documents.sparkSession.sparkContext.broadcast(levels)

    @F.arrow_udf(STATISTICS)
    def statistics(texts: pa.Array) -> pa.Array:
        counts = np.array([text_counts(t) for t in utf8_texts(texts)], np.int64).reshape(-1, len(COUNTS))
        data, starts = text_bytes(texts)
        loss = pa.array(mean_log_loss(model.value, data, starts), from_pandas=True)
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(np.diff(starts)), loss],
                                          [*COUNTS, "n_bytes", "log_loss"])

    return statistics.asNondeterministic()("text")


def language_group() -> Column:
    """The language code, or ``""`` for null and anything but two or three lower-case letters."""
    return F.when(F.col("lang").rlike("^[a-z]{2,3}$"), F.col("lang")).otherwise("")


def text_key() -> Column:
    """A hash that tells different texts apart; null and empty texts have one too."""
    return F.xxhash64("text")


def usual_range(scored: DataFrame, measure: str, least_spread: float) -> DataFrame:
    """``language`` with the middle and spread of a measure: at most 26**2 + 26**3 + 1 rows."""
    quartiles = F.percentile_approx(measure, [0.25, 0.5, 0.75], 10000)
    return (scored.groupBy("language").agg(quartiles.alias("q"))
            .select("language", F.struct(F.col("q")[1].alias("middle"),
                                         F.greatest((F.col("q")[2] - F.col("q")[0]) / 2, F.lit(least_spread)).alias("spread"))))


def judged_documents(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``text_key``, ``language``, ``statistics``, ``pair_loss`` and verdict.

    Documents too short for a perplexity pass that rule.
    """
    levels, n_bytes = language_model(documents)
    keyed = documents.select("doc_id", text_key().alias("text_key"), language_group().alias("language"), "text")
    statistics = keyed.select("doc_id", "text_key", "language", text_statistics(documents, levels).alias("statistics"))
    scored = statistics.join(word_pair_loss(keyed, n_bytes), "text_key", "left").checkpoint()
    spelling = usual_range(scored, "statistics.log_loss", LEAST_SPREAD).toDF("language", "spelling")
    pairs = usual_range(scored.dropDuplicates(["language", "text_key"]), "pair_loss", LEAST_PAIR_SPREAD).toDF("language", "pairs")

    def away(measure: str, band: str) -> Column:
        wider = F.sqrt(1 + SHORT_BYTES / F.greatest("statistics.n_bytes", F.lit(1)))
        return (F.col(measure) - F.col(f"{band}.middle")) / F.col(f"{band}.spread") / wider

    failed = (F.col("statistics.n_words") < 50) | (100 * F.col("statistics.n_repeat_words") > 50 * F.col("statistics.n_words"))
    usual = (F.coalesce(away("statistics.log_loss", "spelling").between(-LOWER_WIDTH, UPPER_WIDTH), F.lit(True))
             & F.coalesce(away("pair_loss", "pairs") <= PAIR_WIDTH, F.lit(True)))
    return (scored.join(F.broadcast(spelling), "language").join(F.broadcast(pairs), "language")
            .select(*scored.columns, failed.alias("base_failed"), (~failed & usual).alias("kept")))


def quality_report(documents: DataFrame) -> DataFrame:
    """One row a document: ``doc_id``, its counts, ``base_failed``, ``perplexity``, ``kept`` and ``pair_loss``.

    ``documents`` has ``doc_id``, ``lang`` and ``text``; further columns are ignored.  A null text
    counts as empty, and empty texts fail.  Repeated rows are judged alike, one row for each.  An
    empty table gives an empty result.
    """
    return judged_documents(documents).select("doc_id", *(F.col(f"statistics.{c}") for c in COUNTS), "base_failed",
                                              F.exp("statistics.log_loss").alias("perplexity"), "kept", "pair_loss")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the quality rules, with their columns as they are."""
    leaving = (judged_documents(documents).where("not kept")
               .select(F.col("text_key").alias("_text_key"), F.col("language").alias("_language")).distinct().checkpoint())
    keyed = documents.withColumns({"_text_key": text_key(), "_language": language_group()})
    return keyed.join(leaving, ["_text_key", "_language"], "left_anti").drop("_text_key", "_language")
