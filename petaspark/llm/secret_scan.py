"""Secret scans: patterns of known secrets, and character Markov models for random strings.

All work on texts is built-in column functions.  The models are tables of how much likelier each
pair of characters is in random strings than in ordinary words, learned from labelled samples.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY, LONG_HEX = "AKIA[A-Z0-9]{12,}", "[0-9a-f]{32,}"
LEAST_ASSIGNED = 8
#: Strings that the models judge: long runs with a letter, so plain numbers are left alone.
CANDIDATE = "(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
ORDINARY_WORD = r"\b[A-Za-z_]{6,}\b"
KINDS = ["assign", "access", "hex", "random"]

#: Documents from whose strings the models learn, at most.
SAMPLE_DOCUMENTS = 500
#: Mean log-likelihood ratio a pair of characters from which a string counts as random.
LEAST_RATIO = 1.0
CODES = 128
#: Counts that a character's probability anywhere weighs against those after one character.
PRIOR = 8
NO_SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans ``start, kind, end`` in code points of the matches whose ``group`` has ``least`` characters.

    The pieces between matches and the matches themselves make up the text, so their lengths, added
    up in turn, are the matches' places.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.zip_with(F.zip_with(between, matches, lambda b, m: F.struct(F.length(b).alias("skip"), F.length(m).alias("size"))),
                         values, lambda x, v: F.struct(x["skip"].alias("skip"), x["size"].alias("size"), F.length(v).alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("found"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["skip"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + match["size"]).alias("end"))
        found = F.when(match["value"] >= least, F.array_append(done["found"], span)).otherwise(done["found"])
        return F.struct((begin + match["size"]).alias("at"), found.alias("found"))

    matched = F.filter(lengths, lambda x: x["size"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matched, start, add, lambda x: x["found"])).otherwise(F.array().cast(NO_SPANS))


def known_secrets(text: Column) -> Column:
    return F.concat(spans(text, ASSIGNMENT, "assign", 1, LEAST_ASSIGNED), spans(text, ACCESS_KEY, "access"), spans(text, LONG_HEX, "hex"))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """``sample, is_random``: strings of the first ``SAMPLE_DOCUMENTS`` documents that have text.

    Known secrets and digests of the texts in Base64 are random, words are ordinary.
    """
    def every(pattern: str) -> Column:
        return F.regexp_extract_all("text", F.lit(pattern), F.lit(0))

    digest = F.base64(F.unhex(F.sha2("text", 256)))
    rows = (documents.where("text > ''")
            .select(F.concat(every(LONG_HEX), every(ACCESS_KEY), F.array(digest)).alias("random"), every(ORDINARY_WORD).alias("ordinary"))
            .take(SAMPLE_DOCUMENTS))
    samples = [(s, True) for row in rows for s in row["random"]] + [(s, False) for row in rows for s in row["ordinary"]]
    return documents.sparkSession.createDataFrame(samples, "sample string, is_random boolean")


def pairs(string: Column) -> Column:
    """The string's neighbouring ASCII characters as numbers below ``CODES ** 2``."""
    codes = F.transform(F.split(string, "(?!^)"), F.ascii)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * CODES + b)


def fit_ratios(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of characters, random against ordinary strings.

    ``samples(sample, is_random)`` are ASCII strings.  The two Markov models give each character's
    probability after the one before, smoothed by its probability anywhere.  At most
    ``2 * CODES ** 2`` counts reach the driver.  Without samples of both kinds all ratios are 0.
    """
    counts = samples.where("length(sample) > 1").select("is_random", F.explode(pairs(F.col("sample"))).alias("pair")).groupBy("is_random", "pair").count()
    seen = {True: {}, False: {}}
    for is_random, pair, n in counts.collect():
        seen[is_random][pair] = n
    if not (seen[True] and seen[False]):
        return [0.0] * CODES**2

    def log_probabilities(known: dict[int, int]) -> list[float]:
        before, after = [0] * CODES, [0] * CODES
        for pair, n in known.items():
            before[pair // CODES] += n
            after[pair % CODES] += n
        alone = [(n + 1) / (sum(after) + 64) for n in after]
        return [log((known.get(a * CODES + b, 0) + PRIOR * alone[b]) / (before[a] + PRIOR)) for a in range(CODES) for b in range(CODES)]

    return [r - o for r, o in zip(log_probabilities(seen[True]), log_probabilities(seen[False]), strict=True)]


def random_strings(text: Column, ratios: list[float]) -> Column:
    """Spans of candidate strings that the models find likelier to be random."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    candidates = spans(text, CANDIDATE, "random")

    def ratio(span: Column) -> Column:
        found = pairs(F.substring(text, span["start"] + 1, span["end"] - span["start"]))
        return F.aggregate(found, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.size(found)

    return F.filter(candidates, lambda span: ratio(span) >= LEAST_RATIO)


def with_spans(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """``row``, the columns of ``documents``, and ``known`` and ``added`` spans in order of their start.

    The spans pass through a generator, since a projection above could otherwise compute them anew
    for each of its columns.
    """
    text = F.coalesce("text", F.lit(""))
    both = F.struct(F.array_sort(known_secrets(text)).alias("known"), random_strings(text, ratios).alias("random"))
    found = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.explode(F.array(both)).alias("f"))
    new = F.filter("f.random", lambda r: ~F.exists("f.known", lambda k: (k["start"] < r["end"]) & (k["end"] > r["start"])))
    return found.select("row", F.col("f.known").alias("known"), new.alias("added"))


def written(found: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` of every row of ``documents(doc_id, text)``.

    Spans are ``kind:start:end`` in code points, ordered by start.  ``base_sha256`` digests those
    that patterns find; ``spans`` also has the random strings that overlap none of them.  Null texts
    count as empty and have no spans; repeated rows each have theirs.
    """
    scanned = with_spans(documents.select("doc_id", "text"), fit_ratios(labelled_samples(documents)))
    kinds = F.transform("known", lambda s: s["kind"])
    numbers = [F.size(F.filter(kinds, F.lit(i).__eq__)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    return scanned.select("row.doc_id", *numbers,
                          F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                          written(F.array_sort(F.concat("known", "added"))).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, counts anew."""
    scanned = with_spans(documents, fit_ratios(labelled_samples(documents)))
    text, found = F.col("row.text"), F.array_sort(F.concat("known", "added"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        inside = span["start"] < done["at"]
        skipped = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(inside, done["out"]).otherwise(skipped).alias("out"))

    clean = F.aggregate(found, start, replace, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
    new = scanned.select("row", F.explode(F.array(F.when(F.size(found) > 0, clean).otherwise(text))).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(documents.schema["n_chars"].dataType) if "n_chars" in documents.columns else None}
    return new.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
