"""URL filters: host-suffix and path-prefix rules looked up by hash prefix, then confirmed.

A URL's host and path are expanded into the expressions that a rule could have, as lists of unsafe
sites are looked up.  Expressions join the rules on a short hash prefix, which keeps the join key
small; the full digest confirms each match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffixes(host: Column, most: Column) -> Column:
    """The host's last one to ``most`` labels, shorter ones first, and the whole host at most."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), most)),
                       lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))


def prefixes(path: Column, most: Column) -> Column:
    """The path up to each of its first ``most`` slashes; none if it has no slash."""
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    wanted = F.when(slashes > 0, F.sequence(F.lit(1), F.least(slashes, most))).otherwise(F.array().cast("array<int>"))
    return F.transform(wanted, lambda n: F.concat(F.array_join(F.slice(F.split(path, "/"), 1, n), "/"), F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains if the URL's path starts
    with the rule's, which must begin and end with ``/``.  The longest rule wins, then the one with the longer
    host; of equal rules that disagree, ``block``.  Where no rule fits, as for null URLs and those
    without ``://``, ``rule`` is null and the verdict ``otherwise``.
    Each distinct pair of host and the part of the path that rules can reach is looked up once.
    Expansion stops at the rules' own depth, beyond which nothing can match.
    """
    text = F.concat("host", "path")
    depth = F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))
    wrong = rules.where("not (path like '/%' and path like '%/') or host is null or path is null").count()
    if wrong:
        raise ValueError(f"{wrong} rules lack a host or a path that begins and ends with /")
    labels, slashes = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)),
                                F.coalesce(F.max(depth), F.lit(1))).first()
    digests = (rules.groupBy(text.alias("rule")).agg(F.max("verdict").alias("rule_verdict"), F.max(F.length("host")).alias("host_length"))
               .withColumn("digest", F.sha2("rule", 256))
               .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    reach = F.when(F.col("path").startswith("/"), F.element_at(prefixes(F.col("path"), F.lit(slashes)), -1)).otherwise("")
    urls = urls.withColumn("reach", reach)
    expressions = (urls.where("reach != ''").select("host", "reach").distinct()
                   .withColumn("suffix", F.explode(suffixes(F.col("host"), F.lit(labels))))
                   .withColumn("start", F.explode(prefixes(F.col("reach"), F.lit(slashes))))
                   .withColumn("wanted", F.sha2(F.concat("suffix", "start"), 256))
                   .withColumn("prefix", F.substring("wanted", 1, PREFIX_DIGITS)))
    best = F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), "host_length", "rule_verdict"))
    hits = (expressions.join(digests, "prefix").where("wanted = digest")
            .groupBy("host", "reach").agg(best.alias("best")))
    return (urls.join(hits, ["host", "reach"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict")))
