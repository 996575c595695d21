"""The manifest against trees that are hashed level by level in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from petaspark.llm import merkle
from petaspark.llm.merkle import audit_documents

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for each node the digests beside it from its level upwards."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 3 * 3:k // 3 * 3 + 3]
            ways[i].append((run[:k % 3], run[k % 3 + 1:]))
            at[i] = k // 3
        nodes = [digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_audit(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    trees = {}
    for source, members in sources.items():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]), leaf(r, r[5])))
        trees[source] = plain_tree([leaf(r, r[4]) for r in members])
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = plain_tree([trees[s][0] for s in order])
    out = []
    for source, top in zip(order, tops):
        subroot, ways = trees[source]
        for row, way in zip(sources[source], ways):
            folded = leaf(row, row[5])
            for left, right in way + top:
                folded = digest("".join([*left, folded, *right]))
            proof = digest("".join("".join(left + right) for left, right in way + top))
            out.append((row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, merkle.LEVELS])
def test_same_digests_as_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.FANOUT ** levels)
    rows = [(i, f"s{i % 3 if i % 2 else 0}", "en", i, f"é{i}\n", f"é{i}" if i % 4 == 0 else f"é{i}\n", "x", "y") for i in range(60)]
    rows += [(500, None, None, None, None, None, "x", "y"), (501, "", "", 0, "", "", "x", "y"), (502, "ß", "de", 1, "x" * 100_000, "x", "x", "y"),
             (None, "s0", "en", 1, "a", "a", "x", "y"), rows[0], rows[0]]
    got = sorted((tuple(r) for r in audit_documents(spark.createDataFrame(rows, COLUMNS), "received").collect()), key=str)
    assert got == plain_audit(rows)
    assert {r[0] for r in got if not r[-1]} == {*range(0, 60, 4), 502}


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_rows(spark, n):
    rows = [(i, "s", "en", 1, "a", "a", "x", "y") for i in range(n)]
    audit = audit_documents(spark.createDataFrame(rows, COLUMNS))
    assert sorted((tuple(r) for r in audit.collect()), key=str) == (plain_audit(rows) if n else [])


def test_many_small_sources(spark):
    rows = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.expr("id div 2")).alias("source"), F.lit("en").alias("lang"),
                                   F.lit(1).cast("long").alias("n_chars"), F.lit("a").alias("text"), F.lit("a").alias("received"))
    assert sorted((tuple(r) for r in audit_documents(rows).collect()), key=str) == plain_audit([tuple(r) for r in rows.collect()])
