"""Groups of near copies against all pairs compared one by one, on texts made up for the tests."""

import random
from fractions import Fraction

import numpy as np

from pyspark.sql import functions as F

from petaspark.llm.jaccard_join import is_marked, row_marks, similar_groups, still_apart, without_near_copies


def shingles(text, width):
    words = text.lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force_groups(texts, width, threshold):
    sets, group = [shingles(t or "", width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def edited(draw, words, edits):
    words = list(words)
    for at in draw.sample(range(len(words)), edits):
        words[at] = f"new{draw.random()}"
    return " ".join(words)


def near_copies():
    """Copies of three texts with few to many words changed: linked, chained, and just under the threshold."""
    draw = random.Random(5)
    texts = [None, "", "one", "One", "two words"]
    for length, edits in ((60, (0, 3)), (200, (2, 4)), (400, (6, 9))):
        base = [f"w{draw.randrange(10_000)}" for _ in range(length)]
        texts += [edited(draw, base, draw.randint(*edits)) for _ in range(60)]
    draw.shuffle(texts)
    return texts


def test_groups_are_those_of_all_pairs_whatever_the_blocks(spark):
    texts, threshold = near_copies(), Fraction(85, 100)
    expected = brute_force_groups(texts, 4, threshold)
    assert 20 < len(set(expected)) < len(texts) - 20
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for block_nodes in (7, 2048):
        groups = {r.doc_id: r.component_id for r in similar_groups(table, 4, threshold, block_nodes).collect()}
        assert [groups[i] for i in range(len(texts))] == expected


def test_rows_without_or_with_equal_ids_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (3, None), (3, None), (None, "")]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (None, texts[0]), (1, texts[1]), (1, texts[2]), (None, texts[3]), (3, None), (3, None), (None, "")]))


def test_marks_of_wanted_rows_do_not_grow_with_them(spark):
    few, many = (spark.range(-n, n).selectExpr("xxhash64(id) row_key") for n in (5, 50_000))
    marks, more = row_marks(few), row_marks(many)
    assert marks.nbytes == more.nbytes == 2**23
    few, many = (np.array([r.row_key for r in rows.collect()]) for rows in (few, many))
    assert is_marked(marks, few).all() and is_marked(more, many).all()
    assert is_marked(marks, many).sum() < 20 and not is_marked(more, many + 1).all()


def joined_rows(plan, key):
    """The rows that the joins by ``key`` made in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return joined_rows(plan.executedPlan(), key)
    if plan.nodeName().endswith("QueryStage"):
        return joined_rows(plan.plan(), key)
    children = plan.children()
    rows = sum(joined_rows(children.apply(i), key) for i in range(children.size()))
    if "Join" in plan.nodeName() and plan.leftKeys().mkString().startswith(f"{key}#"):
        rows += plan.metrics().apply("numOutputRows").value()
    return rows


def test_texts_of_a_large_cluster_meet_it_once_not_once_a_fragment(spark):
    n, fragments = 200, 30
    nodes = spark.range(n).withColumnRenamed("id", "node")
    members = nodes.join(spark.range(fragments).withColumnRenamed("id", "key"))
    cluster = nodes.select("node", F.lit(40).alias("n_shingles"), F.lit(0).alias("cluster"), F.lit(2).alias("blocks"))
    apart = still_apart(members, cluster, nodes.selectExpr("node", "node div 2 label"), F.col("node") % 2)
    assert len({(r.node, r.unit) for r in apart.collect()}) == apart.count() == n
    assert 0 < joined_rows(apart._jdf.queryExecution().executedPlan(), "node") <= 4 * n
