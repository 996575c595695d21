"""Rows with missing, repeated or very large identifiers keep their place in neighbours and packing."""

import numpy as np

from petaspark.llm.neighbours import nearest_neighbours
from petaspark.llm.packing import pack_documents


def test_rows_that_share_an_id_are_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.5]), (7, [5.0, 0.0]), (7, [1.1, 0.0]), (None, [1.0, 0.1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r.vec_id, round(r.score, 2)) for r in nearest_neighbours(table.where("vec_id = 7 or embedding[1] = 0"), "vec_id = 0").collect())
    assert found == [(7, 0.1), (7, 4.0)]
    assert len(nearest_neighbours(table, "vec_id = 0").collect()) == 2 * 3
    assert nearest_neighbours(table.where("embedding[0] = 5"), "true").count() == 0


def test_neighbours_of_clustered_vectors_are_found(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(40, 16))[draw.integers(0, 40, 3000)] + draw.normal(scale=0.2, size=(3000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, "vec_id % 100 = 0").collect()}
    true = {(q, int(i)) for q in range(0, 3000, 100) for i in np.argsort(((vectors - vectors[q]) ** 2).sum(1))[1:11]}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_large_ids_beside_null_stay_exact_in_packing(spark):
    large = 2**53 + 1
    table = spark.createDataFrame([(None, "a b"), (large, "c d"), (large, "c d")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in pack_documents(table).collect()) == [str(large), str(large), "None"]


def test_queries_in_all_lanes_are_not_broadcast(spark, capsys):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(50)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, "vec_id % 10 = 0")
    assert len(found.collect()) == 50
    found.explain()  # once it has run, this shows the joins that were chosen
    assert "Broadcast" not in capsys.readouterr().out
