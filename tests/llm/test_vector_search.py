"""Nearest vectors against a comparison of all pairs."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from beatwise.llm import vector_search
from beatwise.llm.vector_search import best_in_shard, nearest_embeddings, nearest_vectors, whole_weights
from tests.llm.compare import duck_table_rows

FIELDS = "id long, vector array<double>, shard int, weights string"


def test_equals_all_pairs_on_embeddings(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        expected = duck_table_rows(os.path.join(folder, "embeddings.parquet"), "embeddings", vector_search.NEAREST_EMBEDDINGS_SQL)
        assert sorted(map(tuple, nearest_embeddings(spark, folder).collect())) == expected


def test_ties_copies_and_odd_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.51]) for _ in range(4)], 0, "x") for i in range(300)]
    odd = [(900, None, 0, ""), (901, [1.0, None], 0, ""), (902, [float("nan")], 0, ""), (903, [float("-inf")], 0, ""), (None, [1.0], 0, ""), (904, [], 0, ""), (905, [9.0], 0, "")]
    vectors = whole_weights(spark.createDataFrame(rows + odd, FIELDS), "id", "vector")
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v, *_ in [*rows, odd[-2], odd[-1]]}
    expected = []
    for q in range(0, 300, 7):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in whole.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:20])]
    found = nearest_vectors(vectors, vectors.filter((F.col("id") < 300) & (F.col("id") % 7 == 0)))
    assert sorted(map(tuple, found.collect())) == expected


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [2.0])], "id long, weights array<double>")
    assert sorted(map(tuple, nearest_vectors(few, few.filter("id = 1")).collect())) == [(1, 1, 2, 2), (1, 2, 3, 2)]
    none = few.filter("id > 5")
    assert nearest_vectors(none, few).collect() == nearest_vectors(few, none).collect() == []


def test_bounds_lose_nothing():
    rng = np.random.default_rng(1)
    # Uneven dimensions make many of them non-essential.
    shard = np.floor(rng.normal(size=(6000, 16)) * 0.5 ** np.arange(16) * 500)
    queries, ids = shard[:40], np.arange(6000)
    row, place, score = best_in_shard(queries, ids[:40], shard, ids, 10)
    scores = queries @ shard.T
    scores[np.arange(40), np.arange(40)] = -np.inf
    expected = np.stack([np.lexsort((ids, -s))[:10] for s in scores])
    assert (place.reshape(40, 10) == expected).all() and (score == scores[row, place]).all()
