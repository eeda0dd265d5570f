from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudflow.llm import nearest

SCHEMA = "vec_id long, embedding array<double>"


def best(vectors, asking, k=20):
    grid = np.floor(64 * vectors).astype(int)
    return {q: sorted((-int(grid[q] @ grid[i]), i) for i in range(len(grid)) if i != q)[:k] for q in asking}


def answers(found):
    got = defaultdict(list)
    for row in found.orderBy("query_id", "rank").collect():
        got[row.query_id].append((-row.score, row.vec_id))
    return got


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_many_tiles_equal_brute_force(spark, spread):
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(3000, 8)) * np.exp(spread * rnd.normal(size=(3000, 1)))
    vectors[100:400] = vectors[100]  # one vector stored very often: its scores tie
    vectors[7::500] = 0
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest.top_products(rows, F.col("vec_id") % 20 == 0, tile_values=400)
    assert answers(found) == best(vectors, range(0, 3000, 20))


def test_few_rows_and_none(spark):
    vectors = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 0.0]])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    assert answers(nearest.top_products(rows, F.lit(True))) == best(vectors, range(3))
    assert nearest.top_products(rows, F.lit(False)).count() == 0
    assert nearest.top_products(rows.limit(0), F.lit(True)).count() == 0
