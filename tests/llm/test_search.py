import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from playmart.llm.search import quantize, top_inner_products
from playmart.storage.tables import create_small_df
from tests.llm.corpora import sort_rows


@pytest.mark.parametrize(("count", "block_size"), [(300, 120), (4, 1 << 21)])
def test_top_inner_products_match_brute_force(large, count, block_size):
    rng = random.Random(count)
    # Use variable-length vectors with few distinct values and many zeros, so that ties are common.
    valid_rows = [
        (vec_id, rng.choices([-2, 0, 0, 0, 1, 2**20], k=rng.randrange(7)))
        for vec_id in range(count)
    ]
    valid_rows += [valid_rows[0], (0, [5, 5])]
    rows = [*valid_rows, (None, [1]), (1000, None), (2000, [1, None])]
    vectors_df = create_small_df(
        large, rows, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "'x' score", "'x' bucket")
    expected = []
    for query_id, query in {
        (vec_id, tuple(vector)) for vec_id, vector in valid_rows if vec_id % 20 == 0
    }:
        candidates = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:10], 1)
        ]
    result_df = top_inner_products(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, block_size
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    vectors_df = create_small_df(spark, zip(rows), "embedding array<float>")
    actual = [
        row[0]
        for row in vectors_df.select(quantize(F.col("embedding"), 1024)).collect()
    ]
    assert actual == [[512, -1], [], None, None, None, None]
