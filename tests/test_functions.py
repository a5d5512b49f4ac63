"""Edge-case tests for column expressions."""

import pytest
from matinee.functions.scores import dot_product
from tests.comparison import assert_rows_equal


def test_dot_product_is_null_when_either_vector_is_null(spark):
    rows = [
        (1, [1.0, 2.0], [3.0, -4.0]),
        (2, None, [1.0, 1.0]),
        (3, [0.5, 0.0], [4.0, 9.0]),
        (4, [1.0, 1.0], None),
    ]
    vectors_df = spark.createDataFrame(rows, "id int, a array<float>, b array<float>")
    assert_rows_equal(
        vectors_df.select("id", dot_product("a", "b")),
        [(1, -5.0), (2, None), (3, 2.0), (4, None)],
    )
