"""Tests for assigning series to their nearest centroids."""

from lapsewise.ml.clusters import Centroids
from tests.comparing import assert_rows_equal


def test_assign_is_vectorized_and_returns_null_for_incomplete_series(spark, capsys):
    series = [[0.0, 1.0], None, [1.0, 1.0], [1.0], [3.0, None], [3.0, 4.0]]
    df = spark.createDataFrame(
        list(enumerate(series)), "id int, series array<double>"
    ).coalesce(1)
    assigned = Centroids([[0.0, 0.0], [2.0, 2.0]]).assign(df).drop("series")
    assigned.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert_rows_equal(
        assigned,
        [(0, 0, 1.0), (2, 0, 2.0), (5, 1, 5.0), *((i, None, None) for i in (1, 3, 4))],
    )
    assert_rows_equal(
        Centroids([]).assign(df).drop("series"), [(i, None, None) for i in range(6)]
    )
