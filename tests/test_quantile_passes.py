"""Tests for row pruning in the refinement passes of the quantile search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.operators.quantiles import exact_quantiles


def test_only_values_near_target_ranks_are_joined_to_brackets(spark, monkeypatch):
    df, join_input_counts = spark.range(20_000), []
    original_join = type(df).join
    monkeypatch.setattr(
        type(df),
        "join",
        lambda left, *args: join_input_counts.append(left.count())
        or original_join(left, *args),
    )
    results = exact_quantiles(
        df, {"up": F.col("id"), "down": -F.col("id")}, {"up": [0.9], "down": [0.5]}
    )
    expected = {"up": np.quantile(range(20_000), 0.9), "down": -9_999.5}
    assert {quantile.measure: quantile.value for quantile in results} == pytest.approx(
        expected
    )
    assert 0 < max(join_input_counts) < 400
