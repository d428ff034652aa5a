"""Test tokenization, connected components and boosted trees against pure Python references and Spark ML scoring."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from lapsewise.llm.bundles import bundle, unbundle
from lapsewise.llm.calibration import calibrate
from lapsewise.llm.groups import connected_components, with_group_min
from lapsewise.llm.tokens import SLICE_BYTES, split_tokens, slice_text_batches
from lapsewise.llm.trees import BoostedTrees
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.made_up import find_connected_components
from tests.settings import LARGE_SCALE_SETTINGS, AQE_DISABLED_SETTINGS, session_settings


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\xa0\x00")))
def test_split_tokens_splits_on_ascii_whitespace_only(texts):
    tokens = split_tokens(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, tokens.bounds, tokens.bounds[1:], strict=False):
        words = [tokens.vocabulary[code].decode() for code in tokens.codes[start:stop]]
        assert words == re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_slice_text_batches_preserves_rows_and_skips_empty_batches():
    texts = ["a" * SLICE_BYTES, None, "b", "c" * 3 * SLICE_BYTES, ""]
    batch = pa.record_batch({"text": texts})
    slices = list(slice_text_batches(iter([batch.slice(0, 0), batch])))
    assert (
        len(slices) > 1
        and [text for part in slices for text in part["text"].to_pylist()] == texts
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1))))
def test_bundle_groups_records_by_bucket_and_preserves_order(rows):
    record_dtype = np.dtype([("bucket", "<i2"), ("value", "<i8")])
    buckets, values = np.array(rows, np.int64).reshape(-1, 2).T
    bundles = bundle(
        pa.table({"bucket": buckets, "value": values}), record_dtype, buckets
    )
    assert bundles["bucket"].to_pylist() == sorted(set(buckets))
    for index, bucket in enumerate(bundles["bucket"].to_pylist()):
        assert (
            unbundle(bundles.slice(index, 1), record_dtype)["value"].to_pylist()
            == values[buckets == bucket].tolist()
        )


@pytest.mark.parametrize("bucket_edges", [20, 1000])
def test_connected_components_handles_long_chain_star_and_duplicate_edges(
    spark, bucket_edges
):
    chain = Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (600, 601),
        (601, 600),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), bucket_edges
    )
    assert_rows_equal(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_with_group_min_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000).withColumn(
        "key", F.lit(1) + (F.col("id") < 0).cast("int")
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS | AQE_DISABLED_SETTINGS):
        partition_counts = (
            with_group_min(skewed_df, "key", "id")
            .groupBy(F.spark_partition_id(), "smallest", "copies")
            .count()
            .collect()
        )
    assert {(row.smallest, row.copies) for row in partition_counts} == {(0, 8000)}
    assert max(row["count"] for row in partition_counts) < 4000


def test_boosted_trees_sql_and_numpy_scores_match_spark_model(spark):
    features = np.random.default_rng(0).normal(size=(300, 3)) * [1, 1e-6, 1e9]
    rows = [(row.tolist(), float(row[0] * row[1] > 0)) for row in features]
    train_df = create_small_dataframe(
        spark, rows, "x array<double>, label double"
    ).withColumn("features", array_to_vector("x"))
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df)
    trees = BoostedTrees.of(model)
    log_odds_expr = F.expr(trees.as_sql(lambda index: f"x[{index}]"))
    probabilities, log_odds = np.array(
        model.transform(train_df)
        .select(vector_to_array("probability")[1], log_odds_expr)
        .collect()
    ).T
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(probabilities)
    assert trees.log_odds(features.T) == pytest.approx(log_odds, abs=1e-5)


def test_calibration_recovers_coefficients_and_recall_weight_lowers_threshold(spark):
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 6, 6000)
    labels = rng.random(6000) < 1 / (1 + np.exp(1 - 0.5 * scores))
    rows = zip(["kind"] * 6000, scores.tolist(), (labels * 1.0).tolist(), strict=True)
    holdout_df = create_small_dataframe(
        spark, rows, "kind string, log_odds double, label double"
    )
    balanced = calibrate(holdout_df, recall_weight=1)
    recall_weighted = calibrate(holdout_df, recall_weight=3)
    assert (balanced.slope, balanced.intercept) == pytest.approx((0.5, -1), rel=0.15)
    assert recall_weighted.thresholds["kind"] < 0.25 < balanced.thresholds["kind"] < 0.6
