"""Data profiling: counts, proportions, distributions and correlations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.history import order_history
from lapsewise.operators.quantiles import exact_quantiles, quantile_table
from lapsewise.parallel import run_concurrently
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# The z-score for a 95% confidence interval, and the IQR multiplier for box plot outlier fences.
Z_95 = 1.96
IQR_MULTIPLIER = 1.5


def stack(
    df: DataFrame,
    values: Mapping[str, Column],
    label_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named expressions to ``(*id_columns, label_column, value)`` rows so they can be processed in one pass."""
    wide = df.select(
        *id_columns, *(value.alias(label) for label, value in values.items())
    )
    return wide.unpivot(list(id_columns), list(values), label_column, "value")


def aggregate_by_name(
    df: DataFrame, label_column: str, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one row per ``metrics`` entry in one pass, even for empty input. Entries must list the same aggregates."""
    entries = (
        F.struct(F.lit(label).alias(label_column), *aggregates)
        for label, aggregates in metrics.items()
    )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def condition_share(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the total row count, matching row count and matching fraction for each named condition."""
    metrics = {
        name: [
            F.count("*").alias("row_count"),
            F.count_if(condition).alias("matching_rows"),
        ]
        for name, condition in conditions.items()
    }
    counts = aggregate_by_name(df, "condition_name", metrics)
    return counts.withColumn("share", F.try_divide("matching_rows", "row_count"))


def null_report(df: DataFrame) -> DataFrame:
    """Return the count and fraction of nulls in each column."""
    shares = condition_share(df, {name: F.isnull(name) for name in df.columns})
    return shares.toDF("column_name", "row_count", "null_count", "null_share")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null value, cast to string, per column and ``by`` group."""
    values = stack(
        df, {name: F.col(name).cast("string") for name in columns}, "column_name", by
    ).dropna(subset="value")
    return values.groupBy(*by, "column_name", F.col("value").alias("value_text")).agg(
        F.count("*").alias("row_count")
    )


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add ``count_rank`` to ``value_counts`` output, by descending frequency with ties broken by ``value_text``."""
    ranked = order_history(
        materialize(counts),
        "column_name",
        [-F.col("row_count"), "value_text"],
        "count_rank",
    )
    return ranked.withColumn("count_rank", F.col("count_rank").cast("int"))


def rows_per_member(df: DataFrame, key: str, by: str) -> DataFrame:
    """Return the distribution of row counts per member in each ``by`` group, with the minimum and maximum count.

    Window partitions stay small: ``n`` rows produce at most ``sqrt(2 * n)`` distinct counts.
    """
    member_counts = df.groupBy(by, key).agg(F.count("*").alias("row_count"))
    window = Window.partitionBy(by)
    min_max = {
        "min_rows": F.min("row_count").over(window),
        "max_rows": F.max("row_count").over(window),
    }
    return (
        member_counts.groupBy(by, "row_count")
        .agg(F.count("*").alias("members"))
        .withColumns(min_max)
    )


def quantile_report(
    df: DataFrame, measures: Mapping[str, Column], probabilities: Sequence[float]
) -> DataFrame:
    """Return the value count and exact quantile (null if there are no values) for each measure and probability."""
    quantiles = {
        (result.measure, result.q): (result.count, result.value)
        for result in exact_quantiles(df, measures, probabilities)
    }
    rows = [
        (name, float(q), *quantiles.get((name, q), (0, None)))
        for name, q in product(measures, probabilities)
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "measure string, q double, value_count bigint, quantile_value double",
    )


def quantile_estimates(
    df: DataFrame,
    measures: Mapping[str, Column],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate ``quantile_report`` in one pass. Each ``estimate`` is within ``rank_error`` of the target rank."""
    probability_array = F.lit([float(q) for q in probabilities])
    # Use a higher accuracy than requested to allow for the error introduced by merging sketches.
    accuracy = round(4 / rank_error)
    metrics = {
        name: [
            F.count(value).alias("value_count"),
            F.percentile_approx(value, probability_array, accuracy).alias("estimates"),
        ]
        for name, value in measures.items()
    }
    per_quantile = aggregate_by_name(df, "measure", metrics).select(
        "*", F.posexplode(probability_array).alias("place", "q")
    )
    return per_quantile.select(
        "measure", "q", "value_count", F.get("estimates", "place").alias("estimate")
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column, ignoring nulls."""
    measures = {name: F.col(name).cast("double") for name in columns}
    metrics = {
        name: [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]
        for name, x in measures.items()
    }
    stats, quartiles = run_concurrently(
        df.sparkSession,
        aggregate_by_name(df, "column_name", metrics).collect,
        lambda: {
            (result.measure, result.q): result.value
            for result in exact_quantiles(df, measures, list(QUARTILES.values()))
        },
    )
    rows = [
        (
            name,
            *rest,
            *(quartiles.get((name, q)) for q in QUARTILES.values()),
            max_value,
        )
        for name, *rest, max_value in stats
    ]
    double_fields = ", ".join(
        f"{name} double"
        for name in ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
    )
    return create_small_dataframe(
        df.sparkSession,
        rows,
        f"column_name string, value_count bigint, {double_fields}",
    )


def box_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count of ``value`` per group. ``by`` must be low-cardinality."""
    counts = materialize(df.dropna(subset="value").groupBy(*by, "value").count())
    quartiles = quantile_table(
        counts,
        by,
        {name: ("value", q) for name, q in QUARTILES.items()},
        weight="count",
    )
    value = F.col("value")
    fence_margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_margin, F.col("q3") + fence_margin)
    return (
        counts.join(F.broadcast(quartiles), list(by))
        .groupBy(*by)
        .agg(
            F.sum("count").alias("value_count"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
        )
    )


def histogram(
    df: DataFrame, value: Column, bins: int, bounds: tuple[float, float] | None = None
) -> DataFrame:
    """Return counts and densities for equal-width bins, including empty bins, or no rows if there are no values.

    The bins span ``bounds`` (default: the data range), and values outside it are dropped. The last bin includes its
    upper edge. Nulls are ignored, so ``value`` can use ``when`` to filter values or ``ln`` to apply a log scale.
    """
    x = F.col("x")
    values = df.select(value.cast("double").alias("x")).where(
        x.between(*bounds) if bounds else x.isNotNull()
    )
    total, *min_max = values.agg(F.count(x), F.min(x), F.max(x)).first()
    low, high = (bounds or min_max) if total else (0.0, 0.0)
    span = (high - low) or 1.0
    bin_no = F.least(F.floor(bins * (x - low) / span), F.lit(bins - 1))
    bin_counts = Counter(dict(values.groupBy(bin_no).count().collect()))
    rows = [
        (
            i,
            low + span * i / bins,
            low + span * (i + 1) / bins,
            bin_counts[i],
            bin_counts[i] * bins / total / span,
        )
        for i in range(bins if total else 0)
    ]
    schema = "bin_no int, bin_low double, bin_high double, value_count bigint, density double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def mean_with_interval(value: Column, output_column: str) -> list[Column]:
    """Return aggregates for the mean and its normal 95% CI. ``ci_low`` and ``ci_high`` are null for a single value."""
    mean = F.avg(value)
    margin = Z_95 * F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))
    return [
        mean.alias(output_column),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    ]


def group_mean(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    output_column: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's member count, ``extra_aggs``, and the mean of ``column`` with its 95% confidence interval."""
    return df.groupBy(*by).agg(
        F.count("*").alias("members"),
        *extra_aggs,
        *mean_with_interval(F.col(column), output_column),
    )


def crosstab(
    counts: DataFrame, pairs: Sequence[tuple[str, str]], levels: Sequence[int] = (0, 1)
) -> DataFrame:
    """Return long-format contingency tables for column pairs, with row proportions and a count of 0 for empty cells.

    ``counts`` is pre-aggregated: it must contain the paired columns and a ``count`` column of frequencies.
    """

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    cells = []
    for (row, column), row_value, column_value in product(pairs, levels, levels):
        in_row = F.col(row) == row_value
        count = count_where(in_row & (F.col(column) == column_value))
        labels = map(F.lit, (row, column, row_value, column_value))
        cells.append(F.struct(*labels, count, F.try_divide(count, count_where(in_row))))
    table = counts.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return table.toDF(
        "row_variable",
        "column_variable",
        "row_value",
        "column_value",
        "count",
        "row_share",
    )


def correlation_matrix(df: DataFrame, variables: Mapping[str, Column]) -> DataFrame:
    """Return the Pearson correlation for every ordered pair of variables, using rows where both are non-null.

    The correlation is null if either variable is constant. Variables without nulls share one distributed Gram matrix;
    only pairs with nulls need separate aggregates.
    """
    names = list(variables)
    array_df = df.select(
        F.array(*(value.cast("double") for value in variables.values())).alias("all")
    )
    exploded = array_df.select(F.posexplode("all").alias("place", "value"))
    per_variable = exploded.groupBy("place").agg(
        F.min("value") < F.max("value"), F.bool_or(F.isnull("value"))
    )
    has_nulls = {
        i: any_null for i, varies, any_null in sorted(per_variable.collect()) if varies
    }

    matrix = np.full((len(names), len(names)), np.nan)
    if complete := [i for i, any_null in has_nulls.items() if not any_null]:
        vectors = array_df.select(
            array_to_vector(F.array(*(array_df["all"][i] for i in complete))).alias(
                "vector"
            )
        )
        matrix[np.ix_(complete, complete)] = (
            Correlation.corr(vectors, "vector").first()[0].toArray()
        )
    if pairs := [
        (a, b)
        for a, b in product(has_nulls, has_nulls)
        if a <= b and (has_nulls[a] or has_nulls[b])
    ]:
        coefficients = array_df.agg(
            *(
                _pairwise_correlation(array_df["all"][a], array_df["all"][b])
                for a, b in pairs
            )
        ).first()
        for (a, b), coefficient in zip(pairs, coefficients, strict=True):
            matrix[a, b] = matrix[b, a] = coefficient

    entries = [
        (names[a], names[b], None if np.isnan(r) else r)
        for (a, b), r in np.ndenumerate(matrix.clip(-1, 1))
    ]
    return create_small_dataframe(
        df.sparkSession,
        entries,
        "feature_a string, feature_b string, correlation double",
    )


def _pairwise_correlation(a: Column, b: Column) -> Column:
    """Like ``corr``, but return null instead of raising if either column is constant where both are non-null."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
