"""Exact quantiles for columns of any size.

Spark's ``percentile`` buffers all distinct values of a group in memory. This module refines histograms instead: each
pass counts values per bucket to locate the target rank, and the next pass examines only that bucket. Two passes
handle tens of millions of values and three handle a trillion. Only the histograms are shuffled, never the rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise.functions.numbers import clip, sorted_median
from lapsewise.operators.skew import detect_hot_keys
from lapsewise.sources.literals import create_small_dataframe

# The range is unknown on the first pass, so it uses log-scale buckets (bands), with this many per factor of e.
# _MAX_LOG exceeds the logarithm of any finite double, so infinity gets its own band.
_BANDS_PER_LOG = 256
_MAX_LOG = 711.0

# Later passes split the remaining range into this many equal-width buckets, or one per value if that is fewer.
_BUCKETS_PER_BRACKET = 65_536

# Each quantile needs two ranks per group, and one row per rank is broadcast between passes.
MAX_RANKS = 500_000


@dataclass(frozen=True)
class Quantile:
    """The ``q``-quantile of one measure in one group, computed from ``count`` values."""

    group: tuple
    measure: str
    q: float
    count: int
    value: float


@dataclass
class _Bracket:
    """A search interval ``[low, high]`` within a ``band``. The target has zero-based ``rank`` among its ``rows`` values."""

    band: int
    rank: int
    rows: int
    low: float
    high: float


def exact_quantiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    probabilities: Sequence[float] | Mapping[str, Sequence[float]],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> list[Quantile]:
    """Compute exact quantiles, linearly interpolated at zero-based position ``q * (n - 1)``, ignoring nulls.

    ``probabilities`` is either shared by all measures or keyed by measure. Groups can be any size, but ``by`` must be
    low-cardinality; for medians over many groups, see ``aggregate_with_medians``. ``weight`` names an optional
    column of frequency weights. Measures with no values are omitted from the result.
    """
    names = list(measures)
    probs_per_measure = [
        probabilities[name] if isinstance(probabilities, Mapping) else probabilities
        for name in names
    ]
    if not all(0 <= q <= 1 for qs in probs_per_measure for q in qs):
        raise ValueError("probabilities must lie between 0 and 1")
    series_columns = [*by, "_measure"]

    def unpivot_measures(indices: Collection[int]) -> DataFrame:
        selected = (
            measures[name] if i in indices else F.lit(None)
            for i, name in enumerate(names)
        )
        stacked = F.posexplode(
            F.array(*(measure.cast("double") for measure in selected))
        ).alias("_measure", "_value")
        long_df = df.select(
            *by, (F.col(weight) if weight else F.lit(1)).alias("_weight"), stacked
        )
        band = (
            F.signum("_value")
            * F.least(F.log1p(F.abs("_value")), F.lit(_MAX_LOG))
            * _BANDS_PER_LOG
        ).cast("int")
        return long_df.where(F.isnotnull("_value") & ~F.isnan("_value")).withColumn(
            "_band", band
        )

    bracket_rows = _find_initial_brackets(
        unpivot_measures(range(len(names))), series_columns, probs_per_measure
    ).take(MAX_RANKS + 1)
    if len(bracket_rows) > MAX_RANKS:
        raise ValueError(
            f"{list(by)} have too many groups for their quantiles to be found by counting"
        )
    brackets: dict[tuple[tuple, int], _Bracket] = {}
    positions: dict[tuple[tuple, float], tuple[int, Decimal]] = {}
    for row in bracket_rows:
        key, rank = row[: len(series_columns)], row["_rank"]
        brackets[key, rank] = _Bracket(
            row["_bucket"], rank - row["_below"], *row["_extent"]
        )
        positions[key, probs_per_measure[key[-1]][row["_q_no"]]] = (
            row["_total"],
            row["_position"],
        )
    while unresolved := [
        (key, bracket)
        for (key, _), bracket in brackets.items()
        if bracket.low < bracket.high
    ]:
        _narrow_brackets(
            unpivot_measures({key[-1] for key, _ in unresolved}), by, unresolved
        )

    results = []
    for (key, q), (count, position) in positions.items():
        rank = int(position)
        fraction = float(position % 1)
        lower = brackets[key, rank].low
        upper = brackets[key, rank + 1].low if fraction else lower
        value = lower if lower == upper else lower + fraction * (upper - lower)
        results.append(Quantile(key[:-1], names[key[-1]], q, count, value))
    return results


def _histogram(
    values: DataFrame, series_columns: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the extent (count, min, max), preceding row count and series total for each series and bucket."""
    extent = F.struct(F.sum("_weight").alias("rows"), F.min("_value"), F.max("_value"))
    row_count = F.col("_extent.rows")
    window = Window.partitionBy(*series_columns)
    totals = {
        "_below": F.sum(row_count).over(window.orderBy("_bucket")) - row_count,
        "_total": F.sum(row_count).over(window),
    }
    return (
        values.groupBy(*series_columns, bucket.alias("_bucket"))
        .agg(extent.alias("_extent"))
        .withColumns(totals)
    )


def _contains_rank() -> Column:
    return (F.col("_rank") - F.col("_below")).between(0, F.col("_extent.rows") - 1)


def _find_initial_brackets(
    values: DataFrame,
    series_columns: Sequence[str],
    probs_per_measure: Sequence[Sequence[float]],
) -> DataFrame:
    """Find the bands containing each quantile's floor and ceiling ranks. Decimals keep integer positions exact."""
    probability_arrays = F.lit(
        [[float(q) for q in qs] for qs in probs_per_measure]
    ).cast("array<array<decimal(17,16)>>")
    return (
        _histogram(values, series_columns, F.col("_band"))
        .select(
            "*",
            F.posexplode(probability_arrays[F.col("_measure")]).alias("_q_no", "_q"),
        )
        .withColumn("_position", F.col("_q") * (F.col("_total") - 1))
        .withColumn(
            "_rank",
            F.explode(
                F.array(F.floor("_position"), F.ceil("_position")).cast("array<bigint>")
            ),
        )
        .where(_contains_rank())
    )


def _in_bracket_range(unresolved: Sequence[tuple[tuple, _Bracket]]) -> Column:
    """Check whether a value is in the overall range of its measure's brackets. Much cheaper than computing its band."""
    bounds_by_measure: dict[int, list[float]] = {}
    for key, bracket in unresolved:
        bounds_by_measure.setdefault(key[-1], []).extend((bracket.low, bracket.high))
    measure = F.col("_measure")
    value = F.col("_value")
    return F.coalesce(
        *(
            F.when(measure == i, value.between(min(bounds), max(bounds)))
            for i, bounds in bounds_by_measure.items()
        )
    )


def _narrow_brackets(
    values: DataFrame, by: Sequence[str], unresolved: Sequence[tuple[tuple, _Bracket]]
) -> None:
    """Run one refinement pass, narrowing each bracket in place to the bucket that contains its rank."""
    fields = "_measure int, _no int, _band int, _rank bigint, _rows bigint, _low double, _high double"
    brackets_df = create_small_dataframe(
        values.sparkSession,
        [(*key, i, *astuple(bracket)) for i, (key, bracket) in enumerate(unresolved)],
        StructType([*values.select(*by).schema, *StructType.fromDDL(fields)]),
    )
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    values = values.where(_in_bracket_range(unresolved))
    same_band = [values[name] == brackets_df[name] for name in ("_measure", "_band")]
    same_group = [values[name].eqNullSafe(brackets_df[name]) for name in by]
    matched = values.join(
        F.broadcast(brackets_df), [*same_band, *same_group, value.between(low, high)]
    )
    equal_width = F.floor((value - low) / (high - low) * _BUCKETS_PER_BRACKET)
    bucket = F.when(F.col("_rows") <= _BUCKETS_PER_BRACKET, value).otherwise(
        equal_width
    )
    for row in (
        _histogram(matched, ["_no", "_rank"], bucket)
        .where(_contains_rank())
        .drop("_total")
        .collect()
    ):
        _, bracket = unresolved[row["_no"]]
        bracket.rank -= row["_below"]
        bracket.rows, bracket.low, bracket.high = row["_extent"]


def quantile_table(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group, with a column for each named ``(column, q)``. ``by`` must be low-cardinality."""
    probabilities: dict[str, list[float]] = {}
    for column, q in quantiles.values():
        probabilities.setdefault(column, []).append(q)
    groups: dict[tuple, dict[tuple[str, float], float]] = {}
    for result in exact_quantiles(
        df,
        {column: F.col(column) for column in probabilities},
        probabilities,
        by,
        weight,
    ):
        groups.setdefault(result.group, {})[result.measure, result.q] = result.value
    rows = [
        (*group, *map(values.get, quantiles.values()))
        for group, values in groups.items()
    ]
    schema = df.select(
        *by, *(F.lit(None).cast("double").alias(name) for name in quantiles)
    ).schema
    return create_small_dataframe(df.sparkSession, rows, schema)


def clip_at_quantile(
    df: DataFrame, column: str, q: float = 0.995, lower: float = 0.0
) -> DataFrame:
    """Cap a column at its ``q``-quantile, then apply ``lower`` as the minimum. Nulls are preserved."""
    quantiles = exact_quantiles(df, {column: F.col(column)}, [q])
    return df.withColumn(
        column, clip(F.col(column), lower, quantiles[0].value if quantiles else None)
    )


def aggregate_with_ranked_median(
    df: DataFrame,
    by: Sequence[str],
    output_column: str,
    column: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Like ``aggregate_with_medians``, but for a single median over groups that are known to be small.

    The middle values are selected by rank. Avoiding ``collect_list`` lets all aggregates use whole-stage codegen.
    """
    window = Window.partitionBy(*by).orderBy(F.asc_nulls_last(column))
    value_count = F.count(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_middle = (2 * F.row_number().over(window) - value_count).between(0, 2)
    marked = df.withColumn("_middle", F.when(is_middle, F.col(column).cast("double")))
    return marked.groupBy(*by).agg(
        *extra_aggs, (F.min("_middle") / 2 + F.max("_middle") / 2).alias(output_column)
    )


def aggregate_with_medians(
    df: DataFrame,
    by: Sequence[str],
    medians: Mapping[str, str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``groupBy(*by).agg(*extra_aggs)`` plus exact medians, specified as ``{output column: input column}``.

    Most groups are small, so their values are collected into an array and sorted. Hot keys are excluded from that
    step; their medians are computed with ``exact_quantiles``, which yields at most ``MAX_HOT_KEYS`` rows.
    """
    is_hot = detect_hot_keys(df, by) if medians else None

    def collect_sorted(column: str) -> Column:
        return F.sort_array(
            F.collect_list(column if is_hot is None else F.when(~is_hot, F.col(column)))
        )

    grouped = df.groupBy(*by).agg(
        *extra_aggs,
        *(collect_sorted(column).alias(name) for name, column in medians.items()),
    )
    result = grouped.withColumns({name: sorted_median(F.col(name)) for name in medians})
    if is_hot is None:
        return result
    hot_medians = quantile_table(
        df.where(is_hot), by, {name: (column, 0.5) for name, column in medians.items()}
    )
    joined = result.join(
        F.broadcast(hot_medians),
        [result[name].eqNullSafe(hot_medians[name]) for name in by],
        "left",
    )
    coalesced = {
        name: F.coalesce(result[name], hot_medians[name]).alias(name)
        for name in medians
    }
    return joined.select(
        *(coalesced.get(name, result[name]) for name in result.columns)
    )
