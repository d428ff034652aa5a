"""Member and date coverage reports for the source data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import parse_yyyymmdd, year_month
from lapsewise.operators.joins import count_by_key, flag_membership
from lapsewise.operators.profiling import aggregate_by_name
from lapsewise.operators.rows import union_batches, union_with_source

# A theta sketch retains 2**14 hashes, giving a standard error under 1%. Lower cardinalities are counted exactly.
_SKETCH_BITS = 14


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row comparing the row, column and distinct member counts of two table versions."""
    in_old = F.col("old") > 0
    in_new = F.col("new") > 0
    return (
        count_by_key({"old": old_df, "new": new_df}, key)
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            (F.sum("old") - F.sum("new")).alias("row_diff"),
            F.lit(len(old_df.columns)).alias("old_columns"),
            F.lit(len(new_df.columns)).alias("new_columns"),
            F.count_if(in_old).alias("old_members"),
            F.count_if(in_new).alias("new_members"),
            F.count_if(in_old & in_new).alias("shared_members"),
        )
        .fillna(0)
    )


def _in_any(flag_cols: Sequence[str]) -> Column:
    return reduce(Column.__or__, map(F.col, flag_cols), F.lit(False))


def _in_other_cohort(cohort: str, cohorts: Sequence[str]) -> Column:
    return _in_any([name for name in cohorts if name != cohort])


def cohort_presence(
    cohorts: Mapping[str, DataFrame], other_tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return one row per cohort and member, with a presence flag for each other table and ``in_other_cohort``."""

    def build_membership_struct(cohort: str) -> Column:
        in_other = _in_other_cohort(cohort, list(cohorts))
        return F.struct(
            F.when(F.col(cohort), cohort).alias("cohort"),
            in_other.alias("in_other_cohort"),
        )

    memberships = map(build_membership_struct, cohorts)
    presence_flags = flag_membership({**cohorts, **other_tables}, key).select(
        key, *other_tables, F.inline(F.array(*memberships))
    )
    return presence_flags.where(F.isnotnull("cohort")).select(
        "cohort", key, *other_tables, "in_other_cohort"
    )


def key_coverage(
    cohorts: Mapping[str, DataFrame], other_tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count each cohort's members found in each other table, in another cohort, and in ``none`` of the other tables."""
    coverage_structs = []
    for cohort in cohorts:
        conditions = {name: F.col(name) for name in other_tables}
        conditions |= {
            "other_cohort": _in_other_cohort(cohort, list(cohorts)),
            "none": ~_in_any(list(other_tables)),
        }
        coverage_structs += [
            F.struct(
                F.lit(cohort).alias("cohort"),
                F.lit(source).alias("found_in"),
                F.count_if(cohort).alias("cohort_members"),
                F.count_if(F.col(cohort) & is_found).alias("matched"),
            )
            for source, is_found in conditions.items()
        ]
    counts = flag_membership({**cohorts, **other_tables}, key).agg(
        F.array(*coverage_structs).alias("entries")
    )
    return counts.select(F.inline("entries")).withColumn(
        "share", F.try_divide("matched", "cohort_members")
    )


def late_only_members(
    transactions: DataFrame, cohorts: Mapping[str, DataFrame], key: str, snapshot: date
) -> DataFrame:
    """Count each cohort's members with dated transactions, split by whether the first is after the snapshot."""
    combined_df = union_batches(
        transactions.select(key, "transaction_date"),
        union_with_source(cohorts, "cohort").select(key, "cohort"),
    )
    cohort_flags = (F.bool_or(F.col("cohort") == name).alias(name) for name in cohorts)
    members = combined_df.groupBy(key).agg(
        F.min("transaction_date").alias("first"), *cohort_flags
    )
    first_date = F.col("first")
    conditions = {
        "with_transactions": first_date.isNotNull(),
        "by_snapshot": first_date <= snapshot,
        "late_only": first_date > snapshot,
    }
    agg_exprs = {
        cohort: [
            F.count_if(F.col(cohort) & condition).alias(name)
            for name, condition in conditions.items()
        ]
        for cohort in cohorts
    }
    return aggregate_by_name(members, "cohort", agg_exprs)


def date_ranges(raw_df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Profile each raw date column with its valid, null and malformed counts and its range of valid dates."""
    agg_exprs = {}
    for name in date_cols:
        parsed_date = parse_yyyymmdd(F.col(name))
        agg_exprs[name] = [
            F.count(parsed_date).alias("valid_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            (F.count(name) - F.count(parsed_date)).alias("malformed_count"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        ]
    return aggregate_by_name(raw_df, "column_name", agg_exprs)


def estimate_members_by_month(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Count dated rows and approximate distinct members per ``year_month``, with the grand total as month 0.

    Only one sketch per task and month is shuffled, and the total is the union of the monthly sketches. A sketch
    depends only on the set of keys, so duplicate rows do not affect the estimates.
    """
    monthly_sketches = df.groupBy(year_month(F.col(date_col)).alias("month")).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(key, _SKETCH_BITS).alias("sketch"),
    )
    rollup_month = F.explode(F.array("month", F.lit(0)))
    return (
        monthly_sketches.where(F.isnotnull("month"))
        .withColumn("year_month", rollup_month)
        .groupBy("year_month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "members"
            ),
        )
    )
