"""Compare each named query that can be expressed in SQL against its reference SQL."""

import pytest

from lapsewise.plans import (
    churners_sql,
    datasets_sql,
    distributions_sql,
    listening_sql,
    models_sql,
    payments_sql,
    quality_sql,
    retention_sql,
)
from lapsewise.plans.catalog import QUERIES
from tests.awkward import make_edge_case_tables, write_parquet_tables
from tests.comparing import assert_matches_sql
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from tests.side_by_side import run_all, get_selected_names

SQL_MODULES = (
    churners_sql,
    datasets_sql,
    distributions_sql,
    listening_sql,
    models_sql,
    payments_sql,
    quality_sql,
    retention_sql,
)

# Query name -> (reference SQL, columns excluded because the SQL cannot compute them).
SQL = {
    "design_matrix": (models_sql.UNCLUSTERED_DESIGN_MATRIX, ["cluster_flags"]),
    "usage_features_test": (
        listening_sql.UNCLUSTERED_USAGE_FEATURES_TEST,
        ["cluster9"],
    ),
    "usage_features_train": (
        listening_sql.UNCLUSTERED_USAGE_FEATURES_TRAIN,
        ["cluster9"],
    ),
    "split_user_logs": (
        datasets_sql.SHARDED_LOG_TOTALS,
        ["files", "largest_file_rows"],
    ),
    **{
        name: (sql, [])
        for module in SQL_MODULES
        for name in QUERIES
        if (sql := getattr(module, name.upper(), None))
    },
}


def compare_queries_to_sql(spark, data_dir, query_names):
    def check_query(name):
        sql, excluded_columns = SQL[name]
        assert_matches_sql(
            QUERIES[name](spark, data_dir).drop(*excluded_columns), sql, data_dir
        )

    return run_all(check_query, query_names)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        return compare_queries_to_sql(
            spark,
            awkward_dir,
            get_selected_names(request, test_on_awkward_tables_with_hot_keys),
        )


@pytest.fixture(scope="module")
def on_sample_exports(request, spark, small_dir):
    return compare_queries_to_sql(
        spark, small_dir, get_selected_names(request, test_on_the_sample_exports)
    )


@pytest.fixture(scope="module")
def on_bare_cohorts(request, spark, tmp_path_factory):
    cohort_tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.startswith(("train", "test"))
    }
    data_dir = write_parquet_tables(
        cohort_tables, tmp_path_factory.mktemp("bare_cohorts")
    )
    return compare_queries_to_sql(
        spark,
        data_dir,
        get_selected_names(request, test_on_cohorts_without_any_records),
    )


@pytest.mark.parametrize("name", SQL)
def test_on_awkward_tables_with_hot_keys(on_awkward_tables, name):
    on_awkward_tables[name].result()


@pytest.mark.parametrize("name", SQL)
def test_on_the_sample_exports(on_sample_exports, name):
    on_sample_exports[name].result()


@pytest.mark.parametrize("name", SQL)
def test_on_cohorts_without_any_records(on_bare_cohorts, name):
    on_bare_cohorts[name].result()
