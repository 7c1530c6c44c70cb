"""Cross-check every named query that has DuckDB reference SQL on sample, edge-case and empty tables."""

import pytest

from starmart.crosscheck import cross_check_sql
from starmart.named import named_queries
from tests.building import get_physical_plan
from tests.comparing import assert_matches_sql, assert_plans_scale

QUERIES = named_queries()
CHECKED_QUERIES = [name for name, query in QUERIES.items() if cross_check_sql(query)]
UNCHECKED_QUERIES = sorted(set(QUERIES) - set(CHECKED_QUERIES))


def cross_check_query(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, cross_check_sql(QUERIES[name]), folder)
    return result_df


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_matches_duckdb_on_sample_tables(spark, data_dir, name):
    cross_check_query(spark, name, str(data_dir / "sf0.01"))


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_large_table_code_paths_match_duckdb_on_edge_cases(
    spark, odd_folder, as_if_huge, configure, written_plans, name
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    result_df = cross_check_query(spark, name, odd_folder)
    assert_plans_scale([*written_plans, get_physical_plan(result_df)])


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_matches_duckdb_on_empty_tables(spark, empty_folder, name):
    cross_check_query(spark, name, empty_folder)


@pytest.mark.parametrize("name", UNCHECKED_QUERIES)
def test_queries_without_reference_sql_have_scalable_plans(
    spark, odd_folder, as_if_huge, written_plans, name
):
    result_df = QUERIES[name](spark, odd_folder)
    assert result_df.collect()
    assert_plans_scale([*written_plans, get_physical_plan(result_df)])


@pytest.mark.parametrize("name", UNCHECKED_QUERIES)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_folder, name):
    rows = QUERIES[name](spark, empty_folder).collect()
    assert bool(rows) == (name == "warehouse_full_refresh")
