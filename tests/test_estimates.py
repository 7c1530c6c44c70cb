"""Check the accuracy of approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starmart.analytics import estimates, queries
from tests.comparing import run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_folder):
    return odd_folder if request.param == "odd" else str(data_dir / "sf0.1")


def run_sql_by_key(sql, folder, num_key_columns):
    rows = [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_approx_unique_customers_is_within_five_percent(spark, folder):
    exact = run_sql_by_key(
        """
        SELECT grain, date_trunc(grain, date)::DATE, count(*), count(DISTINCT customer_key)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM fact_sales JOIN dim_date USING (date_key))
        GROUP BY ALL""",
        folder,
        2,
    )
    rows = queries.approx_unique_customers(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        line_count, customer_count = exact[row[:2]]
        assert row.line_count == line_count
        assert abs(row.approx_customers - customer_count) <= max(
            0.05 * customer_count, 2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = run_sql_by_key(
        """
        SELECT year, month, category, list(total_amount ORDER BY total_amount)
        FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
        GROUP BY ALL""",
        folder,
        3,
    )
    rows = queries.approx_line_value_quantiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        (amounts,) = exact[row[:3]]
        tolerance = 0.002 * len(amounts) + 1
        assert row.line_count == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def assert_heavy_hitters(rows, exact_hits):
    total = sum(exact_hits.values())
    approx_hits = {row.page: row.approx_hits for row in rows}
    assert len(approx_hits) == len(rows) and {row.total_hits for row in rows} == {total}
    assert {
        page for page, count in exact_hits.items() if count >= 0.002 * total
    } <= set(approx_hits)
    for page, estimate in approx_hits.items():
        assert (
            exact_hits[page] >= 0.001 * total
            and abs(estimate - exact_hits[page]) <= 0.0005 * total
        )


def test_frequent_pages(spark, folder):
    sql = "SELECT regexp_extract(page_url, '^[^?#]*'), count(*) FROM stg_web_events WHERE page_url NOTNULL GROUP BY 1"
    exact_hits = {
        page: count for (page,), (count,) in run_sql_by_key(sql, folder, 1).items()
    }
    assert_heavy_hitters(
        queries.approx_frequent_pages(spark, folder).collect(), exact_hits
    )


def test_frequent_pages_when_cardinality_far_exceeds_sketch_size(spark):
    page_url_expr = """CASE WHEN id % 3 = 0 THEN 'home' WHEN id % 3 = 1 THEN concat('rare', id)
                   ELSE concat('page', int(sqrt(id) / 2)) END AS page_url"""
    events_df = spark.range(0, 300_000, 1, 12).selectExpr(page_url_expr)
    exact_hits = dict(events_df.groupBy("page_url").count().collect())
    assert_heavy_hitters(
        estimates.find_frequent_pages(events_df, 0.002, 0.0005).collect(), exact_hits
    )
