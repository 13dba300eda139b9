"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, when

from forecourt.plans.sql import ALL_IDS_NOT_NULL, SALE_IDS_SQL
from forecourt.quality.jobs import approx_heavy_ids, approx_member_counts
from forecourt.quality.profile import find_frequent_ids
from forecourt.reports.jobs import approx_unit_price_quantiles
from forecourt.schema import DIMENSIONS, SALE_IDS
from tests.support import collect_rows, run_sql


def test_member_counts_are_within_five_percent(spark, data_dir):
    distinct_counts_sql = ", ".join(f"count(DISTINCT {name})" for name in SALE_IDS)
    _, rows = run_sql(
        data_dir,
        f"""SELECT sale_year, count(*), {distinct_counts_sql},
            count(DISTINCT [{SALE_IDS_SQL}]) FILTER ({ALL_IDS_NOT_NULL})
        FROM bronze_car_sales GROUP BY 1""",
    )
    exact = {row[:2]: row[2:] for row in rows}
    estimated = {
        row[:2]: row[2:] for row in collect_rows(approx_member_counts(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert all(
            abs(estimate - n) <= max(2, 0.05 * n)
            for estimate, n in zip(estimated[group], counts)
        )


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """SELECT product_name, sale_year, count(*), list_sort(list(revenue / units_sold))
        FROM bronze_car_sales WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL""",
    )
    exact = {row[:3]: row[3] for row in rows}
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(approx_unit_price_quantiles(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, prices in exact.items():
        for quantile, price in zip((0.05, 0.5, 0.95), estimated[group]):
            assert price in prices
            assert bisect_left(prices, price) <= (quantile + 0.01) * len(prices)
            assert bisect_right(prices, price) >= (quantile - 0.01) * len(prices)


def test_finds_all_heavy_hitters_and_excludes_infrequent_ids(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{dimension.name}', {dimension.id}, count(*) FROM bronze_car_sales GROUP BY 2"
        for dimension in DIMENSIONS
    )
    rows = run_sql(data_dir, counts_sql)[1]
    sales_count = sum(row[2] for row in rows) / len(DIMENSIONS)
    exact = {row[:2]: row[2] for row in rows if row[1] is not None}
    estimated = {
        row[:2]: row[2] for row in collect_rows(approx_heavy_ids(spark, data_dir))
    }
    assert {
        member for member, n in exact.items() if n > 0.01 * sales_count
    } <= estimated.keys()
    for member, estimate in estimated.items():
        assert exact[member] >= 0.005 * sales_count >= abs(estimate - exact[member])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    member_id = (
        when(row_id % 1000 < 11, "")
        .when(row_id % 1000 < 15, "light")
        .when(row_id % 1000 >= 300, row_id.cast("string"))
    )
    sales_df = spark.range(0, 300_000, numPartitions=6).withColumns(
        dict.fromkeys(SALE_IDS, member_id)
    )
    heavy_hitters = collect_rows(find_frequent_ids(sales_df))
    assert sorted(row[:2] for row in heavy_hitters) == sorted(
        (dimension.name, "") for dimension in DIMENSIONS
    )
    assert all(abs(estimate - 3300) <= 300 for _, _, estimate in heavy_hitters)
