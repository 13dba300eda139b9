"""DuckDB reference queries that compute each stream's expected result from its full input."""

from __future__ import annotations

from forecourt.plans.sql import (
    ALL_IDS_NOT_NULL,
    SALE_IDS_SQL,
    IDS_AND_MEASURES_SQL,
    VALIDATED_LINES_CTES,
    build_denormalized_sql,
    build_load_ctes,
    build_silver_sql,
)
from forecourt.schema import DIMENSIONS, SALES_COLUMNS

RECORDS_PER_FILE = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT file_name, count(raw_line) - count(reason) AS good_records, count(reason) AS bad_records,
        coalesce(sum(try_cast(f[4] AS BIGINT)) FILTER (reason IS NULL), 0)::BIGINT AS revenue
    FROM landing_files LEFT JOIN judged USING (file_name) GROUP BY file_name"""

SILVER_DELIVERIES = f"SELECT * FROM {build_silver_sql('incremental_car_sales')}"

DISTINCT_SALES = (
    f"SELECT DISTINCT {', '.join(SALES_COLUMNS)} FROM incremental_car_sales"
)

CURRENT_DEALERS = """
    WITH latest AS (
        SELECT dealer_id, dealer_name FROM incremental_car_sales WHERE dealer_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY dealer_id ORDER BY landed_at DESC, dealer_name DESC NULLS LAST) = 1)
    SELECT coalesce(s.dealer_id, l.dealer_id) AS dealer_id,
        CASE WHEN l.dealer_id IS NULL THEN s.dealer_name ELSE l.dealer_name END AS dealer_name,
        dim_dealer_key AS stored_key
    FROM stored_dim_dealer s FULL JOIN latest l ON s.dealer_id = l.dealer_id"""

# With one version per sale and no names to distinguish dimension members, a batch load is equivalent.
STAR_WITH_LATEST_VERSIONS = f"""
    WITH winners AS MATERIALIZED (
        SELECT {SALE_IDS_SQL}, revenue, units_sold, '' AS branch_name, '' AS dealer_name
        FROM incremental_car_sales WHERE {ALL_IDS_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY {SALE_IDS_SQL}
            ORDER BY landed_at DESC, revenue DESC NULLS LAST, units_sold DESC NULLS LAST) = 1
    ), {build_load_ctes("winners", "stored", "merged")}
    {build_denormalized_sql(IDS_AND_MEASURES_SQL, "merged")}"""

DELIVERED_UNITS_BY_BRANCH_YEAR = """
    SELECT branch_name, sale_year, sum(units_sold)::BIGINT AS total_units_sold
    FROM incremental_car_sales GROUP BY ALL"""

_MISSES = ", ".join(
    f"""count(*) FILTER (NOT EXISTS (FROM stored_{dim.table} d WHERE d.{dim.id} = s.{dim.id}))
        AS {dim.name}_misses"""
    for dim in DIMENSIONS
)
DAILY_LOOKUP_MISSES = f"""
    SELECT landed_at::DATE AS landed_date, count(*) AS sale_rows,
        coalesce(sum(revenue), 0)::BIGINT AS revenue, {_MISSES}
    FROM incremental_car_sales s GROUP BY landed_date"""
