"""DuckDB reference queries for the exact reports. Tests compare each job's output against them."""

from __future__ import annotations

from forecourt.plans.sql import (
    ALL_IDS_NOT_NULL,
    DATE_CALENDAR,
    SALE_IDS_SQL,
    SALE_DATE,
    build_denormalized_sql,
)
from forecourt.schema import FLAT_COLUMNS

_SUMS = """coalesce(sum(revenue), 0)::BIGINT AS revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold"""

SALES_FOR_DATE = "SELECT * FROM bronze_car_sales WHERE date_id = 'DT01246'"

NAMES_FOR_BRANCH = """
    SELECT DISTINCT branch_id, branch_name FROM bronze_car_sales WHERE branch_id = 'BR2332'"""

UNITS_BY_BRANCH_YEAR = """
    SELECT branch_name, sale_year, sum(units_sold)::BIGINT AS total_units_sold
    FROM bronze_car_sales GROUP BY ALL
    ORDER BY sale_year NULLS FIRST, total_units_sold DESC NULLS LAST"""

CALENDAR_ROLLUP = f"""
    SELECT CASE grouping(sale_year, sale_month, sale_day)
            WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
        sale_year, sale_month, sale_day, count(*) AS sale_rows, {_SUMS},
        sum(s.revenue) FILTER (s.units_sold IS NOT NULL)
            / nullif(sum(s.units_sold) FILTER (s.revenue IS NOT NULL), 0) AS rev_per_unit
    FROM bronze_car_sales s GROUP BY ROLLUP (sale_year, sale_month, sale_day) HAVING count(*) > 0"""

MAKE_SHARE_AND_GROWTH = """
    WITH monthly AS (
        SELECT product_name, sale_year, sale_month,
            coalesce(sum(units_sold), 0)::BIGINT AS units_sold
        FROM bronze_car_sales WHERE sale_year IS NOT NULL AND sale_month BETWEEN 1 AND 12
        GROUP BY ALL)
    SELECT m.*,
        m.units_sold / nullif(sum(m.units_sold) OVER (PARTITION BY m.sale_year, m.sale_month), 0)
            AS month_share,
        b.units_sold AS units_year_before,
        (m.units_sold - b.units_sold) / nullif(b.units_sold, 0) AS growth
    FROM monthly m LEFT JOIN monthly b ON m.product_name IS NOT DISTINCT FROM b.product_name
        AND m.sale_month = b.sale_month AND m.sale_year::BIGINT - 1 = b.sale_year"""

TOP_BRANCHES = """
    WITH totals AS (
        SELECT sale_year, branch_id, coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold
        FROM bronze_car_sales WHERE branch_id IS NOT NULL AND sale_year IS NOT NULL GROUP BY ALL)
    SELECT *, (rank() OVER (PARTITION BY sale_year ORDER BY total_units_sold DESC))::INT AS place,
        total_units_sold / nullif(sum(total_units_sold) OVER (PARTITION BY sale_year), 0)
            AS year_share
    FROM totals QUALIFY place <= 10"""

BRANCH_COHORTS = f"""
    WITH dated AS (
        SELECT branch_id, date_trunc('month', {SALE_DATE})::DATE AS month_start, revenue
        FROM bronze_car_sales WHERE branch_id IS NOT NULL AND month_start IS NOT NULL
    ), cohorts AS (
        SELECT branch_id, min(month_start) AS cohort_month,
            count(*) OVER (PARTITION BY min(month_start)) AS cohort_branches
        FROM dated GROUP BY branch_id)
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
        count(DISTINCT branch_id) AS active_branches, cohort_branches,
        coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM dated JOIN cohorts USING (branch_id) GROUP BY ALL"""

DEALER_RUNNING_REVENUE = f"""
    WITH days AS (
        SELECT dealer_id, {SALE_DATE} AS sale_date, coalesce(sum(revenue), 0)::BIGINT AS day_revenue
        FROM bronze_car_sales WHERE dealer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
    SELECT *,
        (sum(day_revenue) OVER (PARTITION BY dealer_id, year(sale_date) ORDER BY sale_date))::BIGINT
            AS ytd_revenue,
        (sum(day_revenue) OVER (PARTITION BY dealer_id ORDER BY sale_date
            RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS trailing_revenue
    FROM days"""

DEALER_CONCENTRATION = """
    WITH dealers AS (
        SELECT dealer_id, sum(revenue)::BIGINT AS revenue FROM bronze_car_sales s
        WHERE dealer_id IS NOT NULL GROUP BY dealer_id HAVING sum(s.revenue) > 0)
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS place,
        revenue / sum(revenue) OVER () AS revenue_share,
        sum(revenue) OVER (ORDER BY revenue DESC) / sum(revenue) OVER () AS cumulative_share
    FROM dealers"""

PRICE_OUTLIERS = f"""
    WITH priced AS (
        SELECT {SALE_IDS_SQL}, revenue, units_sold, revenue / units_sold AS rev_per_unit
        FROM bronze_car_sales WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
    ), medians AS (
        SELECT model_id, list_sort(list(rev_per_unit))[(count(*) + 1) // 2] AS model_median
        FROM priced GROUP BY model_id)
    SELECT priced.*, model_median,
        CASE WHEN rev_per_unit > model_median THEN 'high' ELSE 'low' END AS direction
    FROM priced JOIN medians USING (model_id)
    WHERE rev_per_unit > 4 * model_median OR rev_per_unit < model_median / 4"""


def _build_backfitting_sql(source_sql: str, num_iterations: int) -> str:
    updates = [
        "avg(y - d - t) OVER (PARTITION BY model_id) AS m",
        "avg(y - m - t) OVER (PARTITION BY dealer_id) AS d",
        "avg(y - m - d) OVER (PARTITION BY sale_year, sale_month) AS t",
    ]
    ctes = [f"step_0 AS ({source_sql})"] + [
        f"step_{i + 1} AS MATERIALIZED (SELECT * REPLACE ({update}) FROM step_{i})"
        for i, update in enumerate(updates * num_iterations)
    ]
    return f"WITH {', '.join(ctes)} FROM step_{len(ctes) - 1}"


_LOG_PRICES = """
    SELECT model_id, dealer_id, sale_year, sale_month, ln(revenue / units_sold) AS y,
        0::DOUBLE AS m, 0::DOUBLE AS d, 0::DOUBLE AS t
    FROM bronze_car_sales
    WHERE revenue > 0 AND units_sold > 0 AND model_id IS NOT NULL AND dealer_id IS NOT NULL
        AND sale_year IS NOT NULL AND sale_month BETWEEN 1 AND 12"""

PRICE_INDEX = f"""
    SELECT sale_year, sale_month, count(*) AS sale_rows,
        100 * exp(max(t) - first(max(t)) OVER (ORDER BY sale_year, sale_month)) AS price_index
    FROM ({_build_backfitting_sql(_LOG_PRICES, 10)}) GROUP BY sale_year, sale_month"""

LATENESS_BY_BATCH = f"""
    SELECT batch_no, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sale_rows,
        coalesce(sum(revenue), 0)::BIGINT AS revenue,
        min(landed_at::DATE - sale_date)::INT AS min_days_late,
        max(landed_at::DATE - sale_date)::INT AS max_days_late
    FROM (SELECT *, {SALE_DATE} AS sale_date FROM incremental_car_sales) GROUP BY ALL"""

DEALER_NAME_HISTORY = """
    WITH per_batch AS (
        SELECT dealer_id, batch_no, dealer_name
        FROM incremental_car_sales WHERE dealer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY dealer_id, batch_no
            ORDER BY landed_at DESC, dealer_name DESC NULLS LAST) = 1
    ), starts AS (
        FROM per_batch WINDOW w AS (PARTITION BY dealer_id ORDER BY batch_no)
        QUALIFY row_number() OVER w = 1 OR lag(dealer_name) OVER w IS DISTINCT FROM dealer_name)
    SELECT dealer_id, (row_number() OVER w)::INT AS version_no, dealer_name, batch_no AS from_batch,
        lead(batch_no) OVER w AS to_batch
    FROM starts WINDOW w AS (PARTITION BY dealer_id ORDER BY batch_no)"""

_VERSION_WINDOW = f"PARTITION BY {SALE_IDS_SQL} ORDER BY landed_at, revenue NULLS FIRST, units_sold NULLS FIRST"
RESTATEMENTS = f"""
    WITH paired AS (
        SELECT {SALE_IDS_SQL}, landed_at, lag(revenue) OVER w AS old_revenue,
            lag(units_sold) OVER w AS old_units_sold, revenue, units_sold, row_number() OVER w AS n
        FROM incremental_car_sales WHERE {ALL_IDS_NOT_NULL} WINDOW w AS ({_VERSION_WINDOW}))
    SELECT {SALE_IDS_SQL}, (row_number() OVER ({_VERSION_WINDOW}))::INT AS change_no, landed_at, old_revenue,
        old_units_sold, revenue, units_sold
    FROM paired WHERE n > 1
        AND (revenue IS DISTINCT FROM old_revenue OR units_sold IS DISTINCT FROM old_units_sold)"""

FLAT_STAR = build_denormalized_sql(", ".join(FLAT_COLUMNS))

REVENUE_CUBE = f"""
    SELECT CASE grouping(dealer_id, model_category) WHEN 0 THEN 'dealer_category'
            WHEN 1 THEN 'dealer' WHEN 2 THEN 'category' ELSE 'total' END AS grain,
        dealer_id, model_category, count(*) AS fact_rows, {_SUMS}
    FROM ({FLAT_STAR}) GROUP BY CUBE (dealer_id, model_category) HAVING count(*) > 0"""

QUARTERLY_SALES = f"""
    SELECT calendar_year, calendar_quarter, count(*) AS fact_rows, {_SUMS}
    FROM stored_fact_sales LEFT JOIN ({DATE_CALENDAR}) USING (dim_date_key) GROUP BY ALL"""

TOP_MODELS_PER_DEALER = f"""
    WITH pairs AS (
        SELECT dealer_id, model_id, {_SUMS} FROM ({FLAT_STAR})
        WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL)
    SELECT dealer_id,
        (row_number() OVER (PARTITION BY dealer_id ORDER BY revenue DESC, model_id))::INT AS place,
        model_id, revenue, units_sold
    FROM pairs QUALIFY place <= 3"""

DEALER_REVENUE_BRIDGE = """
    WITH sold AS (
        SELECT dealer_id, model_id, sale_year, sum(revenue) AS r, sum(units_sold) AS u
        FROM bronze_car_sales WHERE revenue > 0 AND units_sold > 0 AND model_id IS NOT NULL
        GROUP BY ALL
    ), years AS (
        SELECT dealer_id, sale_year, sum(r)::BIGINT AS r FROM sold GROUP BY ALL
    ), kept AS (
        SELECT b.dealer_id, b.sale_year, sum(a.r) AS earlier, sum(b.r) AS later,
            sum(a.r) * sum(b.u) / sum(a.u) AS volume, sum(b.u * a.r / a.u) AS mix
        FROM sold a JOIN sold b ON a.dealer_id = b.dealer_id AND a.model_id = b.model_id
            AND a.sale_year::BIGINT + 1 = b.sale_year
        GROUP BY ALL)
    SELECT b.dealer_id, b.sale_year, a.r AS revenue_before,
        coalesce(earlier, 0)::BIGINT AS kept_before, coalesce(volume, 0) AS after_volume,
        coalesce(mix, 0) AS after_mix, coalesce(later, 0)::BIGINT AS after_price, b.r AS revenue
    FROM years a JOIN years b ON a.dealer_id = b.dealer_id AND a.sale_year::BIGINT + 1 = b.sale_year
    LEFT JOIN kept k ON k.dealer_id = b.dealer_id AND k.sale_year = b.sale_year"""
