"""DuckDB reference queries for the exact quality checks. Tests compare each job against them."""

from __future__ import annotations

from forecourt.plans.sql import (
    ALL_IDS_NOT_NULL,
    SALE_IDS_SQL,
    VALIDATED_LINES_CTES,
    FACT_KEYS_SQL,
    SALE_DATE,
    normalize_text_sql,
    build_denormalized_sql,
    build_members_sql,
    build_source_facts_sql,
)
from forecourt.schema import DIMENSIONS, SALE_IDS, SALES_COLUMNS, SALES_SCHEMA

_RULES = {
    "missing_id": " OR ".join(
        f"regexp_full_match(ifnull({name}, ''), ' *')" for name in SALE_IDS
    ),
    "missing_measure": "revenue IS NULL OR units_sold IS NULL",
    "zero_units": "units_sold = 0",
    "bad_date": f"({SALE_DATE}) IS NULL",
}
_REASONS = ", ".join(
    f"CASE WHEN {condition} THEN '{rule}' END" for rule, condition in _RULES.items()
)
QUARANTINED_SALES = f"""
    SELECT *, concat_ws(',', {_REASONS}) AS reasons FROM bronze_car_sales WHERE reasons <> ''"""

_RULE_FAILURE_COUNTS = " UNION ALL ".join(
    f"""SELECT batch_no, '{rule}' AS rule, count(*) AS sale_rows,
        count(*) FILTER ({condition}) AS failed_rows,
        (SELECT (count(*) FILTER ({condition}) + 1) / (count(*) + 2) FROM bronze_car_sales)
            AS usual_share
    FROM incremental_car_sales GROUP BY batch_no"""
    for rule, condition in _RULES.items()
)
RULE_FAILURE_DRIFT = f"""
    SELECT *, (failed_rows / sale_rows - usual_share)
        / sqrt(usual_share * (1 - usual_share) / sale_rows) > 4 AS is_unusual
    FROM ({_RULE_FAILURE_COUNTS})"""

DUPLICATE_FILES = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT file_name, landed_at, first(file_name) OVER copies AS original_name, repeated_lines
    FROM landing_files
    NATURAL JOIN (SELECT file_name, count(*)::INT AS repeated_lines FROM judged GROUP BY 1)
    WINDOW copies AS (PARTITION BY csv_text ORDER BY landed_at, file_name)
    QUALIFY original_name <> file_name"""

_SIZES = {
    field.name: (
        f"length({field.name})"
        if field.dataType.simpleString() == "string"
        else field.name
    )
    for field in SALES_SCHEMA
}
COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        min({size})::BIGINT AS smallest, max({size})::BIGINT AS largest
    FROM bronze_car_sales""" for name, size in _SIZES.items()
)

NAME_CONFLICTS = """
    WITH names AS (
        SELECT 'branch' AS dimension, branch_id AS member_id, branch_name AS name, count(*) AS n
        FROM bronze_car_sales GROUP BY ALL
        UNION ALL
        SELECT 'dealer', dealer_id, dealer_name, count(*) FROM bronze_car_sales GROUP BY ALL)
    SELECT dimension, member_id, count(*) AS name_count, sum(n)::BIGINT AS sale_rows,
        first(name ORDER BY name IS NULL, n DESC, name) AS usual_name,
        first(n ORDER BY name IS NULL, n DESC, name) AS usual_rows
    FROM names WHERE member_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_ID_COUNTS = " UNION ALL ".join(
    f"""SELECT '{dim.name}' AS dimension, {dim.id} AS member_id, count(*) AS sale_rows,
        {normalize_text_sql(dim.id)} AS plain_id FROM bronze_car_sales GROUP BY ALL"""
    for dim in DIMENSIONS
)
ID_VARIANTS = f"""
    SELECT dimension, member_id, sale_rows, first(member_id) OVER spellings AS usual_id,
        first(sale_rows) OVER spellings AS usual_rows
    FROM ({_ID_COUNTS}) WHERE plain_id IS NOT NULL
    WINDOW spellings AS (PARTITION BY dimension, plain_id ORDER BY sale_rows DESC, member_id)
    QUALIFY usual_id <> member_id"""

DUPLICATE_GRAINS = f"""
    SELECT {SALE_IDS_SQL}, count(*) AS sale_rows, count(DISTINCT [revenue, units_sold]) AS versions,
        sum(revenue)::BIGINT AS revenue
    FROM bronze_car_sales WHERE {ALL_IDS_NOT_NULL} GROUP BY {SALE_IDS_SQL} HAVING count(*) > 1"""

CALENDAR_CONFLICTS = f"""
    WITH dates AS (
        SELECT date_id, {SALE_DATE} AS sale_date, count(*) AS n FROM bronze_car_sales GROUP BY ALL)
    SELECT date_id, count(*) AS date_count, min(sale_date) AS first_date,
        max(sale_date) AS last_date, first(sale_date ORDER BY n DESC, sale_date) AS usual_date,
        (sum(n) - max(n))::BIGINT AS other_rows
    FROM dates WHERE date_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY date_id HAVING count(*) > 1"""

_STORED_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{dim.name}' AS dimension, {dim.id} AS member_id, {dim.key} AS stored_key,
        {dim.attribute or "NULL"} AS stored_name FROM stored_{dim.table}"""
    for dim in DIMENSIONS
)
MEMBER_CHANGES = f"""
    SELECT dimension, member_id, member_name, stored_key, stored_name,
        CASE WHEN stored_key IS NULL THEN 'new'
            WHEN member_name IS DISTINCT FROM stored_name THEN 'changed'
            ELSE 'unchanged' END AS status
    FROM ({build_members_sql("incremental_car_sales")})
    LEFT JOIN ({_STORED_MEMBERS}) USING (dimension, member_id)"""

FACT_MERGE_ACTIONS = f"""
    WITH offered AS (
        SELECT {FACT_KEYS_SQL}, count(*) AS offers, sum(revenue) AS new_revenue, sum(units_sold) AS new_units
        FROM {build_source_facts_sql("bronze_car_sales")} GROUP BY ALL
    ), compared AS (
        SELECT {FACT_KEYS_SQL}, offers, new_revenue, count(is_stored) AS stored_rows,
            bool_and(revenue IS NOT DISTINCT FROM new_revenue
                AND units_sold IS NOT DISTINCT FROM new_units) AS same,
            sum(coalesce(new_revenue, 0) - coalesce(revenue, 0)) AS difference
        FROM offered LEFT JOIN (SELECT *, true AS is_stored FROM stored_fact_sales) USING ({FACT_KEYS_SQL})
        GROUP BY ALL)
    SELECT {FACT_KEYS_SQL}, offers, stored_rows,
        CASE WHEN stored_rows = 0 THEN 'insert' WHEN offers > 1 THEN 'ambiguous'
            WHEN same THEN 'unchanged' ELSE 'update' END AS merge_action,
        (CASE merge_action WHEN 'insert' THEN coalesce(new_revenue, 0)
            WHEN 'update' THEN difference ELSE 0 END)::BIGINT AS revenue_change
    FROM compared"""

_ROWS_PER_ID = ", ".join(
    f"(SELECT count(*) FROM stored_{dim.table} d WHERE d.{dim.id} = s.{dim.id})"
    for dim in DIMENSIONS
)
FANOUT_BY_YEAR = f"""
    WITH counted AS (
        SELECT sale_year, coalesce(revenue, 0) AS revenue, [{_ROWS_PER_ID}] AS counts
        FROM bronze_car_sales s
    ), multiplied AS (
        SELECT *, list_product([greatest(n, 1) FOR n IN counts])::BIGINT AS multiplier FROM counted)
    SELECT sale_year, count(*) AS sale_rows, sum(multiplier)::BIGINT AS fact_rows,
        count(*) FILTER (multiplier > 1) AS multiplied_sales,
        count(*) FILTER (list_min(counts) = 0) AS unmatched_sales,
        sum(revenue)::BIGINT AS source_revenue, sum(revenue * multiplier)::BIGINT AS fact_revenue
    FROM multiplied GROUP BY sale_year"""

KEY_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{dim.name}' AS dimension,
        (SELECT count(*) FROM stored_fact_sales) AS fact_rows,
        (SELECT count(*) FROM stored_fact_sales WHERE {dim.key} IS NULL) AS null_key_facts,
        (SELECT count({dim.key}) FROM stored_fact_sales
            ANTI JOIN stored_{dim.table} USING ({dim.key})) AS dangling_facts,
        (SELECT count(*) FROM stored_{dim.table}) AS member_rows,
        (SELECT count(*) FROM stored_{dim.table} WHERE {dim.id} IS NULL) AS null_id_members,
        (SELECT count({dim.id}) FROM (
            SELECT {dim.id} FROM stored_{dim.table} GROUP BY 1 HAVING count(*) > 1
        )) AS repeated_ids,
        (SELECT count(*) FROM stored_{dim.table}
            ANTI JOIN stored_fact_sales USING ({dim.key})) AS unused_members"""
    for dim in DIMENSIONS
)

SOURCE_GOLD_DIFFERENCES = f"""
    WITH source AS (
        SELECT dealer_id, date_id, count(*) AS n, sum(revenue) AS revenue, sum(units_sold) AS units
        FROM bronze_car_sales GROUP BY ALL
    ), gold AS (
        SELECT dealer_id, date_id, count(*) AS n, sum(revenue) AS revenue, sum(units_sold) AS units
        FROM ({build_denormalized_sql("dealer_id, date_id, revenue, units_sold")}) GROUP BY ALL
    ), both_sides AS (
        SELECT coalesce(s.dealer_id, g.dealer_id) AS dealer_id,
            coalesce(s.date_id, g.date_id) AS date_id,
            coalesce(s.n, 0) AS source_rows, coalesce(g.n, 0) AS gold_rows,
            coalesce(s.revenue, 0)::BIGINT AS source_revenue,
            coalesce(g.revenue, 0)::BIGINT AS gold_revenue,
            coalesce(s.units, 0)::BIGINT AS source_units, coalesce(g.units, 0)::BIGINT AS gold_units
        FROM source s FULL JOIN gold g
            ON s.dealer_id IS NOT DISTINCT FROM g.dealer_id
            AND s.date_id IS NOT DISTINCT FROM g.date_id)
    SELECT *, CASE WHEN gold_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'gold_only'
        ELSE 'different' END AS status
    FROM both_sides
    WHERE source_rows <> gold_rows OR source_revenue <> gold_revenue
        OR source_units <> gold_units"""

DEALER_GROUPS = f"""
    WITH RECURSIVE names AS (
        SELECT DISTINCT dealer_id, {normalize_text_sql("dealer_name")} AS name
        FROM (
            SELECT dealer_id, dealer_name FROM bronze_car_sales
            UNION ALL SELECT dealer_id, dealer_name FROM incremental_car_sales
            UNION ALL SELECT dealer_id, dealer_name FROM stored_dim_dealer)
        WHERE dealer_id <> ''
    ), reach(dealer_id, other_id) AS (
        SELECT dealer_id, dealer_id FROM names
        UNION
        SELECT reach.dealer_id, b.dealer_id
        FROM reach JOIN names a ON a.dealer_id = reach.other_id JOIN names b ON b.name = a.name)
    SELECT dealer_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""


def _build_majority_id_join_sql(id_col: str, join_keys: str, predicate: str) -> str:
    return f"""LEFT JOIN (
        SELECT {join_keys}, {id_col} AS usual_{id_col} FROM bronze_car_sales
        WHERE {predicate} AND trim({id_col}, ' ') <> '' GROUP BY {join_keys}, {id_col}
        QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY {join_keys})) USING ({join_keys})"""


_RECOVERY_CONDITIONS = {
    name: f"coalesce(trim({name}, ' '), '') = '' AND usual_{name} IS NOT NULL"
    for name in ("branch_id", "dealer_id", "date_id")
}
_REPAIRED_COLUMNS = ", ".join(
    (
        f"if({_RECOVERY_CONDITIONS[name]}, usual_{name}, {name}) AS {name}"
        if name in _RECOVERY_CONDITIONS
        else name
    )
    for name in SALES_COLUMNS
)
_RECOVERED_COLUMN_NAMES = ", ".join(
    f"if({condition}, '{name}', NULL)"
    for name, condition in _RECOVERY_CONDITIONS.items()
)
_HAS_DEALER, _HAS_BRANCH = (
    f"trim({name}, ' ') <> ''" for name in ("dealer_name", "branch_name")
)
SALES_WITH_RECOVERED_IDS = f"""
    SELECT {_REPAIRED_COLUMNS}, concat_ws(',', {_RECOVERED_COLUMN_NAMES}) AS recovered
    FROM bronze_car_sales
    {_build_majority_id_join_sql("branch_id", "branch_name, dealer_name", f"{_HAS_BRANCH} AND {_HAS_DEALER}")}
    {_build_majority_id_join_sql("dealer_id", "dealer_name", _HAS_DEALER)}
    {_build_majority_id_join_sql("date_id", "sale_year, sale_month, sale_day", f"{SALE_DATE} IS NOT NULL")}"""
