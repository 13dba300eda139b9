"""DuckDB reference queries that compute each load's expected output from a data folder.

The tests compare each job with its query. The queries favor simplicity: they run merges
sequentially and assign consecutive surrogate keys. Where key values are unspecified, the key
column is omitted.
"""

from __future__ import annotations

from forecourt.schema import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_KEYS,
    FLAT_COLUMNS,
    MEASURES,
    MODEL,
    SALE_IDS,
    Dimension,
)

FACT_KEYS_SQL = ", ".join(FACT_KEYS)
SALE_IDS_SQL = ", ".join(SALE_IDS)
FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)
IDS_AND_MEASURES_SQL = ", ".join(SALE_IDS + MEASURES)
ALL_IDS_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in SALE_IDS)
ANY_KEY_NULL = " OR ".join(f"{key} IS NULL" for key in FACT_KEYS)
SALE_DATE = """CASE WHEN sale_year BETWEEN 1900 AND 2999
    THEN try(make_date(sale_year, sale_month, sale_day)) END"""


def normalize_text_sql(expr: str) -> str:
    lowered = (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"nullif(trim(regexp_replace({lowered}, ' +', ' ', 'g'), ' '), '')"


def build_silver_sql(sales: str) -> str:
    return f"""(
        SELECT *, model_id AS model_category, revenue / nullif(units_sold, 0) AS rev_per_unit
        FROM {sales})"""


def build_source_facts_sql(
    sales: str, prefix: str = "stored", columns: str = FACT_COLUMNS_SQL
) -> str:
    """Build a subquery of source facts, looking up surrogate keys in `<prefix>_dim_*`."""
    joins = " ".join(
        f"LEFT JOIN {prefix}_{dim.table} USING ({dim.id})" for dim in DIMENSIONS
    )
    return f"(SELECT {columns} FROM {build_silver_sql(sales)} {joins})"


def build_dimension_joins_sql(prefix: str = "stored") -> str:
    return " ".join(
        f"LEFT JOIN {prefix}_{dim.table} USING ({dim.key})" for dim in DIMENSIONS
    )


def build_denormalized_sql(columns: str, prefix: str = "stored") -> str:
    """Build a query selecting `columns` from `<prefix>_fact_sales` joined to its dimensions."""
    return (
        f"SELECT {columns} FROM {prefix}_fact_sales {build_dimension_joins_sql(prefix)}"
    )


def build_members_sql(sales: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT DISTINCT '{dim.name}' AS dimension, {dim.id} AS member_id,
            {dim.attribute or "NULL::VARCHAR"} AS member_name FROM {build_silver_sql(sales)}"""
        for dim in DIMENSIONS
    )


def build_fact_merge_sql(target: str, source: str) -> str:
    measures = ", ".join(
        f"CASE WHEN o.n = 1 THEN o.{m} ELSE t.{m} END AS {m}" for m in MEASURES
    )
    return f"""
        SELECT {measures}, {FACT_KEYS_SQL}
        FROM {target} t LEFT JOIN (
            SELECT *, count(*) OVER (PARTITION BY {FACT_KEYS_SQL}) AS n FROM {source} QUALIFY n = 1
        ) o USING ({FACT_KEYS_SQL})
        UNION ALL
        SELECT {FACT_COLUMNS_SQL} FROM {source} ANTI JOIN {target} USING ({FACT_KEYS_SQL})"""


def build_load_ctes(sales: str, input_prefix: str, output_prefix: str) -> str:
    """Build the `<output_prefix>_*` CTEs that result from loading `sales` into `<input_prefix>_*`.

    Name attributes are not updated, since no query built on these CTEs selects a merged name.
    """
    ctes = []
    for dim in DIMENSIONS:
        member_columns = ", ".join(dim.member_columns)
        target = f"{input_prefix}_{dim.table}"
        ctes.append(f"""{output_prefix}_{dim.table} AS MATERIALIZED (
            SELECT {member_columns}, {dim.key} FROM {target}
            UNION ALL
            SELECT {member_columns}, row_number() OVER () + greatest(0,
                (SELECT max({dim.key}) FROM {target}),
                (SELECT max({dim.key}) FROM {input_prefix}_fact_sales))
            FROM (SELECT DISTINCT {member_columns} FROM {build_silver_sql(sales)})
            ANTI JOIN {target} USING ({dim.id}))""")
    fact_sql = build_fact_merge_sql(
        f"{input_prefix}_fact_sales", build_source_facts_sql(sales, output_prefix)
    )
    return ", ".join(
        [*ctes, f"{output_prefix}_fact_sales AS MATERIALIZED ({fact_sql})"]
    )


def build_sequential_loads_sql(batches: range) -> str:
    """Build a query for the final facts after loading each incremental batch in sequence."""
    prefixes = ["stored", *(f"after_{batch_no}" for batch_no in batches)]
    ctes = [
        build_load_ctes(
            f"(FROM incremental_car_sales WHERE batch_no = {batch_no})",
            input_prefix,
            output_prefix,
        )
        for batch_no, input_prefix, output_prefix in zip(
            batches, prefixes, prefixes[1:]
        )
    ]
    return f"WITH {', '.join(ctes)} {build_denormalized_sql(IDS_AND_MEASURES_SQL, prefixes[-1])}"


def _build_step_counts_sql(
    run_no: int, sales: str, input_prefix: str, output_prefix: str
) -> str:
    """Build a query for a load's per-step row counts. Requires the CTEs from `build_load_ctes`."""
    steps = {
        "fact_sales": (build_source_facts_sql(sales, output_prefix), FACT_KEYS_SQL)
    }
    for dim in DIMENSIONS:
        member_columns = ", ".join(dim.member_columns)
        steps[dim.table] = (
            f"(SELECT DISTINCT {member_columns} FROM {build_silver_sql(sales)})",
            dim.id,
        )
    gold_queries = [
        f"""SELECT {run_no}, '{table}', (SELECT count(*) FROM {source}),
            (SELECT count(*) FROM {source} ANTI JOIN {input_prefix}_{table} USING ({join_keys})),
            (SELECT count(*) FROM {input_prefix}_{table} SEMI JOIN (
                SELECT {join_keys} FROM {source} GROUP BY {join_keys} HAVING count(*) = 1) USING ({join_keys})),
            (SELECT coalesce(sum(n), 0)::BIGINT FROM (
                SELECT {join_keys}, count(*) AS n FROM {source} GROUP BY {join_keys} HAVING n > 1
            ) SEMI JOIN {input_prefix}_{table} USING ({join_keys})),
            (SELECT count(*) FROM {output_prefix}_{table})"""
        for table, (source, join_keys) in steps.items()
    ]
    silver_query = f"""
        SELECT {run_no} AS run_no, 'silver' AS step, count(*) AS offered, count(*) AS inserted,
            0::BIGINT AS updated, 0::BIGINT AS set_aside, count(*) AS row_count FROM {sales}"""
    return " UNION ALL ".join([silver_query, *gold_queries])


def _build_initial_dimension_sql(dimension: Dimension) -> str:
    member_columns = ", ".join(dimension.member_columns)
    return (
        f"SELECT DISTINCT {member_columns} FROM {build_silver_sql('bronze_car_sales')}"
    )


def _build_dimension_merge_sql(dimension: Dimension, equality_op: str = "=") -> str:
    member_columns = ", ".join(dimension.member_columns)
    attribute = dimension.attribute
    match_condition = f"m.{dimension.id} {equality_op} s.{dimension.id}"
    updated_attribute = f"""
        CASE WHEN (SELECT count(*) FROM members m WHERE {match_condition}) = 1
            THEN (SELECT max(m.{attribute}) FROM members m WHERE {match_condition})
            ELSE s.{attribute} END AS {attribute},"""
    return f"""
        WITH members AS (SELECT DISTINCT {member_columns} FROM {build_silver_sql("incremental_car_sales")})
        SELECT s.{dimension.id}, {updated_attribute if attribute else ""} {dimension.key} AS stored_key
        FROM stored_{dimension.table} s
        UNION ALL
        SELECT {member_columns}, NULL FROM members m
        WHERE NOT EXISTS (FROM stored_{dimension.table} s WHERE {match_condition})"""


_EMPTY_STAR = ", ".join(
    f"empty_{table} AS (FROM stored_{table} LIMIT 0)"
    for table in [*(dim.table for dim in DIMENSIONS), "fact_sales"]
)

VALIDATED_LINES_CTES = r"""
    numbered AS (
        SELECT file_name, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS raw_line
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM landing_files)
    ), split AS (
        SELECT *, [
            CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
        FROM numbered WHERE line_no > 1 AND raw_line <> ''
    ), judged AS MATERIALIZED (
        SELECT *, CASE
            WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'quoting'
            WHEN len(f) <> 12 THEN 'field_count'
            WHEN NOT list_bool_and(
                    [regexp_full_match(f[i], '(-?[0-9]+)?') FOR i IN [4, 5, 7, 8, 9]])
                OR (f[4] <> '' AND try_cast(f[4] AS BIGINT) IS NULL)
                OR list_bool_or(
                    [f[i] <> '' AND try_cast(f[i] AS INT) IS NULL FOR i IN [5, 7, 8, 9]])
                THEN 'number'
        END AS reason
        FROM split
    ), landed AS (
        SELECT file_name, nullif(f[1], '') AS branch_id, nullif(f[2], '') AS dealer_id,
            nullif(f[3], '') AS model_id, try_cast(f[4] AS BIGINT) AS revenue,
            try_cast(f[5] AS INT) AS units_sold, nullif(f[6], '') AS date_id,
            try_cast(f[7] AS INT) AS sale_day, try_cast(f[8] AS INT) AS sale_month,
            try_cast(f[9] AS INT) AS sale_year, nullif(f[10], '') AS branch_name,
            nullif(f[11], '') AS dealer_name, nullif(f[12], '') AS product_name
        FROM judged WHERE reason IS NULL
    )"""

LANDED_SALES = f"WITH {VALIDATED_LINES_CTES} SELECT * FROM landed"

REJECTED_LINES = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT file_name, line_no, raw_line, reason FROM judged WHERE reason IS NOT NULL"""

SILVER_SALES = f"SELECT * FROM {build_silver_sql('bronze_car_sales')}"

SALES_WITH_MODEL_PREFIX = """
    SELECT *, regexp_extract(model_id, '^[^-]*') AS model_prefix FROM bronze_car_sales"""

SALES_WITH_STRING_YEAR = """
    SELECT * REPLACE (sale_year::VARCHAR AS sale_year), model_id AS model_category
    FROM bronze_car_sales"""

INITIAL_BRANCHES = _build_initial_dimension_sql(BRANCH)
INITIAL_DEALERS = _build_initial_dimension_sql(DEALER)
INITIAL_MODELS = _build_initial_dimension_sql(MODEL)
INITIAL_DATES = _build_initial_dimension_sql(DATE)

MERGED_BRANCHES = _build_dimension_merge_sql(BRANCH)
MERGED_DEALERS = _build_dimension_merge_sql(DEALER)
MERGED_MODELS = _build_dimension_merge_sql(MODEL)
MERGED_DATES = _build_dimension_merge_sql(DATE)
NULL_SAFE_MERGED_BRANCHES = _build_dimension_merge_sql(BRANCH, "IS NOT DISTINCT FROM")

DENSE_MEMBER_KEYS = f"""
    SELECT *, row_number() OVER (PARTITION BY dimension
        ORDER BY member_id NULLS FIRST, member_name NULLS FIRST) AS member_key
    FROM ({build_members_sql("bronze_car_sales")})"""

DATE_CALENDAR = f"""
    WITH votes AS (
        SELECT date_id, {SALE_DATE} AS sale_date, count(*) AS n
        FROM (FROM bronze_car_sales UNION ALL BY NAME FROM incremental_car_sales) GROUP BY ALL
    ), usual AS (
        SELECT date_id, first(sale_date ORDER BY n DESC, sale_date) AS calendar_date,
            max(n) / sum(n) AS agreement
        FROM votes WHERE sale_date IS NOT NULL GROUP BY date_id)
    SELECT dim_date_key, date_id, calendar_date, year(calendar_date)::INT AS calendar_year,
        quarter(calendar_date)::INT AS calendar_quarter,
        month(calendar_date)::INT AS calendar_month, isodow(calendar_date)::INT AS iso_weekday,
        agreement
    FROM stored_dim_date LEFT JOIN usual USING (date_id)"""

INITIAL_FACT = f"SELECT * FROM {build_source_facts_sql('bronze_car_sales')}"

MERGED_FACT = build_fact_merge_sql(
    "stored_fact_sales", build_source_facts_sql("incremental_car_sales")
)

AMBIGUOUS_FACTS = f"""
    WITH rivals AS (
        SELECT {FACT_KEYS_SQL}, count(*) AS offers, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
            min(units_sold) AS min_units_sold, max(units_sold) AS max_units_sold
        FROM {build_source_facts_sql("incremental_car_sales")} SEMI JOIN stored_fact_sales USING ({FACT_KEYS_SQL})
        GROUP BY {FACT_KEYS_SQL} HAVING count(*) > 1)
    SELECT {FACT_KEYS_SQL}, {SALE_IDS_SQL}, offers, min_revenue, max_revenue, min_units_sold, max_units_sold
    FROM rivals {build_dimension_joins_sql()}"""

FACT_WITH_AMBIGUITIES_RESOLVED = f"""
    WITH offers AS MATERIALIZED {build_source_facts_sql("incremental_car_sales", columns=f"{FACT_COLUMNS_SQL}, landed_at")},
    settled AS MATERIALIZED (
        FROM offers ANTI JOIN stored_fact_sales USING ({FACT_KEYS_SQL})
        UNION ALL
        FROM offers SEMI JOIN stored_fact_sales USING ({FACT_KEYS_SQL})
        QUALIFY row_number() OVER (PARTITION BY {FACT_KEYS_SQL}
            ORDER BY landed_at DESC, revenue DESC NULLS LAST, units_sold DESC NULLS LAST) = 1)
    {build_fact_merge_sql("stored_fact_sales", "settled")}"""

AGGREGATED_FACT = f"""
    WITH sums AS (
        SELECT sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
            sum(revenue) / nullif(sum(units_sold), 0) AS rev_per_unit, {FACT_KEYS_SQL}
        FROM {build_source_facts_sql("bronze_car_sales")} WHERE NOT ({ANY_KEY_NULL}) GROUP BY {FACT_KEYS_SQL})
    SELECT * FROM sums
    UNION ALL
    SELECT {FACT_COLUMNS_SQL} FROM stored_fact_sales ANTI JOIN sums USING ({FACT_KEYS_SQL})"""

_MIN_KEY_JOINS = " ".join(
    f"""JOIN (SELECT {dim.id}, min({dim.key}) AS {dim.key} FROM stored_{dim.table} GROUP BY 1)
        USING ({dim.id})"""
    for dim in DIMENSIONS
)
ONE_FACT_PER_SALE = f"SELECT {FACT_COLUMNS_SQL} FROM {build_silver_sql('bronze_car_sales')} {_MIN_KEY_JOINS}"

DELIVERED_SALES_WITH_ALL_IDS = f"""
    SELECT {IDS_AND_MEASURES_SQL} FROM {build_silver_sql("incremental_car_sales")} WHERE {ALL_IDS_NOT_NULL}"""

STORED_TABLE_SIZES = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{dim.table}' AS table_name, count(*) AS row_count,
                coalesce(max({dim.key}), 0) + 1 AS next_key FROM stored_{dim.table}"""
            for dim in DIMENSIONS
        ),
        "SELECT 'fact_sales', count(*), NULL FROM stored_fact_sales",
    ]
)

STAR_AFTER_INITIAL_LOAD = f"""
    WITH {_EMPTY_STAR}, {build_load_ctes("bronze_car_sales", "empty", "built")}
    {build_denormalized_sql(", ".join(FLAT_COLUMNS), "built")}"""

STAR_AFTER_DELIVERIES = f"""
    WITH {build_load_ctes("incremental_car_sales", "stored", "merged")}
    {build_denormalized_sql(IDS_AND_MEASURES_SQL, "merged")}"""

STAR_AFTER_TWO_LOADS = f"""
    WITH {_EMPTY_STAR}, {build_load_ctes("bronze_car_sales", "empty", "built")},
        {build_load_ctes("incremental_car_sales", "built", "merged")}
    {build_denormalized_sql(IDS_AND_MEASURES_SQL, "merged")}"""

STEP_LOG_AFTER_TWO_LOADS = f"""
    WITH {_EMPTY_STAR}, {build_load_ctes("bronze_car_sales", "empty", "built")},
        {build_load_ctes("incremental_car_sales", "built", "merged")}
    {_build_step_counts_sql(1, "bronze_car_sales", "empty", "built")}
    UNION ALL {_build_step_counts_sql(2, "incremental_car_sales", "built", "merged")}"""

STAR_AFTER_LANDED_FILES = f"""
    WITH {VALIDATED_LINES_CTES}, {build_load_ctes("landed", "stored", "merged")}
    {build_denormalized_sql(f"{SALE_IDS_SQL}, revenue, units_sold", "merged")}"""

STAR_AFTER_SIX_BATCHES = build_sequential_loads_sql(range(1, 7))

_MERGED_DIMENSION_SIZES = " UNION ALL ".join(
    f"""SELECT '{dim.table}', count(*), count(*) - count({dim.id}), NULL
        FROM merged_{dim.table}""" for dim in DIMENSIONS
)
TABLE_SIZES_AFTER_FULL_EXTRACT = f"""
    WITH {build_load_ctes("bronze_car_sales", "stored", "merged")}
    SELECT 'fact_sales' AS table_name, count(*) AS row_count,
        count(*) FILTER ({ANY_KEY_NULL}) AS null_rows, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM merged_fact_sales
    UNION ALL {_MERGED_DIMENSION_SIZES}"""

FACT_WITH_DEDUPLICATED_DEALERS = f"""
    WITH survivors AS (
        SELECT dim_dealer_key, min(dim_dealer_key) OVER (PARTITION BY dealer_id) AS survivor
        FROM stored_dim_dealer WHERE dealer_id IS NOT NULL
    ), copies AS (
        SELECT *, row_number() OVER (PARTITION BY {FACT_COLUMNS_SQL}) AS copy_no FROM stored_fact_sales
    )
    SELECT {FACT_COLUMNS_SQL} FROM (
        SELECT DISTINCT copies.*
            REPLACE (coalesce(survivor, copies.dim_dealer_key) AS dim_dealer_key)
        FROM copies LEFT JOIN survivors ON copies.dim_dealer_key = survivors.dim_dealer_key)"""

FACT_WITHOUT_NULL_KEY_DUPLICATES = f"""
    SELECT {FACT_COLUMNS_SQL} FROM stored_fact_sales
    QUALIFY NOT ({ANY_KEY_NULL}) OR row_number() OVER (PARTITION BY {FACT_COLUMNS_SQL}) = 1"""

FACT_WITH_EXACT_PRICES = f"""
    SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit, {FACT_KEYS_SQL}
    FROM stored_fact_sales"""

_NORMALIZED_IDS = ", ".join(
    f"{normalize_text_sql(name)} AS {name}" for name in SALE_IDS
)
_ALL_IDS_MATCH = " AND ".join(f"s.{name} = f.{name}" for name in SALE_IDS)
_NON_NULL_IDS_MATCH = " AND ".join(
    f"coalesce(s.{name} = f.{name}, true)" for name in SALE_IDS
)
_NULL_ID_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in SALE_IDS)
FACT_WITHOUT_CANCELLED_SALES = f"""
    WITH sales AS MATERIALIZED (
        SELECT *, {_NULL_ID_COUNT} AS missing FROM (
            SELECT {_NORMALIZED_IDS}, revenue, units_sold
            FROM (FROM bronze_car_sales UNION ALL BY NAME FROM incremental_car_sales))
    ), facts AS MATERIALIZED (
        SELECT *, {ALL_IDS_NOT_NULL} AS is_known, EXISTS (FROM sales s WHERE {_ALL_IDS_MATCH}) AS is_held
        FROM ({build_denormalized_sql(f"{FACT_COLUMNS_SQL}, {_NORMALIZED_IDS}")}) f
    ), judged AS MATERIALIZED (
        SELECT *, is_known AND NOT is_held
            AND avg(is_held::INT) OVER (PARTITION BY date_id, is_known) >= 0.5 AS is_suspect
        FROM facts)
    SELECT {FACT_COLUMNS_SQL} FROM judged WHERE NOT is_suspect
    UNION ALL
    SELECT {FACT_COLUMNS_SQL} FROM (FROM judged WHERE is_suspect) f SEMI JOIN (FROM sales WHERE missing > 0) s
    ON {_NON_NULL_IDS_MATCH} AND (missing = 1 OR s.revenue IS NOT DISTINCT FROM f.revenue
        AND s.units_sold IS NOT DISTINCT FROM f.units_sold)"""

MEMBERS_WITH_PLACEHOLDERS = " UNION ALL ".join(
    f"""SELECT DISTINCT '{dim.name}' AS dimension, {dim.key} AS member_key, {dim.id} AS member_id
        FROM stored_{dim.table} FULL JOIN stored_fact_sales USING ({dim.key})
        WHERE {dim.key} IS NOT NULL"""
    for dim in DIMENSIONS
)
