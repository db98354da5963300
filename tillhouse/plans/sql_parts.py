"""DuckDB SQL expressions and CTEs shared by the ``*_SQL`` constants."""

from tillhouse.schema import DATA_COLUMNS, KEY_COLUMNS, TABLES, VALUE_COLUMNS

DATA_COLUMN_LIST = ", ".join(DATA_COLUMNS)
STACKED_COLUMNS = ", ".join(("table_name", *KEY_COLUMNS, *VALUE_COLUMNS))

IS_CORRUPT = "(description IS NULL AND unit_price IS NOT DISTINCT FROM 0)"
UNIT_PRICE_EXPR = (
    "TRY_CAST(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) AS DECIMAL(10,2))"
)
QUANTITY_EXPR = "TRY_CAST(abs(CAST(quantity AS HUGEINT)) AS INTEGER)"
INVOICE_TIMESTAMP_EXPR = r"""CASE
    WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END"""

NON_CORRUPT_LINES_CTE = f"kept AS (SELECT * FROM raw_lines WHERE NOT {IS_CORRUPT})"
DISTINCT_LINES_CTES = f"""{NON_CORRUPT_LINES_CTE},
distinct_lines AS (SELECT min(src_order) AS src_order, {DATA_COLUMN_LIST} FROM kept GROUP BY ALL)"""

LOADABLE_LINES_CTES = f"""converted AS (
    SELECT * REPLACE (
        coalesce(invoice_no, '') AS invoice_no, coalesce(stock_code, '') AS stock_code,
        coalesce(description, '') AS description, coalesce(country, '') AS country,
        {QUANTITY_EXPR} AS quantity, {INVOICE_TIMESTAMP_EXPR} AS invoice_date, {UNIT_PRICE_EXPR} AS unit_price)
    FROM kept),
ready AS (
    SELECT * FROM converted
    WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
        AND invoice_date IS NOT NULL
        AND length(invoice_no) <= 7 AND length(stock_code) <= 50 AND length(country) <= 50)"""

STORED_OWNERSHIP = """SELECT DISTINCT customer_id, stock_code
    FROM db_invoice JOIN db_invoice_details USING (invoice_no)"""
LINE_OWNERSHIP = f"""SELECT DISTINCT customer_id, stock_code FROM raw_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND NOT {IS_CORRUPT}"""
OWNED_CTE = f"owned AS ({STORED_OWNERSHIP})"
LATER_PURCHASES_CTE = """later AS (
    SELECT DISTINCT customer_id, stock_code FROM raw_lines WHERE quantity > 0)"""

REMAINING_ROWS_CTES = """left_customer AS (FROM db_customer ANTI JOIN delete_requests USING (customer_id)),
left_product AS (FROM db_product ANTI JOIN delete_requests USING (stock_code)),
left_invoice AS (
    FROM db_invoice ANTI JOIN delete_requests AS a USING (invoice_no)
    ANTI JOIN delete_requests AS b USING (customer_id)),
left_invoice_details AS (
    FROM db_invoice_details ANTI JOIN delete_requests AS a USING (invoice_no)
    ANTI JOIN delete_requests AS b USING (stock_code)
    ANTI JOIN (FROM db_invoice EXCEPT FROM left_invoice) AS c USING (invoice_no))"""


def render_per_table(template: str, separator: str = "\nUNION ALL BY NAME\n") -> str:
    """Render ``template`` for each table, substituting ``{name}``, ``{key}`` and ``{values}``."""
    return separator.join(
        template.format(
            name=table.name, key=", ".join(table.key), values=", ".join(table.values)
        )
        for table in TABLES
    )


def first_row_ctes(source: str, per: str = "") -> str:
    """Build the ``new_<table>`` CTEs, which select the first row per key from ``source``.

    ``per`` is an optional list of extra partition columns and must end with a comma.
    """
    return render_per_table(
        f"new_{{name}} AS (SELECT {per} {{key}}, {{values}} FROM {source}"
        f" QUALIFY row_number() OVER (PARTITION BY {per} {{key}} ORDER BY src_order) = 1)",
        ",\n",
    )


def stack_tables_sql(prefix: str, columns: str = STACKED_COLUMNS) -> str:
    """Build a union of the four ``<prefix>_<table>`` relations, tagged with ``table_name``."""
    union_sql = render_per_table(
        f"SELECT '{{name}}' AS table_name, * FROM {prefix}_{{name}}"
    )
    return f"SELECT {columns} FROM ({union_sql})"


def ranked_neighbors_sql(ownership_table: str = "owned", per: str = "") -> str:
    """Build a query that ranks each item's neighbors by cosine similarity.

    ``per`` is an optional list of extra partition columns and must end with a comma.
    """
    return f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {per} stock_code) AS n FROM {ownership_table}),
    pairs AS (
        SELECT {per} a.stock_code, b.stock_code AS neighbor_code,
            round(count(*) / sqrt(any_value(a.n) * any_value(b.n)), 12) AS similarity
        FROM counted AS a JOIN counted AS b USING ({per} customer_id)
        WHERE a.stock_code <> b.stock_code GROUP BY ALL)
    SELECT {per} stock_code,
        CAST(row_number() OVER (
            PARTITION BY {per} stock_code ORDER BY similarity DESC, neighbor_code) AS INTEGER)
            AS rank,
        neighbor_code, similarity
    FROM pairs"""


def offers(requests_sql: str, neighbors_sql: str = ranked_neighbors_sql()) -> str:
    """Build the CTEs that compute top-N recommendations (``offers``) from ``owned``.

    ``requests_sql`` must return ``(customer_id, top_n)``.
    """
    return f"""partners AS ({neighbors_sql}),
nominated AS (
    SELECT customer_id, top_n, stock_code AS owned_code, neighbor_code AS stock_code, similarity
    FROM ({requests_sql}) JOIN owned USING (customer_id) JOIN partners USING (stock_code)
    WHERE rank <= top_n),
scores AS (
    SELECT customer_id, top_n, stock_code, count(*) AS nominations,
        CAST(sum(CAST(similarity AS DECIMAL(18,12))) AS DOUBLE) AS score
    FROM nominated ANTI JOIN owned USING (customer_id, stock_code) GROUP BY ALL),
offers AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY customer_id, top_n ORDER BY score DESC, stock_code) AS INTEGER) AS rank
    FROM scores QUALIFY rank <= top_n)"""


ALL_OWNERS = "SELECT DISTINCT customer_id, 5 AS top_n FROM owned"
OFFERS_CTES = f"{OWNED_CTE}, {offers(ALL_OWNERS)}"
REQUEST_OFFERS_CTES = f"""{OWNED_CTE},
requests AS (
    SELECT DISTINCT request_id, customer_id, coalesce(top_n, 5) AS top_n,
        coalesce(customer_id IN (SELECT customer_id FROM owned), false) AS known
    FROM rec_requests),
{offers("SELECT DISTINCT customer_id, top_n FROM requests")}"""
