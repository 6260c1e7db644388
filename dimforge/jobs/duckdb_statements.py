"""DuckDB statements that state what jobs return, over the raw tables as views.

They are an independent second statement of each result: the warehouse is
computed here in closed form (for each key, its first and last accepting
load, and the latest load that did not reject it), while the Spark jobs
replay the loads one merge at a time.  Tests run both and compare.
"""

from __future__ import annotations

SP = "' '"


def _long(c: str, t: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, {SP}), '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract(trim({c}, {SP}), '^[+-]?[0-9]+') AS {t}) END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, {SP}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(trim({c}, {SP}) AS DATE) END"
    )


def _dec(c: str, p: int, s: int) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, {SP}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}, {SP}) AS DECIMAL({p},{s})) END"
    )


def _ts(c: str) -> str:
    return f"strptime({c}, '%Y%m%d%H%M%S')"


def _nn(c: str) -> str:
    return f"NULLIF({c}, '')"


# Typed staging rows of every announced load, per source.
STAGED_CTES = f"""
cl AS (SELECT DISTINCT load_date FROM load_controls WHERE source = 'customers'),
pl AS (SELECT DISTINCT load_date FROM load_controls WHERE source = 'products'),
il AS (SELECT DISTINCT load_date FROM load_controls WHERE source = 'invoices'),
cs AS (
  SELECT load_date, {_long('ID')} AS ID, {_nn('Nombre')} AS Nombre, {_nn('Ubicacion')} AS Ubicacion,
         {_nn('Segmento')} AS Segmento
  FROM customer_snapshots WHERE {_nn('ID')} IS NOT NULL AND load_date IN (SELECT load_date FROM cl)),
ps AS (
  SELECT load_date, {_long('ID')} AS ID, {_nn('Nombre')} AS Nombre, {_nn('Categoria')} AS Categoria,
         {_dec(_nn('Precio'), 18, 14)} AS Precio
  FROM product_snapshots WHERE {_nn('ID')} IS NOT NULL AND load_date IN (SELECT load_date FROM pl)),
xs AS (
  SELECT load_date, {_long('ID')} AS ID, {_date(_nn('Fecha'))} AS Fecha, {_long('ClienteID')} AS ClienteID,
         {_long('ProductoID')} AS ProductoID, {_long('Cantidad')} AS Cantidad, {_dec(_nn('Total'), 14, 2)} AS Total
  FROM invoice_snapshots
  WHERE {_nn('ID')} IS NOT NULL AND {_nn('ClienteID')} IS NOT NULL AND {_nn('ProductoID')} IS NOT NULL
    AND load_date IN (SELECT load_date FROM il))
"""


def _lookup_dim(name: str, id_col: str, col: str, value: str, rows: str, loads: str, limit: int) -> str:
    return f"""
{name}_b AS (SELECT DISTINCT load_date, {col} AS v FROM {rows} WHERE {col} IS NOT NULL AND length({col}) <= {limit}),
{name}_g AS (
  SELECT v, min(load_date) AS f, max(load_date) AS l,
         bool_or(load_date = (SELECT max(load_date) FROM {loads})) AS in_last
  FROM {name}_b GROUP BY v),
{name} AS (
  SELECT row_number() OVER (ORDER BY f, v) AS {id_col}, v AS {value},
         {_ts('f')} AS created_at, CASE WHEN l > f THEN {_ts('l')} END AS updated_at,
         CASE WHEN NOT in_last THEN {_ts('(SELECT max(load_date) FROM ' + loads + ')')} END AS deleted_at
  FROM {name}_g)"""


def _entity(name: str, key_out: str, id_col: str, rows: str, loads: str, cols: list[str], status: str) -> str:
    """Closed form of a keyed snapshot merge.

    ``status`` is a CASE over one distinct row per (load, key) giving the
    first reject reason, or NULL when the row is accepted.
    """
    anyv = ", ".join(f"any_value({c}) AS {c}" for c in cols)
    return f"""
{name}_k AS (
  SELECT load_date, ID, count(*) AS n, {anyv}
  FROM (SELECT DISTINCT load_date, ID, {', '.join(cols)} FROM {rows} WHERE ID IS NOT NULL) GROUP BY load_date, ID),
{name}_s AS (
  SELECT *, CASE WHEN reason IS NULL THEN 'A' ELSE 'R' END AS st
  FROM (SELECT *, CASE WHEN n > 1 THEN 'repeated_key' ELSE {status} END AS reason FROM {name}_k)),
{name}_a AS (SELECT ID, min(load_date) AS f, max(load_date) AS l FROM {name}_s WHERE st = 'A' GROUP BY ID),
{name}_grid AS (
  SELECT a.ID, g.load_date, s.st,
         row_number() OVER (PARTITION BY a.ID ORDER BY g.load_date DESC) AS rk
  FROM {name}_a a JOIN {loads} g ON g.load_date >= a.f
  LEFT JOIN {name}_s s ON s.ID = a.ID AND s.load_date = g.load_date
  WHERE s.st IS DISTINCT FROM 'R'),
{name}_d AS (SELECT ID, CASE WHEN st = 'A' THEN NULL ELSE {_ts('load_date')} END AS deleted_at
             FROM {name}_grid WHERE rk = 1),
{name}_r AS (
  SELECT row_number() OVER (ORDER BY a.f, a.ID) AS {id_col}, a.ID AS {key_out}, s.*,
         {_ts('a.f')} AS created_at, CASE WHEN a.l > a.f THEN {_ts('a.l')} END AS updated_at, d.deleted_at
  FROM {name}_a a JOIN {name}_s s ON s.ID = a.ID AND s.load_date = a.l JOIN {name}_d d ON d.ID = a.ID)"""


WAREHOUSE_CTES = (
    "WITH "
    + STAGED_CTES.strip()
    + ","
    + _lookup_dim("dim_location", "id_location", "Ubicacion", "city", "cs", "cl", 50)
    + ","
    + _lookup_dim("dim_segment", "id_segment", "Segmento", "segment_name", "cs", "cl", 50)
    + ","
    + _lookup_dim("dim_product_category", "id_category", "Categoria", "category_name", "ps", "pl", 100)
    + ","
    + _entity(
        "prod",
        "product_code",
        "id_product",
        "ps",
        "pl",
        ["Nombre", "Categoria", "Precio"],
        "CASE WHEN Categoria IS NULL OR length(Categoria) > 100 THEN 'unresolved_reference' "
        "WHEN Nombre IS NULL OR Precio IS NULL THEN 'missing_value' WHEN length(Nombre) > 150 THEN 'too_large' END",
    )
    + """,
dim_product AS (
  SELECT r.id_product, r.product_code, r.Nombre AS product_name, c.id_category, r.Precio AS price,
         r.created_at, r.updated_at, r.deleted_at
  FROM prod_r r JOIN dim_product_category c ON c.category_name = r.Categoria)"""
    + ","
    + _entity(
        "cust",
        "customer_code",
        "id_customer",
        "cs",
        "cl",
        ["Nombre", "Ubicacion", "Segmento"],
        "CASE WHEN length(Nombre) > 150 THEN 'too_large' END",
    )
    + """,
dim_customer AS (
  SELECT r.id_customer, r.customer_code, r.Nombre AS customer_name, s.id_segment, l.id_location,
         r.created_at, r.updated_at, r.deleted_at
  FROM cust_r r LEFT JOIN dim_segment s ON s.segment_name = r.Segmento
  LEFT JOIN dim_location l ON l.city = r.Ubicacion),
cal_span AS (
  SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi
  FROM (SELECT """
    + _date(_nn("Fecha"))
    + """ AS d FROM invoice_snapshots WHERE load_date IN (SELECT load_date FROM il)) WHERE d IS NOT NULL),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
         CAST(day(d) AS TINYINT) AS day_of_month, CAST(month(d) AS TINYINT) AS month,
         strftime(d, '%B') AS month_name, CAST(quarter(d) AS TINYINT) AS quarter,
         CAST(year(d) AS SMALLINT) AS year, CAST(weekofyear(d) AS TINYINT) AS week_of_year,
         isodow(d) >= 6 AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM cal_span)),
xr AS (
  SELECT x.*, c.id_customer, p.id_product,
         CASE WHEN x.Fecha BETWEEN (SELECT lo FROM cal_span) AND (SELECT hi FROM cal_span)
              THEN CAST(strftime(x.Fecha, '%Y%m%d') AS INTEGER) END AS id_date
  FROM xs x
  LEFT JOIN (SELECT customer_code, id_customer, created_at FROM dim_customer) c
    ON c.customer_code = x.ClienteID AND c.created_at <= """
    + _ts("x.load_date")
    + """
  LEFT JOIN (SELECT product_code, id_product, created_at FROM dim_product) p
    ON p.product_code = x.ProductoID AND p.created_at <= """
    + _ts("x.load_date")
    + """)"""
    + ","
    + _entity(
        "fact",
        "invoice_id",
        "id_fact",
        "xr",
        "il",
        ["Fecha", "ClienteID", "ProductoID", "Cantidad", "Total", "id_customer", "id_product", "id_date"],
        "CASE WHEN id_customer IS NULL OR id_product IS NULL OR id_date IS NULL THEN 'unresolved_reference' "
        "WHEN Cantidad IS NOT NULL AND TRY_CAST(Cantidad AS INTEGER) IS NULL THEN 'too_large' END",
    )
    + """,
fact_invoices AS (
  SELECT id_fact, invoice_id, id_customer, id_product, id_date, CAST(Cantidad AS INTEGER) AS quantity,
         Total AS total_amount, created_at, updated_at, deleted_at
  FROM fact_r)
"""
)

DIM_LOCATION_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_location"
DIM_SEGMENT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_segment"
DIM_PRODUCT_CATEGORY_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product_category"
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
FACT_INVOICES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_invoices"
CUSTOMER_SURROGATE_KEYS_SQL = WAREHOUSE_CTES + "SELECT customer_code, id_customer FROM dim_customer"
CALENDAR_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
CALENDAR_PREVIEW_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date ORDER BY date_id LIMIT 20"
CALENDAR_DAYS_SQL = WAREHOUSE_CTES + "SELECT full_date FROM dim_date"
MONTH_NAMES_SQL = WAREHOUSE_CTES + "SELECT full_date, month_name FROM dim_date"
ISO_WEEKS_SQL = WAREHOUSE_CTES + "SELECT full_date, week_of_year FROM dim_date"
WEEKENDS_SQL = WAREHOUSE_CTES + "SELECT full_date, is_weekend FROM dim_date"

WAREHOUSE_SUMMARY_SQL = (
    WAREHOUSE_CTES
    + """
SELECT 'dim_date' AS table_name, count(*) AS rows, count(*) AS live_rows, 0 AS deleted_rows FROM dim_date
UNION ALL SELECT 'dim_location', count(*), count(*) FILTER (WHERE deleted_at IS NULL),
  count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM dim_location
UNION ALL SELECT 'dim_segment', count(*), count(*) FILTER (WHERE deleted_at IS NULL),
  count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM dim_segment
UNION ALL SELECT 'dim_product_category', count(*), count(*) FILTER (WHERE deleted_at IS NULL),
  count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM dim_product_category
UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (WHERE deleted_at IS NULL),
  count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), count(*) FILTER (WHERE deleted_at IS NULL),
  count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM dim_customer
UNION ALL SELECT 'fact_invoices', count(*), count(*) FILTER (WHERE deleted_at IS NULL),
  count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM fact_invoices"""
)

FACTS_OF_YEAR_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_invoices WHERE id_date BETWEEN 20230101 AND 20231231"

STAR_JOIN_SQL = (
    WAREHOUSE_CTES
    + """SELECT f.id_fact, d.year, d.quarter, p.product_name, f.quantity
FROM fact_invoices f JOIN dim_date d ON d.date_id = f.id_date JOIN dim_product p ON p.id_product = f.id_product"""
)

SNOWFLAKE_JOIN_SQL = (
    WAREHOUSE_CTES
    + """SELECT f.id_fact, l.city, f.total_amount
FROM fact_invoices f JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_location l ON l.id_location = c.id_location"""
)

UNITS_BY_QUARTER_AND_NAME_SQL = (
    WAREHOUSE_CTES
    + """SELECT d.year, d.quarter, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_invoices f JOIN dim_date d ON d.date_id = f.id_date JOIN dim_product p ON p.id_product = f.id_product
GROUP BY 1, 2, 3"""
)

_RANKED_NAMES = (
    WAREHOUSE_CTES
    + """, q AS (
SELECT d.year, d.quarter, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_invoices f JOIN dim_date d ON d.date_id = f.id_date JOIN dim_product p ON p.id_product = f.id_product
GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter
        ORDER BY total_quantity DESC NULLS LAST, product_name) AS INTEGER) AS rank FROM q)
"""
)
TOP_THREE_NAMES_PER_QUARTER_SQL = _RANKED_NAMES + "SELECT year, quarter, rank, product_name, total_quantity FROM r WHERE rank <= 3"
TOP_NAME_PER_QUARTER_SQL = _RANKED_NAMES + "SELECT year, quarter, product_name, total_quantity FROM r WHERE rank = 1"

SPEND_BY_CUSTOMER_MONTH_SQL = (
    WAREHOUSE_CTES
    + """SELECT f.id_customer, d.year, d.month, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS spent
FROM fact_invoices f JOIN dim_date d ON d.date_id = f.id_date GROUP BY 1, 2, 3"""
)

_COHORT = (
    WAREHOUSE_CTES
    + """, spend AS (
SELECT f.id_customer, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS annual_spent
FROM fact_invoices f WHERE f.id_date BETWEEN 20240101 AND 20241231 GROUP BY 1),
cohort AS (
SELECT CAST(row_number() OVER (ORDER BY s.annual_spent DESC NULLS LAST, c.customer_code) AS INTEGER) AS rank,
       s.id_customer, c.customer_code, c.customer_name, s.annual_spent
FROM spend s JOIN dim_customer c ON c.id_customer = s.id_customer
ORDER BY s.annual_spent DESC NULLS LAST, c.customer_code LIMIT 5)
"""
)
TOP_SPENDERS_SQL = _COHORT + "SELECT * FROM cohort"
COHORT_FACTS_SQL = (
    _COHORT
    + """SELECT f.id_fact, f.id_customer, k.customer_name, f.id_date, f.total_amount
FROM fact_invoices f JOIN cohort k ON k.id_customer = f.id_customer"""
)
COHORT_MONTHLY_SPEND_SQL = (
    _COHORT
    + """SELECT d.year, d.month, k.customer_name, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS monthly_spent
FROM fact_invoices f JOIN cohort k ON k.id_customer = f.id_customer JOIN dim_date d ON d.date_id = f.id_date
GROUP BY 1, 2, 3"""
)
COHORT_PRODUCT_PURCHASES_SQL = (
    _COHORT
    + """SELECT d.year, d.month, k.customer_name, p.product_name,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS total_spent
FROM fact_invoices f JOIN cohort k ON k.id_customer = f.id_customer JOIN dim_date d ON d.date_id = f.id_date
JOIN dim_product p ON p.id_product = f.id_product GROUP BY 1, 2, 3, 4"""
)


def _region(active_only: bool) -> str:
    extra = " AND f.deleted_at IS NULL" if active_only else ""
    return (
        WAREHOUSE_CTES
        + f"""SELECT d.year, d.month, l.city AS region, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS total_sales
FROM fact_invoices f JOIN dim_date d ON d.date_id = f.id_date JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_location l ON l.id_location = c.id_location WHERE d.year = 2023{extra} GROUP BY 1, 2, 3"""
    )


MONTHLY_SALES_BY_CITY_SQL = _region(False)
MONTHLY_ACTIVE_SALES_BY_CITY_SQL = _region(True)

PARTIAL_BATCH_FACTS_SQL = (
    WAREHOUSE_CTES
    + """SELECT id_fact, invoice_id, id_customer, id_product, id_date, quantity, total_amount,
       created_at, updated_at, CAST(NULL AS TIMESTAMP) AS deleted_at FROM fact_invoices"""
)

# -- raw-table statements --------------------------------------------------------------------

DISTINCT_INVOICE_ID_AS_LONG_SQL = f"SELECT DISTINCT ID AS text, {_long('ID')} AS value FROM invoice_snapshots"
DISTINCT_QUANTITY_AS_INT_SQL = (
    f"SELECT DISTINCT Cantidad AS text, {_long('Cantidad', 'INTEGER')} AS value FROM invoice_snapshots"
)
DISTINCT_INVOICE_DATE_PARSED_SQL = f"SELECT DISTINCT Fecha AS text, {_date('Fecha')} AS value FROM invoice_snapshots"
DISTINCT_MONEY_TEXT_AS_DECIMAL_SQL = f"""SELECT text, {_dec('text', 18, 14)} AS as_price, {_dec('text', 14, 2)} AS as_amount
FROM (SELECT Precio AS text FROM product_snapshots UNION SELECT Total FROM invoice_snapshots)"""
_VALID_DATES = f"(SELECT DISTINCT {_date('Fecha')} AS invoice_date FROM invoice_snapshots) v WHERE invoice_date IS NOT NULL"
VALID_DATE_KEYS_SQL = f"SELECT invoice_date, CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER) AS date_id FROM {_VALID_DATES}"
VALID_DATE_PARTS_SQL = f"""SELECT invoice_date, CAST(day(invoice_date) AS TINYINT) AS day_of_month,
CAST(month(invoice_date) AS TINYINT) AS month, CAST(quarter(invoice_date) AS TINYINT) AS quarter,
CAST(year(invoice_date) AS SMALLINT) AS year FROM {_VALID_DATES}"""
VALID_DATE_OFFSETS_SQL = f"""SELECT invoice_date, CAST(invoice_date + INTERVAL 30 DAY AS DATE) AS plus_30,
CAST(invoice_date - INTERVAL 1 DAY AS DATE) AS minus_1 FROM {_VALID_DATES}"""
SNAPSHOT_ROW_COUNTS_SQL = """SELECT 'customers' AS source, load_date, count(*) AS rows FROM customer_snapshots GROUP BY 2
UNION ALL SELECT 'products', load_date, count(*) FROM product_snapshots GROUP BY 2
UNION ALL SELECT 'invoices', load_date, count(*) FROM invoice_snapshots GROUP BY 2"""
CITIES_PER_LOAD_SQL = "SELECT DISTINCT load_date, NULLIF(Ubicacion, '') AS Ubicacion FROM customer_snapshots"
LANDED_AGAINST_STAGED_SQL = f"""
SELECT 'customers' AS source, load_date, count(*) AS landed_rows,
       count(*) FILTER (WHERE {_nn('ID')} IS NOT NULL) AS staged_rows,
       count(*) - count(*) FILTER (WHERE {_nn('ID')} IS NOT NULL) AS dropped_rows
FROM customer_snapshots GROUP BY 2
UNION ALL SELECT 'products', load_date, count(*), count(*) FILTER (WHERE {_nn('ID')} IS NOT NULL),
       count(*) - count(*) FILTER (WHERE {_nn('ID')} IS NOT NULL) FROM product_snapshots GROUP BY 2
UNION ALL SELECT 'invoices', load_date, count(*),
       count(*) FILTER (WHERE {_nn('ID')} IS NOT NULL AND {_nn('ClienteID')} IS NOT NULL AND {_nn('ProductoID')} IS NOT NULL),
       count(*) - count(*) FILTER (WHERE {_nn('ID')} IS NOT NULL AND {_nn('ClienteID')} IS NOT NULL
                                     AND {_nn('ProductoID')} IS NOT NULL)
FROM invoice_snapshots GROUP BY 2"""
INVOICES_WITH_CODES_SQL = f"""SELECT * FROM invoice_snapshots
WHERE {_nn('ID')} IS NOT NULL AND {_nn('ClienteID')} IS NOT NULL AND {_nn('ProductoID')} IS NOT NULL"""
CURRENT_INVOICE_SNAPSHOT_SQL = """SELECT * FROM invoice_snapshots WHERE load_date =
(SELECT max(load_date) FROM load_controls WHERE source = 'invoices')"""
LOAD_STAMPS_AS_TIMESTAMPS_SQL = f"SELECT DISTINCT load_date, {_ts('load_date')} AS load_ts FROM load_controls"
_CURRENT = "(SELECT max(load_date) FROM load_controls WHERE source = '{src}')"
STAGED_CUSTOMERS_SQL = (
    f"WITH {STAGED_CTES.strip()} SELECT ID, Nombre, Ubicacion, Segmento FROM cs "
    f"WHERE load_date = {_CURRENT.format(src='customers')}"
)
STAGED_PRODUCTS_SQL = (
    f"WITH {STAGED_CTES.strip()} SELECT ID, Nombre, Categoria, Precio FROM ps "
    f"WHERE load_date = {_CURRENT.format(src='products')}"
)
STAGED_INVOICES_SQL = (
    f"WITH {STAGED_CTES.strip()} SELECT ID, Fecha, ClienteID, ProductoID, Cantidad, Total FROM xs "
    f"WHERE load_date = {_CURRENT.format(src='invoices')}"
)
CUSTOMER_CODE_SIDES_SQL = f"""WITH {STAGED_CTES.strip()},
lds AS (SELECT load_date, row_number() OVER (ORDER BY load_date DESC) AS k FROM cl),
t AS (SELECT DISTINCT ID FROM cs WHERE ID IS NOT NULL AND load_date = (SELECT load_date FROM lds WHERE k = 2)),
s AS (SELECT DISTINCT ID FROM cs WHERE ID IS NOT NULL AND load_date = (SELECT load_date FROM lds WHERE k = 1))
SELECT coalesce(t.ID, s.ID) AS customer_code,
       CASE WHEN t.ID IS NOT NULL AND s.ID IS NOT NULL THEN 'both'
            WHEN s.ID IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS side
FROM t FULL OUTER JOIN s ON t.ID = s.ID"""


# -- rejects, merges and checks ---------------------------------------------------------------


def _lookup_rejects(table: str, col: str, rows: str, limit: int) -> str:
    return f"""SELECT '{table}' AS table_name, load_date, v AS natural_key, 'too_large' AS reason, CAST(1 AS BIGINT) AS rows
FROM (SELECT DISTINCT load_date, {col} AS v FROM {rows} WHERE {col} IS NOT NULL AND length({col}) > {limit})"""


def _entity_rejects(table: str, name: str, rows: str, cols: list[str]) -> str:
    return f"""SELECT '{table}' AS table_name, load_date, CAST(ID AS VARCHAR) AS natural_key, reason,
       CAST(CASE WHEN reason = 'repeated_key' THEN n ELSE 1 END AS BIGINT) AS rows
FROM {name}_s WHERE reason IS NOT NULL
UNION ALL
SELECT '{table}', load_date, NULL, 'null_key', count(*)
FROM (SELECT DISTINCT load_date, {', '.join(cols)} FROM {rows} WHERE ID IS NULL) GROUP BY load_date"""


LOAD_REJECTS_SQL = (
    WAREHOUSE_CTES
    + _lookup_rejects("dim_location", "Ubicacion", "cs", 50)
    + "\nUNION ALL "
    + _lookup_rejects("dim_segment", "Segmento", "cs", 50)
    + "\nUNION ALL "
    + _lookup_rejects("dim_product_category", "Categoria", "ps", 100)
    + "\nUNION ALL "
    + _entity_rejects("dim_product", "prod", "ps", ["Nombre", "Categoria", "Precio"])
    + "\nUNION ALL "
    + _entity_rejects("dim_customer", "cust", "cs", ["Nombre", "Ubicacion", "Segmento"])
    + "\nUNION ALL "
    + _entity_rejects("fact_invoices", "fact", "xs", ["Fecha", "ClienteID", "ProductoID", "Cantidad", "Total"])
)

_NEWEST = """, newest AS (SELECT max(load_date) AS l3 FROM cl),
second AS (SELECT max(load_date) AS l2 FROM cl WHERE load_date < (SELECT l3 FROM newest)),
at3 AS (SELECT ID, st FROM cust_s WHERE load_date = (SELECT l3 FROM newest)),
before AS (SELECT ID, f FROM cust_a WHERE f <= (SELECT l2 FROM second)),
state2 AS (
  SELECT a.ID, s.st,
         row_number() OVER (PARTITION BY a.ID ORDER BY g.load_date DESC) AS rk
  FROM before a JOIN cl g ON g.load_date >= a.f AND g.load_date <= (SELECT l2 FROM second)
  LEFT JOIN cust_s s ON s.ID = a.ID AND s.load_date = g.load_date
  WHERE s.st IS DISTINCT FROM 'R')
"""
MERGED_UPDATES_SQL = (
    WAREHOUSE_CTES
    + _NEWEST
    + """SELECT c.* FROM dim_customer c JOIN before b ON b.ID = c.customer_code
JOIN at3 ON at3.ID = c.customer_code AND at3.st = 'A'"""
)
MERGED_INSERTS_SQL = (
    WAREHOUSE_CTES
    + _NEWEST
    + """SELECT c.* FROM dim_customer c JOIN cust_a a ON a.ID = c.customer_code
WHERE a.f = (SELECT l3 FROM newest)"""
)
MERGED_SOFT_DELETES_SQL = (
    WAREHOUSE_CTES
    + _NEWEST
    + """SELECT c.* FROM dim_customer c JOIN before b ON b.ID = c.customer_code
WHERE c.customer_code NOT IN (SELECT ID FROM at3)"""
)
MERGED_REVIVALS_SQL = (
    WAREHOUSE_CTES
    + _NEWEST
    + """SELECT c.* FROM dim_customer c JOIN at3 ON at3.ID = c.customer_code AND at3.st = 'A'
JOIN state2 s ON s.ID = c.customer_code AND s.rk = 1 AND s.st IS NULL"""
)

REPEATED_CODES_SQL = (
    WAREHOUSE_CTES
    + """SELECT source, load_date, ID AS code, sum(c) AS n_rows, count(*) AS n_versions FROM (
  SELECT 'customers' AS source, load_date, ID, count(*) AS c FROM cs WHERE ID IS NOT NULL
    GROUP BY load_date, ID, Nombre, Ubicacion, Segmento
  UNION ALL SELECT 'products', load_date, ID, count(*) FROM ps WHERE ID IS NOT NULL
    GROUP BY load_date, ID, Nombre, Categoria, Precio
  UNION ALL SELECT 'invoices', load_date, ID, count(*) FROM xs WHERE ID IS NOT NULL
    GROUP BY load_date, ID, Fecha, ClienteID, ProductoID, Cantidad, Total)
GROUP BY 1, 2, 3 HAVING count(*) > 1"""
)


ORPHAN_CODES_SQL = f"""WITH
cs AS (SELECT load_date, {_long('ID')} AS ID FROM customer_snapshots WHERE {_nn('ID')} IS NOT NULL),
ps AS (SELECT load_date, {_long('ID')} AS ID FROM product_snapshots WHERE {_nn('ID')} IS NOT NULL),
xs AS (SELECT load_date, {_long('ClienteID')} AS ClienteID, {_long('ProductoID')} AS ProductoID
       FROM invoice_snapshots
       WHERE {_nn('ID')} IS NOT NULL AND {_nn('ClienteID')} IS NOT NULL AND {_nn('ProductoID')} IS NOT NULL),
cf AS (SELECT ID, min(load_date) AS f FROM cs WHERE ID IS NOT NULL GROUP BY ID),
pf AS (SELECT ID, min(load_date) AS f FROM ps WHERE ID IS NOT NULL GROUP BY ID)
SELECT x.load_date, 'ClienteID' AS column_name, x.ClienteID AS code, count(*) AS n_rows
FROM xs x LEFT JOIN cf ON cf.ID = x.ClienteID
WHERE x.ClienteID IS NOT NULL AND (cf.f IS NULL OR cf.f > x.load_date) GROUP BY 1, 2, 3
UNION ALL
SELECT x.load_date, 'ProductoID', x.ProductoID, count(*)
FROM xs x LEFT JOIN pf ON pf.ID = x.ProductoID
WHERE x.ProductoID IS NOT NULL AND (pf.f IS NULL OR pf.f > x.load_date) GROUP BY 1, 2, 3"""


def _loss(src: str, table: str, cols: dict[str, str], required: list[str]) -> str:
    keep = " AND ".join(f"{_nn(c)} IS NOT NULL" for c in required)
    parts = []
    for c, expr in cols.items():
        parts.append(
            f"SELECT '{src}' AS source, load_date, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {keep} AND {_nn(c)} IS NOT NULL AND ({expr}) IS NULL) AS lost_values "
            f"FROM {table} GROUP BY load_date"
        )
    return "\nUNION ALL ".join(parts)


CAST_LOSSES_SQL = "\nUNION ALL ".join(
    [
        _loss("customers", "customer_snapshots", {"ID": _long("ID")}, ["ID"]),
        _loss("products", "product_snapshots", {"ID": _long("ID"), "Precio": _dec("Precio", 18, 14)}, ["ID"]),
        _loss(
            "invoices",
            "invoice_snapshots",
            {
                "ID": _long("ID"),
                "Fecha": _date("Fecha"),
                "ClienteID": _long("ClienteID"),
                "ProductoID": _long("ProductoID"),
                "Cantidad": _long("Cantidad"),
                "Total": _dec("Total", 14, 2),
            },
            ["ID", "ClienteID", "ProductoID"],
        ),
    ]
)

_CURRENT_STAGED = (
    "WITH "
    + STAGED_CTES.strip()
    + """,
ccur AS (SELECT * FROM cs WHERE load_date = (SELECT max(load_date) FROM cl)),
pcur AS (SELECT * FROM ps WHERE load_date = (SELECT max(load_date) FROM pl)),
xcur AS (SELECT * FROM xs WHERE load_date = (SELECT max(load_date) FROM il))
"""
)


def _too_long(src: str, rel: str, col: str, n: int) -> str:
    return (
        f"SELECT '{src}' AS source, '{col}' AS column_name, {col} AS value, count(*) AS n_rows "
        f"FROM {rel} WHERE length({col}) > {n} GROUP BY 3"
    )


MISFIT_VALUES_SQL = (
    _CURRENT_STAGED
    + "\nUNION ALL ".join(
        [
            _too_long("customers", "ccur", "Nombre", 150),
            _too_long("customers", "ccur", "Ubicacion", 50),
            _too_long("customers", "ccur", "Segmento", 50),
            _too_long("products", "pcur", "Nombre", 150),
            _too_long("products", "pcur", "Categoria", 100),
            "SELECT 'invoices', 'Cantidad', CAST(Cantidad AS VARCHAR), count(*) FROM xcur "
            "WHERE Cantidad IS NOT NULL AND TRY_CAST(Cantidad AS INTEGER) IS NULL GROUP BY 3",
        ]
    )
)

_SINGLE = """
one AS (
  SELECT load_date, ID, any_value(Nombre) AS Nombre, any_value(Ubicacion) AS Ubicacion, any_value(Segmento) AS Segmento
  FROM (SELECT DISTINCT load_date, ID, Nombre, Ubicacion, Segmento FROM cs WHERE ID IS NOT NULL)
  GROUP BY load_date, ID HAVING count(*) = 1),
idx AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS i FROM cl),
p AS (SELECT o.*, x.i FROM one o JOIN idx x USING (load_date)),
w AS (
  SELECT *, lag(i) OVER (PARTITION BY ID ORDER BY i) AS pi,
         lag(struct_pack(a := Nombre, b := Ubicacion, c := Segmento)) OVER (PARTITION BY ID ORDER BY i) AS pv,
         lead(i) OVER (PARTITION BY ID ORDER BY i) AS ni
  FROM p)
"""
CUSTOMER_CHANGES_SQL = (
    "WITH "
    + STAGED_CTES.strip()
    + ","
    + _SINGLE
    + """SELECT load_date, ID AS customer_code,
       CASE WHEN pi IS NULL THEN 'new' WHEN pi < i - 1 THEN 'back' ELSE 'changed' END AS change
FROM w WHERE pi IS NULL OR pi < i - 1
   OR pv IS DISTINCT FROM struct_pack(a := Nombre, b := Ubicacion, c := Segmento)
UNION ALL
SELECT x.load_date, w.ID, 'gone' FROM w JOIN idx x ON x.i = w.i + 1
WHERE w.ni IS NULL OR w.ni > w.i + 1"""
)

INVOICE_CORRECTIONS_SQL = (
    "WITH "
    + STAGED_CTES.strip()
    + """,
one AS (
  SELECT load_date, ID, any_value(Cantidad) AS q, any_value(Total) AS t
  FROM (SELECT DISTINCT load_date, ID, Fecha, ClienteID, ProductoID, Cantidad, Total FROM xs WHERE ID IS NOT NULL)
  GROUP BY load_date, ID HAVING count(*) = 1),
idx AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS i FROM il),
w AS (
  SELECT o.load_date, o.ID, x.i, o.q, o.t, lag(x.i) OVER (PARTITION BY o.ID ORDER BY x.i) AS pi,
         lag(o.q) OVER (PARTITION BY o.ID ORDER BY x.i) AS pq, lag(o.t) OVER (PARTITION BY o.ID ORDER BY x.i) AS pt
  FROM one o JOIN idx x USING (load_date))
SELECT load_date, ID AS invoice_id, pq AS old_quantity, q AS new_quantity, pt AS old_total, t AS new_total
FROM w WHERE pi = i - 1 AND (pq IS DISTINCT FROM q OR pt IS DISTINCT FROM t)"""
)

LATE_INVOICES_SQL = (
    "WITH "
    + STAGED_CTES.strip()
    + """,
firsts AS (SELECT ID, min(load_date) AS first_load FROM xs WHERE ID IS NOT NULL GROUP BY ID),
dated AS (
  SELECT f.ID, f.first_load, min(x.Fecha) AS invoice_date
  FROM firsts f JOIN xs x ON x.ID = f.ID AND x.load_date = f.first_load GROUP BY f.ID, f.first_load),
exp AS (
  SELECT d.ID, d.first_load, d.invoice_date,
         (SELECT min(load_date) FROM il WHERE CAST(strptime(substr(load_date, 1, 8), '%Y%m%d') AS DATE) > d.invoice_date)
           AS expected_load
  FROM dated d WHERE d.invoice_date IS NOT NULL)
SELECT ID AS invoice_id, invoice_date, expected_load, first_load FROM exp
WHERE expected_load IS NOT NULL AND first_load > expected_load"""
)

_RESOLVED = (
    WAREHOUSE_CTES
    + """, cur AS (SELECT * FROM xs WHERE load_date = (SELECT max(load_date) FROM il)),
res AS (
  SELECT cur.ID AS invoice_id, cur.ClienteID AS customer_code_raw, cur.ProductoID AS product_code_raw,
         c.id_customer, p.id_product, CAST(strftime(cur.Fecha, '%Y%m%d') AS INTEGER) AS id_date
  FROM cur LEFT JOIN dim_customer c ON c.customer_code = cur.ClienteID
  LEFT JOIN dim_product p ON p.product_code = cur.ProductoID)
"""
)
CUSTOMER_KEYS_OF_INVOICES_SQL = _RESOLVED + "SELECT invoice_id, customer_code_raw, id_customer FROM res"
FACT_KEYS_OF_INVOICES_SQL = _RESOLVED + "SELECT * FROM res"
MISSING_FACT_KEYS_SQL = (
    _RESOLVED
    + """, chk AS (SELECT invoice_id, customer_code_raw, product_code_raw, id_customer, id_product,
       CASE WHEN id_date IN (SELECT date_id FROM dim_date) THEN id_date END AS id_date FROM res)
SELECT invoice_id, customer_code_raw, product_code_raw, 'invoice_id' AS column_name FROM chk WHERE invoice_id IS NULL
UNION ALL SELECT invoice_id, customer_code_raw, product_code_raw, 'id_customer' FROM chk WHERE id_customer IS NULL
UNION ALL SELECT invoice_id, customer_code_raw, product_code_raw, 'id_product' FROM chk WHERE id_product IS NULL
UNION ALL SELECT invoice_id, customer_code_raw, product_code_raw, 'id_date' FROM chk WHERE id_date IS NULL"""
)
INVOICE_DATE_KEYS_SQL = (
    f"WITH {STAGED_CTES.strip()} SELECT ID AS invoice_id, Fecha AS invoice_date, "
    "CAST(strftime(Fecha, '%Y%m%d') AS INTEGER) AS id_date FROM xs "
    "WHERE load_date = (SELECT max(load_date) FROM il)"
)
RENAMED_INVOICES_SQL = (
    f"WITH {STAGED_CTES.strip()} SELECT ID AS invoice_id, ClienteID AS customer_code_raw, "
    "ProductoID AS product_code_raw, Fecha AS invoice_date, Cantidad AS quantity, Total AS total_amount FROM xs "
    "WHERE load_date = (SELECT max(load_date) FROM il)"
)
TYPED_INVOICES_SQL = f"""SELECT load_date, {_long('ID')} AS ID, {_date('Fecha')} AS Fecha, {_long('ClienteID')} AS ClienteID,
{_long('ProductoID')} AS ProductoID, {_long('Cantidad')} AS Cantidad, {_dec('Total', 14, 2)} AS Total
FROM invoice_snapshots"""
SEGMENTS_WITH_DEFAULTS_SQL = (
    f"WITH {STAGED_CTES.strip()} SELECT DISTINCT Segmento AS segment_name, 'crm' AS source_system, "
    "CAST(NULL AS VARCHAR) AS note FROM cs WHERE Segmento IS NOT NULL AND load_date = (SELECT max(load_date) FROM cl)"
)
QUANTITY_AND_AMOUNT_TEXT_SQL = (
    f"WITH {STAGED_CTES.strip()} SELECT DISTINCT Cantidad, Total, CAST(Cantidad AS VARCHAR) AS quantity_text, "
    "CAST(Total AS VARCHAR) AS amount_text FROM xs WHERE load_date = (SELECT max(load_date) FROM il)"
)
NEWEST_CATEGORIES_SQL = f"""WITH {STAGED_CTES.strip()},
v AS (SELECT DISTINCT Categoria FROM ps
      WHERE load_date = (SELECT max(load_date) FROM pl) AND Categoria IS NOT NULL AND length(Categoria) <= 100)
SELECT row_number() OVER (ORDER BY Categoria) AS id_category, Categoria AS category_name,
       {_ts('(SELECT max(load_date) FROM pl)')} AS created_at,
       CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS TIMESTAMP) AS deleted_at FROM v"""
NEWEST_PRODUCTS_SQL = f"""WITH {STAGED_CTES.strip()},
cur AS (SELECT DISTINCT ID, Nombre, Categoria, Precio FROM ps WHERE load_date = (SELECT max(load_date) FROM pl) AND ID IS NOT NULL),
k AS (SELECT ID, any_value(Nombre) AS Nombre, any_value(Categoria) AS Categoria, any_value(Precio) AS Precio
      FROM cur GROUP BY ID HAVING count(*) = 1),
cat AS (SELECT row_number() OVER (ORDER BY Categoria) AS id_category, Categoria FROM
        (SELECT DISTINCT Categoria FROM ps WHERE load_date = (SELECT max(load_date) FROM pl)
         AND Categoria IS NOT NULL AND length(Categoria) <= 100)),
ok AS (SELECT k.*, cat.id_category FROM k JOIN cat USING (Categoria)
       WHERE k.Nombre IS NOT NULL AND k.Precio IS NOT NULL AND length(k.Nombre) <= 150)
SELECT row_number() OVER (ORDER BY ID) AS id_product, ID AS product_code, Nombre AS product_name, id_category,
       Precio AS price, {_ts('(SELECT max(load_date) FROM pl)')} AS created_at,
       CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS TIMESTAMP) AS deleted_at FROM ok"""
NEWEST_INVOICES_AS_FACTS_SQL = (
    WAREHOUSE_CTES
    + """, cur AS (SELECT * FROM fact_s WHERE load_date = (SELECT max(load_date) FROM il) AND st = 'A'),
full_keys AS (
  SELECT x.ID, c.id_customer, p.id_product
  FROM (SELECT DISTINCT ID, ClienteID, ProductoID FROM xs WHERE load_date = (SELECT max(load_date) FROM il)) x
  LEFT JOIN dim_customer c ON c.customer_code = x.ClienteID LEFT JOIN dim_product p ON p.product_code = x.ProductoID)
SELECT row_number() OVER (ORDER BY cur.ID) AS id_fact, cur.ID AS invoice_id, k.id_customer, k.id_product, cur.id_date,
       CAST(cur.Cantidad AS INTEGER) AS quantity, cur.Total AS total_amount,
       """
    + _ts("(SELECT max(load_date) FROM il)")
    + """ AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM cur JOIN full_keys k ON k.ID = cur.ID"""
)
RERUN_NEWEST_LOAD_SQL = (
    WAREHOUSE_CTES
    + """SELECT id_fact, invoice_id, id_customer, id_product, id_date, quantity, total_amount, created_at,
       CASE WHEN created_at = """
    + _ts("(SELECT max(load_date) FROM il)")
    + """ THEN created_at ELSE updated_at END AS updated_at, deleted_at FROM fact_invoices"""
)

# -- round trips and publishing -----------------------------------------------------------------

INVOICE_TEXT_AS_READ_FROM_CSV_SQL = """SELECT load_date, NULLIF(ID, '') AS ID, NULLIF(Fecha, '') AS Fecha,
NULLIF(ClienteID, '') AS ClienteID, NULLIF(ProductoID, '') AS ProductoID, NULLIF(Cantidad, '') AS Cantidad,
NULLIF(Total, '') AS Total FROM invoice_snapshots"""
REGION_REPORT_AS_TEXT_SQL = (
    "SELECT CAST(year AS VARCHAR) AS year, CAST(month AS VARCHAR) AS month, region, "
    "CAST(total_sales AS VARCHAR) AS total_sales FROM (" + MONTHLY_SALES_BY_CITY_SQL + ")"
)
CALENDAR_WITH_FIRST_YEAR_TWICE_SQL = (
    WAREHOUSE_CTES
    + "SELECT * FROM dim_date UNION ALL SELECT * FROM dim_date WHERE year = (SELECT min(year) FROM dim_date)"
)
GOLD_REPORT_ROWS_SQL = f"""SELECT 'top_product_by_quarter' AS report, count(*) AS rows FROM ({TOP_NAME_PER_QUARTER_SQL})
UNION ALL SELECT 'loyal_customer_trends', count(*) FROM ({COHORT_MONTHLY_SPEND_SQL})
UNION ALL SELECT 'loyal_customer_products', count(*) FROM ({COHORT_PRODUCT_PURCHASES_SQL})
UNION ALL SELECT 'sales_by_region', count(*) FROM ({MONTHLY_SALES_BY_CITY_SQL})"""
STAGED_ROWS_OF_CURRENT_LOADS_SQL = f"""WITH {STAGED_CTES.strip()}
SELECT 'customers' AS source, load_date, count(*) AS staged_rows, 'customers_stg' AS db_table FROM cs
WHERE load_date = (SELECT max(load_date) FROM cl) GROUP BY load_date
UNION ALL SELECT 'products', load_date, count(*), 'products_stg' FROM ps
WHERE load_date = (SELECT max(load_date) FROM pl) GROUP BY load_date
UNION ALL SELECT 'invoices', load_date, count(*), 'invoices_stg' FROM xs
WHERE load_date = (SELECT max(load_date) FROM il) GROUP BY load_date"""
LANDED_ROWS_SQL = """SELECT 'customers' AS source, load_date, count(*) AS landed_rows FROM customer_snapshots GROUP BY 2
UNION ALL SELECT 'products', load_date, count(*) FROM product_snapshots GROUP BY 2
UNION ALL SELECT 'invoices', load_date, count(*) FROM invoice_snapshots GROUP BY 2"""

# -- the newest load's merge per table, with the action each row got ----------------------------


def _lookup_merge(name: str, loads: str) -> str:
    return (
        WAREHOUSE_CTES
        + f"""SELECT d.*, CASE WHEN g.f = (SELECT max(load_date) FROM {loads}) THEN 'insert'
       WHEN g.in_last THEN 'update' ELSE 'delete' END AS merge_action
FROM {name} d JOIN {name}_g g ON g.v = d.{{value}}"""
    )


def _entity_merge(table: str, name: str, key: str, loads: str) -> str:
    return (
        WAREHOUSE_CTES
        + f"""SELECT t.*, CASE WHEN a.f = (SELECT max(load_date) FROM {loads}) THEN 'insert'
       WHEN s.st = 'A' THEN 'update' WHEN s.st = 'R' THEN 'keep' ELSE 'delete' END AS merge_action
FROM {table} t JOIN {name}_a a ON a.ID = t.{key}
LEFT JOIN {name}_s s ON s.ID = t.{key} AND s.load_date = (SELECT max(load_date) FROM {loads})"""
    )


LOCATION_MERGE_ACTIONS_SQL = _lookup_merge("dim_location", "cl").replace("{value}", "city")
SEGMENT_MERGE_ACTIONS_SQL = _lookup_merge("dim_segment", "cl").replace("{value}", "segment_name")
CATEGORY_MERGE_ACTIONS_SQL = _lookup_merge("dim_product_category", "pl").replace("{value}", "category_name")
PRODUCT_MERGE_ACTIONS_SQL = _entity_merge("dim_product", "prod", "product_code", "pl")
CUSTOMER_MERGE_ACTIONS_SQL = _entity_merge("dim_customer", "cust", "customer_code", "cl")
FACT_MERGE_ACTIONS_SQL = _entity_merge("fact_invoices", "fact", "invoice_id", "il")

PRICE_CHANGES_SQL = (
    "WITH "
    + STAGED_CTES.strip()
    + """,
one AS (
  SELECT load_date, ID, any_value(Precio) AS p
  FROM (SELECT DISTINCT load_date, ID, Nombre, Categoria, Precio FROM ps WHERE ID IS NOT NULL)
  GROUP BY load_date, ID HAVING count(*) = 1),
idx AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS i FROM pl),
w AS (
  SELECT o.load_date, o.ID, x.i, o.p, lag(x.i) OVER (PARTITION BY o.ID ORDER BY x.i) AS pi,
         lag(o.p) OVER (PARTITION BY o.ID ORDER BY x.i) AS pp
  FROM one o JOIN idx x USING (load_date))
SELECT load_date, ID AS product_code, pp AS old_price, p AS new_price
FROM w WHERE pi = i - 1 AND pp IS DISTINCT FROM p"""
)

SEGMENT_CITY_MONTHLY_SPEND_SQL = (
    WAREHOUSE_CTES
    + """SELECT d.year, d.month, s.segment_name, l.city, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS total_spent
FROM fact_invoices f JOIN dim_date d ON d.date_id = f.id_date JOIN dim_customer c ON c.id_customer = f.id_customer
LEFT JOIN dim_segment s ON s.id_segment = c.id_segment LEFT JOIN dim_location l ON l.id_location = c.id_location
GROUP BY 1, 2, 3, 4"""
)


def _batch_sizes(table: str, rel: str, cols: str, where: str = "") -> str:
    return (
        f"SELECT '{table}' AS table_name, load_date, count(*) AS batch_rows "
        f"FROM (SELECT DISTINCT load_date, {cols} FROM {rel} {where}) GROUP BY load_date"
    )


REJECT_SHARES_SQL = (
    "WITH r AS ("
    + LOAD_REJECTS_SQL
    + "), w AS (SELECT table_name, load_date, reason, sum(rows) AS withheld_rows FROM r GROUP BY 1, 2, 3), "
    + f"""sa AS (SELECT load_date, {_long('ID')} AS ID, {_nn('Nombre')} AS Nombre, {_nn('Ubicacion')} AS Ubicacion,
         {_nn('Segmento')} AS Segmento FROM customer_snapshots WHERE {_nn('ID')} IS NOT NULL),
pa AS (SELECT load_date, {_long('ID')} AS ID, {_nn('Nombre')} AS Nombre, {_nn('Categoria')} AS Categoria,
         {_dec(_nn('Precio'), 18, 14)} AS Precio FROM product_snapshots WHERE {_nn('ID')} IS NOT NULL),
xa AS (SELECT load_date, {_long('ID')} AS ID, {_date(_nn('Fecha'))} AS Fecha, {_long('ClienteID')} AS ClienteID,
         {_long('ProductoID')} AS ProductoID, {_long('Cantidad')} AS Cantidad, {_dec(_nn('Total'), 14, 2)} AS Total
       FROM invoice_snapshots
       WHERE {_nn('ID')} IS NOT NULL AND {_nn('ClienteID')} IS NOT NULL AND {_nn('ProductoID')} IS NOT NULL),
s AS ("""
    + "\nUNION ALL ".join(
        [
            _batch_sizes("dim_location", "sa", "Ubicacion", "WHERE Ubicacion IS NOT NULL"),
            _batch_sizes("dim_segment", "sa", "Segmento", "WHERE Segmento IS NOT NULL"),
            _batch_sizes("dim_product_category", "pa", "Categoria", "WHERE Categoria IS NOT NULL"),
            _batch_sizes("dim_product", "pa", "ID, Nombre, Categoria, Precio"),
            _batch_sizes("dim_customer", "sa", "ID, Nombre, Ubicacion, Segmento"),
            _batch_sizes("fact_invoices", "xa", "ID, Fecha, ClienteID, ProductoID, Cantidad, Total"),
        ]
    )
    + """)
SELECT w.table_name, w.load_date, w.reason, w.withheld_rows, s.batch_rows,
       CAST(w.withheld_rows AS DOUBLE) / s.batch_rows AS withheld_share
FROM w LEFT JOIN s ON s.table_name = w.table_name AND s.load_date = w.load_date"""
)

CUSTOMER_LIFETIMES_SQL = (
    WAREHOUSE_CTES
    + """SELECT c.id_customer, c.customer_code, c.customer_name, min(d.full_date) AS first_purchase,
       max(d.full_date) AS last_purchase, CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS lifetime_spent,
       count(DISTINCT (d.year, d.month)) AS active_months
FROM fact_invoices f JOIN dim_date d ON d.date_id = f.id_date JOIN dim_customer c ON c.id_customer = f.id_customer
GROUP BY 1, 2, 3"""
)

CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT id_customer, date_trunc('month', strptime(CAST(id_date AS VARCHAR), '%Y%m%d'))::DATE AS m, total_amount
  FROM ({FACT_INVOICES_SQL}) WHERE quantity > 0),
first AS (SELECT id_customer, min(m) AS c FROM bought GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM first GROUP BY 1)
SELECT c AS cohort_month, CAST(date_diff('month', c, m) AS INT) AS months_since, any_value(n) AS cohort_size,
       count(DISTINCT id_customer) AS customers, CAST(sum(total_amount) AS DECIMAL(24,2)) AS spend
FROM bought JOIN first USING (id_customer) JOIN sizes USING (c) GROUP BY c, m
"""

ORDERS_WITH_ANCESTORS_SQL = """
WITH segments AS (SELECT s, row_number() OVER (ORDER BY s) AS id FROM (SELECT DISTINCT c_mktsegment AS s FROM customer WHERE c_mktsegment IS NOT NULL)),
regions AS (SELECT r_regionkey AS k, row_number() OVER (ORDER BY r_regionkey) AS id FROM region),
nations AS (SELECT n_nationkey AS k, row_number() OVER (ORDER BY n_nationkey) AS id, r.id AS id_region FROM nation LEFT JOIN regions r ON n_regionkey = r.k),
customers AS (
  SELECT c_custkey AS k, row_number() OVER (ORDER BY c_custkey) AS id, s.id AS id_segment, n.id AS id_nation, n.id_region
  FROM customer LEFT JOIN segments s ON c_mktsegment = s.s LEFT JOIN nations n ON c_nationkey = n.k)
SELECT row_number() OVER (ORDER BY o_orderkey) AS id_fact, o_orderkey AS order_code, c.id AS id_customer, id_segment, id_nation, id_region,
       CAST(strftime(o_orderdate, '%Y%m%d') AS INT) AS id_date, o_totalprice AS total_amount
FROM orders JOIN customers c ON o_custkey = c.k WHERE o_orderdate IS NOT NULL
"""

CUSTOMER_LOYALTY_SQL = (
    WAREHOUSE_CTES
    + """, bought AS (
  SELECT c.customer_code, strptime(CAST(max(f.id_date) AS VARCHAR), '%Y%m%d')::DATE AS last_purchase, count(*) AS purchases,
         CAST(sum(f.total_amount) AS DECIMAL(24,2)) AS spend
  FROM fact_invoices f JOIN dim_customer c USING (id_customer) WHERE f.quantity > 0 GROUP BY 1)
SELECT customer_code, last_purchase, purchases, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend NULLS FIRST) - 1) // count(*) OVER () AS INT) AS spend_score
FROM bought"""
)

BASKET_PAIRS_SQL = (
    WAREHOUSE_CTES
    + """, bought AS (
  SELECT DISTINCT f.id_customer, f.id_date, p.product_name AS name
  FROM fact_invoices f JOIN dim_product p USING (id_product) WHERE f.quantity > 0),
single AS (SELECT name, count(*) AS n FROM bought WHERE name IS NOT NULL GROUP BY 1),
total AS (SELECT count(DISTINCT (id_customer, id_date)) AS n FROM bought)
SELECT a.name AS product_a, b.name AS product_b, count(*) AS baskets, any_value(sa.n) AS baskets_a, any_value(sb.n) AS baskets_b,
       count(*)::DOUBLE * any_value(total.n) / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM bought a JOIN bought b ON a.id_customer = b.id_customer AND a.id_date = b.id_date AND a.name < b.name
JOIN single sa ON sa.name = a.name JOIN single sb ON sb.name = b.name CROSS JOIN total GROUP BY 1, 2"""
)

_SECOND_LOAD = "(SELECT DISTINCT load_date FROM load_controls ORDER BY 1 LIMIT 1 OFFSET 1)"
FACTS_WITHOUT_SECOND_LOAD_SQL = FACT_INVOICES_SQL.replace("FROM load_controls WHERE", f"FROM load_controls WHERE load_date IS DISTINCT FROM {_SECOND_LOAD} AND")

INVOICE_ROW_OUTCOMES_SQL = (
    WAREHOUSE_CTES
    + f""", landed AS (
  SELECT load_date, {_nn('ID')} IS NULL OR {_nn('ClienteID')} IS NULL OR {_nn('ProductoID')} IS NULL AS dropped,
         {_long('ID')} AS ID, {_date(_nn('Fecha'))} AS Fecha, {_long('ClienteID')} AS ClienteID,
         {_long('ProductoID')} AS ProductoID, {_long('Cantidad')} AS Cantidad, {_dec(_nn('Total'), 14, 2)} AS Total
  FROM invoice_snapshots WHERE load_date IN (SELECT load_date FROM il)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load_date, dropped, ID, Fecha, ClienteID, ProductoID, Cantidad, Total) AS copy
  FROM landed),
judged AS (
  SELECT n.load_date, n.Total, CASE WHEN n.dropped THEN 'missing_code' WHEN n.copy > 1 THEN 'repeat'
    WHEN n.ID IS NULL THEN 'null_key' ELSE coalesce(s.reason, 'stored') END AS outcome
  FROM numbered n LEFT JOIN fact_s s ON s.load_date = n.load_date AND s.ID = n.ID)
SELECT load_date, outcome, count(*) AS rows, CAST(sum(Total) AS DECIMAL(24,2)) AS amount,
       count(*) FILTER (WHERE Total IS NULL) AS unknown_amounts
FROM judged GROUP BY load_date, outcome"""
)
