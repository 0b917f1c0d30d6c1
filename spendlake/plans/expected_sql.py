"""Independent DuckDB SQL for the reports, used to test the Spark jobs.

Each constant states in plain SQL what one query returns, over views named
``expense_files``, ``expense_lines`` and ``report_text_lines``. The SQL is
written from the rules, not from the Spark code: CSV text is split with a
regular expression, categories are title-cased word by word, the mean unit
cost is rounded with integer arithmetic, and JSON is assembled as text.
The load time is the fixed one the repeatable queries use.
"""

from __future__ import annotations

LOAD_TS = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
SINCE = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
YEAR = 2024

NUMBER_RE = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
DATE_RE = r"'([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[ T][\s\S]*)?'"


def decimal_sql(x: str) -> str:
    """A plain number with edge spaces, as DECIMAL(18,4); else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, {NUMBER_RE}) THEN TRY_CAST(trim({x}) AS DECIMAL(18,4)) END)"


def cost_sql(x: str) -> str:
    return decimal_sql(f"replace(replace({x}, '$', ''), ',', '')")


def date_sql(x: str) -> str:
    def part(i: int) -> str:
        return f"lpad(coalesce(nullif(regexp_extract({x}, '^' || {DATE_RE}, {i}), ''), '1'), 2, '0')"

    return (
        f"(CASE WHEN regexp_full_match({x}, {DATE_RE}) THEN TRY_CAST("
        f"regexp_extract({x}, '^' || {DATE_RE}, 1) || '-' || {part(2)} || '-' || {part(3)} AS DATE) END)"
    )


def category_sql(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(trim({x}, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END)"
    )


def line_total_sql(cost: str, quantity: str) -> str:
    return f"CAST(round(CAST({cost} AS DECIMAL(38,4)) * {quantity}, 2) AS DECIMAL(32,2))"


# Exact half-away-from-zero mean of four-place costs, in cents.
MEAN_COST = (
    "CASE WHEN count(cost) > 0 THEN CAST(CAST(sign(sum(cost)) * "
    "((2 * CAST(abs(sum(cost)) * 10000 AS HUGEINT) + 100 * count(cost)) // (200 * count(cost))) "
    "AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END"
)
TOTAL_SPEND = "CAST(round(sum(total_cost), 2) AS DECIMAL(38,2))"
MONTH = "strftime(date, '%Y-%m')"

# Current landing of every path, CSV text bound by header, and bronze rows.
RAW_LAYERS = rf"""WITH
cur AS (
  SELECT file_id, path, report_year, parsed, landed_at,
         regexp_extract(path, '[^/]*$') AS source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM expense_files)
  WHERE rn = 1
),
tok AS (
  SELECT t.file_id, t.line_no,
         list_transform(
           regexp_extract_all(',' || t.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                     WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                       THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                     ELSE x END) AS vals
  FROM report_text_lines t
),
hdr AS (SELECT file_id, vals AS header FROM tok WHERE line_no = 1),
scan AS (
  SELECT r.file_id, r.line_no,
         r.vals[list_position(h.header, 'ExpenseID')] AS ExpenseID,
         r.vals[list_position(h.header, 'Items')] AS Items,
         r.vals[list_position(h.header, 'Category')] AS Category,
         r.vals[list_position(h.header, 'Cost')] AS Cost,
         r.vals[coalesce(list_position(h.header, 'Quanitity'), list_position(h.header, 'Quantity'))] AS Quanitity,
         r.vals[list_position(h.header, 'Date')] AS Date,
         r.vals[list_position(h.header, 'Remarks')] AS Remarks,
         r.vals[list_position(h.header, 'Vendor')] AS Vendor
  FROM tok r JOIN hdr h USING (file_id)
  WHERE r.line_no > 1
),
landed AS (
  SELECT l.file_id, l.ExpenseID, l.Items, l.Category, l.Cost, l.Quanitity, l.Date, l.Remarks, l.Vendor,
         c.source_file, CAST(c.report_year AS INTEGER) AS report_year
  FROM expense_lines l JOIN cur c ON l.file_id = c.file_id AND c.parsed
  UNION ALL
  SELECT s.file_id, s.ExpenseID, s.Items, s.Category, s.Cost, s.Quanitity, s.Date, s.Remarks, s.Vendor,
         c.source_file, CAST(c.report_year AS INTEGER) AS report_year
  FROM scan s JOIN cur c ON s.file_id = c.file_id AND NOT c.parsed
),
bronze AS (
  SELECT ExpenseID, Items, Category, Cost, Quanitity, Date, Remarks, Vendor, source_file, report_year,
         {LOAD_TS} AS ingestion_timestamp
  FROM landed
),
"""

# Silver and the gold rollups, over a CTE named bronze.
DERIVED_LAYERS = rf"""typed AS (
  SELECT b.*, {cost_sql("b.Cost")} AS cost_v, {decimal_sql("b.Quanitity")} AS quantity_v,
         {date_sql("b.Date")} AS date_v
  FROM bronze b
),
silver AS (
  SELECT ExpenseID AS expenseid, Items AS items, {category_sql("Category")} AS category,
         cost_v AS cost, quantity_v AS quantity, {line_total_sql("cost_v", "quantity_v")} AS total_cost,
         date_v AS date, coalesce(Remarks, 'N/A') AS remarks, Vendor AS vendor,
         source_file, report_year, ingestion_timestamp
  FROM typed
),
cat AS (
  SELECT report_year, category, {TOTAL_SPEND} AS total_spend,
         count(expenseid) AS transaction_count, {MEAN_COST} AS avg_cost_per_item
  FROM silver GROUP BY report_year, category
),
ranked AS (
  SELECT report_year, category, total_spend,
         CAST(rank() OVER (PARTITION BY report_year ORDER BY total_spend DESC NULLS LAST) AS INTEGER) AS spend_rank
  FROM cat
),
tops AS (
  SELECT report_year, category AS top_category, total_spend AS top_category_spend
  FROM ranked WHERE spend_rank = 1
),
vendor_year AS (
  SELECT report_year, vendor, {TOTAL_SPEND} AS total_spend FROM silver GROUP BY report_year, vendor
),
month_year AS (
  SELECT report_year, {MONTH} AS month, {TOTAL_SPEND} AS total_spend FROM silver GROUP BY 1, 2
),
year_total AS (
  SELECT report_year, {TOTAL_SPEND} AS total_spend FROM silver GROUP BY report_year
),
year_report AS (
  SELECT c.report_year, c.category, c.total_spend, c.transaction_count, c.avg_cost_per_item,
         v.total_spend AS total_spend_by_vendor, t.top_category, t.top_category_spend
  FROM cat c
  LEFT JOIN vendor_year v ON c.report_year = v.report_year AND c.category = v.vendor
  JOIN tops t ON c.report_year = t.report_year
),
monthly_json AS (
  SELECT report_year,
         '[' || string_agg('{{"month":' || coalesce('"' || month || '"', 'null') || ',"spend":'
                           || coalesce(CAST(total_spend AS VARCHAR), 'null') || '}}', ','
                           ORDER BY month NULLS FIRST) || ']' AS monthly_spend
  FROM month_year GROUP BY report_year
),
combined AS (
  SELECT c.report_year, c.category, c.total_spend, c.transaction_count, c.avg_cost_per_item,
         t.top_category, t.top_category_spend
  FROM cat c JOIN tops t ON c.report_year = t.report_year
)
"""

LAYERS = RAW_LAYERS + DERIVED_LAYERS

SILVER_COLUMNS_SQL = (
    "expenseid, items, category, cost, quantity, total_cost, date, remarks, vendor, "
    "source_file, report_year, ingestion_timestamp"
)

COMBINED_REPORT_SQL = LAYERS + "SELECT * FROM combined"
SPEND_BY_CATEGORY_YEAR_SQL = LAYERS + "SELECT * FROM cat"
SPEND_BY_CATEGORY_SQL = (
    LAYERS
    + f"""SELECT category, {TOTAL_SPEND} AS total_spend, count(expenseid) AS transaction_count,
       {MEAN_COST} AS avg_cost_per_item
FROM silver WHERE report_year = {YEAR} GROUP BY category"""
)
SPEND_BY_VENDOR_YEAR_SQL = LAYERS + "SELECT * FROM vendor_year"
SPEND_BY_VENDOR_SQL = (
    LAYERS + f"SELECT vendor, {TOTAL_SPEND} AS total_spend FROM silver WHERE report_year = {YEAR} GROUP BY vendor"
)
SPEND_BY_MONTH_IN_YEAR_SQL = LAYERS + "SELECT * FROM month_year"
SPEND_BY_MONTH_SQL = (
    LAYERS + f"SELECT {MONTH} AS month, {TOTAL_SPEND} AS total_spend FROM silver GROUP BY 1 ORDER BY 1 NULLS FIRST"
)
SPEND_BY_YEAR_SQL = LAYERS + "SELECT * FROM year_total"
SAME_NAME_VENDOR_SPEND_SQL = (
    LAYERS
    + """SELECT c.report_year, c.category, v.total_spend AS total_spend_by_vendor
FROM cat c LEFT JOIN vendor_year v ON c.report_year = v.report_year AND c.category = v.vendor"""
)
MONTHLY_SPEND_JSON_SQL = LAYERS + "SELECT * FROM monthly_json"
YEAR_REPORT_SQL = LAYERS + "SELECT * FROM year_report"
YEAR_REPORT_MONTHLY_JSON_SQL = (
    LAYERS + "SELECT y.*, m.monthly_spend FROM year_report y LEFT JOIN monthly_json m USING (report_year)"
)
CATEGORY_RANK_BY_YEAR_SQL = LAYERS + "SELECT * FROM ranked"
TOP_CATEGORY_BY_YEAR_SQL = LAYERS + "SELECT * FROM tops"
CATEGORY_RANK_OVERALL_SQL = (
    LAYERS
    + f"""SELECT category, total_spend,
       CAST(rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM (SELECT category, {TOTAL_SPEND} AS total_spend FROM silver GROUP BY category)"""
)
TOP_CATEGORY_OVERALL_SQL = (
    LAYERS
    + f"""SELECT category AS top_category, total_spend AS top_category_spend
FROM (SELECT category, total_spend, rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS rk
      FROM (SELECT category, {TOTAL_SPEND} AS total_spend FROM silver GROUP BY category))
WHERE rk = 1"""
)
COMBINED_REPORT_PREVIEW_SQL = (
    LAYERS
    + """SELECT * FROM combined
ORDER BY report_year ASC NULLS FIRST, category ASC NULLS FIRST, top_category ASC NULLS FIRST LIMIT 10"""
)
GOLD_RECONCILIATION_SQL = (
    LAYERS
    + """SELECT y.report_year, y.total_spend AS year_total, c.s AS category_total, v.s AS vendor_total,
       m.s AS month_total,
       (y.total_spend IS NOT DISTINCT FROM c.s AND y.total_spend IS NOT DISTINCT FROM v.s
        AND y.total_spend IS NOT DISTINCT FROM m.s) AS consistent
FROM year_total y
LEFT JOIN (SELECT report_year, CAST(sum(total_spend) AS DECIMAL(38,2)) AS s FROM cat GROUP BY 1) c USING (report_year)
LEFT JOIN (SELECT report_year, CAST(sum(total_spend) AS DECIMAL(38,2)) AS s FROM vendor_year GROUP BY 1) v
  USING (report_year)
LEFT JOIN (SELECT report_year, CAST(sum(total_spend) AS DECIMAL(38,2)) AS s FROM month_year GROUP BY 1) m
  USING (report_year)"""
)
LAYER_ROW_COUNTS_SQL = (
    LAYERS
    + """SELECT 'bronze' AS layer, report_year, count(*) AS row_count FROM bronze GROUP BY report_year
UNION ALL SELECT 'silver', report_year, count(*) FROM silver GROUP BY report_year
UNION ALL SELECT 'gold', report_year, count(*) FROM combined GROUP BY report_year"""
)
GOLD_MARTS_SQL = (
    LAYERS
    + """SELECT 'gold_spend_by_category' AS mart, (SELECT count(*) FROM cat) AS row_count
UNION ALL SELECT 'gold_spend_by_vendor', (SELECT count(*) FROM vendor_year)
UNION ALL SELECT 'gold_spend_by_month', (SELECT count(DISTINCT coalesce(month, '~')) FROM month_year)
UNION ALL SELECT 'gold_total_spend_by_year', (SELECT count(*) FROM year_total)
UNION ALL SELECT 'gold_top_spending_category', (SELECT count(*) FROM tops)"""
)

CLEAN_EXPENSES_SQL = LAYERS + f"SELECT {SILVER_COLUMNS_SQL} FROM silver"
TABLE_APPEND_SQL = (
    LAYERS + f"SELECT {SILVER_COLUMNS_SQL} FROM silver UNION ALL SELECT {SILVER_COLUMNS_SQL} FROM silver"
)
RELOAD_REPORT_YEAR_SQL = LAYERS + f"SELECT {SILVER_COLUMNS_SQL} FROM silver WHERE report_year = {YEAR}"
OUT_OF_YEAR_EXPENSES_SQL = (
    LAYERS + f"SELECT {SILVER_COLUMNS_SQL} FROM silver WHERE date IS NOT NULL AND year(date) <> report_year"
)
TABLE_VERIFY_SQL = (
    LAYERS
    + f"""SELECT {SILVER_COLUMNS_SQL}, (SELECT count(*) FROM silver) AS total_rows FROM silver
ORDER BY report_year NULLS FIRST, source_file NULLS FIRST, expenseid NULLS FIRST, items NULLS FIRST,
         category NULLS FIRST, cost NULLS FIRST, quantity NULLS FIRST, date NULLS FIRST,
         remarks NULLS FIRST, vendor NULLS FIRST
LIMIT 5"""
)
BRONZE_INGEST_SQL = LAYERS + "SELECT * FROM bronze"
CSV_SCAN_SQL = LAYERS + "SELECT * FROM scan"

PARSE_FAILURE_REPORT_SQL = (
    LAYERS
    + f""",
checked AS (
  SELECT file_id, Cost, Quanitity, Date, {cost_sql("Cost")} AS c, {decimal_sql("Quanitity")} AS q,
         {date_sql("Date")} AS d
  FROM landed
)
SELECT cur.file_id, cur.source_file, CAST(cur.report_year AS INTEGER) AS report_year,
  count(k.file_id) AS data_lines,
  count(*) FILTER (WHERE k.file_id IS NOT NULL AND k.Cost IS NULL) AS null_cost,
  count(*) FILTER (WHERE k.Cost IS NOT NULL AND k.c IS NULL) AS bad_cost,
  count(*) FILTER (WHERE k.file_id IS NOT NULL AND k.Quanitity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE k.Quanitity IS NOT NULL AND k.q IS NULL) AS bad_quantity,
  count(*) FILTER (WHERE k.file_id IS NOT NULL AND k.Date IS NULL) AS null_date,
  count(*) FILTER (WHERE k.Date IS NOT NULL AND k.d IS NULL) AS bad_date
FROM cur LEFT JOIN checked k ON k.file_id = cur.file_id
GROUP BY cur.file_id, cur.source_file, cur.report_year"""
)
DUPLICATE_LINE_REPORT_SQL = (
    LAYERS
    + """SELECT file_id, ExpenseID, Items, Category, Cost, Quanitity, Date, Remarks, Vendor, count(*) AS copies
FROM landed GROUP BY file_id, ExpenseID, Items, Category, Cost, Quanitity, Date, Remarks, Vendor
HAVING count(*) >= 2"""
)
REPEATED_EXPENSE_IDS_SQL = (
    LAYERS
    + """SELECT file_id, ExpenseID, count(*) AS occurrences,
       count(DISTINCT to_json([Items, Category, Cost, Quanitity, Date, Remarks, Vendor])) AS distinct_lines
FROM landed WHERE ExpenseID IS NOT NULL
GROUP BY file_id, ExpenseID HAVING count(*) >= 2"""
)
CATEGORY_SPELLING_VARIANTS_SQL = (
    LAYERS
    + f"""SELECT {category_sql("Category")} AS category, count(DISTINCT Category) AS spellings, count(*) AS lines
FROM bronze WHERE Category IS NOT NULL GROUP BY 1"""
)
VENDOR_CASE_VARIANTS_SQL = (
    LAYERS
    + f"""SELECT lower(trim(vendor, ' ')) AS vendor_key, list_sort(list(DISTINCT vendor)) AS spellings,
       count(*) AS lines, {TOTAL_SPEND} AS total_spend
FROM silver WHERE vendor IS NOT NULL GROUP BY 1 HAVING count(DISTINCT vendor) >= 2"""
)

TAG_SOURCE_FILE_SQL = "SELECT file_id, regexp_extract(path, '[^/]*$') AS source_file FROM expense_files"
CURRENT_REPORT_FILES_SQL = """SELECT path, file_id, CAST(report_year AS INTEGER) AS report_year, landed_at, landings
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn,
             count(*) OVER (PARTITION BY path) AS landings
      FROM expense_files)
WHERE rn = 1"""
YEARS_TO_RELOAD_SQL = f"""SELECT CAST(report_year AS INTEGER) AS report_year, count(*) AS new_landings,
       max(landed_at) AS newest_landed_at
FROM expense_files WHERE landed_at > {SINCE} GROUP BY 1"""

PARSE_COST_SQL = (
    f"SELECT DISTINCT Cost AS raw_cost, {cost_sql('Cost')} AS cost FROM expense_lines WHERE Cost IS NOT NULL"
)
PARSE_DATE_SQL = (
    f"SELECT DISTINCT Date AS raw_date, {date_sql('Date')} AS date FROM expense_lines WHERE Date IS NOT NULL"
)
CATEGORY_NORMALIZATION_SQL = (
    f"SELECT DISTINCT Category AS raw_category, {category_sql('Category')} AS category "
    "FROM expense_lines WHERE Category IS NOT NULL"
)
QUANTITY_AS_INTEGER_SQL = f"""SELECT raw_quantity, quantity, TRY_CAST(trunc(quantity) AS INTEGER) AS quantity_int
FROM (SELECT DISTINCT Quanitity AS raw_quantity, {decimal_sql('Quanitity')} AS quantity
      FROM expense_lines WHERE Quanitity IS NOT NULL)"""
LINE_TOTALS_SQL = f"""SELECT raw_cost, raw_quantity, cost, quantity, {line_total_sql('cost', 'quantity')} AS total_cost
FROM (SELECT DISTINCT Cost AS raw_cost, Quanitity AS raw_quantity, {cost_sql('Cost')} AS cost,
             {decimal_sql('Quanitity')} AS quantity
      FROM expense_lines)"""

VALIDATE_REPORT_HEADERS_SQL = """WITH
names AS (SELECT file_id, parsed, header, string_split(header, ',') AS n FROM expense_files),
lines AS (SELECT file_id, count(*) AS k FROM expense_lines GROUP BY file_id),
texts AS (SELECT file_id, count(*) AS k FROM report_text_lines WHERE line_no > 1 GROUP BY file_id)
SELECT names.file_id,
  CASE WHEN header IS NULL THEN false ELSE
    len(list_filter(n, lambda x: x = 'ExpenseID')) = 1 AND len(list_filter(n, lambda x: x = 'Items')) = 1
    AND len(list_filter(n, lambda x: x = 'Category')) = 1 AND len(list_filter(n, lambda x: x = 'Cost')) = 1
    AND len(list_filter(n, lambda x: x = 'Date')) = 1 AND len(list_filter(n, lambda x: x = 'Remarks')) = 1
    AND len(list_filter(n, lambda x: x = 'Vendor')) = 1
    AND len(list_filter(n, lambda x: x = 'Quanitity' OR x = 'Quantity')) = 1 END AS header_ok,
  CASE WHEN header IS NULL THEN []::VARCHAR[] ELSE list_filter(n, lambda x: x NOT IN
    ('ExpenseID', 'Items', 'Category', 'Cost', 'Quanitity', 'Quantity', 'Date', 'Remarks', 'Vendor')) END
    AS extra_columns,
  coalesce(CASE WHEN parsed THEN lines.k ELSE texts.k END, 0) AS data_lines
FROM names LEFT JOIN lines USING (file_id) LEFT JOIN texts USING (file_id)"""

INCREMENTAL_FILE_INGEST_SQL = (
    LAYERS
    + f""",
every AS (
  SELECT l.file_id FROM expense_lines l JOIN expense_files f ON l.file_id = f.file_id AND f.parsed
  UNION ALL
  SELECT s.file_id FROM scan s JOIN expense_files f ON s.file_id = f.file_id AND NOT f.parsed
),
counts AS (SELECT file_id, count(*) AS k FROM every GROUP BY file_id)
SELECT f.file_id, regexp_extract(f.path, '[^/]*$') AS source_file, CAST(f.report_year AS INTEGER) AS report_year,
       coalesce(c.k, 0) AS rows_loaded, f.replaced_file_id
FROM (SELECT *, lag(file_id) OVER (PARTITION BY path ORDER BY landed_at, file_id) AS replaced_file_id
      FROM expense_files) f
LEFT JOIN counts c ON c.file_id = f.file_id
WHERE f.landed_at > {SINCE}"""
)

SPEND_BY_UNIT_YEAR_SQL = (
    RAW_LAYERS.replace("SELECT file_id, path, report_year, parsed, landed_at,", "SELECT file_id, path, report_year, parsed, landed_at, unit_code,")
    + """unit_lines AS (
  SELECT c.unit_code, l.report_year, l.ExpenseID,
         """ + line_total_sql(cost_sql("l.Cost"), decimal_sql("l.Quanitity")) + """ AS total_cost
  FROM landed l JOIN cur c ON l.file_id = c.file_id
)
SELECT unit_code, report_year, count(*) AS lines, count(ExpenseID) AS transaction_count,
       """ + TOTAL_SPEND + """ AS total_spend
FROM unit_lines GROUP BY unit_code, report_year"""
)
LATE_CLAIMS_BY_YEAR_SQL = (
    LAYERS
    + f"""SELECT report_year,
  count(*) FILTER (WHERE date IS NULL) AS undated_lines,
  count(*) FILTER (WHERE year(date) = report_year) AS in_year_lines,
  count(*) FILTER (WHERE year(date) < report_year) AS earlier_lines,
  CAST(round(sum(total_cost) FILTER (WHERE year(date) < report_year), 2) AS DECIMAL(38,2)) AS earlier_spend,
  count(*) FILTER (WHERE year(date) > report_year) AS later_lines,
  CAST(round(sum(total_cost) FILTER (WHERE year(date) > report_year), 2) AS DECIMAL(38,2)) AS later_spend
FROM silver GROUP BY report_year"""
)

TRIM_CATEGORY_SQL = (
    "SELECT DISTINCT Category AS raw_category, trim(Category, ' ') AS trimmed "
    "FROM expense_lines WHERE Category IS NOT NULL"
)
STRIP_CURRENCY_SQL = (
    "SELECT DISTINCT Cost AS raw_cost, replace(replace(Cost, '$', ''), ',', '') AS stripped "
    "FROM expense_lines WHERE Cost IS NOT NULL"
)
FILL_REMARKS_SQL = "SELECT DISTINCT Remarks AS raw_remarks, coalesce(Remarks, 'N/A') AS remarks FROM expense_lines"
MONTH_KEY_SQL = LAYERS + f"SELECT DISTINCT date, {MONTH} AS month FROM silver"
TRANSACTION_COUNT_SQL = LAYERS + "SELECT report_year, category, transaction_count FROM cat"
AVG_COST_PER_ITEM_SQL = LAYERS + "SELECT report_year, category, avg_cost_per_item FROM cat"
SORT_REPORT_SQL = (
    LAYERS
    + "SELECT * FROM combined ORDER BY report_year NULLS FIRST, category NULLS FIRST, top_category NULLS FIRST"
)
WRITE_AUDIT_SQL = (
    LAYERS
    + """SELECT 'bronze.expenses_' || CAST(c.report_year AS VARCHAR) AS table_name, count(b.report_year) AS rows_written
FROM (SELECT DISTINCT CAST(report_year AS INTEGER) AS report_year FROM cur) c
LEFT JOIN bronze b ON b.report_year = c.report_year GROUP BY c.report_year
UNION ALL SELECT 'silver.expenses', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold.gold_spend_by_category', (SELECT count(*) FROM cat)
UNION ALL SELECT 'gold.gold_spend_by_vendor', (SELECT count(*) FROM vendor_year)
UNION ALL SELECT 'gold.gold_spend_by_month', (SELECT count(DISTINCT coalesce(month, '~')) FROM month_year)
UNION ALL SELECT 'gold.gold_total_spend_by_year', (SELECT count(*) FROM year_total)
UNION ALL SELECT 'gold.gold_top_spending_category', (SELECT count(*) FROM tops)
UNION ALL SELECT 'gold.expense_summary', (SELECT count(*) FROM combined)"""
)

VENDOR_CONCENTRATION_BY_YEAR_SQL = (
    LAYERS
    + """SELECT y.report_year, coalesce(c.vendors, 0) AS vendors, y.total_spend,
       t.top1_spend, t.top5_spend, t.top10_spend
FROM year_total y
LEFT JOIN (SELECT report_year, count(*) AS vendors FROM vendor_year WHERE vendor IS NOT NULL GROUP BY 1) c
  USING (report_year)
LEFT JOIN (
  SELECT report_year,
         CAST(round(sum(total_spend) FILTER (WHERE n <= 1), 2) AS DECIMAL(38,2)) AS top1_spend,
         CAST(round(sum(total_spend) FILTER (WHERE n <= 5), 2) AS DECIMAL(38,2)) AS top5_spend,
         CAST(round(sum(total_spend) FILTER (WHERE n <= 10), 2) AS DECIMAL(38,2)) AS top10_spend
  FROM (SELECT report_year, total_spend,
               row_number() OVER (PARTITION BY report_year ORDER BY total_spend DESC NULLS LAST, vendor) AS n
        FROM vendor_year WHERE vendor IS NOT NULL)
  GROUP BY 1
) t USING (report_year)"""
)
