"""DuckDB statements restating what several queries return.

They share one SQL parser of ledger lines, written independently of the Spark
expressions, and run over DuckDB views named like the tables
(``ledger_lines``).  Tests compare each with its Spark query.
"""

from __future__ import annotations

# Parsed non-blank lines of visible files, every version, one row per line:
# the line key, its value, its fields, reason (null when accepted), rt (record
# type of an accepted line), total and sale_id (sales), items (typed).
PARSED_LINES_SQL = r"""
WITH lines AS (
    SELECT DISTINCT file_name, modified_time, line_no, value
    FROM ledger_lines
    WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_')) AND value <> ''
),
split AS (
    SELECT *, CASE WHEN regexp_replace(value, 'ç+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(value, 'ç+$', ''), 'ç') END AS fields
    FROM lines
),
cells AS (
    SELECT *, len(fields) AS n, fields[1] AS code, fields[2] AS f2, fields[3] AS f3,
           fields[4] AS f4,
           regexp_replace(replace(replace(fields[3], '[', ''), ']', ''), ',+$', '') AS clean
    FROM split
),
typed AS (
    SELECT *,
           regexp_full_match(f4, '-?0*[0-9]{1,12}(\.[0-9]+)?')
               AND TRY_CAST(f4 AS DECIMAL(18, 6)) IS NOT NULL AS salary_ok,
           CASE WHEN regexp_full_match(f2, '[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS sid,
           list_transform(string_split(clean, ','), lambda x: string_split(x, '-')) AS pieces
    FROM cells
),
itemized AS (
    SELECT *,
           list_transform(pieces, lambda p: {'item_id': TRY_CAST(p[1] AS BIGINT),
                                             'quantity': TRY_CAST(p[2] AS INTEGER),
                                             'price': TRY_CAST(p[3] AS DECIMAL(18, 6))}) AS its
    FROM typed
),
checked AS (
    SELECT *,
           regexp_full_match(clean,
               '[0-9]+-[0-9]+-0*[0-9]{1,12}(\.[0-9]+)?(-[^,]*)?(,[0-9]+-[0-9]+-0*[0-9]{1,12}(\.[0-9]+)?(-[^,]*)?)*')
               AND list_bool_and(list_transform(its, lambda i: i.item_id IS NOT NULL
                   AND i.quantity IS NOT NULL AND i.price IS NOT NULL)) AS items_ok
    FROM itemized
),
reasons AS (
    SELECT *,
           CASE WHEN n < 4 THEN 'too_few_fields'
                WHEN code NOT IN ('001', '002', '003') THEN 'unknown_type'
                WHEN code = '001' AND NOT salary_ok THEN 'bad_salary'
                WHEN code = '003' AND sid IS NULL THEN 'bad_sale_id'
                WHEN code = '003' AND NOT coalesce(items_ok, false) THEN 'bad_item'
           END AS reason
    FROM checked
),
parsed AS (
    SELECT file_name, modified_time, line_no, value, f2, f3, f4, reason,
           CASE WHEN reason IS NULL THEN code END AS rt,
           CASE WHEN reason IS NULL AND code = '003' THEN sid END AS sale_id,
           CASE WHEN reason IS NULL AND code = '003' THEN its END AS items,
           CASE WHEN reason IS NULL AND code = '003' THEN CAST(list_sum(list_transform(its,
               lambda i: CAST(i.quantity AS DECIMAL(38, 6)) * i.price)) AS DECIMAL(38, 6))
           END AS total
    FROM reasons
),
versions AS (
    SELECT file_name, max(modified_time) AS modified_time FROM parsed GROUP BY file_name
),
cur AS (
    SELECT p.* FROM parsed p
    JOIN versions v ON p.file_name = v.file_name AND p.modified_time = v.modified_time
)
"""

# Every malformed line with the first rule it fails.
REJECTED_LINES_SQL = PARSED_LINES_SQL + """
SELECT file_name, modified_time, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
"""

# Per file and seller name of the current version: declared, sale lines, revenue.
SELLER_ROSTER_SQL = PARSED_LINES_SQL + """
SELECT file_name,
       CASE rt WHEN '001' THEN f3 ELSE f4 END AS seller_name,
       bool_or(rt = '001') AS declared,
       count(total) AS sale_count,
       coalesce(sum(total), 0) AS revenue
FROM cur WHERE rt IN ('001', '003')
GROUP BY 1, 2
"""

# Per file with a sale: the id and total of its most expensive sale line.
TOP_SALE_SQL = PARSED_LINES_SQL + """
SELECT file_name, sale_id AS top_sale_id, total AS top_total FROM (
    SELECT file_name, sale_id, total,
           row_number() OVER (PARTITION BY file_name ORDER BY total DESC, sale_id) AS r
    FROM cur WHERE rt = '003') WHERE r = 1
"""

# Distinct customer suids per file and business area of the current version.
CUSTOMERS_BY_AREA_SQL = PARSED_LINES_SQL + """
SELECT file_name, f4 AS business_area, count(DISTINCT f2) AS customers
FROM cur WHERE rt = '002' GROUP BY 1, 2
"""

# Quantity and revenue per item id over current-version sale lines.
ITEM_REVENUE_SQL = PARSED_LINES_SQL + """
SELECT it.item_id, count(*) AS item_rows, sum(it.quantity) AS quantity,
       CAST(sum(CAST(it.quantity AS DECIMAL(38, 6)) * it.price) AS DECIMAL(38, 6)) AS revenue
FROM (SELECT unnest(items) AS it FROM cur WHERE rt = '003')
GROUP BY 1
"""

# Every accepted sale line of every version with its exact total.
SALE_TOTALS_SQL = PARSED_LINES_SQL + """
SELECT file_name, modified_time, line_no, sale_id, f4 AS seller_name, total
FROM parsed WHERE rt = '003'
"""

# The report of every version of every file holding a non-blank line.
VERSION_REPORTS_SQL = PARSED_LINES_SQL + """,
customers AS (
    SELECT file_name, modified_time, count(DISTINCT f2) AS n FROM parsed
    WHERE rt = '002' GROUP BY 1, 2
),
sellers AS (
    SELECT file_name, modified_time, CASE rt WHEN '001' THEN f3 ELSE f4 END AS name,
           coalesce(sum(total), 0) AS revenue
    FROM parsed WHERE rt IN ('001', '003') GROUP BY 1, 2, 3
),
seller_counts AS (
    SELECT file_name, modified_time, count(*) AS n FROM sellers GROUP BY 1, 2
),
top AS (
    SELECT file_name, modified_time, sale_id FROM (
        SELECT file_name, modified_time, sale_id, row_number() OVER (
            PARTITION BY file_name, modified_time ORDER BY total DESC, sale_id) AS r
        FROM parsed WHERE rt = '003') WHERE r = 1
),
worst AS (
    SELECT file_name, modified_time, name FROM (
        SELECT file_name, modified_time, name, row_number() OVER (
            PARTITION BY file_name, modified_time ORDER BY revenue, name) AS r
        FROM sellers) WHERE r = 1
),
all_versions AS (SELECT DISTINCT file_name, modified_time FROM parsed)
SELECT a.file_name, a.modified_time,
       coalesce(c.n, 0) AS customer_count, coalesce(s.n, 0) AS seller_count,
       t.sale_id AS top_sale_id,
       CASE WHEN t.sale_id IS NOT NULL THEN w.name END AS worst_seller,
       a.modified_time = v.modified_time AS is_current
FROM all_versions a
JOIN versions v ON v.file_name = a.file_name
LEFT JOIN customers c ON c.file_name = a.file_name AND c.modified_time = a.modified_time
LEFT JOIN seller_counts s ON s.file_name = a.file_name AND s.modified_time = a.modified_time
LEFT JOIN top t ON t.file_name = a.file_name AND t.modified_time = a.modified_time
LEFT JOIN worst w ON w.file_name = a.file_name AND w.modified_time = a.modified_time
"""

# Per file version: delivered rows, distinct lines, blanks, accepted lines per
# record type, rejected lines, and whether it is the current version.
VALIDATE_LEDGER_FILES_SQL = PARSED_LINES_SQL + """,
delivered AS (
    SELECT file_name, modified_time, count(*) AS rows,
           count(DISTINCT line_no) AS lines,
           count(DISTINCT CASE WHEN value = '' THEN line_no END) AS blank_lines
    FROM ledger_lines
    WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_'))
    GROUP BY 1, 2
),
outcomes AS (
    SELECT file_name, modified_time,
           count(*) FILTER (WHERE rt = '001') AS sellers,
           count(*) FILTER (WHERE rt = '002') AS customers,
           count(*) FILTER (WHERE rt = '003') AS sales,
           count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
    FROM parsed GROUP BY 1, 2
)
SELECT d.file_name, d.modified_time, d.rows, d.lines, d.blank_lines,
       coalesce(o.sellers, 0) AS sellers, coalesce(o.customers, 0) AS customers,
       coalesce(o.sales, 0) AS sales, coalesce(o.rejected, 0) AS rejected,
       coalesce(d.modified_time = v.modified_time, false) AS is_current
FROM delivered d
LEFT JOIN outcomes o ON o.file_name = d.file_name AND o.modified_time = d.modified_time
LEFT JOIN versions v ON v.file_name = d.file_name
"""
