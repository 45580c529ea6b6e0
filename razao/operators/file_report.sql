-- One report per ledger file over its current version, written for DuckDB
-- over a view named ledger_lines.  It restates the parsing and report rules
-- independently of the Spark code, so the two can check each other.
WITH lines AS (
    SELECT DISTINCT file_name, modified_time, line_no, value
    FROM ledger_lines
    WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_'))
      AND value <> ''
),
split AS (
    SELECT file_name, modified_time, line_no,
           CASE WHEN regexp_replace(value, 'ç+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, 'ç+$', ''), 'ç') END AS fields
    FROM lines
),
cells AS (
    SELECT file_name, modified_time, line_no, len(fields) AS n,
           fields[1] AS code, fields[2] AS f2, fields[3] AS f3, fields[4] AS f4,
           regexp_replace(replace(replace(fields[3], '[', ''), ']', ''), ',+$', '') AS clean
    FROM split
),
typed AS (
    SELECT *,
           regexp_full_match(f4, '-?0*[0-9]{1,12}(\.[0-9]+)?')
               AND TRY_CAST(f4 AS DECIMAL(18, 6)) IS NOT NULL AS salary_ok,
           CASE WHEN regexp_full_match(f2, '[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS sale_id,
           list_transform(string_split(clean, ','), lambda x: string_split(x, '-')) AS pieces
    FROM cells
),
items AS (
    SELECT *,
           list_transform(pieces, lambda p: {'item_id': TRY_CAST(p[1] AS BIGINT),
                                        'quantity': TRY_CAST(p[2] AS INTEGER),
                                        'price': TRY_CAST(p[3] AS DECIMAL(18, 6))}) AS its
    FROM typed
),
checked AS (
    SELECT *,
           code = '003' AND regexp_full_match(clean,
               '[0-9]+-[0-9]+-0*[0-9]{1,12}(\.[0-9]+)?(-[^,]*)?(,[0-9]+-[0-9]+-0*[0-9]{1,12}(\.[0-9]+)?(-[^,]*)?)*')
               AND list_bool_and(list_transform(its, lambda i: i.item_id IS NOT NULL
                   AND i.quantity IS NOT NULL AND i.price IS NOT NULL)) AS items_ok
    FROM items
),
parsed AS (
    SELECT file_name, modified_time, line_no, f2, f3, f4, sale_id, its,
           CASE WHEN n < 4 THEN NULL
                WHEN code NOT IN ('001', '002', '003') THEN NULL
                WHEN code = '001' AND NOT salary_ok THEN NULL
                WHEN code = '003' AND sale_id IS NULL THEN NULL
                WHEN code = '003' AND NOT items_ok THEN NULL
                ELSE code END AS rt
    FROM checked
),
facts AS (
    SELECT file_name, modified_time, line_no, rt,
           CASE rt WHEN '002' THEN f2 WHEN '001' THEN f3 WHEN '003' THEN f4 END AS entity,
           CASE WHEN rt = '003' THEN CAST(list_sum(list_transform(its,
               lambda i: CAST(i.quantity AS DECIMAL(38, 6)) * i.price)) AS DECIMAL(38, 6)) END AS total,
           CASE WHEN rt = '003' THEN sale_id END AS sale_id
    FROM parsed
),
versions AS (
    SELECT file_name, max(modified_time) AS modified_time FROM facts GROUP BY file_name
),
cur AS (
    SELECT f.* FROM facts f
    JOIN versions v ON f.file_name = v.file_name AND f.modified_time = v.modified_time
),
customers AS (
    SELECT file_name, count(DISTINCT entity) AS customer_count
    FROM cur WHERE rt = '002' GROUP BY file_name
),
sellers AS (
    SELECT file_name, entity AS name, coalesce(sum(total), 0) AS revenue
    FROM cur WHERE rt IN ('001', '003') GROUP BY file_name, entity
),
seller_counts AS (
    SELECT file_name, count(*) AS seller_count FROM sellers GROUP BY file_name
),
top AS (
    SELECT file_name, sale_id AS top_sale_id FROM (
        SELECT file_name, sale_id,
               row_number() OVER (PARTITION BY file_name ORDER BY total DESC, sale_id ASC) AS r
        FROM cur WHERE rt = '003') WHERE r = 1
),
worst AS (
    SELECT file_name, name AS worst_seller FROM (
        SELECT file_name, name,
               row_number() OVER (PARTITION BY file_name ORDER BY revenue ASC, name ASC) AS r
        FROM sellers) WHERE r = 1
)
SELECT v.file_name,
       coalesce(c.customer_count, 0) AS customer_count,
       coalesce(s.seller_count, 0) AS seller_count,
       t.top_sale_id,
       CASE WHEN t.file_name IS NOT NULL THEN w.worst_seller END AS worst_seller
FROM versions v
LEFT JOIN customers c ON c.file_name = v.file_name
LEFT JOIN seller_counts s ON s.file_name = v.file_name
LEFT JOIN top t ON t.file_name = v.file_name
LEFT JOIN worst w ON w.file_name = v.file_name
