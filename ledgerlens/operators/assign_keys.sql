-- New customer export lines numbered after the largest stored customer id.
WITH l AS (SELECT DISTINCT export_file, line_no, line FROM export_lines WHERE export_file LIKE 'customers%'),
c AS (SELECT export_file, line_no, regexp_replace(line, '[ \r]+$', '') AS s FROM l),
q AS (SELECT export_file, line_no,
             CASE WHEN length(s) >= 2 AND s LIKE '"%' AND s LIKE '%"' THEN s[2:length(s)-1] ELSE s END AS s FROM c),
f AS (SELECT export_file, line_no FROM q
      WHERE s <> '' AND s <> 'customer_id,first_name,last_name,city,created_at' AND len(string_split(s, ',')) = 5)
SELECT export_file, line_no,
       (SELECT coalesce(max(customer_id), 0) FROM bank_customers)
         + row_number() OVER (ORDER BY export_file, line_no) AS new_customer_id
FROM f
