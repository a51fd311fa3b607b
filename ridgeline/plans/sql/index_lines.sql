-- Dense zero-based number of every line in line_id order.
SELECT line_id, CAST(row_number() OVER (ORDER BY line_id) - 1 AS BIGINT) AS idx FROM doc_lines
